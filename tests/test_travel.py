"""Connections between stations against a search that follows the rides one by one."""

from railbook.operators.travel import fewest_changes
from railbook.sources.tables import load_tables
from tests.builders import frame, rail_tables
from tests.conftest import data_dir


def fewest_by_search(stops):
    marks = {}
    for r in stops:
        marks.setdefault(r["train_code"], []).append((r["km_from_origin"], r["via_station_code"].strip().upper()))
    onward = {}
    for route in marks.values():
        for km, code in route:
            onward.setdefault(code, set()).update(c for k, c in route if k > km)
    found = {}
    for start in onward:
        seen, edge, trains = {start}, {start}, 0
        while edge:
            trains += 1
            edge = {c for s in edge for c in onward.get(s, ())} - seen
            seen |= edge
            found.update({(start, c): trains for c in edge})
    return found


def test_fewest_changes_matches_a_search(spark):
    tables = load_tables(spark, data_dir("sf0.001"))
    got = {(r["from_station"], r["to_station"]): r["trains"] for r in fewest_changes(tables).collect()}
    assert got == fewest_by_search(tables["stops"].collect())


def test_a_long_chain_and_a_ring(spark):
    # Made-up stations S0..S8 in a chain of two-stop trains, and a ring R0, R1, R2.
    rides = [(f"S{i}", f"S{i + 1}") for i in range(8)] + [("R0", "R1"), ("R1", "R2"), ("R2", " r0 ")]
    stops = [(2 * i + end, f"{i:05d}", code, code, 10 * end, None) for i, ride in enumerate(rides)
             for end, code in enumerate(ride)]
    tables = rail_tables(spark, stops=stops, fares=[])
    got = {(r["from_station"], r["to_station"]): r["trains"] for r in fewest_changes(tables).collect()}
    assert got[("S0", "S8")] == 8 and ("S8", "S0") not in got
    assert got[("R0", "R2")] == 2 and got[("R2", "R0")] == 1 and ("R0", "R0") not in got
    assert frame(spark, "stops", []).count() == 0
    assert fewest_changes(rail_tables(spark, stops=[], fares=[])).count() == 0
