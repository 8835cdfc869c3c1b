"""Approximate jobs stay within their stated error, and samples are real, distinct and repeatable."""

from pyspark.sql import functions as F

from railbook import entrypoints as E
from railbook.operators import reports
from railbook.sources.tables import load_tables
from tests.conftest import data_dir


def test_distinct_travellers_within_five_percent_and_exact_when_small(spark):
    root = data_dir("sf0.01")
    t = load_tables(spark, root)
    exact = {
        r["train_code"]: r["n"]
        for r in t["passengers"].join(t["tickets"], "pnr_no").groupBy("train_code")
        .agg(F.countDistinct("passenger_id").alias("n")).collect()
    }
    got = {r["train_code"]: r["travellers"] for r in E.approx_distinct_travellers(spark, root).collect()}
    assert set(got) == set(exact)
    for train, n in exact.items():
        if n < 100:
            assert got[train] == n
        else:
            assert abs(got[train] - n) <= 0.05 * n


def test_fare_quantiles_are_real_fares_at_the_right_rank(spark):
    root = data_dir("sf0.01")
    fares = {}
    for r in load_tables(spark, root)["passengers"].where(F.col("fare").isNotNull()).collect():
        fares.setdefault(r["class_code"], []).append(float(r["fare"]))
    for r in E.fare_quantiles(spark, root).collect():
        values = sorted(fares[r["class_code"]])
        n = len(values)
        assert r["fares"] == n
        for q, v in ((0.5, r["median_fare"]), (0.9, r["p90_fare"])):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


def test_top_routes_match_the_exact_counts(spark):
    root = data_dir("sf0.01")
    t = load_tables(spark, root)
    exact = sorted(
        ((r["passenger_count"], r["from_station"], r["to_station"])
         for r in reports.route_counts(t["tickets"], t["passengers"]).collect()),
        key=lambda x: (-x[0], x[1], x[2]),
    )
    got = E.approx_busiest_routes(spark, root).collect()
    assert len(got) == min(10, len(exact))
    tenth = exact[len(got) - 1][0]
    counts = {(f, to): c for c, f, to in exact}
    for r in got:
        true = counts[(r["from_station"], r["to_station"])]
        assert abs(r["passenger_count"] - true) <= 0.01 * true and true >= 0.98 * tenth


def test_sample_rows_are_distinct_real_and_repeatable(spark):
    root = data_dir("sf0.01")
    payments = load_tables(spark, root)["payments"]
    a = [tuple(r) for r in E.sample_rows(spark, root).collect()]
    b = [tuple(r) for r in E.sample_rows(spark, root).collect()]
    assert len(a) == 10 and len({r[0] for r in a}) == 10 and sorted(a) == sorted(b)
    real = {tuple(r) for r in payments.collect()}
    assert all(r in real for r in a)
