"""Worked cases computed by hand from the business rules."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from railbook.operators import accounts, fares, reports, seats
from railbook.sources.tables import load_tables
from tests.builders import TRAIN, frame, rail_tables, request


def by_seq(df, *cols):
    return {r["request_seq"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_fare_table_has_nine_legs_in_nine_classes(spark):
    t = rail_tables(spark)
    legs = fares.route_legs(t["stops"]).collect()
    assert len(legs) == 9
    assert t["fares"].count() == 81
    assert t["fares"].where(F.col("class_id") == "C010").count() == 0


def test_quotes_use_covering_then_nearest_then_default(spark):
    reqs = [
        request(1, "QAL", "QBE", "1A"), request(2, "QAL", "QBE", "1A", "student"),
        request(3, "QAL", "QBE", "1A", "senior"), request(4, "QAL", "QBE", "1A", "child"),
        request(5, "QAL", "QBE", "1A", "disabled"), request(6, "QAL", "QLE", "1A"),
        request(7, "QCU", "QFI", "SL"), request(8, "QAL", "QBE", "EOG", "Student "),
    ]
    t = rail_tables(spark, booking_requests=reqs)
    got = by_seq(fares.quote_fare(t), "fare", "fare_source")
    assert got[1] == (D("1500.00"), "covering")
    assert got[2] == (D("1125.00"), "covering")
    assert got[3] == (D("900.00"), "covering")
    assert got[4] == (D("750.00"), "covering")
    assert got[5] == (D("750.00"), "covering")
    assert got[6] == (D("1500.00"), "nearest")
    assert got[7] == (D("450.00"), "nearest")
    assert got[8] == (D("750.00"), "default")


def _full_pool(spark):
    reqs = [request(i, "QAL", "QBE", "1A") for i in range(1, 131)]
    return rail_tables(spark, booking_requests=reqs)


def test_itemized_bill_and_refund_labels(spark):
    t = rail_tables(
        spark,
        passengers=[(1, "PNR00000001", "Pat Doe", 30, "general", "M", "1A", "A1", D("1500.00"), "Cancelled", None,
                     "PNR00000001_P01")],
        cancellations=[(1, "PNR00000001", dt.datetime(2026, 3, 1), D("0.00"), D("0.00")),
                       (2, "PNR00000002", dt.datetime(2026, 3, 2), D("100.00"), D("100.00")),
                       (3, "PNR00000003", dt.datetime(2026, 3, 3), D("100.00"), D("80.00")),
                       (4, "PNR00000004", dt.datetime(2026, 3, 4), D("100.00"), None)],
    )
    labels = [r["refund_status"] for r in reports.cancellation_status(t).collect()]
    assert labels == ["Partial Refund", "Partial Refund", "Full Refund", "No Refund"]
    t2 = t.with_tables(cancellations=frame(spark, "cancellations", [
        (1, "PNR00000001", dt.datetime(2026, 3, 1), D("1500.00"), D("1200.00"))]))
    bill = reports.itemized_bill(t2).first()
    assert (bill["base_fare"], bill["service_charge"], bill["convenience_fee"]) == (D("1275"), D("150"), D("75"))
    assert bill["total_amount"] == D("525")


def test_revenue_report_without_payments_has_only_the_total_row(spark):
    rows = reports.revenue_report(rail_tables(spark)).collect()
    assert [tuple(r) for r in rows] == [(None, "TOTAL", None, None, None, None)]


def test_pools_of_classes_without_seats_get_no_inventory(spark):
    t = rail_tables(
        spark,
        tickets=[("PNR00000001", TRAIN, "QAL", "QBE", 0, 300, dt.date(2026, 4, 1), dt.date(2026, 4, 1))],
        passengers=[(1, "PNR00000001", "Pat Doe", 30, "general", "M", "EOG", None, D("750.00"), "RAC", None,
                     "PNR00000001_P01")],
    )
    assert seats.refresh_seat_inventory(t).count() == 0


def test_login_ids_probe_for_free_suffixes(spark):
    # Made-up passenger names for the test.
    names = ["Ann Lee", "Ann Lee", "Ann Lee1", "Mo", "Jo-Ann de Vries"]
    pax = frame(spark, "passengers", [(i + 1, "PNR1", n, 30, None, "F", "1A", None, None, "Confirmed", None, f"P{i}")
                                      for i, n in enumerate(names)])
    got = {r["srl_no"]: r["login_id"] for r in accounts.login_ids(pax).collect()}
    assert [got[i] for i in range(1, 6)] == ["ann_lee", "ann_lee1", "ann_lee11", "mo_", "joann_de_vries"]


def test_new_stops_and_fares_are_priced_in_the_same_session(spark, scratch_dir):
    calls = [request(1, "QAL", "QBE", "1A")]
    for stops, expected in ((300, "1500.00"), (200, "1000.00")):
        t = rail_tables(spark, booking_requests=calls, stops=[(1, TRAIN, "QAL", "QAL", 0, None), (2, TRAIN, "QBE", "QBE", stops, None)])
        for name in ("stops", "fares", "classes", "trains", "booking_requests"):
            t[name].write.mode("overwrite").parquet(f"{scratch_dir}/{name}.parquet")
        assert str(fares.quote_fare(load_tables(spark, scratch_dir)).first()["fare"]) == expected


def test_a_train_whose_passengers_lack_ids_has_no_travellers(spark):
    t = rail_tables(
        spark,
        tickets=[("PNR00000001", TRAIN, "QAL", "QBE", 0, 300, dt.date(2026, 4, 1), dt.date(2026, 4, 1))],
        passengers=[(1, "PNR00000001", "Pat Doe", 30, "general", "M", "1A", "A1", D("1500.00"), "Confirmed", None, None)],
    )
    assert [tuple(r) for r in reports.approx_distinct_travellers(t).collect()] == [(TRAIN, 0)]
