"""Physical plans keep the properties the jobs rely on at scale."""

import contextlib
import datetime as dt
import io

from pyspark.sql import functions as F

from railbook import entrypoints as E
from railbook.operators import fares, reports, seats
from railbook.sources.tables import load_tables
from tests.conftest import data_dir


def physical(df) -> str:
    """The physical plan as text, with pushed filters and read schemas printed in full."""
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    out = io.StringIO()
    try:
        with contextlib.redirect_stdout(out):
            df.explain()
        return out.getvalue()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_scans_read_only_the_columns_they_need(spark):
    plan = physical(E.busiest_route(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<pnr_no:string>" in plan
    assert "ReadSchema: struct<pnr_no:string,from_station:string,to_station:string>" in plan


def test_period_filter_reaches_the_payments_scan(spark):
    plan = physical(E.revenue_report(spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(pay_date,2026-01-01)" in plan
    assert "LessThanOrEqual(pay_date,2026-12-31)" in plan


def test_requests_are_priced_by_broadcast_joins(spark):
    t = load_tables(spark, data_dir("sf0.001"))
    plan = physical(fares.priced_requests(t, t["booking_requests"]))
    assert plan.count("BroadcastHashJoin") >= 3
    assert "SortMergeJoin" not in plan


def test_report_filters_reach_the_scans(spark):
    t = load_tables(spark, data_dir("sf0.001"))
    day = dt.date(2026, 4, 14)
    free = physical(seats.available_seats(t, "12345", day, "SL"))
    assert "EqualTo(train_code,12345)" in free and "EqualTo(from_date,2026-04-14)" in free
    assert "EqualTo(class_code,SL)" in free
    assert "EqualTo(train_code,12345)" in physical(reports.passenger_manifest(t, "12345", day))
    assert physical(reports.itemized_bill(t, "PNR1")).count("EqualTo(pnr_no,PNR1)") >= 3


def test_filtered_reports_return_the_rows_of_the_whole_report(spark):
    t = load_tables(spark, data_dir("sf0.001"))
    whole = [tuple(r) for r in reports.pnr_status(t).collect()]
    pnr = next(r[0] for r in whole if "Booked" in r)
    assert sorted(map(str, (tuple(r) for r in reports.pnr_status(t, pnr_no=pnr).collect()))) == sorted(
        str(r) for r in whole if r[0] == pnr)
    ticket = t["tickets"].where(t["tickets"].pnr_no == pnr).first()
    train, day = ticket["train_code"], ticket["from_date"]
    pool = seats.available_seats(t).where((F.col("train_code") == train) & (F.col("travel_date") == day))
    assert sorted(seats.available_seats(t, train, day).collect()) == sorted(pool.collect())
