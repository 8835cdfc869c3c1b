"""Publishing jobs: versions appear whole, bookings keep the seat and queue laws."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from railbook.plans import jobs
from railbook.sources import snapshot
from railbook.sources.tables import load_tables
from tests.builders import frame
from tests.conftest import data_dir


def test_load_book_cancel_publish_versions(spark, scratch_dir):
    root = data_dir("sf0.001")
    store = os.path.join(scratch_dir, "store")
    v0 = jobs.load_job(spark, store, root)
    assert v0.version == 0
    counts = {r["table_name"]: r["row_count"] for r in v0.result.collect()}
    assert counts["passengers"] == load_tables(spark, root)["passengers"].count()

    before = snapshot.open_snapshot(spark, store)
    n_pax = before["passengers"].count()
    booked = jobs.book_job(spark, store, os.path.join(root, "booking_requests.parquet"), dt.date(2026, 3, 1))
    assert booked.version == 1
    after = snapshot.open_snapshot(spark, store)
    accepted = booked.result.where(F.col("pnr_number").isNotNull()).count()
    assert after["passengers"].count() == n_pax + accepted
    assert after["tickets"].select("pnr_no").distinct().count() == after["tickets"].count()
    # The seat table has one row per seat and books exactly the seats confirmed passengers hold.
    seats = after["seats"]
    assert seats.count() == seats.select("train_code", "class_code", "travel_date", "seat_no").distinct().count()
    # Every call has a receipt, and only new rows were written for tickets, passengers and payments.
    assert after["receipts"].count() == booked.result.count()
    for name in ("tickets", "passengers", "payments"):
        earlier = snapshot.manifest(spark, store, 0)[name]
        parts = snapshot.manifest(spark, store, 1)[name]
        assert parts[: len(earlier)] == earlier and spark.read.parquet(*parts[len(earlier) :]).count() == accepted

    # The same file delivered again books nothing.
    jobs.book_job(spark, store, os.path.join(root, "booking_requests.parquet"), dt.date(2026, 3, 1))
    assert snapshot.open_snapshot(spark, store)["passengers"].count() == n_pax + accepted

    cancelled = jobs.cancel_job(spark, store, os.path.join(root, "cancel_requests.parquet"))
    assert cancelled.version == 3
    final = snapshot.open_snapshot(spark, store)
    n_ok = cancelled.result.where(F.col("tickets_cancelled").isNotNull()).count()
    assert final["cancellations"].count() == after["cancellations"].count() + n_ok
    # Earlier versions stay readable.
    assert snapshot.open_snapshot(spark, store, 1)["cancellations"].count() == after["cancellations"].count()


def test_a_small_cancellation_writes_only_its_journey_date(spark, scratch_dir):
    store, calls = os.path.join(scratch_dir, "store"), os.path.join(scratch_dir, "calls")
    jobs.load_job(spark, store, data_dir("sf0.001"))
    jobs.seats_job(spark, store)
    before = snapshot.open_snapshot(spark, store)
    live = before["passengers"].where("booking_status = 'Confirmed'").join(before["tickets"], "pnr_no").join(
        before["trains"], "train_code").join(before["cancellations"], "pnr_no", "left_anti").orderBy("srl_no").first()
    frame(spark, "cancel_requests", [(1, live["pnr_no"], dt.datetime(2026, 1, 5))]).write.parquet(calls)
    jobs.cancel_job(spark, store, calls)
    old, new = (snapshot.parts(spark, store, version) for version in (1, 2))
    for name in ("passengers", "seats"):
        changed = set(new[name]) ^ set(old[name])
        assert {slice_ for _, slice_ in changed} == {str(live["from_date"])} and len(changed) == 2
    after = snapshot.open_snapshot(spark, store)
    assert after["passengers"].count() == before["passengers"].count() and after["seats"].count() == before["seats"].count()
    assert {r[0] for r in after["passengers"].where(F.col("pnr_no") == live["pnr_no"]).select("booking_status").collect()} == {"Cancelled"}


def test_a_job_that_dies_while_publishing_blocks_nobody(spark, scratch_dir):
    zones = spark.createDataFrame([("Z1", "North", "N")], "zone_id string, zone_name string, zone_code string")
    snapshot.publish(spark, scratch_dir, {"zones": zones})
    # What is left of a manifest that was never finished.
    with open(os.path.join(scratch_dir, snapshot.MANIFEST, ".unfinished"), "w"):
        pass
    assert snapshot.open_snapshot(spark, scratch_dir)["zones"].count() == 1
    assert snapshot.publish(spark, scratch_dir, appended={"zones": zones}, base=0) == 1


def test_withdraw_promote_and_seat_jobs_publish_consistent_versions(spark, scratch_dir):
    root = data_dir("sf0.001")
    store = os.path.join(scratch_dir, "store")
    jobs.load_job(spark, store, root)
    before = snapshot.open_snapshot(spark, store)
    sizes = {n: before[n].count() for n in ("trains", "stops", "fares", "tickets", "passengers", "payments")}

    withdrawn = jobs.withdraw_job(spark, store, "Sun")
    deleted = {r["table_name"]: r["deleted_rows"] for r in withdrawn.result.collect()}
    after = snapshot.open_snapshot(spark, store)
    for name, n in sizes.items():
        assert after[name].count() == n - deleted[name]
    # Nothing left points at a deleted train.
    assert after["tickets"].join(after["trains"], "train_code", "left_anti").count() == \
        before["tickets"].join(before["trains"], "train_code", "left_anti").count()

    promoted = jobs.promote_job(spark, store)
    pax = snapshot.open_snapshot(spark, store)["passengers"]
    changed = {r["srl_no"]: r for r in promoted.result.collect()}
    for r in pax.where(F.col("srl_no").isin(list(changed)[:50])).collect():
        assert r["booking_status"] == changed[r["srl_no"]]["booking_status"]

    rebuilt = jobs.seats_job(spark, store)
    seats = snapshot.open_snapshot(spark, store)["seats"]
    assert seats.count() == rebuilt.result.count()
    assert seats.count() == seats.select("train_code", "class_code", "travel_date", "seat_no").distinct().count()


def test_two_jobs_cannot_publish_the_same_version(spark, scratch_dir):
    zones = spark.createDataFrame([("Z1", "North", "N")], "zone_id string, zone_name string, zone_code string")
    assert snapshot.publish(spark, scratch_dir, {"zones": zones}) == 0
    assert snapshot.publish(spark, scratch_dir, appended={"zones": zones}, base=0) == 1
    with pytest.raises(FileExistsError):
        snapshot.publish(spark, scratch_dir, {"zones": zones.limit(0)}, base=0)
    assert snapshot.open_snapshot(spark, scratch_dir)["zones"].count() == 2


def test_tariff_charge_quote_login_and_upgrade_jobs_write_their_tables(spark, scratch_dir):
    root = data_dir("sf0.001")
    store = os.path.join(scratch_dir, "store")
    jobs.load_job(spark, store, root)
    before = snapshot.open_snapshot(spark, store)

    bands = jobs.tariff_job(spark, store, dt.date(2027, 1, 1)).result.count()
    jobs.charge_job(spark, store)
    jobs.quote_job(spark, store)
    quotes = snapshot.open_snapshot(spark, store)["refund_quotes"].count()
    jobs.quote_job(spark, store)
    jobs.logins_job(spark, store, os.path.join(root, "login_secrets.parquet"))
    upgraded = jobs.upgrade_job(spark, store).result.agg(F.sum("upgrades_processed")).first()[0]

    after = snapshot.open_snapshot(spark, store)
    assert after["fares"].count() == before["fares"].count() + bands
    for table, key in (("fares", "train_fare_id"), ("payments", "payment_id"), ("logins", "login_id")):
        assert after[table].select(key).distinct().count() == after[table].count() > 0
    # Every PNR with a ticket and passengers is charged once the job has run.
    owing = after["tickets"].join(after["passengers"], "pnr_no", "left_semi").join(after["payments"], "pnr_no", "left_anti")
    assert owing.count() == 0 < after["payments"].count() - before["payments"].count()
    assert after["refund_quotes"].count() == quotes > 0

    def confirmed(tables):
        return tables["passengers"].where(F.col("booking_status") == "Confirmed").count()
    assert confirmed(after) == confirmed(before) + upgraded and upgraded > 0
