"""Jobs that change the reservation snapshot and publish a new version.

Each job opens the latest published version of a snapshot store, computes the
changed tables as DataFrames, and publishes them as one new version (see
``railbook.sources.snapshot``): readers see all of a job's changes or none.
Run from the command line:

    python -m railbook.plans.jobs load     --store DIR --input DIR
    python -m railbook.plans.jobs book     --store DIR --requests PATH [--as-of 2026-03-01]
    python -m railbook.plans.jobs cancel   --store DIR --cancels PATH
    python -m railbook.plans.jobs promote  --store DIR
    python -m railbook.plans.jobs upgrade  --store DIR [--pools PATH]
    python -m railbook.plans.jobs seats    --store DIR
    python -m railbook.plans.jobs tariff   --store DIR [--as-of 2026-03-01]
    python -m railbook.plans.jobs charge   --store DIR
    python -m railbook.plans.jobs quote    --store DIR
    python -m railbook.plans.jobs logins   --store DIR --secrets PATH
    python -m railbook.plans.jobs withdraw --store DIR [--frequency Sun]

Each takes --checkpoints DIR, the shared folder for intermediate data.
"""

from __future__ import annotations

import argparse
import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railbook.functions.ordering import consecutive_ids_by_number
from railbook.operators import accounts, audits, cancellation, fares, promotion, seats
from railbook.operators.booking import BookingBatch
from railbook.operators.cancellation import CancellationBatch
from railbook.operators.maintenance import replace_rows
from railbook.session import build_session
from railbook.sources import snapshot
from railbook.sources.schemas import SCHEMAS
from railbook.sources.tables import Tables, normalise_table

POOL = seats.POOL


@dataclass
class JobResult:
    version: int
    result: DataFrame


def _read_calls(spark: SparkSession, path: str, name: str) -> DataFrame:
    return normalise_table(name, spark.read.schema(SCHEMAS[name]).parquet(path))


def _seats_of(tables: Tables) -> DataFrame:
    """The published seat table, or one built from the passengers if the store has none yet."""
    if "seats" in tables:
        return tables["seats"]
    return seats.refresh_seat_inventory(tables)


def refreshed_seats(tables: Tables, pools: DataFrame) -> DataFrame:
    """Rebuild the inventory of ``pools`` from the passengers and splice it into the seat table."""
    classes = tables.small("classes")
    pooled = seats.pool_passengers(tables["passengers"], tables["tickets"], "booking_status", "seat_no")
    scoped = pooled.join(pools.select(*POOL).distinct(), POOL, "left_semi")
    fresh = seats.inventory_of(scoped, classes)
    # Pools that lost every passenger keep their old seats; touched pools are rebuilt whole.
    return replace_rows(_seats_of(tables), fresh, POOL)


def _sliced(seat_table: DataFrame) -> DataFrame:
    return seat_table.withColumn(snapshot.SLICE, F.col("travel_date"))


def _near(tables: Tables, store: str, pools: DataFrame) -> Tables:
    """``tables`` with passengers and seats of the journey dates of ``pools`` alone; whole while the store has no seat table."""
    if "seats" not in tables:
        return tables
    dates = [str(r[0]) for r in pools.select("travel_date").distinct().collect()]  # a season has few
    return snapshot.only_slices(tables, store, dates)


def load_job(spark: SparkSession, store: str, input_root: str) -> JobResult:
    """Read the twelve tables with declared types, normalise them and publish the first version."""
    version, summary = snapshot.load_snapshot_job(spark, input_root, store)
    return JobResult(version, summary)


def book_job(spark: SparkSession, store: str, requests_path: str, as_of: dt.date) -> JobResult:
    """Apply a table of booking calls; accepted calls add a ticket, passenger and payment each.

    Every call's receipt is published with them, rejected ones with their reason. Calls that
    have a receipt are skipped, so a file that is delivered again books nothing again.
    """
    tables = snapshot.open_snapshot(spark, store)
    calls = _read_calls(spark, requests_path, "booking_requests")
    if "receipts" in tables:
        calls = calls.join(tables["receipts"].select("request_seq"), "request_seq", "left_anti")
    batch = BookingBatch(tables, calls, as_of)
    new_tickets, new_pax = batch.new_tickets(), batch.new_passengers()
    touched = seats.pool_passengers(new_pax, new_tickets).select(*POOL).distinct()
    near = _near(tables, store, touched)
    after = near.with_tables(tickets=tables["tickets"].unionByName(new_tickets),
                             passengers=near["passengers"].unionByName(new_pax))
    receipts = batch.receipts()
    version = snapshot.publish(
        spark, store, None,
        {"tickets": new_tickets, "passengers": snapshot.by_journey_date(new_pax, new_tickets),
         "payments": batch.payments(with_ids=True), "receipts": receipts},
        base=tables.version, updated={"seats": _sliced(refreshed_seats(after, touched))})
    return JobResult(version, receipts)


def cancel_job(spark: SparkSession, store: str, cancels_path: str) -> JobResult:
    """Apply whole-PNR cancellation calls: ledger rows, cancelled passengers, freed seats, promotion.

    Only the journey dates of the cancelled passengers are read for promotion and written again.
    """
    tables = snapshot.open_snapshot(spark, store)
    run = CancellationBatch(tables, _read_calls(spark, cancels_path, "cancel_requests"))
    touched = run.touched_pools().checkpoint()
    near = _near(tables, store, touched)
    after = near.with_tables(passengers=promotion.apply_changes(near["passengers"], run.cancelled_passengers()))
    changes = promotion.upgrade_cascade(after, touched).changes
    version = _publish_passengers(after, store, changes, touched, {"cancellations": run.ledger_rows()}, tables.version)
    return JobResult(version, run.summary())


def _publish_passengers(tables: Tables, store: str, changes: DataFrame, pools: DataFrame,
                        appended: dict[str, DataFrame] | None, base: int | None) -> int:
    """Publish ``tables``' passengers with ``changes`` applied, and the seats of the pools they touch.

    ``tables`` has whole journey dates: those of ``pools`` at least, others are published again as they were.
    """
    passengers = promotion.apply_changes(tables["passengers"], changes)
    inventory = refreshed_seats(tables.with_tables(passengers=passengers), pools)
    return snapshot.publish(tables.spark, store, None, appended, base, {
        "passengers": snapshot.by_journey_date(passengers, tables["tickets"]), "seats": _sliced(inventory)})


def promote_job(spark: SparkSession, store: str) -> JobResult:
    """Run the upgrade cascade in every pool and publish the journey dates that it changes."""
    tables = snapshot.open_snapshot(spark, store)
    changes = promotion.upgrade_cascade(tables).changes.checkpoint()
    return JobResult(_publish_changes(tables, store, changes), changes)


def _publish_changes(tables: Tables, store: str, changes: DataFrame) -> int:
    """Publish changed passengers and the seats of their pools, on their journey dates alone."""
    changed = tables["passengers"].join(changes.select("srl_no"), "srl_no", "left_semi")
    pools = seats.pools(seats.pool_passengers(changed, tables["tickets"])).checkpoint()
    near = _near(tables, store, pools)
    return _publish_passengers(near, store, changes, pools, None, tables.version)


def upgrade_job(spark: SparkSession, store: str, pools_path: str | None = None) -> JobResult:
    """Give free seats to RAC passengers in the pools listed at ``pools_path`` (all pools without it)."""
    tables = snapshot.open_snapshot(spark, store)
    upgraded = promotion.upgrade_rac_dated(tables, spark.read.parquet(pools_path) if pools_path else None)
    return JobResult(_publish_changes(tables, store, upgraded.changes.checkpoint()), upgraded.summary)


def seats_job(spark: SparkSession, store: str) -> JobResult:
    """Rebuild the whole seat inventory from the passengers."""
    tables = snapshot.open_snapshot(spark, store)
    inventory = seats.refresh_seat_inventory(tables)
    return JobResult(snapshot.publish(spark, store, {"seats": _sliced(inventory)}, base=tables.version), inventory)


def tariff_job(spark: SparkSession, store: str, as_of: dt.date) -> JobResult:
    """Append a year's tariff bands for every leg and class, with new ids."""
    tables = snapshot.open_snapshot(spark, store)
    bands = fares.build_fare_table(tables["stops"], tables["classes"], as_of, first_id=tables["fares"])
    return JobResult(snapshot.publish(spark, store, appended={"fares": bands}, base=tables.version), bands)


def charge_job(spark: SparkSession, store: str) -> JobResult:
    """Append a payment of the summed fares for every PNR that has none yet; its mode and channel stay null."""
    tables = snapshot.open_snapshot(spark, store)
    unpaid = tables["passengers"].join(tables["payments"].select("pnr_no"), "pnr_no", "left_anti")
    top = tables["payments"].agg(F.coalesce(F.max("payment_id"), F.lit(0))).first()[0]
    due = consecutive_ids_by_number(accounts.payments_from_fares(unpaid, tables["tickets"]), "srl_no", "payment_id", top + 1)
    nothing = F.lit(None).cast("string")
    due = due.withColumns({"pay_mode": nothing, "inst_type": nothing, "inst_amt": F.lit(0)})
    return JobResult(snapshot.publish(spark, store, appended={"payments": due}, base=tables.version), due)


def quote_job(spark: SparkSession, store: str) -> JobResult:
    """Append a refund quote for every paid PNR that has none yet."""
    tables = snapshot.open_snapshot(spark, store)
    quotes = cancellation.refund_quotes(tables)
    if "refund_quotes" in tables:
        quotes = quotes.join(tables["refund_quotes"].select("pnr_no"), "pnr_no", "left_anti")
    return JobResult(snapshot.publish(spark, store, appended={"refund_quotes": quotes}, base=tables.version), quotes)


def logins_job(spark: SparkSession, store: str, secrets_path: str) -> JobResult:
    """Rebuild the login table from the passengers and their secrets."""
    tables = snapshot.open_snapshot(spark, store)
    secrets = spark.read.schema(SCHEMAS["login_secrets"]).parquet(secrets_path)
    logins = accounts.login_accounts(tables["passengers"], secrets)
    version = snapshot.publish(spark, store, {"logins": logins}, base=tables.version)
    return JobResult(version, logins.select("login_id", "passenger_id"))


def withdraw_job(spark: SparkSession, store: str, frequency: str = "Sun") -> JobResult:
    """Delete withdrawn trains and their dependants, except trains a cancellation record blocks."""
    tables = snapshot.open_snapshot(spark, store)
    result = audits.delete_trains_cascade(tables, frequency)
    remaining = dict(result.remaining)
    for name, parent, key in (("seats", "trains", "train_code"), ("logins", "passengers", "passenger_id")):
        if name in tables:
            remaining[name] = tables[name].join(remaining[parent].select(key), key, "left_semi").select(tables[name].columns)
    if "seats" in remaining:
        remaining["seats"] = _sliced(remaining["seats"])
    remaining["passengers"] = snapshot.by_journey_date(remaining["passengers"], remaining["tickets"])
    version = snapshot.publish(spark, store, remaining, base=tables.version)
    return JobResult(version, result.summary)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="railbook-jobs")
    sub = parser.add_subparsers(dest="job", required=True)

    def command(name: str, job, *arguments: str, **optional) -> None:
        p = sub.add_parser(name, help=job.__doc__.splitlines()[0])
        p.add_argument("--store", required=True)
        p.add_argument("--checkpoints", help="shared folder for intermediate data")
        for argument in arguments:
            p.add_argument(f"--{argument}", required=True)
        for argument, default in optional.items():
            kind = dt.date.fromisoformat if isinstance(default, dt.date) else str
            p.add_argument(f"--{argument.replace('_', '-')}", type=kind, default=default)
        names = [*arguments, *optional]
        p.set_defaults(run=lambda spark, args: job(spark, args.store, *[getattr(args, n) for n in names]))

    command("load", load_job, "input")
    command("book", book_job, "requests", as_of=dt.date.today())
    command("cancel", cancel_job, "cancels")
    command("promote", promote_job)
    command("upgrade", upgrade_job, pools=None)
    command("seats", seats_job)
    command("tariff", tariff_job, as_of=dt.date.today())
    command("charge", charge_job)
    command("quote", quote_job)
    command("logins", logins_job, "secrets")
    command("withdraw", withdraw_job, frequency="Sun")
    args = parser.parse_args(argv)

    spark = build_session(conf={"spark.checkpoint.dir": args.checkpoints} if args.checkpoints else None)
    out = args.run(spark, args)
    print(f"published version {out.version}")
    out.result.show(20, truncate=False)


if __name__ == "__main__":
    main()
