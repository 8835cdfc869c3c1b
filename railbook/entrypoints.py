"""Job entry points: each takes a Spark session and the folder holding the tables.

Every function reads the Parquet tables under ``root`` with their declared
schemas, applies the normalisation that its job calls for, and returns the
result as a lazy DataFrame. Parameters default to the values a scheduled run uses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from railbook.operators import accounts, audits, booking, cancellation, fares, promotion, reports, seats, travel
from railbook.sources import snapshot
from railbook.sources.tables import Tables, load_tables


def _raw(spark: SparkSession, root: str) -> Tables:
    return load_tables(spark, root)


# ------------------------------------------------------------ loading and audits

def load_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return snapshot.snapshot_summary(_raw(spark, root))


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    return audits.table_counts(_raw(spark, root))


def check_keys(spark: SparkSession, root: str) -> DataFrame:
    return audits.check_keys(_raw(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return audits.check_foreign_keys(_raw(spark, root))


def check_domains(spark: SparkSession, root: str) -> DataFrame:
    return audits.check_domains(_raw(spark, root))


def check_ticket_routes(spark: SparkSession, root: str) -> DataFrame:
    return audits.check_ticket_routes(_raw(spark, root))


def delete_trains_cascade(spark: SparkSession, root: str) -> DataFrame:
    return audits.delete_trains_cascade(_raw(spark, root)).summary


def reconcile_payments(spark: SparkSession, root: str) -> DataFrame:
    return audits.reconcile_payments(_raw(spark, root))


def duplicate_payments(spark: SparkSession, root: str) -> DataFrame:
    return audits.duplicate_payments(_raw(spark, root))


def duplicate_refunds(spark: SparkSession, root: str) -> DataFrame:
    return audits.duplicate_refunds(_raw(spark, root))


def sample_rows(spark: SparkSession, root: str) -> DataFrame:
    return audits.sample_rows(_raw(spark, root)["payments"], n=10, seed=7)


def replayed_requests(spark: SparkSession, root: str) -> DataFrame:
    return audits.replayed_requests(_raw(spark, root))


# ------------------------------------------------------------ accounts

def login_ids(spark: SparkSession, root: str) -> DataFrame:
    return accounts.login_ids(_raw(spark, root)["passengers"])


def login_coverage(spark: SparkSession, root: str) -> DataFrame:
    return accounts.login_coverage(_raw(spark, root)["passengers"])


def login_accounts(spark: SparkSession, root: str) -> DataFrame:
    t = _raw(spark, root)
    return accounts.login_accounts(t["passengers"], t["login_secrets"])


def payments_from_fares(spark: SparkSession, root: str) -> DataFrame:
    t = _raw(spark, root)
    return accounts.payments_from_fares(t["passengers"], t["tickets"])


# ------------------------------------------------------------ routes and fares

def route_legs(spark: SparkSession, root: str) -> DataFrame:
    return fares.route_legs(_raw(spark, root)["stops"])


def build_fare_table(spark: SparkSession, root: str) -> DataFrame:
    t = _raw(spark, root)
    return fares.build_fare_table(t["stops"], t["classes"], dt.date(2026, 1, 1), first_id=t["fares"])


def resolve_journey(spark: SparkSession, root: str) -> DataFrame:
    t = _raw(spark, root)
    return fares.resolve_journey(booking.distinct_requests(t["booking_requests"]), t["stops"])


def covering_fare(spark: SparkSession, root: str) -> DataFrame:
    return fares.covering_fare(_raw(spark, root))


def nearest_fare(spark: SparkSession, root: str) -> DataFrame:
    return fares.nearest_fare(_raw(spark, root))


def quote_fare(spark: SparkSession, root: str) -> DataFrame:
    return fares.quote_fare(_raw(spark, root))


def priceable_tickets(spark: SparkSession, root: str) -> DataFrame:
    t = _raw(spark, root)
    return fares.priceable_tickets(t["tickets"], t["fares"])


def fare_band_coverage(spark: SparkSession, root: str) -> DataFrame:
    t = _raw(spark, root)
    return fares.fare_band_coverage(t["stops"], t["fares"], t["classes"], dt.date(2026, 4, 14))


def ticket_fare_check(spark: SparkSession, root: str) -> DataFrame:
    return fares.ticket_fare_check(_raw(spark, root))


# ------------------------------------------------------------ seats

def refresh_seat_inventory(spark: SparkSession, root: str) -> DataFrame:
    return seats.refresh_seat_inventory(_raw(spark, root))


def available_seats(spark: SparkSession, root: str) -> DataFrame:
    return seats.available_seats(_raw(spark, root))


def pool_occupancy(spark: SparkSession, root: str) -> DataFrame:
    return seats.pool_occupancy(_raw(spark, root))


def pool_load_factor(spark: SparkSession, root: str) -> DataFrame:
    return seats.pool_load_factor(_raw(spark, root))


def class_load_factor(spark: SparkSession, root: str) -> DataFrame:
    return seats.class_load_factor(_raw(spark, root))


def seat_double_bookings(spark: SparkSession, root: str) -> DataFrame:
    return seats.seat_double_bookings(_raw(spark, root))


# ------------------------------------------------------------ booking

def validate_requests(spark: SparkSession, root: str) -> DataFrame:
    return booking.validate_requests(_raw(spark, root))


def allocate_seats(spark: SparkSession, root: str) -> DataFrame:
    return booking.allocate_seats(_raw(spark, root))


def issue_tickets(spark: SparkSession, root: str) -> DataFrame:
    return booking.issue_tickets(_raw(spark, root))


def booking_payments(spark: SparkSession, root: str) -> DataFrame:
    return booking.booking_payments(_raw(spark, root), dt.date(2026, 3, 1))


def booking_receipts(spark: SparkSession, root: str) -> DataFrame:
    return booking.booking_receipts(_raw(spark, root))


def book_tickets(spark: SparkSession, root: str) -> DataFrame:
    return booking.booking_receipts(_raw(spark, root))


def daily_booking_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return booking.daily_booking_outcomes(_raw(spark, root))


def expand_party(spark: SparkSession, root: str) -> DataFrame:
    t = _raw(spark, root)
    return booking.expand_party(t["tickets"].select("pnr_no").join(t["party_sizes"], "pnr_no"))


def alternative_trains(spark: SparkSession, root: str) -> DataFrame:
    return travel.alternative_trains(_raw(spark, root))


# ------------------------------------------------------------ cancellation and refunds

def cancellation_context(spark: SparkSession, root: str) -> DataFrame:
    return cancellation.cancellation_context(_raw(spark, root))


def refund_by_notice(spark: SparkSession, root: str) -> DataFrame:
    return cancellation.refund_by_notice(_raw(spark, root))


def cancel_tickets(spark: SparkSession, root: str) -> DataFrame:
    return cancellation.CancellationBatch(_raw(spark, root)).summary()


def cancel_passengers(spark: SparkSession, root: str) -> DataFrame:
    return cancellation.CancellationBatch(_raw(spark, root)).cancelled_passengers()


def release_seats(spark: SparkSession, root: str) -> DataFrame:
    return cancellation.CancellationBatch(_raw(spark, root)).released_seats()


def refund_quotes(spark: SparkSession, root: str) -> DataFrame:
    return cancellation.refund_quotes(_raw(spark, root))


def train_cancellation_refund_quote(spark: SparkSession, root: str) -> DataFrame:
    return cancellation.train_cancellation_refund_quote(_raw(spark, root), dt.datetime(2026, 4, 1))


# ------------------------------------------------------------ queue promotion

def validate_upgrades(spark: SparkSession, root: str) -> DataFrame:
    return promotion.validate_upgrades(_raw(spark, root))


def promote_rac(spark: SparkSession, root: str) -> DataFrame:
    return promotion.promote_rac(_raw(spark, root))


def promote_waitlist(spark: SparkSession, root: str) -> DataFrame:
    return promotion.promote_waitlist(_raw(spark, root))


def renumber_waitlist(spark: SparkSession, root: str) -> DataFrame:
    return promotion.renumber_waitlist(_raw(spark, root))


def upgrade_cascade(spark: SparkSession, root: str) -> DataFrame:
    return promotion.upgrade_cascade(_raw(spark, root)).changes


def upgrade_rac_dated(spark: SparkSession, root: str) -> DataFrame:
    return promotion.upgrade_rac_dated(_raw(spark, root)).summary


# ------------------------------------------------------------ reports

def pnr_status(spark: SparkSession, root: str) -> DataFrame:
    return reports.pnr_status(_raw(spark, root))


def train_schedule(spark: SparkSession, root: str) -> DataFrame:
    return reports.train_schedule(_raw(spark, root))


def passenger_manifest(spark: SparkSession, root: str) -> DataFrame:
    return reports.passenger_manifest(_raw(spark, root))


def waitlisted_passengers(spark: SparkSession, root: str) -> DataFrame:
    return reports.waitlisted_passengers(_raw(spark, root))


def train_refund_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return reports.train_refund_breakdown(_raw(spark, root))


def train_refund_total(spark: SparkSession, root: str) -> DataFrame:
    return reports.train_refund_total(_raw(spark, root))


def revenue_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_report(_raw(spark, root), dt.date(2026, 1, 1), dt.date(2026, 12, 31))


def cancellation_status(spark: SparkSession, root: str) -> DataFrame:
    return reports.cancellation_status(_raw(spark, root))


def busiest_route(spark: SparkSession, root: str) -> DataFrame:
    return reports.busiest_route(_raw(spark, root), k=1)


def approx_busiest_routes(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_busiest_routes(_raw(spark, root), k=10)


def approx_distinct_travellers(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_distinct_travellers(_raw(spark, root))


def fare_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return reports.fare_quantiles(_raw(spark, root))


def itemized_bill(spark: SparkSession, root: str) -> DataFrame:
    return reports.itemized_bill(_raw(spark, root))


def pnr_accounts(spark: SparkSession, root: str) -> DataFrame:
    return reports.pnr_accounts(_raw(spark, root))


def pool_revenue_by_class(spark: SparkSession, root: str) -> DataFrame:
    return reports.pool_revenue_by_class(_raw(spark, root))


def leg_load(spark: SparkSession, root: str) -> DataFrame:
    return travel.leg_load(_raw(spark, root))


def station_traffic(spark: SparkSession, root: str) -> DataFrame:
    return travel.station_traffic(_raw(spark, root))


def fewest_changes(spark: SparkSession, root: str) -> DataFrame:
    return travel.fewest_changes(_raw(spark, root))
