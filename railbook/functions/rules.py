"""Business rules of the reservation system as column expressions.

Each rule is a small table of constants turned into a ``when`` chain, so it is
evaluated inside whole-stage code generation instead of through a join or a
Python function. Callers may pass their own tables to the builders.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Enumerated values, in their canonical spelling.
PAX_SEX = ("M", "F", "Other")
BOOKING_STATUS = ("Confirmed", "RAC", "Waitlist", "Cancelled")
PAY_MODE = ("Credit Card", "Debit Card", "UPI", "Net Banking", "Cash")
INST_TYPE = ("Online", "Counter")
SEAT_STATUS = ("Available", "Unavailable", "Booked", "RAC")

# Fare per km by class id; classes not listed pay OTHER_RATE, EXCLUDED_CLASS gets no band.
RATE_PER_KM = {
    "C001": Decimal("5.00"), "C002": Decimal("3.50"), "C003": Decimal("2.50"),
    "C004": Decimal("1.80"), "C005": Decimal("2.00"), "C006": Decimal("3.00"),
    "C007": Decimal("1.20"), "C008": Decimal("0.80"), "C009": Decimal("4.50"),
}
OTHER_RATE = Decimal("1.50")
EXCLUDED_CLASS = "C010"

# Concession multipliers by passenger category (lower case); anything else pays full fare.
CONCESSIONS = {
    "student": Decimal("0.75"), "senior": Decimal("0.60"),
    "disabled": Decimal("0.50"), "child": Decimal("0.50"),
}
FULL_FARE = Decimal("1.00")

# Fare charged when no band prices a journey, or the band's fare is missing or not positive.
DEFAULT_FARE = Decimal("1000.00")

# Seat label prefix letter by class code; unknown classes use OTHER_PREFIX.
SEAT_PREFIX = {
    "1A": "A", "2A": "B", "3A": "C", "SL": "S", "CC": "D",
    "EC": "E", "2S": "F", "GN": "H", "FC": "G",
}
OTHER_PREFIX = "H"

# Queue limits used when a class or train leaves them null.
DEFAULT_RAC_LIMIT = 10
DEFAULT_WAITLIST_LIMIT = 100

# Refund share by whole hours of notice before departure: (minimum hours, share).
NOTICE_REFUND_TIERS = ((48, Decimal("0.80")), (24, Decimal("0.50")), (12, Decimal("0.25")))
NO_REFUND = Decimal("0.00")

# Refund share by total paid amount: (minimum amount, share); below the last tier BASE_AMOUNT_SHARE.
AMOUNT_REFUND_TIERS = (
    (9000, Decimal("0.80")), (8000, Decimal("0.75")), (7000, Decimal("0.70")),
    (6000, Decimal("0.65")), (5000, Decimal("0.60")), (4000, Decimal("0.55")),
    (3000, Decimal("0.50")), (2000, Decimal("0.45")), (1000, Decimal("0.40")),
)
BASE_AMOUNT_SHARE = Decimal("0.35")

# Shares of a fare on an itemised bill, and what the bill's total charges on top of the fare.
BILL_BASE_SHARE = Decimal("0.85")
BILL_SERVICE_SHARE = Decimal("0.10")
BILL_CONVENIENCE_SHARE = Decimal("0.05")

# Counter booking fee: COUNTER_FEE_BASE + (srl_no mod COUNTER_FEE_MODULUS) x COUNTER_FEE_STEP.
COUNTER_FEE_BASE = Decimal("10.00")
COUNTER_FEE_STEP = Decimal("0.01")
COUNTER_FEE_MODULUS = 2001


def lookup(col: Column, table: dict, default) -> Column:
    """Map a column through a small constant table, falling back to ``default``."""
    expr = None
    for key, value in table.items():
        cond = col == F.lit(key)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    fallback = F.lit(default)
    return fallback if expr is None else expr.otherwise(fallback)


def rate_per_km(class_id: Column, rates: dict | None = None) -> Column:
    return lookup(class_id, rates or RATE_PER_KM, OTHER_RATE).cast("decimal(4,2)")


def concession(category_norm: Column, table: dict | None = None) -> Column:
    return lookup(category_norm, table or CONCESSIONS, FULL_FARE).cast("decimal(3,2)")


def seat_prefix(class_code: Column, table: dict | None = None) -> Column:
    return lookup(class_code, table or SEAT_PREFIX, OTHER_PREFIX)


def notice_refund_share(hours: Column, tiers=NOTICE_REFUND_TIERS) -> Column:
    expr = None
    for min_hours, share in tiers:
        cond = hours >= F.lit(min_hours)
        expr = F.when(cond, F.lit(share)) if expr is None else expr.when(cond, F.lit(share))
    return expr.otherwise(F.lit(NO_REFUND)).cast("decimal(3,2)")


def amount_refund_share(amount: Column, tiers=AMOUNT_REFUND_TIERS) -> Column:
    expr = None
    for min_amount, share in tiers:
        cond = amount >= F.lit(min_amount)
        expr = F.when(cond, F.lit(share)) if expr is None else expr.when(cond, F.lit(share))
    return expr.otherwise(F.lit(BASE_AMOUNT_SHARE)).cast("decimal(3,2)")


def money(amount: Column) -> Column:
    """Round half up to cents and store as ``decimal(10,2)``."""
    return F.round(amount, 2).cast("decimal(10,2)")


def counter_fee(inst_type: Column, srl_no: Column) -> Column:
    fee = F.lit(COUNTER_FEE_BASE) + (srl_no % F.lit(COUNTER_FEE_MODULUS)).cast("decimal(10,0)") * F.lit(
        COUNTER_FEE_STEP
    )
    return F.when(inst_type == F.lit("Counter"), fee).otherwise(F.lit(Decimal("0.00"))).cast("decimal(10,2)")
