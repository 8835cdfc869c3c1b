"""Declared schemas of the reservation tables.

Every table is read with these types; nothing is inferred from the files.
Money is ``decimal(10,2)``; clock times are ``HH:mm:ss`` strings that wrap at
midnight; timestamps are wall-clock values without a zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, I, L, D, TS = T.StringType(), T.IntegerType(), T.LongType(), T.DateType(), T.TimestampNTZType()

SCHEMAS: dict[str, T.StructType] = {
    "zones": _schema(("zone_id", S), ("zone_name", S), ("zone_code", S)),
    "stations": _schema(("station_id", S), ("station_code", S), ("station_name", S), ("zone_id", S)),
    "classes": _schema(
        ("class_id", S), ("class_code", S), ("class_name", S), ("seat_per_coach", I), ("rac_limit", I)
    ),
    "trains": _schema(
        ("train_code", S), ("train_name", S), ("start_time", S), ("end_time", S), ("distance", I),
        ("frequency", S), ("waitlist_limit", I),
    ),
    "stops": _schema(
        ("details_id", L), ("train_code", S), ("via_station_code", S), ("via_station_name", S),
        ("km_from_origin", I), ("reach_time", S),
    ),
    "fares": _schema(
        ("train_fare_id", L), ("train_code", S), ("class_id", S), ("from_km", I), ("to_km", I),
        ("from_date", D), ("to_date", D), ("fare", MONEY),
    ),
    "tickets": _schema(
        ("pnr_no", S), ("train_code", S), ("from_station", S), ("to_station", S), ("from_km", I),
        ("to_km", I), ("from_date", D), ("to_date", D),
    ),
    "passengers": _schema(
        ("srl_no", L), ("pnr_no", S), ("pax_name", S), ("pax_age", I), ("category", S), ("pax_sex", S),
        ("class_code", S), ("seat_no", S), ("fare", MONEY), ("booking_status", S),
        ("waitlist_position", I), ("passenger_id", S),
    ),
    "payments": _schema(
        ("payment_id", L), ("pnr_no", S), ("srl_no", L), ("pay_date", D), ("pay_mode", S),
        ("amount", MONEY), ("inst_type", S), ("inst_amt", MONEY),
    ),
    "cancellations": _schema(
        ("cancellation_id", L), ("pnr_no", S), ("cancellation_time", TS), ("original_fare", MONEY),
        ("refund_amount", MONEY),
    ),
    "booking_requests": _schema(
        ("request_seq", L), ("request_time", TS), ("train_code", S), ("from_station", S),
        ("to_station", S), ("from_date", D), ("pax_name", S), ("pax_age", I), ("pax_sex", S),
        ("category", S), ("class_code", S), ("pay_mode", S), ("inst_type", S),
    ),
    "cancel_requests": _schema(("request_seq", L), ("pnr_no", S), ("cancellation_time", TS)),
    # Inputs that single jobs add: travellers per ticket, and the secret of each passenger.
    "party_sizes": _schema(("pnr_no", S), ("party_size", I)),
    "login_secrets": _schema(("srl_no", L), ("secret", S)),
    # Derived tables that jobs publish.
    "seats": _schema(
        ("train_code", S), ("class_code", S), ("travel_date", D), ("seat_no", I), ("seat_status", S)
    ),
    "logins": _schema(("login_id", S), ("password", S), ("passenger_id", S)),
    "receipts": _schema(
        ("request_seq", L), ("pnr_number", S), ("train_code", S), ("train_name", S), ("from_station", S),
        ("to_station", S), ("journey_date", D), ("total_fare", MONEY), ("passenger_count", I), ("passenger_id", S),
        ("seat_number", S), ("booking_status", S), ("waitlist_position", I), ("status_message", S),
    ),
    "refund_quotes": _schema(("pnr_no", S), ("refundable_amt", MONEY), ("cancellation_time", TS)),
}

# The twelve tables a reservation snapshot is loaded from.
SOURCE_TABLES = (
    "zones", "stations", "classes", "trains", "stops", "fares", "tickets", "passengers",
    "payments", "cancellations", "booking_requests", "cancel_requests",
)

# Tables whose size is fixed by the network and the tariff, not by traffic.
DIMENSION_TABLES = ("zones", "stations", "classes", "trains", "stops", "fares")

# Maximum declared string lengths, checked by the domain audit.
MAX_LENGTHS = {
    "pnr_no": 15, "pax_name": 100, "category": 20, "class_code": 15, "seat_no": 10,
    "passenger_id": 15, "train_code": 10, "from_station": 50, "to_station": 50,
    "via_station_code": 10,
}


def key_column(table: str) -> str:
    """The first column of a table, which is its declared primary key."""
    return SCHEMAS[table].fields[0].name
