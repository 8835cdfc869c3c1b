"""Small made-up tables for tests, built with the declared schemas."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from railbook.sources.schemas import SCHEMAS
from railbook.sources.tables import Tables

D = Decimal

# A made-up route: invented stop codes and km marks.
ROUTE = [("QAL", 0), ("QBE", 300), ("QCU", 520), ("QDO", 660), ("QFI", 910), ("QGA", 1010), ("QHO", 1090),
         ("QJI", 1150), ("QKU", 1280), ("QLE", 1400)]
TRAIN = "90417"

CLASSES = [
    ("C001", "1A", "First AC", 18, 10), ("C002", "2A", "Two Tier", 46, 10), ("C003", "3A", "Three Tier", 64, 10),
    ("C004", "SL", "Sleeper", 72, 10), ("C005", "CC", "Chair Car", 78, 10), ("C006", "EC", "Executive", 56, 10),
    ("C007", "2S", "Second Sitting", 108, 10), ("C008", "GN", "General", 90, None), ("C009", "FC", "First", 22, 10),
    ("C010", "EOG", "Power Car", 0, 10),
]


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def rail_tables(spark, **rows) -> Tables:
    """One train on ROUTE leaving 08:20, leg fares from the per-km rates, and the given extra rows."""
    from railbook.operators.fares import build_fare_table

    trains = [(TRAIN, "Made-up Mail", "08:20:00", "06:10:00", 1400, "Daily", 100)]
    stops = [(100 + i, TRAIN, code, code, km, None) for i, (code, km) in enumerate(ROUTE)]
    base = {
        "zones": [], "stations": [], "classes": CLASSES, "trains": trains, "stops": stops,
        "tickets": [], "passengers": [], "payments": [], "cancellations": [],
        "booking_requests": [], "cancel_requests": [],
    }
    base.update(rows)
    frames = {name: frame(spark, name, r) for name, r in base.items() if name != "fares"}
    if "fares" in rows:
        frames["fares"] = frame(spark, "fares", rows["fares"])
    else:
        frames["fares"] = build_fare_table(frames["stops"], frames["classes"], dt.date(2023, 6, 1), first_id=1)
    return Tables(spark, None, frames)


def request(seq, frm, to, cls, category="general", date=dt.date(2026, 4, 1), name="Pat Doe", age=30, sex="M",
            train=TRAIN, inst="Online"):
    return (seq, dt.datetime(2026, 1, 2, 0, 0) + dt.timedelta(seconds=seq), train, frm, to, date, name, age, sex,
            category, cls, "UPI", inst)
