"""Seat inventory and pool occupancy.

A pool is (train_code, class_code, travel_date): the unit of seat inventory.
Every per-pool statistic is built from map-side partial aggregates (distinct
held seat numbers, status counts). A hot pool therefore contributes at most one
row per seat or status per map task to the shuffle, however many passengers it has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railbook.functions import columns as C
from railbook.sources.tables import Tables

POOL = ["train_code", "class_code", "travel_date"]


def pool_passengers(passengers: DataFrame, tickets: DataFrame, *cols: str) -> DataFrame:
    """Passengers with the pool of their ticket; passengers without a ticket are dropped."""
    t = tickets.select("pnr_no", "train_code", F.col("from_date").alias("travel_date"))
    keep = ["pnr_no", "class_code", *[c for c in cols if c not in ("pnr_no", "class_code")]]
    return passengers.select(*keep).join(t, "pnr_no")


def class_seats(classes: DataFrame) -> DataFrame:
    return classes.select(
        "class_code", F.coalesce("seat_per_coach", F.lit(0)).alias("seats"), "rac_limit"
    )


def held_seats(pooled: DataFrame, classes: DataFrame) -> DataFrame:
    """Distinct (pool, seat number) held by Confirmed passengers, within 1..seats of the class."""
    held = pooled.where(F.col("booking_status") == "Confirmed").select(
        *POOL, C.seat_number("seat_no").alias("seat_no")
    ).where(F.col("seat_no").isNotNull()).distinct()
    return held.join(class_seats(classes), "class_code").where(
        (F.col("seat_no") >= 1) & (F.col("seat_no") <= F.col("seats"))
    ).select(*POOL, "seat_no")


def pool_state(pooled: DataFrame, classes: DataFrame) -> DataFrame:
    """Per pool: seats, RAC limit, the held seat numbers and the RAC and waitlist counts, in one aggregate.

    ``held`` is the set of seat numbers 1..seats held by Confirmed passengers.
    Its size is bounded by the class's seat count, however many passengers the
    pool has, and it is collected partially on each map task before the shuffle.
    """
    confirmed = F.col("booking_status") == "Confirmed"
    agg = pooled.groupBy(*POOL).agg(
        F.collect_set(F.when(confirmed, C.seat_number("seat_no"))).alias("_held"),
        F.count_if(F.col("booking_status") == "RAC").alias("rac_count"),
        F.count_if(F.col("booking_status") == "Waitlist").alias("waitlist_count"),
    )
    cls = class_seats(classes)
    return agg.join(cls, "class_code", "left").select(
        *POOL,
        F.coalesce("seats", F.lit(0)).alias("seats"), "rac_limit",
        F.filter("_held", lambda x: (x >= 1) & (x <= F.coalesce(F.col("seats"), F.lit(0)))).alias("held"),
        "rac_count", "waitlist_count",
    )


def free_seat_list(seats: F.Column, held: F.Column, need: F.Column) -> F.Column:
    """The ``need`` lowest free seat numbers, ascending (fewer if the pool has fewer).

    The r-th free seat is at most r + (seats held), so only seats up to
    min(seats, need + held) are listed.
    """
    top = F.least(seats, need + F.size(held))
    return F.when(top >= 1, F.array_except(F.sequence(F.lit(1), top), held)).otherwise(
        F.array().cast("array<int>")
    )


def pools(pooled: DataFrame) -> DataFrame:
    return pooled.select(*POOL).distinct()


def inventory_of(pooled: DataFrame, classes: DataFrame) -> DataFrame:
    """Seats 1..seat_per_coach of every pool in ``pooled``: Booked where a Confirmed passenger holds it.

    Built from ``pool_state``: one aggregate per pool, then each pool's seats are
    generated with their status; no join of seat rows against held seats.
    """
    state = pool_state(pooled, classes).where(F.col("seats") > 0)
    seats = state.select(*POOL, "held", F.explode(F.sequence(F.lit(1), F.col("seats"))).alias("seat_no"))
    return seats.select(
        *POOL, "seat_no",
        F.when(F.array_contains("held", F.col("seat_no")), F.lit("Booked")).otherwise(F.lit("Available"))
        .alias("seat_status"),
    )


def refresh_seat_inventory(tables: Tables) -> DataFrame:
    """The inventory of every pool that has passengers, with seats of Confirmed passengers Booked."""
    pooled = pool_passengers(tables["passengers"], tables["tickets"], "booking_status", "seat_no")
    return inventory_of(pooled, tables.small("classes"))


def available_seats(tables: Tables, train_code: str | None = None, travel_date: dt.date | None = None,
                    class_code: str | None = None) -> DataFrame:
    """Free seats in seat order; filters on the pool reach the scans of passengers and tickets."""
    inv = C.only(refresh_seat_inventory(tables), train_code=train_code, travel_date=travel_date, class_code=class_code)
    inv = inv.where(F.col("seat_status") == "Available")
    return inv.select("train_code", "travel_date", "class_code", "seat_no", "seat_status").orderBy(
        "train_code", "travel_date", "class_code", "seat_no"
    )


def queue_counts(pooled: DataFrame) -> DataFrame:
    return pooled.groupBy(*POOL).agg(
        F.count_if(F.col("booking_status") == "RAC").alias("rac_count"),
        F.count_if(F.col("booking_status") == "Waitlist").alias("waitlist_count"),
    )


def pool_occupancy(tables: Tables) -> DataFrame:
    """Seats, free seats, RAC and waitlist counts of every pool with passengers."""
    pooled = pool_passengers(tables["passengers"], tables["tickets"], "booking_status", "seat_no")
    return pool_state(pooled, tables.small("classes")).select(
        *POOL, "seats", (F.col("seats") - F.size("held")).cast("bigint").alias("free_seats"),
        "rac_count", "waitlist_count",
    )


def pool_load_factor(tables: Tables) -> DataFrame:
    occ = pool_occupancy(tables).where(F.col("seats") > 0)
    agg = occ.groupBy("train_code", "travel_date").agg(
        F.sum("seats").cast("bigint").alias("seats"),
        F.sum(F.col("seats") - F.col("free_seats")).cast("bigint").alias("booked"),
    )
    return agg.withColumn("load_factor", F.col("booked").cast("double") / F.col("seats").cast("double"))


def class_load_factor(tables: Tables) -> DataFrame:
    """Per class and journey date: pools, seats, seats held, queue lengths and the share of seats held.

    Pools of classes with no seats are left out; queues count RAC and
    waitlisted passengers of the pools that remain.
    """
    occ = pool_occupancy(tables).where(F.col("seats") > 0)
    agg = occ.groupBy("class_code", "travel_date").agg(
        F.count("*").alias("pools"),
        F.sum("seats").cast("bigint").alias("seats"),
        F.sum(F.col("seats") - F.col("free_seats")).cast("bigint").alias("booked"),
        F.sum("rac_count").cast("bigint").alias("rac"),
        F.sum("waitlist_count").cast("bigint").alias("waitlisted"),
    )
    return agg.withColumn("load_factor", F.col("booked").cast("double") / F.col("seats").cast("double"))


def seat_double_bookings(tables: Tables) -> DataFrame:
    """Seats held by two or more live Confirmed passengers of one pool."""
    pooled = pool_passengers(tables["passengers"], tables["tickets"], "booking_status", "seat_no", "srl_no")
    live = pooled.where((F.col("booking_status") == "Confirmed") & F.col("seat_no").isNotNull()).withColumn(
        "seat_no", C.code("seat_no")
    )
    # Count holders first (a partial aggregate), then gather serial numbers only for the doubled seats.
    doubled = live.groupBy(*POOL, "seat_no").agg(F.count("*").alias("holders")).where(F.col("holders") >= 2)
    return live.join(doubled, [*POOL, "seat_no"], "left_semi").groupBy(*POOL, "seat_no").agg(
        F.count("*").alias("holders"), F.array_sort(F.collect_list("srl_no")).alias("srl_nos")
    )


# ---------------------------------------------------------------- the results stated in SQL (DuckDB)
# Independent statements of what the seat jobs above return, used to test them.

POOLED_PASSENGERS_CTE = """
pp AS (SELECT t.train_code, p.class_code, t.from_date AS travel_date, p.booking_status, p.seat_no, p.srl_no
       FROM passengers p JOIN tickets t ON t.pnr_no = p.pnr_no),
held AS (SELECT DISTINCT train_code, class_code, travel_date, try_cast(substr(trim(seat_no), 2) AS INTEGER) AS n
         FROM pp WHERE booking_status = 'Confirmed'),
inv AS (SELECT k.train_code, k.class_code, k.travel_date, CAST(s.n AS INTEGER) AS seat_no,
               CASE WHEN h.n IS NOT NULL THEN 'Booked' ELSE 'Available' END AS seat_status
        FROM (SELECT DISTINCT train_code, class_code, travel_date FROM pp) k
        JOIN classes c ON c.class_code = k.class_code AND c.seat_per_coach > 0
        CROSS JOIN LATERAL (SELECT unnest(range(1, c.seat_per_coach + 1)) AS n) s
        LEFT JOIN held h ON h.train_code = k.train_code AND h.class_code = k.class_code
                        AND h.travel_date = k.travel_date AND h.n = s.n),
occ AS (SELECT q.train_code, q.class_code, q.travel_date, CAST(coalesce(c.seat_per_coach, 0) AS INTEGER) AS seats,
               CAST(coalesce(c.seat_per_coach, 0)
                    - (SELECT count(*) FROM held h WHERE h.train_code = q.train_code AND h.class_code = q.class_code
                         AND h.travel_date = q.travel_date AND h.n BETWEEN 1 AND coalesce(c.seat_per_coach, 0))
                    AS BIGINT) AS free_seats,
               q.rac_count, q.waitlist_count
        FROM (SELECT train_code, class_code, travel_date,
                     CAST(count(*) FILTER (WHERE booking_status = 'RAC') AS BIGINT) AS rac_count,
                     CAST(count(*) FILTER (WHERE booking_status = 'Waitlist') AS BIGINT) AS waitlist_count
              FROM pp GROUP BY ALL) q
        LEFT JOIN classes c ON c.class_code = q.class_code)
"""

REFRESH_SEAT_INVENTORY_SQL = "WITH " + POOLED_PASSENGERS_CTE + "SELECT * FROM inv"

AVAILABLE_SEATS_SQL = "WITH " + POOLED_PASSENGERS_CTE + """
SELECT train_code, travel_date, class_code, seat_no, seat_status FROM inv WHERE seat_status = 'Available'
"""

POOL_OCCUPANCY_SQL = "WITH " + POOLED_PASSENGERS_CTE + "SELECT * FROM occ"

POOL_LOAD_FACTOR_SQL = "WITH " + POOLED_PASSENGERS_CTE + """
SELECT train_code, travel_date, CAST(sum(seats) AS BIGINT) AS seats, CAST(sum(seats - free_seats) AS BIGINT) AS booked,
       CAST(sum(seats - free_seats) AS DOUBLE) / CAST(sum(seats) AS DOUBLE) AS load_factor
FROM occ WHERE seats > 0 GROUP BY train_code, travel_date
"""

CLASS_LOAD_FACTOR_SQL = "WITH " + POOLED_PASSENGERS_CTE + """
SELECT class_code, travel_date, CAST(count(*) AS BIGINT) AS pools, CAST(sum(seats) AS BIGINT) AS seats,
       CAST(sum(seats - free_seats) AS BIGINT) AS booked, CAST(sum(rac_count) AS BIGINT) AS rac,
       CAST(sum(waitlist_count) AS BIGINT) AS waitlisted,
       CAST(sum(seats - free_seats) AS DOUBLE) / CAST(sum(seats) AS DOUBLE) AS load_factor
FROM occ WHERE seats > 0 GROUP BY class_code, travel_date
"""

SEAT_DOUBLE_BOOKINGS_SQL = "WITH " + POOLED_PASSENGERS_CTE + """
SELECT train_code, class_code, travel_date, upper(trim(seat_no)) AS seat_no, CAST(count(*) AS BIGINT) AS holders,
       list_sort(list(srl_no)) AS srl_nos
FROM pp WHERE booking_status = 'Confirmed' AND seat_no IS NOT NULL
GROUP BY train_code, class_code, travel_date, upper(trim(seat_no)) HAVING count(*) >= 2
"""
