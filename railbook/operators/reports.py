"""Reports over the reservation snapshot.

Large tables (tickets, passengers, payments, cancellations) meet on pnr_no, so
their joins shuffle once on that key and later joins on it reuse the
partitioning. Dimension tables join by broadcast after a size check.
Aggregates run partially on the map side before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railbook.functions import columns as C
from railbook.functions import rules
from railbook.operators import seats as seat_ops
from railbook.sources.tables import Tables

# busiest_route stated in SQL (DuckDB), used to test the DataFrame plan.
BUSIEST_ROUTE_SQL = """
SELECT t.from_station, t.to_station, CAST(count(*) AS BIGINT) AS passenger_count
FROM passengers p JOIN tickets t ON p.pnr_no = t.pnr_no
GROUP BY t.from_station, t.to_station
ORDER BY passenger_count DESC, t.from_station, t.to_station
LIMIT 1
"""


def route_counts(tickets: DataFrame, passengers: DataFrame) -> DataFrame:
    """Passengers per directed station pair as written on the ticket.

    Passengers are first counted per PNR (a map-side partial aggregate); the
    join then meets tickets on the same hash partitioning of pnr_no.
    """
    per_pnr = passengers.groupBy("pnr_no").agg(F.count("*").alias("n"))
    return (
        tickets.select("pnr_no", "from_station", "to_station")
        .join(per_pnr, "pnr_no")
        .groupBy("from_station", "to_station")
        .agg(F.sum("n").cast("bigint").alias("passenger_count"))
    )


def busiest_route(tables: Tables, k: int = 1) -> DataFrame:
    """The k directed station pairs with the most passengers of any status."""
    return route_counts(tables["tickets"], tables["passengers"]).orderBy(
        F.desc("passenger_count"), "from_station", "to_station"
    ).limit(k)


def approx_busiest_routes(tables: Tables, k: int = 10) -> DataFrame:
    """Top k station pairs by passenger count.

    The count per pair is a two-phase aggregate whose shuffle carries one row
    per (map task, pair), so it is exact at no extra cost; the top k is a
    per-partition top-k merged on the driver (TakeOrderedAndProject).
    """
    return busiest_route(tables, k)


def approx_distinct_travellers(tables: Tables) -> DataFrame:
    """Distinct passenger ids per train; a train whose passengers all lack an id gets 0.

    Counting each (train, id) once is exact and leaves no train's ids in one task.
    """
    rows = tables["passengers"].select("pnr_no", "passenger_id").join(tables["tickets"].select("pnr_no", "train_code"), "pnr_no")
    return rows.select("train_code", "passenger_id").distinct().groupBy("train_code").agg(F.count("passenger_id").alias("travellers"))


def fare_quantiles(tables: Tables, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile fare per class (relative rank error 1/accuracy)."""
    pax = tables["passengers"].where(F.col("fare").isNotNull())
    q = F.percentile_approx(F.col("fare").cast("double"), [0.5, 0.9], accuracy)
    return pax.groupBy("class_code").agg(F.count("*").alias("fares"), q.alias("q")).select(
        "class_code", "fares", F.col("q")[0].alias("median_fare"), F.col("q")[1].alias("p90_fare")
    )


def train_schedule(tables: Tables, train_code: str | None = None) -> DataFrame:
    stops = tables["stops"].select("train_code", "via_station_name", "km_from_origin", "reach_time", "details_id")
    trains = C.only(tables["trains"], train_code=train_code).select("train_code", "train_name", "start_time", "end_time")
    return trains.join(stops, "train_code", "left").select(
        "train_code", "train_name", "start_time", "end_time", "via_station_name", "km_from_origin", "reach_time",
        "details_id",
    ).orderBy("train_code", F.col("km_from_origin").asc_nulls_first(), "details_id")


def passenger_manifest(tables: Tables, train_code: str | None = None, from_date: dt.date | None = None) -> DataFrame:
    pax = tables["passengers"].where(F.col("booking_status") == "Confirmed")
    t = C.only(tables["tickets"], train_code=train_code, from_date=from_date).select("pnr_no", "train_code", "from_date")
    return pax.join(t, "pnr_no").select(
        "train_code", "from_date", "pnr_no", "passenger_id", "pax_name", "pax_age", "pax_sex", "category",
        "class_code", "seat_no", "booking_status", "waitlist_position", "srl_no",
    ).orderBy("train_code", "from_date", "class_code", "seat_no", "srl_no")


def waitlisted_passengers(tables: Tables, train_code: str | None = None, from_date: dt.date | None = None) -> DataFrame:
    pax = tables["passengers"].where(F.col("booking_status") == "Waitlist")
    t = C.only(tables["tickets"], train_code=train_code, from_date=from_date).select("pnr_no", "train_code", "from_station", "to_station", "from_date")
    return pax.join(t, "pnr_no").select(
        "train_code", "srl_no", "pax_name", "waitlist_position", "from_station", "to_station", "from_date"
    ).orderBy("train_code", F.col("waitlist_position").asc_nulls_last(), "srl_no")


def train_refund_breakdown(tables: Tables, train_code: str | None = None, from_date: dt.date | None = None) -> DataFrame:
    t = C.only(tables["tickets"], train_code=train_code, from_date=from_date).select("pnr_no", "train_code", "from_date")
    c = tables["cancellations"].select("cancellation_id", "pnr_no", "original_fare", "refund_amount")
    p = tables["passengers"].select("pnr_no", "srl_no", "pax_name")
    return t.join(c, "pnr_no").join(p, "pnr_no").select(
        "train_code", "from_date", "pnr_no", "cancellation_id", "srl_no", "pax_name", "original_fare",
        "refund_amount",
    ).orderBy("train_code", "from_date", "pnr_no", "cancellation_id", "srl_no")


def train_refund_total(tables: Tables, train_code: str | None = None, from_date: dt.date | None = None) -> DataFrame:
    t = C.only(tables["tickets"], train_code=train_code, from_date=from_date).select("pnr_no", "train_code", "from_date")
    c = tables["cancellations"].select("pnr_no", "refund_amount")
    return c.join(t, "pnr_no").groupBy("train_code", "from_date").agg(
        F.sum("refund_amount").cast("decimal(20,2)").alias("total_refund_amount")
    )


def revenue_rows(payments: DataFrame, passengers: DataFrame, tickets: DataFrame) -> DataFrame:
    """Each payment with the class of its payer and the train and date of its ticket.

    All three tables are joined on pnr_no first, so each is shuffled once on that key; the
    few passengers of a PNR are told apart by the serial number afterwards.
    """
    pay = payments.select("pnr_no", F.col("srl_no").alias("payer"), "pay_date", "amount")
    trips = tickets.select("pnr_no", "train_code", F.col("from_date").alias("travel_date"))
    return pay.join(trips, "pnr_no").join(passengers.select("pnr_no", "srl_no", "class_code"), "pnr_no").where(
        F.col("payer") == F.col("srl_no"))


def revenue_groups(payments: DataFrame, passengers: DataFrame, tickets: DataFrame, trains: DataFrame,
                   start: dt.date | None, end: dt.date | None) -> DataFrame:
    """(pay_date, payer's class_code, train_name, pnr_no, amount) rows of the payments in the period."""
    pay = payments
    if start is not None:
        pay = pay.where(F.col("pay_date") >= F.lit(start))
    if end is not None:
        pay = pay.where(F.col("pay_date") <= F.lit(end))
    return revenue_rows(pay, passengers, tickets).join(trains.select("train_code", "train_name"), "train_code").select(
        "pay_date", "class_code", "train_name", "pnr_no", "amount")


def finish_revenue_report(grouped: DataFrame) -> DataFrame:
    """Add the grand total to each group row and append the TOTAL row.

    ``grouped`` has one row per (payment_date, class_code, train_name) with
    daily_revenue and tickets_sold; it is small, so the one-row total is broadcast.
    """
    total = grouped.agg(
        F.sum("daily_revenue").cast("decimal(20,2)").alias("total_revenue_generated"),
        F.sum("tickets_sold").cast("bigint").alias("total_tickets"),
    )
    rows = grouped.crossJoin(F.broadcast(total.select("total_revenue_generated"))).select(
        "payment_date", "class_code", "train_name", "daily_revenue", "tickets_sold", "total_revenue_generated",
        F.lit(0).alias("_last"),
    )
    total_row = total.select(
        F.lit(None).cast("date").alias("payment_date"), F.lit("TOTAL").alias("class_code"),
        F.lit(None).cast("string").alias("train_name"),
        F.col("total_revenue_generated").alias("daily_revenue"),
        F.col("total_tickets").alias("tickets_sold"),
        "total_revenue_generated", F.lit(1).alias("_last"),
    )
    return rows.unionByName(total_row).orderBy(
        "_last", "payment_date", F.desc("daily_revenue"), "class_code", "train_name"
    ).drop("_last")


def revenue_report(tables: Tables, start: dt.date = dt.date(2026, 1, 1), end: dt.date = dt.date(2026, 12, 31)) -> DataFrame:
    rows = revenue_groups(
        tables["payments"], tables["passengers"], tables["tickets"], tables.small("trains"), start, end
    )
    grouped = rows.groupBy(
        F.col("pay_date").alias("payment_date"), "class_code", "train_name"
    ).agg(
        F.sum("amount").cast("decimal(20,2)").alias("daily_revenue"),
        F.countDistinct("pnr_no").cast("bigint").alias("tickets_sold"),
    )
    return finish_revenue_report(grouped)


def pnr_accounts(tables: Tables, pnr_no: str | None = None) -> DataFrame:
    """Fares, payments, refunds, the money kept and the balance of every ticket's PNR.

    Each table is summed per PNR before the join, so no amount is counted twice.
    """
    def summed(table: str, column: str, name: str) -> DataFrame:
        return tables[table].groupBy("pnr_no").agg(F.sum(column).cast("decimal(20,2)").alias(name))

    zero = F.lit(0).cast("decimal(20,2)")
    sums = {name: F.coalesce(name, zero) for name in ("fares", "paid", "refunded")}
    return (
        C.only(tables["tickets"], pnr_no=pnr_no).select("pnr_no")
        .join(summed("passengers", "fare", "fares"), "pnr_no", "left")
        .join(summed("payments", "amount", "paid"), "pnr_no", "left")
        .join(summed("cancellations", "refund_amount", "refunded"), "pnr_no", "left")
        .withColumns(sums)
        .select("pnr_no", "fares", "paid", "refunded", (F.col("paid") - F.col("refunded")).alias("kept"),
                (F.col("paid") - F.col("fares")).alias("balance"))
    )


def pool_revenue_by_class(tables: Tables) -> DataFrame:
    """Revenue, seats, seats held and load factor of every train, class and journey date.

    A payment counts in the class of the passenger it was charged to.
    """
    rows = revenue_rows(tables["payments"], tables["passengers"], tables["tickets"])
    revenue = rows.groupBy(*seat_ops.POOL).agg(F.sum("amount").cast("decimal(20,2)").alias("revenue"))
    booked = F.col("seats") - F.col("free_seats")
    return seat_ops.pool_occupancy(tables).join(revenue, seat_ops.POOL, "left").select(
        *seat_ops.POOL, F.coalesce("revenue", F.lit(0).cast("decimal(20,2)")).alias("revenue"), "seats",
        booked.alias("booked"), F.when(F.col("seats") > 0, booked.cast("double") / F.col("seats")).alias("load_factor"))


def cancellation_status(tables: Tables, pnr_no: str | None = None) -> DataFrame:
    c = C.only(tables["cancellations"], pnr_no=pnr_no)
    status = (
        F.when(F.col("refund_amount") == 0, F.lit("No Refund"))
        .when(F.col("refund_amount") == F.col("original_fare"), F.lit("Full Refund"))
        .otherwise(F.lit("Partial Refund"))
    )
    return c.select(
        "cancellation_id", "pnr_no", "cancellation_time", "original_fare", "refund_amount",
        status.alias("refund_status"),
    ).orderBy(F.desc("cancellation_time"), "cancellation_id")


def itemized_bill(tables: Tables, pnr_no: str | None = None) -> DataFrame:
    p = C.only(tables["passengers"], pnr_no=pnr_no).select("pnr_no", "srl_no", "pax_name", "class_code", "seat_no", "fare")
    pay = tables["payments"].select("pnr_no", F.col("amount").alias("payment_made"))
    c = tables["cancellations"].select("pnr_no", "refund_amount")
    fare = F.col("fare")
    service = fare * F.lit(rules.BILL_SERVICE_SHARE)
    convenience = fare * F.lit(rules.BILL_CONVENIENCE_SHARE)
    total = fare + service + convenience - F.coalesce(F.col("refund_amount"), F.lit(0).cast("decimal(10,2)"))
    return p.join(pay, "pnr_no", "left").join(c, "pnr_no", "left").select(
        "pnr_no", "srl_no", "pax_name", "class_code", "seat_no",
        (fare * F.lit(rules.BILL_BASE_SHARE)).cast("decimal(13,4)").alias("base_fare"),
        service.cast("decimal(13,4)").alias("service_charge"),
        convenience.cast("decimal(13,4)").alias("convenience_fee"),
        "payment_made", "refund_amount",
        total.cast("decimal(16,4)").alias("total_amount"),
    )


def _fare_periods(fares: DataFrame, classes: DataFrame) -> DataFrame:
    """Non-overlapping validity periods per (train, class code, from_km, to_km), each with its lowest band id.

    Bands of one key may overlap in time. Splitting the timeline at every band
    boundary gives periods in which the lowest covering id is fixed, so a
    ticket's journey date matches at most one period and the large side of the
    join needs no regrouping.
    """
    f = fares.join(classes.select("class_id", "class_code"), "class_id").select(
        "train_code", "class_code", "from_km", "to_km", "from_date", "to_date", "train_fare_id", "fare"
    )
    key = ["train_code", "class_code", "from_km", "to_km"]
    bounds = f.select(*key, F.col("from_date").alias("b")).unionByName(
        f.select(*key, F.date_add("to_date", 1).alias("b"))
    ).distinct()
    w = Window.partitionBy(*key).orderBy("b")
    periods = bounds.withColumn("e", F.lead("b").over(w)).where(F.col("e").isNotNull()).select(
        *key, F.col("b").alias("p_from"), F.date_sub("e", 1).alias("p_to")
    )
    cover = periods.join(f, key).where((F.col("from_date") <= F.col("p_from")) & (F.col("to_date") >= F.col("p_to")))
    return cover.groupBy(*key, "p_from", "p_to").agg(F.min(F.struct("train_fare_id", "fare")).alias("band")).select(
        *key, "p_from", "p_to", F.col("band.fare").alias("fare_from_table")
    )


def pnr_status(tables: Tables, pnr_no: str | None = None, train_code: str | None = None, from_date: dt.date | None = None) -> DataFrame:
    """Every PNR with its train, passengers (seat status, listed fare) and cancellation records.

    With filters, only the train runs of the chosen tickets are searched for held seats.
    """
    named = tables["tickets"].join(tables.small("trains").select("train_code", "train_name"), "train_code")
    t = C.only(named, pnr_no=pnr_no, train_code=train_code, from_date=from_date)
    p = tables["passengers"].select(
        "pnr_no", "srl_no", "pax_name", "pax_age", "pax_sex", "category", "class_code", "seat_no", "fare",
        "booking_status", "waitlist_position",
    )
    c = tables["cancellations"].select("pnr_no", "cancellation_time", "original_fare", "refund_amount")
    ticketed = t.join(p, "pnr_no", "left")
    rows = ticketed.join(c, "pnr_no", "left")
    # A seat of a chosen PNR can also be held by a passenger of another one.
    if pnr_no is not None:
        runs = C.only(tables["tickets"], pnr_no=pnr_no).select("train_code", "from_date").distinct()
        ticketed = named.join(runs, ["train_code", "from_date"], "left_semi").join(p, "pnr_no")
    # A passenger's pool always exists in the inventory when its class has seats, so the
    # seat's status follows from the held seats alone: no need to expand every pool. The
    # held seats come from the same ticket-passenger rows, so the join's shuffle is reused
    # (pools of trains missing from the trains table never reach the output).
    classes = tables.small("classes")
    held = seat_ops.held_seats(
        ticketed.select("train_code", "class_code", F.col("from_date").alias("travel_date"), "booking_status",
                        "seat_no"),
        classes,
    ).select(
        "train_code", "class_code", F.col("travel_date").alias("from_date"), F.col("seat_no").alias("_seat"),
        F.lit(True).alias("_held"),
    )
    periods = tables.lookup("fare_periods", lambda: _fare_periods(tables["fares"], tables["classes"]))
    cls = seat_ops.class_seats(classes).select("class_code", "seats")
    # Rows without a seat number get one that no seat has, so that they spread over all tasks of the join.
    no_seat = -1 - F.pmod(F.hash("pnr_no"), F.lit(10_000))
    with_seat = (
        rows.withColumn("_seat", F.coalesce(C.seat_number("seat_no"), no_seat))
        .join(cls, "class_code", "left")
        .join(held, ["train_code", "class_code", "from_date", "_seat"], "left")
        .withColumn(
            "seat_status",
            F.when((F.col("_seat") >= 1) & (F.col("_seat") <= F.col("seats")),
                   F.when(F.col("_held"), F.lit("Booked")).otherwise(F.lit("Available"))),
        )
    )
    r, f = with_seat.alias("r"), periods.alias("f")
    cond = (
        (F.col("r.train_code") == F.col("f.train_code")) & (F.col("r.class_code") == F.col("f.class_code"))
        & (F.col("r.from_km") == F.col("f.from_km")) & (F.col("r.to_km") == F.col("f.to_km"))
        & (F.col("r.from_date") >= F.col("f.p_from")) & (F.col("r.from_date") <= F.col("f.p_to"))
    )
    out = r.join(f, cond, "left")
    return out.select(
        "r.pnr_no", "r.train_code", "r.train_name", "r.from_station", "r.to_station", "r.from_date", "r.to_date",
        "r.srl_no", "r.pax_name", "r.pax_age", "r.pax_sex", "r.category", "r.class_code", "r.seat_no", "r.fare",
        "r.booking_status", "r.waitlist_position", "f.fare_from_table", "r.seat_status", "r.cancellation_time",
        "r.original_fare", "r.refund_amount",
    )


# ---------------------------------------------------------------- the results stated in SQL (DuckDB)
# Independent statements of what the reports above return, used to test them.

TRAIN_SCHEDULE_SQL = """
SELECT t.train_code, t.train_name, t.start_time, t.end_time, s.via_station_name, s.km_from_origin, s.reach_time,
       s.details_id
FROM trains t LEFT JOIN stops s ON s.train_code = t.train_code
"""

PASSENGER_MANIFEST_SQL = """
SELECT t.train_code, t.from_date, p.pnr_no, p.passenger_id, p.pax_name, p.pax_age, p.pax_sex, p.category,
       p.class_code, p.seat_no, p.booking_status, p.waitlist_position, p.srl_no
FROM passengers p JOIN tickets t ON t.pnr_no = p.pnr_no
WHERE p.booking_status = 'Confirmed'
"""

WAITLISTED_PASSENGERS_SQL = """
SELECT t.train_code, p.srl_no, p.pax_name, p.waitlist_position, t.from_station, t.to_station, t.from_date
FROM passengers p JOIN tickets t ON t.pnr_no = p.pnr_no
WHERE p.booking_status = 'Waitlist'
"""

TRAIN_REFUND_BREAKDOWN_SQL = """
SELECT t.train_code, t.from_date, t.pnr_no, c.cancellation_id, p.srl_no, p.pax_name, c.original_fare, c.refund_amount
FROM tickets t JOIN cancellations c ON c.pnr_no = t.pnr_no JOIN passengers p ON p.pnr_no = t.pnr_no
"""

TRAIN_REFUND_TOTAL_SQL = """
SELECT t.train_code, t.from_date, CAST(sum(c.refund_amount) AS DECIMAL(20,2)) AS total_refund_amount
FROM cancellations c JOIN tickets t ON t.pnr_no = c.pnr_no
GROUP BY t.train_code, t.from_date
"""

REVENUE_REPORT_SQL = """
WITH g AS (
  SELECT pay.pay_date AS payment_date, p.class_code, tr.train_name,
         CAST(sum(pay.amount) AS DECIMAL(20,2)) AS daily_revenue, CAST(count(DISTINCT pay.pnr_no) AS BIGINT) AS tickets_sold
  FROM payments pay
  JOIN passengers p ON p.pnr_no = pay.pnr_no AND p.srl_no = pay.srl_no
  JOIN tickets t ON t.pnr_no = pay.pnr_no
  JOIN trains tr ON tr.train_code = t.train_code
  WHERE pay.pay_date BETWEEN DATE '2026-01-01' AND DATE '2026-12-31'
  GROUP BY pay.pay_date, p.class_code, tr.train_name),
tot AS (SELECT CAST(sum(daily_revenue) AS DECIMAL(20,2)) AS total, CAST(sum(tickets_sold) AS BIGINT) AS sold FROM g)
SELECT g.payment_date, g.class_code, g.train_name, g.daily_revenue, g.tickets_sold, tot.total AS total_revenue_generated
FROM g CROSS JOIN tot
UNION ALL
SELECT CAST(NULL AS DATE), 'TOTAL', CAST(NULL AS VARCHAR), tot.total, tot.sold, tot.total FROM tot
"""

CANCELLATION_STATUS_SQL = """
SELECT cancellation_id, pnr_no, cancellation_time, original_fare, refund_amount,
       CASE WHEN refund_amount = 0 THEN 'No Refund' WHEN refund_amount = original_fare THEN 'Full Refund'
            ELSE 'Partial Refund' END AS refund_status
FROM cancellations
"""

ITEMIZED_BILL_SQL = """
SELECT p.pnr_no, p.srl_no, p.pax_name, p.class_code, p.seat_no,
       CAST(p.fare * 0.85 AS DECIMAL(13,4)) AS base_fare, CAST(p.fare * 0.10 AS DECIMAL(13,4)) AS service_charge,
       CAST(p.fare * 0.05 AS DECIMAL(13,4)) AS convenience_fee, pay.amount AS payment_made, c.refund_amount,
       CAST(p.fare + p.fare * 0.10 + p.fare * 0.05 - coalesce(c.refund_amount, 0) AS DECIMAL(16,4)) AS total_amount
FROM passengers p LEFT JOIN payments pay ON pay.pnr_no = p.pnr_no LEFT JOIN cancellations c ON c.pnr_no = p.pnr_no
"""

APPROX_DISTINCT_TRAVELLERS_SQL = """
SELECT t.train_code, CAST(count(DISTINCT p.passenger_id) AS BIGINT) AS travellers
FROM passengers p JOIN tickets t ON t.pnr_no = p.pnr_no
GROUP BY t.train_code
"""

PNR_STATUS_SQL = """
WITH pooled AS (
  SELECT t.train_code, p.class_code, t.from_date, try_cast(substr(trim(p.seat_no), 2) AS INTEGER) AS n
  FROM passengers p JOIN tickets t ON t.pnr_no = p.pnr_no WHERE p.booking_status = 'Confirmed'),
inv AS (
  SELECT k.train_code, k.class_code, k.from_date, s.n AS seat_no,
         CASE WHEN EXISTS (SELECT 1 FROM pooled h WHERE h.train_code = k.train_code AND h.class_code = k.class_code
                             AND h.from_date = k.from_date AND h.n = s.n) THEN 'Booked' ELSE 'Available' END AS seat_status
  FROM (SELECT DISTINCT t.train_code, p.class_code, t.from_date FROM passengers p JOIN tickets t ON t.pnr_no = p.pnr_no) k
  JOIN classes c ON c.class_code = k.class_code AND c.seat_per_coach > 0
  CROSS JOIN LATERAL (SELECT unnest(range(1, c.seat_per_coach + 1)) AS n) s),
band AS (
  SELECT t.pnr_no, p.srl_no, f.fare,
         row_number() OVER (PARTITION BY t.pnr_no, p.srl_no ORDER BY f.train_fare_id) AS rn
  FROM tickets t JOIN passengers p ON p.pnr_no = t.pnr_no
  JOIN classes c ON c.class_code = p.class_code
  JOIN fares f ON f.train_code = t.train_code AND f.class_id = c.class_id AND f.from_km = t.from_km
              AND f.to_km = t.to_km AND t.from_date BETWEEN f.from_date AND f.to_date)
SELECT t.pnr_no, t.train_code, tr.train_name, t.from_station, t.to_station, t.from_date, t.to_date,
       p.srl_no, p.pax_name, p.pax_age, p.pax_sex, p.category, p.class_code, p.seat_no, p.fare, p.booking_status,
       p.waitlist_position, b.fare AS fare_from_table, inv.seat_status, c.cancellation_time, c.original_fare,
       c.refund_amount
FROM tickets t JOIN trains tr ON tr.train_code = t.train_code
LEFT JOIN passengers p ON p.pnr_no = t.pnr_no
LEFT JOIN cancellations c ON c.pnr_no = t.pnr_no
LEFT JOIN band b ON b.pnr_no = t.pnr_no AND b.srl_no = p.srl_no AND b.rn = 1
LEFT JOIN inv ON inv.train_code = t.train_code AND inv.class_code = p.class_code AND inv.from_date = t.from_date
             AND inv.seat_no = try_cast(substr(trim(p.seat_no), 2) AS INTEGER)
"""

PNR_ACCOUNTS_SQL = """
SELECT t.pnr_no, CAST(f AS DECIMAL(20,2)) AS fares, CAST(p AS DECIMAL(20,2)) AS paid, CAST(r AS DECIMAL(20,2)) AS refunded,
       CAST(p - r AS DECIMAL(21,2)) AS kept, CAST(p - f AS DECIMAL(21,2)) AS balance
FROM (SELECT pnr_no, coalesce((SELECT sum(fare) FROM passengers x WHERE x.pnr_no = tickets.pnr_no), 0) AS f,
             coalesce((SELECT sum(amount) FROM payments x WHERE x.pnr_no = tickets.pnr_no), 0) AS p,
             coalesce((SELECT sum(refund_amount) FROM cancellations x WHERE x.pnr_no = tickets.pnr_no), 0) AS r
      FROM tickets) t
"""

POOL_REVENUE_BY_CLASS_SQL = "WITH " + seat_ops.POOLED_PASSENGERS_CTE + """,
rev AS (SELECT pp.train_code, pp.class_code, pp.travel_date, sum(y.amount) AS revenue
        FROM payments y JOIN passengers p ON p.pnr_no = y.pnr_no AND p.srl_no = y.srl_no JOIN pp ON pp.srl_no = p.srl_no
        GROUP BY ALL)
SELECT train_code, class_code, travel_date, CAST(coalesce(revenue, 0) AS DECIMAL(20,2)) AS revenue, seats,
       seats - free_seats AS booked, CASE WHEN seats > 0 THEN CAST(seats - free_seats AS DOUBLE) / seats END AS load_factor
FROM occ LEFT JOIN rev USING (train_code, class_code, travel_date)
"""
