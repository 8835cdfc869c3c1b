"""How the network is used: crowded legs, station traffic, connections and alternatives to full trains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railbook.functions import columns as C
from railbook.operators import booking as booking_ops
from railbook.operators import fares as fare_ops
from railbook.operators import seats as seat_ops
from railbook.session import shared_dir
from railbook.sources.tables import Tables, bounded_broadcast

POOL = seat_ops.POOL


def leg_load(tables: Tables) -> DataFrame:
    """Confirmed travellers on board and seats on every leg of every train run and class.

    Travellers are first counted per run, class and journey. What meets the legs is then
    bounded by the network and the calendar, however many passengers a run has.
    """
    tickets = tables["tickets"].where("from_km IS NOT NULL AND to_km IS NOT NULL").select(
        "pnr_no", "train_code", F.col("from_date").alias("travel_date"), F.col("from_km").alias("on_km"),
        F.col("to_km").alias("off_km"))
    confirmed = tables["passengers"].where(F.col("booking_status") == "Confirmed").select("pnr_no", "class_code")
    journeys = confirmed.join(tickets, "pnr_no").groupBy(*POOL, "on_km", "off_km").agg(F.count("*").alias("n"))
    legs = bounded_broadcast(fare_ops.route_legs(tables["stops"])).drop("distance")
    aboard = (F.col("on_km") <= F.col("from_km")) & (F.col("off_km") >= F.col("to_km"))
    loads = journeys.join(legs, "train_code").groupBy(*POOL, "from_km", "to_km").agg(
        F.sum(F.when(aboard, F.col("n")).otherwise(0)).alias("on_board"))
    seats = seat_ops.class_seats(tables.small("classes")).select("class_code", "seats")
    return loads.join(seats, "class_code", "left").withColumn("seats", F.coalesce("seats", F.lit(0))).select(
        *POOL, "from_km", "to_km", "on_board", "seats",
        F.when(F.col("seats") > 0, F.col("on_board").cast("double") / F.col("seats")).alias("load"))


def station_traffic(tables: Tables) -> DataFrame:
    """Confirmed passengers boarding and leaving per station and day, with the station's name and zone."""
    travellers = tables["passengers"].where(F.col("booking_status") == "Confirmed").groupBy("pnr_no").agg(
        F.count("*").alias("n"))
    none = F.lit(0).cast("bigint")
    ends = F.inline(F.array(
        F.struct(C.code("from_station").alias("station_code"), F.col("from_date").alias("day"),
                 F.col("n").alias("boarding"), none.alias("leaving")),
        F.struct(C.code("to_station").alias("station_code"), F.col("to_date").alias("day"),
                 none.alias("boarding"), F.col("n").alias("leaving"))))
    traffic = tables["tickets"].join(travellers, "pnr_no").select(ends).groupBy("station_code", "day").agg(
        F.sum("boarding").alias("boarding"), F.sum("leaving").alias("leaving"))
    # Two stations can share a code: the one with the lowest id gives the name.
    named = tables["stations"].groupBy(C.code("station_code").alias("station_code")).agg(
        F.min_by(F.struct("station_name", "zone_id"), "station_id").alias("s"))
    named = named.join(tables["zones"].select(F.col("zone_id").alias("_zone"), "zone_name"),
                       F.col("s.zone_id") == F.col("_zone"), "left")
    return traffic.join(bounded_broadcast(named), "station_code", "left").select(
        "station_code", "day", F.col("s.station_name").alias("station_name"), "zone_name", "boarding", "leaving")


def fewest_changes(tables: Tables) -> DataFrame:
    """The fewest trains from each station to each other one that can be reached.

    Each round adds one ride to the chains found in the last one and keeps only pairs not
    linked before, until there are none. Pairs are bounded by the square of the stations.
    """
    shared_dir(tables.spark)
    rides = fare_ops.station_pairs(tables["stops"]).where("from_code <> to_code").select(
        F.col("from_code").alias("from_station"), F.col("to_code").alias("to_station")).distinct().checkpoint()
    onward = rides.toDF("to_station", "next_station")
    latest = rides.withColumn("trains", F.lit(1))
    linked = latest
    trains = 1
    while not latest.isEmpty():
        trains += 1
        longer = latest.join(onward, "to_station").where("from_station <> next_station").select(
            "from_station", F.col("next_station").alias("to_station")).distinct()
        latest = longer.join(linked, ["from_station", "to_station"], "left_anti").withColumn(
            "trains", F.lit(trains)).checkpoint()
        linked = linked.unionByName(latest)
    return linked


def alternative_trains(tables: Tables) -> DataFrame:
    """Other trains with free seats for the calls that got no confirmed seat.

    Seats are counted after the whole table of calls has been booked. Calls with invalid
    passenger data are left out: another train would reject them as well.
    """
    batch = booking_ops.BookingBatch(tables)
    confirmed = batch.issued().where(F.col("booking_status") == "Confirmed").select(
        "train_code", "class_code", F.col("from_date").alias("travel_date"), "booking_status", "seat_no")
    pooled = seat_ops.pool_passengers(tables["passengers"], tables["tickets"], "booking_status", "seat_no")
    classes = tables.small("classes")
    # One row per pool: its number follows the timetable and the calendar, not the traffic.
    free = bounded_broadcast(seat_ops.pool_state(pooled.select(confirmed.columns).unionByName(confirmed), classes).select(
        *POOL, (F.col("seats") - F.size("held")).cast("bigint").alias("_free")).checkpoint())

    seated = batch.allocation().where(F.col("booking_status") == "Confirmed").select("request_seq")
    invalid = F.coalesce(F.col("reject_reason") == booking_ops.REJECT_BAD_PASSENGER, F.lit(False))
    unserved = batch.priced().where(~invalid).join(seated, "request_seq", "left_anti").select(
        "request_seq", F.col("train_code").alias("_full"), "from_code", "to_code",
        F.col("class_code_n").alias("class_code"), F.col("from_date").alias("travel_date"))
    routes = fare_ops.route_pairs(tables).select("train_code", "from_code", "to_code", "from_km", "to_km").join(
        tables.small("trains").select("train_code"), "train_code", "left_semi")
    seats = seat_ops.class_seats(classes).select("class_code", F.col("seats").cast("bigint").alias("_seats"))
    return (
        unserved.join(bounded_broadcast(routes), ["from_code", "to_code"])
        .where(~F.col("train_code").eqNullSafe(F.col("_full")))
        .join(seats, "class_code").join(free, POOL, "left")
        .select("request_seq", "train_code", "from_km", "to_km", F.coalesce("_free", "_seats").alias("free_seats"))
        .where("free_seats > 0")
    )


# ---------------------------------------------------------------- the results stated in SQL (DuckDB)
# Independent statements of what the jobs above return, used to test them.

LEG_LOAD_SQL = """
WITH m AS (SELECT DISTINCT train_code, km_from_origin AS km FROM stops WHERE km_from_origin IS NOT NULL),
legs AS (SELECT a.train_code, a.km AS from_km, min(b.km) AS to_km
         FROM m a JOIN m b ON a.train_code = b.train_code AND b.km > a.km GROUP BY ALL),
tr AS (SELECT t.train_code, p.class_code, t.from_date AS travel_date, t.from_km AS f, t.to_km AS t
       FROM passengers p JOIN tickets t USING (pnr_no)
       WHERE p.booking_status = 'Confirmed' AND t.from_km IS NOT NULL AND t.to_km IS NOT NULL),
g AS (SELECT r.train_code, r.class_code, r.travel_date, legs.from_km, legs.to_km,
             (SELECT count(*) FROM tr WHERE tr.train_code = r.train_code AND tr.class_code = r.class_code
                AND tr.travel_date = r.travel_date AND tr.f <= legs.from_km AND tr.t >= legs.to_km) AS on_board
      FROM (SELECT DISTINCT train_code, class_code, travel_date FROM tr) r JOIN legs USING (train_code))
SELECT g.*, CAST(coalesce(c.seat_per_coach, 0) AS INTEGER) AS seats,
       CASE WHEN c.seat_per_coach > 0 THEN CAST(on_board AS DOUBLE) / c.seat_per_coach END AS load
FROM g LEFT JOIN classes c USING (class_code)
"""

STATION_TRAFFIC_SQL = """
WITH p AS (SELECT t.* FROM passengers p JOIN tickets t USING (pnr_no) WHERE p.booking_status = 'Confirmed'),
b AS (SELECT upper(trim(from_station)) AS code, from_date AS day, count(*) AS n FROM p GROUP BY ALL),
l AS (SELECT upper(trim(to_station)) AS code, to_date AS day, count(*) AS n FROM p GROUP BY ALL),
s AS (SELECT upper(trim(station_code)) AS code, station_name, zone_id FROM stations
      QUALIFY row_number() OVER (PARTITION BY upper(trim(station_code)) ORDER BY station_id) = 1)
SELECT code AS station_code, day, s.station_name, z.zone_name, coalesce(b.n, 0) AS boarding, coalesce(l.n, 0) AS leaving
FROM b FULL JOIN l USING (code, day) LEFT JOIN s USING (code) LEFT JOIN zones z ON z.zone_id = s.zone_id
"""

ALTERNATIVE_TRAINS_SQL = "WITH " + booking_ops.BOOKING_CTE + """,
taken AS (SELECT train_code, class_code, travel_date, n FROM held
          UNION SELECT train_code, class_code, from_date, CAST(substr(seat_no, 2) AS INTEGER) FROM issued
          WHERE booking_status = 'Confirmed'),
want AS (SELECT jr.request_seq, jr.train_code AS own, jr.fc, jr.tc, jr.cc, r.from_date
         FROM journey jr JOIN reasons r USING (request_seq) LEFT JOIN issued i USING (request_seq)
         WHERE r.reject_reason IS DISTINCT FROM 'Invalid passenger data'
           AND i.booking_status IS DISTINCT FROM 'Confirmed'),
origin AS (SELECT a.train_code, a.code AS fc, b.code AS tc, min(a.km) AS from_km
           FROM st a JOIN st b ON a.train_code = b.train_code AND b.km > a.km JOIN trains t ON t.train_code = a.train_code
           GROUP BY ALL),
marks AS (SELECT o.*, (SELECT min(b.km) FROM st b WHERE b.train_code = o.train_code AND b.code = o.tc
                         AND b.km > o.from_km) AS to_km FROM origin o),
used AS (SELECT t.train_code, t.class_code, t.travel_date, count(*) AS n
         FROM taken t JOIN classes c USING (class_code) WHERE t.n BETWEEN 1 AND c.seat_per_coach GROUP BY ALL)
SELECT w.request_seq, m.train_code, m.from_km, m.to_km, CAST(c.seat_per_coach - coalesce(u.n, 0) AS BIGINT) AS free_seats
FROM want w JOIN marks m ON m.fc = w.fc AND m.tc = w.tc AND m.train_code <> w.own
JOIN classes c ON c.class_code = w.cc
LEFT JOIN used u ON u.train_code = m.train_code AND u.class_code = w.cc AND u.travel_date = w.from_date
WHERE c.seat_per_coach - coalesce(u.n, 0) > 0
"""
