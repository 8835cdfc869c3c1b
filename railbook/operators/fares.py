"""Routes, tariff bands and fare quotes.

Design: everything that depends only on the network and the tariff (legs,
station pairs of a route, the best band for each pair and class) is computed on
the dimension tables, whose size is fixed. The resulting lookups are broadcast
after a size check, and each large table (requests, tickets) then needs one
broadcast hash join: requests are never shuffled to be priced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railbook.functions import columns as C
from railbook.functions import rules
from railbook.functions.ordering import consecutive_ids
from railbook.sources.tables import Tables, bounded_broadcast, distinct_calls


# ---------------------------------------------------------------- routes

def route_legs(stops: DataFrame) -> DataFrame:
    """Each distinct km mark of a train paired with the next greater one."""
    marks = stops.where(F.col("km_from_origin").isNotNull()).select(
        "train_code", F.col("km_from_origin").alias("from_km")
    ).distinct()
    w = Window.partitionBy("train_code").orderBy("from_km")
    return (
        marks.withColumn("to_km", F.lead("from_km").over(w))
        .where(F.col("to_km").isNotNull())
        .withColumn("distance", F.col("to_km") - F.col("from_km"))
        .select("train_code", "from_km", "to_km", "distance")
    )


def station_pairs(stops: DataFrame) -> DataFrame:
    """Every ordered pair of station codes on a route that can be travelled forward.

    from_km is the lowest km of a stop at the origin code that has a stop at the
    destination code further on; to_km is the lowest such destination km.
    Codes are trimmed and upper-cased. Size: at most (stops per train)^2 per train.
    """
    s = stops.where(F.col("km_from_origin").isNotNull()).select(
        "train_code", C.code("via_station_code").alias("code"), F.col("km_from_origin").alias("km")
    ).distinct()
    a, b = s.alias("a"), s.alias("b")
    pairs = a.join(b, (F.col("a.train_code") == F.col("b.train_code")) & (F.col("b.km") > F.col("a.km")))
    best = pairs.groupBy(
        F.col("a.train_code").alias("train_code"),
        F.col("a.code").alias("from_code"),
        F.col("b.code").alias("to_code"),
    ).agg(F.min(F.struct(F.col("a.km").alias("f"), F.col("b.km").alias("t"))).alias("j"))
    return best.select(
        "train_code", "from_code", "to_code",
        F.col("j.f").alias("from_km"), F.col("j.t").alias("to_km"),
        (F.col("j.t") - F.col("j.f")).alias("distance"),
    )


def route_pairs(tables: Tables) -> DataFrame:
    """``station_pairs`` of the snapshot's stops, built once and broadcast after a size check."""
    return tables.lookup("station_pairs", lambda: station_pairs(tables["stops"]))


def resolve_journey(requests: DataFrame, stops: DataFrame) -> DataFrame:
    """Locate both stations of each request on its train; distance is null when it cannot be travelled."""
    pairs = bounded_broadcast(station_pairs(stops))
    req = requests.select(
        "request_seq", "train_code",
        C.code("from_station").alias("from_code"), C.code("to_station").alias("to_code"),
    )
    return req.join(pairs, ["train_code", "from_code", "to_code"], "left").select(
        "request_seq", "from_km", "to_km", "distance"
    )


# ---------------------------------------------------------------- bands

def _bands(fares: DataFrame) -> DataFrame:
    return fares.select(
        "train_code", "class_id",
        F.col("from_km").alias("band_from"), F.col("to_km").alias("band_to"),
        "train_fare_id", "fare",
    )


def best_bands(journeys: DataFrame, fares: DataFrame) -> DataFrame:
    """Covering and nearest band for each distinct (train_code, class_id, from_km, to_km).

    ``journeys`` must be a small table of distinct keys. Covering: the narrowest band
    containing the journey, ties by lowest id, validity dates ignored. Nearest: least
    |band.from - from| + |band.to - to|, ties by lowest id, any band of the train and class.
    """
    cand = journeys.join(_bands(fares), ["train_code", "class_id"])
    covers = (F.col("band_from") <= F.col("from_km")) & (F.col("band_to") >= F.col("to_km"))
    gap = F.abs(F.col("band_from") - F.col("from_km")) + F.abs(F.col("band_to") - F.col("to_km"))
    agg = cand.groupBy("train_code", "class_id", "from_km", "to_km").agg(
        F.min(
            F.when(covers, F.struct(
                (F.col("band_to") - F.col("band_from")).alias("w"), "train_fare_id", "fare"
            ))
        ).alias("cov"),
        F.min(F.struct(gap.alias("g"), "train_fare_id", "fare")).alias("near"),
    )
    return agg.select(
        "train_code", "class_id", "from_km", "to_km",
        F.col("cov.train_fare_id").alias("covering_id"), F.col("cov.fare").alias("covering_fare"),
        F.col("near.train_fare_id").alias("nearest_id"), F.col("near.fare").alias("nearest_fare"),
        F.col("near.g").alias("gap"),
    )


def quote_columns():
    """Expressions turning covering/nearest fares and a category into a quote."""
    cov, near = F.col("covering_fare"), F.col("nearest_fare")
    x = F.when(cov.isNotNull(), cov).otherwise(near)
    source = F.when(cov.isNotNull(), F.lit("covering")).otherwise(F.lit("nearest"))
    use_default = x.isNull() | (x <= 0)
    base = F.when(use_default, F.lit(rules.DEFAULT_FARE)).otherwise(x).cast("decimal(10,2)")
    src = F.when(use_default, F.lit("default")).otherwise(source)
    fare = rules.money(base * rules.concession(C.category("category")))
    return base, fare, src


def band_lookup(tables: Tables) -> DataFrame:
    """Best bands for every forward station pair of every route in every class.

    Keyed by (train_code, class_id, from_km, to_km); bounded by the network size.
    """
    def build():
        pairs = station_pairs(tables["stops"]).select("train_code", "from_km", "to_km").distinct()
        keys = pairs.crossJoin(tables.small("classes").select("class_id").distinct())
        return best_bands(keys, tables.small("fares"))

    return tables.lookup("band_lookup", build)


def priced_requests(tables: Tables, requests: DataFrame) -> DataFrame:
    """Requests with their journey, class id and best bands.

    Three broadcast hash joins against bounded lookups; the requests are not shuffled.
    """
    pairs = route_pairs(tables)
    classes = tables.small("classes").select(C.code("class_code").alias("class_code_n"), "class_id")
    bands = band_lookup(tables)
    req = requests.withColumns({
        "from_code": C.code("from_station"), "to_code": C.code("to_station"), "class_code_n": C.code("class_code"),
    })
    return (
        req.join(pairs, ["train_code", "from_code", "to_code"], "left")
        .join(classes, "class_code_n", "left")
        .join(bands, ["train_code", "class_id", "from_km", "to_km"], "left")
    )


def _requests(tables: Tables) -> DataFrame:
    return distinct_calls(tables["booking_requests"])


def _resolved_priced(tables: Tables) -> DataFrame:
    return priced_requests(tables, _requests(tables)).where(F.col("distance").isNotNull())


def covering_fare(tables: Tables) -> DataFrame:
    """Narrowest band of the train and class containing each resolved request's journey."""
    return _resolved_priced(tables).select(
        "request_seq", F.col("covering_id").alias("train_fare_id"), F.col("covering_fare").alias("fare")
    )


def nearest_fare(tables: Tables) -> DataFrame:
    """Band of the train and class whose ends are closest to each resolved request's journey."""
    return _resolved_priced(tables).select(
        "request_seq", F.col("nearest_id").alias("train_fare_id"), F.col("nearest_fare").alias("fare"), "gap"
    )


def quote_fare(tables: Tables, requests: DataFrame | None = None) -> DataFrame:
    """Price each resolved request: covering band, else nearest band, else the default, then the concession."""
    priced = priced_requests(tables, _requests(tables) if requests is None else requests)
    base, fare, src = quote_columns()
    return priced.where(F.col("distance").isNotNull()).select(
        "request_seq", base.alias("base_fare"), fare.alias("fare"), src.alias("fare_source")
    )


# ---------------------------------------------------------------- tariff

def build_fare_table(stops: DataFrame, classes: DataFrame, as_of: dt.date, first_id: int | DataFrame = 1) -> DataFrame:
    """Price every leg per km for every class but the excluded one, valid one year from ``as_of``.

    ``first_id`` is the first new train_fare_id, or the existing fares table, in
    which case ids continue after its largest.
    """
    legs = route_legs(stops)
    cls = bounded_broadcast(classes.where(F.col("class_id") != rules.EXCLUDED_CLASS).select("class_id").distinct())
    bands = legs.crossJoin(cls).select(
        "train_code", "class_id", "from_km", "to_km",
        F.lit(as_of).alias("from_date"),
        F.add_months(F.lit(as_of), 12).alias("to_date"),
        (F.col("distance").cast("decimal(10,0)") * rules.rate_per_km(F.col("class_id"))).cast("decimal(10,2)").alias("fare"),
    )
    if isinstance(first_id, DataFrame):
        start = first_id.agg(F.coalesce(F.max("train_fare_id"), F.lit(0)) + 1).first()[0]
    else:
        start = first_id
    ided = consecutive_ids(bands, ["train_code", "class_id", "from_km"], "train_fare_id", start)
    return ided.select("train_fare_id", "train_code", "class_id", "from_km", "to_km", "from_date", "to_date", "fare")


def priceable_tickets(tickets: DataFrame, fares: DataFrame) -> DataFrame:
    """Tickets some band of whose train, in any class, covers the journey."""
    # The tariff is a dimension table: counted, then broadcast, so tickets are never shuffled by train.
    bands = bounded_broadcast(
        fares.select("train_code", F.col("from_km").alias("bf"), F.col("to_km").alias("bt")).distinct()
    )
    t = tickets.where(F.col("from_km").isNotNull() & F.col("to_km").isNotNull())
    cond = (t.train_code == bands.train_code) & (bands.bf <= t.from_km) & (bands.bt >= t.to_km)
    return t.join(bands, cond, "left_semi")


def fare_band_coverage(stops: DataFrame, fares: DataFrame, classes: DataFrame, on_date: dt.date) -> DataFrame:
    """Per train and class, the number of legs and of legs with no valid, positive band on ``on_date``."""
    legs = route_legs(stops)
    cls = bounded_broadcast(classes.where(F.col("class_id") != rules.EXCLUDED_CLASS).select("class_id").distinct())
    grid = legs.crossJoin(cls)
    valid = fares.where(
        (F.lit(on_date) >= F.col("from_date")) & (F.lit(on_date) <= F.col("to_date"))
        & F.col("fare").isNotNull() & (F.col("fare") > 0)
    ).select("train_code", "class_id", F.col("from_km").alias("bf"), F.col("to_km").alias("bt"))
    g = grid.alias("g")
    v = bounded_broadcast(valid).alias("v")
    covered = g.join(
        v,
        (F.col("g.train_code") == F.col("v.train_code")) & (F.col("g.class_id") == F.col("v.class_id"))
        & (F.col("v.bf") <= F.col("g.from_km")) & (F.col("v.bt") >= F.col("g.to_km")),
        "left_semi",
    ).select("train_code", "class_id", "from_km").withColumn("covered", F.lit(1))
    trains = stops.select("train_code").distinct().crossJoin(cls)
    per = grid.join(covered, ["train_code", "class_id", "from_km"], "left").groupBy("train_code", "class_id").agg(
        F.count("*").alias("legs"),
        F.count_if(F.col("covered").isNull()).alias("uncovered_legs"),
    )
    return trains.join(per, ["train_code", "class_id"], "left").select(
        "train_code", "class_id",
        F.coalesce("legs", F.lit(0)).cast("bigint").alias("legs"),
        F.coalesce("uncovered_legs", F.lit(0)).cast("bigint").alias("uncovered_legs"),
    )


def ticket_fare_check(tables: Tables) -> DataFrame:
    """Stored passenger fares against what the ticket's journey and class would be quoted today."""
    tickets = tables["tickets"].where(F.col("from_km").isNotNull() & F.col("to_km").isNotNull()).select(
        "pnr_no", "train_code", "from_km", "to_km"
    )
    pax = tables["passengers"].select("srl_no", "pnr_no", "class_code", "category", "fare")
    classes = tables.small("classes").select(C.code("class_code").alias("class_code_n"), "class_id")
    rows = pax.join(tickets, "pnr_no").withColumn("class_code_n", C.code("class_code")).join(
        classes, "class_code_n", "left"
    )
    # Distinct journeys are few (bounded by the network); find their bands on the small side.
    keys = rows.where(F.col("class_id").isNotNull()).select("train_code", "class_id", "from_km", "to_km").distinct()
    bands = best_bands(keys, tables.small("fares"))
    priced = rows.join(bands, ["train_code", "class_id", "from_km", "to_km"], "left")
    base, quoted, src = quote_columns()
    diff = (F.col("fare") - F.col("quoted_fare")).cast("decimal(11,2)")
    return priced.select(
        "srl_no", "pnr_no", "fare", quoted.alias("quoted_fare"), src.alias("fare_source")
    ).withColumn("difference", diff).withColumn(
        "mismatch", F.coalesce(F.col("difference") != 0, F.lit(True))
    )


# ---------------------------------------------------------------- the results stated in SQL (DuckDB)
# Independent statements of what the jobs above return, used to test them.

ROUTE_LEGS_SQL = """
WITH m AS (SELECT DISTINCT train_code, km_from_origin AS km FROM stops WHERE km_from_origin IS NOT NULL)
SELECT a.train_code, a.km AS from_km, min(b.km) AS to_km, min(b.km) - a.km AS distance
FROM m a JOIN m b ON a.train_code = b.train_code AND b.km > a.km
GROUP BY a.train_code, a.km
"""

REQUEST_JOURNEYS_CTE = """
req AS (SELECT DISTINCT request_seq, train_code, upper(trim(from_station)) AS fc, upper(trim(to_station)) AS tc,
               upper(trim(class_code)) AS cc, lower(trim(category)) AS cat
        FROM booking_requests),
st AS (SELECT train_code, upper(trim(via_station_code)) AS code, km_from_origin AS km
       FROM stops WHERE km_from_origin IS NOT NULL),
fromkm AS (SELECT req.request_seq, min(a.km) AS from_km
           FROM req JOIN st a ON a.train_code = req.train_code AND a.code = req.fc
                    JOIN st b ON b.train_code = req.train_code AND b.code = req.tc AND b.km > a.km
           GROUP BY req.request_seq),
journey AS (SELECT req.*, f.from_km,
                   (SELECT min(b.km) FROM st b
                    WHERE b.train_code = req.train_code AND b.code = req.tc AND b.km > f.from_km) AS to_km
            FROM req LEFT JOIN fromkm f USING (request_seq)),
j AS (SELECT journey.*, c.class_id FROM journey LEFT JOIN classes c ON upper(trim(c.class_code)) = journey.cc
      WHERE journey.from_km IS NOT NULL),
cov AS (SELECT j.request_seq, f.train_fare_id, f.fare,
               row_number() OVER (PARTITION BY j.request_seq ORDER BY f.to_km - f.from_km, f.train_fare_id) AS rn
        FROM j JOIN fares f ON f.train_code = j.train_code AND f.class_id = j.class_id
                           AND f.from_km <= j.from_km AND f.to_km >= j.to_km),
near AS (SELECT j.request_seq, f.train_fare_id, f.fare,
                abs(f.from_km - j.from_km) + abs(f.to_km - j.to_km) AS gap,
                row_number() OVER (PARTITION BY j.request_seq
                                   ORDER BY abs(f.from_km - j.from_km) + abs(f.to_km - j.to_km), f.train_fare_id) AS rn
         FROM j JOIN fares f ON f.train_code = j.train_code AND f.class_id = j.class_id)
"""

RESOLVE_JOURNEY_SQL = "WITH " + REQUEST_JOURNEYS_CTE + """
SELECT request_seq, from_km, to_km, to_km - from_km AS distance FROM journey
"""

COVERING_FARE_SQL = "WITH " + REQUEST_JOURNEYS_CTE + """
SELECT j.request_seq, cov.train_fare_id, cov.fare
FROM j LEFT JOIN cov ON cov.request_seq = j.request_seq AND cov.rn = 1
"""

NEAREST_FARE_SQL = "WITH " + REQUEST_JOURNEYS_CTE + """
SELECT j.request_seq, near.train_fare_id, near.fare, CAST(near.gap AS INTEGER) AS gap
FROM j LEFT JOIN near ON near.request_seq = j.request_seq AND near.rn = 1
"""

QUOTE_FARE_SQL = "WITH " + REQUEST_JOURNEYS_CTE + """,
x AS (SELECT j.request_seq, j.cat,
             CASE WHEN cov.fare IS NOT NULL THEN cov.fare ELSE near.fare END AS x,
             CASE WHEN cov.fare IS NOT NULL THEN 'covering' ELSE 'nearest' END AS src
      FROM j LEFT JOIN cov ON cov.request_seq = j.request_seq AND cov.rn = 1
             LEFT JOIN near ON near.request_seq = j.request_seq AND near.rn = 1),
b AS (SELECT request_seq, cat,
             CAST(CASE WHEN x IS NULL OR x <= 0 THEN 1000.00 ELSE x END AS DECIMAL(10,2)) AS base_fare,
             CASE WHEN x IS NULL OR x <= 0 THEN 'default' ELSE src END AS fare_source
      FROM x)
SELECT request_seq, base_fare,
       CAST(round(base_fare * CASE cat WHEN 'student' THEN 0.75 WHEN 'senior' THEN 0.60
                                       WHEN 'disabled' THEN 0.50 WHEN 'child' THEN 0.50 ELSE 1.00 END, 2)
            AS DECIMAL(10,2)) AS fare,
       fare_source
FROM b
"""

BUILD_FARE_TABLE_SQL = """
WITH m AS (SELECT DISTINCT train_code, km_from_origin AS km FROM stops WHERE km_from_origin IS NOT NULL),
legs AS (SELECT a.train_code, a.km AS from_km, min(b.km) AS to_km
         FROM m a JOIN m b ON a.train_code = b.train_code AND b.km > a.km GROUP BY a.train_code, a.km),
bands AS (SELECT legs.train_code, c.class_id, legs.from_km, legs.to_km,
                 CAST(DATE '2026-01-01' AS DATE) AS from_date, CAST(DATE '2027-01-01' AS DATE) AS to_date,
                 CAST((legs.to_km - legs.from_km) * CASE c.class_id
                     WHEN 'C001' THEN 5.00 WHEN 'C002' THEN 3.50 WHEN 'C003' THEN 2.50 WHEN 'C004' THEN 1.80
                     WHEN 'C005' THEN 2.00 WHEN 'C006' THEN 3.00 WHEN 'C007' THEN 1.20 WHEN 'C008' THEN 0.80
                     WHEN 'C009' THEN 4.50 ELSE 1.50 END AS DECIMAL(10,2)) AS fare
          FROM legs CROSS JOIN (SELECT DISTINCT class_id FROM classes WHERE class_id <> 'C010') c)
SELECT CAST((SELECT coalesce(max(train_fare_id), 0) FROM fares)
            + row_number() OVER (ORDER BY train_code, class_id, from_km) AS BIGINT) AS train_fare_id,
       train_code, class_id, from_km, to_km, from_date, to_date, fare
FROM bands
"""

PRICEABLE_TICKETS_SQL = """
SELECT t.* FROM tickets t
WHERE t.from_km IS NOT NULL AND t.to_km IS NOT NULL
  AND EXISTS (SELECT 1 FROM fares f WHERE f.train_code = t.train_code AND f.from_km <= t.from_km AND f.to_km >= t.to_km)
"""

FARE_BAND_COVERAGE_SQL = """
WITH m AS (SELECT DISTINCT train_code, km_from_origin AS km FROM stops WHERE km_from_origin IS NOT NULL),
legs AS (SELECT a.train_code, a.km AS from_km, min(b.km) AS to_km
         FROM m a JOIN m b ON a.train_code = b.train_code AND b.km > a.km GROUP BY a.train_code, a.km),
grid AS (SELECT t.train_code, c.class_id FROM (SELECT DISTINCT train_code FROM stops) t
         CROSS JOIN (SELECT DISTINCT class_id FROM classes WHERE class_id <> 'C010') c)
SELECT g.train_code, g.class_id,
       CAST(count(l.from_km) AS BIGINT) AS legs,
       CAST(count(l.from_km) FILTER (WHERE NOT EXISTS (
           SELECT 1 FROM fares f WHERE f.train_code = g.train_code AND f.class_id = g.class_id
             AND f.from_km <= l.from_km AND f.to_km >= l.to_km
             AND DATE '2026-04-14' BETWEEN f.from_date AND f.to_date AND f.fare IS NOT NULL AND f.fare > 0))
            AS BIGINT) AS uncovered_legs
FROM grid g LEFT JOIN legs l ON l.train_code = g.train_code
GROUP BY g.train_code, g.class_id
"""

TICKET_FARE_CHECK_SQL = """
WITH r AS (SELECT p.srl_no, p.pnr_no, p.fare, lower(trim(p.category)) AS cat, t.train_code, t.from_km, t.to_km,
                  c.class_id
           FROM passengers p JOIN tickets t ON t.pnr_no = p.pnr_no
           LEFT JOIN classes c ON upper(trim(c.class_code)) = upper(trim(p.class_code))
           WHERE t.from_km IS NOT NULL AND t.to_km IS NOT NULL),
cov AS (SELECT r.srl_no, f.fare,
               row_number() OVER (PARTITION BY r.srl_no ORDER BY f.to_km - f.from_km, f.train_fare_id) AS rn
        FROM r JOIN fares f ON f.train_code = r.train_code AND f.class_id = r.class_id
                           AND f.from_km <= r.from_km AND f.to_km >= r.to_km),
near AS (SELECT r.srl_no, f.fare,
                row_number() OVER (PARTITION BY r.srl_no
                                   ORDER BY abs(f.from_km - r.from_km) + abs(f.to_km - r.to_km), f.train_fare_id) AS rn
         FROM r JOIN fares f ON f.train_code = r.train_code AND f.class_id = r.class_id),
x AS (SELECT r.*, CASE WHEN cov.fare IS NOT NULL THEN cov.fare ELSE near.fare END AS x,
             CASE WHEN cov.fare IS NOT NULL THEN 'covering' ELSE 'nearest' END AS src
      FROM r LEFT JOIN cov ON cov.srl_no = r.srl_no AND cov.rn = 1
             LEFT JOIN near ON near.srl_no = r.srl_no AND near.rn = 1),
q AS (SELECT x.*,
             CAST(round(CAST(CASE WHEN x IS NULL OR x <= 0 THEN 1000.00 ELSE x END AS DECIMAL(10,2))
                        * CASE cat WHEN 'student' THEN 0.75 WHEN 'senior' THEN 0.60 WHEN 'disabled' THEN 0.50
                                   WHEN 'child' THEN 0.50 ELSE 1.00 END, 2) AS DECIMAL(10,2)) AS quoted_fare,
             CASE WHEN x IS NULL OR x <= 0 THEN 'default' ELSE src END AS fare_source
      FROM x)
SELECT srl_no, pnr_no, fare, quoted_fare, fare_source, CAST(fare - quoted_fare AS DECIMAL(11,2)) AS difference,
       coalesce(fare - quoted_fare <> 0, true) AS mismatch
FROM q
"""
