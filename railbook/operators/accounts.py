"""Login accounts and payments derived from passengers.

Login ids: each passenger, in serial order, takes the base id built from the
name if no earlier passenger took it, else the base with the first free
numeric suffix 1, 2, .... Because a suffixed id can equal another passenger's
base (``Ann Lee1`` gives ``ann_lee1``), clashes are resolved within a *stem*:
the base without trailing digits. Stems holding one distinct base (almost all)
are a plain rank. In a stem with several bases, only the bearers of its rarer
bases go through the probing rule, in a pandas function per stem. Bearers of the
most common base are counted, not gathered: they take their ids in order, so
their number so far says which are gone. They are ranked as well, and each rank
then moves on past the ids that others took.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railbook.functions.ordering import rank_within_by_number
from railbook.session import shared_dir

LOGIN_SCHEMA = "passenger_id string, srl_no bigint, login_id string"
BUCKET = 1_000_000  # serial numbers, and ranks of a common name, that are handled together


def login_base(name: F.Column) -> F.Column:
    first = F.substring_index(name, " ", 1)
    rest = F.when(F.instr(name, " ") > 0, F.substr(name, F.instr(name, " ") + 1)).otherwise(F.lit(""))
    first_clean = F.regexp_replace(first, "[^A-Za-z0-9]", "")
    rest_clean = F.regexp_replace(F.regexp_replace(rest, " ", "_"), "[^A-Za-z0-9_]", "")
    return F.lower(F.concat(first_clean, F.lit("_"), rest_clean))


def _place(login: str, common: str) -> int | None:
    """Where an id stands among those that ``common`` tries: 0 for the base, k for suffix k, null for none of them."""
    digits = login[len(common):]
    if not login.startswith(common) or digits.startswith("0") or len(digits) > 18:  # no name has 10^18 bearers
        return None
    return int(digits or 0)


def _probe(pdf: pd.DataFrame) -> pd.DataFrame:
    """Sequential first-free-suffix assignment for the rarer bases of one stem, in srl_no order.

    ``rank`` is a row's rank among all bearers of the stem. ``gap`` tells, for an id that the
    common base would have tried, how many of its bearers have their ids before that one.
    """
    pdf = pdf.sort_values("srl_no")
    common = pdf["common"].iloc[0]
    taken: set[str] = set()
    places: list[int] = []  # of the taken ids that the common base would have tried, ascending
    next_suffix: dict[str, int] = {}
    out, at, reached = [], [], 0
    for n, (base, rank) in enumerate(zip(pdf["base"], pdf["rank"], strict=True)):
        bearers = int(rank) - 1 - n  # of the common base so far; every id before the place reached is gone
        while reached < bearers + bisect_left(places, reached):
            reached = bearers + bisect_left(places, reached)
        k = next_suffix.get(base, 0)
        while True:
            login = f"{base}{k}" if k else base
            place = _place(login, common)
            if place is not None and place < reached:
                # Suffixes of equal length after a longer base are neighbours, so all that are gone are passed at once.
                k = min(10 ** len(str(k)), k + reached - place) if k and base.startswith(common) else k + 1
            elif login in taken:
                k += 1
            else:
                break
        next_suffix[base] = k + 1
        taken.add(login)
        if place is not None:
            insort(places, place)
        out.append(login)
        at.append(place)
    gaps = [None if p is None else p - bisect_left(places, p) for p in at]
    return pd.DataFrame({"passenger_id": pdf["passenger_id"].values, "srl_no": pdf["srl_no"].values, "login_id": out,
                         "common": common, "gap": pd.array(gaps, dtype="Int64")})


def _past_gaps(ranked: DataFrame, gaps: DataFrame) -> DataFrame:
    """``ranked`` with ``k`` raised by the number of the base's gaps at or before it, counted over buckets of ranks."""
    marks = gaps.select(F.col("common").alias("base"), F.col("gap").alias("k"), F.lit(1).alias("_gap"))
    both = ranked.withColumn("_gap", F.lit(0)).unionByName(marks, allowMissingColumns=True).withColumn(
        "_bucket", F.floor(F.col("k") / BUCKET))
    local = Window.partitionBy("base", "_bucket").orderBy("k", F.desc("_gap")).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("base").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = both.groupBy("base", "_bucket").agg(F.sum("_gap").alias("_n")).select(
        "base", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return both.withColumn("_local", F.sum("_gap").over(local)).join(offsets, ["base", "_bucket"]).where("_gap = 0").withColumn(
        "k", F.col("k") + F.col("_local") + F.col("_offset")).select(ranked.columns)


def login_ids(passengers: DataFrame) -> DataFrame:
    shared_dir(passengers.sparkSession)
    eligible = passengers.where(F.col("pax_name").isNotNull() & F.col("passenger_id").isNotNull()).select(
        "passenger_id", "srl_no", login_base(F.col("pax_name")).alias("base")
    ).withColumn("stem", F.regexp_replace("base", "[0-9]+$", ""))
    # A very common name is ranked over buckets of serial numbers, not in one task. One small table says
    # how many bearers each bucket's earlier ones hold and what the stem is like, so rows are shuffled once.
    eligible = eligible.withColumn("_bucket", F.floor(F.col("srl_no") / BUCKET))
    names = eligible.groupBy("stem", "base", "_bucket").agg(F.count("*").alias("n"))
    stems = names.groupBy("stem", "base").agg(F.sum("n").alias("n")).groupBy("stem").agg(
        F.count("*").alias("bases"), F.max(F.struct("n", "base"))["base"].alias("common"))
    before = Window.partitionBy("stem", "base").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = names.withColumn("_offset", F.coalesce(F.sum("n").over(before), F.lit(0))).join(stems, "stem").drop("n").checkpoint()
    local = F.row_number().over(Window.partitionBy("base", "_bucket").orderBy("srl_no"))
    ranked = eligible.drop("stem").withColumn("_local", local).join(offsets.drop("stem"), ["base", "_bucket"]).withColumn(
        "k", F.col("_offset") + F.col("_local") - 1)
    columns = ["passenger_id", "srl_no", "base", "k"]
    mixed = eligible.drop("_bucket").join(offsets.where("bases > 1").select("stem", "common").distinct(), "stem")

    rarer = rank_within_by_number(mixed, ["stem"], "srl_no", "rank").where("base <> common")
    probed = rarer.select("stem", "common", "base", "passenger_id", "srl_no", "rank").groupBy("stem").applyInPandas(
        _probe, f"{LOGIN_SCHEMA}, common string, gap bigint").checkpoint()
    common = _past_gaps(ranked.where("bases > 1 AND base = common").select(columns), probed.where("gap is not null"))
    plain = ranked.where("bases = 1").select(columns).unionByName(common).select(
        "passenger_id", "srl_no",
        F.when(F.col("k") == 0, F.col("base")).otherwise(F.concat("base", F.col("k").cast("string"))).alias("login_id"),
    )
    return plain.unionByName(probed.select("passenger_id", "srl_no", "login_id"))


def login_coverage(passengers: DataFrame) -> DataFrame:
    # Every passenger with a name and an id gets a login.
    counts = passengers.agg(F.count("*").alias("pax_count"), F.count_if(
        F.col("pax_name").isNotNull() & F.col("passenger_id").isNotNull()).alias("login_count"))
    diff = F.col("pax_count") - F.col("login_count")
    return counts.select(
        "pax_count", "login_count",
        F.when(diff == 0, F.lit("Counts match!")).otherwise(
            F.concat(F.lit("Discrepancy: "), diff.cast("string"), F.lit(" records missing"))
        ).alias("verification"),
    )


def login_accounts(passengers: DataFrame, secrets: DataFrame) -> DataFrame:
    """The login table: one account per passenger with a SHA-256 digest of its secret.

    ``secrets`` has (srl_no, secret). A passenger without one gets an account with a null
    password, which no secret opens. An unsalted digest is what the account table stores;
    it is not fit for authenticating real users.
    """
    return login_ids(passengers).join(secrets.select("srl_no", "secret"), "srl_no", "left").select(
        "login_id", F.sha2(F.col("secret"), 256).alias("password"), "passenger_id"
    )


def payments_from_fares(passengers: DataFrame, tickets: DataFrame, channels: DataFrame | None = None) -> DataFrame:
    """One payment per PNR with a ticket and passengers: summed fares, charged to the lowest serial number.

    ``channels`` optionally gives (pnr_no, pay_mode, inst_type) per PNR.
    """
    per_pnr = passengers.groupBy("pnr_no").agg(
        F.min("srl_no").alias("srl_no"), F.sum("fare").alias("_sum")
    )
    out = per_pnr.join(tickets.select("pnr_no", F.col("from_date").alias("pay_date")), "pnr_no").select(
        "pnr_no", "srl_no", "pay_date", F.round("_sum", 2).cast("decimal(20,2)").alias("amount")
    )
    if channels is not None:
        out = out.join(channels, "pnr_no", "left")
    return out


# ---------------------------------------------------------------- the results stated in SQL (DuckDB)
# Independent statements of what the jobs above return, used to test them.

LOGIN_COVERAGE_SQL = """
WITH c AS (SELECT count(*) AS pax_count,
                  count(*) FILTER (WHERE pax_name IS NOT NULL AND passenger_id IS NOT NULL) AS login_count
           FROM passengers)
SELECT CAST(pax_count AS BIGINT) AS pax_count, CAST(login_count AS BIGINT) AS login_count,
       CASE WHEN pax_count = login_count THEN 'Counts match!'
            ELSE 'Discrepancy: ' || CAST(pax_count - login_count AS VARCHAR) || ' records missing' END AS verification
FROM c
"""

PAYMENTS_FROM_FARES_SQL = """
SELECT p.pnr_no, min(p.srl_no) AS srl_no, t.from_date AS pay_date, CAST(round(sum(p.fare), 2) AS DECIMAL(20,2)) AS amount
FROM passengers p JOIN tickets t ON t.pnr_no = p.pnr_no
GROUP BY p.pnr_no, t.from_date
"""
