"""Global numbering and running maxima against a plain sequential model."""

import random

from railbook.functions.ordering import consecutive_ids, consecutive_ids_by_number, earlier_max, rank_within, rank_within_by_number


def test_consecutive_ids_follow_the_order(spark):
    random.seed(3)
    keys = random.sample(range(1, 100000), 3000)
    df = spark.createDataFrame([(k, k % 7) for k in keys], "k long, v long").repartition(5)
    got = {r["k"]: r["id"] for r in consecutive_ids(df, ["k"], "id", 42, partitions=7).collect()}
    assert [got[k] for k in sorted(keys)] == list(range(42, 42 + len(keys)))


def test_earlier_max_matches_a_running_maximum(spark):
    random.seed(5)
    rows = [(i, random.randint(0, 1000)) for i in random.sample(range(10000), 2000)]
    df = spark.createDataFrame(rows, "k long, v long").repartition(4)
    got = {r["k"]: r["m"] for r in earlier_max(df, "k", "v", "m", partitions=6).collect()}
    best = None
    for k, v in sorted(rows):
        assert got[k] == best
        best = v if best is None else max(best, v)


def test_rank_within_groups_matches_a_per_group_count(spark):
    random.seed(7)
    # One hot key holds most rows, as a popular pool or a common name would.
    rows = [(("hot" if random.random() < 0.7 else f"k{random.randint(0, 20)}"), i, random.choice([None, 1, 2, 3]))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, s long, p int").repartition(4)
    from pyspark.sql import functions as F

    got = {r["s"]: r["rk"] for r in rank_within(df, ["g"], [F.col("p").asc_nulls_last(), F.col("s")], "rk",
                                                 partitions=9).collect()}
    by_group = {}
    for g, s, p in rows:
        by_group.setdefault(g, []).append((p is None, p or 0, s))
    for members in by_group.values():
        for i, (_, _, s) in enumerate(sorted(members), start=1):
            assert got[s] == i


def test_rank_within_by_number_spans_buckets(spark):
    random.seed(11)
    rows = [(("hot" if random.random() < 0.6 else f"k{random.randint(0, 9)}"), s)
            for s in random.sample(range(100000), 4000)]
    df = spark.createDataFrame(rows, "g string, s long").repartition(3)
    got = {r["s"]: r["rk"] for r in rank_within_by_number(df, ["g"], "s", "rk", bucket_width=997).collect()}
    by_group = {}
    for g, s in rows:
        by_group.setdefault(g, []).append(s)
    for members in by_group.values():
        for i, s in enumerate(sorted(members), start=1):
            assert got[s] == i


def test_consecutive_ids_by_number_follow_the_order(spark):
    random.seed(13)
    keys = random.sample(range(1, 10_000_000), 5000)
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(6)
    got = {r["k"]: r["id"] for r in consecutive_ids_by_number(df, "k", "id", 7, bucket_width=100_003).collect()}
    assert [got[k] for k in sorted(keys)] == list(range(7, 7 + len(keys)))
