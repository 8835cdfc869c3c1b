"""Global order statistics computed without funnelling a table through one task.

A window with no ``partitionBy`` runs on a single task. Here the table is
range-partitioned on the order key instead. Each range is numbered locally,
and the offsets of the ranges (one row per partition, so their number is
bounded by the partition count) are summed and broadcast back.

Range bounds come from sampling, so two evaluations of the same plan may cut
the ranges differently. The locally numbered frame is therefore checkpointed
to the session's shared checkpoint folder, and both the offsets and the rows
are read from that one copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railbook.session import shared_dir

_PART = "_range_part"


def _ranged(df: DataFrame, order: Sequence[str], partitions: int | None) -> DataFrame:
    n = partitions or max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return df.repartitionByRange(n, *[F.col(c).asc_nulls_last() for c in order]).withColumn(
        _PART, F.spark_partition_id()
    )


def _materialise(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def consecutive_ids(
    df: DataFrame, order: Sequence[str], id_col: str, start: int | F.Column = 1, partitions: int | None = None
) -> DataFrame:
    """Number rows ``start, start + 1, ...`` in ``order`` (which must be a unique key)."""
    ranged = _ranged(df, order, partitions)
    local = Window.partitionBy(_PART).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    numbered = _materialise(ranged.withColumn("_local", F.row_number().over(local)))
    sizes = numbered.groupBy(_PART).agg(F.max("_local").alias("_n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PART, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    first = start if isinstance(start, F.Column) else F.lit(start)
    return (
        numbered.join(F.broadcast(offsets), _PART)
        .withColumn(id_col, (first + F.col("_offset") + F.col("_local") - 1).cast("bigint"))
        .drop(_PART, "_local", "_offset")
    )


def earlier_max(df: DataFrame, order: str, value: str, out_col: str, partitions: int | None = None) -> DataFrame:
    """For each row, the maximum of ``value`` over rows with a smaller ``order`` (null for the first)."""
    ranged = _ranged(df, [order], partitions)
    local = Window.partitionBy(_PART).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    with_local = _materialise(ranged.withColumn("_local_max", F.max(value).over(local)))
    part_max = with_local.groupBy(_PART).agg(F.max(value).alias("_pmax"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = part_max.select(_PART, F.max("_pmax").over(before).alias("_prev_max"))
    return (
        with_local.join(F.broadcast(offsets), _PART)
        .withColumn(out_col, F.greatest("_local_max", "_prev_max"))
        .drop(_PART, "_local_max", "_prev_max")
    )


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[F.Column | str], out_col: str,
                partitions: int | None = None) -> DataFrame:
    """``row_number`` within each key group in ``order``, with no group confined to one task.

    Rows are range-partitioned on (keys, order), so a group holding a large
    share of the table spans several ranges. Each range numbers its rows per
    key; each key's offset in a range is the count of its rows in earlier
    ranges (a window over one row per range and key, so a hot key brings at
    most one row per range).
    """
    n = partitions or max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = df.repartitionByRange(n, *[F.col(k).asc_nulls_last() for k in keys], *order_cols).withColumn(
        _PART, F.spark_partition_id()
    )
    local = Window.partitionBy(_PART, *keys).orderBy(*order_cols)
    numbered = _materialise(ranged.withColumn("_local", F.row_number().over(local)))
    counts = numbered.groupBy(_PART, *keys).agg(F.max("_local").alias("_n"))
    before = Window.partitionBy(*keys).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, *keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        numbered.join(offsets, [_PART, *keys])
        .withColumn(out_col, (F.col("_offset") + F.col("_local")).cast("int"))
        .drop(_PART, "_local", "_offset")
    )


def rank_within_by_number(df: DataFrame, keys: Sequence[str], order: str, out_col: str,
                          bucket_width: int = 1_000_000) -> DataFrame:
    """``row_number`` within each key group by a unique numeric ``order`` column.

    Rows fall into fixed-width buckets of the order value, so a bucket holds at
    most ``bucket_width`` rows of any group, however large the group. Buckets are
    numbered locally and offset by the counts of earlier buckets of the same key.
    The buckets are fixed by the data, so nothing needs to be materialised first.
    """
    bucket = F.floor(F.col(order) / F.lit(bucket_width))
    with_bucket = df.withColumn("_bucket", bucket)
    local = Window.partitionBy(*keys, "_bucket").orderBy(order)
    numbered = with_bucket.withColumn("_local", F.row_number().over(local))
    counts = with_bucket.groupBy(*keys, "_bucket").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        numbered.join(offsets, [*keys, "_bucket"])
        .withColumn(out_col, (F.col("_offset") + F.col("_local")).cast("int"))
        .drop("_bucket", "_local", "_offset")
    )


def consecutive_ids_by_number(df: DataFrame, order: str, id_col: str, start: int | F.Column = 1,
                              bucket_width: int = 1_000_000) -> DataFrame:
    """Number rows ``start, start + 1, ...`` by a unique numeric ``order`` column.

    Rows fall into fixed-width buckets of the order value; each bucket is
    numbered locally and offset by the row counts of all earlier buckets. The
    bucket table has one row per occupied bucket (the order range divided by
    ``bucket_width``), so its running sum is small, and nothing needs to be
    materialised because the buckets are fixed by the data.
    """
    with_bucket = df.withColumn("_bucket", F.floor(F.col(order) / F.lit(bucket_width)))
    numbered = with_bucket.withColumn("_local", F.row_number().over(Window.partitionBy("_bucket").orderBy(order)))
    counts = with_bucket.groupBy("_bucket").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    first = start if isinstance(start, F.Column) else F.lit(start)
    return (
        numbered.join(offsets, "_bucket")
        .withColumn(id_col, (first + F.col("_offset") + F.col("_local") - 1).cast("bigint"))
        .drop("_bucket", "_local", "_offset")
    )
