"""The row that follows each row in a total order, without one task that sorts the table."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railbook.llm.common import shuffle_partitions, unused_name


def id_ranges(rows: DataFrame, id_col: str, out_col: str, parts: int | None = None) -> DataFrame:
    """Add the number of the id range, of about equally many rows, that each row falls in.

    The bounds, at most one for each shuffle partition, are quantiles over all ids. Null ids have
    a range of their own, the last one.
    """
    parts = parts or shuffle_partitions(rows)
    cuts = [i / parts for i in range(1, parts)] or [0.5]
    found = rows.agg(F.percentile_approx(id_col, cuts, 20 * parts).alias("at")).first()["at"]
    bounds = sorted({float(x) for x in found or []}) or [0.0]
    number, label = unused_name(rows, "number"), unused_name(rows, "range")
    cut = Bucketizer(splits=[float("-inf"), *bounds, float("inf")], inputCol=number, outputCol=label, handleInvalid="keep")
    return cut.transform(rows.withColumn(number, F.coalesce(F.col(id_col).cast("double"), F.lit(float("nan"))))).withColumn(
        out_col, F.col(label).cast("int")).drop(number, label)


def with_next(rows: DataFrame, id_col: str, next_cols: dict[str, str]) -> DataFrame:
    """Add columns of the next row in ascending order of ``id_col``; the last row is followed by the first.

    ``next_cols`` maps columns to the names under which the next row's values are added.
    Rows with equal ids follow each other in the order of those columns. A table of one
    row is followed by itself. Each id range gets the first row of the next range as a guest.
    """
    ranged = id_ranges(rows, id_col, "_part")
    # One row for each range.
    firsts = ranged.groupBy("_part").agg(F.min(id_col).alias("_first"))
    around = Window.orderBy("_part")
    last = F.max("_part").over(around.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    firsts = firsts.select("_part", "_first", F.coalesce(F.lag("_part").over(around), last).alias("_host"))
    seats = F.array(F.struct(F.col("_part").alias("part"), F.lit(False).alias("guest")))
    guest = F.array(F.struct(F.col("_host").alias("part"), F.lit(True).alias("guest")))
    seated = ranged.join(F.broadcast(firsts), "_part").withColumn(
        "_seat", F.explode(F.when(F.col(id_col) == F.col("_first"), F.concat(seats, guest)).otherwise(seats)))
    order = Window.partitionBy("_seat.part").orderBy("_seat.guest", id_col, *next_cols)
    following = {new: F.lead(old).over(order) for old, new in next_cols.items()}
    return seated.withColumns(following).where("not _seat.guest").drop("_part", "_first", "_host", "_seat")
