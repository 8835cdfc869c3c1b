"""Placement of documents in a tree of regions, racks and shards by weighted hash draws.

At each level every child draws an exponential number from the document's id and its own
name, divided by its weight, and the lowest draw wins. A child's draw depends on nothing
but its own weight, so a changed weight only moves documents into or out of the subtree
that holds it. A shard that is added as a region of its own takes documents from the
others, and none of them exchange any.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railbook.llm.common import shuffle_partitions

Tree = dict[str, dict[str, dict[int, float]]]  # region, rack, shard: weight


def even_tree(shards: int = 16, racks: int = 2, per_rack: int = 2) -> Tree:
    """Shards 0 to ``shards`` - 1 of weight 1, filled in rack by rack and region by region."""
    tree: Tree = {}
    for shard in range(shards):
        rack = shard // per_rack
        tree.setdefault(f"region {rack // racks}", {}).setdefault(f"rack {rack}", {})[shard] = 1.0
    return tree


def grown(tree: Tree, weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a region of its own."""
    shard = 1 + max(s for racks in tree.values() for shards in racks.values() for s in shards)
    return {**tree, f"region of {shard}": {f"rack of {shard}": {shard: weight}}}


def _descend(key: Column, above: Column, nodes: list[tuple[str, str, float]]) -> Column:
    """Name of the child of ``above`` with the lowest draw; ``nodes`` lists parent, name and weight of a level."""
    level = F.array(*[F.struct(F.lit(p).alias("parent"), F.lit(n).alias("name"), F.lit(float(w)).alias("weight"))
                      for p, n, w in nodes if w > 0])

    def draw(node: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, node["name"]), 11) + 0.5) / F.lit(float(1 << 53))
        return F.struct((-F.log(uniform) / node["weight"]).alias("draw"), node["name"].alias("name"))

    # An array of one element names the parent, so that it is found once and not for every child.
    lowest = F.transform(F.array(above), lambda parent: F.array_min(
        F.transform(F.filter(level, lambda node: node["parent"] == parent), draw)))
    return lowest[0]["name"]


def shard_of(docs: DataFrame, tree: Tree, out_col: str, id_col: str = "doc_id") -> DataFrame:
    """Add the shard of every document as ``out_col``, replacing a column of that name; a null id has a place too.

    Children without weight get nothing.
    """
    key = F.col(id_col)
    racks = [(region, rack, sum(s.values())) for region, r in tree.items() for rack, s in r.items()]
    regions = [("", region, sum(w for of, _, w in racks if of == region)) for region in tree]
    shards = [(rack, str(n), w) for r in tree.values() for rack, s in r.items() for n, w in s.items()]
    place = F.lit("")
    for level in (regions, racks, shards):
        place = _descend(key, place, level)
    return docs.withColumn(out_col, place.cast("int"))


def numbered(placed: DataFrame, shard_col: str = "shard", out_col: str = "slot", id_col: str = "doc_id") -> DataFrame:
    """Number the rows of every shard from 0 without gaps.

    Rows of a shard are numbered in as many buckets as there are shuffle partitions, so no
    task holds a shard. The buckets' sizes, one row for each shard and bucket, are broadcast.
    """
    bucketed = placed.withColumn("_bucket", F.pmod(F.xxhash64(F.lit("bucket"), id_col), F.lit(shuffle_partitions(placed))))
    sizes = bucketed.groupBy(shard_col, "_bucket").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy(shard_col).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select(shard_col, "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    local = F.row_number().over(Window.partitionBy(shard_col, "_bucket").orderBy(id_col)) - 1
    return (
        bucketed.withColumn("_local", local).join(F.broadcast(before), [shard_col, "_bucket"])
        .withColumn(out_col, F.col("_before") + F.col("_local")).drop("_bucket", "_local", "_before")
    )
