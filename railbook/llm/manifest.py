"""Merkle manifest of a dataset: one root over all rows, and for every row a witness that it is in there.

Rows are leaves, kept in one tree for each group (a language, say), and the groups' roots make up one
more tree. Trees grow by appending in order. ``Appender`` takes one digest after another and keeps
the open runs of each level. A run closes when it has all its siblings. Its members then learn the
others, which extends the witness of every leaf below them.

Trees too large for one task are cut into aligned blocks, whole subtrees of ``ARITY ** LEVELS``
leaves. Every block is appended on its own. The blocks' roots are then appended in the same way, and
what they learn extends the witnesses in their blocks.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railbook.functions.ordering import consecutive_ids
from railbook.session import shared_dir
from railbook.sources.tables import bounded_broadcast

ARITY = 8
LEVELS = 4  # of a block

# One step up the tree: the digests (32 bytes each) of the siblings before and after, each in one string.
WITNESS = "array<struct<before: binary, after: binary>>"
_STEPS = pa.list_(pa.struct([("before", pa.binary()), ("after", pa.binary())]))


class Appender:
    """A tree that grows leaf by leaf; ``witnesses`` holds what each leaf has learned so far."""

    def __init__(self) -> None:
        self.open: list[list[tuple[bytes, int]]] = [[]]  # nodes of each level's open run, with their first leaf
        self.witnesses: list[list[dict[str, bytes]]] = []

    def append(self, digest: bytes) -> None:
        self.witnesses.append([])
        self._add(0, digest, len(self.witnesses) - 1)

    def _add(self, level: int, digest: bytes, first: int) -> None:
        self.open[level].append((digest, first))
        if len(self.open[level]) == ARITY:
            self._close(level)

    def _close(self, level: int) -> None:
        """Complete the open run of a level: its nodes learn their siblings, and their parent is appended above."""
        run, self.open[level] = self.open[level], []
        digests = [digest for digest, _ in run]
        ends = [first for _, first in run[1:]] + [len(self.witnesses)]
        for n, ((_, first), end) in enumerate(zip(run, ends, strict=True)):
            step = {"before": b"".join(digests[:n]), "after": b"".join(digests[n + 1 :])}
            for leaf in range(first, end):
                self.witnesses[leaf].append(step)
        if level + 1 == len(self.open):
            self.open.append([])
        self._add(level + 1, sha256(b"".join(digests).hex().encode()).digest(), run[0][1])

    def root(self, levels: int | None = None) -> bytes:
        """Close all runs up to the one node that is left, or up to ``levels``."""
        level = 0
        while level != levels and (levels is not None or len(self.open) > level + 1 or len(self.open[level]) > 1):
            if self.open[level]:
                self._close(level)
            level += 1
        return self.open[level][0][0]


def digest(*columns: Column | str) -> Column:
    """SHA-256 (lower-case hex) of columns, each written as its length in bytes, a colon and its value, or as - for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]).cast("binary"), 256)


def _grow(nodes: DataFrame) -> DataFrame:
    """``nodes`` (tree, place in it from 0, digest) with their tree's ``top`` and their ``witness``."""
    sizes = nodes.groupBy("tree").agg(F.count("*").alias("size"))
    width = ARITY**LEVELS
    blocks = nodes.join(bounded_broadcast(sizes), "tree").withColumn("block", F.floor(F.col("place") / width))

    def append(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        tree = Appender()
        for node in table["digest"]:
            tree.append(node.as_py())
        top = tree.root(LEVELS if table["size"][0].as_py() > width else None)
        return pa.table({"tree": table["tree"], "place": table["place"], "block": table["block"], "digest": table["digest"],
                         "size": table["size"], "top": pa.array([top] * len(table), pa.binary()),
                         "witness": pa.array(tree.witnesses, _STEPS)})

    done = blocks.groupBy("tree", "block").applyInArrow(
        append, f"tree string, place long, block long, digest binary, size long, top binary, witness {WITNESS}").checkpoint()
    columns = ["tree", "place", "digest", "top", "witness"]
    roots = done.where((F.col("size") > width) & (F.col("place") % width == 0)).select(
        "tree", F.col("block").alias("place"), F.col("top").alias("digest"))
    if roots.isEmpty():
        return done.select(columns)
    above = _grow(roots).select("tree", F.col("place").alias("block"), F.col("top").alias("higher"), F.col("witness").alias("more"))
    return done.join(above, ["tree", "block"], "left").select(
        "tree", "place", "digest", F.coalesce("higher", "top").alias("top"),
        F.when(F.col("more").isNull(), F.col("witness")).otherwise(F.concat("witness", "more")).alias("witness"))


def build(leaves: DataFrame, group_col: str, order: Sequence[str], leaf_col: str = "leaf") -> DataFrame:
    """``leaves`` with ``subroot`` (of their group's tree), ``root`` (of the groups' tree) and ``witness``.

    ``leaf_col`` holds each row's digest in hex. Within a group, rows stand in the order of
    ``order``, nulls last, and equal rows in the order of their digests. Groups stand in the order of
    their bytes, null first. Every ARITY nodes in a row have one parent, the last ones of a level
    maybe fewer. A group of one row has that row's digest as its subroot. No rows give no rows.
    Columns with the names of results are replaced.
    """
    shared_dir(leaves.sparkSession)
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col)), F.lit(""))
    kept = leaves.drop("subroot", "root", "witness").withColumn("_tree", group).checkpoint()
    numbered = consecutive_ids(kept, ["_tree", *order, leaf_col], "_number", 0)
    firsts = numbered.groupBy("_tree").agg(F.min("_number").alias("_first"))
    placed = numbered.join(bounded_broadcast(firsts), "_tree").withColumn("_place", F.col("_number") - F.col("_first")).drop("_first", "_number").checkpoint()
    grown = _grow(placed.select(F.col("_tree").alias("tree"), F.col("_place").alias("place"), F.unhex(leaf_col).alias("digest")))
    subroots = grown.where("place = 0").select(F.col("tree").alias("_tree"), F.col("top").alias("digest"))
    tops = consecutive_ids(subroots, ["_tree"], "place", 0)
    above = _grow(tops.select(F.lit("").alias("tree"), "place", "digest")).withColumnRenamed("place", "_at").select(
        "_at", F.col("top").alias("_root"), F.col("witness").alias("_more"))
    named = tops.join(above, tops.place == above._at).select("_tree", "_root", "_more")
    steps = grown.select(F.col("tree").alias("_tree"), F.col("place").alias("_place"), "top", "witness")
    columns = [c for c in kept.columns if c != "_tree"]
    return placed.join(steps, ["_tree", "_place"]).join(bounded_broadcast(named), "_tree").select(
        *columns, F.lower(F.hex("top")).alias("subroot"), F.lower(F.hex("_root")).alias("root"),
        F.concat("witness", "_more").alias("witness"))


def _hex(value: Column) -> Column:
    return F.lower(F.hex(value))


def fold(leaf: Column | str, witness: Column | str) -> Column:
    """The root that a leaf's digest leads to with the siblings of ``witness``."""
    return F.aggregate(witness, F.col(leaf) if isinstance(leaf, str) else leaf, lambda node, step: F.sha2(
        F.concat(_hex(step["before"]), node, _hex(step["after"])).cast("binary"), 256))


def witness_digest(witness: Column | str) -> Column:
    """SHA-256 of all siblings of a witness, from the leaf up, left to right."""
    return F.sha2(F.array_join(F.transform(witness, lambda s: F.concat(_hex(s["before"]), _hex(s["after"]))), "").cast("binary"), 256)
