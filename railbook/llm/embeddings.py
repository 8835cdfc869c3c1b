"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

The vectors are projected on their main directions, and a rotation is learned that brings
them close to the corners of a cube, so that the signs of the rotated values make balanced
binary codes. Tables index different choices of the code's bits. Vectors that meet in a
table are compared by the cosine of the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railbook.llm.common import shuffle_partitions
from railbook.llm.components import components
from railbook.session import shared_dir

DEALS = 5  # times that the bits of the code are dealt out, in another order each time
TABLES = 4  # tables for each deal; each bit is in one of them
TRAINING_VECTORS = 20_000
PART = 2000  # vectors of a bucket that one comparison holds on each side


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # keeps squares in range
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class Quantiser:
    """Turns vectors into binary codes of up to 64 bits, and codes into one key for each table."""

    def __init__(self, vectors: np.ndarray, rounds: int = 30, seed: int = 0):
        rng = np.random.default_rng(seed)
        size = vectors.shape[1]
        # Where vectors are few, random ones fill up the directions that they leave out.
        unit = _unit(np.vstack([vectors, rng.normal(size=(max(0, 4 * size - len(vectors)), size))]))
        self.centre = unit.mean(axis=0)
        main = np.linalg.svd(unit - self.centre, full_matrices=False)[2][:64].T
        flat = (unit - self.centre) @ main
        rotation = np.linalg.qr(rng.normal(size=(main.shape[1],) * 2))[0]
        for _ in range(rounds):
            corners = np.where(flat @ rotation >= 0, 1.0, -1.0)
            left, _, right = np.linalg.svd(flat.T @ corners)
            rotation = left @ right
        self.project = main @ rotation
        bits = main.shape[1]
        self.tables = [part for _ in range(DEALS) for part in np.array_split(rng.permutation(bits), TABLES)]

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        code = (_unit(vectors) - self.centre) @ self.project >= 0
        return np.stack([code[:, part] @ (1 << np.arange(len(part))) for part in self.tables], axis=1)


def _links(unit: np.ndarray, keys: np.ndarray, table: int, side: np.ndarray, split: bool,
           threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a bucket at or above the threshold that no earlier table has brought together."""
    if split:  # two parts of a large bucket: only pairs across them
        left, right = np.flatnonzero(~side), np.flatnonzero(side)
        a, b = np.nonzero(unit[left] @ unit[right].T >= threshold)
        a, b = left[a], right[b]
    else:
        a, b = np.nonzero(np.triu(unit @ unit.T >= threshold, 1))
    fresh = ~(keys[a, :table] == keys[b, :table]).any(axis=1)
    return a[fresh], b[fresh]


def _roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Smallest row that links reach from each of ``n`` rows."""
    root = np.arange(n)
    while True:
        before = root.copy()
        least = np.minimum(root[a], root[b])
        np.minimum.at(root, a, least)
        np.minimum.at(root, b, least)
        root = root[root]
        if (root == before).all():
            return root


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _compare(table: pa.Table, threshold: float) -> pa.RecordBatch:
    """Links found in whole buckets, summed up for each vector, and a link to the smallest one that is reached."""
    bucket = table["bucket"].to_numpy()
    first, copies = table["first"].to_numpy(), table["copies"].to_numpy()
    unit, keys = _unit(_matrix(table["v"])), _matrix(table["keys"])
    index, side = table["table"].to_numpy(), table["side"].to_numpy()
    split = table["split"].to_numpy()
    bounds = [0, *(np.flatnonzero(np.diff(bucket)) + 1).tolist(), len(bucket)]
    rows, links, roots = [first[:0]], [copies[:0]], [first[:0]]
    for at, end in zip(bounds, bounds[1:], strict=False):
        if end - at < 2:
            continue
        part = slice(at, end)
        a, b = _links(unit[part], keys[part], index[at], side[part], split[at], threshold)
        if not len(a):
            continue
        n = end - at
        count = np.bincount(a, copies[part][b], n) + np.bincount(b, copies[part][a], n)
        some = np.flatnonzero(count)
        rows.append(first[part][some])
        links.append(count[some].astype(np.int64))
        roots.append(first[part][_roots(a, b, n)[some]])
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (rows, links, roots)], ["first", "n_links", "root"])


def near_duplicates(rows: DataFrame, threshold: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label", training: int = TRAINING_VECTORS) -> DataFrame:
    """For every row ``vec_id``, ``n_links`` and ``component_id``, linking vectors of one label with a cosine >= ``threshold``.

    n_links counts the vectors linked directly, component_id is the smallest id that links
    reach, the row's own included. Rows with a null label, and vectors that are null, empty or
    zero or hold null or non-finite values, have no links. Vectors of different lengths aren't
    linked. Equal vectors are compared once and counted as often as they occur; different
    vectors that share their smallest id count as one. The rotation is learned from at most
    ``training`` vectors, and every vector is indexed. No wrong link is made; of the pairs just
    at the threshold about one in twenty is missed, of closer ones fewer. Other columns are
    ignored, and an empty table gives no rows.
    """
    shared_dir(rows.sparkSession)
    every = rows.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).alias("label"),
                        F.transform(F.col(vector_col).cast("array<double>"), lambda x: x + F.lit(0.0)).alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.coalesce(finite & F.exists("v", lambda x: x != 0), F.lit(False))
    every = every.withColumn("v", F.when(sound, F.col("v")))
    groups = every.where("v is not null and label is not null").groupBy("label", "v").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies")).checkpoint()
    longest = groups.agg(F.max(F.size("v"))).first()[0]
    if longest is None:
        return every.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    # Zeros at the end change no cosine between vectors of one length.
    filled = groups.select("*", F.size("v").alias("length"), F.concat(
        "v", F.array_repeat(F.lit(0.0), F.lit(longest) - F.size("v"))).alias("w")).drop("v").withColumnRenamed("w", "v")
    sample = filled.orderBy(F.xxhash64("first"), "first").limit(training).select("v").toPandas()["v"]
    quantiser = Quantiser(np.stack(list(sample)))

    def table_keys(column: pa.Array) -> pa.Array:
        return pa.array(list(quantiser.keys(_matrix(column))), pa.list_(pa.int64()))

    tabled = filled.withColumn("keys", F.arrow_udf(table_keys, "array<long>")("v")).select("*", F.posexplode("keys").alias("table", "key"))
    bucket = ["label", "length", "table", "key"]
    sizes = tabled.groupBy(*bucket).agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / PART).cast("int")
    met = tabled.join(sizes, bucket).withColumn("own", F.pmod(F.xxhash64("first", "v"), parts).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), parts - 1)))  # every two parts of a large bucket meet
    met = met.select(F.xxhash64(*bucket, F.least("own", "other"), F.greatest("own", "other")).alias("bucket"), "table",
                     (F.col("own") > F.col("other")).alias("side"), (F.col("own") != F.col("other")).alias("split"),
                     "first", "copies", "keys", "v")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            same = np.flatnonzero(np.diff(batch["bucket"].to_numpy()))
            cut = int(same[-1]) + 1 if len(same) else 0  # the last bucket may go on in the next batch
            if held and batch.num_rows and (cut or held[-1]["bucket"][-1] != batch["bucket"][0]):
                yield _compare(pa.Table.from_batches([*held, batch.slice(0, cut)]), threshold)
                held = []
            elif cut:
                yield _compare(pa.Table.from_batches([batch.slice(0, cut)]), threshold)
            if batch.num_rows:
                held.append(batch.slice(cut))
        if held:
            yield _compare(pa.Table.from_batches(held), threshold)

    dealt = met.repartition(shuffle_partitions(rows), "bucket").sortWithinPartitions("bucket")
    found = dealt.mapInArrow(compare, "first long, n_links long, root long").checkpoint()
    reached = components(found, "first", "root").withColumnRenamed("node", "first")
    counted = found.groupBy("first").agg(F.sum("n_links").alias("found"))
    named = groups.join(counted, "first", "left").join(reached, "first", "left").select(
        "label", "v", (F.coalesce("found", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first").alias("component_id"))
    return every.join(named, ["label", "v"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))
