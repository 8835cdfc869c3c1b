"""Files of token ids, compressed with a static range asymmetric numeral system.

A token store is a folder with two Parquet tables, so any storage that Spark
reaches can hold it:

- ``frequencies``: symbol and frequency, the table that all blocks share;
- ``blocks``: one row for each run of documents. ``part`` and ``block`` give its
  place in ascending order of document id, ``part_start`` the ids before it in its
  part, ``doc_ids`` and ``lengths`` its documents, ``payload`` the coded ids and
  ``crc`` their checksum. Each row is a checkpoint: it is decoded on its own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railbook.llm.common import shuffle_partitions, texts
from railbook.llm.rans import Coder, frequencies
from railbook.llm.tokenizing import encoder
from railbook.session import run_dir

BLOCK_TOKENS = 1_000_000  # a block closes at the end of the document that reaches this
SUMS = 16

_HEAD = [("part", pa.int32()), ("block", pa.int32()), ("part_start", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
         ("lengths", pa.list_(pa.int64()))]
_HEAD_SQL = "part int, block int, part_start long, doc_ids array<long>, lengths array<long>"
_TOKENS = pa.schema([*_HEAD, ("low", pa.binary()), ("high", pa.binary()), ("counts", pa.list_(pa.list_(pa.int64())))])
_BLOCKS = pa.schema([*_HEAD, ("payload", pa.binary()), ("crc", pa.int64())])


def _row(schema: pa.Schema, *values) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, schema, strict=True)], schema=schema)


def _tokenise(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Blocks of ids in ascending document order, split into low and high bytes, and each part's symbol counts."""
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(tokenizer)
        part = TaskContext.get().partitionId()
        counts = np.zeros(max(coder.tokenizer.get_vocab_size(), end_id + 1), dtype=np.int64)
        block = before = held = 0
        docs, ids = [], []

        def close() -> pa.RecordBatch:
            every = np.frombuffer(b"".join(ids), "<u4")
            np.add(counts, np.bincount(every, minlength=len(counts)), out=counts)
            return _row(_TOKENS, part, block, before, docs, [len(x) // 4 for x in ids],
                        (every & 0xFFFF).astype("<u2").view(np.uint8).reshape(-1, 2).T.tobytes(),
                        (every >> 16).astype("<u2").tobytes(), None)

        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                docs.append(doc)
                ids.append(coder.encode(text.as_py()) + end)
                held += len(ids[-1]) // 4
                if held >= BLOCK_TOKENS:
                    yield close()
                    block, before, held, docs, ids = block + 1, before + held, 0, [], []
        if docs:
            yield close()
        seen = np.flatnonzero(counts)
        yield _row(_TOKENS, part, None, None, None, None, None, None, np.stack([seen, counts[seen]], axis=1).tolist())

    ordered = docs.repartitionByRange(shuffle_partitions(docs), "doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(run, f"{_HEAD_SQL}, low binary, high binary, counts array<array<long>>")


def _ids(low: bytes, high: bytes) -> np.ndarray:
    halves = np.frombuffer(low, np.uint8).reshape(2, -1).T
    return np.ascontiguousarray(halves).view("<u2").ravel().astype(np.uint32) | (np.frombuffer(high, "<u2").astype(np.uint32) << 16)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1, id_col: str = "doc_id",
                 text_col: str = "text") -> None:
    """Write the ids of all documents, each closed by ``end_id``, as a token store at ``path``.

    ``tokenizer`` is the path of a ``tokenizers`` file. A null text counts as empty
    and gives ``end_id`` alone. Documents with equal ids stay separate, in any order
    among themselves. Other columns are ignored; an empty table gives an empty store.
    """
    spark = docs.sparkSession
    stage = f"{run_dir(spark, 'tokens')}/ids"
    _tokenise(texts(docs, id_col, text_col), tokenizer, end_id).write.option("compression", "zstd").parquet(stage)
    tokens = spark.read.parquet(stage)
    size = max(encoder(tokenizer).tokenizer.get_vocab_size(), end_id + 1)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            for part in batch["counts"]:
                symbols, n = np.array(part.as_py(), dtype=np.int64).reshape(-1, 2).T
                total[symbols] += n
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["symbol", "n"])

    # The parts' counts are added up in SUMS tasks, so that few rows are left for each symbol.
    sums = tokens.where("counts is not null").select("counts").repartition(SUMS).mapInArrow(add, "symbol long, n long")
    counts = np.zeros(size)
    for row in sums.groupBy("symbol").agg(F.sum("n").alias("n")).collect():  # at most one for each entry of the vocabulary
        counts[row.symbol] = row.n
    freq = frequencies(counts)
    spark.createDataFrame([(i, int(f)) for i, f in enumerate(freq)], "symbol int, frequency long").coalesce(1).write.parquet(
        f"{path}/frequencies")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(freq)
        for batch in batches:
            for r in batch.to_pylist():
                ids = _ids(r["low"], r["high"])
                yield _row(_BLOCKS, *(r[n] for n, _ in _HEAD), coder.encode(ids), zlib.crc32(ids.astype("<u4").tobytes()))

    blocks = tokens.where("block is not null").drop("counts")
    blocks.mapInArrow(run, f"{_HEAD_SQL}, payload binary, crc long").write.option("compression", "uncompressed").parquet(
        f"{path}/blocks")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a token store: doc_id, start (ids before it in the store), ids (unsigned 32-bit, little-endian).

    Blocks are decoded in parallel; one whose checksum doesn't match raises an error.
    """
    table = spark.read.parquet(f"{path}/frequencies").orderBy("symbol").collect()
    freq = np.array([r.frequency for r in table], dtype=np.uint64)
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(freq)
        for batch in batches:
            for r in batch.to_pylist():
                data = coder.decode(r["payload"], sum(r["lengths"])).astype("<u4").tobytes()
                if zlib.crc32(data) != r["crc"]:
                    raise ValueError(f"block {r['block']} of part {r['part']} is damaged")
                ends = np.cumsum(r["lengths"])
                starts = ends - r["lengths"]
                yield pa.RecordBatch.from_arrays([
                    pa.array(r["doc_ids"], pa.int64()), pa.array(starts + r["before"]),
                    pa.array([data[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)], pa.binary()),
                ], schema=schema)

    blocks = spark.read.parquet(f"{path}/blocks")
    # One row for each part, so the running sum in one task stays small.
    sizes = blocks.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))
    placed = blocks.join(F.broadcast(offsets), "part").withColumn("before", F.col("earlier") + F.col("part_start"))
    return placed.mapInArrow(run, "doc_id long, start long, ids binary")
