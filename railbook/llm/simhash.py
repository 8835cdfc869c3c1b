"""Near-duplicate documents by SimHash fingerprints, found with Golay-code fuzzy hashing.

A fingerprint is cut into three segments. The binary Golay code is perfect: every 23-bit
word lies within three bits of exactly one codeword. The codewords nearest to a segment
and to all segments one bit away, one or six of them, are its fuzzy keys, and two segments
that differ in at most two bits have a neighbour, and so a key, in common. If two
fingerprints differ in at most two bits, one of their segments is equal and the next one
shares a key. Both together are what fingerprints are joined by; then their bits are counted.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from railbook.llm.common import texts
from railbook.llm.components import components
from railbook.session import shared_dir

SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and length
GOLAY = 0b101011100011  # generator polynomial of the code
MAX_BITS = 2
PAIRED = 64  # fingerprints of a bucket up to which it is joined with itself


def simhash(text: str, words: int = 3) -> int:
    """The 64-bit fingerprint: a bit is set if it is set in over half of the shingles' hashes."""
    found = text.encode().lower().split()
    if not found:
        return 0
    shingles = zip(*(found[i:] for i in range(words)), strict=False) if len(found) >= words else [found]
    hashes = np.fromiter(map(partial(xxh64_intdigest, seed=42), map(b" ".join, shingles)), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 100_000):
        part = hashes[at : at + 100_000].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: Column | str, words: int = 3) -> Column:
    """SimHash of each text as a long with the same 64 bits; A-Z count as a-z, null as empty."""

    @F.arrow_udf("long")
    def run(column: pa.Array) -> pa.Array:
        found = np.array([simhash(t.as_py() or "", words) for t in column], dtype=np.uint64)
        return pa.array(found.view(np.int64))

    return run(text)


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words by the generator polynomial."""
    for bit in range(22, 10, -1):
        words = np.where(words >> bit & 1, words ^ (GOLAY << (bit - 11)), words)
    return words


def _corrections() -> np.ndarray:
    """For every remainder, the one error of at most three bits that leaves it."""
    errors = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)])
    table = np.zeros(1 << 11, dtype=np.int64)
    table[_syndrome(errors)] = errors
    return table


_TABLE = _corrections()


def fuzzy_keys(segments: np.ndarray, length: int) -> np.ndarray:
    """Codeword numbers near each segment: of itself and of all words one bit away, one row each, with repeats."""
    near = segments[:, None] ^ np.array([0, *(1 << i for i in range(length))])
    return (near ^ _TABLE[_syndrome(near)]) >> 11


def _join_keys(prints: pa.Array) -> pa.Array:
    bits = prints.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    parts = [(bits >> np.uint64(at) & np.uint64((1 << n) - 1)).astype(np.int64) for at, n in SEGMENTS]
    keys = []
    for i, exact in enumerate(parts):
        j = (i + 1) % len(parts)
        keys.append((i << 40 | exact << 12)[:, None] | fuzzy_keys(parts[j], SEGMENTS[j][1]))
    return pa.array([np.unique(row) for row in np.hstack(keys)], pa.list_(pa.int64()))


def close_pairs(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints (column ``print``, all different) within two bits of each other.

    Buckets of up to PAIRED fingerprints are joined with themselves and give every close
    pair. In larger ones every fingerprint meets the others in the words at most one bit
    away from it: two fingerprints have such a word in common exactly if they differ in at
    most two bits, and no word has more than 65 of them. There, each is linked to the
    smallest one at the word, so links don't grow with the square of a bucket.
    """
    shared_dir(prints.sparkSession)
    keyed = prints.select("print", F.explode(F.arrow_udf(_join_keys, "array<long>")("print")).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    met = keyed.join(sizes, "key").checkpoint()
    few = met.where(F.col("n") <= PAIRED)
    pairs = few.select("key", F.col("print").alias("a")).join(few.select("key", F.col("print").alias("b")), "key")
    pairs = pairs.where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS))
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << i if i < 63 else -(1 << 63)).cast("long") for i in range(64)])
    many = met.where(F.col("n") > PAIRED).select("print").distinct()
    spots = many.select("print", F.explode(flips).alias("flip")).groupBy(F.col("print").bitwiseXOR(F.col("flip")))
    stars = spots.agg(F.collect_set("print").alias("prints")).where(F.size("prints") > 1)
    return pairs.select("a", "b").union(stars.select(F.array_min("prints").alias("a"), F.explode("prints").alias("b")))


def near_duplicates(docs: DataFrame, words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's ``print`` (the fingerprint as a long) and ``component_id``.

    Documents whose fingerprints differ in at most two bits are linked; component_id is the
    smallest id that links reach, the document's own included. Documents without words have
    fingerprint zero and are linked like others; a null text has no words. Rows that share an
    id count as one document. Other columns are ignored; an empty table gives no rows.
    """
    shared_dir(docs.sparkSession)
    marked = texts(docs, id_col, text_col).select("doc_id", fingerprints("text", words).alias("print")).checkpoint()
    firsts = marked.groupBy("print").agg(F.min("doc_id").alias("first"))
    reached = components(close_pairs(firsts.select("print")), "a", "b").withColumnRenamed("node", "print")
    rooted = firsts.join(reached, "print", "left").withColumn("root", F.coalesce("component", "print"))
    # Few fingerprints have others near them, so a group's members are summed up before they meet.
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(least, "root").select("print", "component_id")
    return marked.join(named, "print").select("doc_id", "print", "component_id")
