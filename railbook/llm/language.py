"""Language-model scores of documents: a hashed maximum-entropy model over exact word counts.

Documents are read once, into blocks of numbered words. All words of the training documents are
counted. The most frequent ones are a kind of their own, the others share a kind by their last two
bytes. The maximum-entropy model gives the probability of each word's kind from the words before it,
and the counts give the word's share of its kind. Every task makes gradient updates on its own
blocks; the tasks' weights are then averaged, each row by how much it was used.

Only tables of fixed size (the kinds and the weights) reach the driver. The counts of all words,
which grow with the corpus, stay distributed and are joined to the blocks that ask for them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from railbook.llm.maxent import KINDS, ROWS, SIDE, MaxEnt, classes, history, in_batches
from railbook.session import run_dir

BLOCK_WORDS = 2_000_000  # a block closes at the end of the document that reaches this
WAITING = 16_384  # words kept as Python objects before they go into an Arrow array
FREQUENT = 768  # words that are a kind of their own
END = b" "  # closes every text; no word is like it
NEAR = 64  # words of this rank and above are told apart as neighbours
SUMS = 4

_BLOCK = pa.schema([("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("learned", pa.list_(pa.bool_())),
                    ("lengths", pa.list_(pa.int64())), ("words", pa.binary()), ("codes", pa.binary()), ("ends", pa.binary()),
                    ("counts", pa.binary())])
_BLOCK_SQL = ("block long, doc_ids array<long>, learned array<boolean>, lengths array<long>, words binary, codes binary, "
              "ends binary, counts binary")


def _planes(numbers: np.ndarray) -> bytes:
    """Unsigned 32-bit numbers, first all their lowest bytes, last the highest, which are mostly zero and compress well."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _numbers(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _numbered(words: list[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
    """Each word's number among the different words, and these in the order in which they first come."""
    parts = pa.chunked_array(words).dictionary_encode().chunks
    return np.concatenate([x.indices.to_numpy() for x in parts]), parts[0].dictionary.to_numpy(zero_copy_only=False)


def _parsed(docs: DataFrame) -> DataFrame:
    """Blocks of documents: each word's number among the block's different words, and those words' codes and training counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, learned, lengths, found, waiting = [], [], [], [], []
        held = 0

        def close() -> pa.RecordBatch:
            words, different = _numbered([*found, pa.array(waiting, pa.binary())])
            found.clear()
            codes = np.fromiter(map(xxh3_64_intdigest, different), np.uint64, len(different))
            ends = np.fromiter((xxh3_64_intdigest(w[-2:]) % (KINDS - FREQUENT) for w in different), np.uint16, len(different))
            counts = np.bincount(words[np.repeat(learned, lengths)], minlength=len(different))
            values = (ids[0], ids, learned, lengths, _planes(words), codes.tobytes(), ends.tobytes(), _planes(counts))
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, _BLOCK, strict=True)], schema=_BLOCK)

        for batch in batches:
            for doc, learn, text in zip(batch["doc_id"].to_pylist(), batch["learn"].to_pylist(), batch["text"], strict=True):
                words = text.as_py().lower().split()
                words.append(END)
                ids.append(doc)
                learned.append(learn)
                lengths.append(len(words))
                held += len(words)
                waiting += words
                if len(waiting) >= WAITING:
                    found.append(pa.array(waiting, pa.binary()))
                    waiting = []
                if held >= BLOCK_WORDS:
                    yield close()
                    ids, learned, lengths, found, waiting = [], [], [], [], []
                    held = 0
        if ids:
            yield close()

    return _stored(docs.mapInArrow(run, _BLOCK_SQL).withColumn("block", F.monotonically_increasing_id()), "words")


def _stored(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` written to the shared folder and read again, compressed, unlike a checkpoint."""
    folder = run_dir(rows.sparkSession, purpose)
    rows.write.option("compression", "zstd").parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def _asked(blocks: DataFrame) -> DataFrame:
    """One row for each different word of each block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, codes, ends, counts in zip(batch["block"], batch["codes"], batch["ends"], batch["counts"], strict=True):
                codes = np.frombuffer(codes.as_py(), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(codes), block.as_py())), pa.array(np.arange(len(codes), dtype=np.int32)), pa.array(codes),
                     pa.array(np.frombuffer(ends.as_py(), np.uint16).astype(np.int32)),
                     pa.array(_numbers(counts.as_py()).astype(np.int64))], ["block", "number", "code", "ending", "n"])

    return blocks.select("block", "codes", "ends", "counts").mapInArrow(run, "block long, number int, code long, ending int, n long")


def _added_up(parts: DataFrame) -> np.ndarray:
    """Sum of the arrays (one binary column, all of one fixed size) of all rows, added up in SUMS tasks first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for part in batch["part"]:
                part = np.frombuffer(part.as_py(), np.float32)
                total = part.copy() if total is None else np.add(total, part, out=total)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["part"])

    rows = parts.repartition(SUMS).mapInArrow(run, "part binary").collect()
    return np.sum([np.frombuffer(r.part, np.float32) for r in rows], axis=0) if rows else np.zeros(0, np.float32)


def _kinds(codes: np.ndarray, ends: np.ndarray, frequent: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Kinds of words: the rank of a frequent one (``frequent`` has their codes in ascending order), else one for its ending."""
    kinds = ends + np.uint16(FREQUENT)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, codes), len(frequent) - 1)
        kinds = np.where(frequent[at] == codes, ranks[at].astype(np.uint16), kinds)
    return kinds


def _sequence(row: dict, learned: bool) -> tuple[np.ndarray, np.ndarray]:
    """Kind and position in its text of each word of a block's training documents, or of all its documents."""
    lengths = np.array(row["lengths"])
    position = np.arange(lengths.sum(), dtype=np.int32) - np.repeat((np.cumsum(lengths) - lengths).astype(np.int32), lengths)
    kinds = np.frombuffer(row["kinds"], np.uint16)[_numbers(row["words"])]
    if learned:
        mine = np.repeat(np.array(row["learned"]), lengths)
        return kinds[mine], position[mine]
    return kinds, position


def _arrays(blocks: DataFrame, kinds_of, make) -> DataFrame:
    """The array that ``make`` builds from all of a task's blocks.

    ``kinds_of`` runs in the same Python process; as a column of its own it would take a second one for each task.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for at in range(batch.num_rows):
                one = batch.slice(at, 1)
                yield {"kinds": kinds_of(one["codes"], one["ends"])[0].as_py()} | one.drop_columns(["codes", "ends"]).to_pylist()[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array([make(rows(batches)).astype(np.float32).tobytes()], pa.binary())], ["part"])

    return blocks.select("learned", "lengths", "words", "codes", "ends").mapInArrow(run, "part binary")


def log_scores(docs: DataFrame, learn_col: str, id_col: str = "doc_id", text_col: str = "text", rounds: int = 1) -> DataFrame:
    """Scores of all texts by a model learned from the rows where ``learn_col`` is true.

    Texts are lower-cased (A-Z) and cut into words at white space (blank, tab to carriage return);
    one end follows the last word and counts as a word. Columns: doc_id, n_tokens, n_known (words
    that the training texts have), train_tokens (words of all training texts), base_score (log10
    probability by word counts alone, each raised by 0.1) and score (by the model). A null text is
    empty. Without training texts all words are equally unknown. Rows with equal ids stay apart.
    Words are told apart by 64-bit codes. Other columns are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(learn_col), F.lit(False)).alias("learn"),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    blocks = _parsed(rows)
    asked = _asked(blocks)
    known = asked.where("n > 0").groupBy("code").agg(F.sum("n").alias("n"), F.first("ending").alias("ending"))
    known = _stored(known, "counts")

    best = known.orderBy(F.desc("n"), "code").limit(FREQUENT).select("code").toPandas()["code"].to_numpy(np.int64)
    ranks = np.argsort(best)
    frequent = best[ranks]
    rare = known.join(F.broadcast(spark.createDataFrame([(int(c),) for c in best], "code long")), "code", "left_anti")
    total = known.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    inside = np.zeros((KINDS, 2))  # words of each kind in the training texts, and how many different ones
    for row in rare.groupBy("ending").agg(F.sum("n"), F.count("*")).collect():  # one row for each ending
        inside[FREQUENT + row[0]] = row[1:]

    def kinds(codes: pa.Array, ends: pa.Array) -> pa.Array:
        return pa.array([_kinds(np.frombuffer(c.as_py(), np.int64), np.frombuffer(e.as_py(), np.uint16), frequent, ranks).tobytes()
                         for c, e in zip(codes, ends, strict=True)], pa.binary())

    def neighbours(found: Iterator[dict]) -> np.ndarray:
        counts = np.zeros(KINDS * NEAR)
        for row in found:
            seen, position = _sequence(row, True)
            for part in in_batches(seen):
                for back in (1, 2, 3):
                    inner = position[part] >= back
                    one, other = seen[part][inner].astype(np.int64), history(seen, position, back, part)[inner].astype(np.int64)
                    for a, b in ((one, other), (other, one)):
                        counts += np.bincount(a * NEAR + np.minimum(b, NEAR - 1), minlength=len(counts))
        return counts

    place = classes(_added_up(_arrays(blocks, kinds, neighbours)).reshape(-1, NEAR)) if total[0] else np.arange(KINDS)
    place = place.astype(np.uint16)
    weights = np.zeros((ROWS, SIDE), np.float32)
    for _ in range(rounds if total[0] else 0):
        start = spark.sparkContext.broadcast(weights)

        def updated(found: Iterator[dict], start=start) -> np.ndarray:
            model, seen = MaxEnt(start.value.copy()), np.zeros(ROWS, np.float32)
            for row in found:
                words, position = _sequence(row, True)
                if len(words):
                    model.learn(place[words], position, seen)
            return np.column_stack([model.weights * seen[:, None], seen])

        sums = _added_up(_arrays(blocks, kinds, updated)).reshape(ROWS, SIDE + 1)
        weights = np.where(sums[:, -1:] > 0, sums[:, :-1] / np.maximum(sums[:, -1:], 1e-30), weights).astype(np.float32)
    model = spark.sparkContext.broadcast(weights)
    words, different = total

    def score(block: pa.Table, counts: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        kinds = np.frombuffer(row["kinds"], np.uint16)
        n = np.zeros(len(kinds))
        n[counts["number"].to_numpy()] = counts["n"].to_numpy()
        base = np.log10((n + 0.1) / (words + 0.1 * (different + 1)))
        share = np.where(kinds < FREQUENT, 0, np.log10((n + 0.1) / (inside[kinds, 0] + 0.1 * (inside[kinds, 1] + 1))))
        number = _numbers(row["words"])
        sequence, position = _sequence(row, False)
        by_model = MaxEnt(model.value).log10(place[sequence], position) + share[number]
        lengths = np.array(row["lengths"])
        starts = np.cumsum(lengths) - lengths
        return pa.table({
            "doc_id": pa.array(row["doc_ids"], pa.int64()), "n_tokens": lengths,
            "n_known": np.add.reduceat((n[number] > 0).astype(np.int64), starts), "train_tokens": np.full(len(lengths), words, np.int64),
            "base_score": np.add.reduceat(base[number], starts), "score": np.add.reduceat(by_model, starts)})

    answers = asked.select("block", "number", "code").join(known.select("code", "n"), "code").select("block", "number", "n")
    blocks = blocks.select("block", "doc_ids", "lengths", "words", F.arrow_udf(kinds, "binary")("codes", "ends").alias("kinds"))
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
