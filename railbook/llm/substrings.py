"""Passages repeated across documents, found by relative Lempel-Ziv parsing.

Documents are cut by id into reference blocks of bounded size. A block's index holds each of its
windows of consecutive words once, by hash and place. The indexes are dealt out by hash range, where
every window learns its place in the first block that has it. The pages of words around these places are
then fetched from the reference blocks, and each document is parsed greedily: a factor begins at a repeated
window and goes on as long as the words of document and reference are the same. The next factor begins
at the first repeated window that is not wholly inside the last one, so that windows across the
border of two factors are found as well.

Hashes only propose places. No word leaves unless the words themselves were compared.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from railbook.llm.common import shuffle_partitions, unused_name
from railbook.llm.order import id_ranges

BLOCK_BYTES = 8_000_000  # text of a reference block, on average
PAGE = 64  # words of a reference block that are fetched together
WORD = re.compile(rb"[ \t-\r]*[^ \t-\r]+")  # a word with the white space before it
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("words", pa.int64()), ("block", pa.int32())]))


class _Words:
    """The words of a block's documents, one after the other, in order of id and text.

    ``text`` has a blank after each word and a line feed after the last one of a document; ``ends`` has their places.
    """

    def __init__(self, ids: list, texts: list[bytes | None]):
        texts = [t or b"" for t in texts]
        self.order = sorted(range(len(ids)), key=lambda i: (ids[i] is None, ids[i] or 0, texts[i]))
        self.texts = [texts[i] for i in self.order]
        ranked = [ids[i] for i in self.order]
        self.rank = np.cumsum([n > 0 and ranked[n] != ranked[n - 1] for n in range(len(ranked))])  # the same for equal ids
        split = [b" ".join(t.split()) for t in self.texts]
        self.text = np.frombuffer(b"".join(s + b"\n" for s in split if s), np.uint8)
        self.ends = _word_ends(self.text)
        self.lengths = np.array([s.count(b" ") + 1 if s else 0 for s in split], np.int64)
        self.stops = np.cumsum(self.lengths)  # number of the word after each document's last one

    def page(self, number: int) -> bytes:
        """PAGE words, or those that are left, each with the blank or line feed after it."""
        start = number * PAGE
        return self.text[self.ends[start - 1] + 1 if start else 0 : self.ends[start : start + PAGE][-1] + 1].tobytes()


def _word_ends(text: np.ndarray) -> np.ndarray:
    return np.flatnonzero((text == 32) | (text == 10))


class _Windows:
    """Hashes of all windows of a block; ``uniq`` has each once, in ascending order, and ``head`` where it is first."""

    def __init__(self, block: _Words, width: int):
        every = np.fromiter((xxh3_64_intdigest(w) for t in block.texts for w in t.split()), np.uint64, len(block.ends))
        count = max(0, len(every) - width + 1)
        hashes = np.zeros(count, np.uint64)
        for i in range(width):
            hashes *= _BASE
            hashes += every[i : i + count]
        doc = np.repeat(np.arange(len(block.lengths), dtype=np.int32), block.lengths)[:count]
        self.at = np.flatnonzero(np.arange(count) + width <= block.stops[doc])  # windows within one document
        self.doc = doc[self.at]
        hashes = hashes[self.at]
        rank = np.argsort(hashes, kind="stable")
        ranked = hashes[rank]
        fresh = np.append(True, ranked[1:] != ranked[:-1])[: len(ranked)]
        self.uniq = ranked[fresh]
        self.head = rank[fresh]
        self.place = np.empty(len(rank), np.int32)  # of each window's hash in uniq
        self.place[rank] = np.cumsum(fresh) - 1


def _cuts(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Where each of ``buckets`` equal hash ranges begins and ends."""
    bounds = [(i << 64) // buckets for i in range(1, buckets)]
    return np.array([0, *np.searchsorted(hashes, np.array(bounds, dtype=np.uint64)), len(hashes)])


def _planes(numbers: np.ndarray) -> bytes:
    """Numbers as compressed bytes, first all their lowest ones, last the highest, which are mostly zero."""
    return zstandard.compress(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes(), 1)


def _numbers(planes: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(planes), np.uint8).reshape(size, -1).T).view(kind).ravel()


def _first_places(table: pa.Table) -> pa.Table:
    """For each block, the windows of a hash range that an earlier block has: their place, that block, and the place there."""
    table = table.sort_by("block")
    parts = [np.cumsum(_numbers(h.as_py(), np.uint64), dtype=np.uint64) for h in table["steps"]]
    owner = np.repeat(table["block"].to_numpy().astype(np.int32), [len(p) for p in parts])
    place = np.concatenate([_numbers(p.as_py(), np.int32) for p in table["places"]])
    hashes = np.concatenate(parts)
    rank = np.argsort(hashes, kind="stable")
    ranked = hashes[rank]
    fresh = np.append(True, ranked[1:] != ranked[:-1])
    first = rank[np.maximum.accumulate(np.where(fresh, np.arange(len(rank)), 0))]
    rank, first = rank[~fresh], first[~fresh]
    asking = np.argsort(owner[rank], kind="stable")
    rank, first = rank[asking], first[asking]
    blocks, starts = np.unique(owner[rank], return_index=True)
    found = np.column_stack([place[rank], owner[first], place[first]])
    return pa.table({"block": pa.array(blocks, pa.int32()),
                     "found": pa.array([f.tobytes() for f in np.split(found, starts[1:])] if len(blocks) else [], pa.binary())})


def _requests(table: pa.Table, width: int) -> pa.Table:
    """What a block asks for: one row for each page of words of a reference block, and one with all runs of repeated windows.

    A run has the place of its first window, the reference block, the place there, and the number of windows.
    """
    found = np.frombuffer(b"".join(f.as_py() for f in table["found"]), np.int32).reshape(-1, 3)
    found = found[np.argsort(found[:, 0])]
    begin = np.flatnonzero(np.append(True, (np.diff(found, axis=0) != (1, 0, 1)).any(axis=1)))
    runs = np.column_stack([found[begin], np.diff(begin, append=len(found)).astype(np.int32)])
    first, last = runs[:, 2] // PAGE, (runs[:, 2] + runs[:, 3] + width - 2) // PAGE
    source, page = np.unique(np.column_stack([np.repeat(runs[:, 1], last - first + 1), _counted(first, last - first + 1)]), axis=0).T
    return pa.table({"asker": pa.array(np.full(len(page) + 1, table["block"][0].as_py()), pa.int32()),
                     "source": pa.array([*source.tolist(), None], pa.int32()), "page": pa.array([*page.tolist(), None], pa.int32()),
                     "runs": pa.array([None] * len(page) + [runs.tobytes()], pa.binary())})


def _counted(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length says, one after the other."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


class _Parser:
    """Greedy parse of a block's documents against earlier documents of the block and the fetched words of earlier blocks."""

    def __init__(self, block: _Words, own: int, answers: pa.Table, width: int):
        self.width, self.stops = width, block.stops
        w = _Windows(block, width)
        reference = np.full(len(w.uniq), -1)  # number of the word where each window begins in its reference
        source = np.full(len(w.uniq), own, np.int32)
        runs = np.frombuffer(b"".join(r.as_py() for r in answers["runs"] if r.is_valid), np.int32).reshape(-1, 4)
        texts = [block.text]
        if len(runs):
            pages = answers.filter(answers["page"].is_valid()).sort_by([("source", "ascending"), ("page", "ascending")])
            keys = (pages["source"].to_numpy().astype(np.int64) << 32) + pages["page"].to_numpy()
            follows = np.append(np.diff(keys) == 1, False)  # else the words after a page are others than in the reference
            texts += [np.frombuffer(t.as_py() if f else t.as_py()[:-1] + b"\n", np.uint8)
                      for t, f in zip(pages["words"], follows, strict=True)]
            lengths = np.array([len(_word_ends(t)) for t in texts])
            one = np.repeat(np.arange(len(runs)), runs[:, 3])
            there = _counted(runs[:, 2], runs[:, 3])
            hits = w.place[np.searchsorted(w.at, _counted(runs[:, 0], runs[:, 3]))]
            at = np.searchsorted(keys, (runs[one, 1].astype(np.int64) << 32) + there // PAGE)
            reference[hits] = np.cumsum(lengths)[at] + there % PAGE
            source[hits] = runs[one, 1]
        self.text = np.concatenate(texts)
        self.ends = _word_ends(self.text)
        earlier = block.rank[w.doc[w.head[w.place]]] < block.rank[w.doc]
        place = np.where(reference[w.place] >= 0, reference[w.place], np.where(earlier, w.at[w.head[w.place]], -1))
        repeated = place >= 0
        self.at, self.place, self.source = w.at[repeated], place[repeated], source[w.place[repeated]]
        self.bounds = np.searchsorted(w.doc[repeated], np.arange(len(block.texts) + 1))

    def _agreeing(self, word: int, other: int, stop: int) -> int:
        """How many words from ``word`` on, before ``stop``, are those from ``other`` on."""
        i, j = (int(self.ends[n - 1]) + 1 if n else 0 for n in (word, other))
        most, same, step = int(self.ends[stop - 1]) - i, 0, 256
        while same < most:
            step = min(step, most - same, len(self.text) - j - same)
            differs = self.text[i + same : i + same + step] != self.text[j + same : j + same + step]
            at = int(differs.argmax())
            if differs[at]:
                same += at
                break
            same, step = same + step, 2 * step
        whole = self.text[j + same] in (10, 32)  # the reference's word ends here too
        return int(np.searchsorted(self.ends, i + same, "right" if whole else "left")) - word

    def factors(self, doc: int) -> list[dict]:
        """Repeated spans of a document, in order, and the block of each one's reference."""
        found, at, end = [], int(self.bounds[doc]), int(self.bounds[doc + 1])
        begin = int(self.stops[doc - 1]) if doc else 0
        while at < end:
            word = int(self.at[at])
            words = self._agreeing(word, int(self.place[at]), int(self.stops[doc]))
            if words >= self.width:
                found.append({"start": word - begin, "words": words, "block": int(self.source[at])})
                at += int(np.searchsorted(self.at[at:end], word + words - self.width, "right"))
            else:  # other words with the same hash
                at += 1
        return found


def without_repeats(docs: DataFrame, width: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without words that a window shared with a document of smaller id covers.

    Words are what white space (blank, tab to carriage return) separates. Windows are
    ``width`` consecutive words of one document of the input. Words leave with the white space
    before them; a text that loses none stays as it is, and null becomes empty. Columns are
    those of ``docs`` and n_words, n_removed and spans (start and length in words, and the
    block whose words it repeats), which replace columns of these names. Windows that only
    documents of equal id share stay; null ids are equal to each other and come last. An empty
    table gives no rows. A repeated window stays in the rare case that the first window with its
    64-bit hash has other words.
    """
    added = ("n_words", "n_removed", "spans")
    kept = docs.drop(*added)
    names = kept.columns
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    blocks = max(shuffle_partitions(docs), -(-size // BLOCK_BYTES))
    block_col = unused_name(kept, "block")
    ranged = id_ranges(kept, id_col, block_col, blocks)

    def words_of(table: pa.Table) -> _Words:
        return _Words(table[id_col].to_pylist(), table[text_col].cast(pa.binary()).to_pylist())

    def index(table: pa.Table) -> pa.Table:
        w = _Windows(words_of(table), width)
        places = w.at[w.head].astype(np.int32)
        cuts = _cuts(w.uniq, blocks)
        full = np.flatnonzero(np.diff(cuts))
        parts = [slice(cuts[i], cuts[i + 1]) for i in full]
        return pa.table({
            "range": pa.array(full, pa.int32()), "block": pa.array([table[block_col][0].as_py()] * len(full), pa.int32()),
            "steps": pa.array([_planes(np.diff(w.uniq[p], prepend=np.uint64(0))) for p in parts], pa.binary()),
            "places": pa.array([_planes(places[p]) for p in parts], pa.binary())})

    def cut_out(table: pa.Table, wanted: pa.Table) -> pa.Table:
        block = words_of(table) if wanted.num_rows else None
        return pa.table({"source": wanted["source"], "page": wanted["page"],
                         "words": pa.array([block.page(n) for n in wanted["page"].to_pylist()], pa.binary())})

    def parse(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = words_of(table)
        parser = _Parser(block, table[block_col][0].as_py(), answers, width) if table.num_rows else None
        removed, spans, out = [], [], []
        for n, text in enumerate(block.texts):
            factors = parser.factors(n)
            gone = np.zeros(block.lengths[n], bool)
            for f in factors:
                gone[f["start"] : f["start"] + f["words"]] = True
            if factors:
                text = b"".join(x for x, g in zip(WORD.findall(text), gone.tolist(), strict=True) if not g)
            removed.append(int(gone.sum()))
            spans.append(factors)
            out.append(text.decode())
        table = table.take(pa.array(block.order, pa.int64()))
        columns = {c: table[c] for c in names} | {text_col: pa.array(out, pa.string())}
        return pa.table(columns | {"n_words": pa.array(block.lengths), "n_removed": pa.array(removed, pa.int64()),
                                   "spans": pa.array(spans, _SPANS)})

    indexes = ranged.groupBy(block_col).applyInArrow(index, "range int, block int, steps binary, places binary")
    firsts = indexes.groupBy("range").applyInArrow(_first_places, "block int, found binary")
    requests = firsts.groupBy("block").applyInArrow(lambda t: _requests(t, width), "asker int, source int, page int, runs binary")
    asked = requests.where("page is not null").drop("runs")
    # However many blocks ask for a page, its block cuts it out once.
    pages = ranged.groupBy(block_col).cogroup(asked.select("source", "page").distinct().groupBy("source")).applyInArrow(
        cut_out, "source int, page int, words binary")
    answers = asked.join(pages, ["source", "page"]).unionByName(
        requests.where("runs is not null").select("asker", "runs"), allowMissingColumns=True)
    schema = kept.withColumns({"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long"), "spans": F.lit(None).cast(
        "array<struct<start: long, words: long, block: int>>")}).schema
    return ranged.groupBy(block_col).cogroup(answers.groupBy("asker")).applyInArrow(parse, schema)
