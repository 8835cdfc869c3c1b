"""Stretches of a text that repeat with a fixed period, found by maximal pairs of its words.

Two places of a text that begin alike for exactly ``common`` words and have different words at
their left make a maximal pair. If they are at most ``common`` words apart, the text repeats itself
from the first place to the end of what the second one shares, and no neighbouring word carries the
repetition on. So such pairs are the runs, without any extension.

The pairs come from the tree of LCP intervals over the sorted suffixes, walked from the leaves up.
Every interval holds its places in text order with the class of the word at their left. Only places
that become neighbours when two intervals merge are compared: a place in between would mean a
shorter period. The smaller interval is put into the larger one.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from railbook.llm.common import texts

Run = tuple[int, int, int]  # first word, length in words, period

_MIX = np.uint64(0x9E3779B97F4A7C15)
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _may_repeat(words: list[bytes], common: int) -> bool:
    """Whether any ``common`` words in a row seem to occur twice; never wrong when it says no."""
    codes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    count = len(codes) - common + 1
    if count < 2:
        return False
    grams = np.zeros(count, np.uint64)
    for i in range(common):
        grams *= _MIX
        grams += codes[i : i + count]
    grams.sort()
    return bool((grams[1:] == grams[:-1]).any())


def _sorted_suffixes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in ascending order, and how many words each shares with the one before it."""
    n = len(codes)
    ranks = [np.append(np.unique(codes, return_inverse=True)[1] + 1, 0)]  # of the first 1, 2, 4 ... words; 0 is the end
    while ranks[-1].max() < n:
        now, width = ranks[-1], 1 << (len(ranks) - 1)
        ahead = now[np.minimum(np.arange(n) + width, n)]
        ranks.append(np.append(np.unique(now[:n] * (n + 1) + ahead, return_inverse=True)[1] + 1, 0))
    order = np.argsort(ranks[-1][:n])
    a, b, common = order[:-1], order[1:], np.zeros(n - 1, np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        left, right = ranks[level][np.minimum(a + common, n)], ranks[level][np.minimum(b + common, n)]
        common += (left == right).astype(np.int64) << level
    return order, np.append(0, common)


def find_runs(words: list[bytes], least: int = 12) -> list[Run]:
    """All runs of at least ``least`` words and two periods, by start and then period."""
    half = -(-least // 2)  # a run's period is at most half of it, so its pair shares the other half
    if not _may_repeat(words, half):
        return []
    seen: dict[bytes, int] = {}
    codes = np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words))
    order, shared = _sorted_suffixes(codes)
    left = [-1, *codes.tolist()]  # class of the word at the left of each place
    found: list[Run] = []

    def check(a: int, b: int, common: int) -> None:
        gap = b - a
        if gap <= common and gap + common >= least and left[a] != left[b]:
            found.append((a, gap + common, gap))

    def merge(one: list[int], other: list[int], common: int) -> list[int]:
        large, small = (one, other) if len(one) >= len(other) else (other, one)
        for place in small:
            insort(large, place)
        own = set(small)
        for place in small:
            at = bisect_left(large, place)
            if at and large[at - 1] not in own:
                check(large[at - 1], place, common)
            if at + 1 < len(large) and large[at + 1] not in own:
                check(place, large[at + 1], common)
        return large

    near = shared >= half
    near |= np.append(near[1:], False)  # the first suffix of an interval too
    open_: list[tuple[int, list[int]]] = []  # intervals, and what each shares with the next one
    last: list[int] = []
    for place, common in zip([*order[near].tolist(), -1], [*shared[near].tolist(), 0], strict=True):
        while open_ and open_[-1][0] >= common:
            before, places = open_.pop()
            last = merge(places, last, before)
        if common >= half:
            open_.append((common, last))
        last = [place]
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words without those that any run has after its first period."""
    if not runs:
        return words
    steps = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        steps[start + period] += 1
        steps[start + length] -= 1
    return [w for w, gone in zip(words, np.cumsum(steps[:-1]).tolist(), strict=True) if not gone]


def periodic_runs(docs: DataFrame, least: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``runs`` (start, length and period in words) and ``collapsed``, the text with one period of each run.

    Words are what white space (blank, tab to carriage return) separates. Runs have at least
    ``least`` words and two periods, and their smallest period counts. The words left are joined by
    one blank. A null text or one without words has no runs and collapses to an empty text. Texts
    are handled one by one, each whole, so rows with equal ids stay apart. Other columns are
    ignored, and an empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, collapsed = [], []
            for text in batch["text"]:
                words = text.as_py().split()
                runs = find_runs(words, least)
                found.append([{"start": s, "length": n, "period": p} for s, n, p in runs])
                collapsed.append(b" ".join(collapse(words, runs)).decode())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, _RUNS), pa.array(collapsed, pa.string())],
                                             ["doc_id", "runs", "collapsed"])

    rows = texts(docs, id_col, text_col).select("doc_id", F.col("text").cast("binary"))
    return rows.mapInArrow(run, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
