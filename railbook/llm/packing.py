"""Packing of tokenised documents into training sequences of fixed length.

Bounded-space online packing: every task reads its documents once, in order, and
keeps a fixed number of windows open. What is left of a document after its full
windows goes to the open window it fits most tightly. When it fits none and no
more may be opened, the fullest window is emitted. At the end of the task the open
windows are merged: their pieces are laid end to end and cut at window ends, so
only the last one is padded. Nothing is shuffled, and memory doesn't grow with the
table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from railbook.llm.common import texts
from railbook.llm.tokenizing import encoder

SCHEMA = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"
_ARROW = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
                    ("sequence_id", pa.int64()), ("offset", pa.int64())])

Piece = tuple[int, int, bytes, int]  # document, start in it, ids (four bytes each), tokens of the document


def pack(pieces: Iterable[Piece], length: int, open_windows: int) -> Iterator[list[Piece]]:
    """Windows of at most ``length`` tokens that hold every token of ``pieces`` once."""
    size = 4 * length
    windows: list[tuple[int, list[Piece]]] = []  # free bytes and pieces of each open window
    for doc, start, ids, total in pieces:
        whole = len(ids) - len(ids) % size
        for at in range(0, whole, size):
            yield [(doc, start + at // 4, ids[at : at + size], total)]
        if whole == len(ids):
            continue
        rest = (doc, start + whole // 4, ids[whole:], total)
        need = len(rest[2])
        best = min((i for i, (free, _) in enumerate(windows) if free >= need), key=lambda i: windows[i][0], default=None)
        if best is not None:
            windows[best] = (windows[best][0] - need, [*windows[best][1], rest])
            continue
        if len(windows) >= open_windows:
            yield windows.pop(min(range(len(windows)), key=lambda i: windows[i][0]))[1]
        windows.append((size - need, [rest]))
    yield from _merge([piece for _, window in windows for piece in window], size)


def _merge(pieces: list[Piece], size: int) -> Iterator[list[Piece]]:
    window: list[Piece] = []
    free = size
    for doc, start, ids, total in pieces:
        at = 0
        while at < len(ids):
            part = ids[at : at + free]
            window.append((doc, start + at // 4, part, total))
            at, free = at + len(part), free - len(part)
            if not free:
                yield window
                window, free = [], size
    if window:
        yield window


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, length: int = 2048, open_windows: int = 64,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of all documents with their place in sequences of at most ``length`` tokens.

    ``tokenizer`` is the path of a ``tokenizers`` file with byte-level or word BPE.
    Every document ends with ``end_id``; a null or empty text is that token alone.
    Columns: doc_id, start (tokens of the document before the piece), ids (unsigned
    32-bit, little-endian), doc_tokens (of the document), sequence_id, offset (in the
    sequence, without gaps). Other input columns are ignored. Rows with equal ids are
    packed as separate documents. An empty table gives no rows.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        first = TaskContext.get().partitionId() << 33

        def pieces() -> Iterator[Piece]:
            for batch in batches:
                for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                    ids = encode(text.as_py()) + end
                    yield doc, 0, ids, len(ids) // 4

        rows: list[tuple] = []
        held = 0
        for number, window in enumerate(pack(pieces(), length, open_windows)):
            offset = 0
            for doc, start, ids, total in window:
                rows.append((doc, start, ids, total, first + number, offset))
                offset += len(ids) // 4
            held += offset
            if held > 1_000_000:
                yield _batch(rows)
                rows, held = [], 0
        if rows:
            yield _batch(rows)

    return texts(docs, id_col, text_col).mapInArrow(run, SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _ARROW, strict=True)],
                                      schema=_ARROW)
