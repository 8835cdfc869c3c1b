"""Exact encoding and decoding with a SentencePiece model of the merge (BPE) type.

A text's encoding is the one sequence of pieces in which no two neighbours would have
merged differently, had they been encoded together. So the encoder tries the longest
piece at each position (an Aho-Corasick automaton finds it), then the shorter ones that
it begins with. It checks each against the piece before by merging the two again, and
steps back where nothing fits. The pieces before a position are always the same, so a position that failed once is marked
in a bitfield and never tried again.
"""

from __future__ import annotations

import codecs
import functools
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"  # stands for a blank in pieces
CHUNK = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")

UNKNOWN = " ⁇ ".encode()

# Every byte that is no part of a character decodes to one replacement character.
codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceCoder:
    """Encoder and decoder of one model file with byte fallback.

    Remembers the ids of up to ``limit`` chunks (a word with the blanks before it).
    """

    def __init__(self, path: str, limit: int = 1_000_000):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.normalize = model.normalize
        self.begin, self.end = model.bos_id(), model.eos_id()
        self.limit = limit
        self.seen: dict[str, bytes] = {}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.ids: dict[str, int] = {}
        self.score: dict[str, float] = {}
        self.bytes = [0] * 256
        self.raw: list[bytes] = []  # what each id decodes to
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                self.raw.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i):
                self.raw.append(b"")
            elif model.is_unknown(i):
                self.raw.append(UNKNOWN)
            else:
                self.ids[piece], self.score[piece] = i, model.get_score(i)
                self.raw.append(piece.replace(SPACE, " ").encode())
        self.table = np.array([*self.raw, b""], dtype=object)[:-1]
        known = {c for p in self.ids for c in p}
        if not any(self.bytes) or not known <= self.ids.keys() or any(re.search(f"[^{SPACE}]{SPACE}|\n", p) for p in self.ids):
            raise ValueError("the model must have byte fallback, every character as a piece, and blanks only where words begin")
        self.characters = frozenset(known)
        self.codes = {p: i.to_bytes(4, "little") for p, i in self.ids.items()}
        self.found = ahocorasick.Automaton()
        whole = {p for p in self.ids if self._merge(p) == [p]}  # other pieces never come out of merging
        # The longest other piece that each piece begins with, "" for a single character.
        self.shorter = {p: next((p[:n] for n in range(len(p) - 1, 0, -1) if p[:n] in whole), "") for p in whole}
        for piece in whole:
            self.found.add_word(piece, piece)
        self.found.make_automaton()

    def _merge(self, text: str) -> list[str]:
        """Merge the best-scored neighbours, the first of equals, until no two make a piece."""
        score = self.score.get
        parts = list(text)
        joint = [score(a + b, -np.inf) for a, b in zip(parts, parts[1:], strict=False)]  # what each pair of neighbours scores
        while joint and (best := max(joint)) > -np.inf:
            at = joint.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del joint[at]
            if at:
                joint[at - 1] = score(parts[at - 1] + parts[at], -np.inf)
            if at < len(joint):
                joint[at] = score(parts[at] + parts[at + 1], -np.inf)
        return parts

    def _fit(self, before: str, piece: str) -> bool:
        if len(self.pairs) >= self.limit:
            self.pairs.clear()
        fit = self.pairs[before, piece] = self._merge(before + piece) == [before, piece]
        return fit

    def _known(self, text: str) -> bytes:
        """Ids of a text whose characters are all pieces."""
        if text in self.shorter:
            return self.codes[text]
        size = len(text)
        failed = None  # a bit for each position, from the first failure on
        fits, longest, shorter = self.pairs.get, self.found.iter_long, self.shorter
        taken: list[str] = []
        last = ""
        at = 0
        while at < size:
            for _, piece in longest(text, at):  # the longest piece, and the longest after it while they fit
                end = at + len(piece)
                if failed and failed[end >> 3] >> (end & 7) & 1:
                    break
                if last:
                    fit = fits((last, piece))
                    if not (self._fit(last, piece) if fit is None else fit):
                        break
                taken.append(piece)
                last = piece
                at = end
            else:
                break
            while piece := shorter[piece]:
                end = at + len(piece)
                if failed and failed[end >> 3] >> (end & 7) & 1:
                    continue
                fit = not last or fits((last, piece))
                if self._fit(last, piece) if fit is None else fit:
                    taken.append(piece)
                    last = piece
                    at = end
                    break
            else:
                failed = failed or bytearray(size // 8 + 1)
                failed[at >> 3] |= 1 << (at & 7)
                at -= len(taken.pop())
                last = taken[-1] if taken else ""
        return b"".join([self.codes[p] for p in taken])

    def _chunk(self, text: str) -> bytes:
        if self.characters.issuperset(text):
            return self._known(text)
        ids: list[bytes] = []
        known = ""
        for c in text:
            if c in self.ids:
                known += c
                continue
            ids += [self._known(known)] if known else []
            ids.append(np.array([self.bytes[b] for b in c.encode()], dtype="<u4").tobytes())
            known = ""
        return b"".join([*ids, self._known(known)] if known else ids)

    def encode(self, text: str) -> bytes:
        """Ids of a text between the begin and end ids, unsigned 32-bit and little-endian."""
        chunks = CHUNK.findall(self.normalize(text))
        ids = list(map(self.seen.get, chunks))
        if None in ids:
            new = {c: self._chunk(c) for c in {c for c, i in zip(chunks, ids, strict=True) if i is None}}
            ids = [new[c] if i is None else i for c, i in zip(chunks, ids, strict=True)]
            if len(self.seen) + len(new) > self.limit:
                self.seen.clear()
            self.seen.update((c, i) for c, i in new.items() if len(c) <= 40)
        mark = np.array([self.begin, self.end], dtype="<u4").tobytes()
        return mark[:4] + b"".join(ids) + mark[4:]

    def decode(self, ids: bytes) -> str:
        parts = self.table[np.frombuffer(ids, "<u4")].tolist()
        text = b"".join(parts).decode(errors="each_byte")
        first = next(filter(None, parts), b"")
        return text if first == UNKNOWN else text.removeprefix(" ")  # encoding puts a blank before the first word


@functools.lru_cache(maxsize=1)
def coder(path: str) -> PieceCoder:
    """The coder of a model, kept for the life of the Python worker."""
    return PieceCoder(path)


def encode(text: Column | str, model: str) -> Column:
    """Ids of each text (binary: unsigned 32-bit, little-endian), begin and end ids included; null counts as empty.

    ``model`` is the path of a SentencePiece file that executors can read.
    """

    @F.arrow_udf("binary")
    def run(column: pa.Array) -> pa.Array:
        encode_one = coder(model).encode
        return pa.array([encode_one(t.as_py() or "") for t in column], pa.binary())

    return run(text)


def decode(ids: Column | str, model: str) -> Column:
    """The text of each row of ids as ``encode`` gives them; null stays null."""

    @F.arrow_udf("string")
    def run(column: pa.Array) -> pa.Array:
        decode_one = coder(model).decode
        return pa.array([None if (v := i.as_py()) is None else decode_one(v) for i in column], pa.string())

    return run(ids)
