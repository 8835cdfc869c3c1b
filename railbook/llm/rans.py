"""Range asymmetric numeral system coder over a static table, many lanes at a time.

Symbol k of a block belongs to lane k mod LANES. All lanes take a step together as
numpy vectors and share one stream of 32-bit words, so a block is decoded without
anything from other blocks.
"""

from __future__ import annotations

import numpy as np

LANES = 4096
BITS = 20  # frequencies add up to 2**BITS
LOW = np.uint64(1 << 31)  # between steps a lane's state is at least this
_WORD = np.uint64(32)
_BITS = np.uint64(BITS)
_MASK = np.uint64((1 << BITS) - 1)


def frequencies(counts: np.ndarray) -> np.ndarray:
    """Whole-number frequencies of at least 1 that add up to 2**BITS, close to ``counts``."""
    counts = np.asarray(counts, dtype=np.float64) + 1e-9
    total = (1 << BITS) - len(counts)
    exact = counts / counts.sum() * total
    freq = np.floor(exact).astype(np.int64)
    short = total - int(freq.sum())
    freq[np.argsort(freq - exact, kind="stable")[:short]] += 1
    return (freq + 1).astype(np.uint64)


class Coder:
    def __init__(self, freq: np.ndarray):
        self.freq = freq.astype(np.uint64)
        self.start = np.cumsum(self.freq) - self.freq
        self.symbol = np.repeat(np.arange(len(freq), dtype=np.uint32), freq.astype(np.int64))

    def encode(self, ids: np.ndarray) -> bytes:
        """The final states of all lanes, then the words in the order in which decoding reads them."""
        state = np.full(LANES, LOW)
        words = []
        for at in range((len(ids) - 1) // LANES * LANES, -1, -LANES):
            step = ids[at : at + LANES]
            freq, lane = self.freq[step], state[: len(step)]
            full = lane >= (freq << np.uint64(31 - BITS + 32))
            words.append(lane[full].astype("<u4"))
            lane = np.where(full, lane >> _WORD, lane)
            count = lane // freq
            state[: len(step)] = (count << _BITS) + (lane - count * freq) + self.start[step]
        return state.astype("<u8").tobytes() + b"".join(w.tobytes() for w in reversed(words))

    def decode(self, data: bytes, n: int) -> np.ndarray:
        state = np.frombuffer(data, "<u8", LANES).copy()
        words = np.frombuffer(data, "<u4", offset=8 * LANES)
        out = np.empty(n, dtype=np.uint32)
        read = 0
        for at in range(0, n, LANES):
            lane = state[: min(LANES, n - at)]
            slot = lane & _MASK
            symbol = self.symbol[slot]
            out[at : at + LANES] = symbol
            lane = self.freq[symbol] * (lane >> _BITS) + slot - self.start[symbol]
            empty = np.flatnonzero(lane < LOW)
            lane[empty] = (lane[empty] << _WORD) | words[read : read + len(empty)]
            read += len(empty)
            state[: len(lane)] = lane
        return out
