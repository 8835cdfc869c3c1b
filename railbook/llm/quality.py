"""Quality classifier for documents: a byte-level convolutional network in numpy.

Every byte has a learned vector. Learned filters look at chunks of 16 bytes that overlap by
half and cover the whole text. Each filter keeps its highest response over all chunks, and a
logistic layer combines these into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STRIDE = 8  # bytes between chunks, half of a chunk
SLAB = 1 << 18  # bytes that are held as vectors at once
TRAINING_DOCUMENTS = 4000
TRAINING_BYTES = 200_000  # longer documents are scored, but not learned from


def _cells(text: bytes) -> np.ndarray:
    """The bytes of a text in rows of STRIDE, filled up with zeros, and a row of zeros at the end."""
    rows = -(-max(1, len(text)) // STRIDE) + 1
    out = np.zeros(rows * STRIDE, np.uint8)
    out[: len(text)] = np.frombuffer(text, np.uint8)
    return out.reshape(rows, STRIDE)


class ByteNet:
    """Weights of the network. ``fit`` learns them, ``score`` applies them."""

    def __init__(self, filters: int = 32, size: int = 8, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.filters = filters
        self.vectors = rng.normal(0, 0.5, (256, size)).astype(np.float32)
        self.first, self.second = rng.normal(0, 0.1, (2, STRIDE * size, filters)).astype(np.float32)  # halves of a chunk
        self.bias = np.zeros(filters, np.float32)
        self.out = rng.normal(0, 0.3, filters).astype(np.float32)
        self.base = np.zeros(1, np.float32)

    def _responses(self, cells: np.ndarray) -> np.ndarray:
        """Response of every filter to every chunk, that is to every two rows of ``cells``."""
        x = self.vectors[cells].reshape(len(cells), -1)
        return (x @ self.first)[:-1] + (x @ self.second)[1:]

    def _peaks(self, texts: list[bytes]) -> np.ndarray:
        """Highest response of each filter to each text."""
        peaks = np.full((len(texts), self.filters), -np.inf, np.float32)
        held, rows, owners = [], 0, []

        def flush() -> None:
            if held:
                found = self._responses(np.concatenate(held))
                starts = np.cumsum([0, *(len(h) for h in held[:-1])])
                for at, h, n in zip(starts, held, owners, strict=True):
                    np.maximum(peaks[n], found[at : at + len(h) - 1].max(axis=0), out=peaks[n])

        for n, text in enumerate(texts):
            cells = _cells(text)
            for at in range(0, len(cells) - 1, SLAB // STRIDE):
                held.append(cells[at : at + SLAB // STRIDE + 1])
                owners.append(n)
                rows += len(held[-1])
                if rows >= SLAB // STRIDE:
                    flush()
                    held, rows, owners = [], 0, []
        flush()
        return peaks

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability of label 1 for each text."""
        logit = np.maximum(self._peaks(texts) + self.bias, 0) @ self.out + self.base
        return 1 / (1 + np.exp(-np.clip(logit.astype(np.float64), -40, 40)))

    def fit(self, texts: list[bytes], labels: np.ndarray, rounds: int = 12, batch: int = 32, rate: float = 0.004,
            seed: int = 0) -> ByteNet:
        """Learn by gradient steps (Adam); only the chunk with a filter's highest response teaches that filter."""
        share = float(np.clip(labels.mean(), 0.01, 0.99)) if len(labels) else 0.5
        self.base[:] = np.log(share / (1 - share))
        if len(labels) == 0 or labels.min() == labels.max():
            self.out[:] = 0
            return self
        weights = [self.vectors, self.first, self.second, self.bias, self.out, self.base]
        means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        rng, step = np.random.default_rng(seed), 0
        cells = [_cells(t) for t in texts]
        for turn in range(rounds):
            order = rng.permutation(len(texts))
            for at in range(0, len(order), batch):
                step += 1
                some = order[at : at + batch]
                for w, g, m, s in zip(weights, self._gradient([cells[i] for i in some], labels[some]), means, squares, strict=True):
                    m += 0.1 * (g - m)
                    s += 0.01 * (g * g - s)
                    w -= rate * (1 - turn / rounds) * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-6)
        return self

    def _gradient(self, batch: list[np.ndarray], labels: np.ndarray) -> list[np.ndarray]:
        every = np.concatenate(batch)
        found = self._responses(every)
        starts = np.cumsum([0, *(len(c) for c in batch[:-1])])
        top = np.array([at + found[at : at + len(c) - 1].argmax(axis=0) for at, c in zip(starts, batch, strict=True)])
        peak = np.take_along_axis(found, top, axis=0) + self.bias
        hidden = np.maximum(peak, 0)
        error = (1 / (1 + np.exp(-np.clip(hidden @ self.out + self.base, -40, 40))) - labels) / len(labels)
        back = error[:, None] * self.out * (peak > 0)
        vectors = np.zeros_like(self.vectors)
        halves = []
        for weight, rows in ((self.first, top), (self.second, top + 1)):
            seen = every[rows]  # text, filter, byte
            x = self.vectors[seen].reshape(*top.shape, -1)
            halves.append(np.einsum("tf,tfx->xf", back, x))
            np.add.at(vectors, seen, (back[..., None] * weight.T).reshape(*top.shape, STRIDE, -1))
        return [vectors, *halves, back.sum(axis=0), error @ hidden, error.sum(keepdims=True)]


def train(docs: DataFrame, labels: DataFrame, label_col: str = "quality", documents: int = TRAINING_DOCUMENTS) -> ByteNet:
    """A network learned from at most ``documents`` labelled texts, picked by a hash of their id.

    Rows without a label or without a document are left out. With no labels, or only one
    kind, every text gets the share of label 1 (one half if there are none).
    """
    named = labels.where(F.col(label_col).isNotNull()).select("doc_id", F.col(label_col).cast("float").alias("label"))
    short = docs.where(F.coalesce(F.octet_length("text"), F.lit(0)) <= TRAINING_BYTES)
    chosen = short.select("doc_id").join(named, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)
    rows = short.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label").toPandas()
    rows = rows.sort_values(["doc_id", "label"])
    return ByteNet().fit([(t or "").encode() for t in rows["text"]], rows["label"].to_numpy(np.float32))


def score(text: Column | str, model: ByteNet) -> Column:
    """Probability, from 0 to 1, that each text is good; the whole text counts, and null is an empty text."""

    @F.arrow_udf("double")
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            found = [model.score([(t.as_py() or "").encode() for t in column[at : at + 256]]) for at in range(0, len(column), 256)]
            yield pa.array(np.concatenate([np.zeros(0), *found]))

    return run(text)
