"""Toxicity scores from a linear classifier over character n-grams.

Every n-gram that a text holds is one feature. Features are scaled by the
naive Bayes log-count ratio of the two classes before a logistic regression
weighs them, so n-grams that both classes use alike hardly count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnmart.llm.batches import slices, utf8

BITS = 20  # n-grams are hashed into 2 ** BITS features


class GramHasher:
    """Turns texts into the distinct hashed character n-grams they hold."""

    def __init__(self, sizes: tuple[int, ...] = (3, 4, 5)):
        self.sizes = sizes
        self._slot = np.zeros(1 << BITS, np.int32)

    def __call__(self, text: str) -> np.ndarray:
        chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
        found = []
        state = chars * np.uint32(2654435761)
        for n in range(2, max(self.sizes) + 1):
            if len(chars) < n:
                break
            state = (state[:-1] ^ (state[:-1] >> np.uint32(15))) * np.uint32(2246822519) + chars[n - 1:]
            if n in self.sizes:
                found.append((state * np.uint32(3266489917)) >> np.uint32(32 - BITS))
        if not found:
            return np.zeros(0, np.uint32)
        ids = np.concatenate(found)
        # The last writer of a slot stands for all equal n-grams: distinct values without a sort.
        order = np.arange(len(ids), dtype=np.int32)
        self._slot[ids] = order
        return ids[self._slot[ids] == order]


class ToxicityModel:
    """Weights per hashed n-gram and a bias."""

    def __init__(self, weights: np.ndarray, bias: float, sizes: tuple[int, ...]):
        self.weights, self.bias, self.sizes = weights, bias, sizes

    @classmethod
    def fit(cls, texts: list[str], labels: list[int], counts: dict | None = None,
            sizes: tuple[int, ...] = (3, 4, 5), min_texts: int = 4, epochs: int = 6,
            rate: float = 0.05, decay: float = 1e-4, seed: int = 5) -> ToxicityModel:
        """Fit on labelled texts; ``counts`` gives the true number of rows per label.

        N-grams in fewer than ``min_texts`` texts are left out. With one class
        only (or no texts at all) every score is that class's share.
        """
        y = np.asarray(labels, np.float64)
        counts = counts or {1: int(y.sum()), 0: int(len(y) - y.sum())}
        ones, zeros = counts.get(1, 0), counts.get(0, 0)
        empty = np.zeros(1 << BITS, np.float32)
        if not len(y) or y.min() == y.max():
            return cls(empty, float(np.log((ones + 0.01) / (zeros + 0.99))), sizes)
        grams, held = GramHasher(sizes), np.zeros((2, 1 << BITS))
        rows = [grams(t) for t in texts]
        for ids, label in zip(rows, y, strict=True):
            held[int(label), ids] += 1
        ratio = np.log((held[1] + 1) / (y.sum() + 2)) - np.log((held[0] + 1) / (len(y) - y.sum() + 2))
        ratio[held.sum(axis=0) < min_texts] = 0
        rows = [ids[ratio[ids] != 0] for ids in rows]
        w, bias, total, mean, step = np.zeros(1 << BITS), 0.0, np.zeros(1 << BITS), 0.0, 0
        random = np.random.default_rng(seed)
        for epoch in range(epochs):
            for k in random.permutation(len(rows)):
                ids = rows[k]
                x = ratio[ids]
                scale = 1.0 / max(1.0, float(x @ x) ** 0.5)
                z = w[ids] @ x + bias
                g = 1 / (1 + np.exp(-np.clip(z, -30, 30))) - y[k]
                w[ids] -= rate * (g * x * scale + decay * w[ids])
                bias -= rate * g * scale
            if epoch >= epochs // 2:  # average the later epochs
                total, mean, step = total + w, mean + bias, step + 1
        w, bias = total / step, mean / step
        # The sample is balanced; move the bias to the classes' true shares.
        bias += np.log((ones + 1) / (zeros + 1)) - np.log((y.sum() + 1) / (len(y) - y.sum() + 1))
        return cls((w * ratio).astype(np.float32), float(bias), sizes)

    def score(self, texts: list[str]) -> np.ndarray:
        grams = GramHasher(self.sizes)
        z = np.array([float(self.weights[grams(t)].sum(dtype=np.float64)) for t in texts]) + self.bias
        return 1 / (1 + np.exp(-np.clip(z, -500, 500)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """``(key, score)`` for the whole text of every row, 1 meaning surely toxic.

    Null and empty texts get the score of the bias alone. Repeated rows are
    scored alike; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "t"):
            texts = [b.decode("utf-8", "replace") for b in batch.column("t").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("k"), pa.array(shared.value.score(texts), pa.float64())], [key, "score"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("k"), utf8(text).alias("t")).mapInArrow(
        run, f"`{key}` {kind}, score double")
