"""Document quality from attention over passages, learned from document labels alone.

A text is a bag of passages. Each passage is encoded, gated attention decides
how much it counts, and the weighted mean of the encodings is classified, so a
long run of junk shows even when the rest of the text reads well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnmart.llm.batches import slices, utf8, windows

PASSAGE = 512  # bytes
#: Byte classes: padding, lower case, upper case, digit, space, line end, sentence mark, other mark, non-ASCII.
CLASSES = 9


def _classes() -> np.ndarray:
    table = np.full(256, 7, np.uint8)
    table[0] = 0
    for code, chars in ((1, "abcdefghijklmnopqrstuvwxyz"), (2, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
                        (3, "0123456789"), (4, " \t"), (5, "\n\r"), (6, ".,;:?'\"()-")):
        table[[ord(c) for c in chars]] = code
    table[128:] = 8
    return table


_CLASS = _classes()


def passage_features(passages: np.ndarray, used: np.ndarray) -> np.ndarray:
    """Shares of byte-class pairs, and the share of distinct 6-byte grams, of each passage."""
    n, width = passages.shape
    kinds = _CLASS[passages].astype(np.int32)
    pairs = kinds[:, :-1] * CLASSES + kinds[:, 1:] + (np.arange(n, dtype=np.int32) * CLASSES ** 2)[:, None]
    shares = np.bincount(pairs.ravel(), minlength=n * CLASSES ** 2).reshape(n, CLASSES, CLASSES)
    shares = shares[:, 1:, 1:].reshape(n, -1) / np.maximum(used - 1, 1)[:, None]
    grams = passages[:, :width - 5].astype(np.uint32)
    for k in range(1, 6):
        grams = grams * np.uint32(0x01000193) + passages[:, k:width - 5 + k]
    grams = np.sort(grams * np.uint32(2654435761), axis=1)
    distinct = 1 + np.count_nonzero(grams[:, 1:] != grams[:, :-1], axis=1)
    whole = np.maximum(used - 5, 1)
    fresh = np.clip(distinct - (used < width), 1, whole) / whole
    return np.column_stack([np.sqrt(shares), fresh, fresh ** 4, used / width]).astype(np.float32)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


class QualityModel:
    """Passage encoder, gated attention and classifier, with its input scaling."""

    def __init__(self, params: dict[str, np.ndarray], mean: np.ndarray, scale: np.ndarray):
        self.p, self.mean, self.scale = params, mean, scale

    @classmethod
    def fit(cls, texts: list[str], labels: list[int], counts: dict | None = None, units: int = 16,
            epochs: int = 40, rate: float = 0.01, decay: float = 1e-4, seed: int = 3) -> QualityModel:
        """Fit on labelled texts; ``counts`` gives the true number of rows per label.

        With one class only, or no texts, every score is that class's share.
        """
        random, y = np.random.default_rng(seed), np.asarray(labels, np.float64)
        counts = counts or {1: int(y.sum()), 0: int(len(y) - y.sum())}
        x, first = _encode_texts(texts)
        d = x.shape[1]
        shapes = {"W": (d, units), "b": (units,), "V": (units, units), "U": (units, units),
                  "a": (units,), "c": (units,), "o": ()}
        p = {k: random.normal(0, 1 / max(1, s[0] if s else 1) ** 0.5, s) * (k not in "bo")
             for k, s in shapes.items()}
        mean, scale = np.zeros(d), np.ones(d)
        if not len(y) or y.min() == y.max():
            p["c"] = np.zeros(units)
            p["o"] = np.log((counts.get(1, 0) + 0.01) / (counts.get(0, 0) + 0.99))
            return cls(p, mean, scale)
        mean, scale = x.mean(axis=0), x.std(axis=0) + 0.02
        x = (x - mean) / scale
        m, v, step = {k: 0.0 for k in p}, {k: 0.0 for k in p}, 0
        for epoch in range(epochs):
            order = random.permutation(len(y))
            for part in np.array_split(order, max(1, len(order) // 64)):
                rows = np.concatenate([np.arange(first[k], first[k + 1]) for k in part])
                at = np.concatenate(([0], np.cumsum(first[part + 1] - first[part])))
                grads = cls(p, mean, scale)._gradients(x[rows], at, y[part])
                step += 1
                for k, g in grads.items():
                    g = g + decay * p[k] * (k not in "bo")
                    m[k], v[k] = 0.9 * m[k] + 0.1 * g, 0.999 * v[k] + 0.001 * g * g
                    p[k] = p[k] - rate * (1 - epoch / epochs) * (m[k] / (1 - 0.9 ** step)) / (
                        np.sqrt(v[k] / (1 - 0.999 ** step)) + 1e-8)
        # The sample is balanced; move the bias to the classes' true shares.
        p["o"] = p["o"] + np.log((counts.get(1, 0) + 1) / (counts.get(0, 0) + 1)) - np.log(
            (y.sum() + 1) / (len(y) - y.sum() + 1))
        return cls(p, mean, scale)

    def _forward(self, x: np.ndarray, at: np.ndarray) -> dict[str, np.ndarray]:
        p, bag = self.p, np.repeat(np.arange(len(at) - 1), np.diff(at))
        h = np.tanh(x @ p["W"] + p["b"])
        t, s = np.tanh(h @ p["V"]), _sigmoid(h @ p["U"])
        e = (t * s) @ p["a"]
        w = np.exp(e - np.maximum.reduceat(e, at[:-1])[bag])
        w /= np.add.reduceat(w, at[:-1])[bag]
        z = np.add.reduceat(w[:, None] * h, at[:-1], axis=0)
        return {"bag": bag, "h": h, "t": t, "s": s, "w": w, "z": z, "score": _sigmoid(z @ p["c"] + p["o"])}

    def _gradients(self, x: np.ndarray, at: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        p, f = self.p, self._forward(x, at)
        bag, h, t, s, w = f["bag"], f["h"], f["t"], f["s"], f["w"]
        out = (f["score"] - y) / len(y)
        dz = (out[:, None] * p["c"])[bag]
        dw = (dz * h).sum(axis=1)
        de = w * (dw - np.add.reduceat(w * dw, at[:-1])[bag])
        dt, ds = de[:, None] * p["a"] * s * (1 - t * t), de[:, None] * p["a"] * t * s * (1 - s)
        dh = (w[:, None] * dz + dt @ p["V"].T + ds @ p["U"].T) * (1 - h * h)
        return {"W": x.T @ dh, "b": dh.sum(axis=0), "V": h.T @ dt, "U": h.T @ ds,
                "a": (t * s).T @ de, "c": f["z"].T @ out, "o": out.sum()}

    def score(self, texts: pa.Array) -> np.ndarray:
        """Scores of a column of UTF-8 bytes."""
        if not len(texts):
            return np.zeros(0)
        x, first = _encode(texts)
        return self._forward((x - self.mean) / self.scale, first)["score"]


def _encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    passages, first, used = windows(texts, PASSAGE)
    step = 256  # passages whose arrays fit the processor's cache
    return np.concatenate([passage_features(passages[k:k + step], used[k:k + step])
                           for k in range(0, len(passages), step)]), first


def _encode_texts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    if not texts:
        texts = [""]
    return _encode(pa.array([t.encode("utf-8", "replace") for t in texts], pa.binary()))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text",
                  score: str = "quality_score") -> DataFrame:
    """``docs`` with the score of each whole text, 1 meaning surely good.

    Null and empty texts are scored as one empty passage. Repeated rows are
    scored alike and all columns come back unchanged; a column that already
    has the name ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c != score]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "t"):
            row = batch.column("row")
            yield pa.RecordBatch.from_arrays(
                [*row.flatten(), pa.array(shared.value.score(batch.column("t")), pa.float64())],
                [*kept, score])

    packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"), utf8(text).alias("t"))
    schema = packed.schema["row"].dataType.add(score, "double")
    return packed.mapInArrow(run, schema)
