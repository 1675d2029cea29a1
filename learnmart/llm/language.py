"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over fixed-length windows of a text's UTF-8
bytes; each filter keeps its strongest response and a softmax layer turns the
responses into languages. A filter over one-hot bytes is a table of 256 rows
per tap, so a response is a sum of table rows and needs no multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnmart.llm.batches import share, slices, utf8, windows
from learnmart.llm.samples import balanced_sample

WINDOW = 256  # bytes
UNKNOWN = "und"


class LanguageModel:
    """Byte filters by width, and a softmax layer over their strongest responses."""

    def __init__(self, languages: list[str], taps: dict[int, np.ndarray], weights: np.ndarray, bias: np.ndarray):
        self.languages, self.weights, self.bias = languages, weights, bias
        self.taps = {w: t.astype(np.float32) for w, t in taps.items()}
        # Two taps read as one: a row for each pair of bytes.
        self._pairs = {w: [(t[k][:, None] + t[k + 1][None]).reshape(65536, -1) for k in range(0, w - 1, 2)]
                       for w, t in self.taps.items()}

    @classmethod
    def fit(cls, texts: list[str], labels: list[str], widths: tuple[int, ...] = (2, 3, 4), filters: int = 8,
            epochs: int = 10, rate: float = 0.02, seed: int = 3) -> LanguageModel | None:
        """Fit on texts of known language; without any there is no model."""
        languages = sorted(set(labels))
        if not languages:
            return None
        random, n = np.random.default_rng(seed), len(languages)
        x, first, used = windows(pa.array([t.encode("utf-8", "replace") for t in texts], pa.binary()), WINDOW)
        y = np.repeat([languages.index(v) for v in labels], np.diff(first))
        x, y = x[used >= 16], y[used >= 16]
        p = {w: random.normal(0, 0.3, (w, 256, filters)) for w in widths}
        p |= {"W": random.normal(0, 0.3, (len(widths) * filters, n)), "b": np.zeros(n)}
        m, v, step = {k: 0.0 for k in p}, {k: 0.0 for k in p}, 0
        for epoch in range(epochs if len(y) else 0):
            for rows in np.array_split(random.permutation(len(y)), max(1, len(y) // 64)):
                xs, top, where = x[rows], [], {}
                for w in widths:
                    r = sum(p[w][k][xs[:, k:WINDOW - w + 1 + k]] for k in range(w))
                    where[w] = r.argmax(axis=1)
                    top.append(r.max(axis=1))
                h = np.tanh(np.concatenate(top, axis=1))
                out = _softmax(h @ p["W"] + p["b"])
                out[np.arange(len(rows)), y[rows]] -= 1
                out /= len(rows)
                dh = (out @ p["W"].T) * (1 - h * h)
                grads = {"W": h.T @ out, "b": out.sum(axis=0)}
                for i, w in enumerate(widths):  # only the strongest position of a filter learns
                    g, part = np.zeros_like(p[w]), dh[:, i * filters:(i + 1) * filters]
                    for k in range(w):
                        seen = np.take_along_axis(xs, where[w] + k, axis=1)
                        np.add.at(g[k], (seen, np.arange(filters)[None]), part)
                    grads[w] = g
                step += 1
                for k, g in grads.items():
                    m[k], v[k] = 0.9 * m[k] + 0.1 * g, 0.999 * v[k] + 0.001 * g * g
                    p[k] = p[k] - rate * (1 - epoch / epochs) * (m[k] / (1 - 0.9 ** step)) / (
                        np.sqrt(v[k] / (1 - 0.999 ** step)) + 1e-8)
        return cls(languages, {w: p[w] for w in widths}, p["W"], p["b"])

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Language shares of a column of UTF-8 bytes: the windows' geometric mean, weighted by bytes."""
        x, first, used = windows(texts, WINDOW)
        out = np.concatenate([self._windows(x[k:k + 64]) for k in range(0, len(x), 64)])
        weight = np.maximum(used, 1)[:, None]
        return _softmax(np.add.reduceat(np.log(out + 1e-6) * weight, first[:-1])
                        / np.add.reduceat(weight, first[:-1]))

    def _windows(self, x: np.ndarray) -> np.ndarray:
        pair = x[:, :-1].astype(np.intp) * 256 + x[:, 1:]
        top = []
        for w, tables in self._pairs.items():
            n = WINDOW - w + 1
            r = tables[0].take(pair[:, :n], axis=0)
            for k, table in enumerate(tables[1:], 1):
                r += table.take(pair[:, 2 * k:2 * k + n], axis=0)
            if w % 2:
                r += self.taps[w][w - 1].take(x[:, w - 1:], axis=0)
            top.append(r.max(axis=1))
        return _softmax(np.tanh(np.concatenate(top, axis=1)) @ self.weights + self.bias)


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit_language_model(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                       per_language: int = 400, excerpt: int = 1024, seed: int = 11) -> LanguageModel | None:
    """Fit on about ``per_language`` labelled texts of each language.

    A training text is one excerpt of at most ``excerpt`` characters that
    starts at a random place, so that the sample on Spark's driver is bounded.
    """
    chosen, _ = balanced_sample(docs.select(F.col(key).alias("k"), F.col(lang).alias("y"), F.col(text).alias("t"))
                                .filter(F.col("t").isNotNull()), "k", "y", per_language, seed)
    start = (share(seed + 1, "k") * F.greatest(F.length("t") - excerpt, F.lit(0))).cast("int") + 1
    rows = chosen.select("k", "y", F.substring(F.col("t"), start, F.lit(excerpt)).alias("t")).toArrow()
    rows = rows.sort_by([("k", "ascending"), ("y", "ascending"), ("t", "ascending")])
    return LanguageModel.fit(rows["t"].to_pylist(), rows["y"].to_pylist())


def identify_language(docs: DataFrame, model: LanguageModel | None, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """``(key, lang_pred, score)`` from the whole text of every row.

    ``lang_pred`` is ``und`` with score 0 if the text is null, has no letter,
    or there is no model. Equal shares go to the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "t"):
            lettered = np.asarray(batch.column("lettered").to_pylist(), bool)
            best, score = np.full(len(lettered), UNKNOWN, object), np.zeros(len(lettered))
            if shared.value is not None and lettered.any():
                shares = shared.value.probabilities(batch.column("t"))
                best[lettered] = np.asarray(shared.value.languages, object)[shares.argmax(axis=1)][lettered]
                score[lettered] = shares.max(axis=1)[lettered]
            yield pa.RecordBatch.from_arrays(
                [batch.column("k"), pa.array(best.tolist(), pa.string()), pa.array(score, pa.float64())],
                [key, "lang_pred", "score"])

    lettered = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("k"), utf8(text).alias("t"), lettered).mapInArrow(
        run, f"`{key}` {kind}, lang_pred string, score double")
