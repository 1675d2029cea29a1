"""Hard negatives by inner product from an inverted multi-index.

Two codebooks, one for each half of the vectors, cut the space into cells. A
query visits them in the order of what their members can score at most: the sum
of two half-scores, each raised by the radius around its centre. It stops once
no unvisited cell can change the window that it asks for, so results are exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnmart.llm.batches import share
from learnmart.llm.components import keep
from learnmart.llm.nearest import _kmeans
from learnmart.llm.vectors import matrix, sound, whole

BLOCK = 4096  # vectors, or queries, on each side of one comparison


class MultiIndex:
    """Codebooks of both halves, the radii around their centres, and where each cell's rows lie."""

    def __init__(self, sample: np.ndarray, centres: int, seed: int = 3):
        random, self.half = np.random.default_rng(seed), sample.shape[1] // 2
        self.books = [_kmeans(part, min(centres, len(part)), random)[0] for part in self.halves(sample)]

    def halves(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return x[:, :self.half], x[:, self.half:]

    def assign(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centre of each half, and the distance to it."""
        near, far = [], []
        for part, book in zip(self.halves(x), self.books, strict=True):
            near.append(((book ** 2).sum(axis=1) - 2 * part @ book.T).argmin(axis=1))
            far.append(np.sqrt(((part - book[near[-1]]) ** 2).sum(axis=1)))
        return np.stack(near, axis=1), np.stack(far, axis=1)

    def place(self, radii: list[np.ndarray], rows: dict[tuple[int, int], int]) -> None:
        """Lay the cells out in blocks: small ones share a block, large ones fill several."""
        self.radii, self.blocks, self.sizes, at, used = radii, {}, rows, 0, 0
        for cell in sorted(rows):
            if used and used + rows[cell] > BLOCK:
                at, used = at + 1, 0
            parts = -(-rows[cell] // BLOCK)
            self.blocks[cell] = (at, parts)
            at, used = (at, used + rows[cell]) if parts == 1 else (at + parts, 0)

    def visit(self, query: np.ndarray) -> Iterator[tuple[float, tuple[int, int]]]:
        """Cells that have rows, with the most that a row can score, largest first.

        Both halves are sorted once; a heap then walks the grid of their sums.
        """
        best = []
        for part, book, radius in zip(self.halves(query[None]), self.books, self.radii, strict=True):
            most = (part @ book.T)[0] + np.sqrt((part ** 2).sum()) * radius
            order = np.argsort(-most, kind="stable")
            best.append((most[order].tolist(), order.tolist()))
        (a, cell_a), (b, cell_b) = best
        heap = [(-a[0] - b[0], 0, 0)]
        while heap:
            score, i, j = heapq.heappop(heap)
            if j + 1 < len(b):
                heapq.heappush(heap, (-a[i] - b[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (-a[i + 1] - b[0], i + 1, 0))
            cell = (cell_a[i], cell_b[j])
            if cell in self.blocks:
                yield -score * (1 + 1e-9) + 1e-6, cell  # above any rounding


def _blocks(shared, enough: int):
    """Add to each query the blocks to read next: the first ones, or all that its window still needs."""
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for query, need, seen in zip(matrix(batch.column("x")), batch.column("need").to_pylist(),
                                         batch.column("seen").to_pylist(), strict=True):
                found, rows = set(), 0
                for most, cell in shared.value.visit(query.astype(float)):
                    if rows >= enough if need is None else most < need:
                        break
                    at, parts = shared.value.blocks[cell]
                    found.update(range(at, at + parts))
                    rows += shared.value.sizes[cell]
                out.append(sorted(found.difference(seen)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.list_(pa.int32()))], [*batch.schema.names, "visits"])
    return choose


def _best(scores: np.ndarray, fits: np.ndarray, k: int) -> np.ndarray:
    """The first ``k`` places that fit, by falling score; columns are in key order, so ties go to the smaller key."""
    at = np.flatnonzero(fits)
    if len(at) > k:
        least = np.partition(scores[at], len(at) - k)[len(at) - k]
        at = at[scores[at] >= least]
    return at[np.argsort(-scores[at], kind="stable")][:k]


def hard_negatives(vectors: DataFrame, is_anchor, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                   scale: int = 256, positives: int = 5, negatives: int = 5, percent: int = 80, sample_rows: int = 20_000) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Anchors are the rows whose key fulfils ``is_anchor``. An anchor's positives
    are the ``positives`` other rows of its label that score highest; the
    negatives of each are the ``negatives`` best rows of other labels that score
    at least ``percent`` of the positive and no more than it. A score is the
    inner product of vectors whose components became ``floor(scale * x)``. Ties
    go to the smaller key.

    The codebooks are fitted on about ``sample_rows`` vectors; all vectors are
    indexed. Rows with a null key, label or vector, or a null or non-finite
    component take no part. Of rows that share a key, the one with the smallest
    label and vector counts. Vectors of different lengths are an error.
    """
    spark = vectors.sparkSession
    schema = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    rows = keep(vectors.filter(F.col(key).isNotNull() & F.col(label).isNotNull() & sound(vector))
                .groupBy(F.col(key).cast("bigint").alias("id"))
                .agg(F.min(F.struct(F.col(label).cast("bigint").alias("label"), whole(vector, scale).alias("x"))).alias("r"))
                .select("id", "r.label", "r.x"))
    total, least, most = rows.agg(F.count(F.lit(1)), F.min(F.size("x")), F.max(F.size("x"))).first()
    if not total:
        return spark.createDataFrame([], schema)
    if least != most:
        raise ValueError(f"vectors have {least} to {most} components")
    sample = rows.filter(share(3, "id") < min(1.0, sample_rows / total)).orderBy("id").select("x").toArrow()["x"].combine_chunks()
    index = MultiIndex(matrix(sample).astype(float) if len(sample) else np.zeros((1, most)), min(256, 1 + isqrt(total // 64)))
    books = spark.sparkContext.broadcast(index)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near, far = books.value.assign(matrix(batch.column("x")).astype(float))
                yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, (near[:, 0], near[:, 1], far[:, 0], far[:, 1]))],
                                                 ["id", "label", "x", "i", "j", "di", "dj"])

    placed = keep(rows.mapInArrow(assign, "id bigint, label bigint, x array<bigint>, i bigint, j bigint, di double, dj double"))
    cells = placed.groupBy("i", "j").agg(F.count(F.lit(1)), F.max("di"), F.max("dj")).collect()  # 65,536 at most
    radii = [np.zeros(len(book)) for book in index.books]
    for i, j, _, di, dj in cells:
        radii[0][i], radii[1][j] = max(radii[0][i], di), max(radii[1][j], dj)
    index.place(radii, {(i, j): n for i, j, n, _, _ in cells})
    shared = spark.sparkContext.broadcast(index)
    layout = spark.createDataFrame([(*cell, *where) for cell, where in index.blocks.items()], "i bigint, j bigint, at int, parts int")
    spot = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
    members = placed.join(F.broadcast(layout), ["i", "j"]).select("id", "label", "x", (F.col("at") + spot(F.col("parts"))).alias("block"))

    asked = rows.filter(is_anchor(F.col("id")))
    groups = max(1, -(-asked.count() // BLOCK))  # queries are dealt into groups; each meets a block once

    def search(queries: DataFrame, choose, found: str) -> DataFrame:
        """Compare queries with the blocks that they visit; ``choose`` picks from the scores of one query."""
        def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
            out = []
            if len(left) and len(right):
                right = right.sort_values("id")
                ids, labels = right["id"].to_numpy(), right["label"].to_numpy()
                # Products of whole numbers below 2^53 are exact in doubles, whatever the order of the sums.
                table = np.stack(right["x"].to_list()).astype(float)
                for start in range(0, len(left), 256):
                    part = left.iloc[start:start + 256]
                    scores = np.stack(part["query"].to_list()).astype(float) @ table.T
                    for row, ask in zip(scores, part.itertuples(), strict=True):
                        out += choose(row.astype(np.int64), ids, labels, ask)
            return pd.DataFrame(out, columns=[c.split()[0] for c in found.split(", ")])

        left = queries.select(F.col("id").alias("anchor"), F.col("label").alias("kind"), F.col("x").alias("query"), "wanted",
                              spot(F.lit(groups)).alias("part"), F.explode("visits").alias("at"))
        right = members.select("*", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("g"))
        return left.groupBy("at", "part").cogroup(right.groupBy("block", "g")).applyInPandas(compare, found)

    def rounds(queries: DataFrame, choose, found: str, window: Window, k: int, needs) -> DataFrame:
        """Read each query's most promising blocks, then all others that could still change its window."""
        columns = "id bigint, label bigint, x array<bigint>, wanted array<struct<id:bigint,score:bigint>>, need double, seen array<int>"
        asks = queries.select("id", "label", "x", "wanted", F.lit(None).cast("double").alias("need"),
                              F.array().cast("array<int>").alias("seen"))
        first = keep(asks.mapInArrow(_blocks(shared, 2 * BLOCK), columns + ", visits array<int>"))
        early = keep(search(first, choose, found))
        again = first.join(needs(early), F.col("id") == F.col("who"), "left").select(
            "id", "label", "x", "wanted", F.coalesce("least", F.lit(float("-inf"))).alias("need"), F.col("visits").alias("seen"))
        late = search(again.mapInArrow(_blocks(shared, 0), columns + ", visits array<int>"), choose, found)
        return keep(early.unionByName(late).withColumn("rank", F.row_number().over(window)).filter(F.col("rank") <= k))

    def same(scores, ids, labels, ask):
        return [(ask.anchor, ids[at], scores[at]) for at in _best(scores, (labels == ask.kind) & (ids != ask.anchor), positives)]

    def others(scores, ids, labels, ask):
        out, strange = [], labels != ask.kind
        for want in ask.wanted:
            fits = strange & (100 * scores >= percent * want["score"]) & (scores <= want["score"])
            out += [(ask.anchor, want["id"], want["score"], ids[at], scores[at]) for at in _best(scores, fits, negatives)]
        return out

    def nth(early: DataFrame, by: list[str], score: str, k: int) -> DataFrame:
        """The ``k``-th best score so far of each group that has as many."""
        order = Window.partitionBy(*by).orderBy(F.desc(score))
        return early.withColumn("n", F.row_number().over(order)).filter(F.col("n") == k).select(*by, F.col(score).alias("kth"))

    good = rounds(
        asked.withColumn("wanted", F.array().cast("array<struct<id:bigint,score:bigint>>")), same,
        "anchor bigint, vec bigint, score bigint", Window.partitionBy("anchor").orderBy(F.desc("score"), "vec"), positives,
        lambda early: nth(early, ["anchor"], "score", positives).select(F.col("anchor").alias("who"), F.col("kth").cast("double").alias("least")))
    wanted = good.filter("score >= 0").groupBy("anchor").agg(F.collect_list(F.struct(F.col("vec").alias("id"), "score")).alias("wanted"))

    def least_useful(early: DataFrame) -> DataFrame:
        full = nth(early, ["anchor", "positive"], "negative_score", negatives)
        open_windows = good.select("anchor", F.col("vec").alias("positive"), "score").join(full, ["anchor", "positive"], "left")
        return open_windows.groupBy(F.col("anchor").alias("who")).agg(
            F.min(F.greatest(F.col("score") * percent / 100.0, F.coalesce("kth", F.lit(-(1 << 62))))).alias("least"))

    bad = rounds(asked.join(wanted.withColumnRenamed("anchor", "id"), "id"), others,
                 "anchor bigint, positive bigint, positive_score bigint, negative bigint, negative_score bigint",
                 Window.partitionBy("anchor", "positive").orderBy(F.desc("negative_score"), "negative"), negatives, least_useful)
    return bad.select(F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
                      F.col("negative").alias("negative_id"), "positive_score", "negative_score")
