"""Approximate nearest neighbours by inner product over a k-means tree.

Vectors lie in the leaves of a hierarchical k-means tree. A query walks the
tree best bin first: a priority queue always opens the most promising node, and
as many leaves are visited as a calibration on sampled queries needed, or more
where those hold too few vectors.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce
from math import sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnmart.llm.batches import share
from learnmart.llm.components import keep


def _kmeans(x: np.ndarray, k: int, random: np.random.Generator, rounds: int = 8) -> tuple[np.ndarray, np.ndarray]:
    centers = x[random.choice(len(x), k, replace=False)]
    for _ in range(rounds):
        near = ((centers ** 2).sum(axis=1) - 2 * x @ centers.T).argmin(axis=1)
        centers = np.stack([x[near == j].mean(axis=0) if (near == j).any() else centers[j] for j in range(k)])
    return centers, ((centers ** 2).sum(axis=1) - 2 * x @ centers.T).argmin(axis=1)


class VectorTree:
    """Hierarchical k-means: centres, and how far a node's members spread around them."""

    def __init__(self, sample: np.ndarray, leaf_size: int = 128, branches: int = 8, seed: int = 7):
        self.children: list[np.ndarray | None] = []
        self.centers, self.spread = [], []
        self.leaf_of: dict[int, int] = {}
        self._grow(sample, leaf_size, branches, np.random.default_rng(seed))
        self.centers, self.spread = np.array(self.centers), np.array(self.spread)
        self.leaves = [k for k, c in enumerate(self.children) if c is None]
        self.leaf_of = {node: k for k, node in enumerate(self.leaves)}

    def _grow(self, x: np.ndarray, leaf_size: int, branches: int, random: np.random.Generator) -> int:
        node = len(self.children)
        self.children.append(None)
        self.centers.append(x.mean(axis=0))
        self.spread.append(float(np.sqrt(((x - x.mean(axis=0)) ** 2).sum(axis=1).mean())))
        if len(x) > leaf_size:
            _, near = _kmeans(x, branches, random)
            parts = [x[near == j] for j in range(branches) if (near == j).any()]
            if len(parts) > 1:  # equal vectors can't be parted
                self.children[node] = np.array([self._grow(p, leaf_size, branches, random) for p in parts])
        return node

    def assign(self, x: np.ndarray) -> np.ndarray:
        """The leaf of each vector: down the tree, to the nearest centre each time."""
        at = np.zeros(len(x), np.int64)
        moving = np.arange(len(x))
        while len(moving):
            for node in np.unique(at[moving]):
                children, rows = self.children[node], moving[at[moving] == node]
                if children is not None:
                    c = self.centers[children]
                    at[rows] = children[((c ** 2).sum(axis=1) - 2 * x[rows] @ c.T).argmin(axis=1)]
            moving = moving[[self.children[n] is not None for n in at[moving]]]
        return np.array([self.leaf_of[n] for n in at], np.int32)

    def visit(self, query: np.ndarray, leaves: int, held: np.ndarray | None = None, least: int = 0) -> list[int]:
        """The first ``leaves`` leaves in best-bin-first order, and more until they hold ``least`` vectors.

        ``held`` says how many each leaf holds.

        A node's promise is the inner product with its centre plus what its members' spread may add.
        """
        length = float(np.sqrt(query @ query))
        queue, found, total = [(0.0, 0)], [], 0
        while queue and (len(found) < leaves or total < least):
            _, node = heapq.heappop(queue)
            children = self.children[node]
            if children is None:
                found.append(self.leaf_of[node])
                total += 0 if held is None else held[found[-1]]
                continue
            promise = self.centers[children] @ query + length * self.spread[children] * 0.25
            for p, child in zip(promise, children, strict=True):
                heapq.heappush(queue, (-float(p), int(child)))
        return found

    def calibrate(self, sample: np.ndarray, k: int, recall: float, queries: int = 200, seed: int = 5) -> int:
        """The fewest leaf visits that find ``recall`` of the sample's true ``k`` nearest."""
        chosen = np.random.default_rng(seed).choice(len(sample), min(queries, len(sample)), replace=False)
        homes, needed = self.assign(sample), []
        for q in chosen:
            scores = sample @ sample[q]
            scores[q] = -np.inf
            nearest = np.argsort(-scores)[:min(k, len(sample) - 1)]
            place = {leaf: n + 1 for n, leaf in enumerate(self.visit(sample[q], len(self.leaves)))}
            needed += [place[h] for h in homes[nearest]]
        return int(np.quantile(needed, recall, method="higher")) if needed else 1


def _top(queries: np.ndarray, names: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """Each query's ``k`` best of ``vectors``, ties to the smaller id, never itself."""
    order = np.argsort(ids, kind="stable")
    vectors, ids, found = vectors[order], ids[order], []
    for start in range(0, len(queries), 256):
        # One row's products never depend on the rows beside it, so equal vectors tie exactly.
        scores = np.einsum("qd,vd->qv", queries[start:start + 256], vectors)
        for row, name in zip(scores, names[start:start + 256], strict=True):
            row[ids == name] = -np.inf
            n = min(k, len(row))
            least = np.partition(row, len(row) - n)[len(row) - n]
            best = np.flatnonzero(row >= least)
            best = best[np.argsort(-row[best], kind="stable")][:n]
            best = best[row[best] > -np.inf]
            found.append(pd.DataFrame({"query_id": name, "vec_id": ids[best], "score": row[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest_neighbours(vectors: DataFrame, is_query, key: str = "vec_id", vector: str = "embedding", k: int = 20,
                       recall: float = 0.97, sample_rows: int = 20_000, block_rows: int = 4096) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` largest inner products found for each query.

    ``is_query`` is a condition on ``key`` that picks the queries; every row
    is a candidate, but for the query's own. Each query gets ``k`` neighbours,
    or all candidates if there are fewer. The tree is fitted and calibrated on
    a sample of ``sample_rows`` vectors, or of 32 times the root of their number
    where that is more, so that leaves grow slower than the table; all vectors
    are indexed. A leaf larger than ``block_rows``, for example one full of
    equal vectors, is searched in blocks. Vectors that are null, zero, or hold
    null or non-finite numbers take no part, nor do rows with a null key.
    Vectors of different lengths have no inner product, so each length is
    searched apart. Ties go to the smaller key.
    """
    x = F.col(vector).cast("array<double>")
    sound = F.size("x").cast("boolean") & F.forall(
        "x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists("x", lambda v: v != 0)
    rows = vectors.select(F.col(key).cast("bigint").alias("id"), x.alias("x")).filter(
        F.col("id").isNotNull() & F.col("x").isNotNull() & sound)
    sizes = rows.groupBy(F.size("x").alias("d")).count().filter("count > 1").orderBy("d").collect()
    found = [_nearest(rows.filter(F.size("x") == size), is_query, size, k, recall,
                      max(sample_rows, 32 * sqrt(total)) / total, block_rows) for size, total in sizes]
    return reduce(DataFrame.unionByName, found) if found else vectors.sparkSession.createDataFrame(
        [], "query_id bigint, rank int, vec_id bigint, score double")


def _nearest(rows: DataFrame, is_query, size: int, k: int, recall: float, sampled: float, block_rows: int) -> DataFrame:
    """The neighbours among ``rows``, ``(id, x)``, whose vectors all have ``size`` components."""
    spark = rows.sparkSession
    sample = np.array(rows.filter(share(3, "id") < min(1.0, sampled)).orderBy("id").select("x")
                      .toArrow()["x"].to_pylist() or [[0.0] * size])
    tree = VectorTree(sample)
    visits = tree.calibrate(sample, k, recall)
    shared = spark.sparkContext.broadcast(tree)

    def matrix(column: pa.Array) -> np.ndarray:
        return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), size)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaf = shared.value.assign(matrix(batch.column("x")))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], ["id", "x", "leaf"])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = [shared.value.visit(q, visits, held, k + 1) for q in matrix(batch.column("x"))] if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves, pa.list_(pa.int32()))],
                                             ["id", "x", "leaves"])

    placed = keep(rows.mapInArrow(assign, "id bigint, x array<double>, leaf int"))
    held = np.zeros(len(tree.leaves), np.int64)
    for leaf, n in placed.groupBy("leaf").agg(F.count_distinct("id")).collect():
        held[leaf] = n
    asked = keep(rows.filter(is_query(F.col("id"))).mapInArrow(visit, "id bigint, x array<double>, leaves array<int>")
                 .select("id", "x", F.explode("leaves").alias("leaf")))
    # A leaf's vectors and its queries are dealt into blocks; every pair of blocks meets once.
    blocks = (placed.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("vb"))
              .join(asked.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("qb")), "leaf"))
    place = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
    left = placed.join(blocks, "leaf").select(
        "id", "x", "leaf", place(F.col("vb")).alias("v"), F.explode(F.sequence(F.lit(0), F.col("qb") - 1)).alias("q"))
    right = asked.join(blocks, "leaf").select(
        "id", "x", "leaf", F.explode(F.sequence(F.lit(0), F.col("vb") - 1)).alias("v"), place(F.col("qb")).alias("q"))

    def search(members: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(members) or not len(queries):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return _top(np.stack(queries["x"].to_list()), queries["id"].to_numpy(), np.stack(members["x"].to_list()),
                    members["id"].to_numpy(), k)

    found = left.groupBy("leaf", "v", "q").cogroup(right.groupBy("leaf", "v", "q")).applyInPandas(
        search, "query_id bigint, vec_id bigint, score double")
    best = found.groupBy("query_id").agg(F.slice(F.sort_array(F.collect_list(
        F.struct((-F.col("score")).alias("far"), "vec_id"))), 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("p", "b")).select(
        "query_id", (F.col("p") + 1).alias("rank"), F.col("b.vec_id").alias("vec_id"),
        (-F.col("b.far")).alias("score"))
