"""Whitening of vectors: uncorrelated components of unit variance.

Equal vectors are grouped first. Their covariance is the sum of one weighted,
centred matrix product for each batch of distinct vectors. Each distinct vector
is whitened once and joined back to all rows that hold it.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnmart.llm.components import keep
from learnmart.llm.joins import join_back
from learnmart.llm.vectors import lists, matrix, sound

OUT = "component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"


def _scatter(vectors: DataFrame, column: str, size: int, centre) -> np.ndarray:
    """The weighted sum of ``c c'`` over all rows, c being ``centre`` of a row's vector."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                centred = centre(matrix(batch.column("v")))
                total += (centred * batch.column("weight").to_numpy()[:, None]).T @ centred
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(x.reshape(-1)) for x in (i, j, total)], ["i", "j", "value"])

    parts = vectors.select(F.col(column).alias("v"), "weight").mapInArrow(products, "i bigint, j bigint, value double")
    out = np.zeros((size, size))
    for i, j, value in parts.groupBy("i", "j").agg(F.sum("value")).collect():
        out[i, j] = value
    return out


def whiten(rows: DataFrame, key: str = "vec_id", vector: str = "x", components: int = 16, count_copies: bool = False) -> DataFrame:
    """``(key, component, n, deviation, whitened, explained, identity_error)``, one row per vector and component.

    ``vector`` holds whole numbers. The fit uses each distinct vector once, or
    as often as it occurs with ``count_copies``; ``n`` is the number of vectors
    that the fit counts and ``deviation`` the exact sum of ``(n x - S)^2`` over
    the dimensions, S being their sums. Components are numbered by falling
    variance; those without variance can't be scaled to one and are left out,
    so equal vectors alone give no rows. ``identity_error`` is the largest
    entry of the whitened vectors' covariance minus the identity, as measured.
    Null and empty vectors and those with null components take no part;
    repeated rows and null keys come back as given. Vectors of different
    lengths are an error.
    """
    key_type = rows.schema[key].dataType.simpleString()
    schema = f"{key} {key_type}, {OUT}"
    given = rows.select(F.col(key).alias("id"), F.col(vector).cast("array<bigint>").alias("x")).filter(sound("x"))
    weight = F.col("copies") if count_copies else F.lit(1).cast("bigint")
    distinct = keep(given.groupBy("x").agg(F.count(F.lit(1)).alias("copies")).withColumn("weight", weight))
    n, least, most = distinct.agg(F.sum("weight"), F.min(F.size("x")), F.max(F.size("x"))).first()
    if not n:
        return rows.sparkSession.createDataFrame([], schema)
    if least != most:
        raise ValueError(f"vectors have {least} to {most} components")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                total = (matrix(batch.column("x")) * batch.column("weight").to_numpy()[:, None]).sum(axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(most)), pa.array(total)], ["i", "total"])

    totals = (distinct.select("x", "weight").mapInArrow(add_up, "i bigint, total bigint")
              .groupBy("i").agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect())
    sums = [int(total) for _, total in sorted(totals)]


    def apart(x: np.ndarray) -> np.ndarray:
        """``n x - S``, exactly."""
        return x * n - np.array(sums)

    variance, axes = np.linalg.eigh(_scatter(distinct, "x", most, lambda x: apart(x) / n) / n)
    variance, axes = variance[::-1], axes[:, ::-1]
    used = int((variance[:components] > max(variance[0], 0) * most * np.finfo(float).eps).sum())
    if not used:
        return rows.sparkSession.createDataFrame([], schema)
    scaled = axes[:, :used] / np.sqrt(variance[:used])
    explained = [float(v) for v in variance[:used] / variance.sum()]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                far = apart(matrix(batch.column("x")))
                # Squares that outgrow 64 bits are summed as Python's whole numbers.
                fits = most * float(np.abs(far).max()) ** 2 < 1 << 62
                squares = (far if fits else far.astype(object)) ** 2
                yield pa.RecordBatch.from_arrays(
                    [batch.column("x"), batch.column("copies"), batch.column("weight"),
                     pa.array([Decimal(int(s)) for s in squares.sum(axis=1)], pa.decimal128(38, 0)), lists(far / n @ scaled)], ["x", "copies", "weight", "deviation", "whitened"])

    white = keep(distinct.mapInArrow(
        project, "x array<bigint>, copies bigint, weight bigint, deviation decimal(38,0), whitened array<double>"))
    error = float(np.abs(_scatter(white, "whitened", used, lambda w: w) / n - np.eye(used)).max())
    back = join_back(given, white.drop("weight"), "x", "copies")
    return back.select("id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        F.col("id").alias(key), (F.col("at") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
        F.array(*map(F.lit, explained))[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"))
