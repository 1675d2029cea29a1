"""Dense, ordered surrogate keys for tables of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnmart.session import ensure_checkpoint_dir


def assign_keys(df: DataFrame, order_by: Sequence[str], key: str = "id", start: int = 1,
                partitions: int | None = None) -> DataFrame:
    """Number rows ``start, start + 1, ...`` in ``order_by`` order, without one big task.

    Rows are range-partitioned on the order, numbered inside each partition,
    and shifted by the row count of all earlier partitions. Only the
    per-partition counts (one row per partition) are ordered globally. Ties
    in ``order_by`` must be broken by the caller for a repeatable numbering.
    The ranges are sampled anew each time they are computed, so the dealt rows
    are checkpointed: counting and numbering must see the same ranges.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(n, *order_by).withColumn("__pid", F.spark_partition_id()).checkpoint()
    counts = ranged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__pid",
        (F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__off"))
    local = F.row_number().over(Window.partitionBy("__pid").orderBy(*order_by))
    return (ranged.withColumn("__rn", local)
            .join(offsets, "__pid")
            .withColumn(key, (F.coalesce(F.col("__off"), F.lit(0)) + F.col("__rn") + (start - 1))
                        .cast("bigint"))
            .drop("__pid", "__rn", "__off"))
