"""Parallel copies of operational database tables into the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: dict) -> tuple:
    """(min, max) of an integer key, computed by the database itself."""
    q = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, q, properties=properties).first()
    return row["lo"], row["hi"]


def read_jdbc_ranges(spark: SparkSession, url: str, table: str, key: str, partitions: int,
                     properties: dict | None = None, columns: list[str] | None = None) -> DataFrame:
    """Read a table as ``partitions`` parallel key-range queries.

    Each task issues ``WHERE key >= a AND key < b`` for its own stride, so
    the copy scales with the executors and no task reads the whole table.
    Rows with a NULL key land in the first range.
    """
    props = dict(properties or {})
    lo, hi = key_bounds(spark, url, table, key, props)
    if lo is None:
        return spark.read.jdbc(url, f"(SELECT * FROM {table} WHERE 1 = 0) empty", properties=props)
    source = table if not columns else f"(SELECT {', '.join(columns)} FROM {table}) src"
    return spark.read.jdbc(url, source, column=key, lowerBound=int(lo), upperBound=int(hi) + 1,
                           numPartitions=max(1, partitions), properties=props)


def extract_table(spark: SparkSession, url: str, table: str, key: str, out_path: str,
                  partitions: int = 64, properties: dict | None = None) -> str:
    """Copy one table to Parquet at ``out_path`` (replaced whole); returns the path."""
    read_jdbc_ranges(spark, url, table, key, partitions, properties).write.mode(
        "overwrite").parquet(out_path)
    return out_path
