"""Scans of the raw feeds with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learnmart.sources.schemas import RAW_SCHEMAS


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan one raw table as Parquet with its declared schema.

    Column pruning and filter pushdown reach the Parquet reader because the
    scan is a plain ``spark.read.parquet``; callers select only what they use.
    """
    reader = spark.read
    schema = RAW_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(source_dir, name))
