"""Keyed tables in buckets, so that a merge rewrites only the buckets it touches.

A table's rows lie in a folder for each bucket of its key. A list of folders
says which of them make up every table. It is written last, as one small table,
so the changes of all tables become visible together or not at all. Folders of
earlier versions stay as they are; clearing them is left to the operator.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from learnmart.session import held
from learnmart.sources.store import time_id

LAYOUT = "table_name string, keys array<string>, width bigint, columns string, bucket int, path string"
WHOLE = -2  # stands for all buckets of a table that has none yet
OLD, NEW, GONE = 0, 1, 2  # where a row comes from in a merge


def range_number(key: str | Column, width: int) -> Column:
    """Whole numbers cut into ranges of ``width``: ``key / width`` rounded down, exactly and below zero too."""
    key = F.col(key) if isinstance(key, str) else key
    return F.call_function("div", key - F.pmod(key, F.lit(width)), F.lit(width))


class BucketTables:
    """The tables under ``root`` as one run left them, or as this run has changed them so far.

    Choose ``buckets`` so that one bucket of the largest table suits one task.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 16):
        self.spark, self.root, self.buckets = spark, root.rstrip("/"), buckets
        self.keys: dict[str, list[str]] = {}
        self.widths: dict[str, int | None] = {}
        self.schemas: dict[str, StructType] = {}
        self.paths: dict[str, dict[int, str]] = {}

    def load(self, before: str | None = None) -> bool:
        """Take the newest committed state, optionally one older than ``before``; false if there is none."""
        try:
            rows = self.spark.read.schema(f"{LAYOUT}, run string").parquet(f"{self.root}/layout")
        except AnalysisException:
            return False
        older = rows if before is None else rows.filter(F.col("run") < before)
        newest = older.agg(F.max("run")).first()[0]
        self.keys, self.widths, self.schemas, self.paths = {}, {}, {}, {}
        for name, keys, width, columns, bucket, path, _ in older.filter(F.col("run") == newest).collect() if newest else ():
            self.keys[name], self.widths[name], self.schemas[name] = keys, width, StructType.fromJson(json.loads(columns))
            self.paths.setdefault(name, {})
            if path:
                self.paths[name][bucket] = path
        return newest is not None

    def commit(self, run_id: str | None = None) -> None:
        """Make all changes visible, under ``run_id`` if given; it must sort after earlier ones.

        The list is a single file, which appears whole or not at all.
        """
        rows = [(name, self.keys[name], self.widths[name], self.schemas[name].json(), bucket, path)
                for name in self.keys for bucket, path in (self.paths[name] or {-1: None}).items()]
        (self.spark.createDataFrame(rows, LAYOUT).coalesce(1).write.mode("overwrite").parquet(f"{self.root}/layout/run={run_id or time_id()}"))

    def hold(self, df: DataFrame) -> DataFrame:
        """``df``, computed once and read back from files."""
        return held(df)

    def copy(self) -> BucketTables:
        """The same state, unaffected by later changes."""
        other = BucketTables(self.spark, self.root, self.buckets)
        other.keys, other.widths, other.schemas = dict(self.keys), dict(self.widths), dict(self.schemas)
        other.paths = {name: dict(paths) for name, paths in self.paths.items()}
        return other

    def __contains__(self, name: str) -> bool:
        return name in self.keys

    def _bucket(self, name: str) -> Column:
        keys, width = self.keys[name], self.widths[name]
        return F.pmod(F.xxhash64(*(keys if width is None else [range_number(k, width) for k in keys])), F.lit(self.buckets)).cast("int")

    def _write(self, rows: DataFrame, name: str) -> dict[int, str]:
        return self._save(rows.withColumn("__bucket", self._bucket(name)).repartition(self.buckets, "__bucket"), name)

    def _save(self, placed: DataFrame, name: str) -> dict[int, str]:
        folder = f"{self.root}/{name}/buckets/{uuid.uuid4().hex}"
        placed.write.partitionBy("__bucket").parquet(folder)
        # The written folders' names say which buckets have rows.
        files = self.spark.read.schema("x int").parquet(folder).inputFiles()
        names = {f.rsplit("/", 2)[1] for f in files}
        return {int(n.split("=")[1]): f"{folder}/{n}" for n in names if n.startswith("__bucket=")}

    def read(self, name: str, only: Iterable[int] | None = None) -> DataFrame:
        """The rows of ``name``, or of its buckets in ``only``."""
        paths = [p for b, p in sorted(self.paths[name].items()) if only is None or b in set(only)]
        if not paths:
            return self.spark.createDataFrame([], self.schemas[name])
        return self.spark.read.schema(self.schemas[name]).parquet(*paths)

    def replace(self, rows: DataFrame, name: str, keys: Sequence[str], width: int | None = None) -> None:
        """Lay out ``rows`` as the whole table ``name``, in buckets of ``keys``.

        With ``width``, keys are whole numbers and ranges of that many share a bucket.
        """
        self.keys[name], self.widths[name], self.schemas[name] = list(keys), width, rows.schema
        self.paths[name] = self._write(rows, name)

    def adopt(self, path: str, schema: StructType, name: str, keys: Sequence[str]) -> None:
        """Take the table stored at ``path`` as it is; its first change lays it out in buckets.

        Until then its files belong to this state too and must stay.
        """
        self.keys[name], self.widths[name], self.schemas[name] = list(keys), None, schema
        self.paths[name] = {WHOLE: path}

    def merge(self, changes: DataFrame, name: str) -> list[int]:
        """Apply ``row_changes`` of the table; returns the buckets that were rewritten.

        ``changes`` is read several times, so ``hold`` or store it first.
        """
        keys = self.keys[name]
        touched = [r[0] for r in changes.select(self._bucket(name)).distinct().collect()]  # at most one per bucket
        if touched and WHOLE in self.paths[name]:
            touched = [WHOLE, *range(self.buckets)]
        if touched:
            # Old and new rows meet in their bucket, so the table is shuffled once.
            columns = self.schemas[name].names
            row = F.when(F.col("after").isNull(), F.col("before")).otherwise(F.col("after"))
            news = changes.select(row.alias("row"), F.when(F.col("after").isNull(), GONE).otherwise(NEW).alias("__state")).select("row.*", "__state")
            placed = (self.read(name, touched).select(*columns, F.lit(OLD).alias("__state")).unionByName(news)
                      .withColumn("__bucket", self._bucket(name)).repartition(self.buckets, "__bucket"))
            latest = F.max("__state").over(Window.partitionBy("__bucket", *keys))
            kept = placed.withColumn("__latest", latest).filter((F.col("__state") == F.col("__latest")) & (F.col("__state") != GONE))
            fresh = self._save(kept.select(*columns, "__bucket"), name)
            self.paths[name] = {b: p for b, p in self.paths[name].items() if b not in touched} | fresh
        return touched
