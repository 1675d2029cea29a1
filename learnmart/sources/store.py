"""A folder of versioned Parquet tables with all-or-nothing visibility.

Each table version lives in ``<root>/<table>/run=<run_id>/`` and counts as
written only once Spark's job commit has left its ``_SUCCESS`` marker there.
A version without the marker (a write that died part way) is never read;
rewriting it replaces the folder whole. Plain Parquet has no transactions,
so this marker is the commit point.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def time_id() -> str:
    """A run id that sorts after all earlier ones."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")


class TableStore:
    """Versioned tables under ``root``.

    With ``record_runs`` each write also records its run id in a small
    ``_commits`` table, so the newest version can be found without listing
    folders; stores whose callers always know the run id leave it off.
    """

    def __init__(self, spark: SparkSession, root: str, record_runs: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.record_runs = record_runs

    def path(self, name: str, run_id: str) -> str:
        return f"{self.root}/{name}/run={run_id}"

    def is_complete(self, name: str, run_id: str) -> bool:
        try:
            self.spark.read.format("text").load(self.path(name, run_id) + "/_SUCCESS")
            return True
        except AnalysisException:
            return False

    def write(self, df: DataFrame, name: str, run_id: str) -> str:
        """Replace the run's version of ``name`` whole and record it; returns its path."""
        p = self.path(name, run_id)
        df.write.mode("overwrite").parquet(p)
        if self.record_runs:
            self.record(name, run_id)
        return p

    def record(self, name: str, run_id: str) -> None:
        (self.spark.createDataFrame([(name, run_id)], "table_name string, run_id string")
         .write.mode("overwrite").parquet(f"{self.root}/_commits/{name}/run={run_id}"))

    def latest(self, name: str, before: str | None = None) -> str | None:
        """The newest recorded and complete run id of ``name``, optionally older than ``before``."""
        try:
            runs = self.spark.read.parquet(f"{self.root}/_commits/{name}").select("run_id")
        except AnalysisException:
            return None
        while True:
            older = runs if before is None else runs.filter(F.col("run_id") < before)
            before = older.agg(F.max("run_id")).first()[0]
            if before is None or self.is_complete(name, before):
                return before

    def replace(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as the newest version of ``name``; returns the stored table.

        Readers of an earlier version are not disturbed, so ``df`` may itself read ``name``.
        """
        run_id = time_id()
        self.write(df, name, run_id)
        self.record(name, run_id)
        return self.read(name, run_id)

    def current(self, name: str) -> DataFrame | None:
        """The newest version of ``name``, if there is one."""
        run_id = self.latest(name)
        return None if run_id is None else self.read(name, run_id)

    def read(self, name: str, run_id: str) -> DataFrame:
        if not self.is_complete(name, run_id):
            raise FileNotFoundError(f"table {name} has no complete version for run {run_id}")
        return self.spark.read.parquet(self.path(name, run_id))

    def appended(self, name: str) -> DataFrame | None:
        """All rows ever appended to ``name``, if there are any."""
        try:
            runs = self.spark.read.parquet(f"{self.root}/_commits/{name}").select("run_id").collect()
        except AnalysisException:
            return None
        return self.spark.read.parquet(*[self.path(name, r) for (r,) in sorted(runs) if self.is_complete(name, r)])

    def append(self, rows: DataFrame, name: str, keys: list[str]) -> DataFrame:
        """Add the rows whose ``keys`` the table doesn't hold yet; returns the whole table.

        A repeated or restarted run therefore adds nothing twice.
        """
        old = self.appended(name)
        fresh = rows if old is None else rows.join(old.select(*keys), keys, "left_anti").select(*rows.columns)
        run_id = time_id()
        self.write(fresh, name, run_id)
        self.record(name, run_id)
        return self.appended(name)
