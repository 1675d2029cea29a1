"""Full and resumable warehouse refreshes into a ``TableStore``.

A refresh writes the 20 warehouse tables strictly in layer order: current
raw tables (with their quarantines), dimensions, detail, summaries, marts.
Every layer is built from the *stored* tables of the layer below, so each
write cuts the lineage: a lost executor costs at most the stage being
written, and a stopped run can be resumed from the first table that is not
complete. The quality suite runs last; its results are stored and a failed
check never stops the refresh.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnmart.functions.runtime import DEFAULT_AS_OF, run_timestamp
from learnmart.plans import detail, dimensions, marts, quality, raw, summary
from learnmart.session import held
from learnmart.sources.store import TableStore
from learnmart.sources.tables import read_table

RAW_TABLES = ("ods_students", "ods_courses", "ods_orders", "ods_learning_records")
DIM_TABLES = ("dim_date", "dim_region", "dim_course_category", "dim_payment_method")
DETAIL_TABLES = ("dwd_student_detail", "dwd_order_detail", "dwd_learning_detail")
SUMMARY_TABLES = ("dws_student_summary", "dws_order_summary", "dws_course_summary",
                  "dws_learning_summary", "dws_region_summary")
MART_TABLES = ("ads_order_daily", "ads_student_profile", "ads_course_analysis",
               "ads_learning_daily")
ALL_TABLES = RAW_TABLES + DIM_TABLES + DETAIL_TABLES + SUMMARY_TABLES + MART_TABLES
LAYERS = (RAW_TABLES, DIM_TABLES, DETAIL_TABLES, SUMMARY_TABLES, MART_TABLES)

_LOADERS = {"ods_students": raw.load_students, "ods_courses": raw.load_courses,
            "ods_orders": lambda rows: raw.load_orders(rows, held), "ods_learning_records": raw.load_learning_records}


class Refresh:
    """One refresh run: its store, inputs, run date, audit time and run id."""

    def __init__(self, spark: SparkSession, source_dir: str, root: str, run_id: str,
                 as_of=None, run_ts=None):
        self.spark = spark
        self.source_dir = source_dir
        self.store = TableStore(spark, root)
        self.kept = TableStore(spark, f"{root}/current")  # tables that runs change rather than rebuild
        self.run_id = run_id
        self.as_of = as_of or DEFAULT_AS_OF
        self.run_ts = run_timestamp(run_ts)

    # Run manifest: fixes the run date and audit time for resumes.
    def _write_manifest(self) -> None:
        m = self.spark.createDataFrame([(str(self.as_of), self.run_ts)], "as_of string, run_ts string")
        self.store.write(m, "_runs", self.run_id)

    def _read_manifest(self) -> None:
        row = self.store.read("_runs", self.run_id).first()
        self.as_of, self.run_ts = row["as_of"], row["run_ts"]

    def t(self, name: str) -> DataFrame:
        return self.store.read(name, self.run_id)

    def build(self, name: str) -> DataFrame:
        """The DataFrame of one table, from the stored tables below it."""
        t, ts = self.t, self.run_ts
        if name in _LOADERS:
            current, rejects = _LOADERS[name](read_table(self.spark, self.source_dir, name))
            # Quarantine first, so a complete table always has its rejects.
            self.store.write(rejects, f"quarantine_{name}", self.run_id)
            return current
        builders = {
            "dim_date": lambda: dimensions.dim_date(
                self.spark, self.as_of, read_table(self.spark, self.source_dir, "holidays")),
            "dim_region": lambda: dimensions.dim_region(
                read_table(self.spark, self.source_dir, "region_places")),
            "dim_course_category": lambda: dimensions.dim_course_category(
                read_table(self.spark, self.source_dir, "category_seed"), ts),
            "dim_payment_method": lambda: self.kept.replace(dimensions.dim_payment_method(
                self.spark, self.kept.current("dim_payment_method")), "dim_payment_method"),
            "dwd_student_detail": lambda: detail.student_detail(t("ods_students")),
            "dwd_order_detail": lambda: detail.order_detail(t("ods_orders")),
            "dwd_learning_detail": lambda: detail.learning_detail(t("ods_learning_records")),
            "dws_student_summary": lambda: summary.student_summary(
                t("dwd_student_detail"), t("dwd_order_detail"), t("dwd_learning_detail"),
                summary.LEGACY, ts),
            "dws_order_summary": lambda: summary.order_summary(
                t("dwd_order_detail"), t("dwd_student_detail"), t("ods_courses")),
            "dws_course_summary": lambda: summary.course_summary(
                t("ods_courses"), t("dwd_order_detail"), t("dwd_learning_detail"),
                summary.LEGACY, ts),
            "dws_learning_summary": lambda: summary.learning_summary(t("dwd_learning_detail")),
            "dws_region_summary": lambda: summary.region_summary(
                t("dwd_student_detail"), t("dwd_order_detail"), t("dwd_learning_detail")),
            "ads_order_daily": lambda: marts.order_daily(t("dws_order_summary"), ts),
            "ads_student_profile": lambda: marts.student_profile(
                t("dws_student_summary"), self.as_of, ts),
            "ads_course_analysis": lambda: marts.course_analysis(
                t("dws_course_summary"), t("ods_courses"), ts),
            "ads_learning_daily": lambda: marts.learning_daily(t("dws_learning_summary")),
        }
        return builders[name]()

    def run(self, tables=ALL_TABLES, resume: bool = False, checks: bool = True,
            report=None) -> DataFrame:
        """Write ``tables`` in order; with ``resume`` keep the complete prefix.

        Returns (table_name, record_count) over the stored ``report`` tables
        (default: ``tables``).
        """
        if resume and self.store.is_complete("_runs", self.run_id):
            self._read_manifest()
        else:
            self._write_manifest()
        todo = list(tables)
        if resume:
            # Keep the complete prefix; the first incomplete table and every
            # later one are rebuilt whole.
            done = 0
            while done < len(todo) and self.store.is_complete(todo[done], self.run_id):
                done += 1
            todo = todo[done:]
        for layer in LAYERS:
            batch = [n for n in layer if n in todo]
            if batch:
                self._write_layer(batch)
        if checks and all(self.store.is_complete(n, self.run_id) for n in ALL_TABLES):
            self.store.write(self.quality_results(), "quality_results", self.run_id)
            self.store.write(quality.suite_verdict(self.t("quality_results")), "quality_verdict",
                             self.run_id)
        return self.counts(report or tables)

    def _write_layer(self, names) -> None:
        """Write the tables of one layer; they are independent, so their Spark
        jobs are submitted together and share the executors. The next layer
        starts only after every table of this one is committed."""
        from concurrent.futures import ThreadPoolExecutor

        def write(name):
            self.store.write(self.build(name), name, self.run_id)

        with ThreadPoolExecutor(max_workers=len(names)) as pool:
            for f in [pool.submit(write, n) for n in names]:
                f.result()

    def quality_results(self) -> DataFrame:
        t, ts = self.t, self.run_ts
        checks = [
            ("ods_to_dwd_orders", lambda: quality.diff_stats(
                t("ods_orders"), t("dwd_order_detail"), ["order_id"], quality.ORDER_COMPARED,
                "ods_to_dwd_orders", ts)),
            ("ods_to_dwd_students", lambda: quality.diff_stats(
                t("ods_students"), t("dwd_student_detail"), ["student_id"], (),
                "ods_to_dwd_students", ts)),
            ("dwd_to_dws_orders", lambda: quality.detail_to_summary(
                t("dwd_order_detail"), t("dws_order_summary"), 5, ts)),
            ("dws_to_ads_orders", lambda: quality.summary_to_mart(
                t("dws_order_summary"), t("ads_order_daily"), 1, ts)),
        ]
        return quality.run_suite(self.spark, checks, ts)

    def counts(self, tables=ALL_TABLES) -> DataFrame:
        parts = [self.t(n).agg(F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("record_count"))
                 for n in tables]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def new_run_id(as_of=None) -> str:
    stamp = _dt.datetime.now().strftime("%Y%m%dT%H%M%S%f")
    return f"{as_of or DEFAULT_AS_OF}-{stamp}"
