"""Refreshes write whole tables and resume cleanly; streams end where batch jobs do."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnmart import jobs
from learnmart.plans.refresh import ALL_TABLES, Refresh
from learnmart.plans.detail import student_detail
from learnmart.plans.raw import load_courses, load_students
from learnmart.sources.tables import read_table
from learnmart.streaming import contracts as gate_stream
from learnmart.streaming import orders as order_stream
from tests.conftest import data_dir

AUDIT = ("create_time", "update_time", "check_time")


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    a = a.drop(*[c for c in AUDIT if c in a.columns])
    b = b.drop(*[c for c in AUDIT if c in b.columns]).select(*a.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_refresh_equals_lazy_jobs_and_resume(spark, scratch):
    folder = data_dir("sf0.001")
    root = f"{scratch}/warehouse-refresh"
    full = Refresh(spark, folder, root, "full", "2025-01-01")
    counts = {r.table_name: r.record_count for r in full.run().collect()}
    assert list(counts) == list(ALL_TABLES)
    assert counts["ods_orders"] == jobs.load_raw_orders(spark, folder).count()
    assert same_rows(full.t("dws_region_summary"), jobs.build_region_summary(spark, folder))
    assert same_rows(full.t("ads_course_analysis"), jobs.build_course_analysis(spark, folder))
    assert full.store.is_complete("quality_results", "full")

    # Stop after nine tables, leave a half-written tenth, then resume.
    part = Refresh(spark, folder, root, "cut", "2025-01-01")
    part.run(ALL_TABLES[:9], checks=False)
    spark.range(5).write.mode("overwrite").parquet(part.store.path(ALL_TABLES[9], "cut") + "/x")
    resumed = Refresh(spark, folder, root, "cut").run(resume=True)
    assert {r.table_name: r.record_count for r in resumed.collect()} == counts
    for name in ALL_TABLES:
        assert same_rows(full.t(name), part.t(name)), name


def land(df: DataFrame, col: str, path: str, chunks: int = 4) -> str:
    numbered = df.withColumn("__c", F.ntile(chunks).over(Window.orderBy(F.col(col).asc_nulls_first())))
    for i in range(1, chunks + 1):
        (numbered.filter(F.col("__c") == i).drop("__c").coalesce(1)
         .write.mode("overwrite").parquet(f"{path}/chunk-{i}"))
    return f"{path}/chunk-*"


def test_order_stream_matches_batch(spark, scratch):
    folder = data_dir("odd")
    base = f"{scratch}/order-stream"
    landing = land(read_table(spark, folder, "ods_orders"), "create_time", f"{base}/landing")
    students = student_detail(load_students(read_table(spark, folder, "ods_students"))[0])
    courses = load_courses(read_table(spark, folder, "ods_courses"))[0]
    order_stream.start_order_stream(spark, landing, f"{base}/tables", f"{base}/ckpt", students,
                                    courses)
    daily = order_stream.order_daily_from_stream(spark, f"{base}/tables")
    assert same_rows(daily, jobs.build_order_daily(spark, folder))
    current = order_stream.final_table(spark, f"{base}/tables", order_stream.CURRENT)
    assert same_rows(current, jobs.load_raw_orders(spark, folder))
    # A restart on the same checkpoint finds nothing new and changes nothing.
    order_stream.start_order_stream(spark, landing, f"{base}/tables", f"{base}/ckpt", students,
                                    courses)
    assert same_rows(order_stream.order_daily_from_stream(spark, f"{base}/tables"), daily)


def test_gate_stream_matches_batch(spark, scratch):
    folder = data_dir("sf0.01")
    base = f"{scratch}/gate-stream"
    landing = land(read_table(spark, folder, "source_records"), "ingest_id", f"{base}/landing")
    gate_stream.start_gate_stream(spark, landing, f"{base}/a", f"{base}/q", f"{base}/ckpt")
    got = gate_stream.verdicts_from_stream(spark, f"{base}/a", f"{base}/q")
    assert same_rows(got, jobs.validate_by_version(spark, folder))
