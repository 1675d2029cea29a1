"""Data quality: profiles, key checks, cross-layer diffs, reconciliations, monitors.

Checks return small result tables; rows are compared on the executors and
only the summary rows ever reach the Spark driver.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnmart.operators.diff import (CHECK_COLUMNS, check_row, count_reconciliation, diff_stats,
                                      table_diff)
from learnmart.operators.scalar import with_scalars

ORDER_COMPARED = ("order_amount", "paid_amount", "order_status")


def null_profile(order_detail: DataFrame) -> DataFrame:
    """Row count and NULL counts of the order key columns (0, not NULL, when empty)."""
    return order_detail.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}")
          for c in ("order_no", "student_id", "course_id")])


def amount_consistency(order_detail: DataFrame, tol="0.01") -> DataFrame:
    """Orders where |amount - discount - paid| exceeds ``tol``, computed in decimals."""
    gap = F.abs(F.col("order_amount") - F.col("discount_amount") - F.col("paid_amount"))
    return order_detail.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(gap > F.lit(Decimal(str(tol)))).alias("inconsistent_rows"))


def orders_vs_replica_diff(current_orders: DataFrame, replica: DataFrame) -> DataFrame:
    return table_diff(current_orders, replica, ["order_id"], ORDER_COMPARED)


def orders_vs_replica_stats(current_orders: DataFrame, replica: DataFrame, run_ts=None) -> DataFrame:
    return diff_stats(current_orders, replica, ["order_id"], ORDER_COMPARED,
                      "orders_vs_replica", run_ts)


def orders_key_parity(current_orders: DataFrame, replica: DataFrame, run_ts=None) -> DataFrame:
    return diff_stats(current_orders, replica, ["order_id"], (), "orders_key_parity", run_ts)


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n"))


def _sum_count(df: DataFrame) -> DataFrame:
    return df.agg(F.coalesce(F.sum("order_count"), F.lit(0)).alias("n"))


def detail_to_summary(order_detail: DataFrame, order_summary: DataFrame, tol=5,
                      run_ts=None) -> DataFrame:
    """Order detail rows against summed summary order counts; passes below ``tol`` percent."""
    return count_reconciliation(_count(order_detail), _sum_count(order_summary),
                                "dwd_to_dws_orders", tol, run_ts)


def summary_to_mart(order_summary: DataFrame, order_daily: DataFrame, tol=1,
                    run_ts=None) -> DataFrame:
    """Summed order counts of the summary against the daily mart; passes below ``tol`` percent."""
    return count_reconciliation(_sum_count(order_summary), _sum_count(order_daily),
                                "dws_to_ads_orders", tol, run_ts)


def suite_checks(wh) -> list[tuple[str, callable]]:
    """The four cross-layer checks of a refresh, each as a lazy builder."""
    ts = wh.run_ts
    return [
        ("ods_to_dwd_orders", lambda: diff_stats(wh.orders, wh.order_detail, ["order_id"],
                                                 ORDER_COMPARED, "ods_to_dwd_orders", ts)),
        ("ods_to_dwd_students", lambda: diff_stats(wh.students, wh.student_detail, ["student_id"],
                                                   (), "ods_to_dwd_students", ts)),
        ("dwd_to_dws_orders", lambda: detail_to_summary(wh.order_detail, wh.order_summary, 5, ts)),
        ("dws_to_ads_orders", lambda: summary_to_mart(wh.order_summary, wh.order_daily, 1, ts)),
    ]


def run_suite(spark: SparkSession, checks, run_ts=None) -> DataFrame:
    """Evaluate each check on its own; an error becomes a failed row with zero counts.

    Each check is a separate small job, so one broken input cannot hide the
    verdicts of the others. Returns the four result rows.
    """
    from concurrent.futures import ThreadPoolExecutor

    def evaluate(name, build):
        try:
            return build().collect()
        except Exception as exc:  # a failing check is reported, never raised
            err = spark.range(1).select(*check_row(
                name, F.lit(0), F.lit(0), F.lit(0), F.lit(False),
                F.create_map().cast("map<string,bigint>"),
                F.lit(f"error: {type(exc).__name__}: {exc}"), run_ts))
            return err.collect()

    # The checks are independent jobs; submitting them together lets them
    # share the executors, and each keeps its own error handling.
    with ThreadPoolExecutor(max_workers=max(1, len(checks))) as pool:
        futures = [pool.submit(evaluate, name, build) for name, build in checks]
        rows = [r for f in futures for r in f.result()]
    schema = spark.range(1).select(*check_row(
        "x", F.lit(0), F.lit(0), F.lit(0), F.lit(True), F.create_map().cast("map<string,bigint>"),
        F.lit(""), run_ts)).schema
    return spark.createDataFrame(rows, schema).select(*CHECK_COLUMNS)


def suite_verdict(results: DataFrame) -> DataFrame:
    """Passed over total and the overall verdict of a suite run."""
    return results.agg(F.count_if("success").alias("passed"), F.count(F.lit(1)).alias("total"),
                       F.bool_and("success").alias("all_passed"))


def layer_row_counts(spark: SparkSession, source_dir: str,
                     names=("ods_students", "ods_courses", "ods_orders", "ods_learning_records",
                            "orders_replica", "source_records")) -> DataFrame:
    """Rows of each raw table as stored, repeats and rejects included."""
    from learnmart.sources.tables import read_table
    parts = [read_table(spark, source_dir, n).agg(F.lit(n).alias("table_name"),
                                                  F.count(F.lit(1)).alias("record_count"))
             for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Declared primary and unique keys of the raw feeds.
DECLARED_KEYS = (("ods_students", "student_id"), ("ods_courses", "course_id"),
                 ("ods_orders", "order_id"), ("ods_orders", "order_no"),
                 ("ods_learning_records", "record_id"))


def key_violations(spark: SparkSession, source_dir: str, keys=DECLARED_KEYS) -> DataFrame:
    """Key values that are NULL or stored more than once, with their row counts.

    A grouped count per key, combined map-side, so a value repeated a
    billion times costs one partial count per task.
    """
    from learnmart.sources.tables import read_table
    parts = []
    for table, key in keys:
        df = read_table(spark, source_dir, table)
        parts.append(df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
                     .filter(F.col(key).isNull() | (F.col("row_count") > 1))
                     .select(F.lit(table).alias("table_name"), F.lit(key).alias("key_name"),
                             F.col(key).cast("string").alias("key_value"),
                             F.col("row_count").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def evaluate_monitors(wh) -> DataFrame:
    """The three threshold rules; an alert fires when the metric is strictly above."""
    ts = wh.run_ts
    orders = diff_stats(wh.orders, wh.order_detail, ["order_id"], ("order_amount", "paid_amount"),
                        "x", ts).select(F.lit("ods_to_dwd_orders").alias("rule_name"),
                                        F.col("diff_percent").alias("metric_value"),
                                        F.lit(Decimal("0.1")).alias("threshold"))
    students = diff_stats(wh.students, wh.student_detail, ["student_id"], (), "x", ts).select(
        F.lit("ods_to_dwd_students").alias("rule_name"), F.col("diff_count").alias("metric_value"),
        F.lit(Decimal("10")).alias("threshold"))
    counts = with_scalars(_count(wh.order_detail).select(F.col("n").alias("a")),
                          _sum_count(wh.order_summary).select(F.col("n").alias("b"))).select(
        F.lit("dwd_to_dws_orders_count").alias("rule_name"),
        F.abs(F.col("a") - F.col("b")).alias("metric_value"),
        F.lit(Decimal("100")).alias("threshold"))
    rules = orders.unionByName(students).unionByName(counts)
    return rules.select("rule_name",
                        F.col("metric_value").cast("decimal(18,2)").alias("metric_value"),
                        F.col("threshold").cast("decimal(18,2)").alias("threshold"),
                        (F.col("metric_value").cast("decimal(18,2)")
                         > F.col("threshold").cast("decimal(18,2)")).alias("alert"))


def reconcile_amounts(wh, mode: str = "legacy") -> DataFrame:
    """Money totals of the detail layer against the summaries and the daily mart.

    In legacy mode the student and course summaries repeat order amounts
    once per learning record, and these checks show it.
    """
    od = wh.order_detail
    paid = F.when(F.col("is_paid") == 1, F.col("paid_amount"))
    pairs = [
        ("gmv_detail_vs_daily",
         od.filter(F.col("order_date").isNotNull()).agg(F.sum("order_amount").alias("a")),
         wh.order_daily.agg(F.sum("total_gmv").alias("b"))),
        ("paid_detail_vs_student_summary",
         od.join(wh.students.select("student_id"), "student_id", "left_semi")
         .agg(F.sum(paid).alias("a")),
         wh.student_summary(mode).agg(F.sum("total_paid_amount").alias("b"))),
        ("revenue_detail_vs_course_summary",
         od.join(wh.courses.filter(F.col("status") == 1).select("course_id"), "course_id",
                 "left_semi").agg(F.sum(paid).alias("a")),
         wh.course_summary(mode).agg(F.sum("total_revenue").alias("b"))),
    ]
    out = None
    for name, a, b in pairs:
        row = with_scalars(a, b).select(
            F.lit(name).alias("check_name"),
            F.coalesce(F.col("a"), F.lit(0)).cast("decimal(28,2)").alias("amount_a"),
            F.coalesce(F.col("b"), F.lit(0)).cast("decimal(28,2)").alias("amount_b"))
        out = row if out is None else out.unionByName(row)
    diff = (F.col("amount_b") - F.col("amount_a")).cast("decimal(28,2)")
    return out.select("check_name", "amount_a", "amount_b", diff.alias("difference"),
                      (diff == 0).alias("success"))


HISTORY = "run_id string, run_date date, check_name string, success boolean, diff_count bigint, diff_percent decimal(18,2), source_count bigint, target_count bigint"
HISTORY_COLUMNS = tuple(c.split()[0] for c in HISTORY.split(", "))


def append_history(results: DataFrame, history_path: str, run_id: str, run_date) -> None:
    """Store one run's check rows in a history partitioned by run date and run.

    Only this run's partition is replaced (dynamic partition overwrite). Where a
    run is repeated on another date, the rows written last count.
    """
    from learnmart.functions.columns import date_literal
    batch = results.select(F.lit(run_id).alias("run_id"), date_literal(run_date).alias("run_date"), *HISTORY_COLUMNS[2:],
                           F.lit(time.time_ns()).alias("written"))
    (batch.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_date", "run_id").parquet(history_path))


def read_history(spark: SparkSession, history_path: str) -> DataFrame:
    """The rows of every run, as last written."""
    rows = spark.read.schema(f"{HISTORY}, written bigint").parquet(history_path)
    return rows.join(rows.groupBy("run_id").agg(F.max("written").alias("written")), ["run_id", "written"]).select(*HISTORY_COLUMNS)


def null_key_groups(summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``(key_name, null_groups, order_count)``: groups of an order summary whose key is null, as orphan orders give."""
    found = F.explode(F.array(*[F.struct(F.lit(k).alias("key_name"), F.col(k).isNull().alias("missing")) for k in keys]))
    return summary.select(found.alias("k"), "order_count").groupBy("k.key_name").agg(
        F.count_if("k.missing").alias("null_groups"), F.coalesce(F.sum(F.when(F.col("k.missing"), F.col("order_count"))), F.lit(0)).alias("order_count"))
