"""Diffs, reconciliations and monitors find planted faults and pass clean data."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from learnmart.operators.diff import count_reconciliation, diff_stats, table_diff
from learnmart.plans import quality
from learnmart.plans.warehouse import Warehouse
from tests.conftest import data_dir


def test_no_diff_with_itself(spark):
    wh = Warehouse(spark, data_dir("sf0.01"))
    r = diff_stats(wh.orders, wh.orders, ["order_id"], quality.ORDER_COMPARED, "self").first()
    assert (r.success, r.diff_count, r.diff_percent) == (True, 0, Decimal("0.00"))


def test_planted_faults(spark):
    wh = Warehouse(spark, data_dir("sf0.01"))
    od = wh.order_detail
    # Damaged copy: drop ids ending in 01, raise paid amounts of ids ending in
    # 02, add shifted copies of ids ending in 03.
    damaged = (od.filter(F.col("order_id") % 100 != 1)
               .withColumn("paid_amount", F.when(F.col("order_id") % 100 == 2,
                                                 F.col("paid_amount") + 1).otherwise(F.col("paid_amount")))
               .unionByName(od.filter(F.col("order_id") % 100 == 3)
                            .withColumn("order_id", F.col("order_id") + 10_000_000_000)))
    n = {k: od.filter(F.col("order_id") % 100 == k).count() for k in (1, 2, 3)}
    diff = table_diff(od, damaged, ["order_id"], quality.ORDER_COMPARED)
    kinds = {r.diff_kind: r["count"] for r in diff.groupBy("diff_kind").count().collect()}
    assert kinds == {"only_in_source": n[1], "changed": n[2], "only_in_target": n[3]}
    changed = diff.filter("diff_kind = 'changed'").select("changed_columns").distinct().collect()
    assert [list(r[0]) for r in changed] == [["paid_amount"]]
    stats = diff_stats(od, damaged, ["order_id"], quality.ORDER_COMPARED, "x").first()
    total = od.count()
    assert stats.diff_count == n[1] + n[2] + n[3] and not stats.success
    assert dict(stats.details) == {"only_in_source": n[1], "only_in_target": n[3], "changed": n[2]}
    assert stats.source_count == total


def test_reconciliation_threshold_is_strict(spark):
    def one(n):
        return spark.createDataFrame([(n,)], "n long")
    fail = count_reconciliation(one(100), one(95), "x", 5).first()
    ok = count_reconciliation(one(100), one(96), "x", 5).first()
    assert (fail.success, fail.diff_percent) == (False, Decimal("5.00"))
    assert (ok.success, ok.diff_percent) == (True, Decimal("4.00"))
    zero = count_reconciliation(one(0), one(0), "x", 1).first()
    assert (zero.success, zero.diff_percent) == (True, Decimal("0.00"))


def test_amount_tolerance(spark):
    df = spark.createDataFrame(
        [(Decimal("10.00"), Decimal("1.00"), Decimal("8.99")),
         (Decimal("10.00"), Decimal("1.00"), Decimal("8.98")),
         (Decimal("10.00"), None, Decimal("5.00"))],
        "order_amount decimal(10,2), discount_amount decimal(10,2), paid_amount decimal(10,2)")
    r = quality.amount_consistency(df).first()
    assert (r.total_rows, r.inconsistent_rows) == (3, 1)


def test_suite_isolates_a_broken_check(spark):
    wh = Warehouse(spark, data_dir("sf0.01"))
    checks = quality.suite_checks(wh)
    checks[1] = ("ods_to_dwd_students", lambda: spark.read.parquet("/nonexistent/path"))
    rows = {r.check_name: r for r in quality.run_suite(spark, checks).collect()}
    assert len(rows) == 4
    broken = rows["ods_to_dwd_students"]
    assert (broken.success, broken.diff_count, broken.source_count) == (False, 0, 0)
    assert rows["ods_to_dwd_orders"].success and rows["dws_to_ads_orders"].success


def test_monitor_thresholds(spark):
    wh = Warehouse(spark, data_dir("sf0.01"))
    rules = {r.rule_name: r for r in quality.evaluate_monitors(wh).collect()}
    assert set(rules) == {"ods_to_dwd_orders", "ods_to_dwd_students", "dwd_to_dws_orders_count"}
    assert not rules["ods_to_dwd_orders"].alert and not rules["ods_to_dwd_students"].alert
    assert rules["dwd_to_dws_orders_count"].alert == (
        rules["dwd_to_dws_orders_count"].metric_value > 100)


def test_reconcile_amounts_exposes_fan_out(spark):
    wh = Warehouse(spark, data_dir("sf0.01"))
    ref = {r.check_name: r for r in quality.reconcile_amounts(wh).collect()}
    cor = {r.check_name: r for r in quality.reconcile_amounts(wh, "corrected").collect()}
    assert ref["gmv_detail_vs_daily"].success
    assert not ref["paid_detail_vs_student_summary"].success
    assert all(r.success for r in cor.values())


def test_key_violations_on_odd_rows(spark):
    rows = quality.key_violations(spark, data_dir("odd")).collect()
    assert rows and all(r.row_count > 1 or r.key_value is None for r in rows)


def test_history_is_idempotent_per_run(spark, scratch):
    path = f"{scratch}/history"
    wh = Warehouse(spark, data_dir("sf0.001"))
    results = quality.run_suite(spark, quality.suite_checks(wh))
    quality.append_history(results, path, "r1", "2024-02-10")
    quality.append_history(results, path, "r2", "2024-02-11")
    quality.append_history(results, path, "007", "2024-02-11")
    quality.append_history(results, path, "r1", "2024-02-12")
    hist = quality.read_history(spark, path)
    assert hist.count() == 12
    assert {(r.run_id, str(r.run_date)) for r in hist.select("run_id", "run_date").distinct().collect()} == {
        ("r1", "2024-02-12"), ("r2", "2024-02-11"), ("007", "2024-02-11")}


def test_orphan_orders_are_counted_by_missing_key(spark):
    rows = spark.createDataFrame([(None, None, 3), ("P", None, 2), ("P", "C", 9)], "province string, city string, order_count bigint")
    got = {tuple(r) for r in quality.null_key_groups(rows, ["province", "city"]).collect()}
    assert got == {("province", 1, 3), ("city", 2, 5)}


def test_rejects_by_reason_counts_every_rejected_row(spark):
    from learnmart import jobs
    from learnmart.plans import raw
    from learnmart.sources.tables import read_table
    folder = data_dir("odd")
    got = {(r.table_name, r.reason): r.rejected_rows
           for r in jobs.rejects_by_reason(spark, folder).collect()}
    feed = read_table(spark, folder, "ods_students")
    rejected = raw.load_students(feed)[1]
    long_names = feed.filter(F.length("student_name") > 50).count()
    assert got.get(("ods_students", "student_name:max_length_50"), 0) == long_names
    assert sum(v for (t, _), v in got.items() if t == "ods_students") >= rejected.count()
    dup = got.get(("ods_orders", "order_no:duplicate order_no"), 0)
    assert dup == raw.load_orders(read_table(spark, folder, "ods_orders"))[1].filter(
        F.array_contains("reasons", "order_no:duplicate order_no")).count()
