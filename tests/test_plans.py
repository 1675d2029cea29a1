"""Plan properties: no Python in any job, filters and column pruning reach stored scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from learnmart import jobs
from learnmart.operators.dedup import split_by_rules
from learnmart.plans import merges, raw, reports
from learnmart.plans.detail import learning_detail, order_detail, student_detail
from learnmart.plans.refresh import Refresh
from learnmart.plans.summary import CORRECTED, LEGACY, learning_summary, region_summary
from learnmart.plans.warehouse import Warehouse
from learnmart.sources.tables import read_table
from tests.builders import learning_df, order, orders_df, record, student, students_df
from tests.conftest import data_dir

LAZY_JOBS = [
    "gmv_trend",
    "payment_mix", "order_funnel", "course_quality_score", "table_diff_orders_replica",
    "validate_by_version", "approx_daily_buyers", "approx_paid_amount_quantiles",
    "mask_contacts_strict", "reconcile_amounts",
]
TABLES = [
    "students", "orders", "student_detail", "order_detail", "learning_detail", "student_summary",
    "order_summary", "course_summary", "learning_summary", "region_summary", "order_daily",
    "student_profile", "course_analysis",
]
PYTHON_OPERATORS = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas",
                    "FlatMapGroupsInPandas", "PythonMapInArrow")


def plan_text(df, mode="formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode=mode)
    return buf.getvalue()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_in_plans(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert not any(op in plan for op in PYTHON_OPERATORS)


@pytest.mark.parametrize("name", TABLES)
@pytest.mark.parametrize("mode", [LEGACY, CORRECTED])
def test_no_python_in_table_plans(spark, name, mode):
    table = getattr(Warehouse(spark, data_dir("sf0.001")), name)
    plan = plan_text(table(mode) if callable(table) else table)
    assert not any(op in plan for op in PYTHON_OPERATORS)


def test_merges_need_no_python(spark):
    feed = read_table(spark, data_dir("sf0.001"), "ods_orders")
    plan = plan_text(merges.merge_orders(raw.latest_orders(feed)[0], feed)[1])
    assert not any(op in plan for op in PYTHON_OPERATORS)


def test_raw_scans_push_key_filters(spark):
    plan = plan_text(Warehouse(spark, data_dir("sf0.001")).orders)
    assert "PushedFilters: [IsNotNull(order_id), IsNotNull(order_no)" in plan


def test_reports_on_stored_marts_prune_and_push_down(spark, scratch):
    run = Refresh(spark, data_dir("sf0.001"), f"{scratch}/plan-refresh", "p1", "2025-01-01")
    run.run(checks=False)
    plan = plan_text(reports.gmv_trend(run.t("ads_order_daily"), "2025-01-01", 7))
    assert "GreaterThanOrEqual(dt,2024-12-25)" in plan
    assert "ReadSchema: struct<dt:date,order_count:bigint" in plan and "create_time" not in plan
    funnel = plan_text(reports.order_funnel(run.t("dwd_order_detail")))
    assert "ReadSchema: struct<order_status:tinyint,is_paid:tinyint>" in funnel


def test_region_summary_reads_each_table_once(spark, scratch):
    tables = []
    for name, rows in (("s", students_df(spark, [student(1)])), ("o", orders_df(spark, [order(1, 1, 1, 10, 0, 10, 1, "01-03")])),
                       ("l", learning_df(spark, [record(1, 1, 1, 30, 50, 0, "01-03")]))):
        rows.write.parquet(f"{scratch}/region-{name}")
        tables.append(spark.read.schema(rows.schema).parquet(f"{scratch}/region-{name}"))
    plan = plan_text(region_summary(student_detail(tables[0]), order_detail(tables[1]), learning_detail(tables[2])), "simple")
    assert plan.count("FileScan") == 3


def test_accepted_rows_get_no_reasons(spark):
    rows = spark.createDataFrame([(1, "ab"), (2, "abcd"), (None, None), (3, None)], "k int, t string")
    ok, bad = split_by_rules(rows, ["k"], {"t": 3})
    assert "array" not in plan_text(ok)
    assert sorted(r.k for r in ok.collect()) == [1, 3]
    assert {(r.k, *r.reasons) for r in bad.collect()} == {(2, "t:max_length_3"), (None, "k:not_null")}


def test_mean_progress_is_summed_in_longs(spark):
    records = learning_df(spark, [record(1, 1, 1, 30, 50, 0, "01-03"), record(2, 1, 1, 30, 25, 0, "01-03")])
    summary = learning_summary(learning_detail(records))
    assert "sum(UnscaledValue(cast(progress" in plan_text(summary) and str(summary.first().avg_progress) == "37.50"
