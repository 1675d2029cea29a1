"""Sketch answers against exact ones; synthetic tables repeat at any partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from learnmart import jobs
from learnmart.plans import synth
from learnmart.plans.warehouse import Warehouse
from learnmart.sources.tables import read_table
from tests.conftest import data_dir


def test_daily_buyers_close_to_exact(spark):
    folder = data_dir("sf0.1")
    wh = Warehouse(spark, folder)
    exact = {r.dt: r.n for r in wh.order_detail.filter("order_date IS NOT NULL")
             .groupBy(F.col("order_date").alias("dt"))
             .agg(F.count_distinct("student_id").alias("n")).collect()}
    got = {r.dt: r.approx_buyers for r in jobs.approx_daily_buyers(spark, folder).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        if n < 1000:
            assert abs(got[day] - n) <= 1
        else:
            assert abs(got[day] - n) <= 0.05 * n


def test_course_reach_close_to_exact(spark):
    folder = data_dir("sf0.1")
    wh = Warehouse(spark, folder)
    exact = {r.course_id: (r.records, r.n) for r in wh.learning.groupBy("course_id")
             .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("student_id").alias("n"))
             .collect()}
    for r in jobs.approx_course_reach(spark, folder).collect():
        records, n = exact[r.course_id]
        assert r.records == records
        assert abs(r.approx_learners - n) <= (1 if n < 1000 else 0.05 * n)


def test_heavy_hitters(spark):
    folder = data_dir("sf0.01")
    orders = Warehouse(spark, folder).orders
    total = orders.count()
    exact = {r.course_id: r["count"] for r in orders.groupBy("course_id").count().collect()}
    got = jobs.approx_top_courses_by_sales(spark, folder).collect()
    assert got[0].course_id == max(exact, key=lambda c: (exact[c], -c))
    for r in got:
        assert abs(r.est_orders - exact[r.course_id]) <= 0.01 * total
    heavy = {c for c, n in exact.items() if n > 0.05 * total}
    assert heavy <= {r.course_id for r in got}


def test_quantiles_within_rank_error(spark):
    folder = data_dir("sf0.01")
    wh = Warehouse(spark, folder)
    paid = (wh.order_detail.filter("is_paid = 1")
            .join(wh.courses.select("course_id", "category_name"), "course_id", "left"))
    groups = {}
    for r in paid.select("category_name", "paid_amount").collect():
        groups.setdefault(r.category_name, []).append(r.paid_amount)
    for r in jobs.approx_paid_amount_quantiles(spark, folder).collect():
        values = sorted(groups[r.category_name])
        n = len(values)
        assert r.orders == n
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.95, r.p95)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_synthetic_tables_do_not_depend_on_partitioning(spark):
    places = read_table(spark, data_dir("sf0.01"), "region_places")
    a = synth.synth_students(spark, 500, places, partitions=1)
    b = synth.synth_students(spark, 500, places, partitions=7)
    assert a.exceptAll(b).count() == 0 and a.count() == 500
    assert a.filter("province IS NULL OR phone NOT RLIKE '^1[3-9][0-9]{9}$'").count() == 0


def test_synthetic_orders_and_learning(spark):
    folder = data_dir("sf0.01")
    wh = Warehouse(spark, folder)
    orders = synth.synth_orders(wh.students, wh.courses, 2000, partitions=3)
    assert orders.count() == 2000
    listed = wh.courses.filter("status = 1").select("course_id", "price")
    priced = orders.join(listed, "course_id")
    assert priced.count() == 2000 and priced.filter("order_amount <> price").count() == 0
    assert orders.filter("order_status IN (1, 3) AND pay_time IS NULL").count() == 0
    learning = synth.synth_learning(orders, 3000, partitions=2)
    paid_pairs = orders.filter("order_status = 1").select("student_id", "course_id").distinct()
    assert learning.count() == 3000
    assert learning.join(paid_pairs, ["student_id", "course_id"], "left_anti").count() == 0
    none = synth.synth_learning(orders.filter("order_status = 99"), 10)
    assert none.count() == 0
