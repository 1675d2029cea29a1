"""Tables that change in part end as if they had been built whole."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from learnmart.functions.columns import ts_literal
from learnmart.operators.changes import row_changes
from learnmart.plans import raw
from learnmart.plans.detail import student_detail
from learnmart.plans.incremental import WAITING, IncrementalRefresh, merge_orders
from learnmart.plans.refresh import ALL_TABLES, RAW_TABLES, Refresh
from learnmart.plans.replicas import sync_copy
from learnmart.sources.buckets import BucketTables
from learnmart.sources.schemas import ORDERS, STUDENTS
from learnmart.sources.tables import read_table
from learnmart.streaming.orders import OrderStreamSink, current_orders_from_stream, order_daily_from_stream
from tests.builders import course, courses_df, money, order, orders_df, student, students_df, ts
from tests.conftest import data_dir


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("scale,cutoff,as_of", [("odd", "2024-11-20 00:00:00", "2025-01-01"), ("sf0.001", "2024-03-01 00:00:00", "2025-01-02")])
def test_incremental_refresh_equals_a_full_one(spark, scratch, scale, cutoff, as_of):
    folder, root = data_dir(scale), f"{scratch}/incremental-{scale}"
    for name in (*RAW_TABLES, "region_places", "category_seed", "holidays"):
        rows = read_table(spark, folder, name)
        (rows.filter(F.col("update_time") < ts_literal(cutoff)) if name in RAW_TABLES else rows).write.parquet(f"{root}/early/{name}.parquet")
    early = Refresh(spark, f"{root}/early", root, "base", "2025-01-01")
    early.run(checks=False)
    full = Refresh(spark, folder, root, "full", as_of)
    full.run(checks=False)
    run = IncrementalRefresh(spark, folder, root, "later", cutoff, "base", as_of)
    counts = {r.table_name: r for r in run.run().collect()}
    assert set(counts) == set(ALL_TABLES) and run.store.is_complete("quality_verdict", "later")
    for name in ALL_TABLES:
        stamps = [] if name.startswith(("ods", "dwd")) else ["create_time", "update_time"]
        assert same(full.t(name).drop(*stamps), run.t(name).drop(*stamps)), name
        c = counts[name]
        assert c.record_count == early.t(name).count() + c.inserted_count - c.deleted_count, name
    again = IncrementalRefresh(spark, folder, root, "again", cutoff, "base", as_of).run().collect()
    assert all(r.inserted_count == r.updated_count == r.deleted_count == 0 for r in again)


def test_sync_rewrites_only_ranges_that_differ(spark, scratch):
    rows = spark.range(-300, 2000).select("id", (F.col("id") % 5).alias("v"), F.lit("x").alias("t"))
    tables = BucketTables(spark, f"{scratch}/sync", buckets=8)
    changed = rows.filter("id not in (-150, 40)").withColumn("v", F.when(F.col("id") == 41, 99).otherwise(F.col("v")))
    tables.replace(changed.union(spark.createDataFrame([(2050, 0, "x")], rows.schema)), "copy", ["id"], 100)
    before = dict(tables.paths["copy"])
    got = {tuple(r) for r in sync_copy(tables, "copy", rows.withColumn("more", F.lit(1)), "id").collect()}
    assert got == {(-2, 100, 99, 1, 0, 0), (0, 100, 99, 1, 1, 0), (20, 0, 1, 0, 0, 1)}
    assert same(tables.read("copy"), rows)
    kept = [b for b, p in before.items() if tables.paths["copy"].get(b) == p]
    assert len(kept) >= len(before) - 3 > 0
    assert sync_copy(tables, "copy", rows, "id").collect() == []
    tables.commit()
    stored = BucketTables(spark, f"{scratch}/sync", buckets=8)
    assert stored.load() and same(stored.read("copy"), rows)


def test_order_freed_by_another_number_reaches_its_day(spark, scratch):
    early, late = ts("2024-01-01 00:00:00"), ts("2024-02-01 00:00:00")
    first = [order(1, 1, 1, 10, 0, 10, 1, "01-03", order_no="N", update_time=early), order(2, 1, 1, 20, 0, 20, 1, "01-05", order_no="N", update_time=early)]
    then = [order(1, 1, 1, 10, 0, 10, 1, "01-03", order_no="M", update_time=late)]
    sink = OrderStreamSink(f"{scratch}/freed", students_df(spark, [student(1)]), courses_df(spark, [course(1)]))
    sink(orders_df(spark, first), 0)
    assert [r.dt.day for r in order_daily_from_stream(spark, f"{scratch}/freed").collect()] == [3]
    for batch_id in (1, 1):  # the second time as after a failure
        sink(orders_df(spark, then), batch_id)
        assert {(r.dt.day, r.total_gmv) for r in order_daily_from_stream(spark, f"{scratch}/freed").collect()} == {(3, money(10)), (5, money(20))}
    assert {(r.order_id, r.order_no) for r in current_orders_from_stream(spark, f"{scratch}/freed").collect()} == {(1, "M"), (2, "N")}


def test_merge_keeps_untouched_rows_and_null_keys(spark, scratch):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (None, "d")], "id int, v string")
    rows.write.parquet(f"{scratch}/adopted")
    tables = BucketTables(spark, f"{scratch}/merged", buckets=4)
    tables.adopt(f"{scratch}/adopted", rows.schema, "t", ["id"])
    assert tables.merge(tables.hold(row_changes(rows, rows, ["id"])), "t") == [] and same(tables.read("t"), rows)
    after = spark.createDataFrame([(1, "a"), (3, "x"), (None, "y"), (5, "e")], rows.schema)
    for target in (after, rows):
        tables.merge(tables.hold(row_changes(tables.read("t"), target, ["id"])), "t")
        assert same(tables.read("t"), target)


def test_order_stream_stores_each_order_once(spark, scratch):
    sink = OrderStreamSink(f"{scratch}/once")
    sink(orders_df(spark, [order(n, 1, 1, 10, 0, 10, 1, "01-03", order_no=no) for n, no in ((1, "N"), (2, "N"), (3, "O"))]), 0)
    tables = BucketTables(spark, f"{scratch}/once")
    assert tables.load() and sorted(r.order_id for name in tables.keys for r in tables.read(name).collect()) == [1, 2, 3]


def test_merged_orders_equal_a_full_load_and_are_decided_without_the_stored_table(spark, scratch):
    tables = BucketTables(spark, f"{scratch}/decided", buckets=4)
    for name in ("orders", WAITING):
        tables.replace(spark.createDataFrame([], ORDERS), name, ["order_id"])
    version = lambda n, no, hour, **kw: order(n, 1, 1, 10, 0, 10, 1, "01-03", order_no=no, update_time=hour and ts(f"2024-02-01 {hour:02}:00:00"), **kw)
    # Made-up versions: repeated, without a time, and with numbers that are shared, freed and taken again.
    batches = [[version(1, "N", 1), version(2, "N", 1), version(2, "N", 1), version(3, "O", None)],
               [version(1, "M", 2), version(4, "M", 1), version(3, "O", 1, order_time=None)],
               [version(2, "N", 1), version(5, "N", 3), version(4, "M", 4, payment_method=None)],
               [version(0, "N", 1), version(1, "P", 5), version(1, "M", 3)], []]
    seen = []
    for batch in batches:
        seen += batch
        changes, lost = merge_orders(tables, "orders", orders_df(spark, batch))
        assert not [f for df in (changes, lost) for f in df.inputFiles() if "/orders/buckets/" in f]
        current, left_out = raw.load_orders(orders_df(spark, seen))
        assert same(tables.read("orders"), current) and same(tables.read(WAITING), left_out.drop("reasons"))


def test_refresh_reads_a_feed_once_and_builds_details_from_changes(spark, scratch):
    root, seen = f"{scratch}/feed-once", []
    run = IncrementalRefresh(spark, root, root, "a", "2024-02-01 00:00:00", "none")
    run.tables.replace(spark.createDataFrame([], STUDENTS), "ods_students", ["student_id"])
    run.tables.replace(student_detail(spark.createDataFrame([], STUDENTS)), "dwd_student_detail", ["student_id"])
    hold, reads = run.tables.hold, []
    run.tables.hold = lambda df: reads.append(" ".join(df.inputFiles())) or hold(df)
    # Made-up students: repeated, without a name, and with a later version.
    for n, rows in enumerate([[student(1), student(1), student(2, city=None), student(3, student_name=None)],
                              [student(2, age=30, update_time=ts("2024-03-01 00:00:00")), student(4, update_time=None), student(1)]]):
        run.source_dir, run.run_id, seen = f"{root}/{n}", f"run-{n}", seen + rows
        students_df(spark, rows).coalesce(1).write.parquet(f"{run.source_dir}/ods_students.parquet")
        run._detail("dwd_student_detail", run._load("ods_students"), student_detail)
        current = raw.load_students(students_df(spark, seen))[0]
        assert same(run.t("ods_students"), current) and same(run.t("dwd_student_detail"), student_detail(current))
    assert sum("/ods_students.parquet/" in r for r in reads) == 2 and not any("/dwd_student_detail/" in r for r in reads)
