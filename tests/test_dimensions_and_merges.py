"""Dimensions, hierarchy paths, merges and key assignment."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from learnmart import jobs
from learnmart.operators.keys import assign_keys
from learnmart.plans import dimensions, hierarchy, merges, raw
from learnmart.sources.tables import read_table
from tests.conftest import data_dir


@pytest.mark.parametrize("as_of,rows", [("2024-02-10", 366), ("2024-06-01", 367),
                                        ("2025-01-01", 367)])
def test_calendar_rows(spark, as_of, rows):
    assert dimensions.dim_date(spark, as_of).count() == rows


def test_calendar_weeks_and_days(spark):
    cal = {r.date_id: r for r in dimensions.dim_date(spark, "2025-01-01").collect()}
    assert cal[dt.date(2024, 1, 1)].week == 1
    assert cal[dt.date(2024, 12, 30)].week == 53
    assert cal[dt.date(2024, 1, 7)].day_of_week == 1 and cal[dt.date(2024, 1, 7)].is_weekend == 1
    assert cal[dt.date(2024, 1, 7)].day_name == "周日"
    cal23 = {r.date_id: r for r in dimensions.dim_date(spark, "2023-06-01").collect()}
    assert cal23[dt.date(2023, 1, 1)].week == 0


def test_calendar_holidays(spark):
    folder = data_dir("sf0.01")
    hol = read_table(spark, folder, "holidays")
    cal = dimensions.dim_date(spark, "2025-01-01", hol)
    n_hol = hol.filter((F.col("holiday_date") >= "2024-01-01") & (F.col("holiday_date") <= "2025-01-01")).count()
    assert cal.filter("is_holiday = 1").count() == n_hol
    assert cal.filter("is_holiday = 0 AND holiday_name IS NOT NULL").count() == 0


def test_region_dimension(spark):
    places = read_table(spark, data_dir("sf0.01"), "region_places")
    reg = dimensions.dim_region(places).collect()
    provinces = places.select("province").distinct().count()
    cities = places.select("province", "city").distinct().count()
    assert len(reg) == provinces + cities
    assert sorted(r.region_id for r in reg) == list(range(1, len(reg) + 1))
    ids = {r.region_id: r for r in reg}
    for r in reg:
        if r.region_level == 2:
            parent = ids[r.parent_region_id]
            assert parent.region_level == 1 and parent.province == r.province
        else:
            assert r.region_id <= provinces and r.parent_region_id is None


def test_category_dimension(spark):
    seed = read_table(spark, data_dir("sf0.01"), "category_seed")
    cats = dimensions.dim_course_category(seed).collect()
    n_children = sum(len(r.children) for r in seed.collect())
    assert len(cats) == seed.count() + n_children
    for c in cats:
        if c.category_level == 2:
            assert c.category_id == 10 * c.parent_category_id + c.sort_order


def test_payment_upsert_updates_names_only(spark):
    existing = spark.createDataFrame([(1, "old", "OLDCODE", 0), (9, "other", "X", 1)],
                                     dimensions.PAYMENT_SCHEMA)
    got = {r.payment_method_id: r for r in dimensions.dim_payment_method(spark, existing).collect()}
    assert sorted(got) == [1, 2, 3, 9]
    assert (got[1].payment_method_name, got[1].payment_method_code, got[1].status) == (
        "微信支付", "OLDCODE", 0)


def test_hierarchy_paths_match_brute_force(spark):
    wh_dir = data_dir("sf0.01")
    nodes = hierarchy.hierarchy_nodes(jobs.build_dim_region(spark, wh_dir),
                                      jobs.build_dim_course_category(spark, wh_dir))
    rows = {(r.kind, r.node_id): r for r in hierarchy.resolve_paths(nodes).collect()}
    plain = {(r.kind, r.node_id): (r.parent_id, r.name) for r in nodes.collect()}
    for key, (parent, name) in plain.items():
        path, depth, cur = [name], 0, parent
        root = key[1]
        while cur is not None:
            p, n = plain[(key[0], cur)]
            path.insert(0, n)
            depth += 1
            root, cur = cur, p
        got = rows[key]
        assert (got.root_id, got.depth, got.path) == (root, depth, " > ".join(path))


def test_hierarchy_deep_chain(spark):
    nodes = spark.createDataFrame([("k", i, i - 1 if i > 1 else None, f"n{i}") for i in range(1, 12)],
                                  "kind string, node_id long, parent_id long, name string")
    last = [r for r in hierarchy.resolve_paths(nodes).collect() if r.node_id == 11][0]
    assert (last.root_id, last.depth) == (1, 10)
    assert last.path == " > ".join(f"n{i}" for i in range(1, 12))


@pytest.mark.parametrize("cutoff", ["2024-03-01 00:00:00", "2024-10-01 00:00:00",
                                    "2025-06-01 00:00:00"])
def test_order_merge_equals_full_load(spark, cutoff):
    folder = data_dir("odd")
    full = raw.load_orders(read_table(spark, folder, "ods_orders"))[0]
    merged = jobs.merge_order_updates(spark, folder, cutoff)
    assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0


def test_order_merge_replay_changes_nothing(spark):
    folder = data_dir("odd")
    feed = read_table(spark, folder, "ods_orders")
    versions, _ = raw.latest_orders(feed)
    again, current, _ = merges.merge_orders(versions, feed)
    assert again.exceptAll(versions).count() == 0 and versions.exceptAll(again).count() == 0


@pytest.mark.parametrize("cutoff", ["2024-03-01 00:00:00", "2024-10-01 00:00:00"])
def test_student_merge_equals_full_load(spark, cutoff):
    folder = data_dir("odd")
    full = raw.load_students(read_table(spark, folder, "ods_students"))[0]
    merged = jobs.merge_student_versions(spark, folder, cutoff)
    assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0


@pytest.mark.parametrize("table, time, load, merge", [
    ("ods_orders", "create_time", raw.load_orders, jobs.merge_order_updates),
    ("ods_students", "update_time", raw.load_students, jobs.merge_student_versions)])
def test_merges_keep_rows_without_a_time(spark, tmp_path, table, time, load, merge):
    feed = read_table(spark, data_dir("odd"), table)
    feed.withColumn(time, F.when(F.xxhash64(*feed.columns) % 3 != 0, F.col(time))).write.parquet(f"{tmp_path}/{table}.parquet")
    full, merged = load(read_table(spark, str(tmp_path), table))[0], merge(spark, str(tmp_path))
    assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0


def test_assign_keys_dense_and_ordered(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("v"))
    got = assign_keys(df, ["v"], "k", 1, partitions=5).collect()
    assert sorted((r.k, r.v) for r in got) == [(i + 1, i) for i in range(1000)]


def test_assign_keys_stay_dense_over_many_ranges(spark):
    df = spark.range(400_000).select((F.col("id") * 7919 % 400_009).alias("v"), F.lit("x").alias("extra"))
    row = assign_keys(df, ["v"], "k", 1, partitions=16).agg(
        F.count_distinct("k"), F.min("k"), F.max("k")).first()
    assert tuple(row) == (400_000, 1, 400_000)
