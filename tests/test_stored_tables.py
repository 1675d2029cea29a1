"""Load, build and merge jobs leave their tables in the store."""

from __future__ import annotations

from pyspark.sql import functions as F

from learnmart import jobs
from learnmart.plans import dimensions, raw
from learnmart.plans.refresh import Refresh
from learnmart.session import held
from learnmart.sources.tables import read_table
from tests.builders import order, orders_df
from tests.conftest import data_dir


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_load_stores_table_and_quarantine(spark):
    folder, store = data_dir("odd"), jobs.table_store(spark)
    returned = jobs.load_raw_orders(spark, folder)
    current, rejects = raw.load_orders(read_table(spark, folder, "ods_orders"))
    assert same(store.current("ods_orders"), current) and same(returned, current)
    assert rejects.count() > 0 and same(store.current("quarantine_ods_orders"), rejects)
    jobs.build_order_daily(spark, folder)
    before = store.latest("ads_order_daily")
    jobs.build_order_daily(spark, folder)
    assert store.latest("ads_order_daily") > before == store.latest("ads_order_daily", store.latest("ads_order_daily"))


def test_settled_version_wins_a_shared_update_time(spark):
    feed = read_table(spark, data_dir("sf0.001"), "ods_orders").filter("update_time is not null")
    one = raw.load_orders(feed)[0].filter("order_status is not null").limit(1)
    # Made-up versions of one order: the pending one has the greater amount.
    pending = one.withColumn("order_status", F.lit(0).cast("tinyint")).withColumn("order_amount", F.lit(999).cast("decimal(10,2)"))
    settled = one.withColumn("order_status", F.lit(1).cast("tinyint")).withColumn("order_amount", F.lit(1).cast("decimal(10,2)"))
    for rows in (pending.unionByName(settled), settled.unionByName(pending)):
        assert [r.order_status for r in raw.load_orders(rows)[0].collect()] == [1]


def test_payment_methods_are_merged_into_the_stored_ones(spark, scratch):
    run = Refresh(spark, data_dir("sf0.001"), f"{scratch}/payment", "a")
    # Made-up stored methods: one with another name and code, one unknown here.
    run.kept.replace(spark.createDataFrame([(1, "old", "OLD", 0), (9, "cash", "CASH", 1)], dimensions.PAYMENT_SCHEMA),
                     "dim_payment_method")
    run.run(["dim_payment_method"], checks=False)
    got = {r[0]: tuple(r)[1:] for r in run.t("dim_payment_method").collect()}
    assert set(got) == {1, 2, 3, 9} and got[9] == ("cash", "CASH", 1)
    assert got[1][0] != "old" and got[1][1:] == ("OLD", 0)


def test_suite_stores_its_verdict(spark):
    results = jobs.quality_suite(spark, data_dir("sf0.001")).collect()
    passed = sum(r.success for r in results)
    stored = jobs.table_store(spark).current("quality_verdict").collect()
    assert [tuple(r) for r in stored] == [(passed, 4, passed == 4)]


def test_stored_orders_are_split_like_any_others(spark):
    rows = orders_df(spark, [order(n, 1, 1, 10, 0, 10, 1, "01-03", order_no=no) for n, no in ((1, "N"), (2, "N"), (3, "O"), (4, "O"), (5, "P"))])
    held_rows = []
    for a, b in zip(raw.load_orders(rows), raw.load_orders(rows, lambda df: held_rows.append(held(df)) or held_rows[-1])):
        assert same(a, b)
    assert [df.count() for df in held_rows] == [5, 2]  # all orders once, then those left out
