"""Entry points: one function per job, each taking ``(spark, source_dir)``.

``source_dir`` is the folder holding the raw feeds as ``<table>.parquet``.
Every function returns a DataFrame over the whole input. Load, build and merge
jobs store their table first and return it as stored; refresh, gate and history
jobs write theirs and return summaries; reports and checks are lazy.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnmart.functions.columns import ts_literal
from learnmart.functions.masking import mask_email_keep_length, mask_phone_strict
from learnmart.functions.runtime import DEFAULT_AS_OF
from learnmart.plans import approx, contracts, courses, hierarchy, ingest, merges, quality, raw, replicas, reports, students, synth
from learnmart.plans.incremental import SUMMARY_KEYS, IncrementalRefresh
from learnmart.plans.refresh import (DETAIL_TABLES, DIM_TABLES, MART_TABLES, RAW_TABLES,
                                     SUMMARY_TABLES, Refresh, new_run_id)
from learnmart.plans.summary import CORRECTED
from learnmart.plans.warehouse import Warehouse
from learnmart.session import warehouse_root
from learnmart.sources.buckets import BucketTables
from learnmart.sources.store import TableStore


def _wh(spark, source_dir, as_of=None, run_ts=None) -> Warehouse:
    return Warehouse(spark, source_dir, as_of or DEFAULT_AS_OF, run_ts)


def table_store(spark: SparkSession) -> TableStore:
    """Where the load, build and merge jobs keep the newest version of their tables."""
    return TableStore(spark, f"{warehouse_root(spark)}/current")


def _load(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Store the current table of a raw feed and the rows it rejects; returns the former."""
    wh, store = _wh(spark, source_dir), table_store(spark)
    store.replace(wh.rejects(name), f"quarantine_{name}")
    return store.replace(wh.current(name), name)


# Raw layer -----------------------------------------------------------------

def load_raw_students(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current students: latest valid version per student."""
    return _load(spark, source_dir, "ods_students")


def load_raw_courses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current course catalogue: one valid row per course."""
    return _load(spark, source_dir, "ods_courses")


def load_raw_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current orders: latest valid version, unique order number."""
    return _load(spark, source_dir, "ods_orders")


def load_raw_learning_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current learning records: one row per record."""
    return _load(spark, source_dir, "ods_learning_records")


def rejects_by_reason(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many delivered rows each raw feed quarantines, per rule broken."""
    wh = _wh(spark, source_dir)
    return raw.rejects_by_reason({n: wh.rejects(n) for n in
                                  ("ods_students", "ods_courses", "ods_orders",
                                   "ods_learning_records")})


# Dimensions ----------------------------------------------------------------

def build_dim_date(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Calendar from one year before ``as_of`` to ``as_of`` with weeks, weekdays and holidays."""
    return table_store(spark).replace(_wh(spark, source_dir, as_of).dim_date, "dim_date")


def build_dim_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Province and city dimension with ids and parent links, from the place seed."""
    return table_store(spark).replace(_wh(spark, source_dir).dim_region, "dim_region")


def build_dim_course_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two-level course category dimension with ids from seed positions."""
    return table_store(spark).replace(_wh(spark, source_dir).dim_course_category, "dim_course_category")


# Detail layer --------------------------------------------------------------

def build_student_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current students with masked contacts, decoded labels and age groups."""
    return table_store(spark).replace(_wh(spark, source_dir).student_detail, "dwd_student_detail")


def build_student_detail_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    """Student detail with ``region_id`` resolved from the region dimension."""
    return table_store(spark).replace(_wh(spark, source_dir).student_detail_corrected, "dwd_student_detail_corrected")


def build_order_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current orders with discount rate, labels, dates and the paid flag."""
    return table_store(spark).replace(_wh(spark, source_dir).order_detail, "dwd_order_detail")


def build_learning_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current learning records with hours, progress level and date."""
    return table_store(spark).replace(_wh(spark, source_dir).learning_detail, "dwd_learning_detail")


def mask_contacts_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Length-keeping masks of every current student's phone and e-mail."""
    return _wh(spark, source_dir).students.select(
        "student_id", mask_phone_strict("phone").alias("phone_strict"),
        mask_email_keep_length("email").alias("email_strict"))


# Summary layer -------------------------------------------------------------

def build_student_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifetime orders and learning per student, legacy figures (fan-out)."""
    return table_store(spark).replace(_wh(spark, source_dir).student_summary(), "dws_student_summary")


def build_student_summary_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifetime orders and learning per student, true totals."""
    return table_store(spark).replace(_wh(spark, source_dir).student_summary(CORRECTED), "dws_student_summary_corrected")


def build_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dated orders by day, place, category and payment method.

    Groups without a key value, such as those of orphan orders, are counted in ``null_groups_dws_order_summary``.
    """
    store = table_store(spark)
    table = store.replace(_wh(spark, source_dir).order_summary, "dws_order_summary")
    store.replace(quality.null_key_groups(table, SUMMARY_KEYS), "null_groups_dws_order_summary")
    return table


def build_course_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales and learning per listed course, legacy figures (fan-out)."""
    return table_store(spark).replace(_wh(spark, source_dir).course_summary(), "dws_course_summary")


def build_course_summary_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales and learning per listed course, true totals."""
    return table_store(spark).replace(_wh(spark, source_dir).course_summary(CORRECTED), "dws_course_summary_corrected")


def build_learning_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dated learning per day, student and course."""
    return table_store(spark).replace(_wh(spark, source_dir).learning_summary, "dws_learning_summary")


def build_region_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Students, orders and learning per day and city, legacy single-date filing."""
    return table_store(spark).replace(_wh(spark, source_dir).region_summary(), "dws_region_summary")


def build_region_summary_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    """Students, orders and learning per day and city, each fact on its own date."""
    return table_store(spark).replace(_wh(spark, source_dir).region_summary(CORRECTED), "dws_region_summary_corrected")


# Mart layer ----------------------------------------------------------------

def build_order_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily order mart: counts, GMV, averages and cancel rate."""
    return table_store(spark).replace(_wh(spark, source_dir).order_daily, "ads_order_daily")


def build_student_profile(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Student profile mart, legacy figures (tenure from the first order)."""
    return table_store(spark).replace(_wh(spark, source_dir, as_of).student_profile(), "ads_student_profile")


def build_student_profile_corrected(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Student profile mart, true totals, tenure from registration."""
    return table_store(spark).replace(_wh(spark, source_dir, as_of).student_profile(CORRECTED), "ads_student_profile_corrected")


def build_course_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Course analysis mart, legacy figures (completion may exceed 100)."""
    return table_store(spark).replace(_wh(spark, source_dir).course_analysis(), "ads_course_analysis")


def build_course_analysis_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    """Course analysis mart, completion over ordering students."""
    return table_store(spark).replace(_wh(spark, source_dir).course_analysis(CORRECTED), "ads_course_analysis_corrected")


def build_learning_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily learning mart per student and course."""
    return table_store(spark).replace(_wh(spark, source_dir).learning_daily, "ads_learning_daily")


# Reports -------------------------------------------------------------------

def gmv_trend(spark: SparkSession, source_dir: str, as_of=None, days: int = 7) -> DataFrame:
    """Daily GMV of the last ``days`` days before ``as_of``, newest first."""
    wh = _wh(spark, source_dir, as_of)
    return reports.gmv_trend(wh.order_daily, wh.as_of, days)


def monthly_gmv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly GMV with the mean of the daily average order."""
    return reports.monthly_gmv(_wh(spark, source_dir).order_daily)


def payment_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paid orders per payment method and their share."""
    return reports.payment_mix(_wh(spark, source_dir).order_detail)


def order_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """All, paid, cancelled and refunded orders as four labelled rows."""
    return reports.order_funnel(_wh(spark, source_dir).order_detail)


def top_regions(spark: SparkSession, source_dir: str, k: int = 10, as_of=None) -> DataFrame:
    """The ``k`` places with most students."""
    return reports.top_regions(_wh(spark, source_dir, as_of).student_profile(), k)


def vip_spend(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Spending by VIP level, diamond down to regular."""
    return reports.vip_spend(_wh(spark, source_dir, as_of).student_profile())


def top_students(spark: SparkSession, source_dir: str, k: int = 100, as_of=None) -> DataFrame:
    """The ``k`` students who spent most."""
    return reports.top_students(_wh(spark, source_dir, as_of).student_profile(), k)


def student_lifecycle(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Students by lifecycle stage of days since first order."""
    return reports.student_lifecycle(_wh(spark, source_dir, as_of).student_profile())


def top_courses(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` best-selling courses."""
    return reports.top_courses(_wh(spark, source_dir).course_analysis(), k)


def category_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales by course category."""
    return reports.category_sales(_wh(spark, source_dir).course_analysis())


def high_completion_courses(spark: SparkSession, source_dir: str, min_rate=80) -> DataFrame:
    """Courses whose completion rate reaches ``min_rate``."""
    return reports.high_completion_courses(_wh(spark, source_dir).course_analysis(), min_rate)


def course_quality_score(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """Top ``k`` courses by the composite quality score."""
    return reports.course_quality_score(_wh(spark, source_dir).course_analysis(), k)


def active_learners(spark: SparkSession, source_dir: str, as_of=None, days: int = 30,
                    k: int = 50) -> DataFrame:
    """The ``k`` most active learners of the window."""
    wh = _wh(spark, source_dir, as_of)
    return reports.active_learners(wh.learning_daily, wh.as_of, days, k)


def learning_trend(spark: SparkSession, source_dir: str, as_of=None, days: int = 30) -> DataFrame:
    """Daily learning trend of the window, newest first."""
    wh = _wh(spark, source_dir, as_of)
    return reports.learning_trend(wh.learning_daily, wh.as_of, days)


def also_bought_courses(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """For each listed course, the ``k`` others that share most buyers with it."""
    wh = _wh(spark, source_dir)
    return courses.also_bought(wh.orders, wh.courses, k)


def lesson_dropoff(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each lesson of the listed courses, how many students reached it and how many stopped there."""
    wh = _wh(spark, source_dir)
    return courses.lesson_dropoff(wh.learning, wh.courses)


def student_learning_preferences(spark: SparkSession, source_dir: str) -> DataFrame:
    """The category and the hour of day in which each student learns most."""
    wh = _wh(spark, source_dir)
    return students.learning_preferences(wh.students, wh.learning, wh.courses)


def build_study_sessions(spark: SparkSession, source_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Learning records joined into sessions parted by more than ``gap_minutes``."""
    return students.study_sessions(_wh(spark, source_dir).learning, gap_minutes)


def buyer_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct buyers per period and place, all from the stored monthly sketches."""
    wh = _wh(spark, source_dir)
    return approx.buyer_reach(table_store(spark).replace(approx.buyers_by_month(wh.orders, wh.students), "buyers_by_month"))


# Students over time ----------------------------------------------------------

def build_student_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every student's profiles with their periods of validity."""
    return table_store(spark).replace(students.student_history(_wh(spark, source_dir).raw("ods_students")), "student_history")


def order_profile_at_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order with the profile its student had at that time."""
    wh = _wh(spark, source_dir)
    return students.orders_with_profile(wh.orders, students.student_history(wh.raw("ods_students")))


def resolve_duplicate_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The person behind every student account, by shared e-mail addresses and phones."""
    return students.duplicate_accounts(_wh(spark, source_dir).students)


# Refreshes ------------------------------------------------------------------

def _refresh(spark, source_dir, as_of=None, run_id=None, root=None):
    return Refresh(spark, source_dir, root or warehouse_root(spark), run_id or new_run_id(as_of),
                   as_of)


def init_dimensions(spark: SparkSession, source_dir: str, as_of=None, run_id=None,
                    root=None) -> DataFrame:
    """Write the four dimensions for a run date; report their row counts."""
    return _refresh(spark, source_dir, as_of, run_id, root).run(DIM_TABLES, checks=False)


def refresh_detail_layer(spark: SparkSession, source_dir: str, as_of=None, run_id=None,
                         root=None) -> DataFrame:
    """Write current raw tables and the detail layer; report the detail row counts."""
    return _refresh(spark, source_dir, as_of, run_id, root).run(
        RAW_TABLES + DETAIL_TABLES, checks=False, report=DETAIL_TABLES)


def refresh_summary_layer(spark: SparkSession, source_dir: str, as_of=None, run_id=None,
                          root=None) -> DataFrame:
    """Write raw, detail and summary layers; report the summary row counts."""
    return _refresh(spark, source_dir, as_of, run_id, root).run(
        RAW_TABLES + DETAIL_TABLES + SUMMARY_TABLES, checks=False, report=SUMMARY_TABLES)


def refresh_mart_layer(spark: SparkSession, source_dir: str, as_of=None, run_id=None,
                       root=None) -> DataFrame:
    """Write raw, detail, summary and mart layers; report the mart row counts."""
    return _refresh(spark, source_dir, as_of, run_id, root).run(
        RAW_TABLES + DETAIL_TABLES + SUMMARY_TABLES + MART_TABLES, checks=False,
        report=MART_TABLES)


def refresh_warehouse(spark: SparkSession, source_dir: str, as_of=None, run_id=None,
                      root=None) -> DataFrame:
    """Full refresh of all 20 tables in layer order, then the quality suite."""
    return _refresh(spark, source_dir, as_of, run_id, root).run()


def resume_refresh_warehouse(spark: SparkSession, source_dir: str, run_id: str, as_of=None,
                             root=None) -> DataFrame:
    """Finish a stopped refresh: keep its complete tables, rebuild the rest whole."""
    return _refresh(spark, source_dir, as_of, run_id, root).run(resume=True)


def incremental_refresh_warehouse(spark: SparkSession, source_dir: str, since, base_run: str, as_of=None,
                                  run_id=None, root=None) -> DataFrame:
    """Take in the feed rows updated at ``since`` or later; report rows and changes per table.

    Starts from the last incremental run under ``root``, else from the full refresh ``base_run``.
    """
    return IncrementalRefresh(spark, source_dir, root or warehouse_root(spark), run_id or new_run_id(as_of), since, base_run, as_of).run()


# Quality ---------------------------------------------------------------------

def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count and NULL key counts of the order detail."""
    return quality.null_profile(_wh(spark, source_dir).order_detail)


def amount_consistency(spark: SparkSession, source_dir: str, tol="0.01") -> DataFrame:
    """Orders whose paid amount misses amount minus discount by more than ``tol``."""
    return quality.amount_consistency(_wh(spark, source_dir).order_detail, tol)


def table_diff_orders_replica(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders only in one system or changed in amounts or status."""
    wh = _wh(spark, source_dir)
    return quality.orders_vs_replica_diff(wh.orders, wh.raw("orders_replica"))


def diff_stats_orders_replica(spark: SparkSession, source_dir: str) -> DataFrame:
    """One check row summarising the order diff against the replica."""
    wh = _wh(spark, source_dir)
    return quality.orders_vs_replica_stats(wh.orders, wh.raw("orders_replica"), wh.run_ts)


def key_parity_orders_replica(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key-only parity of current orders against the replica."""
    wh = _wh(spark, source_dir)
    return quality.orders_key_parity(wh.orders, wh.raw("orders_replica"), wh.run_ts)


def quality_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four cross-layer checks, each evaluated on its own.

    How many passed, and whether all did, is stored as ``quality_verdict``.
    """
    wh = _wh(spark, source_dir)
    results = quality.run_suite(spark, quality.suite_checks(wh), wh.run_ts)
    table_store(spark).replace(quality.suite_verdict(results), "quality_verdict")
    return results


def reconcile_detail_to_summary(spark: SparkSession, source_dir: str, tol=5) -> DataFrame:
    """Order detail rows against summed summary counts (below ``tol`` %)."""
    wh = _wh(spark, source_dir)
    return quality.detail_to_summary(wh.order_detail, wh.order_summary, tol, wh.run_ts)


def reconcile_summary_to_mart(spark: SparkSession, source_dir: str, tol=1) -> DataFrame:
    """Summary order counts against the daily mart (below ``tol`` %)."""
    wh = _wh(spark, source_dir)
    return quality.summary_to_mart(wh.order_summary, wh.order_daily, tol, wh.run_ts)


def layer_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of each raw table as stored."""
    return quality.layer_row_counts(spark, source_dir)


def key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL or repeated key values of the raw feeds."""
    return quality.key_violations(spark, source_dir)


def evaluate_monitors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three threshold monitors and their alerts."""
    return quality.evaluate_monitors(_wh(spark, source_dir))


def reconcile_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Money totals of the detail layer against the summaries and the daily mart."""
    return quality.reconcile_amounts(_wh(spark, source_dir))


def quality_history(spark: SparkSession, source_dir: str, run_id=None, run_date=None,
                    history_path=None) -> DataFrame:
    """Append this run's suite results to the history (idempotent per run id)."""
    now = dt.datetime.now()
    run_id = run_id or now.strftime("%Y%m%dT%H%M%S")
    run_date = run_date or now.date()
    path = history_path or f"{warehouse_root(spark)}/quality_history"
    results = quality_suite(spark, source_dir)
    quality.append_history(results, path, run_id, run_date)
    return quality.read_history(spark, path)


# Contracts -------------------------------------------------------------------

def validate_student_records(spark: SparkSession, source_dir: str,
                             honor_nullable: bool = False) -> DataFrame:
    """Student source records judged against the students v1 contract."""
    return contracts.validate_records(_wh(spark, source_dir).raw("source_records"),
                                      contracts.STUDENTS_V1, honor_nullable)


def validate_order_records(spark: SparkSession, source_dir: str,
                           honor_nullable: bool = False) -> DataFrame:
    """Order source records judged against the orders v1 contract."""
    return contracts.validate_records(_wh(spark, source_dir).raw("source_records"),
                                      contracts.ORDERS_V1, honor_nullable)


def validate_by_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every source record judged by the contract its schema id names."""
    return contracts.validate_by_version(_wh(spark, source_dir).raw("source_records"))


def validate_envelope(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source system and ingest time present on every record."""
    return contracts.validate_envelope(_wh(spark, source_dir).raw("source_records"))


def contract_gate(spark: SparkSession, source_dir: str, max_bad_pct=5, enforce: bool = True) -> DataFrame:
    """Split records into accepted and quarantined ones and store the batch verdict; failures per rule.

    With ``enforce`` the job then raises if more than ``max_bad_pct`` percent are bad.
    """
    return contracts.contract_gate(_wh(spark, source_dir).raw("source_records"), table_store(spark), max_bad_pct, enforce)


def contract_gate_report(spark: SparkSession, source_dir: str, max_bad_pct=5) -> DataFrame:
    """The contract gate for batches known to be bad: it stores and reports the same, but lets them pass."""
    return contract_gate(spark, source_dir, max_bad_pct, enforce=False)


def ingest_order_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append contract-valid order records to the order feed as typed rows, which are returned; misfits are quarantined."""
    rows, misfits = ingest.order_rows(_wh(spark, source_dir).raw("source_records"))
    store = table_store(spark)
    store.append(rows, "order_feed", ["ingest_id"])
    store.append(misfits, "quarantine_order_feed", ["ingest_id"])
    return rows


# Merges ----------------------------------------------------------------------

def merge_order_updates(spark: SparkSession, source_dir: str,
                        cutoff: str = "2024-10-01 00:00:00") -> DataFrame:
    """Current orders before ``cutoff`` merged with the later order rows."""
    feed, store = _wh(spark, source_dir).raw("ods_orders"), table_store(spark)
    early = F.coalesce(F.col("create_time") < ts_literal(cutoff), F.lit(False))  # rows without a time come later
    versions, rejects = raw.latest_orders(feed.filter(early))
    versions = store.replace(versions, "order_versions")
    merged, _, late_rejects = merges.merge_orders(versions, feed.filter(~early))
    current, _ = raw.unique_order_numbers(store.replace(merged, "order_versions"))
    store.replace(rejects.unionByName(late_rejects), "quarantine_ods_orders")
    return store.replace(current, "ods_orders")


def merge_student_versions(spark: SparkSession, source_dir: str,
                           cutoff: str = "2024-10-01 00:00:00") -> DataFrame:
    """Current students before ``cutoff`` merged with the later versions."""
    feed, store = _wh(spark, source_dir).raw("ods_students"), table_store(spark)
    early = F.coalesce(F.col("update_time") < ts_literal(cutoff), F.lit(False))  # rows without a time come later
    target, rejects = raw.load_students(feed.filter(early))
    merged, late_rejects = merges.merge_students(store.replace(target, "ods_students"), feed.filter(~early))
    store.replace(rejects.unionByName(late_rejects), "quarantine_ods_students")
    return store.replace(merged, "ods_students")


def sync_orders_replica(spark: SparkSession, source_dir: str, range_size: int = 100) -> DataFrame:
    """Bring the delivered copy of the orders in line with the current ones and store it; changes per range of order ids."""
    wh = _wh(spark, source_dir)
    tables = BucketTables(spark, f"{warehouse_root(spark)}/replicas")
    tables.replace(wh.raw("orders_replica"), "orders_replica", ["order_id"], range_size)
    changes = replicas.sync_copy(tables, "orders_replica", wh.orders, "order_id", range_size)
    tables.commit()
    return changes


# Hierarchies, approximations, synthetic tables -------------------------------

def resolve_hierarchy_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Root, depth and path of every region and category node."""
    wh = _wh(spark, source_dir)
    return hierarchy.resolve_paths(hierarchy.hierarchy_nodes(wh.dim_region, wh.dim_course_category))


def approx_daily_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order date: orders and estimated distinct buyers."""
    return approx.daily_buyers(_wh(spark, source_dir).order_detail)


def approx_course_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per course: records and estimated distinct learners."""
    return approx.course_reach(_wh(spark, source_dir).learning)


def approx_top_courses_by_sales(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` courses with most orders."""
    return approx.top_courses_by_sales(_wh(spark, source_dir).orders, k)


def approx_paid_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quartiles and 95th percentile of paid amounts per category."""
    wh = _wh(spark, source_dir)
    return approx.paid_amount_quantiles(wh.order_detail, wh.courses)


def synth_students(spark: SparkSession, source_dir: str, seed: int = 7) -> DataFrame:
    """As many synthetic students as the student feed has rows, on its places."""
    wh = _wh(spark, source_dir)
    n = wh.raw("ods_students").count()
    return synth.synth_students(spark, n, wh.raw("region_places"), seed, wh.as_of)


def synth_courses(spark: SparkSession, source_dir: str, seed: int = 11) -> DataFrame:
    """As many synthetic courses as the catalogue has rows, on its categories."""
    wh = _wh(spark, source_dir)
    n = wh.raw("ods_courses").count()
    return synth.synth_courses(spark, n, wh.raw("category_seed"), seed, wh.as_of)


def synth_orders(spark: SparkSession, source_dir: str, seed: int = 13) -> DataFrame:
    """As many synthetic orders as the order feed has rows, for the current
    students and listed courses, priced from the course."""
    wh = _wh(spark, source_dir)
    n = wh.raw("ods_orders").count()
    return synth.synth_orders(wh.students, wh.courses, n, seed, wh.as_of)


def synth_learning(spark: SparkSession, source_dir: str, seed: int = 17) -> DataFrame:
    """As many synthetic lesson records as the learning feed has rows, drawn
    from the paid (student, course) pairs of the current orders."""
    wh = _wh(spark, source_dir)
    n = wh.raw("ods_learning_records").count()
    return synth.synth_learning(wh.orders, n, seed, wh.as_of)


def course_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per listed course: ordering, paying, learning and completing students."""
    wh = _wh(spark, source_dir)
    return reports.course_funnel(wh.courses, wh.order_detail, wh.learning_detail)


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registration-month cohorts and the share of each active in every later month."""
    wh = _wh(spark, source_dir)
    return reports.cohort_retention(wh.student_detail, wh.order_detail, wh.learning_detail)
