"""Mart layer: reporting tables built from the summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnmart.functions.numeric import exact_ratio, percent
from learnmart.functions.runtime import as_of_col, run_ts_col
from learnmart.plans.summary import LEGACY, _check_mode


def order_daily(order_summary: DataFrame, run_ts=None) -> DataFrame:
    """Daily order mart: sums of the summary, with ratios recomputed from the sums."""
    ts = run_ts_col(run_ts)
    d = order_summary.groupBy("dt").agg(
        F.sum("order_count").alias("order_count"),
        F.sum("paid_order_count").alias("paid_order_count"),
        F.sum("total_gmv").alias("total_gmv"),
        F.sum("paid_gmv").alias("paid_gmv"),
        F.sum("total_discount").alias("total_discount"),
        F.sum("cancel_order_count").alias("cancel_order_count"),
    )
    return d.select(
        "dt",
        F.col("order_count").cast("bigint"),
        F.col("paid_order_count").cast("bigint"),
        F.col("total_gmv").cast("decimal(28,2)"),
        F.col("paid_gmv").cast("decimal(28,2)"),
        F.col("total_discount").cast("decimal(28,2)"),
        exact_ratio("total_gmv", "order_count", num_scale=2).cast("decimal(10,2)")
        .alias("avg_order_amount"),
        exact_ratio("paid_gmv", "paid_order_count", num_scale=2).cast("decimal(10,2)")
        .alias("avg_paid_amount"),
        F.col("cancel_order_count").cast("bigint"),
        percent("cancel_order_count", "order_count").cast("decimal(5,2)").alias("cancel_rate"),
        ts.alias("create_time"), ts.alias("update_time"),
    )


PROFILE_COLUMNS = (
    "student_id", "student_name", "province", "city", "age_group", "vip_level_desc",
    "total_orders", "total_paid_orders", "total_consumption", "avg_order_amount",
    "total_courses", "total_learning_duration", "total_learning_hours", "completed_courses",
    "completion_rate", "last_learning_time", "register_days", "create_time", "update_time",
)


def student_profile(student_summary: DataFrame, as_of=None, run_ts=None, mode: str = LEGACY,
                    students: DataFrame | None = None, orders: DataFrame | None = None,
                    learning: DataFrame | None = None) -> DataFrame:
    """Student profile mart.

    Legacy mode renames the summary, rates completed over purchased
    courses (which can exceed 100) and counts tenure from the first order.
    Corrected mode needs the detail tables: completed courses are those the
    student both ordered and completed a lesson of, tenure runs from
    registration, and the last learning time is filled in.
    """
    fan = _check_mode(mode)
    ts = run_ts_col(run_ts)
    as_of_d = as_of_col(as_of)
    s = student_summary
    if fan:
        completed = F.col("completed_course_count")
        register_days = F.coalesce(F.datediff(as_of_d, F.col("first_order_date")), F.lit(0))
        last_learning = F.lit(None).cast("timestamp_ntz")
    else:
        pairs = _ordered_and_completed(orders, learning)
        per_student = pairs.groupBy("student_id").agg(F.count(F.lit(1)).alias("__done"))
        last_time = (learning.filter(F.col("learning_time").isNotNull())
                     .groupBy("student_id").agg(F.max("learning_time").alias("__last")))
        reg = students.select("student_id", F.col("register_date").alias("__reg"))
        s = (s.join(per_student, "student_id", "left").join(last_time, "student_id", "left")
             .join(reg, "student_id", "left"))
        completed = F.coalesce(F.col("__done"), F.lit(0))
        register_days = F.datediff(as_of_d, F.col("__reg"))
        last_learning = F.col("__last")
    return s.select(
        "student_id", "student_name", "province", "city", "age_group", "vip_level_desc",
        F.col("total_order_count").alias("total_orders"),
        F.col("paid_order_count").alias("total_paid_orders"),
        F.col("total_paid_amount").alias("total_consumption"),
        "avg_order_amount",
        F.col("purchased_course_count").alias("total_courses"),
        "total_learning_duration", "total_learning_hours",
        completed.cast("bigint").alias("completed_courses"),
        percent(completed, "purchased_course_count", on_zero=0).cast("decimal(18,2)")
        .alias("completion_rate"),
        last_learning.alias("last_learning_time"),
        register_days.cast("int").alias("register_days"),
        ts.alias("create_time"), ts.alias("update_time"),
    )


def _ordered_and_completed(orders: DataFrame, learning: DataFrame) -> DataFrame:
    """Distinct (student, course) pairs with an order (any status) and a completed record."""
    ordered = orders.select("student_id", "course_id").distinct()
    done = learning.filter(F.col("is_completed") == 1).select("student_id", "course_id").distinct()
    return ordered.join(done, ["student_id", "course_id"], "left_semi")


ANALYSIS_COLUMNS = (
    "course_id", "course_name", "category_name", "teacher_name", "price", "sales_count",
    "paid_sales_count", "total_revenue", "avg_price", "student_count", "learning_count",
    "total_learning_duration", "completed_count", "completion_rate", "avg_rating",
    "create_time", "update_time",
)


def course_analysis(course_summary: DataFrame, courses: DataFrame, run_ts=None,
                    mode: str = LEGACY, orders: DataFrame | None = None,
                    learning: DataFrame | None = None) -> DataFrame:
    """Course analysis mart.

    Legacy mode rates inflated completed records over ordering students,
    which can far exceed 100. Corrected mode (needs the detail tables) rates
    distinct ordering students who completed a lesson of the course.
    """
    fan = _check_mode(mode)
    ts = run_ts_col(run_ts)
    s = course_summary.join(courses.select("course_id", F.col("rating").alias("__rating")),
                            "course_id", "left")
    if fan:
        numerator = F.col("completed_count")
    else:
        per_course = (_ordered_and_completed(orders, learning)
                      .groupBy("course_id").agg(F.count(F.lit(1)).alias("__done")))
        s = s.join(per_course, "course_id", "left")
        numerator = F.coalesce(F.col("__done"), F.lit(0))
    return s.select(
        "course_id", "course_name", "category_name", "teacher_name", "price",
        F.col("total_order_count").alias("sales_count"),
        F.col("paid_order_count").alias("paid_sales_count"),
        "total_revenue",
        F.col("avg_sale_price").alias("avg_price"),
        "student_count",
        F.col("total_learning_count").alias("learning_count"),
        "total_learning_duration", "completed_count",
        percent(numerator, "student_count", on_zero=0).cast("decimal(18,2)")
        .alias("completion_rate"),
        F.col("__rating").alias("avg_rating"),
        ts.alias("create_time"), ts.alias("update_time"),
    )


def learning_daily(learning_summary: DataFrame) -> DataFrame:
    """Daily learning mart: the learning summary without max progress and completion."""
    return learning_summary.select(
        "dt", "student_id", "course_id", "learning_count", "total_duration",
        "total_duration_hour", "completed_lessons", "avg_progress")
