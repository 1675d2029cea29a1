"""Business reports over the marts and the order detail.

Each report is a small aggregate or a top-k over a mart, so it plans as a
partial + final aggregate or a ``TakeOrderedAndProject``; no report collects
rows to the Spark driver. Top-k reports break ties on the grain key so their
output is the same on every run.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnmart.functions import labels as L
from learnmart.functions.numeric import exact_mean, exact_ratio, percent
from learnmart.functions.runtime import as_of_col
from learnmart.operators.scalar import with_scalars


def _since(df: DataFrame, as_of, days: int) -> DataFrame:
    """Rows with ``dt >= as_of - days``; no upper bound."""
    return df.filter(F.col("dt") >= F.date_sub(as_of_col(as_of), days))


def gmv_trend(order_daily: DataFrame, as_of=None, days: int = 7) -> DataFrame:
    """Daily GMV of the last ``days`` days (``days + 1`` dates), newest first."""
    return (_since(order_daily, as_of, days)
            .select("dt", "order_count", "paid_order_count", "total_gmv", "paid_gmv",
                    "avg_order_amount", "cancel_rate")
            .orderBy(F.col("dt").desc()))


def monthly_gmv(order_daily: DataFrame) -> DataFrame:
    """Monthly sums of the daily mart, with the mean of the daily average order."""
    return (order_daily
            .groupBy(F.year("dt").alias("year"), F.month("dt").alias("month"))
            .agg(F.sum("order_count").cast("bigint").alias("order_count"),
                 F.sum("paid_order_count").cast("bigint").alias("paid_order_count"),
                 F.sum("total_gmv").cast("decimal(28,2)").alias("total_gmv"),
                 F.sum("paid_gmv").cast("decimal(28,2)").alias("paid_gmv"),
                 exact_mean("avg_order_amount").cast("decimal(10,2)").alias("avg_order_amount"))
            .orderBy(F.col("year").desc(), F.col("month").desc()))


def payment_mix(order_detail: DataFrame) -> DataFrame:
    """Paid orders per payment method with their share of all paid orders."""
    g = (order_detail.filter(F.col("is_paid") == 1)
         .groupBy("payment_method_desc")
         .agg(F.count(F.lit(1)).alias("order_count"),
              F.sum("paid_amount").cast("decimal(28,2)").alias("total_amount"),
              exact_mean("paid_amount").cast("decimal(10,2)").alias("avg_amount")))
    total = g.agg(F.sum("order_count").alias("__all"))
    return (with_scalars(g, total)
            .select("payment_method_desc", F.col("order_count").cast("bigint"), "total_amount",
                    "avg_amount",
                    percent("order_count", "__all").cast("decimal(5,2)").alias("percentage"))
            .orderBy(F.col("order_count").desc(), F.col("payment_method_desc")))


def order_funnel(order_detail: DataFrame) -> DataFrame:
    """Four labelled counts from one pass: all, paid, cancelled, refunded."""
    counts = order_detail.agg(
        F.count(F.lit(1)).alias("c0"),
        F.count_if(F.col("is_paid") == 1).alias("c1"),
        F.count_if(F.col("order_status") == 2).alias("c2"),
        F.count_if(F.col("order_status") == 3).alias("c3"),
    )
    rows = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(f"c{i}").cast("bigint").alias("count"))
                     for i, m in enumerate(L.FUNNEL_METRICS)])
    return counts.select(F.inline(rows))


def top_regions(profile: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` places with most students; ties by province, then city."""
    return (profile.groupBy("province", "city")
            .agg(F.count(F.lit(1)).cast("bigint").alias("student_count"),
                 F.sum("total_consumption").cast("decimal(28,2)").alias("total_consumption"),
                 exact_mean("total_consumption").cast("decimal(18,2)").alias("avg_consumption"),
                 F.sum("total_courses").cast("bigint").alias("total_courses"))
            .orderBy(F.col("student_count").desc(), F.col("province").asc_nulls_first(),
                     F.col("city").asc_nulls_first())
            .limit(k))


def vip_spend(profile: DataFrame) -> DataFrame:
    """Spend by VIP level: unknown first, then diamond down to regular."""
    order = [L.UNKNOWN, *L.VIP_REPORT_ORDER]
    rank = F.array_position(F.array(*[F.lit(x) for x in order]), F.col("vip_level_desc"))
    return (profile.groupBy("vip_level_desc")
            .agg(F.count(F.lit(1)).cast("bigint").alias("student_count"),
                 F.sum("total_consumption").cast("decimal(28,2)").alias("total_consumption"),
                 exact_mean("total_consumption").cast("decimal(18,2)").alias("avg_consumption"),
                 exact_mean("total_courses", in_scale=0).cast("decimal(18,2)").alias("avg_courses"),
                 exact_mean("completion_rate").cast("decimal(18,2)").alias("avg_completion_rate"))
            .orderBy(rank, "vip_level_desc"))


def top_students(profile: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` students with the highest consumption; ties by id."""
    return (profile.select("student_id", "student_name", "province", "city", "vip_level_desc",
                           "total_orders", "total_consumption", "total_courses", "completion_rate")
            .orderBy(F.col("total_consumption").desc(), "student_id")
            .limit(k))


def student_lifecycle(profile: DataFrame) -> DataFrame:
    """Students by lifecycle stage of ``register_days``, in stage order."""
    rank = None
    label = None
    for r, hi, name in L.LIFECYCLE_STAGES:
        cond = F.col("register_days") <= hi if hi is not None else F.lit(True)
        rank = F.when(cond, F.lit(r)) if rank is None else rank.when(cond, F.lit(r))
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    return (profile.groupBy(rank.alias("stage_rank"), label.alias("stage"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("student_count"),
                 exact_mean("total_consumption").cast("decimal(18,2)").alias("avg_consumption"),
                 exact_mean("total_courses", in_scale=0).cast("decimal(18,2)").alias("avg_courses"),
                 exact_mean("completion_rate").cast("decimal(18,2)").alias("avg_completion_rate"))
            .select(F.col("stage_rank").cast("int"), "stage", "student_count", "avg_consumption",
                    "avg_courses", "avg_completion_rate")
            .orderBy("stage_rank"))


def top_courses(analysis: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-selling courses; ties by id."""
    return (analysis.select("course_id", "course_name", "category_name", "teacher_name", "price",
                            "avg_price", "sales_count", "paid_sales_count", "total_revenue",
                            "student_count", "completion_rate", "avg_rating")
            .orderBy(F.col("sales_count").desc(), "course_id")
            .limit(k))


def category_sales(analysis: DataFrame) -> DataFrame:
    """Sales by category, highest revenue first."""
    return (analysis.groupBy("category_name")
            .agg(F.count(F.lit(1)).cast("bigint").alias("course_count"),
                 F.sum("sales_count").cast("bigint").alias("total_sales"),
                 F.sum("total_revenue").cast("decimal(28,2)").alias("total_revenue"),
                 exact_mean("price").cast("decimal(10,2)").alias("avg_price"),
                 exact_mean("completion_rate").cast("decimal(18,2)").alias("avg_completion_rate"),
                 exact_mean("avg_rating").cast("decimal(3,2)").alias("avg_rating"))
            .orderBy(F.col("total_revenue").desc(), F.col("category_name").asc_nulls_first()))


def high_completion_courses(analysis: DataFrame, min_rate=80) -> DataFrame:
    """Courses whose completion rate is at least ``min_rate``."""
    return (analysis.filter(F.col("completion_rate") >= F.lit(Decimal(str(min_rate))))
            .select("course_id", "course_name", "category_name", "student_count",
                    "completed_count", "completion_rate", "total_learning_duration", "avg_rating")
            .orderBy(F.col("completion_rate").desc(), F.col("student_count").desc(), "course_id"))


def course_quality_score(analysis: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` by 0.4 x completion rate + 6 x rating + 30 x sales share of the best seller.

    The best seller is taken over every course of the mart, the ranking only
    over courses with students. All arithmetic stays in decimals.
    """
    best = analysis.agg(F.max("sales_count").alias("__best"))
    share = exact_ratio("sales_count", "__best", scale=4)
    score = F.round(F.lit(Decimal("0.4")) * F.col("completion_rate")
                    + F.lit(Decimal("6")) * F.col("avg_rating")
                    + F.lit(Decimal("30")) * share, 2)
    return (with_scalars(analysis.filter(F.col("student_count") > 0), best)
            .select("course_id", "course_name", "category_name", "sales_count", "student_count",
                    "completion_rate", "avg_rating", score.cast("decimal(18,2)").alias("score"))
            .orderBy(F.col("score").desc_nulls_last(), "course_id")
            .limit(k))


def active_learners(learning_daily: DataFrame, as_of=None, days: int = 30, k: int = 50) -> DataFrame:
    """The ``k`` students with most learning days, then hours, in the window."""
    return (_since(learning_daily, as_of, days)
            .groupBy("student_id")
            .agg(F.count_distinct("dt").cast("bigint").alias("learning_days"),
                 F.sum("learning_count").cast("bigint").alias("learning_count"),
                 F.sum("total_duration_hour").cast("decimal(28,2)").alias("total_hours"),
                 F.sum("completed_lessons").cast("bigint").alias("completed_lessons"))
            .orderBy(F.col("learning_days").desc(), F.col("total_hours").desc_nulls_last(),
                     "student_id")
            .limit(k))


def learning_trend(learning_daily: DataFrame, as_of=None, days: int = 30) -> DataFrame:
    """Daily active students, sessions and hours of the window, newest first."""
    return (_since(learning_daily, as_of, days)
            .groupBy("dt")
            .agg(F.count_distinct("student_id").cast("bigint").alias("active_students"),
                 F.sum("learning_count").cast("bigint").alias("learning_count"),
                 F.sum("total_duration_hour").cast("decimal(28,2)").alias("total_hours"),
                 exact_mean("total_duration_hour").cast("decimal(18,2)").alias("avg_hours"))
            .orderBy(F.col("dt").desc()))


def course_funnel(courses: DataFrame, order_detail: DataFrame, learning_detail: DataFrame) -> DataFrame:
    """Per listed course: students who ordered, paid, learned and completed a lesson.

    Facts are first reduced to one row of flags per (course, student), so each
    count is a plain sum and no distinct aggregation (or ``Expand``) is needed;
    a course holding a third of the activity is reduced map-side like any other.
    """
    orders = order_detail.select("course_id", "student_id", F.lit(1).alias("ordered"),
                                 F.col("is_paid").cast("int").alias("paid"),
                                 F.lit(0).alias("learned"), F.lit(0).alias("completed"))
    learning = learning_detail.select(
        "course_id", "student_id", F.lit(0).alias("ordered"), F.lit(0).alias("paid"),
        F.lit(1).alias("learned"),
        F.when(F.col("is_completed") == 1, F.lit(1)).otherwise(F.lit(0)).alias("completed"))
    per_student = (orders.unionByName(learning)
                   .groupBy("course_id", "student_id")
                   .agg(*[F.max(c).alias(c) for c in ("ordered", "paid", "learned", "completed")]))
    per_course = per_student.groupBy("course_id").agg(
        *[F.sum(c).cast("bigint").alias(n) for c, n in (
            ("ordered", "ordering_students"), ("paid", "paying_students"),
            ("learned", "learning_students"), ("completed", "completing_students"))])
    listed = courses.filter(F.col("status") == 1).select("course_id", "course_name", "category_name")
    out = listed.join(per_course, "course_id", "left")
    counts = ("ordering_students", "paying_students", "learning_students", "completing_students")
    return out.select(
        "course_id", "course_name", "category_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        percent(F.coalesce(F.col("paying_students"), F.lit(0)), "ordering_students", on_zero=0)
        .cast("decimal(18,2)").alias("pay_rate"),
        percent(F.coalesce(F.col("completing_students"), F.lit(0)), "learning_students", on_zero=0)
        .cast("decimal(18,2)").alias("completion_rate"))


def cohort_retention(student_detail: DataFrame, order_detail: DataFrame,
                     learning_detail: DataFrame) -> DataFrame:
    """Students by registration month and the share active in each later month.

    Active means ordered or learned in that month. Activity is reduced to
    distinct (student, month) pairs before it meets the cohorts, and the
    cohort sizes are a grouped count joined back by month.
    """
    month = F.trunc
    cohorts = (student_detail.filter(F.col("register_date").isNotNull())
               .select("student_id", month("register_date", "month").alias("cohort_month")))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    activity = (order_detail.select("student_id", month("order_date", "month").alias("m"))
                .unionByName(learning_detail.select("student_id",
                                                    month("learning_date", "month").alias("m")))
                .filter(F.col("m").isNotNull()).distinct())
    active = (activity.join(cohorts, "student_id")
              .withColumn("months_since", F.months_between("m", "cohort_month").cast("int"))
              .filter(F.col("months_since") >= 0)
              .groupBy("cohort_month", "months_since")
              .agg(F.count(F.lit(1)).alias("active_students")))
    return (active.join(sizes, "cohort_month")
            .select("cohort_month", F.col("months_since").cast("int"),
                    F.col("cohort_size").cast("bigint"), F.col("active_students").cast("bigint"),
                    percent("active_students", "cohort_size").cast("decimal(18,2)")
                    .alias("retention_rate"))
            .orderBy("cohort_month", "months_since"))
