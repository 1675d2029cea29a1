"""Summary layer: subject summaries over the detail tables.

``mode="legacy"`` reproduces the figures of the original warehouse SQL,
which joined a parent to two fact tables before summing, so that every order
measure was repeated once per learning record and every learning measure
once per order. ``mode="corrected"`` gives the true totals.

Neither mode materialises that fan-out. Each fact is aggregated on its own
(combined map-side, so a hot student or course costs no more than a cold
one) and the two per-parent aggregates are joined one-to-one; in legacy
mode the repetition is applied as multipliers ``M = max(m, 1)`` and
``N = max(n, 1)``. A course with 10^5 orders and 10^6 records thus costs two
linear aggregations instead of a 10^11-row join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnmart.functions.numeric import exact_mean, mean_of
from learnmart.functions.runtime import run_ts_col

LEGACY, CORRECTED = "legacy", "corrected"


def _check_mode(mode: str) -> bool:
    if mode not in (LEGACY, CORRECTED):
        raise ValueError(f"mode must be {LEGACY!r} or {CORRECTED!r}, got {mode!r}")
    return mode == LEGACY


def _paid_amount():
    return F.when(F.col("is_paid") == 1, F.col("paid_amount"))


def _multiplier(count_col: str):
    return F.greatest(F.coalesce(F.col(count_col), F.lit(0)), F.lit(1))


def student_summary(students: DataFrame, orders: DataFrame, learning: DataFrame,
                    mode: str = LEGACY, run_ts=None) -> DataFrame:
    """Lifetime orders and learning for every current student.

    ``students``, ``orders`` and ``learning`` are the detail tables.
    """
    fan = _check_mode(mode)
    o = orders.groupBy("student_id").agg(
        F.count(F.lit(1)).alias("__n"),
        F.sum("is_paid").alias("__paid"),
        F.sum("order_amount").alias("__amount"),
        F.sum(_paid_amount()).alias("__paid_amount"),
        exact_mean(_paid_amount()).alias("__avg_paid"),
        F.count_distinct("course_id").alias("__courses"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    # Two distinct counts copy every row they read, so they read one row per course and day.
    lr = learning.groupBy("student_id", "course_id", "learning_date").agg(
        F.count(F.lit(1)).alias("m"),
        F.sum("learning_duration").alias("minutes"),
        F.sum("learning_duration_hour").alias("hours"),
        F.count_if(F.col("is_completed") == 1).alias("done"),
    ).groupBy("student_id").agg(
        F.sum("m").alias("__m"),
        F.sum("minutes").alias("__minutes"),
        F.sum("hours").alias("__hours"),
        F.count_distinct("learning_date").alias("__days"),
        F.count_distinct(F.when(F.col("done") > 0, F.col("course_id"))).alias("__done"),
        F.max("learning_date").alias("last_learning_date"),
    )
    j = (students.select("student_id", "student_name", "province", "city", "age_group",
                         "vip_level_desc")
         .join(o, "student_id", "left").join(lr, "student_id", "left"))
    m = _multiplier("__m") if fan else F.lit(1)
    n = _multiplier("__n") if fan else F.lit(1)
    ts = run_ts_col(run_ts)
    return j.select(
        "student_id", "student_name", "province", "city", "age_group", "vip_level_desc",
        F.coalesce(F.col("__n"), F.lit(0)).cast("bigint").alias("total_order_count"),
        (F.coalesce(F.col("__paid"), F.lit(0)) * m).cast("bigint").alias("paid_order_count"),
        (F.col("__amount") * m).cast("decimal(28,2)").alias("total_order_amount"),
        (F.coalesce(F.col("__paid_amount"), F.lit(0)) * m).cast("decimal(28,2)")
        .alias("total_paid_amount"),
        F.col("__avg_paid").cast("decimal(10,2)").alias("avg_order_amount"),
        F.coalesce(F.col("__courses"), F.lit(0)).cast("bigint").alias("purchased_course_count"),
        F.coalesce(F.col("__minutes") * n, F.lit(0)).cast("bigint").alias("total_learning_duration"),
        F.coalesce(F.col("__hours") * n, F.lit(0)).cast("decimal(28,2)").alias("total_learning_hours"),
        F.coalesce(F.col("__days"), F.lit(0)).cast("bigint").alias("learning_days"),
        F.coalesce(F.col("__done"), F.lit(0)).cast("bigint").alias("completed_course_count"),
        "first_order_date", "last_order_date", "last_learning_date",
        ts.alias("create_time"), ts.alias("update_time"),
    )


def order_summary(orders: DataFrame, students: DataFrame, courses: DataFrame) -> DataFrame:
    """Dated orders by day, province, city, course category and payment method.

    Place comes from the ordering student's detail row and category from the
    current course; an unknown student or course gives a NULL group, which
    is kept (and reported by the key checks) rather than failing the load.
    Orders are summed per day, student, course and method before the joins,
    so a student or course with many orders brings few rows to them.
    """
    o = (orders.filter(F.col("order_date").isNotNull())
         .groupBy("order_date", "student_id", "course_id", "payment_method_desc").agg(
             F.count(F.lit(1)).alias("orders"),
             F.sum("is_paid").alias("paid"),
             F.count_if(F.col("order_status") == 2).alias("cancelled"),
             F.sum("order_amount").alias("amount"),
             F.count("order_amount").alias("amounts"),
             F.sum(_paid_amount()).alias("paid_amount"),
             F.count(_paid_amount()).alias("paid_amounts"),
             F.sum("discount_amount").alias("discount")))
    j = (o.join(students.select("student_id", "province", "city"), "student_id", "left")
         .join(courses.select("course_id", "category_name"), "course_id", "left"))
    keys = [F.col("order_date").alias("dt"), "province", "city", "category_name",
            "payment_method_desc"]
    return j.groupBy(*keys).agg(
        F.sum("orders").cast("bigint").alias("order_count"),
        F.sum("paid").cast("bigint").alias("paid_order_count"),
        F.sum("cancelled").cast("bigint").alias("cancel_order_count"),
        F.sum("amount").cast("decimal(28,2)").alias("total_gmv"),
        F.coalesce(F.sum("paid_amount"), F.lit(0)).cast("decimal(28,2)").alias("paid_gmv"),
        F.sum("discount").cast("decimal(28,2)").alias("total_discount"),
        mean_of(F.sum("amount"), F.sum("amounts")).cast("decimal(10,2)").alias("avg_order_amount"),
        mean_of(F.sum("paid_amount"), F.sum("paid_amounts")).cast("decimal(10,2)")
        .alias("avg_paid_amount"),
        F.count_distinct("student_id").cast("bigint").alias("unique_student_count"),
    )


def course_summary(courses: DataFrame, orders: DataFrame, learning: DataFrame,
                   mode: str = LEGACY, run_ts=None) -> DataFrame:
    """Sales and learning for every listed (status 1) current course."""
    fan = _check_mode(mode)
    o = orders.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("__n"),
        F.sum("is_paid").alias("__paid"),
        F.sum(_paid_amount()).alias("__revenue"),
        exact_mean(_paid_amount()).alias("__avg_price"),
        F.count_distinct("student_id").alias("__students"),
        F.min("order_date").alias("first_sale_date"),
        F.max("order_date").alias("last_sale_date"),
    )
    lr = learning.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("__m"),
        F.sum("learning_duration").alias("__minutes"),
        F.sum("learning_duration_hour").alias("__hours"),
        exact_mean("learning_duration_hour").alias("__avg_hours"),
        F.count_if(F.col("is_completed") == 1).alias("__done"),
        exact_mean("progress", digits=8).alias("__avg_progress"),
    )
    listed = courses.filter(F.col("status") == 1).select(
        "course_id", "course_name", "category_name", "teacher_name", "price")
    j = listed.join(o, "course_id", "left").join(lr, "course_id", "left")
    m = _multiplier("__m") if fan else F.lit(1)
    n = _multiplier("__n") if fan else F.lit(1)
    ts = run_ts_col(run_ts)

    def zero(c):
        return F.coalesce(F.col(c), F.lit(0))

    return j.select(
        "course_id", "course_name", "category_name", "teacher_name", "price",
        zero("__n").cast("bigint").alias("total_order_count"),
        (zero("__paid") * m).cast("bigint").alias("paid_order_count"),
        (zero("__revenue") * m).cast("decimal(28,2)").alias("total_revenue"),
        F.col("__avg_price").cast("decimal(10,2)").alias("avg_sale_price"),
        zero("__students").cast("bigint").alias("student_count"),
        (zero("__m") * n).cast("bigint").alias("total_learning_count"),
        (zero("__minutes") * n).cast("bigint").alias("total_learning_duration"),
        (zero("__hours") * n).cast("decimal(28,2)").alias("total_learning_hours"),
        F.col("__avg_hours").cast("decimal(10,2)").alias("avg_learning_duration"),
        (zero("__done") * n).cast("bigint").alias("completed_count"),
        F.col("__avg_progress").cast("decimal(5,2)").alias("avg_progress"),
        "first_sale_date", "last_sale_date",
        ts.alias("create_time"), ts.alias("update_time"),
    )


def learning_summary(learning: DataFrame) -> DataFrame:
    """Dated learning by day, student and course."""
    return (learning.filter(F.col("learning_date").isNotNull())
            .groupBy(F.col("learning_date").alias("dt"), "student_id", "course_id")
            .agg(
                F.count(F.lit(1)).cast("bigint").alias("learning_count"),
                F.sum("learning_duration").cast("bigint").alias("total_duration"),
                F.sum("learning_duration_hour").cast("decimal(28,2)").alias("total_duration_hour"),
                F.count_if(F.col("is_completed") == 1).cast("bigint").alias("completed_lessons"),
                F.max("progress").alias("max_progress"),
                exact_mean("progress", digits=8).cast("decimal(5,2)").alias("avg_progress"),
                F.max("is_completed").cast("tinyint").alias("is_completed"),
            ))


REGION_COLUMNS = ("dt", "province", "city", "new_student_count", "total_student_count",
                  "active_student_count", "order_count", "paid_order_count", "total_gmv",
                  "paid_gmv", "learning_student_count", "total_learning_duration")


def region_summary(students: DataFrame, orders: DataFrame, learning: DataFrame,
                   mode: str = LEGACY) -> DataFrame:
    """Students, orders and learning by day, province and city."""
    if _check_mode(mode):
        return _region_summary_legacy(students, orders, learning)
    return _region_summary_corrected(students, orders, learning)


def _located(students: DataFrame) -> DataFrame:
    return (students.filter(F.col("province").isNotNull() & F.col("city").isNotNull())
            .select("student_id", "province", "city", "register_date"))


def _region_summary_legacy(students, orders, learning) -> DataFrame:
    """Each student is filed under one date only, as the original SQL did.

    A student with dated orders gives one row per order date, with order
    measures repeated once per dated record and minutes repeated once per
    order; else one row per learning date; else one row on the registration
    date. Student-day rows are then summed by day and place.
    """
    # Orders and records of a student's day meet in one row, so each table is read once.
    bought = (orders.filter(F.col("student_id").isNotNull() & F.col("order_date").isNotNull())
              .select("student_id", F.col("order_date").alias("dt"), F.lit(1).alias("orders"), F.col("is_paid").alias("paid"),
                      F.col("order_amount").alias("gmv"), _paid_amount().alias("pgmv")))
    learned = (learning.filter(F.col("student_id").isNotNull() & F.col("learning_date").isNotNull())
               .select("student_id", F.col("learning_date").alias("dt"), F.lit(1).alias("records"),
                       F.col("learning_duration").alias("minutes")))
    days = bought.unionByName(learned, allowMissingColumns=True).groupBy("student_id", "dt").agg(
        *[F.sum(c).alias(c) for c in ("orders", "paid", "gmv", "pgmv", "records", "minutes")])
    life = Window.partitionBy("student_id")  # at most one row per day
    days = days.select("*", F.sum("orders").over(life).alias("n"), F.sum("records").over(life).alias("m"),
                       F.sum("minutes").over(life).alias("L")).filter("orders is not null or n is null")
    m, has_orders = _multiplier("m"), F.col("orders").isNotNull()
    rows = (_located(students).join(days, "student_id", "left")
            .withColumn("dt", F.coalesce("dt", "register_date")).filter("dt is not null")
            .select("dt", "province", "city", (F.col("dt") == F.col("register_date")).alias("is_new"),
                    F.col("records").isNotNull().alias("active"), F.coalesce("orders", F.lit(0)).alias("orders"),
                    F.when(has_orders, F.col("paid") * m).otherwise(0).alias("paid"), (F.col("gmv") * m).alias("gmv"),
                    (F.coalesce("pgmv", F.lit(0)) * m).alias("pgmv"),
                    F.when(has_orders, F.col("L") * F.col("orders")).otherwise(F.col("minutes")).alias("minutes")))
    active = F.count_if(F.col("active")).cast("bigint")
    return rows.groupBy("dt", "province", "city").agg(
        F.count_if(F.coalesce(F.col("is_new"), F.lit(False))).cast("bigint")
        .alias("new_student_count"),
        F.count(F.lit(1)).cast("bigint").alias("total_student_count"),
        active.alias("active_student_count"),
        F.sum("orders").cast("bigint").alias("order_count"),
        F.sum("paid").cast("bigint").alias("paid_order_count"),
        F.sum("gmv").cast("decimal(28,2)").alias("total_gmv"),
        F.sum("pgmv").cast("decimal(28,2)").alias("paid_gmv"),
        active.alias("learning_student_count"),
        F.coalesce(F.sum("minutes"), F.lit(0)).cast("bigint").alias("total_learning_duration"),
    ).select(*REGION_COLUMNS)


def _region_summary_corrected(students, orders, learning) -> DataFrame:
    """Every fact on its own date, with a running registration total per place."""
    s = _located(students)
    regs = (s.filter(F.col("register_date").isNotNull())
            .select("student_id", F.col("register_date").alias("dt"), F.lit(1).alias("reg"),
                    F.lit(0).alias("ordered"), F.lit(0).alias("learned")))
    ords = (orders.filter(F.col("order_date").isNotNull())
            .select("student_id", F.col("order_date").alias("dt"), F.lit(0).alias("reg"),
                    F.lit(1).alias("ordered"), F.lit(0).alias("learned"),
                    F.col("is_paid").alias("paid"), F.col("order_amount").alias("amount"),
                    _paid_amount().alias("paid_amount")))
    lrn = (learning.filter(F.col("learning_date").isNotNull())
           .select("student_id", F.col("learning_date").alias("dt"), F.lit(0).alias("reg"),
                   F.lit(0).alias("ordered"), F.lit(1).alias("learned"),
                   F.col("learning_duration").alias("minutes")))
    facts = (regs.unionByName(ords, allowMissingColumns=True)
             .unionByName(lrn, allowMissingColumns=True))
    # Per student and day first, so that the join gets few rows of a busy student
    # and the distinct-student counts below are plain sums.
    per_student = facts.groupBy("dt", "student_id").agg(
        F.sum("reg").alias("reg"), F.max("ordered").alias("ordered"),
        F.max("learned").alias("learned"), F.sum("ordered").alias("orders"),
        F.sum("paid").alias("paid"), F.sum("amount").alias("amount"),
        F.sum("paid_amount").alias("paid_amount"), F.sum("minutes").alias("minutes"))
    located = per_student.join(s.select("student_id", "province", "city"), "student_id")
    daily = located.groupBy("dt", "province", "city").agg(
        F.sum("reg").cast("bigint").alias("new_student_count"),
        F.count_if((F.col("ordered") == 1) | (F.col("learned") == 1)).cast("bigint")
        .alias("active_student_count"),
        F.sum("orders").cast("bigint").alias("order_count"),
        F.coalesce(F.sum("paid"), F.lit(0)).cast("bigint").alias("paid_order_count"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("total_gmv"),
        F.coalesce(F.sum("paid_amount"), F.lit(0)).cast("decimal(28,2)").alias("paid_gmv"),
        F.count_if(F.col("learned") == 1).cast("bigint").alias("learning_student_count"),
        F.coalesce(F.sum("minutes"), F.lit(0)).cast("bigint").alias("total_learning_duration"),
    )
    # One row per place and day remains, so this window is small even though
    # it partitions by place.
    running = Window.partitionBy("province", "city").orderBy("dt").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (daily.withColumn("total_student_count",
                             F.sum("new_student_count").over(running).cast("bigint"))
            .select(*REGION_COLUMNS))
