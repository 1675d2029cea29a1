"""Courses and their students: what else buyers bought, and where learners stop."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnmart.functions.numeric import percent


def common_buyers(orders: DataFrame, courses: DataFrame, block: int = 256) -> DataFrame:
    """``(course_id, other, common)``: how many students paid for both of two listed courses.

    Each pair is counted once and then given in both directions. A student with
    more than ``block`` courses is dealt into parts: each part meets all of the
    student's courses in its own task, so a reseller's account delays nobody
    and loses no pair.
    """
    listed = courses.filter("status = 1").select("course_id")
    bought = orders.filter("order_status = 1").select("student_id", "course_id").distinct().join(listed, "course_id")
    parts = bought.groupBy("student_id").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("parts"))
    dealt = bought.join(parts, "student_id")
    left = dealt.select("student_id", F.pmod(F.xxhash64("course_id"), "parts").cast("int").alias("part"), F.col("course_id").alias("a"))
    right = dealt.select("student_id", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("course_id").alias("b"))
    pairs = left.join(right, ["student_id", "part"]).filter("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("common"))
    return pairs.select(F.explode(F.array(F.struct(F.col("a").alias("course_id"), F.col("b").alias("other")),
                                          F.struct(F.col("b").alias("course_id"), F.col("a").alias("other")))).alias("p"), "common").select("p.*", "common")


def also_bought(orders: DataFrame, courses: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` listed courses that share most buyers with each listed course; ties go to the smaller id."""
    order = Window.partitionBy("course_id").orderBy(F.desc("common"), "other")
    top = common_buyers(orders, courses).withColumn("position", F.row_number().over(order)).filter(F.col("position") <= k)
    buyers = orders.filter("order_status = 1").groupBy("course_id").agg(F.count_distinct("student_id").alias("buyers"))
    return top.join(buyers, "course_id").select(
        "course_id", F.col("other").alias("suggested_course_id"), "position", F.col("common").alias("common_buyers"),
        percent("common", "buyers").cast("decimal(5,2)").alias("buyer_share"))


def lesson_dropoff(records: DataFrame, courses: DataFrame) -> DataFrame:
    """Per lesson of each listed course: its students, and those who never went on to a later lesson."""
    listed = courses.filter("status = 1").select("course_id")
    seen = (records.filter("lesson_id is not null").join(listed, "course_id", "left_semi").groupBy("course_id", "student_id", "lesson_id")
            .agg(F.max(F.coalesce((F.col("is_completed") == 1).cast("int"), F.lit(0))).alias("done")))
    last = seen.groupBy("course_id", "student_id").agg(F.max("lesson_id").alias("lesson_id"))
    stopped = last.groupBy("course_id", "lesson_id").agg(F.count(F.lit(1)).alias("stopped"))
    lessons = seen.groupBy("course_id", "lesson_id").agg(F.count(F.lit(1)).alias("students"), F.sum("done").alias("done"))
    # One row per lesson is left, so a course's window is short.
    onwards = Window.partitionBy("course_id").orderBy(F.desc("lesson_id"))
    rows = lessons.join(stopped, ["course_id", "lesson_id"], "left").withColumn("stopped", F.coalesce("stopped", F.lit(0)))
    return rows.withColumn("reached", F.sum("stopped").over(onwards)).select(
        "course_id", "lesson_id", F.col("students").alias("student_count"), F.col("done").alias("completed_count"),
        F.col("reached").alias("reached_count"), F.col("stopped").alias("stopped_count"),
        percent("stopped", "reached").cast("decimal(5,2)").alias("stop_rate"))
