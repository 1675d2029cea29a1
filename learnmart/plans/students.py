"""Students over time: profile history, duplicate accounts, learning habits and study sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnmart.operators.components import connected_components
from learnmart.operators.dedup import latest_version, split_by_rules
from learnmart.sources.schemas import NOT_NULL, TEXT_LIMITS

PROFILE = ("age", "province", "city", "vip_level", "status")


def student_history(feed: DataFrame) -> DataFrame:
    """One row per student and period in which the profile values stayed the same.

    ``feed`` holds all delivered versions, in any order. Versions that the
    loader would reject are left out, and of different versions written at the
    same time the one that the loader takes counts. A period lasts until the
    next one begins; values that return after a change open a new period.
    """
    good, _ = split_by_rules(feed, NOT_NULL["ods_students"], TEXT_LIMITS["ods_students"])
    versions = latest_version(good, ["student_id", "update_time"], ()).select("student_id", "update_time", *PROFILE)
    in_time = Window.partitionBy("student_id").orderBy("update_time")
    profile = F.struct(*PROFILE)
    starts = versions.withColumn("__same", F.lag(profile).over(in_time).eqNullSafe(profile)).filter(~F.col("__same"))
    following = F.lead("update_time").over(in_time)
    return starts.select("student_id", F.col("update_time").alias("valid_from"), following.alias("valid_to"),
                         following.isNull().alias("is_current"), *PROFILE)


def orders_with_profile(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Every order with the profile its student had when ordering.

    Periods don't overlap, so an order finds one at most. Without an order time
    or a period that holds it the profile is null and ``profile_found`` false.
    """
    periods = history.select(F.col("student_id").alias("__student"), "valid_from", "valid_to", *PROFILE)
    then = ((F.col("student_id") == F.col("__student")) & (F.col("order_time") >= F.col("valid_from"))
            & (F.col("valid_to").isNull() | (F.col("order_time") < F.col("valid_to"))))
    return orders.select("order_id", "student_id", "order_time", "order_status", "paid_amount").join(periods, then, "left").select(
        "order_id", "student_id", "order_time", "order_status", "paid_amount", "vip_level", F.col("status").alias("student_status"),
        "province", "city", "age", F.col("__student").isNotNull().alias("profile_found"))


def usable_email(email: Column) -> Column:
    """The address in lower case without outer spaces; null unless one ``@`` parts two texts."""
    plain = F.lower(F.trim(email))
    return F.when(plain.rlike(r"^[^@]+@[^@]+\z"), plain)


def usable_phone(phone: Column) -> Column:
    """The eleven digits of a mobile number without spaces and hyphens; null for anything else."""
    plain = F.translate(phone, " -", "")
    return F.when(plain.rlike(r"^1[3-9][0-9]{9}\z"), plain)


def duplicate_accounts(students: DataFrame) -> DataFrame:
    """``(student_id, person_id, account_count)``: accounts that share an e-mail address or phone, however indirectly.

    A contact links all its accounts to the smallest one among them, so one that
    thousands of accounts share costs a row each and not one for each pair.
    """
    contacts = students.select("student_id", F.explode(F.array(
        F.struct(F.lit("email").alias("kind"), usable_email(F.col("email")).alias("value")),
        F.struct(F.lit("phone").alias("kind"), usable_phone(F.col("phone")).alias("value")))).alias("contact")).filter("contact.value is not null")
    first = contacts.groupBy("contact").agg(F.min("student_id").alias("first"))
    people = connected_components(contacts.join(first, "contact"), "student_id", "first")
    sizes = people.groupBy("component").agg(F.count(F.lit(1)).alias("n"))
    known = people.join(sizes, "component").select(F.col("node").alias("student_id"), "component", "n")
    return students.select("student_id").join(known, "student_id", "left").select(
        "student_id", F.coalesce("component", "student_id").alias("person_id"), F.coalesce("n", F.lit(1)).cast("bigint").alias("account_count"))


def learning_preferences(students: DataFrame, records: DataFrame, courses: DataFrame) -> DataFrame:
    """The category with most minutes and the hour with most records of every student.

    Ties go to the first name by code point and to the earliest hour. Each
    choice is two aggregates, both combined before the shuffle, so a busy
    student costs no more than a row per course or hour.
    """
    minutes = records.groupBy("student_id", "course_id").agg(F.sum(F.coalesce("learning_duration", F.lit(0))).alias("minutes"))
    named = courses.filter("category_name is not null").select("course_id", "category_name")
    category = (minutes.join(named, "course_id").groupBy("student_id", "category_name").agg(F.sum("minutes").alias("minutes"))
                .groupBy("student_id").agg(F.min(F.struct((-F.col("minutes")).alias("less"), "category_name")).alias("c")))
    hour = (records.filter("learning_time is not null").groupBy("student_id", F.hour("learning_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n")).groupBy("student_id").agg(F.min(F.struct((-F.col("n")).alias("less"), "hour")).alias("h")))
    return students.select("student_id").join(category, "student_id", "left").join(hour, "student_id", "left").select(
        "student_id", F.col("c.category_name").alias("preferred_category"),
        (-F.col("c.less")).cast("bigint").alias("category_minutes"), F.col("h.hour").alias("preferred_hour"))


def study_sessions(records: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Learning records joined into sessions that a pause of more than ``gap_minutes`` parts.

    The pause counts from the latest end of all earlier records of the student.
    Records that start together are summed first, so they share a session.
    """
    minutes = F.greatest(F.coalesce("learning_duration", F.lit(0)), F.lit(0))
    span = lambda n: F.make_dt_interval(F.lit(0), F.lit(0), n, F.lit(0))
    starts = records.filter("learning_time is not null").groupBy("student_id", F.col("learning_time").alias("start")).agg(
        F.max(minutes).alias("longest"), F.sum(minutes).alias("minutes"), F.count(F.lit(1)).alias("n"),
        F.collect_set("course_id").alias("courses")).withColumn("end", F.col("start") + span(F.col("longest")))
    in_time = Window.partitionBy("student_id").orderBy("start")
    so_far = F.max("end").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce((F.col("start") > so_far + span(F.lit(gap_minutes))).cast("int"), F.lit(1))
    return (starts.withColumn("opens", opens).withColumn("session", F.sum("opens").over(in_time))
            .groupBy("student_id", "session").agg(
                F.min("start").alias("session_start"), F.max("end").alias("session_end"), F.sum("n").alias("record_count"),
                F.size(F.array_distinct(F.flatten(F.collect_set("courses")))).cast("bigint").alias("course_count"),
                F.sum("minutes").cast("bigint").alias("learning_minutes")).drop("session"))
