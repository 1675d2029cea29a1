"""Seeded, distributed synthetic source tables for load tests.

Every attribute is a function of the row id and the seed through
``xxhash64``, so a table comes out the same at any partition count and any
cluster size, and generation runs on the executors (``spark.range``).
Parents are picked by hashing into a densely numbered parent table and
joining on that number, an equi-join that scales with both sides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnmart.functions.runtime import as_of_col
from learnmart.operators.keys import assign_keys
from learnmart.operators.scalar import with_scalars

# Invented name syllables for synthetic people; not real names.
NAME_PARTS = ("an", "bo", "chen", "da", "fei", "gao", "hua", "jin", "kai", "lan", "ming", "ning",
              "ping", "qiu", "rui", "shan", "tao", "wen", "xin", "yu")
EMAIL_DOMAINS = ("example.com", "example.org", "mail.example", "study.example")
LESSON_TOPICS = ("basics", "practice", "project", "review", "exam prep")


def _h(seed: int, field: str, *cols) -> Column:
    return F.xxhash64(*cols, F.lit(seed), F.lit(field))


def _pick(seed: int, field: str, n, *cols) -> Column:
    """Uniform integer in ``[0, n)`` from the hash of the row."""
    n = F.lit(n) if isinstance(n, int) else n
    return F.pmod(_h(seed, field, *cols), n)


def _choice(values, seed: int, field: str, *cols) -> Column:
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (_pick(seed, field, len(values), *cols) + 1).cast("int"))


def _weighted(values, weights, seed: int, field: str, *cols) -> Column:
    """Weighted choice by cumulative weights (in percent)."""
    u = _pick(seed, field, 100, *cols)
    expr, acc = None, 0
    for v, w in zip(values, weights):
        acc += w
        expr = F.when(u < acc, F.lit(v)) if expr is None else expr.when(u < acc, F.lit(v))
    return expr.otherwise(F.lit(values[-1]))


def _days_before(as_of, days: Column, seconds: Column) -> Column:
    base = F.to_timestamp_ntz(F.date_format(as_of_col(as_of), "yyyy-MM-dd"))
    return F.timestamp_add("SECOND", (-days * 86400 + seconds).cast("int"), base)


def synth_students(spark: SparkSession, n: int, places: DataFrame, seed: int = 7,
                   as_of=None, partitions: int | None = None) -> DataFrame:
    """``n`` students with names, contacts, places, weighted VIP level and status."""
    ids = spark.range(1, n + 1, numPartitions=partitions).withColumnRenamed("id", "student_id")
    seeds = (places.select("province", "city", "position").distinct()
             .transform(lambda d: assign_keys(d, ["position", "province", "city"], "place_no", 0, 1)))
    n_places = seeds.agg(F.count(F.lit(1)).alias("__np"))
    sid = F.col("student_id")
    first = _choice(NAME_PARTS, seed, "first", sid)
    last = _choice(NAME_PARTS, seed, "last", sid)
    base = with_scalars(ids, n_places).select(
        "student_id",
        F.concat(F.initcap(first), F.lit(" "), F.initcap(last)).alias("student_name"),
        F.concat(F.lit("1"), (_pick(seed, "p1", 7, sid) + 3).cast("string"),
                 F.lpad(_pick(seed, "p2", 1000000000, sid).cast("string"), 9, "0")).alias("phone"),
        F.concat(first, last, sid.cast("string"), F.lit("@"),
                 _choice(EMAIL_DOMAINS, seed, "dom", sid)).alias("email"),
        (_pick(seed, "gender", 2, sid) + 1).cast("tinyint").alias("gender"),
        (_pick(seed, "age", 43, sid) + 18).cast("int").alias("age"),
        _pick(seed, "place", F.col("__np"), sid).alias("place_no"),
        _pick(seed, "district", 3, sid).alias("__district"),
        _days_before(as_of, _pick(seed, "reg_d", 366, sid), _pick(seed, "reg_s", 86400, sid))
        .alias("register_time"),
        _weighted([0, 1, 2, 3], [60, 25, 10, 5], seed, "vip", sid).cast("tinyint").alias("vip_level"),
        F.when(_pick(seed, "status", 100, sid) < 95, F.lit(1)).otherwise(F.lit(0))
        .cast("tinyint").alias("status"))
    out = base.join(F.broadcast(seeds.select("place_no", "province", "city")), "place_no", "left")
    return out.select(
        "student_id", "student_name", "phone", "email", "gender", "age", "province", "city",
        F.concat(F.col("city"), F.lit(" district "), (F.col("__district") + 1).cast("string"))
        .alias("district"),
        "register_time", "vip_level", "status",
        F.col("register_time").alias("create_time"), F.col("register_time").alias("update_time"))


def synth_courses(spark: SparkSession, n: int, categories: DataFrame, seed: int = 11,
                  as_of=None, partitions: int | None = None) -> DataFrame:
    """``n`` courses; the category id follows from the category name (root x 10 + child)."""
    kids = (categories.select("category_name", "position",
                              F.posexplode("children").alias("__i", "child"))
            .select(F.col("category_name").alias("root"), "child",
                    (F.col("position") * 10 + F.col("__i") + 1).cast("int").alias("category_id"))
            .transform(lambda d: assign_keys(d, ["category_id"], "cat_no", 0, 1)))
    n_cats = kids.agg(F.count(F.lit(1)).alias("__nc"))
    ids = spark.range(1, n + 1, numPartitions=partitions).withColumnRenamed("id", "course_id")
    cid = F.col("course_id")
    price = (F.when(_pick(seed, "premium", 10, cid) == 0, F.lit(999))
             .otherwise(_pick(seed, "price", 8, cid) * 100 + 99)).cast("decimal(10,2)")
    lessons = (_pick(seed, "lessons", 41, cid) + 10).cast("int")
    base = with_scalars(ids, n_cats).select(
        "course_id", _pick(seed, "cat", F.col("__nc"), cid).alias("cat_no"),
        price.alias("price"),
        (price + (_pick(seed, "orig", 151, cid) + 50)).cast("decimal(10,2)").alias("original_price"),
        (_pick(seed, "teacher", 100, cid) + 1).alias("teacher_id"),
        (_pick(seed, "type", 3, cid) + 1).cast("tinyint").alias("course_type"),
        (_pick(seed, "level", 3, cid) + 1).cast("tinyint").alias("difficulty_level"),
        lessons.alias("total_lessons"),
        (lessons * (_pick(seed, "minutes", 61, cid) + 30)).cast("int").alias("total_duration"),
        _pick(seed, "students", 5001, cid).cast("int").alias("student_count"),
        ((_pick(seed, "rating", 151, cid) + 350).cast("decimal(5,0)") / 100).cast("decimal(3,2)")
        .alias("rating"),
        F.when(_pick(seed, "listed", 10, cid) == 0, F.lit(0)).otherwise(F.lit(1))
        .cast("tinyint").alias("status"),
        _days_before(as_of, _pick(seed, "created_d", 181, cid), _pick(seed, "created_s", 86400, cid))
        .alias("create_time"))
    out = base.join(F.broadcast(kids), "cat_no", "left")
    return out.select(
        "course_id",
        F.concat(F.col("child"), F.lit(" course "), cid.cast("string")).alias("course_name"),
        "category_id", F.col("root").alias("category_name"), "teacher_id",
        F.concat(F.lit("teacher "), F.col("teacher_id").cast("string")).alias("teacher_name"),
        "price", "original_price", "course_type", "difficulty_level", "total_lessons",
        "total_duration", "student_count", "rating", "status", "create_time",
        F.col("create_time").alias("update_time"))


def synth_orders(students: DataFrame, courses: DataFrame, n: int, seed: int = 13, as_of=None,
                 partitions: int | None = None) -> DataFrame:
    """``n`` orders of given students for given listed courses, priced from the course.

    Pay time follows the order by 1 to 60 minutes for paid and refunded
    orders; cancel time follows by 1 to 24 hours, or a refund 1 to 7 days
    after payment.
    """
    spark = students.sparkSession
    s = assign_keys(students.select("student_id"), ["student_id"], "s_no", 0)
    c = assign_keys(courses.filter(F.col("status") == 1).select("course_id", "price"),
                    ["course_id"], "c_no", 0)
    sizes = with_scalars(s.agg(F.count(F.lit(1)).alias("__ns")),
                         c.agg(F.count(F.lit(1)).alias("__nc")))
    ids = spark.range(1, n + 1, numPartitions=partitions).withColumnRenamed("id", "order_id")
    oid = F.col("order_id")
    picks = with_scalars(ids, sizes).select(
        "order_id", _pick(seed, "student", F.col("__ns"), oid).alias("s_no"),
        _pick(seed, "course", F.col("__nc"), oid).alias("c_no"),
        _weighted([0, 10, 20, 30], [40, 30, 20, 10], seed, "discount", oid).alias("__disc"),
        (_pick(seed, "method", 3, oid) + 1).cast("tinyint").alias("payment_method"),
        _weighted([0, 1, 2, 3], [10, 80, 5, 5], seed, "status", oid).cast("tinyint")
        .alias("order_status"),
        _days_before(as_of, _pick(seed, "day", 366, oid), _pick(seed, "sec", 86400, oid))
        .alias("order_time"),
        (_pick(seed, "pay", 60, oid) + 1).cast("int").alias("__pay_min"),
        (_pick(seed, "cancel", 24, oid) + 1).cast("int").alias("__cancel_h"),
        (_pick(seed, "refund", 7, oid) + 1).cast("int").alias("__refund_d"))
    j = picks.join(s, "s_no").join(c, "c_no")
    amount = F.col("price").cast("decimal(10,2)")
    discount = F.round(amount * F.col("__disc") / 100, 2).cast("decimal(10,2)")
    status = F.col("order_status")
    pay = F.when(status.isin(1, 3), F.timestamp_add("MINUTE", F.col("__pay_min"), F.col("order_time")))
    cancel = (F.when(status == 2, F.timestamp_add("HOUR", F.col("__cancel_h"), F.col("order_time")))
              .when(status == 3, F.timestamp_add("DAY", F.col("__refund_d"), pay)))
    ts = F.coalesce(cancel, pay, F.col("order_time"))
    return j.select(
        "order_id",
        F.concat(F.lit("EDU"), F.date_format(as_of_col(as_of), "yyyyMMdd"),
                 F.format_string("%08d", oid)).alias("order_no"),
        "student_id", "course_id", amount.alias("order_amount"), discount.alias("discount_amount"),
        (amount - discount).cast("decimal(10,2)").alias("paid_amount"), "payment_method",
        "order_status", "order_time", pay.alias("pay_time"), cancel.alias("cancel_time"),
        F.col("order_time").alias("create_time"), ts.alias("update_time"))


def synth_learning(orders: DataFrame, n: int, seed: int = 17, as_of=None,
                   completion_rate: float = 0.1, partitions: int | None = None) -> DataFrame:
    """``n`` lesson records sampled with replacement from paid (student, course) pairs.

    Empty when there is no paid pair. ``completion_rate`` is the share of
    records that complete their lesson (progress 100).
    """
    spark = orders.sparkSession
    paid = orders.filter(F.col("order_status") == 1).select("student_id", "course_id").distinct()
    pairs = assign_keys(paid, ["student_id", "course_id"], "pair_no", 0)
    n_pairs = pairs.agg(F.count(F.lit(1)).alias("__np"))
    ids = spark.range(1, n + 1, numPartitions=partitions).withColumnRenamed("id", "record_id")
    rid = F.col("record_id")
    done = _pick(seed, "done", 1000, rid) < int(completion_rate * 1000)
    progress = F.when(done, F.lit(100)).otherwise(_pick(seed, "progress", 10000, rid) / 100)
    picks = with_scalars(ids, n_pairs).filter(F.col("__np") > 0).select(
        "record_id", _pick(seed, "pair", F.col("__np"), rid).alias("pair_no"),
        (_pick(seed, "lesson", 50, rid) + 1).alias("lesson_id"),
        (_pick(seed, "minutes", 111, rid) + 10).cast("int").alias("learning_duration"),
        progress.cast("decimal(5,2)").alias("progress"),
        F.when(done, F.lit(1)).otherwise(F.lit(0)).cast("tinyint").alias("is_completed"),
        _days_before(as_of, _pick(seed, "day", 181, rid), _pick(seed, "sec", 86400, rid))
        .alias("learning_time"))
    j = picks.join(pairs, "pair_no")
    return j.select(
        "record_id", "student_id", "course_id", "lesson_id",
        F.concat(F.lit("lesson "), F.col("lesson_id").cast("string"), F.lit(" "),
                 _choice(LESSON_TOPICS, seed, "topic", rid)).alias("lesson_name"),
        "learning_duration", "progress", "is_completed", "learning_time",
        F.col("learning_time").alias("create_time"), F.col("learning_time").alias("update_time"))
