"""Declared schemas of the raw feeds and seed tables.

Every raw table is read with its declared schema rather than an inferred one,
so a feed that drifts (a column widened, renamed or missing) fails loudly at
the scan instead of silently changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

BIGINT = T.LongType()
INT = T.IntegerType()
TINY = T.ByteType()
STR = T.StringType()
TS = T.TimestampNTZType()
DATE = T.DateType()
MONEY = T.DecimalType(10, 2)
PCT = T.DecimalType(5, 2)
RATING = T.DecimalType(3, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


STUDENTS = _struct(
    ("student_id", BIGINT), ("student_name", STR), ("phone", STR), ("email", STR),
    ("gender", TINY), ("age", INT), ("province", STR), ("city", STR), ("district", STR),
    ("register_time", TS), ("vip_level", TINY), ("status", TINY),
    ("create_time", TS), ("update_time", TS),
)

COURSES = _struct(
    ("course_id", BIGINT), ("course_name", STR), ("category_id", INT), ("category_name", STR),
    ("teacher_id", BIGINT), ("teacher_name", STR), ("price", MONEY), ("original_price", MONEY),
    ("course_type", TINY), ("difficulty_level", TINY), ("total_lessons", INT),
    ("total_duration", INT), ("student_count", INT), ("rating", RATING), ("status", TINY),
    ("create_time", TS), ("update_time", TS),
)

ORDERS = _struct(
    ("order_id", BIGINT), ("order_no", STR), ("student_id", BIGINT), ("course_id", BIGINT),
    ("order_amount", MONEY), ("discount_amount", MONEY), ("paid_amount", MONEY),
    ("payment_method", TINY), ("order_status", TINY), ("order_time", TS), ("pay_time", TS),
    ("cancel_time", TS), ("create_time", TS), ("update_time", TS),
)

LEARNING = _struct(
    ("record_id", BIGINT), ("student_id", BIGINT), ("course_id", BIGINT), ("lesson_id", BIGINT),
    ("lesson_name", STR), ("learning_duration", INT), ("progress", PCT), ("is_completed", TINY),
    ("learning_time", TS), ("create_time", TS), ("update_time", TS),
)

ORDERS_REPLICA = _struct(
    ("order_id", BIGINT), ("order_no", STR), ("student_id", BIGINT), ("course_id", BIGINT),
    ("order_amount", MONEY), ("paid_amount", MONEY), ("order_status", TINY), ("update_time", TS),
)

SOURCE_RECORDS = _struct(
    ("ingest_id", BIGINT), ("schema_id", STR), ("source_system", STR), ("ingest_time", TS),
    ("payload", STR),
)

REGION_PLACES = _struct(
    ("province", STR), ("city", STR), ("province_code", STR), ("city_code", STR), ("position", INT),
)

CATEGORY_SEED = T.StructType([
    T.StructField("category_name", STR, True),
    T.StructField("children", T.ArrayType(STR, True), True),
    T.StructField("position", INT, True),
])

HOLIDAYS = _struct(("holiday_date", DATE), ("holiday_name", STR))

RAW_SCHEMAS: dict[str, T.StructType] = {
    "ods_students": STUDENTS,
    "ods_courses": COURSES,
    "ods_orders": ORDERS,
    "ods_learning_records": LEARNING,
    "orders_replica": ORDERS_REPLICA,
    "source_records": SOURCE_RECORDS,
    "region_places": REGION_PLACES,
    "category_seed": CATEGORY_SEED,
    "holidays": HOLIDAYS,
}

# Keys of each raw feed: the grain the loaders deduplicate to.
RAW_KEYS: dict[str, tuple[str, ...]] = {
    "ods_students": ("student_id",),
    "ods_courses": ("course_id",),
    "ods_orders": ("order_id",),
    "ods_learning_records": ("record_id",),
}

# Declared text limits (characters) and NOT NULL columns of the raw feeds.
TEXT_LIMITS: dict[str, dict[str, int]] = {
    "ods_students": {"student_name": 50, "phone": 20, "email": 100, "province": 50,
                     "city": 50, "district": 50},
    "ods_courses": {"course_name": 200, "category_name": 100, "teacher_name": 50},
    "ods_orders": {"order_no": 50},
    "ods_learning_records": {"lesson_name": 200},
}
NOT_NULL: dict[str, tuple[str, ...]] = {
    "ods_students": ("student_id", "student_name"),
    "ods_courses": ("course_id", "course_name", "price"),
    "ods_orders": ("order_id", "order_no", "student_id", "course_id", "order_amount",
                   "paid_amount"),
    "ods_learning_records": ("record_id", "student_id", "course_id"),
}
