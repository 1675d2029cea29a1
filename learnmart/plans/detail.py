"""Detail layer: cleaned, masked and decoded copies of the current raw tables.

Each builder is one projection over its input (no shuffle, no row dropped),
so it fuses into the scan's whole-stage-codegen span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnmart.functions import labels as L
from learnmart.functions.masking import mask_email, mask_phone

STUDENT_DETAIL_COLUMNS = (
    "student_id", "student_name", "phone_masked", "email_masked", "gender_desc", "age",
    "age_group", "province", "city", "district", "region_id", "register_time", "register_date",
    "vip_level", "vip_level_desc", "status", "status_desc", "create_time", "update_time",
)


def student_detail(students: DataFrame, regions: DataFrame | None = None) -> DataFrame:
    """Masked and decoded students; raw phone and e-mail are not carried over.

    Without ``regions`` the ``region_id`` stays NULL. With the region
    dimension it is the id of the city row whose province and city equal the
    student's exactly. The dimension is bounded by its seed (a few hundred
    places at most), so it is broadcast.
    """
    out = students.select(
        "student_id", "student_name",
        mask_phone("phone").alias("phone_masked"),
        mask_email("email").alias("email_masked"),
        L.decode_labels("gender", L.GENDER_LABELS).alias("gender_desc"),
        "age",
        L.age_group("age").alias("age_group"),
        "province", "city", "district",
        F.lit(None).cast("bigint").alias("region_id"),
        "register_time",
        F.to_date("register_time").alias("register_date"),
        "vip_level",
        L.decode_labels("vip_level", L.VIP_LABELS).alias("vip_level_desc"),
        "status",
        L.decode_labels("status", L.STATUS_LABELS).alias("status_desc"),
        "create_time", "update_time",
    )
    if regions is None:
        return out
    cities = (regions.filter(F.col("region_level") == 2)
              .select(F.col("province").alias("__p"), F.col("city").alias("__c"),
                      F.col("region_id").alias("__rid")))
    joined = out.join(F.broadcast(cities),
                      (out["province"] == F.col("__p")) & (out["city"] == F.col("__c")), "left")
    return joined.withColumn("region_id", F.col("__rid")).select(*STUDENT_DETAIL_COLUMNS)


def order_detail(orders: DataFrame) -> DataFrame:
    """Orders with discount rate, method and status labels, dates and a paid flag.

    ``discount_rate`` is 100 x discount / amount for a positive amount, 0.00
    otherwise, NULL for a NULL discount on a positive amount. Only status 1
    counts as paid; refunds do not.
    """
    amount = F.col("order_amount")
    rate = F.when(amount > 0,
                  F.round(F.try_divide(F.col("discount_amount").cast("decimal(20,2)") * 100,
                                       amount.cast("decimal(20,2)")), 2))
    return orders.select(
        "order_id", "order_no", "student_id", "course_id", "order_amount", "discount_amount",
        "paid_amount",
        F.coalesce(rate, F.when(amount.isNotNull() & (amount <= 0), F.lit(0)))
        .try_cast("decimal(5,2)").alias("discount_rate"),
        "payment_method",
        L.decode_labels("payment_method", L.PAYMENT_LABELS).alias("payment_method_desc"),
        "order_status",
        L.decode_labels("order_status", L.ORDER_STATUS_LABELS).alias("order_status_desc"),
        "order_time",
        F.to_date("order_time").alias("order_date"),
        "pay_time",
        F.to_date("pay_time").alias("pay_date"),
        "cancel_time",
        F.when(F.col("order_status") == 1, F.lit(1)).otherwise(F.lit(0)).cast("tinyint")
        .alias("is_paid"),
        "create_time", "update_time",
    )


def learning_detail(records: DataFrame) -> DataFrame:
    """Learning records with hours (rounded per record), progress level and date."""
    return records.select(
        "record_id", "student_id", "course_id", "lesson_id", "lesson_name", "learning_duration",
        F.round(F.col("learning_duration").cast("decimal(12,0)") / F.lit(60).cast("decimal(2,0)"), 2)
        .cast("decimal(10,2)").alias("learning_duration_hour"),
        "progress",
        L.progress_level("progress").alias("progress_level"),
        "is_completed",
        L.decode_labels("is_completed", L.COMPLETION_LABELS).alias("is_completed_desc"),
        "learning_time",
        F.to_date("learning_time").alias("learning_date"),
        "create_time", "update_time",
    )
