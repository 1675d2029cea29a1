"""Dimension tables: calendar, region and category hierarchies, payment methods.

All four are bounded by their seeds or by the calendar (a year of dates), so
ordering them globally to assign ids is cheap and deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnmart.functions import labels as L
from learnmart.functions.runtime import as_of_col, run_ts_col
from learnmart.operators.scalar import with_scalars
from learnmart.operators.upsert import upsert


def dim_date(spark: SparkSession, as_of=None, holidays: DataFrame | None = None) -> DataFrame:
    """One row per date from one calendar year before ``as_of`` to ``as_of``.

    ``week`` is the ISO week moved into the date's own year: January dates in
    week 52 or 53 get 0, December dates in week 1 get 53. ``day_of_week``
    runs from 1 (Sunday) to 7 (Saturday).
    """
    end = as_of_col(as_of)
    days = spark.range(1).select(F.explode(F.sequence(F.add_months(end, -12), end)).alias("date_id"))
    w = F.weekofyear("date_id")
    m = F.month("date_id")
    dow = F.dayofweek("date_id")
    out = days.select(
        "date_id",
        F.year("date_id").alias("year"),
        F.quarter("date_id").alias("quarter"),
        m.alias("month"),
        F.when((m == 1) & (w >= 52), F.lit(0)).when((m == 12) & (w == 1), F.lit(53))
        .otherwise(w).alias("week"),
        F.dayofmonth("date_id").alias("day"),
        dow.alias("day_of_week"),
        L.day_name(dow).alias("day_name"),
        F.when(dow.isin(1, 7), F.lit(1)).otherwise(F.lit(0)).cast("tinyint").alias("is_weekend"),
    )
    if holidays is None:
        return out.select("*", F.lit(0).cast("tinyint").alias("is_holiday"),
                          F.lit(None).cast("string").alias("holiday_name"))
    h = holidays.select(F.col("holiday_date").alias("date_id"), "holiday_name",
                        F.lit(1).alias("__h"))
    return (out.join(h, "date_id", "left")
            .select(*out.columns,
                    F.coalesce(F.col("__h"), F.lit(0)).cast("tinyint").alias("is_holiday"),
                    "holiday_name"))


def dim_region(places: DataFrame) -> DataFrame:
    """Province rows (level 1) then city rows (level 2) with ids 1, 2, 3, ...

    Provinces are ordered by their smallest seed position, cities by
    position. A city row points to its province's id; codes come from the
    seed. Names are matched exactly (case and blanks count).
    """
    p = (places.groupBy("province")
         .agg(F.min(F.struct("position", "province_code")).alias("__first"))
         .select("province", F.col("__first.position").alias("__pos"),
                 F.col("__first.province_code").alias("region_code")))
    c = (places.groupBy("province", "city")
         .agg(F.min(F.struct("position", "city_code")).alias("__first"))
         .select("province", "city", F.col("__first.position").alias("__pos"),
                 F.col("__first.city_code").alias("region_code")))
    # The seed is a fixed, small table: a global order is a few rows.
    p = p.withColumn("region_id", F.row_number().over(Window.orderBy("__pos", "province")).cast("bigint"))
    n_prov = p.agg(F.count(F.lit(1)).alias("__np"))
    c = (c.withColumn("__rn", F.row_number().over(Window.orderBy("__pos", "province", "city")))
         .transform(lambda df: with_scalars(df, n_prov))
         .withColumn("region_id", (F.col("__rn") + F.col("__np")).cast("bigint")))
    parents = p.select("province", F.col("region_id").alias("parent_region_id"))
    lvl1 = p.select("region_id", "province", F.lit(None).cast("string").alias("city"),
                    F.lit(None).cast("string").alias("district"),
                    F.lit(1).cast("tinyint").alias("region_level"),
                    F.lit(None).cast("bigint").alias("parent_region_id"), "region_code")
    lvl2 = (c.join(parents, "province", "left")
            .select("region_id", "province", "city", F.lit(None).cast("string").alias("district"),
                    F.lit(2).cast("tinyint").alias("region_level"), "parent_region_id",
                    "region_code"))
    return lvl1.unionByName(lvl2)


def dim_course_category(seed: DataFrame, run_ts=None) -> DataFrame:
    """Root categories with id = position, children with id = 10 x parent + index."""
    ts = run_ts_col(run_ts)
    roots = seed.select(
        F.col("position").alias("category_id"), "category_name",
        F.lit(None).cast("int").alias("parent_category_id"),
        F.lit(1).cast("tinyint").alias("category_level"),
        F.col("position").alias("sort_order"))
    kids = (seed.select("position", F.posexplode("children").alias("__i", "__name"))
            .select((F.col("position") * 10 + F.col("__i") + 1).cast("int").alias("category_id"),
                    F.col("__name").alias("category_name"),
                    F.col("position").alias("parent_category_id"),
                    F.lit(2).cast("tinyint").alias("category_level"),
                    (F.col("__i") + 1).cast("int").alias("sort_order")))
    return (roots.unionByName(kids)
            .select("*", F.lit(1).cast("tinyint").alias("status"), ts.alias("create_time")))


PAYMENT_SCHEMA = T.StructType([
    T.StructField("payment_method_id", T.ByteType(), False),
    T.StructField("payment_method_name", T.StringType(), False),
    T.StructField("payment_method_code", T.StringType(), True),
    T.StructField("status", T.ByteType(), True),
])


def dim_payment_method(spark: SparkSession, existing: DataFrame | None = None) -> DataFrame:
    """The three payment methods; merged into ``existing`` by updating names only."""
    rows = [(k, L.PAYMENT_LABELS[k], L.PAYMENT_CODES[k], 1) for k in sorted(L.PAYMENT_LABELS)]
    fresh = spark.createDataFrame(rows, PAYMENT_SCHEMA)
    if existing is None:
        return fresh
    return upsert(existing, fresh, ["payment_method_id"], ["payment_method_name"])
