"""Column helpers on edge cases: masking, labels, buckets, exact rounding."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from learnmart.functions import labels as L
from learnmart.functions.masking import (mask_email, mask_email_keep_length, mask_phone,
                                         mask_phone_strict)
from learnmart.functions.numeric import exact_mean, percent


def one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_mask_phone(spark):
    df = one_col(spark, ["13912345678", "12345", None])
    got = [r[0] for r in df.select(mask_phone("v")).collect()]
    assert got == ["139****5678", "123****2345", None]


def test_mask_email(spark):
    df = one_col(spark, ["alice@x.org", "a@x.org", "ab@c@d", "plain", None])
    got = [r[0] for r in df.select(mask_email("v")).collect()]
    assert got == ["a***e@x.org", "a***a@x.org", "a***b@d", "plain", None]


def test_strict_masks(spark):
    df = one_col(spark, ["12345", "13912345678", None])
    assert [r[0] for r in df.select(mask_phone_strict("v")).collect()] == [
        "12345", "139****5678", None]
    df = one_col(spark, ["ab@x.org", "abcd@x.org", "a@x.org", "plain", "a@b@c", "@x.org", None])
    assert [r[0] for r in df.select(mask_email_keep_length("v")).collect()] == [
        "a*@x.org", "a**d@x.org", "a*@x.org", "plain", None, None, None]


def test_masks_count_characters_not_bytes(spark):
    df = one_col(spark, ["张三丰李四王五赵六钱七", "李雷@例子.中国"])
    got = df.select(mask_phone("v").alias("p"), mask_email("v").alias("e")).collect()
    assert got[0]["p"] == "张三丰****赵六钱七"
    assert got[1]["e"] == "李***雷@例子.中国"


def test_age_groups(spark):
    df = one_col(spark, [17, None, 18, 25, 26, 45, 46, 150], "v int")
    got = [r[0] for r in df.select(L.age_group("v")).collect()]
    assert got == ["未知", "未知", "18-25", "18-25", "26-35", "36-45", "46+", "46+"]


def test_progress_levels(spark):
    df = one_col(spark, [Decimal("0"), Decimal("0.01"), Decimal("99.99"), Decimal("100"),
                         Decimal("120"), Decimal("-1"), None], "v decimal(5,2)")
    got = [r[0] for r in df.select(L.progress_level("v")).collect()]
    assert got == ["未开始", "进行中", "进行中", "已完成", "已完成", "未知", "未知"]


def test_decode_unknown_codes(spark):
    df = one_col(spark, [0, 1, 2, 9, None], "v tinyint")
    got = [r[0] for r in df.select(L.decode_labels("v", L.GENDER_LABELS)).collect()]
    assert got == ["未知", "男", "女", "未知", "未知"]


def test_percent_rounds_half_away_from_zero(spark):
    # 23/160 = 14.375 %, which floating point rounds down to 14.37.
    df = spark.createDataFrame([(23, 160), (1, 3), (2, 3), (0, 0)], "n long, d long")
    got = [r[0] for r in df.select(percent("n", "d", on_zero=0)).collect()]
    assert got == [Decimal("14.38"), Decimal("33.33"), Decimal("66.67"), Decimal("0.00")]


def test_exact_mean_of_hours(spark):
    # Three 10-minute records are 0.17 h each; the hours sum to 0.51, not 0.50.
    df = spark.createDataFrame([(Decimal("0.17"),)] * 3 + [(Decimal("0.10"),)], "h decimal(10,2)")
    got = df.agg(exact_mean("h").alias("m"), F.sum("h").alias("s")).first()
    assert got["m"] == Decimal("0.15") and got["s"] == Decimal("0.61")


def test_exact_mean_half_up(spark):
    df = spark.createDataFrame([(Decimal("0.01"),), (Decimal("0.02"),)], "v decimal(10,2)")
    assert df.agg(exact_mean("v")).first()[0] == Decimal("0.02")
    df = spark.createDataFrame([(Decimal("-0.01"),), (Decimal("-0.02"),)], "v decimal(10,2)")
    assert df.agg(exact_mean("v")).first()[0] == Decimal("-0.02")


def test_conform_binds_by_name_with_defaults(spark):
    from pyspark.sql import types as T

    from learnmart.operators.dedup import conform
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                           T.StructField("level", T.ByteType()),
                           T.StructField("update_time", T.TimestampNTZType())])
    df = spark.createDataFrame([("1", "ann", None), ("x", "bob", None), ("3", None, None),
                                ("4", "a-very-long-name", None)], "id string, name string, extra int")
    ok, bad = conform(df, schema, ["id", "name"], {"name": 5}, {"level": 0}, "2024-01-01 00:00:00")
    rows = ok.collect()
    assert [(r.id, r.name, r.level) for r in rows] == [(1, "ann", 0)]
    assert str(rows[0].update_time) == "2024-01-01 00:00:00"
    reasons = {r.name: list(r.reasons) for r in bad.collect()}
    assert reasons == {"bob": ["id:type", "id:not_null"], None: ["name:not_null"],
                       "a-very-long-name": ["name:max_length_5"]}


def test_compare_totals(spark):
    from learnmart.operators.diff import compare_totals
    a = spark.createDataFrame([("x", 1), ("x", 2), ("y", 5)], "g string, v long")
    b = spark.createDataFrame([("x", 3), ("z", 1)], "g string, v long")
    got = {r.g: (r.v_difference, r.success) for r in compare_totals(a, b, ["v"], ["g"]).collect()}
    assert got == {"x": (0, True), "y": (-5, False), "z": (1, False)}
    total = compare_totals(a, b, ["v"]).first()
    assert (total.v_a, total.v_b, total.success) == (8, 4, False)


def test_mean_of_large_amounts_rounds_half_away_from_zero(spark):
    from learnmart.functions.numeric import exact_mean
    rows = spark.sql("""select k, cast(v as decimal(28,2)) v from values
        (1, '20000000000000000.01'), (1, '20000000000000000.02'), (2, '-0.01'), (2, '0.00'), (3, null) t(k, v)""")
    got = {r.k: r.m for r in rows.groupBy("k").agg(exact_mean("v").alias("m")).collect()}
    assert [str(got[k]) for k in (1, 2, 3)] == ["20000000000000000.02", "-0.01", "None"]
