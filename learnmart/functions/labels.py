"""Code-to-label decoding and range bucketing.

The labels are output values of the warehouse, so they are kept in the
business's own language. Every decoder falls back to ``UNKNOWN`` for NULL and
for codes it does not list.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from learnmart.functions.columns import as_col

UNKNOWN = "未知"  # "unknown"

# Gender codes: 1 male, 2 female.
GENDER_LABELS = {1: "男", 2: "女"}
# VIP levels: 0 regular, 1 silver, 2 gold, 3 diamond.
VIP_LABELS = {0: "普通", 1: "银卡", 2: "金卡", 3: "钻石"}
# Account status: 0 disabled, 1 active.
STATUS_LABELS = {0: "禁用", 1: "正常"}
# Payment methods: 1 WeChat Pay, 2 Alipay, 3 bank card.
PAYMENT_LABELS = {1: "微信支付", 2: "支付宝", 3: "银行卡"}
# Payment method codes of the payment dimension, in id order.
PAYMENT_CODES = {1: "WECHAT", 2: "ALIPAY", 3: "BANK_CARD"}
# Order status: 0 pending, 1 paid, 2 cancelled, 3 refunded.
ORDER_STATUS_LABELS = {0: "待支付", 1: "已支付", 2: "已取消", 3: "已退款"}
# Lesson completion flag: 0 incomplete, 1 complete.
COMPLETION_LABELS = {0: "未完成", 1: "已完成"}
# Progress levels: not started, in progress, completed.
PROGRESS_NOT_STARTED, PROGRESS_IN_PROGRESS, PROGRESS_DONE = "未开始", "进行中", "已完成"
# Weekday names, day_of_week 1 (Sunday) to 7 (Saturday).
DAY_NAMES = ("周日", "周一", "周二", "周三", "周四", "周五", "周六")
# Age groups: 18-25, 26-35, 36-45 and 46 and over; under 18 is unknown.
AGE_GROUPS = ((18, 25, "18-25"), (26, 35, "26-35"), (36, 45, "36-45"), (46, None, "46+"))
# VIP labels from diamond down to regular, the order of the VIP report.
VIP_REPORT_ORDER = ("钻石", "金卡", "银卡", "普通")
# Order funnel metrics: all orders, paid, cancelled, refunded.
FUNNEL_METRICS = ("总订单数", "已支付订单数", "已取消订单数", "已退款订单数")
# Lifecycle stages by days since first order: up to 30, 31-90, 91-180, over 180.
LIFECYCLE_STAGES = ((1, 30, "新学员（30天内）"), (2, 90, "成长学员（31-90天）"),
                    (3, 180, "成熟学员（91-180天）"), (4, None, "老学员（180天以上）"))


def decode_labels(code, mapping: Mapping[int, str], default: str = UNKNOWN) -> Column:
    """Map codes to labels with a ``when`` chain; NULL and unlisted codes get ``default``."""
    c = as_col(code)
    expr = None
    for k, label in mapping.items():
        expr = F.when(c == F.lit(k), F.lit(label)) if expr is None else expr.when(c == F.lit(k), F.lit(label))
    return expr.otherwise(F.lit(default))


def bucketize(value, ranges: Sequence[tuple], default: str = UNKNOWN) -> Column:
    """First matching inclusive range ``(lo, hi, label)`` wins; ``None`` is open-ended."""
    c = as_col(value)
    expr = None
    for lo, hi, label in ranges:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (c >= F.lit(lo))
        if hi is not None:
            cond = cond & (c <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def age_group(age) -> Column:
    return bucketize(age, AGE_GROUPS)


def progress_level(progress) -> Column:
    p = as_col(progress)
    return (F.when(p == 0, F.lit(PROGRESS_NOT_STARTED))
            .when((p > 0) & (p < 100), F.lit(PROGRESS_IN_PROGRESS))
            .when(p >= 100, F.lit(PROGRESS_DONE))
            .otherwise(F.lit(UNKNOWN)))


def day_name(day_of_week) -> Column:
    return decode_labels(day_of_week, {i + 1: n for i, n in enumerate(DAY_NAMES)})
