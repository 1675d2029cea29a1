"""JSON order records as typed rows of the order feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from learnmart.operators.contract_rules import date_time, field_values, validate
from learnmart.operators.dedup import conform
from learnmart.plans.contracts import ORDERS_V1
from learnmart.sources.schemas import ORDERS, TEXT_LIMITS

TIMES = ("order_time", "pay_time")


def order_rows(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(rows, misfits)`` of the records that keep the orders contract.

    Absent fields take the contract's default, else null. Misfits have values
    too large or too long for the feed's types and say so in ``reasons``. Times
    keep the clock time as written; texts that are no date-time give null.
    """
    mine = validate(records.filter(F.col("schema_id") == ORDERS_V1.schema_id), ORDERS_V1).filter("valid")
    given = field_values(mine.select("ingest_id", "payload"), ORDERS_V1)

    def value(f) -> Column:
        text = F.coalesce(F.col(f.name), F.lit(f.default)) if f.default else F.col(f.name)
        return (date_time(text) if f.name in TIMES else text).alias(f.name)

    names = {f.name for f in ORDERS_V1.fields}
    schema = StructType([StructField("ingest_id", LongType()), *[f for f in ORDERS.fields if f.name in names]])
    return conform(given.select("ingest_id", *map(value, ORDERS_V1.fields)), schema, text_limits=TEXT_LIMITS["ods_orders"])
