"""Small Column helpers shared by the other function modules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag(pred: Column) -> Column:
    """0/1 indicator of a predicate; NULL counts as 0."""
    return F.when(pred, F.lit(1)).otherwise(F.lit(0))


def null_of(type_name: str) -> Column:
    return F.lit(None).cast(type_name)


def ts_literal(value) -> Column:
    """A zoneless timestamp literal from a ``datetime`` or ISO text."""
    text = value if isinstance(value, str) else value.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(text).cast("timestamp_ntz")


def date_literal(value) -> Column:
    text = value if isinstance(value, str) else value.strftime("%Y-%m-%d")
    return F.lit(text).cast("date")
