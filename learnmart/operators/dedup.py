"""Latest-version selection and key-rule checks for raw feeds."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_version(df: DataFrame, keys: Sequence[str],
                   order_by: Sequence[str] = ("update_time",)) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` values.

    Implemented as ``max`` of a struct that leads with ``order_by`` and then
    carries every other column. That is an ordinary aggregate, so Spark
    combines it map-side before the shuffle: a key re-delivered millions of
    times (or one holding a third of the feed) is reduced inside each map
    task instead of being shipped whole to a single reducer, as a
    ``row_number`` window would. Identical repeats collapse, and a tie on
    ``order_by`` between different rows is broken by the remaining columns in
    table order, so the choice is the same on every run. NULLs sort lowest.
    """
    values = [*order_by, *(c for c in df.columns if c not in keys and c not in order_by)]
    return (df.groupBy(*keys).agg(F.max(F.struct(*values)).alias("__v"))
            .select(*keys, "__v.*").select(*df.columns))


def rule_violations(not_null: Sequence[str], text_limits: Mapping[str, int]) -> Column:
    """Array of reasons a raw row breaks its declared NOT NULL and length rules.

    Lengths count characters as delivered, with no trimming.
    """
    reasons = [F.when(F.col(c).isNull(), F.lit(f"{c}:not_null")) for c in not_null]
    reasons += [F.when(F.length(F.col(c)) > n, F.lit(f"{c}:max_length_{n}"))
                for c, n in text_limits.items()]
    return F.array_compact(F.array(*reasons))


def split_by_rules(df: DataFrame, not_null: Sequence[str],
                   text_limits: Mapping[str, int]) -> tuple[DataFrame, DataFrame]:
    """(rows passing the rules, rejected rows with a ``reasons`` array).

    Plain conditions tell the two apart, so only rejected rows get an array.
    """
    broken = F.lit(False)
    for c in not_null:
        broken = broken | F.col(c).isNull()
    for c, n in text_limits.items():
        broken = broken | F.coalesce(F.length(F.col(c)) > n, F.lit(False))
    return df.filter(~broken), df.filter(broken).withColumn("reasons", rule_violations(not_null, text_limits))


def conform(df: DataFrame, schema, not_null: Sequence[str] = (),
            text_limits: Mapping[str, int] | None = None, defaults: Mapping[str, object] | None = None,
            run_ts=None) -> tuple[DataFrame, DataFrame]:
    """Bind a delivered table to a declared schema by column name.

    Present columns are ``try_cast`` to their declared type; a value that
    does not convert becomes NULL and the row gets a ``column:type`` reason.
    Omitted columns take their declared default (``create_time`` and
    ``update_time`` the run time), else NULL; a present NULL stays NULL.
    Returns ``(rows, rejects)``: rejects are rows breaking a type, NOT NULL
    or length rule, with a ``reasons`` array.
    """
    from learnmart.functions.runtime import run_ts_col
    defaults = dict(defaults or {})
    cols, type_errors = [], []
    for f in schema.fields:
        if f.name in df.columns:
            src = F.col(f.name)
            cast = src.try_cast(f.dataType)
            type_errors.append(F.when(src.isNotNull() & cast.isNull(), F.lit(f"{f.name}:type")))
            cols.append(cast.alias(f.name))
        elif f.name in ("create_time", "update_time") and f.name not in defaults:
            cols.append(run_ts_col(run_ts).alias(f.name))
        else:
            cols.append(F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name))
    typed = df.select(*cols, F.array(*type_errors).alias("__type") if type_errors
                      else F.array().cast("array<string>").alias("__type"))
    reasons = F.array_compact(F.concat(F.col("__type"), rule_violations(not_null, text_limits or {})))
    tagged = typed.withColumn("reasons", reasons).drop("__type")
    return (tagged.filter(F.size("reasons") == 0).drop("reasons"),
            tagged.filter(F.size("reasons") > 0))
