"""Raw layer: typed, checked, current versions of the four feeds.

Each loader returns ``(current, rejects)``. ``current`` has one row per key,
the latest valid version, with all columns unchanged (NULLs, case, blanks and
Unicode kept). ``rejects`` holds every delivered row that broke a NOT NULL or
length rule, with a ``reasons`` array, so nothing is silently lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnmart.operators.dedup import latest_version, split_by_rules
from learnmart.sources.schemas import NOT_NULL, RAW_KEYS, TEXT_LIMITS


DUPLICATE_NUMBER = "order_no:duplicate order_no"  # why an order without its own number is rejected

# What makes one version of a row newer than another. A pending and a settled
# order may share their update time; the higher status is the later one.
VERSION_ORDER = {"ods_orders": ("update_time", "order_status")}


def newest(rows: DataFrame, name: str) -> DataFrame:
    """The latest version of each key of the feed ``name``."""
    return latest_version(rows, RAW_KEYS[name], VERSION_ORDER.get(name, ("update_time",)))


def _load(raw: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    ok, bad = split_by_rules(raw, NOT_NULL[name], TEXT_LIMITS[name])
    # Restating the NOT NULL keys as plain filters lets them reach the Parquet
    # scan, and keeps every later use of this table on one identical plan, so
    # Spark can reuse its shuffle instead of deduplicating twice.
    for c in NOT_NULL[name]:
        ok = ok.filter(F.col(c).isNotNull())
    return newest(ok, name), bad


def load_students(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Current students: latest valid version per ``student_id``."""
    return _load(raw, "ods_students")


def load_courses(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Current courses: latest valid row per ``course_id``; delisted ones kept."""
    return _load(raw, "ods_courses")


def load_learning_records(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Current learning records: re-delivered copies collapse to one row per record."""
    return _load(raw, "ods_learning_records")


def load_orders(raw: DataFrame, hold=None) -> tuple[DataFrame, DataFrame]:
    """Current orders: latest valid version per order, unique ``order_no``.

    Callers that write both results pass a ``hold`` that stores a DataFrame, so
    that the latest versions are selected once for the two.
    """
    latest, bad = _load(raw, "ods_orders")
    current, dupes = unique_order_numbers(latest) if hold is None else split_by_number(hold(latest), hold)
    return current, bad.unionByName(dupes)


def latest_orders(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Latest valid version per order, before the order-number rule.

    This is the state an incremental merge keeps: an order that loses its
    number to a smaller id today may own it again after a later change.
    """
    return _load(raw, "ods_orders")


def unique_order_numbers(latest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Among orders sharing an ``order_no`` the smallest ``order_id`` stays.

    The others are returned as rejects with reason ``duplicate order_no``.
    The winner per number comes from a grouped ``min`` (combined map-side,
    so a hot number cannot pile up in one task) joined back on both columns.
    """
    cols = latest.columns
    winners = latest.groupBy("order_no").agg(F.min("order_id").alias("order_id"))
    current = latest.join(winners, ["order_no", "order_id"], "left_semi").select(*cols)
    dupes = (latest.join(winners, ["order_no", "order_id"], "left_anti").select(*cols)
             .withColumn("reasons", F.array(F.lit(DUPLICATE_NUMBER))))
    return current, dupes


def split_by_number(latest: DataFrame, hold) -> tuple[DataFrame, DataFrame]:
    """The results of ``unique_order_numbers`` for stored orders.

    Numbers and ids alone decide who is left out; those few are stored by
    ``hold``, so whole orders need not be shuffled by number.
    """
    lost = hold(unique_order_numbers(latest.select("order_id", "order_no"))[1].select("order_id", "reasons"))
    return (latest.join(lost, "order_id", "left_anti").select(*latest.columns),
            latest.join(lost, "order_id").select(*latest.columns, "reasons"))


def rejects_by_reason(rejects: dict[str, DataFrame]) -> DataFrame:
    """Quarantined rows per feed and broken rule; a row counts under each of its reasons."""
    parts = [df.select(F.lit(name).alias("table_name"), F.explode("reasons").alias("reason"))
             for name, df in rejects.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("table_name", "reason").agg(F.count(F.lit(1)).alias("rejected_rows"))
