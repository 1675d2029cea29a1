"""What changed between two states of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AUDIT = ("create_time", "update_time")


def _differ(columns: Sequence[str]) -> Column:
    before, after = (F.struct(*[F.col(f"{side}.{c}").alias(c) for c in columns]) for side in ("before", "after"))
    return (F.col("before").isNull() != F.col("after").isNull()) | ~before.eqNullSafe(after)


def row_changes(old: DataFrame, new: DataFrame, keys: Sequence[str], ignore: Sequence[str] = ()) -> DataFrame:
    """The whole rows ``before`` and ``after`` of every key whose row was added, changed or removed.

    Keys are unique on each side and may be null. Differences in the columns of
    ``ignore`` alone are no change. Both sides meet in one grouping by key, so
    null keys match like any other.
    """
    row = F.struct(*old.columns)
    nothing = F.lit(None)
    sides = old.select(*keys, row.alias("before"), nothing.cast(old.select(row).schema[0].dataType).alias("after")).union(
        new.select(*keys, nothing.cast(old.select(row).schema[0].dataType).alias("before"), F.struct(*old.columns).alias("after")))
    merged = sides.groupBy(*keys).agg(F.max("before").alias("before"), F.max("after").alias("after"))
    return merged.filter(_differ([c for c in old.columns if c not in ignore]))


def change_counts(changes: DataFrame) -> tuple[int, int, int]:
    """Rows inserted, updated and deleted; audit times alone are no update."""
    columns = [f.name for f in changes.schema["after"].dataType.fields if f.name not in AUDIT]
    both = F.col("before").isNotNull() & F.col("after").isNotNull()
    return tuple(changes.agg(F.count_if(F.col("before").isNull()), F.count_if(both & _differ(columns)),
                             F.count_if(F.col("after").isNull())).first())


def both_sides(changes: DataFrame, *columns: str) -> DataFrame:
    """The distinct values that ``columns`` had before or have after a change."""
    parts = [changes.filter(F.col(side).isNotNull()).select(*[F.col(f"{side}.{c}").alias(c) for c in columns])
             for side in ("before", "after")]
    return parts[0].union(parts[1]).distinct()
