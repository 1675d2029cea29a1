"""Attaching one-row aggregates (a total, a maximum) to every row of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row of ``df``.

    ``one_row`` must be a global aggregate (exactly one row). Each column
    becomes a scalar subquery, which Spark runs once (identical subqueries
    are shared) and inlines as a literal: no join, no pairs, and the large
    side is never shuffled for it.
    """
    return df.select("*", *[one_row.select(c).scalar().alias(c) for c in one_row.columns])
