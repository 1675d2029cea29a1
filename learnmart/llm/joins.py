"""Joins that stay even where one key holds a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_back(rows: DataFrame, groups: DataFrame, key: str, copies: str, share: int = 1000) -> DataFrame:
    """Give every row of ``rows`` the columns of its group.

    ``groups`` has one row per non-null ``key`` of ``rows`` and says in
    ``copies`` how many rows that key has. Keys with more than one in ``share``
    of all rows are fewer than ``share``, so they are broadcast and their rows
    never meet in one task.
    """
    total = groups.agg(F.sum(copies)).first()[0] or 0
    hot = F.col(copies) * share > total
    often, seldom = groups.filter(hot).drop(copies), groups.filter(~hot).drop(copies)
    return (rows.join(F.broadcast(often), key)
            .unionByName(rows.join(F.broadcast(often.select(key)), key, "left_anti").join(seldom, key)))
