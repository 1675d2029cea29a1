"""Keyed merges of change batches into current tables.

A merge is the union of the current table and the checked batch followed by
the same latest-version aggregate the loaders use, so merging in any number
of batches, in any order, gives the table a single full load would give.
A replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from learnmart.operators.dedup import split_by_rules
from learnmart.plans.raw import newest, unique_order_numbers
from learnmart.sources.schemas import NOT_NULL, TEXT_LIMITS


def _merge(target: DataFrame, updates: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    ok, rejects = split_by_rules(updates, NOT_NULL[name], TEXT_LIMITS[name])
    return newest(target.unionByName(ok.select(*target.columns)), name), rejects


def merge_orders(versions: DataFrame, updates: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Upsert order versions.

    ``versions`` is the latest version per order before the order-number
    rule (see ``raw.latest_orders``). Returns the new versions table, the
    current orders (one order per number, smallest id) and the rejects.
    """
    merged, rejects = _merge(versions, updates, "ods_orders")
    current, dupes = unique_order_numbers(merged)
    return merged, current, rejects.unionByName(dupes)


def merge_students(current: DataFrame, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert student versions; a newer version replaces the whole row, NULLs included."""
    return _merge(current, updates, "ods_students")
