"""Keeping a copy of a table in a second system equal to its source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnmart.operators.changes import row_changes
from learnmart.sources.buckets import BucketTables, range_number


def differing_ranges(source: DataFrame, copy: DataFrame, key: str, width: int) -> DataFrame:
    """``(range_no, source_count, copy_count)`` of the key ranges whose rows are not the same on both sides.

    Each side is reduced to a row count and two checksums per range before the
    sides meet, so equal ranges cost one scan and no shuffle of their rows.
    """
    def sums(df: DataFrame, side: str) -> DataFrame:
        row = [F.struct(*copy.columns)]
        return df.groupBy(range_number(key, width).alias("range_no")).agg(
            F.count(F.lit(1)).alias(f"{side}_count"),
            F.struct(F.bit_xor(F.xxhash64(*row)), F.bit_xor(F.xxhash64(F.lit(1), *row))).alias(f"{side}_sum"))

    both = sums(source, "source").join(sums(copy, "copy"), "range_no", "full_outer")
    return both.filter(~F.col("source_sum").eqNullSafe(F.col("copy_sum"))).select(
        "range_no", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("source_count", "copy_count")])


def sync_copy(tables: BucketTables, name: str, source: DataFrame, key: str, width: int = 100) -> DataFrame:
    """Make the stored table ``name`` hold the rows of ``source``, in its own columns; returns the changes per range.

    Only ranges with differences are compared row by row, and only buckets that
    hold such ranges are rewritten. Commit ``tables`` to make the copy visible.
    """
    copy = tables.read(name)
    source = source.select(*copy.columns)
    ranges = tables.hold(differing_ranges(source, copy, key, width))
    part = lambda df: df.withColumn("range_no", range_number(key, width)).join(ranges, "range_no", "left_semi").select(*copy.columns)
    changes = tables.hold(row_changes(part(copy), part(source), [key]))
    tables.merge(changes, name)
    gone, fresh = F.col("after").isNull(), F.col("before").isNull()
    counts = changes.groupBy(range_number(key, width).alias("range_no")).agg(
        F.count_if(fresh).alias("inserted_count"), F.count_if(~gone & ~fresh).alias("updated_count"), F.count_if(gone).alias("deleted_count"))
    return ranges.join(counts, "range_no")
