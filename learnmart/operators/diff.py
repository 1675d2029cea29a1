"""Key-aligned table comparison.

Both sides are joined once with a full outer join on the key; presence is
told by marker columns (not by NULL key values) and column equality is
NULL-safe. The join is a plain sort-merge join on the key, so it scales
with the tables, and every statistic is one aggregate over that join.
Keys are assumed unique on each side; run the key checks first on feeds
that do not promise it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnmart.functions.numeric import percent
from learnmart.functions.runtime import run_ts_col

ONLY_SOURCE, ONLY_TARGET, CHANGED = "only_in_source", "only_in_target", "changed"

CHECK_COLUMNS = ("check_name", "success", "diff_count", "diff_percent", "source_count",
                 "target_count", "message", "details", "check_time")


def _aligned(source: DataFrame, target: DataFrame, keys: Sequence[str],
             cols: Sequence[str]) -> DataFrame:
    s = source.select(*keys, *[F.col(c).alias(f"s__{c}") for c in cols], F.lit(True).alias("__s"))
    t = target.select(*keys, *[F.col(c).alias(f"t__{c}") for c in cols], F.lit(True).alias("__t"))
    j = s.join(t, list(keys), "full_outer")
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"s__{c}").eqNullSafe(F.col(f"t__{c}")), F.lit(c)) for c in cols
    ])) if cols else F.array().cast("array<string>")
    kind = (F.when(F.col("__t").isNull(), F.lit(ONLY_SOURCE))
            .when(F.col("__s").isNull(), F.lit(ONLY_TARGET))
            .when(F.size(changed) > 0, F.lit(CHANGED)))
    return j.select(*keys, F.col("__s").isNotNull().alias("__in_s"),
                    F.col("__t").isNotNull().alias("__in_t"), kind.alias("diff_kind"),
                    changed.alias("__changed"))


def table_diff(source: DataFrame, target: DataFrame, keys: Sequence[str],
               cols: Sequence[str] = ()) -> DataFrame:
    """One row per differing key: ``diff_kind`` and the changed columns, in ``cols`` order."""
    a = _aligned(source, target, keys, cols)
    return (a.filter(F.col("diff_kind").isNotNull())
            .select(*keys, "diff_kind",
                    F.when(F.col("diff_kind") == CHANGED, F.col("__changed"))
                    .otherwise(F.array().cast("array<string>")).alias("changed_columns")))


def check_row(check_name: str, diff_count: Column, source_count: Column, target_count: Column,
              success: Column, details: Column, message: Column, run_ts=None) -> list[Column]:
    """The shared result shape of every check, from aggregate expressions."""
    denom = F.greatest(source_count, target_count)
    return [
        F.lit(check_name).alias("check_name"),
        success.alias("success"),
        diff_count.cast("bigint").alias("diff_count"),
        F.coalesce(percent(diff_count, denom), F.lit(0)).cast("decimal(18,2)").alias("diff_percent"),
        source_count.cast("bigint").alias("source_count"),
        target_count.cast("bigint").alias("target_count"),
        message.alias("message"),
        details.alias("details"),
        run_ts_col(run_ts).alias("check_time"),
    ]


def diff_stats(source: DataFrame, target: DataFrame, keys: Sequence[str], cols: Sequence[str],
               check_name: str, run_ts=None) -> DataFrame:
    """One check row: passes when no key differs and the row counts match."""
    a = _aligned(source, target, keys, cols)
    kinds = [ONLY_SOURCE, ONLY_TARGET] + ([CHANGED] if cols else [])
    agg = a.agg(F.count_if("__in_s").alias("src"), F.count_if("__in_t").alias("tgt"),
                *[F.count_if(F.col("diff_kind") == k).alias(k) for k in kinds])
    diff = sum((F.col(k) for k in kinds[1:]), F.col(kinds[0]))
    ok = (diff == 0) & (F.col("src") == F.col("tgt"))
    details = F.create_map(*[x for k in kinds for x in (F.lit(k), F.col(k).cast("bigint"))])
    message = F.format_string("%d of %d/%d keys differ", diff, F.col("src"), F.col("tgt"))
    return agg.select(*check_row(check_name, diff, F.col("src"), F.col("tgt"), ok, details,
                                 message, run_ts))


def count_reconciliation(source_count: DataFrame, target_count: DataFrame, check_name: str,
                         tol_percent, run_ts=None) -> DataFrame:
    """Compare two one-row counts (columns ``n``); pass when the gap is below ``tol_percent``.

    The percentage is 100 x gap / larger count (0 when both are 0) and must
    be strictly below the tolerance: exactly ``tol_percent`` fails.
    """
    from decimal import Decimal

    from learnmart.operators.scalar import with_scalars
    j = with_scalars(source_count.select(F.col("n").alias("src")),
                     target_count.select(F.col("n").alias("tgt")))
    src, tgt = F.coalesce(F.col("src"), F.lit(0)), F.coalesce(F.col("tgt"), F.lit(0))
    diff = F.abs(src - tgt)
    pct = F.coalesce(percent(diff, F.greatest(src, tgt)), F.lit(0))
    ok = pct < F.lit(Decimal(str(tol_percent)))
    details = F.create_map().cast("map<string,bigint>")
    message = F.format_string("gap %d between %d and %d", diff, src, tgt)
    return j.select(*check_row(check_name, diff, src, tgt, ok, details, message, run_ts))


def compare_totals(a: DataFrame, b: DataFrame, measures: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Totals of ``measures`` per ``by`` group on both sides, side by side.

    Each side is aggregated first (map-side combined), then the small group
    tables are full-outer joined, so the comparison costs one scan per side.
    A group missing on one side counts as 0 there. Adds ``<m>_difference``
    (b - a) per measure and ``success`` when every difference is 0.
    """
    def totals(df, tag):
        return df.groupBy(*by).agg(*[F.sum(m).alias(f"{m}_{tag}") for m in measures])

    if by:
        j = totals(a, "a").join(totals(b, "b"), list(by), "full_outer")
    else:
        from learnmart.operators.scalar import with_scalars
        j = with_scalars(totals(a, "a"), totals(b, "b"))
    diffs = [(F.coalesce(F.col(f"{m}_b"), F.lit(0)) - F.coalesce(F.col(f"{m}_a"), F.lit(0)))
             .alias(f"{m}_difference") for m in measures]
    out = j.select("*", *diffs)
    ok = None
    for m in measures:
        c = F.col(f"{m}_difference") == 0
        ok = c if ok is None else ok & c
    return out.withColumn("success", ok)
