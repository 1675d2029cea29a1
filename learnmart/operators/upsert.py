"""Keyed merge of an update batch into a target table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str],
           update_cols: Sequence[str]) -> DataFrame:
    """Insert new keys; on a clash change only ``update_cols``.

    A full outer join with presence markers, so a matched update may set a
    column to NULL (``coalesce`` would keep the old value). Other columns of
    a matched row keep the target's values. The result is a new DataFrame;
    write it to a new location, never over a path the same plan reads.
    """
    t = target.select(*[F.col(c).alias(f"t__{c}") for c in target.columns], F.lit(1).alias("__t"))
    u = updates.select(*[F.col(c).alias(f"u__{c}") for c in updates.columns], F.lit(1).alias("__u"))
    cond = None
    for k in keys:
        c = F.col(f"t__{k}") == F.col(f"u__{k}")
        cond = c if cond is None else cond & c
    j = t.join(u, cond, "full_outer")
    matched_u = F.col("__u").isNotNull()
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.coalesce(F.col(f"t__{c}"), F.col(f"u__{c}")).alias(c))
        elif c in update_cols:
            out.append(F.when(matched_u, F.col(f"u__{c}")).otherwise(F.col(f"t__{c}")).alias(c))
        elif c in updates.columns:
            out.append(F.when(F.col("__t").isNotNull(), F.col(f"t__{c}"))
                       .otherwise(F.col(f"u__{c}")).alias(c))
        else:
            out.append(F.col(f"t__{c}").alias(c))
    return j.select(*out)
