"""Bounded training samples of labelled texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnmart.llm.batches import share


def held_out(key, folds: int, fold: int):
    """True where ``crc32`` of the key's decimal text falls into ``fold`` of ``folds``."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold, F.lit(False))


def balanced_sample(rows: DataFrame, key: str, label: str, per_label: int,
                    seed: int = 11) -> tuple[DataFrame, dict]:
    """About ``per_label`` rows of each label, chosen by a hash of ``key``.

    Also returns how many rows each label has in all. The counts are one row
    per label, so nothing that grows with the table reaches Spark's driver.
    """
    rows = rows.filter(F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    rate = F.lit(0.0)
    for value, n in sorted(counts.items()):
        rate = F.when(F.col(label) == F.lit(value), F.lit(min(1.0, per_label / n))).otherwise(rate)
    return rows.filter(share(seed, key) < rate), counts


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, key: str = "doc_id",
                   text: str = "text", folds: int = 5, fold: int = 0,
                   per_label: int = 1500) -> tuple[list[str], list[int], dict]:
    """Texts and 0/1 labels of a bounded training sample, without the held-out fold.

    The sample is chosen from the narrow label table first; its ids, at most
    about ``2 * per_label``, then pick the texts out of ``docs``. Rows come
    back in key order, so a model fitted on them is repeatable.
    """
    known = (labels.select(F.col(key).alias("k"), F.col(label).cast("int").alias("y"))
             .filter(F.col("k").isNotNull() & F.col("y").isin(0, 1) & ~held_out("k", folds, fold)))
    chosen, counts = balanced_sample(known, "k", "y", per_label)
    rows = (docs.select(F.col(key).alias("k"), F.coalesce(F.col(text), F.lit("")).alias("t"))
            .join(F.broadcast(chosen), "k").select("k", "t", "y").toArrow().sort_by(
                [("k", "ascending"), ("t", "ascending"), ("y", "ascending")]))
    return rows["t"].to_pylist(), rows["y"].to_pylist(), counts
