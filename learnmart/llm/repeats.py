"""Finds passages that occur more than once, by content-defined chunks.

A gear hash rolls over each text's UTF-8 bytes, and a chunk ends wherever the
hash has a given pattern. Ends depend on the last few bytes alone, so a
passage is cut alike wherever it stands and whatever was inserted before it.
Chunks with equal digests are copies; neighbouring copies form a span.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnmart.llm.batches import flat, slices, utf8

GEAR = np.random.default_rng(2024).integers(0, 1 << 32, 256, dtype=np.uint32)


def chunk_ends(data: np.ndarray, starts: np.ndarray, bits: int = 5) -> np.ndarray:
    """Where chunks end in texts that lie end to end, the last one stopping at each text's end.

    The hash covers 16 bytes: ``h = 2 h + gear[byte]``, read where it no longer
    depends on older ones. Chunks average ``2 ** bits`` bytes and never part a character.
    None ends in a text's first 15 bytes, where the hash would reach into the text before.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    h = GEAR[data]
    for k in (1, 2, 4, 8):  # doubles the window each time
        h[k:] = h[k:] + (h[:-k] << np.uint32(k))
    cut = (h & np.uint32(((1 << bits) - 1) << (16 - bits))) == 0
    cut[:-1] &= (data[1:] & 0xC0) != 0x80
    early = (starts[:-1, None] + np.arange(15)).ravel()
    cut[early[early < len(data)]] = False
    ends = np.flatnonzero(cut) + 1
    return np.union1d(ends, starts[1:][np.diff(starts) > 0])


def repeated_spans(docs: DataFrame, key: str = "doc_id", text: str = "text", min_bytes: int = 160) -> DataFrame:
    """``(key, start, length, first_key, first_start)`` of each span that an earlier place holds too.

    The first place of a chunk, by key and position, is the one to keep; all
    later ones, in the same text or another, are copies. Positions and lengths
    are in UTF-8 bytes. A span is an unbroken run of copied chunks, and its first
    place is that of its longest chunk; runs shorter than ``min_bytes`` are
    chance or formula and are left out. Null and empty texts and null keys
    have no spans. Rows with the same key and text count as one text.
    """
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "t"):
            data, at = flat(batch.column("t"))
            ends = chunk_ends(data, at)
            starts, whole = np.concatenate(([0], ends))[:-1].astype(np.int64), data.tobytes()
            seals = np.fromiter(map(xxhash.xxh3_64_intdigest, map(whole.__getitem__, map(slice, starts, ends)), repeat(7)),
                                np.uint64, len(ends))
            row = np.searchsorted(at, starts, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column("k").take(pa.array(row)), pa.array(starts - at[row]), pa.array((ends - starts).astype(np.int32)),
                 pa.array(seals.view(np.int64))], ["k", "start", "length", "seal"])

    chunks = docs.filter(F.col(key).isNotNull()).select(F.col(key).alias("k"), utf8(text).alias("t")).mapInArrow(
        run, f"k {kind}, start bigint, length int, seal bigint")
    firsts = chunks.groupBy("seal").agg(F.min(F.struct("k", "start")).alias("first"), F.count(F.lit(1)).alias("n"))
    copies = (chunks.join(firsts.filter("n > 1").select("seal", "first"), "seal")
              .select("k", "start", "length", F.col("first.k").alias("fk"), F.col("first.start").alias("fs"))
              .filter("k != fk or start != fs").distinct())
    by = Window.partitionBy("k").orderBy("start")
    apart = F.coalesce(F.lag(F.col("start") + F.col("length")).over(by) != F.col("start"), F.lit(True))
    runs = copies.withColumn("run", F.sum(apart.cast("int")).over(by))
    return (runs.groupBy("k", "run").agg(
                F.min("start").alias("start"), F.sum("length").alias("length"),
                F.max(F.struct("length", "fk", "fs")).alias("longest"))
            .filter(F.col("length") >= min_bytes)
            .select(F.col("k").alias(key), "start", "length", F.col("longest.fk").alias("first_key"),
                    F.col("longest.fs").alias("first_start")))
