"""Finds benchmark passages inside documents.

A document window as long as a benchmark item is compared with that item: by
SimHash first, joined on blocks of bits that guarantee every fingerprint within
the radius, then by the exact weighted similarity of their word shingles.
Windows are cut only where they can succeed: without one common shingle the
similarity is 0, so each occurrence of an item's shingle places a window.
Everything is DataFrame work.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnmart.llm.bits import apart, block_keys, normalised, simhash
from learnmart.llm.components import keep


def _shingle(words: str, at: Column, size: int) -> Column:
    return F.xxhash64(*(F.get(words, at + k) for k in range(size)))


def contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                 item: str = "item_id", item_text: str = "text", shingle: int = 5, similarity: float = 0.8,
                 radius: int = 18, slice_rows: int = 1_000_000) -> DataFrame:
    """``(key, item, start, words, similarity)``: each document's best window for each item it holds.

    ``start`` counts the document's words from 0. Shingles are ``shingle``
    words; a shorter item is one shingle. A shingle weighs the more, the fewer
    items have it, and the similarity is the weight of common shingles over
    that of all. ``radius`` lies more than three standard deviations above the
    distance expected at a similarity of 0.8. Null keys, null or empty texts
    and items without words take no part. Items of any number are matched in
    slices of ``slice_rows`` shingles, so each broadcast is bounded.
    """
    items = (benchmark.filter(F.col(item).isNotNull() & F.col(item_text).isNotNull())
             .select(F.col(item).alias("item"), F.split(normalised(item_text), " ").alias("words"))
             .filter("words[0] != ''").distinct()
             .withColumn("entry", F.xxhash64("item", "words")).withColumn("size", F.size("words"))
             .withColumn("span", F.least("size", F.lit(shingle))))
    spans = [r[0] for r in items.select("span").distinct().orderBy("span").collect()]
    if not spans:
        return docs.sparkSession.createDataFrame([], (
            f"`{key}` {docs.schema[key].dataType.simpleString()}, `{item}` {benchmark.schema[item].dataType.simpleString()}, "
            "start int, words int, similarity double"))
    parts = items.select("*", F.posexplode("words").alias("at", "word")).filter("at <= size - span")
    parts = keep(reduce(DataFrame.unionByName, (
        parts.filter(F.col("span") == s).select("item", "entry", "size", "span", "at", _shingle("words", F.col("at"), s).alias("h"))
        for s in spans)))
    total, entries = parts.agg(F.count(F.lit(1)), F.count_distinct("entry")).first()
    weights = parts.groupBy("h").agg(F.log1p(F.lit(entries) / F.count_distinct("entry")).alias("weight"))
    slices = -(-total // slice_rows)

    texts = docs.filter(F.col(key).isNotNull() & F.col(text).isNotNull()).select(
        F.col(key).alias("k"), F.split(normalised(text), " ").alias("words"))
    found = []
    for s in spans:
        placed = texts.select("k", "words", F.posexplode("words").alias("p", "word")).filter(
            F.col("p") <= F.size("words") - s).select("k", "words", "p", _shingle("words", F.col("p"), s).alias("h"))
        for n in range(slices):
            some = parts.filter((F.col("span") == s) & (F.pmod("h", F.lit(slices)) == n)).select(
                "item", "entry", "size", "span", "at", "h")
            start = F.greatest(F.col("p") - F.col("at"), F.lit(0))
            found.append(placed.join(F.broadcast(some), "h").select(
                "k", "item", "entry", "size", "span", start.alias("start"),
                F.slice("words", start + 1, F.col("size")).alias("words")))
    window = ["k", "item", "entry", "span", "start"]
    windows = keep(reduce(DataFrame.unionByName, found).distinct())
    cut = windows.select(*window, "words", F.posexplode("words").alias("at", "word")).filter("at <= size(words) - span")
    cut = keep(reduce(DataFrame.unionByName, (
        cut.filter(F.col("span") == s).select(*window, _shingle("words", F.col("at"), s).alias("h")) for s in spans)))

    blocks = lambda df: df.select("*", F.explode(block_keys("bits", radius, radius + 1)).alias("block"))
    ours = blocks(simhash(cut, window, "h"))
    theirs = blocks(simhash(parts, ["entry"], "h")).withColumnRenamed("bits", "item_bits")
    near = (ours.join(theirs, ["entry", "block"]).filter(apart("bits", "item_bits") <= radius)
            .select(*window).distinct())

    # Weighted similarity: common / (window + item - common), over distinct shingles.
    most = F.log1p(F.lit(float(entries)))
    mine = (cut.distinct().join(near, window, "left_semi").join(weights, "h", "left")
            .withColumn("weight", F.coalesce("weight", most))
            .join(parts.select("entry", "h").distinct().withColumn("common", F.lit(1)), ["entry", "h"], "left"))
    whole = parts.select("entry", "h").distinct().join(weights, "h").groupBy("entry").agg(F.sum("weight").alias("whole"))
    scored = (mine.groupBy(*window).agg(F.sum("weight").alias("own"), F.sum(
                  F.when(F.col("common") == 1, F.col("weight")).otherwise(0.0)).alias("common"))
              .join(whole, "entry").withColumn("similarity", F.col("common") / (F.col("own") + F.col("whole") - F.col("common")))
              .filter(F.col("similarity") >= similarity - 1e-9))
    sizes = parts.select("entry", "size").distinct()
    best = scored.join(sizes, "entry").groupBy("k", "item").agg(
        F.max(F.struct("similarity", (-F.col("start")).alias("start"), "size")).alias("best"))
    return best.select(F.col("k").alias(key), F.col("item").alias(item), (-F.col("best.start")).alias("start"),
                       F.col("best.size").alias("words"), F.col("best.similarity").alias("similarity"))
