"""Near-duplicates by the similarity of word shingle sets, found by SuperMinHash.

Equal sets count as one from the start. Bands of the signatures bring similar
sets into common buckets, whose overlaps form clusters. In each cluster every
set is compared exactly with a central one, which settles most of it, and only
those that differ from the centre are compared with all the others, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnmart.llm.batches import slices, utf8
from learnmart.llm.components import connected_components, keep
from learnmart.llm.joins import join_back
from learnmart.llm.shingles import PLACES, digests, mix, shingle_sets, super_minhash

BANDS, ROWS = 32, 5  # sets of similarity 0.8 share no band in 3 of a million cases
SIZE = 163           # the first prime with room for all bands
BLOCK = 512          # sets on each side of one comparison


def _sketches(words: int):
    """``(id, mark, text)`` to ``(id, mark, n_shingles, node, bands)``; ``node`` names the set."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = batch.num_rows
            hashes, owner = shingle_sets(batch.column("text"), words)
            counts = np.bincount(owner, minlength=texts)
            rows = super_minhash(hashes, owner, texts, SIZE)[:, :BANDS * ROWS].reshape(texts, BANDS, ROWS)
            bands = mix((mix(rows) * PLACES[:ROWS]).sum(axis=2, dtype=np.uint64) + PLACES[:BANDS]).view(np.int64)
            names = digests(hashes, owner, texts)
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), batch.column("mark"), pa.array(counts.astype(np.int64)),
                pa.array([name.tobytes() if n else None for name, n in zip(names, counts, strict=True)], pa.binary()),
                pa.array([b if n else None for b, n in zip(bands, counts, strict=True)], pa.list_(pa.int64()))],
                ["id", "mark", "n_shingles", "node", "bands"])
    return sketch


def _sets(words: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, owner = shingle_sets(batch.column("text"), words)
            at = np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32)
            sets = pa.ListArray.from_arrays(pa.array(at), pa.array(hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("cluster"), sets], ["node", "cluster", "shingles"])
    return build


def overlaps(a: list[np.ndarray], b: list[np.ndarray], width: int = 8192) -> np.ndarray:
    """How many elements each set of ``a`` shares with each of ``b``, by products of 0/1 matrices."""
    flat_a, flat_b = np.concatenate(a), np.concatenate(b)
    common = np.intersect1d(flat_a, flat_b)
    def places(sets, flat):
        row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        column = np.searchsorted(common, flat)
        known = column < len(common)
        known[known] = common[column[known]] == flat[known]
        order = np.argsort(column[known], kind="stable")
        return row[known][order], column[known][order]
    (row_a, col_a), (row_b, col_b) = places(a, flat_a), places(b, flat_b)
    out = np.zeros((len(a), len(b)), np.int64)
    for start in range(0, len(common), width):
        parts = []
        for n, row, col in ((len(a), row_a, col_a), (len(b), row_b, col_b)):
            lo, hi = np.searchsorted(col, (start, start + width))
            part = np.zeros((n, width), np.float32)
            part[row[lo:hi], col[lo:hi] - start] = 1
            parts.append(part)
        out += (parts[0] @ parts[1].T).astype(np.int64)
    return out


def _forest(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs ``(row, column)`` of a link matrix that connect what all its links connect."""
    rows, columns = np.nonzero(linked)
    parent = np.arange(sum(linked.shape))
    def root(x):
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x
    kept = []
    for k, (i, j) in enumerate(zip(rows, columns + len(linked), strict=True)):
        a, b = root(i), root(j)
        if a != b:
            parent[b] = a
            kept.append(k)
    return rows[kept], columns[kept]


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4, percent: int = 80) -> DataFrame:
    """``(key, n_shingles, component_id, kept)`` of every row.

    Rows are linked if their sets of shingles of ``words`` words have
    ``percent`` or more of their union in common. ``component_id`` is the
    smallest key of all rows reachable over links. A-Z count as lower case and
    ASCII white space parts words. Null or empty texts have no shingles and are
    linked with nothing. Repeated rows come back as often as they are given;
    rows that share a key are still judged by their own texts. Rows with a null
    key take part, but never name a component.
    """
    texts = docs.select(F.col(key).alias("id"), utf8(text).alias("text")).select("*", F.xxhash64("text").alias("mark"))
    id_type = texts.schema["id"].dataType.simpleString()
    rows = keep(texts.select("id", "mark", "text").mapInArrow(
        _sketches(words), f"id {id_type}, mark bigint, n_shingles bigint, node binary, bands array<bigint>"))
    nodes = keep(rows.filter("node is not null").groupBy("node").agg(
        F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"), F.min(F.struct("mark", "bands")).alias("m"))
        .select("node", "first", "copies", "m.mark", "m.bands"))

    # Sets that share a band go into one cluster; the set with the fullest buckets is its centre.
    banded = nodes.select("node", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("head")).filter("n > 1")
    near = keep(banded.join(buckets, "band").groupBy("node", "head").agg(F.sum("n").alias("weight")))
    clusters = connected_components(near, "node", "head").withColumnRenamed("component", "cluster")
    placed = keep(clusters.join(near.groupBy("node").agg(F.sum("weight").alias("weight")), "node"))
    about = keep(placed.groupBy("cluster").agg(
        F.max(F.struct("weight", "node")).alias("c"), F.count(F.lit(1)).alias("members"))
        .select("cluster", F.col("c.node").alias("centre"), F.ceil(F.col("members") / BLOCK).cast("int").alias("blocks"), "members"))
    wanted = placed.join(nodes, "node").select("mark", "node", "cluster")
    sets = keep(texts.groupBy("mark").agg(F.first("text").alias("text")).join(wanted, "mark")
                .select("node", "cluster", "text").mapInArrow(_sets(words), "node binary, cluster binary, shingles array<bigint>"))

    # Every set against its cluster's centre.
    block = lambda n: F.pmod(F.xxhash64("node"), n).cast("int")
    spread = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    members = sets.join(about, "cluster").withColumn("b", block(F.col("blocks")))
    centres = members.filter("node = centre").select(
        "cluster", F.col("shingles").alias("central"), spread(F.col("blocks")).alias("b"))
    both = F.size(F.array_intersect("shingles", "central"))
    tested = keep(members.join(centres, ["cluster", "b"]).select(
        "node", "cluster", "centre", "members", (both * 100 >= (F.size("shingles") + F.size("central") - both) * percent).alias("linked")))

    # The sets that differ from the centre against all sets of the cluster.
    outside = tested.filter("not linked and members > 2")
    parts = outside.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("parts"))
    all_sets = members.join(parts, "cluster").select("cluster", spread(F.col("parts")).alias("a"), "b", "node", "shingles")
    others = (members.join(outside.select("node"), "node").join(parts, "cluster")
              .select("cluster", block(F.col("parts")).alias("a"), spread(F.col("blocks")).alias("b"), F.col("node").alias("other"),
                      F.col("shingles").alias("its")))

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"u": [], "v": []})
        a, b = left["its"].to_list(), right["shingles"].to_list()
        both = overlaps(a, b)
        union = np.array([len(s) for s in a])[:, None] + np.array([len(s) for s in b]) - both
        i, j = _forest(100 * both >= percent * union)
        return pd.DataFrame({"u": left["other"].to_numpy()[i], "v": right["node"].to_numpy()[j]})

    found = others.select(F.col("cluster").alias("c"), "a", F.col("b").alias("d"), "other", "its").groupBy("c", "a", "d").cogroup(all_sets.groupBy("cluster", "a", "b")).applyInPandas(
        compare, "u binary, v binary")
    links = tested.filter("linked").select(F.col("node").alias("u"), F.col("centre").alias("v")).unionByName(found)
    joined = connected_components(links, "u", "v").join(nodes.select("node", "first"), "node")
    names = joined.groupBy("component").agg(F.min("first").alias("name"))
    named = keep(nodes.select("node", "first", "copies").join(joined.join(names, "component").select("node", "name"), "node", "left")
                 .select("node", "copies", F.coalesce("name", "first").alias("component_id")))
    narrow = rows.select("id", "n_shingles", "node")
    out = join_back(narrow.filter("node is not null"), named, "node", "copies").drop("node").unionByName(
        narrow.filter("node is null").select("id", "n_shingles", F.col("id").alias("component_id")))
    return out.select(F.col("id").alias(key), "n_shingles", "component_id",
                      F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"))
