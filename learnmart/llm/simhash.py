"""SimHash near-duplicates through a hierarchical index in Gray order.

Fingerprints sorted by Gray rank have neighbours that share many bits. The
index factors the bits that all members of a group share into the group's
node, each level adding only what its parent did not fix yet. A search adds up
the differences on the way down and drops a whole group once they exceed the
allowed distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnmart.llm.batches import slices, utf8
from learnmart.llm.components import connected_components, keep


def fingerprint(text: bytes, words: int = 3, seed: int = 42) -> int:
    """SimHash of the text's shingles of ``words`` words, repeats included.

    A-Z count as lower case and ASCII white space parts words. A text with
    fewer words is one shingle; one without words has fingerprint 0.
    """
    found = text.lower().split()
    if not found:
        return 0
    runs = [found[k:] for k in range(words)] if len(found) >= words else [[b" ".join(found)]]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, zip(*runs)), repeat(seed)), "<u8")
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[k:k + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def gray_rank(values: np.ndarray) -> np.ndarray:
    """The place of each 64-bit value in the Gray sequence."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """A tree over items whose members agree where ``ones`` and ``some`` are equal.

    ``ones`` has the bits that all members of an item have, ``some`` those
    that any has. A single fingerprint is an item whose two values are equal.
    """

    def __init__(self, ones: np.ndarray, some: np.ndarray, fan: int = 8):
        self.order = np.argsort(gray_rank(ones), kind="stable")
        self.fan, self.size = fan, len(ones)
        levels = [(ones[self.order], some[self.order])]
        while len(levels[-1][0]) > fan:
            at = np.arange(0, len(levels[-1][0]), fan)
            levels.append((np.bitwise_and.reduceat(levels[-1][0], at), np.bitwise_or.reduceat(levels[-1][1], at)))
        levels.reverse()
        self.levels, above = [], None
        for ones, some in levels:  # a node keeps the bits that its parent has not fixed
            fixed = ~(ones ^ some)
            own = fixed if above is None else fixed & ~np.repeat(above, fan)[:len(fixed)]
            self.levels.append((ones & own, own))
            above = fixed

    def search(self, queries: np.ndarray, radius: int, block: int = 8192) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Blocks of (query position, item position) whose fixed bits differ in ``radius`` places at most."""
        for start in range(0, len(queries) if self.size else 0, block):
            part = queries[start:start + block]
            top = len(self.levels[0][0])
            q, node = np.repeat(np.arange(len(part)), top), np.tile(np.arange(top), len(part))
            apart = np.zeros(len(q), np.uint8)
            for depth, (pattern, own) in enumerate(self.levels):
                if depth:
                    q, apart = np.repeat(q, self.fan), np.repeat(apart, self.fan)
                    node = (node[:, None] * self.fan + np.arange(self.fan)).ravel()
                    real = node < len(pattern)
                    q, node, apart = q[real], node[real], apart[real]
                apart = apart + np.bitwise_count((part[q] & own[node]) ^ pattern[node])
                near = apart <= radius
                q, node, apart = q[near], node[near], apart[near]
            yield q + start, self.order[node]


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what ``a``-``b`` connect, one for each node at most."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y, label = ends[:len(a)], ends[len(a):], np.arange(len(nodes))
    while True:
        low = np.minimum(label[x], label[y])
        new = label.copy()
        for end in (x, y):
            np.minimum.at(new, label[end], low)
            np.minimum.at(new, end, low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def near_fingerprints(prints: DataFrame, column: str, radius: int, group_rows: int = 50_000,
                      most_groups: int = 4096) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``radius`` bits.

    Ranges of the Gray order are the groups. What each group's members share,
    a few bytes for at most ``most_groups`` groups, forms the upper index that
    sends a fingerprint only to groups it can match; a lower index inside each
    group finds the matches. Links a group's other links imply are left out.
    """
    spark = prints.sparkSession
    prints = prints.select(F.col(column).alias("f")).filter(F.col("f").isNotNull()).distinct()
    ranked = F.col("f")
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.bitwiseXOR(F.shiftrightunsigned(ranked, shift))
    # Unsigned order: Spark's longs are signed, so the top bit is turned.
    prints = keep(prints.withColumn("g", ranked.bitwiseXOR(F.lit(-(1 << 63)))))
    groups = min(most_groups, max(1, -(-prints.count() // group_rows)))
    cuts = sorted(set(prints.approxQuantile("g", [k / groups for k in range(1, groups)], 0.1 / groups))) if groups > 1 else []
    borders = F.array(*(F.lit(int(c)) for c in cuts)).cast("array<bigint>")
    grouped = prints.withColumn("home", F.size(F.filter(borders, lambda c: c < F.col("g"))) if cuts else F.lit(0))
    shared = grouped.groupBy("home").agg(F.bit_and("f").alias("ones"), F.bit_or("f").alias("some")).toPandas()
    upper = spark.sparkContext.broadcast((
        GrayIndex(shared["ones"].to_numpy(np.int64).view(np.uint64), shared["some"].to_numpy(np.int64).view(np.uint64)),
        shared["home"].to_numpy(np.int32)))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, homes = upper.value
        for batch in batches:
            f, home = batch.column("f").to_numpy(), batch.column("home").to_numpy()
            for q, group in index.search(f.view(np.uint64), radius):
                ahead = homes[group] >= home[q]  # two groups need to meet once only
                q, to = q[ahead], homes[group][ahead]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(to), pa.array(f[q]), pa.array(home[q] == to)], ["to", "f", "member"])

    def match(rows: pd.DataFrame) -> pd.DataFrame:
        f = rows["f"].to_numpy(np.int64)
        members = f[rows["member"].to_numpy(bool)]
        index, a, b = GrayIndex(members.view(np.uint64), members.view(np.uint64)), [], []
        for q, item in index.search(f.view(np.uint64), radius):
            new = f[q] != members[item]
            x, y = _forest(f[q][new], members[item][new])
            a.append(x), b.append(y)
        x, y = _forest(np.concatenate(a), np.concatenate(b))
        return pd.DataFrame({"a": x, "b": y})

    return (grouped.select("f", F.col("home").cast("int")).mapInArrow(route, "to int, f bigint, member boolean")
            .groupBy("to").applyInPandas(match, "a bigint, b bigint"))


def simhash_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3,
                   radius: int = 2) -> DataFrame:
    """``(key, fingerprint, component_id)`` of every row.

    Rows are linked if their fingerprints differ in ``radius`` bits at most;
    ``component_id`` is the smallest key that links reach. Texts without words
    (null, empty, blank) have fingerprint 0 and are linked like any other.
    Repeated keys are rows of their own; a null key never names a component
    that has another. Other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "t"):
            values = np.array([fingerprint(t, words) for t in batch.column("t").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("k"), pa.array(values.view(np.int64))], ["k", "f"])

    kind = docs.schema[key].dataType.simpleString()
    prints = keep(docs.select(F.col(key).alias("k"), utf8(text).alias("t"))
                  .mapInArrow(run, f"k {kind}, f bigint"))
    parts = connected_components(near_fingerprints(prints, "f", radius), "a", "b")
    heads = prints.groupBy("f").agg(F.min("k").alias("least")).join(
        parts.withColumnRenamed("node", "f"), "f", "left").withColumn("part", F.coalesce("component", "f"))
    heads = heads.join(heads.groupBy("part").agg(F.min("least").alias("head")), "part").select("f", "head")
    return prints.join(heads, "f").select(
        F.col("k").alias(key), F.lower(F.lpad(F.hex("f"), 16, "0")).alias("fingerprint"),
        F.col("head").alias("component_id"))
