"""SimHash fingerprints and block joins from built-in column functions alone."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDTH, LANE = 60, 30  # fingerprint bits; bits of a counter, two of which share a long
ONES = sum(1 << (LANE * k) for k in range(WIDTH // LANE))


def normalised(text: str | Column) -> Column:
    """Lower case, every run of characters other than letters and digits as one space, none at the ends."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def simhash(features: DataFrame, by: list[str], feature: str) -> DataFrame:
    """``by`` and ``bits``: the SimHash of the hashed features of each group.

    A bit is set if more than half of the features have it. Thirty sums hold
    two counters each, which is exact up to a billion features, more than the
    words of the longest text that a column holds.
    """
    h = F.col(feature)
    counted = features.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), *(
        F.sum(F.shiftrightunsigned(h, k).bitwiseAND(F.lit(ONES))).alias(f"s{k}") for k in range(LANE)))
    # Adding this to a counter carries into its top bit if the count exceeds half of n.
    lift = F.greatest(F.lit(0), F.lit((1 << LANE - 1) - 1) - F.floor(F.col("n") / 2)) * F.lit(ONES)
    bits = F.lit(0).cast("bigint")
    for k in range(LANE):
        total = F.coalesce(F.col(f"s{k}"), F.lit(0)).bitwiseAND(F.lit((1 << WIDTH) - 1)) + lift
        bits = bits.bitwiseOR(F.shiftleft(F.shiftright(total, LANE - 1).bitwiseAND(F.lit(ONES)), k))
    return counted.select(*by, bits.alias("bits"))


def block_keys(bits: str, radius: int, blocks: int) -> Column:
    """Keys of which two fingerprints within ``radius`` bits share at least one.

    The fingerprint is cut into ``blocks`` parts. ``radius`` differing bits
    leave ``blocks - radius`` parts alike, so each choice of that many parts is a key.
    """
    edges = [WIDTH * k // blocks for k in range(blocks + 1)]
    parts = [(1 << edges[k + 1]) - (1 << edges[k]) for k in range(blocks)]
    return F.array(*(F.xxhash64(F.lit(k), F.col(bits).bitwiseAND(F.lit(sum(chosen))))
                     for k, chosen in enumerate(combinations(parts, blocks - radius))))


def apart(a: str | Column, b: str | Column) -> Column:
    """In how many bits two fingerprints differ."""
    return F.bit_count((F.col(a) if isinstance(a, str) else a).bitwiseXOR(F.col(b) if isinstance(b, str) else b))
