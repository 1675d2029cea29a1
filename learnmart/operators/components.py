"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnmart.session import stored


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` of every linked node; a component is named by its smallest node.

    Alternates two steps until the links stop changing: point every larger
    neighbour at the smallest neighbour, then do so among the smaller ones.
    Both keep components whole and leave one star per component after a
    number of rounds that grows with the logarithm of the graph. A hub's
    links are only aggregated and joined, never gathered. Links with a null
    end or from a node to itself say nothing and are left out.
    """
    big, small = F.greatest(a, b), F.least(a, b)
    edges = stored(links.filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
                   .select(big.alias("u"), small.alias("v")).distinct())
    state = _state(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.join(least, "u").filter(F.col("v") > F.col("u"))
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        lower = large.groupBy("u").agg(F.min("v").alias("m"))
        near = large.join(lower, "u")
        edges = stored(near.filter(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
                       .unionByName(lower.select("u", F.col("m").alias("v"))).distinct())
        before, state = state, _state(edges)
        if state == before:
            break
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())
