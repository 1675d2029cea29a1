"""Root paths of parent-linked hierarchies (regions, course categories).

Paths are resolved by pointer jumping: every node keeps a pointer to the
farthest ancestor resolved so far and the path segment below it; one
self-join per round replaces the pointer by the ancestor's own pointer and
prepends its segment. Depth d takes about log2(d) rounds, each a plain
distributed join, and the loop on the Spark driver only counts unresolved
nodes. Lineage is cut every few rounds with ``checkpoint()`` when the
cluster names a checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEPARATOR = " > "


def hierarchy_nodes(regions: DataFrame, categories: DataFrame) -> DataFrame:
    """(kind, node_id, parent_id, name) rows of both dimensions."""
    r = regions.select(F.lit("region").alias("kind"), F.col("region_id").cast("bigint").alias("node_id"),
                       F.col("parent_region_id").cast("bigint").alias("parent_id"),
                       F.coalesce("city", "province").alias("name"))
    c = categories.select(F.lit("category").alias("kind"),
                          F.col("category_id").cast("bigint").alias("node_id"),
                          F.col("parent_category_id").cast("bigint").alias("parent_id"),
                          F.col("category_name").alias("name"))
    return r.unionByName(c)


def resolve_paths(nodes: DataFrame, max_rounds: int = 64) -> DataFrame:
    """One row per node: its root, its depth and the names from root to node.

    Raises if the links do not end (a cycle) within ``max_rounds`` rounds.
    """
    spark = nodes.sparkSession
    can_checkpoint = bool(spark.sparkContext.getCheckpointDir())
    state = nodes.select(
        "kind", "node_id",
        F.col("parent_id").alias("jump"),
        F.when(F.col("parent_id").isNull(), F.col("node_id")).alias("root_id"),
        F.when(F.col("parent_id").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("depth"),
        F.col("name").alias("path"))
    for rnd in range(max_rounds):
        if state.filter(F.col("jump").isNotNull()).limit(1).count() == 0:
            return state.select("kind", "node_id", "root_id", F.col("depth").cast("int"), "path")
        anc = state.select("kind", F.col("node_id").alias("jump"), F.col("jump").alias("a_jump"),
                           F.col("root_id").alias("a_root"), F.col("depth").alias("a_depth"),
                           F.col("path").alias("a_path"))
        open_ = state.filter(F.col("jump").isNotNull()).join(anc, ["kind", "jump"], "left")
        done = state.filter(F.col("jump").isNull())
        stepped = open_.select(
            "kind", "node_id", F.col("a_jump").alias("jump"), F.col("a_root").alias("root_id"),
            (F.col("depth") + F.coalesce(F.col("a_depth"), F.lit(0))).alias("depth"),
            F.coalesce(F.concat(F.col("a_path"), F.lit(SEPARATOR), F.col("path")),
                       F.col("path")).alias("path"))
        state = done.unionByName(stepped)
        if can_checkpoint and rnd % 4 == 3:
            state = state.checkpoint()
    raise ValueError(f"parent links did not end within {max_rounds} rounds (cycle?)")
