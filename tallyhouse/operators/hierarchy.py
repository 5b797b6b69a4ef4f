"""Operators for hierarchies stored as adjacency lists, with a parent pointer on each row."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.plans.checkpoints import leaves_only_its_result, materialize


def with_ancestors(
    nodes: DataFrame, node: str, parent: str, levels: Sequence[str]
) -> DataFrame:
    """Join each row to its parent, grandparent and so on, dropping rows with too few ancestors.

    Columns are prefixed with the name of their level. The first level is the row itself.
    """

    def prefix_columns(level: str) -> DataFrame:
        return nodes.toDF(*(f"{level}_{name}" for name in nodes.columns))

    joined = prefix_columns(levels[0])
    for lower, upper in pairwise(levels):
        joined = joined.join(
            prefix_columns(upper), col(f"{lower}_{parent}") == col(f"{upper}_{node}")
        )
    return joined


@leaves_only_its_result
def ancestry(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """Compute the transitive closure: each ``node``, ``ancestor`` and their distance in ``steps``.

    A node is its own ancestor at 0 steps. Paths end at a null or missing parent, and traverse a
    cycle once. Each iteration doubles the depth, so a chain of n nodes takes log n iterations.
    """
    node_ids = nodes.select(col(node).alias("ancestor"))
    self_paths = node_ids.select(
        col("ancestor").alias("node"), "ancestor", lit(0).alias("steps")
    )
    parent_paths = (
        nodes.select(col(node).alias("node"), col(parent).alias("ancestor"))
        .where(col("node") != col("ancestor"))
        .join(node_ids, "ancestor", "left_semi")
        .withColumn("steps", lit(1))
    )
    paths = self_paths.unionByName(parent_paths)
    depth = 1
    while True:
        paths = materialize(_extend_paths(paths, depth))
        depth = depth * 2
        if paths.where(col("steps") == depth).isEmpty():
            return paths


def _extend_paths(paths: DataFrame, depth: int) -> DataFrame:
    """Given all paths of up to ``depth`` steps, return all paths of up to ``2 * depth`` steps."""
    frontier = paths.where(col("steps") == depth).select(
        "node", col("ancestor").alias("via")
    )
    suffixes = paths.where(col("steps") > 0).withColumnRenamed("node", "via")
    extended = (
        frontier.join(suffixes, "via")
        .withColumn("steps", col("steps") + depth)
        .drop("via")
    )
    return (
        paths.unionByName(extended)
        .groupBy("node", "ancestor")
        .agg(F.min("steps").alias("steps"))
    )
