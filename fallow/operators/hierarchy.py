"""Traverse the organizational unit and permission group hierarchies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from fallow.operators.chains import follow_chains


def find_tree_roots(tree: DataFrame, parent_column: str) -> DataFrame:
    """Return each ``id`` with its ``root_id`` and ``depth``.

    Both are null if the node's ancestor chain has a dangling reference or a cycle.
    """
    chains = follow_chains(tree.selectExpr("id AS node", f"{parent_column} AS next"))
    has_root = col("state") == "complete"
    return chains.select(
        col("node").alias("id"),
        when(has_root, col("last")).alias("root_id"),
        when(has_root, col("hops").cast("int")).alias("depth"),
    )


def find_descendants(tree: DataFrame, parent_column: str, root_id: int) -> DataFrame:
    """Return the ``id`` and relative ``depth`` of ``root_id`` and all of its descendants."""
    detached_tree = tree.withColumn(
        parent_column, when(col("id") != root_id, col(parent_column))
    )
    return (
        find_tree_roots(detached_tree, parent_column)
        .filter(col("root_id") == root_id)
        .select("id", "depth")
    )
