"""Traverse self-referencing foreign keys to arbitrary depth.

Parent units, parent groups and replaced addresses all form such chains, and any of them may have
dangling references or cycles. Traversal uses pointer jumping. Each row represents a *segment* of
its chain, from its own ``node`` up to but not including ``next``. Each pass joins every segment to
its successors, so the number of passes is logarithmic in the length of the longest chain, and the
table never has more than one row per node. Finished chains are not materialized again.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    least,
    posexplode,
    try_sum,
    when,
    zeroifnull,
)

from fallow.operators.lookup import Lookup
from fallow.session import (
    mark_materialized,
    materialize,
    materialize_with_metrics,
    union_all,
)

# Combines the values of consecutive segments. Values past the end of the chain are null.
Merge = Callable[[list[Column]], Column]

# Broadcast joins run in a single stage, so chaining several per pass is cheap.
_SEGMENTS_PER_BROADCAST_PASS = 10


def total(parts: list[Column]) -> Column:
    """Sum the segment values, treating nulls as zero."""
    return reduce(operator.add, (zeroifnull(part) for part in parts))


def furthest(parts: list[Column]) -> Column:
    """Return the last non-null segment value."""
    return coalesce(*reversed(parts))


def follow_chains(
    links: DataFrame, aggregations: Mapping[str, Merge] | None = None
) -> DataFrame:
    """Resolve each node's chain to its terminal node.

    Args:
        links: One row per ``node``, with a nullable ``next`` node and the columns to aggregate.
        aggregations: Merge function for each column to aggregate along the chain.

    Returns:
        One row per node. ``state`` is 'complete' if the chain ends at a null, 'dangling' if it
        ends at an unknown node, and 'loop' otherwise. ``last`` is the chain's last known node and
        ``hops`` is the distance to it. Both are null for cycles, as are the aggregated columns.
    """
    aggregations = aggregations or {}
    merge_fns = {"last": furthest, "is_root": furthest, "length": total, **aggregations}
    segments = links.selectExpr(
        "node",
        "next",
        "node AS last",
        "next IS NULL AS is_root",
        "1L AS length",
        *aggregations,
    )
    is_finished = col("next").isNull()
    depth, finished = 1, []
    while True:
        all_segments = (
            mark_materialized(union_all([*finished, segments])) if finished else None
        )
        extended, factor = _extend_segments(segments, merge_fns, among=all_segments)
        depth *= factor
        segments, metrics = materialize_with_metrics(
            extended,
            walking=count("next"),
            longest=F.max(when(is_finished, col("length"))),
        )
        # A chain that terminates beyond the current depth has a suffix that terminates just within
        # it. If there is no such suffix, every unfinished chain leads into a cycle.
        if not metrics["walking"] or (metrics["longest"] or 0) < depth - 1:
            break
        finished.append(segments.filter(is_finished))
        segments = segments.filter(~is_finished)
    state = (
        when(~is_finished, "loop")
        .when(col("is_root"), "complete")
        .otherwise("dangling")
    )
    return union_all([*finished, segments]).select(
        "node",
        state.alias("state"),
        when(is_finished, col("length") - 1).alias("hops"),
        *(when(is_finished, col(name)).alias(name) for name in ("last", *aggregations)),
    )


def subtree_totals(links: DataFrame, measures: list[str]) -> DataFrame:
    """Sum ``measures`` over each node and all of its descendants.

    Each node is counted once. Every node on a cycle gets the total of all nodes that reach it.
    """
    sums = [try_sum(name).alias(name) for name in measures]
    state_aggs = [
        expr(f"max(IF(position = 0, {name}, NULL)) AS {name}")
        for name in ("next", "lowest")
    ]
    merge_fns = {
        "lowest": lambda parts: least(*parts),
        "starts": lambda parts: array(*parts),
    }
    links = materialize(links)
    segments = links.selectExpr("node", "next", "node AS lowest", *measures)
    depth, prev_active_count = 1, None
    while True:
        # Propagate each node's partial sums to the start node of each successor segment.
        extended, factor = _extend_segments(
            segments.withColumn("starts", col("node")), merge_fns, measures
        )
        depth *= factor
        contributions = extended.select(
            "*", posexplode("starts").alias("position", "receiver")
        )
        segments, metrics = materialize_with_metrics(
            contributions.filter("receiver IS NOT NULL")
            .groupBy(col("receiver").alias("node"))
            .agg(*state_aggs, *sums),
            walking=count("next"),
        )
        if not metrics["walking"]:
            return segments.select("node", *measures)
        if metrics["walking"] == prev_active_count and depth >= prev_active_count:
            return _correct_cycle_totals(links, segments, measures)
        prev_active_count = metrics["walking"]


def _correct_cycle_totals(
    links: DataFrame, segments: DataFrame, measures: list[str]
) -> DataFrame:
    """Recompute the totals for nodes on cycles, which the traversal overcounts.

    At this point every unfinished chain has entered its cycle, so the ``next`` values are exactly
    the cycle nodes. Each of them has traversed its whole cycle, so ``lowest`` identifies the cycle.
    """
    incoming_totals = (
        segments.filter("next IS NOT NULL")
        .select("node", "next")
        .join(links.select("node", *measures), "node")
        .groupBy(col("next").alias("node"))
        .agg(*(F.sum(name).alias(name) for name in measures))
        .join(segments.select("node", "lowest"), "node")
    )
    cycle_totals = incoming_totals.groupBy("lowest").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    cycle_nodes = Lookup(cycle_totals, "lowest").join(
        incoming_totals.select("node", "lowest"), "lowest"
    )
    non_cycle_nodes = segments.join(incoming_totals, "node", "left_anti")
    return non_cycle_nodes.select("node", *measures).unionByName(
        cycle_nodes.drop("lowest")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the endpoints of the edges ``(a, b)`` with the minimum node in their component.

    Each pass links every node to its lowest neighbour, contracts the resulting trees into their
    roots, and leaves the edges between trees for the next pass. Every two passes at least halve the
    node count. Returns ``node`` and ``component``; a node with no output row is its own label.
    """
    root_maps = []
    while True:
        ordered = edges.filter("a <> b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges, metrics = materialize_with_metrics(ordered.distinct(), edges=count("*"))
        if not metrics["edges"]:
            break
        parent_links = edges.groupBy(col("b").alias("node")).agg(
            F.min("a").alias("next")
        )
        trees = follow_chains(
            parent_links.withColumn("root", col("next")), {"root": furthest}
        )
        root_maps.append(Lookup(trees.select("node", "root"), "node"))
        edges = _map_to_roots(
            _map_to_roots(edges, "a", root_maps[-1]), "b", root_maps[-1]
        )

    labels = edges.selectExpr("a AS node", "b AS root")
    for i, root_map in enumerate(reversed(root_maps)):
        resolved = (
            _map_to_roots(root_map.frame, "root", Lookup(labels, "node"))
            if i
            else root_map.frame
        )
        labels = labels.unionByName(resolved)
    return labels.withColumnRenamed("root", "component")


def _map_to_roots(df: DataFrame, column: str, roots: Lookup) -> DataFrame:
    joined = roots.join(df, column, how="left", suffix="_found")
    return joined.withColumn(column, coalesce("root_found", column)).drop("root_found")


def _extend_segments(
    segments: DataFrame,
    merge_fns: Mapping[str, Merge],
    passthrough_cols: list[str] | None = None,
    among: DataFrame | None = None,
) -> tuple[DataFrame, int]:
    """Join each segment to its successors, returning the result and the number merged per row.

    Successors are looked up in ``segments`` by default. If that is only a subset, pass the full
    set of segments as ``among``.
    """
    all_segments = segments if among is None else among
    successors = Lookup(all_segments, "node", joins=_SEGMENTS_PER_BROADCAST_PASS - 1)
    factor = _SEGMENTS_PER_BROADCAST_PASS if successors.is_small else 2
    suffixes = ["", *(f"_{step}" for step in range(1, factor))]
    joined = successors.frame if among is None else segments
    for prev_suffix, suffix in zip(suffixes, suffixes[1:]):
        joined = successors.join(
            joined, f"next{prev_suffix}", how="left", suffix=suffix
        )
    merged_cols = [
        merge_fn([col(name + suffix) for suffix in suffixes]).alias(name)
        for name, merge_fn in merge_fns.items()
    ]
    next_node = col(f"next{suffixes[-1]}").alias("next")
    return (
        joined.select("node", next_node, *merged_cols, *(passthrough_cols or [])),
        factor,
    )
