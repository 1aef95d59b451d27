"""Compute the attempt on which each blocked erasure would succeed if failures were retried.

An account can be erased one attempt after its last blocker. This is a longest-path problem on a
graph that may contain cycles. Each dependency (a row in ``waits``) encodes the constraint
``attempt(node) >= attempt(blocker) + gap``, where a null blocker represents attempt 0. Accounts
with at most one blocker form chains, which pointer jumping collapses regardless of length. Accounts
with multiple blockers need further iterations. Each iteration replaces their blockers with those
blockers' own dependencies, doubling the look-ahead distance, as long as the deduplicated result
stays within a size limit. Beyond that limit, they advance as their blockers are resolved. Resolved
accounts are excluded from later iterations.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    lit,
    struct,
    when,
    zeroifnull,
)

from fallow.operators.chains import follow_chains, furthest
from fallow.operators.guards import (
    PURGED,
    REFERENCED,
    bucket_outcomes,
    foreign_address_references,
)
from fallow.operators.id_set import IdSet
from fallow.operators.lookup import Lookup
from fallow.session import (
    mark_materialized,
    materialize,
    materialize_with_metrics,
    union_all,
)
from fallow.settings import Campaign
from fallow.sources.snapshot import Snapshot

# Look-ahead expands the dependencies by at most this factor, or to at most this many rows.
_LEAST_WIDTH_LIMIT = 32
_LOOK_AHEAD_ROWS = 20_000_000


def compute_erase_attempts(tables: Snapshot, outcomes: DataFrame) -> DataFrame:
    """Return the ``attempt`` per ``user_id`` passing the sharing guard, or null if never erased."""
    candidates = materialize(outcomes.filter(col("status").isin(PURGED, REFERENCED)))
    blocked_ids = IdSet(
        candidates.filter(col("status") == REFERENCED).select("user_id")
    )
    # An address without an owner is never erased, so model it as a self-dependency.
    blocks = foreign_address_references(tables, blocked_ids).selectExpr(
        "user_id AS node", "coalesce(referrer, user_id) AS blocker"
    )
    attempts = compute_attempt_numbers(candidates.selectExpr("user_id AS node"), blocks)
    return attempts.withColumnRenamed("node", "user_id")


def outcomes_with_retries(tables: Snapshot, campaign: Campaign) -> DataFrame:
    """Return each bucket member's ``status`` and ``attempt`` once retries stop making progress."""
    outcomes = materialize(bucket_outcomes(tables, campaign))
    status = when(col("attempt").isNotNull(), PURGED).otherwise(col("status"))
    with_attempts = outcomes.join(
        compute_erase_attempts(tables, outcomes), "user_id", "left"
    )
    return with_attempts.withColumn("status", status)


def compute_attempt_numbers(nodes: DataFrame, blocks: DataFrame) -> DataFrame:
    """Compute each node's ``attempt``: 1 if unblocked, otherwise its blockers' maximum plus 1.

    The attempt is null for a node that depends, directly or transitively, on a cycle or an unknown
    node.
    """
    # Gaps in a cycle double on every iteration, so use floating point to avoid integer overflow.
    waits = union_all([nodes, blocks]).withColumn("gap", lit(1.0))
    resolved_dfs = []
    while True:
        waits = materialize(_deduplicate_dependencies(waits))
        summary, metrics = materialize_with_metrics(
            _summarize(waits),
            forks=expr("count_if(blockers > 1)"),
            waits=F.sum("blockers"),
        )
        chain_nodes = summary.filter("blockers <= 1")
        chains = follow_chains(
            chain_nodes, {"wait": _merge_consecutive_dependencies, "blocker": furthest}
        )
        complete_chains = chains.filter("state = 'complete'")
        resolved_dfs.append(
            complete_chains.selectExpr("node", "bigint(wait.floor) AS attempt")
        )
        # If an iteration resolves no nodes, the rest all depend on a cycle or an unknown node.
        if not metrics["forks"] or complete_chains.isEmpty():
            return nodes.join(union_all(resolved_dfs), "node", "left")
        max_blockers = max(_LEAST_WIDTH_LIMIT, _LOOK_AHEAD_ROWS // metrics["waits"])
        waits = _expand_dependencies(
            _collapse_chains(waits, summary, chains), max_blockers
        )


def _deduplicate_dependencies(waits: DataFrame) -> DataFrame:
    return waits.groupBy("node", "blocker").agg(F.max("gap").alias("gap"))


def _summarize(waits: DataFrame) -> DataFrame:
    """Aggregate the dependencies to one row per node.

    For a node with a single blocker, ``attempt = max(floor, attempt(next) + gap)``.
    """
    return waits.groupBy("node").agg(
        count("blocker").alias("blockers"),
        F.max("blocker").alias("next"),
        F.max("blocker").alias("blocker"),
        struct(
            expr("max(gap) FILTER (WHERE blocker IS NULL) AS floor"),
            expr("max(gap) FILTER (WHERE blocker IS NOT NULL) AS gap"),
        ).alias("wait"),
    )


def _merge_consecutive_dependencies(waits: list[Column]) -> Column:
    """Merge the dependencies of consecutive chain segments into a single dependency."""
    gaps = list(accumulate((zeroifnull(wait["gap"]) for wait in waits), initial=lit(0)))
    floor = greatest(*(gap + wait["floor"] for gap, wait in zip(gaps, waits)))
    return struct(floor.alias("floor"), gaps[-1].alias("gap"))


def _collapse_chains(
    waits: DataFrame, summary: DataFrame, chains: DataFrame
) -> DataFrame:
    """Return the dependencies of unresolved nodes, with resolved blockers folded into ``gap``.

    Each node in a chain is rewritten to depend directly on the chain's terminal blocker. Nodes that
    lead into a cycle have their dependencies dropped, so later iterations treat them as unknown.
    """
    resolved = chains.filter("state = 'complete'").selectExpr(
        "node", "wait.floor AS attempt"
    )
    fork_deps = IdSet(summary.filter("blockers > 1").select("node")).keep(waits, "node")
    fork_deps = Lookup(resolved, "node").join(fork_deps, "blocker", how="left")
    fork_deps = fork_deps.selectExpr(
        "node",
        "IF(attempt IS NULL, blocker, NULL) AS blocker",
        "gap + zeroifnull(attempt) AS gap",
    )
    dangling_chains = chains.filter("state = 'dangling'")
    lower_bounds = dangling_chains.selectExpr("node", "wait.floor AS gap")
    terminal_deps = dangling_chains.select("node", "blocker", "wait.gap")
    return materialize(
        union_all([_deduplicate_dependencies(fork_deps), lower_bounds, terminal_deps])
    )


def _expand_dependencies(waits: DataFrame, max_blockers: int) -> DataFrame:
    """Replace each blocker with its own dependencies.

    Blockers with more than ``max_blockers`` blockers of their own are not expanded. If a node would
    exceed that limit, only the blockers that cannot increase its blocker count are expanded.
    """

    def count_blockers(deps: DataFrame) -> DataFrame:
        return deps.groupBy("node").agg(count("blocker").alias("width"))

    def expand_blockers(deps: DataFrame, limit: int) -> DataFrame:
        blocker_deps = Lookup(
            mark_materialized(with_counts.filter(col("width") <= limit)), "node"
        )
        return blocker_deps.join(
            deps, "blocker", how="left", suffix="_ahead"
        ).selectExpr(
            "node",
            "IF(gap_ahead IS NULL, blocker, blocker_ahead) AS blocker",
            "gap + zeroifnull(gap_ahead) AS gap",
        )

    with_counts = materialize(Lookup(count_blockers(waits), "node").join(waits, "node"))
    expanded = materialize(
        _deduplicate_dependencies(expand_blockers(with_counts, max_blockers))
    )
    over_limit = IdSet(
        count_blockers(expanded).filter(col("width") > max_blockers).select("node")
    )
    partially_expanded = expand_blockers(over_limit.keep(with_counts, "node"), 1)
    return over_limit.exclude(expanded, "node").unionByName(partially_expanded)
