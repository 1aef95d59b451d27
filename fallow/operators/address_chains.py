"""Resolve address replacement chains and count the distinct accounts in each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    flatten,
    inline,
    lit,
    struct,
    when,
)

from fallow.operators.chains import follow_chains, total
from fallow.operators.id_set import IdSet
from fallow.operators.ordering import add_running_total
from fallow.session import materialize

MAX_TRACKED_OWNERS = 64


def resolve_replacement_chains(
    addresses: DataFrame, max_tracked_owners: int = MAX_TRACKED_OWNERS
) -> DataFrame:
    """Return the chain state, origin, hops and distinct owner count for each replacement address.

    Up to ``max_tracked_owners`` owners are collected in an array during traversal. Chains with more
    fall back to :func:`count_distinct_owners`, which is slower but does not collect owners.
    """
    links = addresses.selectExpr("id AS node", "replaces AS next", "usr AS owner")
    replacements = links.filter("next IS NOT NULL")
    replaced = replacements.selectExpr("next AS node").distinct()
    links = replacements.unionByName(
        links.filter("next IS NULL").join(replaced, "node", "left_semi")
    )

    def merge_owners(parts: list[Column]) -> Column:
        owners = array_distinct(flatten(array_compact(array(*parts))))
        return F.slice(
            owners, 1, max_tracked_owners + 1
        )  # The extra element signals overflow.

    links_with_owners = links.withColumn("owners", array_compact(array("owner")))
    chains = follow_chains(materialize(links_with_owners), {"owners": merge_owners})
    chains = chains.withColumn("owners", array_size("owners"))

    overflowed = chains.filter(col("owners") > max_tracked_owners)
    if not overflowed.isEmpty():
        chains_to_recount = IdSet(overflowed.select("last").distinct()).keep(
            chains, "last"
        )
        forest = chains_to_recount.join(links, "node").selectExpr(
            "node", "CASE WHEN node <> last THEN next END AS next", "owner"
        )
        exact_counts = count_distinct_owners(forest).withColumnRenamed(
            "owners", "exact"
        )
        chains = chains.join(exact_counts, "node", "left")
        chains = chains.withColumn("owners", coalesce("exact", "owners"))

    return chains.filter("state <> 'complete' OR hops > 0").selectExpr(
        "node AS address_id",
        "state",
        "last AS origin_id",
        "int(hops) AS hops",
        "int(owners) AS owners",
    )


def count_distinct_owners(forest: DataFrame) -> DataFrame:
    """Count the distinct ``owner`` values from each ``node`` up to its root, in linear space.

    In an Euler tour, the nodes entered but not yet exited are the current node's ancestors. A node
    adds a new owner to its path if no other node with that owner is open when it is entered.
    """
    forest = materialize(forest)
    tour = follow_chains(_build_euler_tour(forest)).selectExpr(
        "node.id AS node", "node.enters", "last.id AS root", "-hops AS time"
    )
    visits = tour.join(forest.filter("owner IS NOT NULL"), "node")
    delta = when(col("enters"), 1).otherwise(-1)
    open_counts = add_running_total(
        materialize(visits), ["root", "owner"], ["time"], delta, "open_nodes"
    )
    first_occurrences = open_counts.filter("enters AND open_nodes = 1").selectExpr(
        "node", "1L AS owners"
    )
    owner_counts = follow_chains(
        forest.join(first_occurrences, "node", "left"), {"owners": total}
    )
    return owner_counts.select("node", "owners")


def _build_euler_tour(forest: DataFrame) -> DataFrame:
    """Build each tree's Euler tour as a linked list of node entry and exit steps."""
    children = forest.filter("next IS NOT NULL").selectExpr("node", "next AS parent")
    children = materialize(
        add_running_total(children, ["parent"], ["node"], lit(1), "place")
    )
    first_children = children.filter("place = 1").selectExpr(
        "parent AS node", "node AS child"
    )
    next_siblings = children.selectExpr(
        "parent", "place - 1 AS place", "node AS sibling"
    )
    adjacency = (
        forest.select("node")
        .join(children.join(next_siblings, ["parent", "place"], "left"), "node", "left")
        .join(first_children, "node", "left")
    )

    def make_step(column: str, is_entry: bool) -> Column:
        fields = struct(col(column).alias("id"), lit(is_entry).alias("enters"))
        return when(col(column).isNotNull(), fields)

    after_entry = coalesce(make_step("child", True), make_step("node", False))
    after_exit = coalesce(make_step("sibling", True), make_step("parent", False))
    entry_link = struct(
        make_step("node", True).alias("node"), after_entry.alias("next")
    )
    exit_link = struct(make_step("node", False).alias("node"), after_exit.alias("next"))
    return adjacency.select(inline(array(entry_link, exit_link)))
