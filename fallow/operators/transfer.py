"""Generate unique names for the lists, folders and queues transferred to the heir.

A transferred object is renamed to ``<name> (<old owner>)``, padded with the fewest trailing spaces
that make the name unique among the heir's objects. Collisions are resolved in ID order.

This does not require row-by-row processing. The new name ends in a parenthesis, so it can only
collide with the same base name plus padding. Within each base name group, the nth transferred
object gets the nth padding length that the heir does not already use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, count, length, lit, repeat, rtrim, when

from fallow.operators.heirs import HeirMapping
from fallow.operators.id_set import IdSet
from fallow.operators.ordering import has_oversized_group, add_running_total
from fallow.session import materialize_with_metrics


def transferred_name(owner_column: str, padding: Column | None = None) -> Column:
    """Return the new name of a transferred object. A null name stays null."""
    base_name = concat("name", lit(" ("), owner_column, lit(")"))
    return (
        base_name if padding is None else concat(base_name, repeat(lit(" "), padding))
    )


def compute_name_padding(
    objects: DataFrame,
    owner_column: str,
    targets: IdSet,
    heir: int | HeirMapping,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return ``scope``, ``id`` and the number of ``spaces`` for transferred objects needing padding.

    Names must be unique within each group defined by the ``scope`` columns.
    """
    group_key = [*scope, "holder", "base"]
    named = objects.filter("name IS NOT NULL").select(
        *scope, "id", owner_column, "name"
    )
    is_transferred = col("moves")
    name = col("name")
    may_collide = rtrim(name).endswith(")")
    if isinstance(heir, HeirMapping):
        named = heir.attach(named, {owner_column: "heir"}).withColumn(
            "moves", col("heir").isNotNull()
        )
    else:
        named = targets.flag(named, {owner_column: "moves"}).withColumn(
            "heir", lit(heir)
        )
        may_collide &= col(owner_column) == heir
    # The heir may have duplicate names, so null out those rows' IDs to let distinct() deduplicate.
    candidates = named.filter(is_transferred | may_collide).select(
        *scope,
        when(is_transferred, col("heir")).otherwise(col(owner_column)).alias("holder"),
        when(is_transferred, transferred_name(owner_column))
        .otherwise(rtrim(name))
        .alias("base"),
        when(is_transferred, col("id")).alias("id"),
        when(~is_transferred, length(name) - length(rtrim(name))).alias("taken"),
        is_transferred,
    )
    deduplicated, metrics = materialize_with_metrics(
        candidates.distinct(), rows=count("*")
    )
    is_skewed = has_oversized_group(deduplicated, group_key, at_most=metrics["rows"])

    # "slot" is a 0-based index into the unused padding lengths. For a transferred object it is the
    # object's rank. For an existing name it is the number of unused lengths below its own padding.
    ranked = add_running_total(
        deduplicated, [*group_key, "moves"], ["id", "taken"], lit(1), "place", is_skewed
    )
    rank = col("place") - 1
    slots = ranked.withColumn(
        "slot", when(is_transferred, rank).otherwise(col("taken") - rank)
    )
    with_offsets = add_running_total(
        slots,
        group_key,
        ["slot", "moves", "taken"],
        (~is_transferred).cast("int"),
        "held_before",
        is_skewed,
    )
    padding = (col("slot") + col("held_before")).cast("int").alias("spaces")
    return (
        with_offsets.filter("moves").select(*scope, "id", padding).filter("spaces > 0")
    )
