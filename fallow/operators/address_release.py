"""Resolve addresses shared between accounts targeted for removal and retained accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    map_contains_key,
    map_from_entries,
    struct,
    when,
)

from fallow.operators.guards import address_references, address_uses
from fallow.operators.id_set import IdSet
from fallow.operators.lookup import Lookup
from fallow.session import materialize, union_all
from fallow.sources.schemas import ACCOUNTS, ADDRESSES
from fallow.sources.snapshot import Snapshot

CHANGED_COLUMNS = {
    ACCOUNTS: ("mailing_address", "billing_address"),
    ADDRESSES: ("usr", "replaces"),
}


def plan_release_changes(tables: Snapshot, targets: IdSet) -> DataFrame:
    """Plan the updates that release the shared addresses of ``targets``.

    Returns ``table_name``, ``row_id``, ``column_name``, ``old_value`` and ``new_value``. Each
    address is aggregated to its lowest retained user id before joining, so widely shared addresses
    do not cause skew.
    """
    new_owners = (
        address_uses(targets.exclude(tables[ACCOUNTS], "id"))
        .groupBy(col("address_id").alias("id"))
        .agg(F.min("user_id").alias("keeper"))
    )
    target_addresses = targets.keep(tables[ADDRESSES].select("id", "usr"), "usr")
    target_addresses = materialize(target_addresses.join(new_owners, "id", "left"))
    reassignments = target_addresses.filter("keeper IS NOT NULL").select(
        lit(ADDRESSES).alias("table_name"),
        col("id").alias("row_id"),
        lit("usr").alias("column_name"),
        col("usr").alias("old_value"),
        col("keeper").alias("new_value"),
    )

    addresses = apply_changes(tables[ADDRESSES], ADDRESSES, reassignments)
    refs = address_references(tables.with_tables({ADDRESSES: addresses}))
    is_account_ref = col("ref_table") == ACCOUNTS
    candidate_refs = targets.keep(refs.filter(is_account_ref), "ref_id").unionByName(
        refs.filter(~is_account_ref)
    )
    addresses_to_remove = Lookup(
        target_addresses.filter("keeper IS NULL").selectExpr("id", "usr AS leaver"),
        "id",
    )
    is_cross_account = ~col("leaver").eqNullSafe(col("referrer"))
    cleared_refs = (
        addresses_to_remove.join(candidate_refs, "address_id", how="left")
        .filter(is_cross_account & (is_account_ref | col("leaver").isNotNull()))
        .selectExpr(
            "ref_table AS table_name",
            "ref_id AS row_id",
            "ref_column AS column_name",
            "address_id AS old_value",
        )
    )
    return union_all([reassignments, cleared_refs])


def apply_changes(df: DataFrame, table: str, changes: DataFrame) -> DataFrame:
    """Apply the changes from :func:`plan_release_changes` for ``table``, preserving all rows."""
    entry = struct("column_name", "new_value")
    changes_by_row = (
        changes.filter(col("table_name") == table)
        .groupBy("row_id")
        .agg(map_from_entries(collect_list(entry)).alias("_new"))
    )
    updated_cols = {
        column: when(map_contains_key("_new", column), col("_new")[column]).otherwise(
            col(column)
        )
        for column in CHANGED_COLUMNS[table]
    }
    joined = Lookup(changes_by_row, "row_id").join(df, "id", how="left", unique=True)
    return joined.withColumns(updated_cols).drop("_new")
