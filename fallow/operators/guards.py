"""Address guards that prevent an erasure from breaking another account's address references.

All accounts are evaluated against the same input, so the result is independent of erasure order.
The checks use two aggregations, by address and by account, and no join, so an address shared by
many accounts does not cause skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, explode, expr, lit, nullif, when

from fallow.operators.buckets import listed_users
from fallow.operators.id_set import IdSet
from fallow.operators.lookup import Lookup
from fallow.session import create_local_dataframe, union_all
from fallow.settings import Campaign
from fallow.sources.schemas import ACCOUNTS, ADDRESSES, get_schema_ddl
from fallow.sources.snapshot import Snapshot

MISSING = "missing"
SHARED_ADDRESS = "shared_address"
REFERENCED = "referenced"
PURGED = "purged"


def _used_addresses() -> list[Column]:
    """Return the mailing and billing address columns, with billing null if the two are equal."""
    return [col("mailing_address"), nullif("billing_address", "mailing_address")]


def address_uses(accounts: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per ``user_id`` and distinct ``address_id`` that the account references."""
    address_id = explode(array(*_used_addresses())).alias("address_id")
    account_addresses = accounts.select(
        col("id").alias("user_id"), address_id, *extra_columns
    )
    return account_addresses.filter("address_id IS NOT NULL")


def address_references(tables: Snapshot) -> DataFrame:
    """Return every reference to an ``address_id``, with its location and ``referrer`` account."""
    account_refs = (
        tables[ACCOUNTS]
        .unpivot(
            "id", ["mailing_address", "billing_address"], "ref_column", "address_id"
        )
        .selectExpr(
            "address_id",
            f"'{ACCOUNTS}' AS ref_table",
            "ref_column",
            "id AS ref_id",
            "id AS referrer",
        )
    )
    replacement_refs = tables[ADDRESSES].selectExpr(
        "replaces AS address_id",
        f"'{ADDRESSES}' AS ref_table",
        "'replaces' AS ref_column",
        "id AS ref_id",
        "usr AS referrer",
    )
    return account_refs.unionByName(replacement_refs).filter("address_id IS NOT NULL")


def foreign_address_references(tables: Snapshot, owner_ids: IdSet) -> DataFrame:
    """Return non-owner references to addresses of ``owner_ids``, with the owner as ``user_id``."""
    owned_addresses = owner_ids.keep(
        tables[ADDRESSES].selectExpr("id", "usr AS user_id"), "user_id"
    )
    references_df = Lookup(owned_addresses, "id").join(
        address_references(tables), "address_id"
    )
    return references_df.filter("referrer IS DISTINCT FROM user_id")


def compute_guard_flags(
    ids_df: DataFrame, accounts: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Compute ``has_profile``, ``shares_address`` and ``referenced`` per distinct ``user_id``.

    An account shares an address if it uses more addresses than it is the sole user of. It is
    referenced if an address it owns has a reference from anyone else.
    """
    address_dfs = [
        address_uses(accounts).selectExpr(
            "address_id", "user_id", "user_id AS referrer"
        ),
        addresses.filter("replaces IS NOT NULL").selectExpr(
            "replaces AS address_id", "usr AS referrer", "usr IS NULL AS ownerless"
        ),
        addresses.selectExpr("id AS address_id", "usr AS owner"),
    ]
    has_foreign_ref = "bool_or(ownerless) OR min(referrer) <> max(owner) OR max(referrer) <> max(owner)"
    # Each address decrements its sole user's address count and may block its owner.
    by_address = (
        union_all(address_dfs)
        .groupBy("address_id")
        .agg(
            expr("IF(count(user_id) = 1, max(user_id), NULL) AS sole_user"),
            expr(f"IF({has_foreign_ref}, max(owner), NULL) AS blocked_owner"),
        )
        .selectExpr("stack(2, sole_user, -1, false, blocked_owner, 0, true)")
        .toDF("user_id", "used", "blocked")
    )
    address_count = sum(
        address.isNotNull().cast("int") for address in _used_addresses()
    )
    by_account = accounts.select(
        col("id").alias("user_id"), address_count.alias("used"), "profile"
    )
    return (
        union_all(
            [by_address, by_account, ids_df.selectExpr("user_id", "true AS listed")]
        )
        .filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            expr("count(profile) > 0 AS has_profile"),
            expr("sum(used) > 0 AS shares_address"),
            expr("count_if(blocked) > 0 AS referenced"),
            expr("bool_or(listed) AS listed"),
        )
        .filter("listed")
        .drop("listed")
    )


def exclude_address_sharers(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Drop rows whose ``user_id`` shares an address. Null and unknown users are kept."""
    empty_addresses = create_local_dataframe(
        df.sparkSession, [], get_schema_ddl(ADDRESSES)
    )
    sharing_users = (
        compute_guard_flags(df, accounts, empty_addresses)
        .filter("shares_address")
        .select("user_id")
    )
    return IdSet(sharing_users).exclude(df, "user_id")


def resolve_targets(ids_df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the erasure targets: accounts in ``ids_df`` that exist and have a profile."""
    requested_ids = ids_df.selectExpr("user_id AS id")
    return accounts.filter("profile IS NOT NULL").join(requested_ids, "id", "left_semi")


def screen_accounts(
    ids_df: DataFrame, tables: Snapshot, guard_sharing: bool = True
) -> DataFrame:
    """Return the expected erasure ``status`` for each distinct ``user_id``."""
    status = (
        when(~col("has_profile"), MISSING)
        .when(col("shares_address") & lit(guard_sharing), SHARED_ADDRESS)
        .when(col("referenced"), REFERENCED)
        .otherwise(PURGED)
    )
    guard_flags = compute_guard_flags(ids_df, tables[ACCOUNTS], tables[ADDRESSES])
    return guard_flags.select("user_id", status.alias("status"))


def bucket_outcomes(tables: Snapshot, campaign: Campaign) -> DataFrame:
    """Return the erasure status of every member of the campaign buckets."""
    return screen_accounts(listed_users(tables, campaign), tables)


def purged_accounts(outcomes: DataFrame) -> IdSet:
    return IdSet(outcomes.filter(col("status") == PURGED).select("user_id"))


def count_outcomes(outcomes: DataFrame) -> DataFrame:
    """Return a single row with the counts of purged, blocked and missing accounts."""
    status = col("status")
    return outcomes.agg(
        count_if(status == PURGED).alias("total_purged"),
        count_if(status.isin(SHARED_ADDRESS, REFERENCED)).alias("total_blocked"),
        count_if(status == MISSING).alias("total_missing"),
    )
