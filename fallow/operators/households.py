"""Find groups of accounts connected by shared addresses.

The graph has one node per shared address and an edge wherever an account uses two of them.
Accounts are never joined pairwise, so an address with a million users is still a single node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, count, count_if

from fallow.operators.chains import connected_components
from fallow.operators.guards import address_uses
from fallow.operators.id_set import IdSet
from fallow.operators.lookup import Lookup
from fallow.session import materialize


def find_sharing_groups(accounts: DataFrame, target_ids: IdSet) -> DataFrame:
    """Return each address-sharing ``user_id`` with its group's lowest id, size and target count."""
    account_addresses = address_uses(accounts)
    shared_addresses = (
        account_addresses.groupBy("address_id")
        .count()
        .filter("count > 1")
        .select("address_id")
    )
    sharing_users = (
        IdSet(shared_addresses)
        .keep(account_addresses, "address_id")
        .groupBy("user_id")
        .agg(F.min("address_id").alias("a"), F.max("address_id").alias("b"))
    )
    sharing_users = materialize(
        target_ids.flag(sharing_users, {"user_id": "is_target"})
    )
    component_lookup = Lookup(
        connected_components(sharing_users.select("a", "b")), "node"
    )
    members = component_lookup.join(sharing_users, "a", how="left").select(
        "user_id", "is_target", coalesce("component", "a").alias("component")
    )
    group_stats = members.groupBy("component").agg(
        F.min("user_id").alias("group_id"),
        count("*").alias("group_size"),
        count_if("is_target").alias("group_targets"),
        bool_and("is_target").alias("all_targets"),
    )
    return (
        Lookup(group_stats, "component")
        .join(members, "component")
        .drop("is_target", "component")
    )
