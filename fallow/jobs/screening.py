"""Read-only jobs that report which accounts can be erased and which addresses block the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from fallow.operators import buckets, guards
from fallow.operators.address_chains import resolve_replacement_chains
from fallow.operators.households import find_sharing_groups
from fallow.operators.id_set import IdSet
from fallow.operators.lookup import Lookup
from fallow.operators.retries import compute_erase_attempts
from fallow.settings import DEFAULT_CAMPAIGN, Campaign
from fallow.sources.schemas import ACCOUNTS, ADDRESSES, BUCKETS, ITEMS
from fallow.sources.snapshot import Source, open_snapshot

_GUARD_TABLES = (ACCOUNTS, ADDRESSES, BUCKETS, ITEMS)


def dry_run(
    spark: SparkSession,
    source: Source,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    ids: DataFrame | None = None,
) -> DataFrame:
    """Report whether erasing each account in isolation would succeed.

    Checks the ``user_id`` values of ``ids``, defaulting to the bucket members. An erasure fails
    if the account is 'missing', or if one of its addresses is still 'referenced'. Sharing an
    address does not by itself cause a failure, so that guard is not applied.
    """
    tables = open_snapshot(spark, source, *_GUARD_TABLES)
    user_ids = (
        buckets.listed_users(tables, campaign)
        if ids is None
        else buckets.distinct_ids(ids)
    )
    return guards.screen_accounts(user_ids, tables, guard_sharing=False)


def purge_summary(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Count the erased, blocked and missing accounts for the campaign's closing notice."""
    tables = open_snapshot(spark, source, *_GUARD_TABLES)
    return guards.count_outcomes(guards.bucket_outcomes(tables, campaign))


def bucket_residue(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Count the items remaining in each campaign bucket after the erasure."""
    tables = open_snapshot(spark, source, *_GUARD_TABLES)
    purged = guards.purged_accounts(guards.bucket_outcomes(tables, campaign))
    items = buckets.campaign_items(tables, campaign).filter("user_id IS NOT NULL")
    counts = (
        purged.flag(items, {"user_id": "erased"})
        .groupBy("bucket_id")
        .agg(
            count("*").alias("items_before"),
            count_if(~col("erased")).alias("remaining"),
        )
    )
    buckets_df = buckets.campaign_buckets(tables, campaign)
    bucket_names = buckets_df.selectExpr("id AS bucket_id", "name AS bucket_name")
    return bucket_names.join(counts, "bucket_id", "left").fillna(0)


def shared_address_blocks(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """List the shared addresses that block bucket members, with a summary of their other users."""
    tables = open_snapshot(spark, source, ACCOUNTS, BUCKETS, ITEMS)
    accounts = buckets.bucket_targets(tables, campaign).flag(
        tables[ACCOUNTS], {"id": "is_target"}
    )
    address_uses = guards.address_uses(accounts, "is_target")
    blocking_addresses = (
        address_uses.groupBy("address_id")
        .agg(
            (count("*") - 1).alias("other_accounts"),
            (count_if("is_target") - 1).alias("other_targets"),
            F.min("user_id").alias("lowest"),
            expr("min(user_id) FILTER (WHERE is_target) AS lowest_target"),
        )
        .filter("other_accounts > 0 AND other_targets >= 0")
    )
    # Pair each user only with the address's minimum user id, in both directions. This is enough
    # to find the lowest other user id for each target.
    user_pairs_expr = """inline(array(
        IF(is_target, struct(user_id AS target, lowest AS other), NULL),
        IF(lowest = lowest_target, struct(lowest AS target, user_id AS other), NULL)
    ))"""
    address_columns = ["address_id", "other_accounts", "other_targets"]
    return (
        Lookup(blocking_addresses, "address_id")
        .join(address_uses, "address_id")
        .selectExpr(*address_columns, user_pairs_expr)
        .filter("target <> other")
        .groupBy(col("target").alias("user_id"), *address_columns)
        .agg(F.min("other").alias("first_other"))
    )


def reference_conflicts(
    spark: SparkSession,
    source: Source,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    ids: DataFrame | None = None,
) -> DataFrame:
    """List the foreign key references that would break if the accounts' addresses were deleted.

    Checks the ``user_id`` values of ``ids``, defaulting to the bucket members.
    """
    tables = open_snapshot(spark, source, *_GUARD_TABLES)
    references = guards.foreign_address_references(
        tables, IdSet(buckets.target_ids(tables, campaign, ids))
    )
    return references.select(
        "user_id", "address_id", "ref_table", "ref_column", "ref_id"
    )


def purge_retry_rounds(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Compute the attempt on which each erasure succeeds when failures are retried.

    An erasure succeeds once all other accounts that reference the account's addresses have been
    erased. The attempt is null if that never happens.
    """
    tables = open_snapshot(spark, source, *_GUARD_TABLES)
    attempts = compute_erase_attempts(tables, guards.bucket_outcomes(tables, campaign))
    return attempts.selectExpr("user_id", "int(attempt) AS erase_round")


def address_sharing_groups(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Find the connected components of accounts linked by shared addresses.

    The guard blocks every account in such a component. A component that consists only of bucket
    members could be erased as a whole.
    """
    tables = open_snapshot(spark, source, ACCOUNTS, BUCKETS, ITEMS)
    return find_sharing_groups(
        tables[ACCOUNTS], buckets.bucket_targets(tables, campaign)
    )


def address_replacement_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each address's chain of ``replaces`` references.

    Cross-account links, dangling references and cycles in a chain hinder address deletion.
    """
    return resolve_replacement_chains(open_snapshot(spark, source)[ADDRESSES])
