"""Jobs that stage eligible accounts in review buckets, and inspect and drop those buckets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, count, count_distinct

from fallow.operators import buckets
from fallow.operators.eligibility import assessed_candidates
from fallow.operators.lookup import Lookup
from fallow.operators.ordering import sort_with_salt
from fallow.plans.campaign import PLACEMENTS, stage
from fallow.settings import DEFAULT_CAMPAIGN, Campaign
from fallow.sources.run_folder import RunFolder
from fallow.sources.schemas import ACCOUNTS, BUCKETS, ITEMS, SELECTION_TABLES, UNITS
from fallow.sources.snapshot import Source, open_snapshot


def stage_buckets(
    spark: SparkSession,
    source: Source,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    output: str | None = None,
) -> DataFrame:
    """Merge the eligible accounts into one review bucket per library.

    Existing buckets and members are reused, so staging is idempotent. Writes the updated bucket
    and item tables, and records libraries whose bucket is ambiguous or cannot be named in
    ``unplaced_libraries``. Returns each account's bucket assignment.
    """
    tables = open_snapshot(spark, source, *SELECTION_TABLES, BUCKETS, ITEMS)
    run = RunFolder.start(
        spark, output, "stage_buckets", source=tables, campaign=campaign
    )
    stage(run, tables, campaign)
    return run.read(PLACEMENTS)


def bucket_directory(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """List the campaign buckets, sorted by library name, for the campaign announcement."""
    return buckets.list_library_buckets(
        open_snapshot(spark, source, UNITS, BUCKETS), campaign
    )


def bucket_members(
    spark: SparkSession, source: Source, bucket_id: int = 692
) -> DataFrame:
    """List one bucket's items, sorted by account ID, for its library to review."""
    tables = open_snapshot(spark, source, BUCKETS, ITEMS)
    bucket = tables[BUCKETS].filter(col("id") == bucket_id)
    members = (
        tables[ITEMS]
        .filter((col("bucket") == bucket_id) & bucket.exists())
        .select(
            col("bucket").alias("bucket_id"),
            bucket.select("name").scalar().alias("bucket_name"),
            col("target_user").alias("user_id"),
        )
    )
    return sort_with_salt(members, asc_nulls_last("user_id"))


def count_bucketed_users(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Count the distinct accounts across all campaign buckets."""
    items = buckets.campaign_items(
        open_snapshot(spark, source, BUCKETS, ITEMS), campaign
    )
    return items.agg(count_distinct("user_id").alias("total_users"))


def bucket_reconciliation(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Reconcile the buckets with current eligibility to find wrongly staged or missing accounts.

    Erasure relies on bucket membership, so this is the last chance to detect stale buckets.
    """
    tables = open_snapshot(spark, source, *SELECTION_TABLES, BUCKETS, ITEMS)
    owners = Lookup(
        buckets.campaign_buckets(tables, campaign).select("id", "owning_lib"), "id"
    )
    items = tables[ITEMS].selectExpr("bucket", "target_user AS user_id").dropna()
    members = owners.join(items, "bucket").distinct()
    bucket_counts = members.groupBy("user_id").agg(count("*").alias("buckets"))
    bucket_libraries = members.selectExpr(
        "user_id", "owning_lib AS home_ou", "true AS at_home"
    ).distinct()
    accounts = tables[ACCOUNTS].selectExpr("id AS user_id", "home_ou", "true AS known")
    candidates = assessed_candidates(tables, campaign).selectExpr(
        "patron_id AS user_id", "eligible"
    )
    finding_expr = """
        CASE WHEN buckets IS NULL THEN 'not_staged'
             WHEN eligible THEN 'confirmed'
             WHEN known IS NULL THEN 'unknown_account'
             WHEN eligible IS NULL THEN 'not_candidate'
             ELSE 'held_back'
        END AS finding
    """
    return (
        bucket_counts.join(candidates, "user_id", "full")
        .filter("buckets IS NOT NULL OR eligible")
        .join(accounts, "user_id", "left")
        .join(bucket_libraries, ["user_id", "home_ou"], "left")
        .selectExpr(
            "user_id",
            "zeroifnull(buckets) AS buckets",
            finding_expr,
            "at_home IS TRUE AS in_home_bucket",
        )
    )


def drop_buckets(
    spark: SparkSession,
    source: Source,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    output: str | None = None,
) -> DataFrame:
    """Close a campaign by writing the bucket and item tables without its buckets and their items.

    Returns the remaining buckets with their item counts.
    """
    tables = open_snapshot(spark, source, BUCKETS, ITEMS)
    run = RunFolder.start(
        spark, output, "drop_buckets", source=tables, campaign=campaign
    )
    remaining = buckets.drop_campaign_buckets(tables, campaign)
    stored = run.store_all(
        {BUCKETS: lambda: remaining[BUCKETS], ITEMS: lambda: remaining[ITEMS]}
    )
    run.mark_complete()
    item_counts = (
        stored[ITEMS]
        .groupBy(col("bucket").alias("id"))
        .agg(count("*").alias("item_count"))
    )
    return stored[BUCKETS].join(item_counts, "id", "left").fillna(0, ["item_count"])
