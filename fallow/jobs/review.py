"""Jobs for the review stage, where each library removes accounts to retain from its bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit, when, xxhash64

from fallow.operators import buckets, review
from fallow.operators.id_set import IdSet
from fallow.operators.ordering import top_n_per_group
from fallow.plans import campaign as stages
from fallow.settings import DEFAULT_CAMPAIGN, Campaign
from fallow.sources.run_folder import RunFolder
from fallow.sources.schemas import BUCKETS, EVENTS, ITEMS
from fallow.sources.snapshot import Source, open_snapshot


def apply_review(
    spark: SparkSession,
    source: Source,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    output: str | None = None,
) -> DataFrame:
    """Merge the libraries' removals and additions into the item table, then write and return it.

    For each campaign bucket and account, the latest edit before the deadline is applied. Events
    that cannot be applied are written to ``quarantine``.
    """
    tables = open_snapshot(spark, source, BUCKETS, ITEMS, EVENTS)
    run = RunFolder.start(
        spark, output, "apply_review", source=tables, campaign=campaign
    )
    return stages.apply_review(run, tables, campaign)[ITEMS]


def review_progress(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Report the membership changes and number of reviewers for each campaign bucket."""
    tables = open_snapshot(spark, source, BUCKETS, ITEMS, EVENTS)
    was_member = col("member_before")
    is_member = col("member_after")
    changes = (
        review.memberships(tables, campaign)
        .groupBy("bucket_id")
        .agg(
            count_if(was_member).alias("members_before"),
            count_if(was_member & ~is_member).alias("removed"),
            count_if(is_member & ~was_member).alias("added"),
            count_if(is_member).alias("members_after"),
        )
    )
    is_on_time = review.in_time(campaign)
    edits = (
        review.valid_events(tables[EVENTS])
        .groupBy("bucket_id")
        .agg(
            count_distinct(when(is_on_time, col("staff"))).alias("reviewers"),
            F.max(when(is_on_time, col("event_time"))).alias("last_edit"),
            count_distinct(when(~is_on_time, col("event_id"))).alias("late_edits"),
        )
    )
    bucket_ids = buckets.campaign_buckets(tables, campaign).selectExpr(
        "id AS bucket_id"
    )
    return (
        bucket_ids.join(changes, "bucket_id", "left")
        .join(edits, "bucket_id", "left")
        .fillna(0)
    )


def ineffective_opt_outs(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Find accounts that a library opted out but that are still listed for erasure.

    The ``reason`` is 'other_bucket' (listed in another bucket), 'put_back' (re-added) or
    'too_late' (the removal missed the deadline).
    """
    members = review.memberships(
        open_snapshot(spark, source, BUCKETS, ITEMS, EVENTS), campaign
    )
    listed_ids = IdSet(members.filter("member_after").select("user_id").distinct())
    reason = (
        when(~col("member_after"), "other_bucket")
        .when(col("first_removal") < campaign.review_deadline, "put_back")
        .otherwise("too_late")
    )
    ineffective_df = listed_ids.keep(
        members.filter("last_removal IS NOT NULL"), "user_id"
    )
    return ineffective_df.select(
        *review.MEMBERSHIP_KEY, "last_removal", reason.alias("reason")
    )


def review_sample(
    spark: SparkSession,
    source: Source,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    size: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Draw a random sample of each campaign bucket's members for a spot check.

    Members are ranked by a seeded hash, so the same seed always gives the same sample.
    """
    members = buckets.campaign_members(
        open_snapshot(spark, source, BUCKETS, ITEMS), campaign
    )
    hashed_df = members.withColumn("lot", xxhash64(lit(seed), "bucket_id", "user_id"))
    sample = top_n_per_group(
        hashed_df, ["bucket_id"], ["lot", "user_id"], size, row_id="user_id"
    )
    return sample.selectExpr(
        "bucket_id", "position AS draw", "user_id", "group_size AS members"
    )
