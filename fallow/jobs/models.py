"""Decision-support models. Neither affects account eligibility."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    expr,
    floor,
    log10,
    sqrt,
    tanh,
    when,
    year,
)

from fallow.functions.dates import days_until
from fallow.operators.buckets import campaign_buckets
from fallow.operators.eligibility import get_activity_events
from fallow.operators.lookup import Lookup
from fallow.operators.review import memberships
from fallow.plans.learning import train_and_score
from fallow.settings import DEFAULT_CAMPAIGN, Campaign
from fallow.sources.run_folder import RunFolder
from fallow.sources.schemas import ACCOUNTS, BUCKETS, EVENTS, HOLDS, ITEMS, LOANS
from fallow.sources.snapshot import Snapshot, Source, open_snapshot


def return_risk_model(
    spark: SparkSession,
    source: Source,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    output: str | None = None,
) -> DataFrame:
    """Train a model to predict whether an inactive account will be used again.

    Features are each account's activity and age as of the default retention cutoff. The label,
    ``returned``, is whether the account was used after that cutoff. High scores among
    long-inactive accounts would mean that inactivity alone is an unsafe criterion.
    """
    tables = open_snapshot(spark, source, ACCOUNTS, LOANS, HOLDS)
    run = RunFolder.start(
        spark, output, "return_risk_model", source=tables, campaign=campaign
    )
    cutoff = campaign.cutoff(campaign.default_years)
    labeled_df = (
        _get_usage_as_of(tables, cutoff)
        .filter("uses > 0")
        .join(tables[ACCOUNTS].selectExpr("id AS user_id", "dob"), "user_id")
        .select(
            "user_id", col("used_later").alias("returned"), *_build_features(cutoff)
        )
    )
    return train_and_score(run, labeled_df, ["user_id"], "returned")


def review_keep_model(
    spark: SparkSession,
    source: Source,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    output: str | None = None,
) -> DataFrame:
    """Train a model to predict which bucket members libraries keep, to prioritize staff review.

    A member is labeled ``kept`` if the review removed it from its bucket. Features come from the
    bucket, the account and its activity; review events are used only for the labels.
    """
    tables = open_snapshot(
        spark, source, ACCOUNTS, LOANS, HOLDS, BUCKETS, ITEMS, EVENTS
    )
    run = RunFolder.start(
        spark, output, "review_keep_model", source=tables, campaign=campaign
    )
    owner_lookup = Lookup(
        campaign_buckets(tables, campaign).select("id", "owning_lib"), "id"
    )
    members = owner_lookup.join(
        memberships(tables, campaign).filter("member_before"), "bucket_id"
    )
    accounts = tables[ACCOUNTS].withColumnRenamed("id", "user_id")
    # An account appears at most once per bucket here, so the join on user_id is not skewed.
    labeled_df = (
        members.join(accounts, "user_id")
        .join(_get_usage_as_of(tables, campaign.as_of), "user_id", "left")
        .select(
            "bucket_id",
            "user_id",
            expr("NOT member_after AS kept"),
            expr("string(bucket_id) AS bucket"),
            expr("string(profile) AS profile"),
            expr("home_ou = owning_lib AS at_home"),
            "deleted",
            "active",
            _to_bounded_decades(days_until("create_date", campaign.as_of)).alias(
                "created"
            ),
            _to_bounded_decades(days_until("expire_date", campaign.as_of)).alias(
                "expired"
            ),
            *_build_features(campaign.as_of),
        )
    )
    return train_and_score(run, labeled_df, ["bucket_id", "user_id"], "kept")


def _get_usage_as_of(tables: Snapshot, as_of: datetime) -> DataFrame:
    """Aggregate each account's activity up to ``as_of`` and flag whether it was ``used_later``."""
    past_event_time = when(col("active_at") <= as_of, col("active_at"))
    return (
        get_activity_events(tables)
        .groupBy("user_id")
        .agg(
            count(past_event_time).alias("uses"),
            days_until(F.max(past_event_time), as_of).alias("idle_days"),
            days_until(F.min(past_event_time), as_of).alias("days_known"),
            bool_or(past_event_time.isNull()).alias("used_later"),
        )
    )


def _build_features(as_of: datetime) -> list[Column]:
    """Build features from :func:`_get_usage_as_of` and the birth date. Nulls contribute nothing."""
    age_in_decades = floor((as_of.year - year("dob")) / 10)
    return [
        col("idle_days").isNull().alias("never_used"),
        _to_bounded_decades(col("idle_days")).alias("idle"),
        sqrt(10 * _to_bounded_decades(col("idle_days"))).alias("root_idle_years"),
        _to_bounded_decades(col("days_known") - col("idle_days")).alias("time_in_use"),
        log10(col("uses") + 1).alias("log_uses"),
        age_in_decades.cast("string").alias("age"),
    ]


def _to_bounded_decades(days: Column) -> Column:
    """Convert days to decades, bounded with tanh so that a mistyped year cannot distort the fit."""
    return 3 * tanh(days / (3 * 3652.5))
