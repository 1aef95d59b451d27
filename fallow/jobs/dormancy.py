"""Account inactivity and reactivation statistics for choosing a retention period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    lag,
    percentile_approx,
    product,
)

from fallow.functions.dates import days_until, utc_year
from fallow.operators.eligibility import get_activity_events
from fallow.settings import DEFAULT_CAMPAIGN, Campaign
from fallow.sources.schemas import ACCOUNTS, HOLDS, LOANS, UNITS
from fallow.sources.snapshot import Snapshot, Source, open_snapshot

_QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}


def return_after_dormancy(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Measure how often accounts become active again, by years of inactivity.

    Every day of activity starts an idle period. ``still_idle`` is the Kaplan-Meier estimate of the
    fraction of idle periods that last longer than ``idle_years``.
    """
    tables = open_snapshot(spark, source, LOANS, HOLDS)
    # Deduplicate to one row per account and day to bound the window size for very active accounts.
    activity_days = (
        get_activity_events(tables)
        .select("user_id", days_until("active_at", campaign.as_of).alias("days_ago"))
        .filter("days_ago >= 0")
        .distinct()
    )
    next_visit = lag("days_ago").over(Window.partitionBy("user_id").orderBy("days_ago"))
    counts_by_duration = (
        activity_days.withColumn("next_visit", next_visit)
        .groupBy(
            expr("int((days_ago - zeroifnull(next_visit)) div 365)").alias("idle_years")
        )
        .agg(count("*").alias("spells"), count("next_visit").alias("returned"))
    )
    # Unpartitioned windows are safe here because there is only one row per idle_years value.
    at_risk = F.sum("spells").over(Window.orderBy(desc("idle_years")))
    survival = product(1 - col("returned") / col("at_risk")).over(
        Window.orderBy("idle_years")
    )
    return counts_by_duration.withColumn("at_risk", at_risk).select(
        "idle_years", "at_risk", "returned", survival.alias("still_idle")
    )


def approx_active_borrowers(spark: SparkSession, source: Source) -> DataFrame:
    """Count the accounts active in or after each year, per library.

    An account counts toward every year up to its last active year, so the counts are cumulative
    sums over last active years. This is as cheap as merging sketches and gives exact results.
    """
    tables = open_snapshot(spark, source, UNITS, ACCOUNTS, LOANS, HOLDS)
    activity_years = (
        get_activity_events(tables)
        .select("user_id", utc_year("active_at").alias("since_year"))
        .distinct()
    )
    is_latest = col("since_year") == F.max("since_year").over(
        Window.partitionBy("user_id")
    )
    cumulative_window = Window.partitionBy("library_id").orderBy(desc("since_year"))
    counts = (
        activity_years.withColumn("is_latest", is_latest)
        .join(_get_home_libraries(tables), "user_id")
        .groupBy("library_id", "since_year")
        .agg(count_if("is_latest").alias("last_seen"))
        .withColumn("active_accounts", F.sum("last_seen").over(cumulative_window))
        .drop("last_seen")
    )
    return _filter_known_libraries(counts, tables)


def approx_dormancy_quantiles(
    spark: SparkSession,
    source: Source,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of account idle days per library.

    The rank error is bounded by roughly ``accounts / accuracy``. Partial summaries are computed
    per task and then merged, so no task has to hold all of a large library's accounts.
    """
    tables = open_snapshot(spark, source, UNITS, ACCOUNTS, LOANS, HOLDS)
    idle_days = days_until(F.max("active_at"), campaign.as_of).alias("idle_days")
    quantiles = percentile_approx("idle_days", list(_QUANTILES.values()), accuracy)
    quantile_columns = (col("days")[i].alias(name) for i, name in enumerate(_QUANTILES))
    summary = (
        get_activity_events(tables)
        .groupBy("user_id")
        .agg(idle_days)
        .join(_get_home_libraries(tables), "user_id")
        .groupBy("library_id")
        .agg(count("*").alias("accounts"), quantiles.alias("days"))
        .select("library_id", "accounts", *quantile_columns)
    )
    return _filter_known_libraries(summary, tables)


def _get_home_libraries(tables: Snapshot) -> DataFrame:
    return tables[ACCOUNTS].selectExpr("id AS user_id", "home_ou AS library_id")


def _filter_known_libraries(summary: DataFrame, tables: Snapshot) -> DataFrame:
    return summary.join(
        tables[UNITS].selectExpr("id AS library_id"), "library_id", "left_semi"
    )
