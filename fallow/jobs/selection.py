"""Jobs that select the accounts eligible for erasure and explain the selection."""

from __future__ import annotations

from itertools import accumulate
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    sequence,
    struct,
    trunc,
    when,
    zeroifnull,
)

from fallow.functions.dates import utc_date, utc_year
from fallow.operators import eligibility
from fallow.operators.hierarchy import find_descendants
from fallow.operators.id_set import IdSet
from fallow.operators.lookup import Lookup
from fallow.session import materialize
from fallow.settings import DEFAULT_CAMPAIGN, Campaign
from fallow.sources.schemas import (
    ACCOUNTS,
    COPIES,
    GROUPS,
    LOANS,
    SELECTION_TABLES,
    UNITS,
)
from fallow.sources.snapshot import Source, open_snapshot


def eligible_patrons(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """List the accounts eligible for erasure.

    Eligible accounts are soft-deleted, have been inactive for their library's retention period,
    and have no lost item or open bill. ``campaign`` provides the as-of time, the default period
    and the per-library overrides.
    """
    return eligibility.eligible_accounts(
        open_snapshot(spark, source, *SELECTION_TABLES), campaign
    )


def retention_policy(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Report each unit's retention period, cutoff and account counts."""
    tables = open_snapshot(spark, source, UNITS, ACCOUNTS)
    account_counts = (
        tables[ACCOUNTS]
        .groupBy(col("home_ou").alias("library_id"))
        .agg(
            count("*").alias("accounts"), count_if("deleted").alias("flagged_accounts")
        )
    )
    policy = eligibility.library_policy(tables[UNITS], campaign)
    return policy.join(account_counts, "library_id", "left").fillna(
        0, ["accounts", "flagged_accounts"]
    )


def eligibility_reasons(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Report which of the four exclusion criteria apply to each candidate."""
    tables = open_snapshot(spark, source, *SELECTION_TABLES)
    return eligibility.assessed_candidates(tables, campaign, whole_history=True).select(
        "patron_id",
        "home_ou",
        "lost_copies",
        "last_loan_finish",
        "last_hold_request",
        "recent_loan",
        "recent_hold",
        "open_bills",
        "eligible",
    )


def eligibility_funnel(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Count the accounts per library that remain after each successive selection criterion."""
    tables = open_snapshot(spark, source, *SELECTION_TABLES)
    accounts = tables[ACCOUNTS].select(
        col("id").alias("patron_id"),
        "home_ou",
        "profile",
        "deleted",
        eligibility.is_unmarked(campaign).alias("is_unmarked"),
    )
    policy_lookup = Lookup(
        eligibility.library_policy(tables[UNITS], campaign), "library_id"
    )
    groups = eligibility.patron_groups(tables[GROUPS], campaign)
    accounts = policy_lookup.join(
        groups.flag(accounts, {"profile": "is_patron"}), "home_ou"
    )
    criteria = {
        "accounts": lit(True),
        "flagged": col("deleted"),
        "unmarked": col("is_unmarked"),
        "candidates": col("is_patron"),
        "no_lost_item": ~col("lost_item"),
        "no_recent_loan": ~col("recent_loan"),
        "no_recent_hold": ~col("recent_hold"),
        "eligible": ~col("open_bill"),
    }
    cumulative_criteria = zip(criteria, accumulate(criteria.values(), and_))
    return (
        eligibility.assess_eligibility(
            accounts, eligibility.flagged_history(tables, campaign)
        )
        .groupBy(col("home_ou").alias("library_id"))
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in cumulative_criteria
            )
        )
    )


def retention_what_if(
    spark: SparkSession,
    source: Source,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    max_years: int = 10,
) -> DataFrame:
    """Count the accounts and loans that each retention period from 1 to ``max_years`` would erase.

    Per-library overrides are ignored. History is read once for all periods.
    """
    tables = open_snapshot(spark, source, *SELECTION_TABLES)
    candidates = eligibility.assessed_candidates(tables, campaign, whole_history=True)
    elapsed_years = sum(
        when(col("last_activity") > campaign.cutoff(years), 0).otherwise(1)
        for years in range(1, max_years + 1)
    )
    idle_years = when(col("lost_item") | col("open_bill"), 0).otherwise(elapsed_years)
    is_eligible = (col("idle_years") >= col("retention_years")).cast("int")
    return (
        candidates.groupBy(
            col("home_ou").alias("library_id"), idle_years.alias("idle_years")
        )
        .agg(count("*").alias("eligible"), F.sum("loans").alias("loans"))
        .withColumn("retention_years", explode(sequence(lit(1), lit(max_years))))
        .groupBy("library_id", "retention_years")
        .agg(
            *(
                F.sum(is_eligible * col(name)).alias(name)
                for name in ("eligible", "loans")
            )
        )
    )


def eligibility_forecast(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Forecast by library and month when accounts excluded only by activity become eligible."""
    tables = open_snapshot(spark, source, *SELECTION_TABLES)
    recently_active_df = eligibility.assessed_candidates(tables, campaign).filter(
        "(recent_loan OR recent_hold) AND NOT lost_item AND NOT open_bill"
    )
    last_active_month = trunc(utc_date("last_activity"), "month")
    due_month = add_months(last_active_month, 12 * col("retention_years"))
    cumulative_window = Window.partitionBy("library_id").orderBy("due_month")
    return (
        recently_active_df.groupBy(
            col("home_ou").alias("library_id"), due_month.alias("due_month")
        )
        .agg(count("*").alias("accounts"))
        .withColumn("accounts_to_date", F.sum("accounts").over(cumulative_window))
    )


def lost_item_attribution(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Report whether each candidate excluded by a lost copy was that copy's last borrower.

    A lost copy excludes everyone who ever borrowed it, though only one of them lost it.
    """
    tables = open_snapshot(spark, source, UNITS, GROUPS, ACCOUNTS, COPIES, LOANS)
    loans = tables.loan_history.selectExpr(
        "id", "usr AS patron_id", "target_copy AS copy_id", "xact_start"
    )
    loans = materialize(
        eligibility.lost_copies(tables[COPIES], campaign).keep(loans, "copy_id")
    )
    latest_loans = (
        loans.groupBy("copy_id")
        .agg(F.max(struct("xact_start", "id", "patron_id")).alias("last"))
        .selectExpr(
            "copy_id", "last.id AS last_loan_id", "last.patron_id AS last_borrower"
        )
    )
    candidate_ids = IdSet(eligibility.candidates(tables, campaign).select("patron_id"))
    loan_counts = (
        candidate_ids.keep(loans, "patron_id")
        .groupBy("patron_id", "copy_id")
        .agg(count("*").alias("loans"))
    )
    attributed_df = Lookup(latest_loans, "copy_id").join(loan_counts, "copy_id")
    return attributed_df.withColumn("had_it_last", expr("last_borrower <=> patron_id"))


def open_bill_aging(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Count the accounts excluded only by open bills, by the year of their oldest open bill.

    The year is 0 if none of an account's open bills has a start time.
    """
    tables = open_snapshot(spark, source, *SELECTION_TABLES)
    oldest_year = zeroifnull(utc_year("oldest_open_bill")).alias("oldest_year")
    return (
        eligibility.assessed_candidates(tables, campaign)
        .filter("open_bill AND NOT (lost_item OR recent_loan OR recent_hold)")
        .groupBy(col("home_ou").alias("library_id"), oldest_year)
        .agg(count("*").alias("accounts"), F.sum("open_bills").alias("open_bills"))
    )


def eligible_with_open_loans(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Find eligible accounts that still have open loans.

    Only finished loans count as activity, so the criteria ignore open loans, and erasure
    would delete them.
    """
    tables = open_snapshot(spark, source, *SELECTION_TABLES)
    open_loan_stats = (
        tables[LOANS]
        .filter("xact_finish IS NULL")
        .groupBy(col("usr").alias("patron_id"))
        .agg(
            count("*").alias("open_loans"),
            count_distinct("target_copy").alias("copies_out"),
            F.max("xact_start").alias("latest_start"),
        )
    )
    eligible = eligibility.assessed_candidates(tables, campaign).filter("eligible")
    return eligible.join(open_loan_stats, "patron_id").selectExpr(
        "patron_id",
        "home_ou",
        "open_loans",
        "copies_out",
        "latest_start",
        "(latest_start > cutoff) IS TRUE AS started_recently",
    )


def nested_group_accounts(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Find inactive patrons excluded only by their group's position in the hierarchy.

    The selection includes direct children of the patron group, but not that group itself or
    deeper descendants.
    """
    tables = open_snapshot(spark, source, *SELECTION_TABLES)
    descendants = find_descendants(tables[GROUPS], "parent", campaign.patron_group)
    excluded_groups = eligibility.patron_groups(tables[GROUPS], campaign).exclude(
        descendants, "id"
    )
    candidates = eligibility.assessed_candidates(
        tables, campaign, groups=IdSet(excluded_groups.select("id"))
    )
    inactive_accounts = candidates.filter("eligible").select(
        "patron_id", "home_ou", "profile"
    )
    return Lookup(descendants, "id").join(inactive_accounts, "profile")
