"""Individual campaign steps, for checking one criterion or statement type in isolation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fallow.jobs.selection import eligible_patrons
from fallow.operators import buckets, eligibility, guards, scripts
from fallow.operators.anonymize import anonymous_rows
from fallow.operators.id_set import IdSet
from fallow.session import materialize
from fallow.settings import DEFAULT_CAMPAIGN, Campaign
from fallow.sources.schemas import (
    ACCOUNTS,
    BILLS,
    BUCKETS,
    COPIES,
    GROUPS,
    HOLDS,
    ITEMS,
    LINKED,
    SELECTION_TABLES,
    UNITS,
)
from fallow.sources.snapshot import Snapshot, Source, open_snapshot

_ACCOUNT_COLUMNS = ("id", "home_ou", "profile")
_CANDIDATE_COLUMNS = ("patron_id", "home_ou", "shortname", "retention_years")


def filter_soft_deleted(spark: SparkSession, source: Source) -> DataFrame:
    """List the soft-deleted accounts."""
    return (
        open_snapshot(spark, source)[ACCOUNTS]
        .filter("deleted")
        .select(*_ACCOUNT_COLUMNS)
    )


def filter_not_anonymized(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """List the accounts whose username, given and family names are non-null and not anonymized."""
    accounts = open_snapshot(spark, source)[ACCOUNTS]
    return accounts.filter(eligibility.is_unmarked(campaign)).select(*_ACCOUNT_COLUMNS)


def filter_patron_groups(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """List the accounts whose profile is a direct child of the patron group."""
    tables = open_snapshot(spark, source, ACCOUNTS, GROUPS)
    groups = eligibility.patron_groups(tables[GROUPS], campaign)
    return groups.keep(tables[ACCOUNTS].select(*_ACCOUNT_COLUMNS), "profile")


def patron_candidates(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """List the candidates for erasure, before the loan, hold and bill filters are applied."""
    tables = open_snapshot(spark, source, ACCOUNTS, GROUPS, UNITS)
    return eligibility.candidates(tables, campaign).select(*_CANDIDATE_COLUMNS)


def exclude_lost_items(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """List the candidates who never borrowed a copy that is now lost."""
    tables, candidates = _candidates(spark, source, campaign, COPIES)
    lost_copies = eligibility.lost_copies(tables[COPIES], campaign)
    loans = lost_copies.keep(
        tables.loan_history.select("usr", "target_copy"), "target_copy"
    )
    return eligibility.exclude_referenced_accounts(candidates, loans).select(
        *_CANDIDATE_COLUMNS
    )


def exclude_recent_loans(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """List the candidates with no loans closed after their retention cutoff."""
    tables, candidates = _candidates(spark, source, campaign)
    inactive = eligibility.exclude_recently_active(
        candidates, tables.loan_history, "xact_finish", campaign
    )
    return inactive.select(*_CANDIDATE_COLUMNS)


def exclude_recent_holds(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """List the candidates with no holds requested after their retention cutoff."""
    tables, candidates = _candidates(spark, source, campaign, HOLDS)
    inactive = eligibility.exclude_recently_active(
        candidates, tables[HOLDS], "request_time", campaign
    )
    return inactive.select(*_CANDIDATE_COLUMNS)


def exclude_open_bills(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """List the candidates with no open bills."""
    tables, candidates = _candidates(spark, source, campaign, BILLS)
    open_bills = tables[BILLS].filter("xact_finish IS NULL")
    return eligibility.exclude_referenced_accounts(candidates, open_bills).select(
        *_CANDIDATE_COLUMNS
    )


def _candidates(
    spark: SparkSession, source: Source, campaign: Campaign, *extra_tables: str
) -> tuple[Snapshot, DataFrame]:
    tables = open_snapshot(spark, source, ACCOUNTS, GROUPS, UNITS, *extra_tables)
    return tables, eligibility.candidates(tables, campaign)


def create_bucket_statements(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Generate SQL to create a bucket for each library with an eligible account."""
    return scripts.create_bucket_statements(
        eligible_patrons(spark, source, campaign), campaign
    )


def insert_item_statements(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Generate SQL to insert each eligible account into its library's bucket."""
    return scripts.build_add_member_statements(
        eligible_patrons(spark, source, campaign), campaign
    )


def create_buckets(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Preview the bucket table that staging would produce."""
    tables = open_snapshot(spark, source, *SELECTION_TABLES, BUCKETS, ITEMS)
    libraries = buckets.choose_buckets(
        eligible_patrons(spark, tables, campaign), tables, campaign
    )
    return buckets.create_buckets(tables[BUCKETS], libraries, campaign)


def fill_buckets(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Preview the item table that staging would produce."""
    tables = open_snapshot(spark, source, *SELECTION_TABLES, BUCKETS, ITEMS)
    eligible = materialize(eligible_patrons(spark, tables, campaign))
    libraries = buckets.choose_buckets(eligible, tables, campaign)
    assignments = buckets.assign_accounts_to_buckets(eligible, libraries, tables[ITEMS])
    return buckets.fill_buckets(tables[ITEMS], assignments)


def bucket_worklist(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """List all campaign bucket items, including duplicates and nulls."""
    return buckets.campaign_items(
        open_snapshot(spark, source, BUCKETS, ITEMS), campaign
    )


def exclude_shared_addresses(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """List the campaign bucket items, excluding accounts that share an address."""
    tables = open_snapshot(spark, source, ACCOUNTS, BUCKETS, ITEMS)
    return guards.exclude_address_sharers(
        buckets.campaign_items(tables, campaign), tables[ACCOUNTS]
    )


def delete_user_statements(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Generate SQL to erase each bucket item's account, unless it shares an address."""
    tables = open_snapshot(spark, source, ACCOUNTS, BUCKETS, ITEMS)
    return scripts.build_erase_account_statements(tables, campaign)


def resolve_targets(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """List the bucket members that exist and have a profile, with the values to be generalized."""
    tables = open_snapshot(spark, source, ACCOUNTS, BUCKETS, ITEMS)
    targets = guards.resolve_targets(
        buckets.target_ids(tables, campaign), tables[ACCOUNTS]
    )
    return targets.selectExpr("id AS user_id", "profile", "home_ou", "dob")


def anonymize_users(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Preview each bucket member's anonymized username and generalized values."""
    tables = open_snapshot(
        spark, source, UNITS, GROUPS, ACCOUNTS, BUCKETS, ITEMS, LINKED
    )
    target_ids = IdSet(resolve_targets(spark, tables, campaign).select("user_id"))
    anonymized = anonymous_rows(tables, target_ids, campaign)
    return anonymized.select("id", "usrname", "profile", "home_ou", "dob", "ident_type")
