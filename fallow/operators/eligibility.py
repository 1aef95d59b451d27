"""Deciding which accounts may be erased.

A *candidate* is a borrower's account that is flagged deleted and not erased yet. It is *eligible*
unless a lost copy, a recent loan, a recent hold or an open bill holds it back.

Loans, holds and bills are reduced together to one row per account before they meet the accounts.
That takes one shuffle, and a busy account is combined inside each task that reads its rows. If the
flagged accounts fit a broadcast, the rows of all others are dropped before it.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, expr, lit, when

from fallow.operators.id_set import IdSet
from fallow.operators.lookup import Lookup
from fallow.session import union_all
from fallow.settings import Campaign
from fallow.sources.schemas import ACCOUNTS, BILLS, COPIES, GROUPS, HOLDS, UNITS
from fallow.sources.snapshot import Snapshot

NAME_COLUMNS = ("usrname", "first_given_name", "family_name")
EXCLUSIONS = ("lost_item", "recent_loan", "recent_hold", "open_bill")


def is_unmarked(campaign: Campaign) -> Column:
    """True if none of the three names holds the marker; not true if one of them is null."""
    login, given, family = (
        col(name).contains(campaign.marker) for name in NAME_COLUMNS
    )
    return ~login & ~given & ~family


def is_erased(campaign: Campaign) -> Column:
    """True for the accounts that an earlier campaign erased."""
    return col("usrname").contains(f"-{campaign.marker}-")


def library_policy(units: DataFrame, campaign: Campaign) -> DataFrame:
    """Each unit's ``library_id``, ``shortname``, ``retention_years`` and ``cutoff``."""

    def by_period(value: Callable[[int], object]) -> Column:
        overridden = (
            when(col("shortname") == shortname, lit(value(years)))
            for shortname, years in campaign.overrides.items()
        )
        return coalesce(*overridden, lit(value(campaign.default_years)))

    return units.select(
        col("id").alias("library_id"),
        "shortname",
        by_period(int).alias("retention_years"),
        by_period(campaign.cutoff).alias("cutoff"),
    )


def patron_groups(groups: DataFrame, campaign: Campaign) -> IdSet:
    """The direct children of the borrowers' group."""
    return IdSet(groups.filter(col("parent") == campaign.patron_group).select("id"))


def lost_copies(copies: DataFrame, campaign: Campaign) -> IdSet:
    return IdSet(copies.filter(col("status") == campaign.lost_status).select("id"))


def flagged_accounts(tables: Snapshot, campaign: Campaign) -> DataFrame:
    return tables[ACCOUNTS].filter(col("deleted") & is_unmarked(campaign))


def candidates(
    tables: Snapshot, campaign: Campaign, groups: IdSet | None = None
) -> DataFrame:
    """The flagged, unmarked accounts of known libraries, with their library's policy.

    ``groups`` replaces the usual choice of profiles.
    """
    flagged = flagged_accounts(tables, campaign).selectExpr(
        "id AS patron_id", "home_ou", "profile"
    )
    groups = groups or patron_groups(tables[GROUPS], campaign)
    libraries = Lookup(library_policy(tables[UNITS], campaign), "library_id")
    return libraries.join(groups.keep(flagged, "profile"), "home_ou")


def get_activity_events(tables: Snapshot) -> DataFrame:
    """Every finished loan and requested hold, as ``user_id`` and ``active_at``."""
    loans = tables.loan_history.selectExpr("usr AS user_id", "xact_finish AS active_at")
    holds = tables[HOLDS].selectExpr("usr AS user_id", "request_time AS active_at")
    return loans.unionByName(holds).filter(
        "user_id IS NOT NULL AND active_at IS NOT NULL"
    )


def history_rows(loans: DataFrame, holds: DataFrame, bills: DataFrame) -> DataFrame:
    """Loans, holds and open bills as one table, with only what the criteria need. Takes streams."""
    rows = [
        loans.selectExpr("usr", "true AS is_loan", "xact_finish", "target_copy"),
        holds.select("usr", "request_time"),
        bills.filter("xact_finish IS NULL").selectExpr(
            "usr", "true AS is_bill", "xact_start"
        ),
    ]
    return union_all(rows).filter("usr IS NOT NULL")


def aggregate_account_history(
    rows: DataFrame, lost: IdSet, since: datetime | None = None
) -> DataFrame:
    """Reduce :func:`history_rows` to one row per ``patron_id``.

    With ``since``, older loans and holds are left out of the counts and latest times, and are
    dropped as they are read. Lost copies and open bills count at any age.
    """
    borrowed = rows.select("usr", "target_copy").filter("target_copy IS NOT NULL")
    if since:
        recent = (col("xact_finish") > since) | (col("request_time") > since)
        rows = rows.filter(recent | col("is_bill"))
    return (
        union_all([rows.drop("target_copy"), lost.keep(borrowed, "target_copy")])
        .groupBy(col("usr").alias("patron_id"))
        .agg(
            count("is_loan").alias("loans"),
            count("target_copy").alias("lost_loans"),
            count_distinct("target_copy").alias("lost_copies"),
            count("is_bill").alias("open_bills"),
            F.max("xact_finish").alias("last_loan_finish"),
            F.max("request_time").alias("last_hold_request"),
            F.min("xact_start").alias("oldest_open_bill"),
        )
    )


def flagged_history(
    tables: Snapshot, campaign: Campaign, whole: bool = False
) -> DataFrame:
    """The history of at least the flagged accounts. Activity too old to matter needs ``whole``."""
    rows = history_rows(tables.loan_history, tables[HOLDS], tables[BILLS])
    flagged = IdSet(flagged_accounts(tables, campaign).select("id"))
    if flagged.is_small:
        rows = flagged.keep(rows, "usr")
    since = None if whole else campaign.earliest_cutoff
    return aggregate_account_history(rows, lost_copies(tables[COPIES], campaign), since)


def assess_eligibility(
    accounts: DataFrame, history: DataFrame, how: str = "left"
) -> DataFrame:
    """Add each account's history, a boolean for each of the exclusions, and ``eligible``."""
    return (
        accounts.join(history, "patron_id", how)
        .fillna(0, ["loans", "lost_loans", "lost_copies", "open_bills"])
        .selectExpr(
            "*",
            "greatest(last_loan_finish, last_hold_request) AS last_activity",
            "lost_loans > 0 AS lost_item",
            "(last_loan_finish > cutoff) IS TRUE AS recent_loan",
            "(last_hold_request > cutoff) IS TRUE AS recent_hold",
            "open_bills > 0 AS open_bill",
        )
        .selectExpr("*", f"NOT ({' OR '.join(EXCLUSIONS)}) AS eligible")
    )


def assessed_candidates(
    tables: Snapshot,
    campaign: Campaign,
    whole_history: bool = False,
    groups: IdSet | None = None,
) -> DataFrame:
    """The candidates with their history and exclusions. Columns that go unused cost nothing."""
    history = flagged_history(tables, campaign, whole_history)
    return assess_eligibility(candidates(tables, campaign, groups), history)


def eligible_accounts(tables: Snapshot, campaign: Campaign) -> DataFrame:
    """Each eligible account, with its library and that library's retention period."""
    eligible = assessed_candidates(tables, campaign).filter("eligible")
    return eligible.select("patron_id", "home_ou", "shortname", "retention_years")


def exclude_referenced_accounts(accounts: DataFrame, rows: DataFrame) -> DataFrame:
    """The candidates that are the ``usr`` of none of the rows."""
    users = rows.selectExpr("usr AS patron_id").distinct()
    return accounts.join(users, "patron_id", "left_anti")


def exclude_recently_active(
    accounts: DataFrame, rows: DataFrame, time: str, campaign: Campaign
) -> DataFrame:
    """The candidates that are the ``usr`` of no row whose ``time`` lies after their cutoff."""
    latest = (
        rows.filter(col(time) > campaign.earliest_cutoff)
        .groupBy("usr")
        .agg(F.max(time).alias("latest"))
    )
    return accounts.join(
        latest, expr("usr = patron_id AND latest > cutoff"), "left_anti"
    )
