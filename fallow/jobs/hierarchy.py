"""Reports on the org unit and permission group trees. Erased accounts are moved to their roots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from fallow.operators.chains import subtree_totals
from fallow.operators.eligibility import eligible_accounts
from fallow.operators.hierarchy import find_tree_roots
from fallow.settings import DEFAULT_CAMPAIGN, Campaign
from fallow.sources.schemas import ACCOUNTS, GROUPS, SELECTION_TABLES, UNITS
from fallow.sources.snapshot import Source, open_snapshot


def org_roots(spark: SparkSession, source: Source) -> DataFrame:
    """Find each unit's root and depth, or null if its ancestry has a missing parent or a cycle."""
    tables = open_snapshot(spark, source, UNITS, ACCOUNTS)
    roots = find_tree_roots(tables[UNITS], "parent_ou")
    return _with_account_count(roots, tables[ACCOUNTS], "home_ou", "accounts")


def group_roots(spark: SparkSession, source: Source) -> DataFrame:
    """Return each permission group's root, depth and account count."""
    tables = open_snapshot(spark, source, GROUPS, ACCOUNTS)
    roots = find_tree_roots(tables[GROUPS], "parent")
    return _with_account_count(roots, tables[ACCOUNTS], "profile", "accounts")


def org_rollup(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Roll up unit, account and eligible account counts over each unit and its descendants."""
    tables = open_snapshot(spark, source, *SELECTION_TABLES)
    units = tables[UNITS].selectExpr("id", "parent_ou AS next", "1L AS units")
    units = _with_account_count(units, tables[ACCOUNTS], "home_ou", "accounts")
    units = _with_account_count(
        units, eligible_accounts(tables, campaign), "home_ou", "eligible"
    )
    edges = units.withColumnRenamed("id", "node")
    totals = subtree_totals(edges, ["units", "accounts", "eligible"])
    return totals.withColumnRenamed("node", "unit_id")


def _with_account_count(
    nodes: DataFrame, accounts: DataFrame, join_key: str, alias: str
) -> DataFrame:
    counts = accounts.groupBy(col(join_key).alias("id")).agg(count("*").alias(alias))
    return nodes.join(counts, "id", "left").fillna(0, [alias])
