"""Manage campaign buckets, the per-library lists of accounts pending review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, concat, count, lit, when

from fallow.operators.id_set import IdSet
from fallow.operators.lookup import Lookup
from fallow.operators.ordering import has_oversized_group, add_running_total
from fallow.session import materialize_with_metrics, union_all
from fallow.settings import Campaign
from fallow.sources.schemas import BUCKETS, EVENTS, ITEMS, UNITS
from fallow.sources.snapshot import Snapshot

_MAX_ID = 2**63 - 1


def is_campaign_bucket(campaign: Campaign) -> Column:
    """Match campaign buckets by name prefix, regardless of owner. A null name yields null."""
    return col("name").startswith(campaign.bucket_prefix)


def bucket_name(campaign: Campaign) -> Column:
    """Build the campaign bucket name from a library's ``shortname``."""
    return concat(lit(campaign.bucket_prefix), "shortname")


def campaign_buckets(tables: Snapshot, campaign: Campaign) -> DataFrame:
    return tables[BUCKETS].filter(is_campaign_bucket(campaign))


def campaign_bucket_ids(tables: Snapshot, campaign: Campaign) -> IdSet:
    return IdSet(campaign_buckets(tables, campaign).select("id"))


def campaign_items(tables: Snapshot, campaign: Campaign) -> DataFrame:
    """Return each campaign item's ``bucket_id`` and ``user_id``, including duplicates and nulls."""
    items = tables[ITEMS].selectExpr("bucket AS bucket_id", "target_user AS user_id")
    return campaign_bucket_ids(tables, campaign).keep(items, "bucket_id")


def campaign_members(tables: Snapshot, campaign: Campaign) -> DataFrame:
    """Return the distinct pairs of campaign ``bucket_id`` and non-null ``user_id``."""
    return campaign_items(tables, campaign).filter("user_id IS NOT NULL").distinct()


def listed_users(tables: Snapshot, campaign: Campaign) -> DataFrame:
    """Return each campaign item's ``user_id``, excluding nulls and protected accounts."""
    user_ids = campaign_items(tables, campaign).select("user_id")
    return user_ids.filter(~col("user_id").isin(campaign.protected_accounts))


def distinct_ids(ids: DataFrame) -> DataFrame:
    """Cast caller-supplied ``user_id`` values to bigint, drop nulls and deduplicate."""
    return ids.select(col("user_id").cast("bigint")).dropna().distinct()


def target_ids(
    tables: Snapshot, campaign: Campaign, ids: DataFrame | None = None
) -> DataFrame:
    """Return the distinct target ids from ``ids``, defaulting to the campaign's listed users."""
    return (
        listed_users(tables, campaign).distinct() if ids is None else distinct_ids(ids)
    )


def bucket_targets(tables: Snapshot, campaign: Campaign) -> IdSet:
    return IdSet(target_ids(tables, campaign))


def list_library_buckets(tables: Snapshot, campaign: Campaign) -> DataFrame:
    """Return the campaign buckets of known libraries, sorted by the library's full name."""
    libraries = Lookup(tables[UNITS].selectExpr("id", "name AS library_name"), "id")
    buckets = campaign_buckets(tables, campaign).selectExpr(
        "id AS bucket_id", "owning_lib"
    )
    library_buckets = libraries.join(buckets, "owning_lib").select(
        "library_name", "bucket_id"
    )
    return library_buckets.orderBy(asc_nulls_last("library_name"), "bucket_id")


def choose_buckets(
    eligible: DataFrame, tables: Snapshot, campaign: Campaign
) -> DataFrame:
    """Select a bucket for each library that has an eligible account.

    A library's existing bucket is reused if the name matches exactly; otherwise a new id is
    allocated. ``bucket_id`` is null when ``problem`` is 'unnamed' or 'ambiguous'.
    """
    required = eligible.groupBy(
        col("home_ou").alias("library_id"), bucket_name(campaign).alias("bucket_name")
    ).agg(count("*").alias("accounts"))
    existing = (
        campaign_buckets(tables, campaign)
        .groupBy(
            col("owning_lib").alias("library_id"), col("name").alias("bucket_name")
        )
        .agg(count("*").alias("matches"), F.min("id").alias("existing_id"))
    )
    libraries = required.join(
        existing, ["library_id", "bucket_name"], "left"
    ).withColumn("new_bucket", col("bucket_name").isNotNull() & col("matches").isNull())
    libraries, metrics = materialize_with_metrics(libraries, rows=count("*"))
    is_new = col("new_bucket").cast("int")
    is_oversized = has_oversized_group(libraries, [], metrics["rows"])
    numbered = add_running_total(
        libraries, [], ["library_id"], is_new, "nth", is_oversized
    )
    return numbered.select(
        "library_id",
        "bucket_name",
        when(col("new_bucket"), _unused_id(tables, col("nth")))
        .when(col("matches") == 1, col("existing_id"))
        .alias("bucket_id"),
        "new_bucket",
        when(col("bucket_name").isNull(), "unnamed")
        .when(col("matches") > 1, "ambiguous")
        .alias("problem"),
        "accounts",
    )


def _unused_id(tables: Snapshot, offset: Column) -> Column:
    """Return the id ``offset`` above the maximum used id, or below the minimum on overflow.

    An item or logged edit may reference a bucket that doesn't exist. That id counts as used;
    otherwise the associated account would end up in a new campaign bucket and be erased.
    """
    referenced_ids = (
        tables[t].selectExpr("bucket AS id") for t in (ITEMS, EVENTS) if t in tables
    )
    used_ids = union_all([tables[BUCKETS].select("id"), *referenced_ids])
    min_id, max_id = used_ids.agg(F.min("id"), F.max("id")).first()
    min_id, max_id = min_id or 0, max(max_id or 0, 0)
    return when(offset <= _MAX_ID - max_id, max_id + offset).otherwise(min_id - offset)


def assign_accounts_to_buckets(
    eligible: DataFrame, libraries: DataFrame, items: DataFrame
) -> DataFrame:
    """Return each eligible account's bucket and ``outcome``: 'present', 'added' or 'unplaced'."""
    bucket_lookup = Lookup(libraries.drop("problem", "accounts"), "library_id")
    accounts = bucket_lookup.join(
        eligible.selectExpr("patron_id", "home_ou AS library_id"), "library_id"
    )
    members = items.selectExpr(
        "bucket AS bucket_id", "target_user AS patron_id", "true AS present"
    )
    reused_ids = IdSet(
        bucket_lookup.frame.filter("NOT new_bucket").select("bucket_id").dropna()
    )
    if reused_ids.is_small:
        members = reused_ids.keep(members, "bucket_id")
    outcome = (
        when(col("bucket_id").isNull(), "unplaced")
        .when(col("present"), "present")
        .otherwise("added")
    )
    return accounts.join(members.distinct(), ["bucket_id", "patron_id"], "left").select(
        "patron_id",
        "library_id",
        "bucket_name",
        "bucket_id",
        "new_bucket",
        outcome.alias("outcome"),
    )


def create_buckets(
    buckets: DataFrame, libraries: DataFrame, campaign: Campaign
) -> DataFrame:
    """Return the bucket table with the new buckets from :func:`choose_buckets` appended."""
    new_buckets = libraries.filter("new_bucket").select(
        col("bucket_id").alias("id"),
        col("library_id").alias("owning_lib"),
        lit(campaign.bucket_owner).alias("owner"),
        col("bucket_name").alias("name"),
    )
    return union_all([buckets, new_buckets])


def fill_buckets(items: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return the item table with the additions from :func:`assign_accounts_to_buckets` appended."""
    added = assignments.filter("outcome = 'added'")
    return union_all(
        [items, added.selectExpr("bucket_id AS bucket", "patron_id AS target_user")]
    )


def drop_campaign_buckets(tables: Snapshot, campaign: Campaign) -> Snapshot:
    """Return a snapshot without the campaign's buckets and their items."""
    return tables.with_tables(
        {
            BUCKETS: tables[BUCKETS].filter(
                ~is_campaign_bucket(campaign).eqNullSafe(True)
            ),
            ITEMS: campaign_bucket_ids(tables, campaign).exclude(
                tables[ITEMS], "bucket"
            ),
        }
    )
