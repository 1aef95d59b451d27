"""Apply the libraries' review edits to their buckets.

The event log may contain late, duplicate or out-of-order events. Every result here depends only
on the set of edits, not on arrival order or redelivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, struct, when

from fallow.operators.buckets import campaign_bucket_ids
from fallow.operators.lookup import Lookup
from fallow.settings import Campaign
from fallow.sources.schemas import EVENTS, ITEMS
from fallow.sources.snapshot import Snapshot

MEMBERSHIP_KEY = ["bucket_id", "user_id"]


def _defect_reason() -> Column:
    return expr("""
        CASE WHEN bucket IS NULL THEN 'no_bucket'
             WHEN target_user IS NULL THEN 'no_user'
             WHEN event_time IS NULL THEN 'no_time'
             WHEN (change_type IN ('add', 'remove')) IS NOT TRUE THEN 'unknown_change_type'
        END
    """)


def get_invalid_events(events: DataFrame) -> DataFrame:
    """Return the events that fail validation, with the reason in ``defect``."""
    return events.withColumn("defect", _defect_reason()).filter("defect IS NOT NULL")


def valid_events(events: DataFrame) -> DataFrame:
    """Return the valid events, with the key columns renamed to ``bucket_id`` and ``user_id``."""
    valid = events.filter(_defect_reason().isNull())
    return valid.withColumnsRenamed({"bucket": "bucket_id", "target_user": "user_id"})


def in_time(campaign: Campaign) -> Column:
    return col("event_time") < campaign.review_deadline


def get_latest_edits(events: DataFrame, campaign: Campaign) -> DataFrame:
    """Return the latest valid event before the deadline per bucket and user. Supports streaming."""
    edit = struct("event_time", "event_id", "change_type", "staff")
    return (
        valid_events(events)
        .filter(in_time(campaign))
        .groupBy(MEMBERSHIP_KEY)
        .agg(F.max(edit).alias("edit"))
        .select(
            *MEMBERSHIP_KEY,
            "edit.change_type",
            "edit.event_id",
            "edit.event_time",
            "edit.staff",
        )
    )


def decisions(tables: Snapshot, campaign: Campaign) -> DataFrame:
    """Return the edits that determine the final membership of each campaign bucket."""
    events = campaign_bucket_ids(tables, campaign).keep(tables[EVENTS], "bucket")
    return get_latest_edits(events, campaign)


def apply_decisions(items: DataFrame, latest_edits: DataFrame) -> DataFrame:
    """Merge edits into the item table: delete removed keys and insert added keys that are missing."""
    key = ["bucket", "target_user"]
    latest_edits = latest_edits.selectExpr(
        "bucket_id AS bucket", "user_id AS target_user", "change_type"
    )
    removed = Lookup(latest_edits.filter("change_type = 'remove'").select(key), *key)
    added = latest_edits.filter("change_type = 'add'").select(key)
    new_items = added.join(items.select(key).distinct(), key, "left_anti")
    remaining_items = removed.join(items, *key, how="left_anti")
    return remaining_items.unionByName(new_items, allowMissingColumns=True)


def memberships(tables: Snapshot, campaign: Campaign) -> DataFrame:
    """Summarize the review for each campaign bucket and user found in the items or events.

    Returns the membership key, ``member_before``, ``member_after``, ``first_removal`` and
    ``last_removal``. The two removal timestamps also include removals after the deadline.
    """
    items = tables[ITEMS].filter("target_user IS NOT NULL")
    members = items.selectExpr(
        "bucket AS bucket_id", "target_user AS user_id", "true AS listed"
    )
    members_and_events = members.unionByName(
        valid_events(tables[EVENTS]), allowMissingColumns=True
    )
    is_add = col("change_type") == "add"
    edit = when(
        in_time(campaign), struct("event_time", "event_id", is_add.alias("adds"))
    )
    removal_time = when(~is_add, col("event_time"))
    was_member = count("listed") > 0
    return (
        campaign_bucket_ids(tables, campaign)
        .keep(members_and_events, "bucket_id")
        .groupBy(MEMBERSHIP_KEY)
        .agg(
            was_member.alias("member_before"),
            coalesce(F.max(edit)["adds"], was_member).alias("member_after"),
            F.min(removal_time).alias("first_removal"),
            F.max(removal_time).alias("last_removal"),
        )
    )


def compact_edits(edits: DataFrame) -> DataFrame:
    """Compact deduplicated, valid events to each key's latest removal and any later additions.

    The dropped events can never affect the result, even if more edits arrive later.
    """
    sort_key = struct("event_time", "event_id")
    removals = edits.filter("change_type = 'remove'").groupBy(MEMBERSHIP_KEY)
    last_removals = removals.agg(F.max(sort_key).alias("last")).select(
        *MEMBERSHIP_KEY, "last.*"
    )
    joined = Lookup(last_removals, *MEMBERSHIP_KEY).join(
        edits, *MEMBERSHIP_KEY, how="left", suffix="_removed"
    )
    # Keys with no removal keep all their events: the right-side fields are null, which sorts first.
    compacted = joined.filter(
        sort_key >= struct("event_time_removed", "event_id_removed")
    )
    return compacted.select(edits.columns)
