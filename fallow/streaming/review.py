"""Streaming jobs for bucket edits, which may arrive late, duplicated or out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, pmod, unix_date

from fallow.functions.dates import utc_date
from fallow.operators import guards, review
from fallow.operators.buckets import campaign_bucket_ids
from fallow.operators.id_set import IdSet
from fallow.session import materialize, materialize_with_metrics
from fallow.settings import DEFAULT_CAMPAIGN, Campaign
from fallow.sources.run_folder import RunFolder
from fallow.sources.schemas import ACCOUNTS, ADDRESSES, BUCKETS, EVENTS
from fallow.sources.snapshot import Source, open_snapshot
from fallow.streaming.runner import StreamJob, read_inbox_stream
from fallow.streaming.tables import INITIAL_BATCH_ID, KeyedTable, PartitionedState

_EDIT_SCHEMA = "bucket_id bigint, user_id bigint, change_type string, event_id bigint, event_time timestamp"


def track_review_decisions(
    spark: SparkSession,
    inbox: str,
    output: str,
    source: Source,
    campaign: Campaign = DEFAULT_CAMPAIGN,
) -> StreamJob:
    """Maintain the current decision for each (campaign bucket, account) pair.

    The state holds the latest edit per pair, so an older edit that arrives late has no effect.
    Invalid events are appended to ``<output>/quarantine``.
    """
    snapshot = open_snapshot(spark, source, BUCKETS)
    settings = {"inbox": inbox, "source": snapshot, "campaign": campaign}
    run = RunFolder.start(spark, output, "track_review_decisions", **settings)
    table = KeyedTable(
        run.stage("decisions"), f"{_EDIT_SCHEMA}, staff bigint", review.MEMBERSHIP_KEY
    )
    bucket_ids = campaign_bucket_ids(snapshot, campaign)
    events = read_inbox_stream(spark, inbox, EVENTS)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize so state updates exactly once: the join may read its input twice or never.
        table.upsert(batch_id, bucket_ids.keep(materialize(batch_df), "bucket_id"))

    quarantine = {"quarantine": review.get_invalid_events(events)}
    return StreamJob(
        run,
        review.get_latest_edits(events, campaign),
        table,
        upsert_batch,
        "update",
        quarantine,
    )


def count_review_edits(
    spark: SparkSession,
    inbox: str,
    output: str,
    source: Source,
    campaign: Campaign = DEFAULT_CAMPAIGN,
) -> StreamJob:
    """Count deduplicated removals and additions per campaign bucket and day.

    Duplicates can arrive arbitrarily late, so seen event ids are kept in files, not in executor
    state. A duplicate has the same date as its original, so each batch reads only the partitions
    for its own dates.
    """
    snapshot = open_snapshot(spark, source, BUCKETS)
    settings = {"inbox": inbox, "source": snapshot, "campaign": campaign}
    run = RunFolder.start(spark, output, "count_review_edits", **settings)
    keys = ["bucket_id", "review_date"]
    key_schema = "bucket_id bigint, review_date date"
    seen_schema = f"{key_schema}, event_id bigint, adds boolean"
    seen = PartitionedState(run.stage("seen"), seen_schema, unix_date("review_date"))
    table = KeyedTable(
        run.stage("daily"),
        f"{key_schema}, removals bigint, additions bigint, after_deadline boolean",
        keys,
    )
    bucket_ids = campaign_bucket_ids(snapshot, campaign)
    edits = review.valid_events(read_inbox_stream(spark, inbox, EVENTS)).select(
        "bucket_id",
        utc_date("event_time").alias("review_date"),
        "event_id",
        expr("change_type = 'add' AS adds"),
    )

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        new_edits, metrics = materialize_with_metrics(
            bucket_ids.keep(batch_df, "bucket_id"), dates=collect_set(seen.part)
        )
        events = seen.update(
            batch_id, metrics["dates"], lambda df: df.union(new_edits).distinct()
        )
        totals = (
            events.groupBy(keys)
            .agg(
                expr("count_if(NOT adds) AS removals"),
                expr("count_if(adds) AS additions"),
            )
            .join(new_edits.select(keys).distinct(), keys, "left_semi")
            .withColumn(
                "after_deadline", col("review_date") >= campaign.review_deadline.date()
            )
        )
        table.upsert(batch_id, totals)

    return StreamJob(run, edits, table, update_counts)


def queue_purge_requests(
    spark: SparkSession,
    inbox: str,
    output: str,
    source: Source,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    accounts_per_part: int = 1_000_000,
) -> StreamJob:
    """Maintain a deletion queue from bucket edits made after the review deadline.

    Adding an account to a campaign bucket requests its erasure, and removing it cancels the
    request. Each entry's status is 'ready' or names the guard that blocks it. A late removal can
    fall between two additions, so the state retains the last removal and all later additions for
    each (bucket, account) pair. These edits and the account statuses are hash-partitioned, with
    about ``accounts_per_part`` accounts per partition, and each batch reads only the partitions
    for its own accounts.
    """
    snapshot = open_snapshot(spark, source, ACCOUNTS, ADDRESSES, BUCKETS)
    num_partitions = 1 + snapshot[ACCOUNTS].count() // accounts_per_part
    settings = {
        "inbox": inbox,
        "source": snapshot,
        "campaign": campaign,
        "parts": num_partitions,
    }
    run = RunFolder.start(spark, output, "queue_purge_requests", **settings)
    partition = pmod(F.hash("user_id"), lit(num_partitions))
    state = PartitionedState(run.stage("standing"), _EDIT_SCHEMA, partition)
    statuses = PartitionedState(
        run.stage("statuses"), "user_id bigint, status string", partition
    )
    account_ids = snapshot[ACCOUNTS].selectExpr("id AS user_id")
    statuses.update(
        INITIAL_BATCH_ID, [], lambda _: guards.screen_accounts(account_ids, snapshot)
    )
    table = KeyedTable(
        run.stage("queue"),
        "user_id bigint, requested_at timestamp, status string",
        ["user_id"],
    )
    bucket_ids = campaign_bucket_ids(snapshot, campaign)
    edits = review.valid_events(read_inbox_stream(spark, inbox, EVENTS)).filter(
        ~review.in_time(campaign) & ~col("user_id").isin(campaign.protected_accounts)
    )

    def update_queue(batch_df: DataFrame, batch_id: int) -> None:
        new_edits, metrics = materialize_with_metrics(
            bucket_ids.keep(batch_df, "bucket_id"), parts=collect_set(partition)
        )

        def merge(df: DataFrame) -> DataFrame:
            return review.compact_edits(
                df.union(new_edits.select(df.columns)).distinct()
            )

        affected_ids = IdSet(new_edits.select("user_id").distinct())
        additions = state.update(batch_id, metrics["parts"], merge).filter(
            "change_type = 'add'"
        )
        requests = additions.groupBy("user_id").agg(
            F.min("event_time").alias("requested_at")
        )
        entries = (
            affected_ids.frame.join(requests, "user_id", "left")
            .join(
                affected_ids.keep(statuses.read(metrics["parts"]), "user_id"),
                "user_id",
                "left",
            )
            .fillna(guards.MISSING, ["status"])
            .replace(guards.PURGED, "ready", ["status"])
        )
        table.upsert(batch_id, entries, deleted=col("requested_at").isNull())

    return StreamJob(run, edits, table, update_queue)
