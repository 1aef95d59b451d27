"""Streaming jobs for loans, holds and bills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit

from fallow.operators import eligibility
from fallow.operators.buckets import target_ids
from fallow.operators.id_set import IdSet
from fallow.operators.lookup import Lookup
from fallow.operators.rewrite import build_rewrite
from fallow.session import materialize, union_all
from fallow.settings import DEFAULT_CAMPAIGN, Campaign
from fallow.sources import schemas
from fallow.sources.run_folder import RunFolder
from fallow.sources.schemas import ACCOUNTS, BILLS, COPIES, HOLDS, LOANS, UNITS
from fallow.sources.snapshot import Source, open_snapshot
from fallow.streaming.runner import StreamJob, read_inbox_stream
from fallow.streaming.tables import AppendOnlyTable, KeyedTable


def track_last_activity(spark: SparkSession, inbox: str, output: str) -> StreamJob:
    """Maintain the loan count, hold count and latest activity time for each account.

    The state is one small row per account, and each batch upserts only the accounts it contains.
    """
    run = RunFolder.start(spark, output, "track_last_activity", inbox=inbox)
    table = KeyedTable(
        run.stage("last_activity"),
        "user_id bigint, loans bigint, holds bigint, last_loan_finish timestamp, "
        "last_hold_request timestamp, last_activity timestamp",
        key=["user_id"],
    )
    loans = read_inbox_stream(spark, inbox, LOANS).selectExpr(
        "usr", "true AS loan", "xact_finish"
    )
    holds = read_inbox_stream(spark, inbox, HOLDS).selectExpr(
        "usr", "true AS hold", "request_time"
    )
    account_activity = (
        union_all([loans, holds])
        .filter("usr IS NOT NULL")
        .groupBy(col("usr").alias("user_id"))
        .agg(
            count("loan").alias("loans"),
            count("hold").alias("holds"),
            F.max("xact_finish").alias("last_loan_finish"),
            F.max("request_time").alias("last_hold_request"),
        )
        .withColumn("last_activity", greatest("last_loan_finish", "last_hold_request"))
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_id, batch_df)

    return StreamJob(run, account_activity, table, upsert_batch, output_mode="update")


def track_eligibility(
    spark: SparkSession,
    inbox: str,
    output: str,
    source: Source,
    campaign: Campaign = DEFAULT_CAMPAIGN,
) -> StreamJob:
    """Maintain the table of eligible accounts as loans, holds and bills arrive.

    The table is seeded with all candidates in ``source``. A single row is enough to disqualify an
    account, so each batch is evaluated independently, and a removed account is never re-added.
    """
    snapshot = open_snapshot(spark, source, UNITS, schemas.GROUPS, ACCOUNTS, COPIES)
    settings = {"inbox": inbox, "source": snapshot, "campaign": campaign}
    run = RunFolder.start(spark, output, "track_eligibility", **settings)
    table = KeyedTable(
        run.stage("eligible"),
        "patron_id bigint, home_ou bigint, retention_years int",
        ["patron_id"],
    )
    candidates = run.store(
        "candidates", lambda: eligibility.candidates(snapshot, campaign)
    )
    table.begin_with(candidates)
    lost = eligibility.lost_copies(snapshot[COPIES], campaign)

    def remove_ineligible(batch_df: DataFrame, batch_id: int) -> None:
        history = eligibility.aggregate_account_history(
            batch_df, lost, campaign.earliest_cutoff
        )
        ineligible = eligibility.assess_eligibility(
            candidates, history, how="inner"
        ).filter("NOT eligible")
        table.upsert(batch_id, ineligible, deleted=True)

    streams = (read_inbox_stream(spark, inbox, name) for name in (LOANS, HOLDS, BILLS))
    return StreamJob(run, eligibility.history_rows(*streams), table, remove_ineligible)


def alert_on_member_activity(
    spark: SparkSession,
    inbox: str,
    output: str,
    source: Source,
    campaign: Campaign = DEFAULT_CAMPAIGN,
) -> StreamJob:
    """Write an alert whenever a loan or hold shows that a bucket member should not be erased.

    Members whose library is unknown fall back to the default retention period.
    """
    snapshot = open_snapshot(
        spark, source, UNITS, ACCOUNTS, COPIES, schemas.BUCKETS, schemas.ITEMS
    )
    run = RunFolder.start(
        spark, output, "alert_on_member_activity", inbox=inbox, campaign=campaign
    )
    table = AppendOnlyTable(
        run.stage("alerts"),
        "reason string, row_id bigint, user_id bigint, activity_time timestamp",
    )
    home_libraries = snapshot[ACCOUNTS].selectExpr("id AS user_id", "home_ou")
    policies = Lookup(
        eligibility.library_policy(snapshot[UNITS], campaign), "library_id"
    )
    cutoff = coalesce("cutoff", lit(campaign.cutoff(campaign.default_years))).alias(
        "cutoff"
    )
    member_libraries = target_ids(snapshot, campaign).join(
        home_libraries, "user_id", "left"
    )
    cutoffs = policies.join(member_libraries, "home_ou", how="left").select(
        "user_id", cutoff
    )
    members = Lookup(cutoffs, "user_id")
    lost = eligibility.lost_copies(snapshot[COPIES], campaign)

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        # Loan columns are null in hold rows, and vice versa.
        member_activity = lost.flag(
            members.join(batch_df, "usr"), {"target_copy": "is_lost"}
        )
        alerts = member_activity.selectExpr(
            """explode(array(
                IF(is_lost, 'lost_item', NULL),
                IF(xact_finish > cutoff, 'recent_loan', NULL),
                IF(request_time > cutoff, 'recent_hold', NULL)
            )) AS reason""",
            "id AS row_id",
            "usr AS user_id",
            "coalesce(xact_finish, request_time) AS activity_time",
        )
        table.append(batch_id, alerts.filter("reason IS NOT NULL"))

    loans = read_inbox_stream(spark, inbox, LOANS).select(
        "id", "usr", "target_copy", "xact_finish"
    )
    holds = read_inbox_stream(spark, inbox, HOLDS).select("id", "usr", "request_time")
    return StreamJob(run, union_all([loans, holds]), table, write_alerts)


def scrub_late_loans(
    spark: SparkSession,
    inbox: str,
    output: str,
    source: Source,
    campaign: Campaign = DEFAULT_CAMPAIGN,
) -> StreamJob:
    """Apply the erasure rules to loans before storing them, so erased accounts don't reappear.

    After another campaign, restart the job with the newer snapshot as its ``source``.
    """
    accounts = open_snapshot(spark, source)[ACCOUNTS]
    run = RunFolder.start(spark, output, "scrub_late_loans", inbox=inbox)
    table = AppendOnlyTable(run.stage(LOANS), schemas.get_schema_ddl(LOANS))
    erased_ids = IdSet(
        materialize(accounts.filter(eligibility.is_erased(campaign)).select("id"))
    )

    def scrub_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(
            batch_id, build_rewrite(batch_df, LOANS, erased_ids, campaign.heir).result()
        )

    return StreamJob(run, read_inbox_stream(spark, inbox, LOANS), table, scrub_batch)
