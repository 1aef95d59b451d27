"""Campaign stages. Each writes its tables and passes the updated snapshot to the next stage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from fallow.operators import buckets, review
from fallow.operators.eligibility import eligible_accounts
from fallow.operators.guards import count_outcomes
from fallow.operators.rules import STANDARD_RULES, Rule
from fallow.plans.erasure import OUTCOMES, purge
from fallow.session import union_all
from fallow.settings import Campaign
from fallow.sources.run_folder import RunFolder
from fallow.sources.schemas import ALL_TABLES, BUCKETS, EVENTS, ITEMS
from fallow.sources.snapshot import Snapshot

ELIGIBLE = "eligible"
LIBRARIES = "libraries"
UNPLACED_LIBRARIES = "unplaced_libraries"
PLACEMENTS = "placements"
DIRECTORY = "bucket_directory"
QUARANTINE = "quarantine"
TOTALS = "totals"


def stage(run: RunFolder, tables: Snapshot, campaign: Campaign) -> Snapshot:
    """Add the eligible accounts to their libraries' buckets."""
    eligible = run.store(ELIGIBLE, lambda: eligible_accounts(tables, campaign))
    libraries = run.store(
        LIBRARIES, lambda: buckets.choose_buckets(eligible, tables, campaign)
    )
    placements = run.store(
        PLACEMENTS,
        lambda: buckets.assign_accounts_to_buckets(eligible, libraries, tables[ITEMS]),
    )
    outputs = run.store_all(
        {
            BUCKETS: lambda: buckets.create_buckets(
                tables[BUCKETS], libraries, campaign
            ),
            ITEMS: lambda: buckets.fill_buckets(tables[ITEMS], placements),
            UNPLACED_LIBRARIES: lambda: libraries.filter("problem IS NOT NULL").select(
                "library_id", "bucket_name", "problem", "accounts"
            ),
        }
    )
    run.mark_complete()
    return tables.with_tables({name: outputs[name] for name in (BUCKETS, ITEMS)})


def apply_review(run: RunFolder, tables: Snapshot, campaign: Campaign) -> Snapshot:
    """Merge the edits made before the deadline into the items and quarantine invalid events."""
    latest_edits = review.decisions(tables, campaign)
    outputs = run.store_all(
        {
            QUARANTINE: lambda: review.get_invalid_events(tables[EVENTS]),
            ITEMS: lambda: review.apply_decisions(tables[ITEMS], latest_edits),
        }
    )
    run.mark_complete()
    return tables.with_tables({ITEMS: outputs[ITEMS]})


def run_full_campaign(
    run: RunFolder,
    tables: Snapshot,
    campaign: Campaign,
    rules: Sequence[Rule] = STANDARD_RULES,
) -> DataFrame:
    """Stage, review, erase and report, using the ``staged``, ``reviewed`` and ``erased`` folders."""
    staging_run = run.stage("staged")
    staged = stage(staging_run, tables, campaign)
    run.store(DIRECTORY, lambda: buckets.list_library_buckets(staged, campaign))
    reviewed = apply_review(run.stage("reviewed"), staged, campaign)
    screened = purge(run.stage("erased"), reviewed, campaign, rules, now=ALL_TABLES)
    outputs = run.store_all(
        {
            OUTCOMES: lambda: _get_account_outcomes(
                staging_run.read(ELIGIBLE), staged, screened, campaign
            ),
            TOTALS: lambda: count_outcomes(screened),
        }
    )
    run.mark_complete()
    return outputs[OUTCOMES]


def _get_account_outcomes(
    eligible: DataFrame, staged: Snapshot, screened: DataFrame, campaign: Campaign
) -> DataFrame:
    """Return the status of each account that was eligible, or in a bucket before or after review."""
    account_records = union_all(
        [
            eligible.selectExpr("patron_id AS user_id", "true AS eligible"),
            buckets.campaign_items(staged, campaign).selectExpr(
                "user_id", "true AS listed"
            ),
            screened,
        ]
    )
    default_status = when(count("listed") > 0, "kept").otherwise("unplaced")
    return (
        account_records.filter(~col("user_id").isin(campaign.protected_accounts))
        .groupBy("user_id")
        .agg(
            (count("eligible") > 0).alias("eligible"),
            coalesce(F.max("status"), default_status).alias("status"),
        )
    )
