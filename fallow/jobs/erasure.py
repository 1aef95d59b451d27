"""Jobs that erase accounts across the whole database.

Each job validates its input, writes the new state to a new folder and then marks the run complete.
The input is never modified. Rerunning a job with the same output folder resumes it from where it
stopped.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from fallow.functions.dates import add_years
from fallow.operators.buckets import target_ids
from fallow.operators.eligibility import eligible_accounts
from fallow.operators.guards import PURGED, purged_accounts, resolve_targets
from fallow.operators.heirs import HeirMapping, screen_requests
from fallow.operators.id_set import IdSet
from fallow.operators.inventory import count_agent_references
from fallow.operators.lookup import Lookup
from fallow.operators.retries import outcomes_with_retries
from fallow.operators.rules import STANDARD_RULES, Rule
from fallow.operators.verification import find_erasure_violations
from fallow.plans.campaign import PLACEMENTS, stage, run_full_campaign
from fallow.plans.erasure import (
    OUTCOMES,
    TARGETS,
    Erasure,
    purge,
    settle_requests,
    start_erasure,
)
from fallow.session import materialize, new_shared_path, union_all
from fallow.settings import DEFAULT_CAMPAIGN, Campaign
from fallow.sources.layout import NATIVE_LAYOUT, Layout
from fallow.sources.schemas import (
    ACCOUNT_HISTORY,
    ACCOUNTS,
    ADDRESS_HISTORY,
    ALL_TABLES,
    DEPENDENT_TABLES,
    ERASURE_TABLES,
    EVENTS,
    ITEMS,
    LOANS,
    STATE_TABLES,
)
from fallow.sources.snapshot import Snapshot, Source, open_snapshot


def purge_user_data(
    spark: SparkSession,
    source: Source,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    output: str | None = None,
    ids: DataFrame | None = None,
    rules: Sequence[Rule] = STANDARD_RULES,
) -> DataFrame:
    """Apply the erasure rules to a list of accounts and count the affected rows per source table.

    Targets the ``user_id`` values in ``ids``, or the bucket members by default. No guards apply,
    and the account rows are deactivated but not anonymized. References are reassigned to
    ``campaign.heir``, or to account 1 if that is None. Only the reporter tables are optional.
    The counts compare the written tables with the input.
    """
    tables = open_snapshot(spark, source, *ERASURE_TABLES)
    run = start_erasure(tables, output, "purge_user_data", campaign, rules, ids)
    targets = run.store(TARGETS, lambda: target_ids(tables, campaign, ids))
    erasure = Erasure(tables, IdSet(targets), campaign, rules, anonymize=False)
    erased_tables = erasure.write(run, ERASURE_TABLES)
    run.mark_complete()
    return erasure.measure(erased_tables, ERASURE_TABLES).selectExpr(
        "table_name",
        "rows_before",
        "rows_before - rows_after AS rows_deleted",
        "rows_changed",
    )


def delete_users(
    spark: SparkSession,
    source: Source,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    output: str | None = None,
    ids: DataFrame | None = None,
    rules: Sequence[Rule] = STANDARD_RULES,
) -> DataFrame:
    """Erase a list of accounts by cleaning up dependent rows and anonymizing the account rows.

    Targets the ``user_id`` values in ``ids``, or the bucket members by default. No address guards
    apply; use :func:`erase_named_accounts` to enforce them. Unknown accounts and accounts without
    a profile are skipped entirely. Returns the written account table.
    """
    tables = open_snapshot(spark, source, *STATE_TABLES)
    run = start_erasure(tables, output, "delete_users", campaign, rules, ids)
    matched_accounts = resolve_targets(
        target_ids(tables, campaign, ids), tables[ACCOUNTS]
    )
    targets = run.store(TARGETS, lambda: matched_accounts.selectExpr("id AS user_id"))
    erased_tables = Erasure(tables, IdSet(targets), campaign, rules).write(
        run, STATE_TABLES
    )
    run.mark_complete()
    return erased_tables[ACCOUNTS]


def erase_named_accounts(
    spark: SparkSession,
    source: Source,
    requests: DataFrame,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    output: str | None = None,
    rules: Sequence[Rule] = STANDARD_RULES,
    trial: bool = False,
) -> DataFrame:
    """Erase the requested accounts that pass the guards, reassigning references to their heirs.

    ``requests`` has a ``user_id`` column and an optional ``heir_id``, where null means the
    campaign's heir. An account is skipped if it doesn't exist ('missing'), if one of its addresses
    is still referenced ('referenced'), or if its heir doesn't exist or is also requested for
    erasure ('bad_heir'). All other accounts get the status 'purged'.

    Returns each account's status and ``heir_references``, the number of agent references to its
    heir after the erasure. ``trial`` is a dry run that returns the same result but writes no tables.
    """
    tables = open_snapshot(spark, source, *STATE_TABLES)
    requests, digest = settle_requests(requests, campaign)
    if trial:
        outcomes = materialize(screen_requests(requests, tables))
    else:
        job_name = "erase_named_accounts"
        run = start_erasure(tables, output, job_name, campaign, rules, requests=digest)
        outcomes = run.store(OUTCOMES, lambda: screen_requests(requests, tables))
    heirs = HeirMapping(outcomes.filter(col("status") == PURGED))
    erasure = Erasure(tables, purged_accounts(outcomes), campaign, rules, heirs=heirs)
    if trial:
        erased_tables = erasure.preview(DEPENDENT_TABLES)
    else:
        erased_tables = erasure.write(
            run, ALL_TABLES if EVENTS in tables else STATE_TABLES
        )
        run.mark_complete()
    heir_ids = outcomes.selectExpr("heir_id AS user_id").distinct()
    ref_counts = Lookup(
        count_agent_references(erased_tables).join(heir_ids, "user_id"), "user_id"
    )
    return ref_counts.join(outcomes, "heir_id", how="left").selectExpr(
        "user_id", "heir_id", "status", "zeroifnull(cells) AS heir_references"
    )


def purge_from_buckets(
    spark: SparkSession,
    source: Source,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    output: str | None = None,
    rules: Sequence[Rule] = STANDARD_RULES,
) -> DataFrame:
    """Erase every account in the campaign buckets that passes the address guards.

    Targets are selected by bucket membership without rechecking eligibility. Returns each member's
    outcome.
    """
    tables = open_snapshot(spark, source, *STATE_TABLES)
    run = start_erasure(tables, output, "purge_from_buckets", campaign, rules)
    return purge(run, tables, campaign, rules)


def purge_with_retries(
    spark: SparkSession,
    source: Source,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    output: str | None = None,
    rules: Sequence[Rule] = STANDARD_RULES,
) -> DataFrame:
    """Erase the bucket members that pass the guards immediately or once their blockers are erased.

    Equivalent to retrying failed erasures until no more succeed, but writes each table only once.
    Returns each member's outcome and the attempt on which it would have succeeded.
    """
    tables = open_snapshot(spark, source, *STATE_TABLES)
    run = start_erasure(tables, output, "purge_with_retries", campaign, rules)
    return purge(run, tables, campaign, rules, settle=outcomes_with_retries)


def verify_erasure(
    spark: SparkSession,
    source: Source,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    output: str | None = None,
    rules: Sequence[Rule] = STANDARD_RULES,
) -> DataFrame:
    """Check the output of an erasure for residual account data and broken references.

    ``output`` is the output folder of :func:`purge_from_buckets`, which is run first if needed.
    Verify before deleting the input, as it is the only remaining source of the email addresses.
    Returns cell counts per table and column for each of these findings:

    - 'still_mentioned': the cell contains the id of an erased account.
    - 'not_anonymous': the cell is in an erased account's row and holds personal data or a privilege.
    - 'email_in_text': the cell's text contains the email address of an erased account.
    - 'broken_pointer': the cell references an address that the erasure deleted.
    """
    tables = open_snapshot(spark, source, *STATE_TABLES)
    run = start_erasure(tables, output, "purge_from_buckets", campaign, rules)
    purged_ids = purged_accounts(purge(run, tables, campaign, rules))
    erased_tables = Snapshot.from_folder(spark, run.path).with_layout(tables.layout)
    findings = find_erasure_violations(tables, erased_tables, purged_ids, campaign)
    return findings.groupBy("finding", "table_name", "column_name").agg(
        count("*").alias("cells")
    )


def resume_purge(
    spark: SparkSession,
    source: Source,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    output: str | None = None,
    rules: Sequence[Rule] = STANDARD_RULES,
    initial_tables: Sequence[str] = (ACCOUNTS, ITEMS),
) -> DataFrame:
    """Resume a partially written erasure and report its row counts.

    ``output`` is the folder of an interrupted :func:`purge_from_buckets` run. If nothing has been
    written there, the job simulates a restart: it writes ``initial_tables``, stops and resumes.
    Returns the number of rows written and changed per source table.
    """
    tables = open_snapshot(spark, source, *STATE_TABLES)
    run = start_erasure(tables, output, "purge_from_buckets", campaign, rules)
    if not run.finished():
        purge(run, tables, campaign, rules, now=initial_tables)
    purged_ids = purged_accounts(
        purge_from_buckets(spark, tables, campaign, run.path, rules)
    )
    erased_tables = Snapshot.from_folder(spark, run.path).with_layout(tables.layout)
    counts = Erasure(tables, purged_ids, campaign, rules).measure(
        erased_tables, STATE_TABLES
    )
    return counts.drop("rows_before")


def run_campaign(
    spark: SparkSession,
    source: Source,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    output: str | None = None,
    rules: Sequence[Rule] = STANDARD_RULES,
) -> DataFrame:
    """Run a full campaign: select, stage, apply review decisions, check guards, erase and report.

    ``campaign`` provides the as-of time and the review deadline. The erased state is written to
    ``<output>/erased`` in the source's layout. Returns the outcome for every eligible or listed
    account.
    """
    tables = open_snapshot(spark, source, *ALL_TABLES)
    tables.require(tables.layout.loan_history)
    run = start_erasure(tables, output, "run_campaign", campaign, rules)
    return run_full_campaign(run, tables, campaign, rules)


def campaign_from_source_export(
    spark: SparkSession,
    source: Source,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    output: str | None = None,
    rules: Sequence[Rule] = STANDARD_RULES,
    layout: Layout = NATIVE_LAYOUT,
) -> DataFrame:
    """Run a full campaign on a library system export, preserving its native layout.

    ``layout`` specifies the loan history table and the audit tables' columns, and ``campaign``
    holds the site's column defaults. Returns each account's outcome, along with its remaining
    ``live_loans`` and ``audit_rows`` and three of the reset columns, read back from the output.
    """
    tables = open_snapshot(spark, source).with_layout(layout)
    output = output or new_shared_path(spark, "run_campaign")
    outcomes = run_campaign(spark, tables, campaign, output, rules)
    erased_tables = Snapshot.from_folder(spark, f"{output}/erased").with_layout(layout)
    remaining_rows = union_all(
        [
            erased_tables[LOANS].selectExpr("usr AS user_id", "true AS loan"),
            erased_tables[ACCOUNT_HISTORY].selectExpr(
                "usr AS user_id", "true AS audit"
            ),
            erased_tables[ADDRESS_HISTORY].selectExpr(
                "address_id AS user_id", "true AS audit"
            ),
        ]
    )
    counts = remaining_rows.groupBy("user_id").agg(
        count("loan").alias("live_loans"), count("audit").alias("audit_rows")
    )
    reset_columns = ("standing", "net_access_level", "last_xact_id")
    accounts = erased_tables[ACCOUNTS].selectExpr("id AS user_id", *reset_columns)
    report = outcomes.join(counts, "user_id", "left").fillna(
        0, ["live_loans", "audit_rows"]
    )
    return report.join(accounts, "user_id", "left")


def repeat_campaign(
    spark: SparkSession,
    source: Source,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    output: str | None = None,
    rules: Sequence[Rule] = STANDARD_RULES,
    years_later: int = 1,
) -> DataFrame:
    """Erase the bucket members, then stage the next campaign on the erased state.

    Buckets remaining from the first campaign are reused. Returns the placement of each account
    eligible for the next campaign and whether the account is newly eligible.
    """
    tables = open_snapshot(spark, source, *STATE_TABLES)
    run = start_erasure(
        tables, output, "repeat_campaign", campaign, rules, years_later=years_later
    )
    purge_run = run.stage("erased")
    staging_run = run.stage("restaged")
    purge(purge_run, tables, campaign, rules)
    next_campaign = replace(campaign, as_of=add_years(campaign.as_of, years_later))
    stage(
        staging_run,
        Snapshot.from_layers([tables, Snapshot.from_run(purge_run)]),
        next_campaign,
    )
    run.mark_complete()
    prev_eligible = eligible_accounts(tables, campaign).selectExpr(
        "patron_id", "true AS was_eligible"
    )
    return (
        staging_run.read(PLACEMENTS)
        .join(prev_eligible, "patron_id", "left")
        .selectExpr(
            "patron_id",
            "library_id",
            "outcome",
            "was_eligible IS NULL AS newly_eligible",
        )
    )
