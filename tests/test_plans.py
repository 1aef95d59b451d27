"""Tests for the physical plan properties that determine campaign performance."""

import re

import pytest
from pyspark.sql.functions import exists

from fallow import open_snapshot
from fallow.jobs import rewrites, screening, selection, steps
from fallow.jobs.intake import load_snapshot
from fallow.operators import eligibility
from fallow.operators.id_set import IdSet
from fallow.operators.rewrite import may_be_updated, build_rewrite, update_triggers
from fallow.operators.rules import DELETIONS, REASSIGNMENTS
from fallow.session import materialize
from fallow.settings import DEFAULT_CAMPAIGN
from fallow.sources.schemas import BILLS, COPIES, HOLDS, LINKED, LOANS
from tests.support.tables import get_physical_plan


def shuffles(df):
    """Return the input columns of each shuffle exchange in the physical plan."""
    exchanges = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]", get_physical_plan(df)
    )
    return [set(re.findall(r"(\w+)#\d+", columns)) for columns in exchanges]


def rewrite_linked_records(spark, source):
    targets = IdSet(materialize(spark.range(2, 500)))
    linked_df = open_snapshot(spark, source)[LINKED]
    return build_rewrite(
        linked_df, LINKED, targets, 1, DELETIONS + REASSIGNMENTS
    ).result()


def test_selection_pushes_down_filters_and_shuffles_history_once(spark, sample):
    eligible_df = selection.eligible_patrons(spark, sample)
    plan = get_physical_plan(eligible_df)
    for pushed_filter in (
        "EqualTo(deleted,true)",
        "GreaterThan(xact_finish,",
        "GreaterThan(request_time,",
        "IsNull(xact_finish)",
    ):
        assert pushed_filter in plan
    assert not re.search(r"ReadSchema: .*(email|circ_staff|xact_start)", plan)
    assert len(shuffles(eligible_df)) == 1


@pytest.mark.parametrize(
    ("step", "needed"),
    [
        (steps.exclude_lost_items, {LOANS, COPIES}),
        (steps.exclude_recent_loans, {LOANS}),
        (steps.exclude_recent_holds, {HOLDS}),
        (steps.exclude_open_bills, {BILLS}),
    ],
)
def test_exclusion_step_scans_only_required_tables_once(spark, sample, step, needed):
    scanned_tables = re.findall(
        r"Location: .*/(\w+)\.parquet", get_physical_plan(step(spark, sample))
    )
    assert sorted(
        t for t in scanned_tables if t in (LOANS, COPIES, HOLDS, BILLS)
    ) == sorted(needed)


def test_only_history_of_flagged_accounts_is_shuffled(spark, sample):
    snapshot = open_snapshot(spark, sample)
    flagged_df = eligibility.flagged_accounts(snapshot, DEFAULT_CAMPAIGN).selectExpr(
        "id AS patron_id"
    )
    history_df = eligibility.flagged_history(snapshot, DEFAULT_CAMPAIGN)
    assert (
        not history_df.isEmpty()
        and history_df.join(flagged_df, "patron_id", "left_anti").isEmpty()
    )


def test_change_count_compares_only_loans_referencing_targets_or_heir(spark, sample):
    loans_df = open_snapshot(spark, sample)[LOANS]
    heir = 10**9
    rewritten_df = build_rewrite(
        loans_df, LOANS, IdSet(spark.range(2, 500)), heir
    ).result()
    candidate_count = rewritten_df.filter(may_be_updated(LOANS, heir)).count()
    assert (
        0
        < candidate_count
        == rewritten_df.exceptAll(loans_df).count()
        < loans_df.count() / 2
    )
    referencing_df = loans_df.filter(
        exists(update_triggers(LOANS), lambda user: user.between(2, 499))
    )
    assert (
        referencing_df.join(rewritten_df, "id", "left_semi").count() == candidate_count
    )


def test_guard_checks_use_two_shuffles(spark, sample):
    assert len(shuffles(screening.dry_run(spark, sample))) == 2


def test_rewrite_avoids_shuffle_when_targets_are_broadcast(spark, sample):
    assert shuffles(rewrite_linked_records(spark, sample)) == []


@pytest.mark.usefixtures("no_broadcast")
def test_rewrite_shuffles_wide_rows_once_without_broadcast(spark, sample):
    assert (
        sum(
            "message" in columns
            for columns in shuffles(rewrite_linked_records(spark, sample))
        )
        == 1
    )


def test_loaded_snapshot_prunes_partitions_by_source_table(spark, sample, output):
    load_snapshot(spark, sample, output)
    plan = get_physical_plan(rewrites.clear_curbside_notes(spark, output))
    assert re.search(r"PartitionFilters: .*action_curbside", plan)
