"""Tests for staging, review and end-to-end campaigns."""

from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from fallow import open_snapshot
from fallow.jobs import erasure, review, staging, steps
from fallow.sources.run_folder import RunFolder
from fallow.sources.schemas import ACCOUNTS, BUCKETS, EVENTS, ITEMS, LINKED
from tests.support import one_by_one
from tests.support.messy import BUCKET_NAME_PREFIX
from tests.support.tables import (
    assert_same_rows,
    get_file_stats,
    read_snapshot,
    collect_dicts,
    collect_unique_tuples,
    utc,
    write_snapshot,
)

pytestmark = pytest.mark.side_by_side


def test_stage_buckets(spark, source, output):
    state = read_snapshot(source)
    placements = collect_dicts(staging.stage_buckets(spark, source, output=output))
    assert_same_rows(
        [
            {**row, "bucket_id": None} if row["new_bucket"] else row
            for row in placements
        ],
        one_by_one.placements(state, one_by_one.eligible(state)),
    )

    new_buckets = {
        (r["bucket_id"], r["library_id"], 1916108, r["bucket_name"])
        for r in placements
        if r["new_bucket"]
    }
    existing_ids = {bucket["id"] for bucket in state[BUCKETS]} | {
        item["bucket"] for item in state[ITEMS]
    }
    assert len({bucket[0] for bucket in new_buckets} - existing_ids) == len(
        {bucket[1] for bucket in new_buckets}
    )

    run = RunFolder(spark, output)
    assert collect_unique_tuples(run.read(BUCKETS)) == new_buckets | {
        tuple(bucket.values()) for bucket in state[BUCKETS]
    }
    new_items = [
        {"bucket": r["bucket_id"], "target_user": r["patron_id"]}
        for r in placements
        if r["outcome"] == "added"
    ]
    assert_same_rows(collect_dicts(run.read(ITEMS)), state[ITEMS] + new_items)
    unplaced_counts = Counter(
        row["library_id"] for row in placements if row["outcome"] == "unplaced"
    )
    assert collect_unique_tuples(
        run.read("unplaced_libraries").select("library_id", "accounts")
    ) == set(unplaced_counts.items())


def test_stage_buckets_is_idempotent(spark, sample, output):
    first_run = collect_dicts(staging.stage_buckets(spark, sample, output=output))
    assert {row["outcome"] for row in first_run} == {"added", "present", "unplaced"}
    rerun_df = staging.stage_buckets(spark, [sample, output])
    expected = [
        {**r, "new_bucket": False, "outcome": r["outcome"].replace("added", "present")}
        for r in first_run
    ]
    assert_same_rows(collect_dicts(rerun_df), expected)


def test_previews_match_staged_tables(spark, messy, output):
    staging.stage_buckets(spark, messy, output=output)
    for preview, table in [
        (steps.create_buckets, BUCKETS),
        (steps.fill_buckets, ITEMS),
    ]:
        staged_df = open_snapshot(spark, output)[table]
        assert_same_rows(collect_dicts(preview(spark, messy)), collect_dicts(staged_df))


def test_new_buckets_get_unused_ids_when_max_bigint_is_in_use(spark, messy, tmp_path):
    state = read_snapshot(messy)
    state[ITEMS].append({"bucket": 2**63 - 1, "target_user": 5})
    placements_df = staging.stage_buckets(
        spark, write_snapshot(tmp_path, state)
    ).filter("new_bucket")
    new_bucket_ids = dict(
        collect_unique_tuples(
            placements_df.select("library_id", "bucket_id").distinct()
        )
    )
    assert new_bucket_ids and len(
        set(new_bucket_ids.values()) - {item["bucket"] for item in state[ITEMS]}
    ) == len(new_bucket_ids)


def test_separate_stages_match_full_campaign_with_orphan_event(spark, messy, tmp_path):
    state = read_snapshot(messy)
    next_id = 1 + max(item["bucket"] or 0 for item in state[ITEMS])
    state[ACCOUNTS].append({"id": 777, "profile": 10, "deleted": False})
    orphan_event = {"bucket": next_id, "target_user": 777, "change_type": "add"}
    state[EVENTS].append(
        {"event_id": 10**6, "event_time": utc("2024-01-05"), **orphan_event}
    )
    source = write_snapshot(tmp_path / "in", state)
    staged_dir = str(tmp_path / "staged")
    reviewed_dir = str(tmp_path / "reviewed")

    staging.stage_buckets(spark, source, output=staged_dir)
    review.apply_review(spark, [source, staged_dir], output=reviewed_dir)
    outcomes = collect_unique_tuples(
        erasure.purge_from_buckets(spark, [source, staged_dir, reviewed_dir])
    )
    campaign_df = erasure.run_campaign(spark, source).filter(
        "status NOT IN ('kept', 'unplaced')"
    )
    assert outcomes == collect_unique_tuples(
        campaign_df.drop("eligible")
    ) and 777 not in dict(outcomes)


def test_apply_review_is_idempotent_and_quarantines_invalid_events(
    spark, messy, output
):
    first_run = collect_dicts(review.apply_review(spark, messy, output=output))
    assert_same_rows(
        collect_dicts(review.apply_review(spark, [messy, output])), first_run
    )

    def is_valid(event):
        has_required_fields = None not in (
            event["bucket"],
            event["target_user"],
            event["event_time"],
        )
        return has_required_fields and event["change_type"] in ("add", "remove")

    invalid_events = [
        event for event in read_snapshot(messy)[EVENTS] if not is_valid(event)
    ]
    assert_same_rows(
        collect_dicts(RunFolder(spark, output).read("quarantine").drop("defect")),
        invalid_events,
    )


def test_drop_buckets_preserves_items_in_other_buckets(spark, messy, output):
    state = read_snapshot(messy)
    remaining_buckets = collect_dicts(staging.drop_buckets(spark, messy, output=output))
    dropped_ids = {bucket["id"] for bucket in state[BUCKETS]} - {
        bucket["id"] for bucket in remaining_buckets
    }
    expected_items = [
        item for item in state[ITEMS] if item["bucket"] not in dropped_ids
    ]
    assert_same_rows(collect_dicts(open_snapshot(spark, output)[ITEMS]), expected_items)
    assert_same_rows(
        collect_dicts(staging.drop_buckets(spark, output)), remaining_buckets
    )


def test_bucket_listings_are_sorted_with_nulls_last(spark, messy):
    for job, column in [
        (staging.bucket_directory, "library_name"),
        (staging.bucket_members, "user_id"),
    ]:
        values = [row[column] for row in collect_dicts(job(spark, messy))]
        sorted_non_null = sorted(value for value in values if value is not None)
        assert None in values and values == sorted_non_null + [None] * (
            len(values) - len(sorted_non_null)
        )


def test_bucket_members_excludes_orphan_items(spark, messy):
    assert any(item["bucket"] == 720 for item in read_snapshot(messy)[ITEMS])
    assert staging.bucket_members(spark, messy, bucket_id=720).isEmpty()


def test_review_sample_is_deterministic_and_uniform(spark, tmp_path):
    bucket_sizes = {1: 3, **dict.fromkeys(range(2, 302), 40)}
    buckets = [
        {"id": bucket_id, "name": BUCKET_NAME_PREFIX}
        for bucket_id in (0, *bucket_sizes)
    ]
    items = [
        {"bucket": b, "target_user": user_id}
        for b, size in bucket_sizes.items()
        for user_id in (None, 0, 0, *range(size))
    ]
    source = write_snapshot(tmp_path / "a", {BUCKETS: buckets, ITEMS: items})
    reversed_source = write_snapshot(
        tmp_path / "b", {BUCKETS: buckets, ITEMS: items[::-1]}
    )

    sampled_rows = collect_unique_tuples(review.review_sample(spark, source))
    assert {(b, rank, size) for b, rank, _, size in sampled_rows} == {
        (b, rank + 1, size)
        for b, size in bucket_sizes.items()
        for rank in range(min(size, 20))
    }
    assert len(
        {(bucket_id, user_id) for bucket_id, _, user_id, _ in sampled_rows}
    ) == len(sampled_rows)
    sample_counts = Counter(user_id for _, _, user_id, _ in sampled_rows)
    assert sample_counts.keys() == set(range(40)) and all(
        115 < count < 185 for count in sample_counts.values()
    )
    assert (
        collect_unique_tuples(review.review_sample(spark, reversed_source))
        == sampled_rows
    )
    assert (
        collect_unique_tuples(review.review_sample(spark, source, seed=1))
        != sampled_rows
    )


def test_campaign_resumes_from_last_completed_stage(spark, messy, output):
    snapshot = open_snapshot(spark, messy)
    failing_df = snapshot[LINKED].withColumn(
        "title", raise_error("lost file").cast("string")
    )
    with pytest.raises(PySparkException, match="lost file"):
        failing_snapshot = snapshot.with_tables({LINKED: failing_df}, snapshot.version)
        erasure.run_campaign(spark, failing_snapshot, output=output)
    stats_after_failure = get_file_stats(output)
    run = RunFolder(spark, output)
    assert not run.is_complete() and run.has("bucket_directory")

    outcomes = collect_dicts(erasure.run_campaign(spark, messy, output=output))
    assert (
        run.is_complete()
        and stats_after_failure.items() <= get_file_stats(output).items()
    )

    state = read_snapshot(messy)
    state[BUCKETS] = collect_dicts(open_snapshot(spark, f"{output}/staged")[BUCKETS])
    state[ITEMS] = collect_dicts(open_snapshot(spark, f"{output}/reviewed")[ITEMS])
    purged_ids = {
        outcome["user_id"] for outcome in outcomes if outcome["status"] == "purged"
    }
    assert purged_ids == one_by_one.purged(state)
    assert run.read("totals").first()["total_purged"] == len(purged_ids)
    one_by_one.assert_same_state(
        open_snapshot(spark, f"{output}/erased"), one_by_one.erase(state, purged_ids)
    )


def test_repeat_campaign(spark, source):
    state = read_snapshot(source)
    initially_eligible = one_by_one.eligible(state)
    purged_state = one_by_one.after_purge(source)
    eligible_next_year = one_by_one.eligible(
        purged_state, utc("2020-02-28 12:00"), utc("2017-02-28 12:00")
    )
    assert collect_unique_tuples(erasure.repeat_campaign(spark, source)) == {
        (
            row["patron_id"],
            row["library_id"],
            row["outcome"],
            row["patron_id"] not in initially_eligible,
        )
        for row in one_by_one.placements(purged_state, eligible_next_year)
    }
