"""Tests that streaming jobs match batch results despite arrival order, restarts and failures."""

import random
from collections import Counter
from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader
from pyspark.sql.functions import col

from fallow.jobs.sql import prepend_ctes
from fallow.session import create_local_dataframe
from fallow.sources.run_folder import RunFolder
from fallow.sources.schemas import (
    ACCOUNTS,
    BILLS,
    BUCKETS,
    COPIES,
    EVENTS,
    HOLDS,
    ITEMS,
    LOANS,
    UNITS,
)
from fallow.streaming import activity, review
from fallow.streaming.runner import MAX_FILES_CONF_KEY
from fallow.streaming.tables import KeyedTable
from tests.support import one_by_one
from tests.support.messy import BUCKET_NAME_PREFIX
from tests.support.tables import (
    assert_matches_sql,
    assert_same_rows,
    read_snapshot,
    collect_dicts,
    settings,
    collect_unique_tuples,
    utc,
    write_snapshot,
    write_table,
)


@pytest.fixture
def replay(spark, tmp_path, output):
    """Stream tables in three micro-batches, injecting a failure into each of the first two.

    The first batch is written but fails before Spark commits it to the checkpoint. The second
    fails just before its final write, after any earlier writes have completed.
    """
    input_dir = str(tmp_path / "inbox")

    def run_with_failures(build_job, tables, **job_kwargs):
        def write_input_part(part):
            for table, rows in tables.items():
                start, stop = (len(rows) * n // 3 for n in (part, part + 1))
                write_table(
                    f"{input_dir}/{table}/{part}.parquet", table, rows[start:stop]
                )

        write_input_part(0)
        job = build_job(spark, input_dir, output, **job_kwargs)

        def store_and_fail(batch_df, batch_id):
            job.store_batch(batch_df, batch_id)
            raise OSError("power cut")

        with pytest.raises(StreamingQueryException, match="power cut"):
            replace(job, store_batch=store_and_fail).catch_up()
        write_input_part(1)
        job.table.folder.produce = Mock(side_effect=OSError("disk full"))
        with pytest.raises(StreamingQueryException, match="disk full"):
            job.catch_up()
        write_input_part(2)
        with settings(spark, {MAX_FILES_CONF_KEY: "1"}):
            job = build_job(spark, input_dir, output, **job_kwargs)
        result_df = job.catch_up()
        assert job.table.has(2)
        return result_df

    return run_with_failures


def read_shuffled_tables(source, *table_names):
    tables = read_snapshot(source)
    return {
        name: random.Random(1).sample(tables[name], len(tables[name]))
        for name in table_names
    }


def test_last_activity_matches_batch_query(replay, messy):
    expected_sql = """
        SELECT usr AS user_id, count(loan) AS loans, count(*) - count(loan) AS holds,
               max(xact_finish) AS last_loan_finish, max(request_time) AS last_hold_request,
               max(coalesce(xact_finish, request_time)) AS last_activity
        FROM (SELECT *, true AS loan FROM action_circulation
              UNION ALL BY NAME FROM action_hold_request)
        WHERE usr IS NOT NULL GROUP BY usr
    """
    assert_matches_sql(
        replay(activity.track_last_activity, read_shuffled_tables(messy, LOANS, HOLDS)),
        expected_sql,
        messy,
    )


def test_eligibility_matches_reference(replay, messy, either_strategy):
    eligible_df = replay(
        activity.track_eligibility,
        read_shuffled_tables(messy, LOANS, HOLDS, BILLS),
        source=messy,
    )
    assert sorted(row["patron_id"] for row in collect_dicts(eligible_df)) == sorted(
        one_by_one.eligible(read_snapshot(messy))
    )


def test_scrubbing_late_loans_matches_rerunning_erasure(replay, messy, either_strategy):
    tables = read_snapshot(messy)
    erased_ids = [
        account["id"]
        for account in tables[ACCOUNTS]
        if "-PURGED-" in (account["usrname"] or "")
    ]
    scrubbed_df = replay(
        activity.scrub_late_loans, read_shuffled_tables(messy, LOANS), source=messy
    )
    assert_same_rows(
        collect_dicts(scrubbed_df), one_by_one.erase(tables, erased_ids)[LOANS]
    )


def test_alerts_on_bucket_member_activity(replay, tmp_path, either_strategy):
    recent = utc("2020-01-01")
    older = utc("2017-01-01")
    source = write_snapshot(
        tmp_path / "in",
        {
            UNITS: [{"id": 1, "shortname": "ROCKVL"}],
            ACCOUNTS: [{"id": 7, "home_ou": 1}],
            COPIES: [{"id": 5, "status": 3}],
            BUCKETS: [{"id": 1, "name": BUCKET_NAME_PREFIX}],
            ITEMS: [{"bucket": 1, "target_user": user_id} for user_id in (1, 7, 7, 8)],
        },
    )
    loans = [
        (1, 7, 5, older),
        (2, 8, 5, None),
        (3, 8, 6, older),
        (4, 1, 5, recent),
        (5, 9, 5, recent),
    ]
    holds = [(1, 8, recent), (2, 8, older), (3, 7, None)]
    input_tables = {
        LOANS: [
            dict(zip(("id", "usr", "target_copy", "xact_finish"), loan))
            for loan in loans
        ],
        HOLDS: [dict(zip(("id", "usr", "request_time"), hold)) for hold in holds],
    }
    alerts_df = replay(activity.alert_on_member_activity, input_tables, source=source)
    assert alerts_df.count() == 4
    assert collect_unique_tuples(alerts_df) == {
        ("lost_item", 1, 7, older),
        ("recent_loan", 1, 7, older),
        ("lost_item", 2, 8, None),
        ("recent_hold", 1, 8, recent),
    }


def test_review_decisions_match_batch_query(
    spark, replay, messy, output, either_strategy
):
    input_tables = read_shuffled_tables(messy, EVENTS)
    decisions_df = replay(review.track_review_decisions, input_tables, source=messy)
    assert_matches_sql(decisions_df, prepend_ctes("SELECT * FROM decisions"), messy)
    quarantined_df = (
        spark.read.parquet(f"{output}/quarantine")
        .filter("defect = 'no_bucket'")
        .drop("defect")
    )
    assert_same_rows(
        collect_dicts(quarantined_df),
        [event for event in input_tables[EVENTS] if event["bucket"] is None],
    )


def test_daily_counts_include_each_event_exactly_once(replay, messy, either_strategy):
    expected_sql = """
        SELECT bucket_id, (event_time AT TIME ZONE 'UTC')::DATE AS review_date,
               count(*) FILTER (change_type = 'remove') AS removals,
               count(*) FILTER (change_type = 'add') AS additions, NOT in_time AS after_deadline
        FROM valid_events GROUP BY ALL
    """
    counts_df = replay(
        review.count_review_edits, read_shuffled_tables(messy, EVENTS), source=messy
    )
    assert_matches_sql(counts_df, prepend_ctes(expected_sql), messy)


def test_late_removals_cancel_purge_requests(replay, tmp_path, either_strategy):
    accounts = [
        {"id": user_id, "profile": 10, "mailing_address": min(user_id, 9)}
        for user_id in range(5, 11)
    ]
    buckets = [
        {"id": 1, "name": BUCKET_NAME_PREFIX},
        {"id": 2, "name": BUCKET_NAME_PREFIX},
        {"id": 3, "name": "Gifts"},
    ]
    source = write_snapshot(tmp_path / "in", {ACCOUNTS: accounts, BUCKETS: buckets})
    # Tuples are (user ID, bucket ID, day in February). Removals arrive after all additions.
    additions = [
        (5, 1, 2),
        (6, 1, 2),
        (6, 1, 4),
        (6, 1, 6),
        (7, 1, 2),
        (8, 3, 2),
        (9, 1, 5),
        (1, 1, 2),
        (99, 1, 1),
    ]
    removals = [(5, 1, 2), (6, 1, 3), (7, 2, 3), (9, 1, 4)]
    events = [
        {
            "event_id": event_id,
            "target_user": user_id,
            "bucket": bucket_id,
            "event_time": utc(f"2024-02-0{day}"),
            "change_type": "add" if event_id < len(additions) else "remove",
        }
        for event_id, (user_id, bucket_id, day) in enumerate(additions + removals)
    ]
    assert collect_unique_tuples(
        replay(
            review.queue_purge_requests, {EVENTS: events + events[:2]}, source=source
        )
    ) == {
        (6, utc("2024-02-04"), "ready"),
        (7, utc("2024-02-02"), "ready"),
        (9, utc("2024-02-05"), "shared_address"),
        (99, utc("2024-02-01"), "missing"),
    }


def test_keyed_table_applies_upserts_and_deletes_across_compactions(spark, output):
    table = KeyedTable(
        RunFolder.start(spark, output, "table"), "k int, v int", ["k"], copy_every=3
    )
    expected, rng = {0: 0, 9: 9}, random.Random(0)
    table.begin_with(
        create_local_dataframe(spark, list(expected.items()), "k int, v int")
    )
    for batch_id in range(8):
        changes = {key: rng.choice([None, batch_id]) for key in rng.sample(range(6), 3)}
        changes_df = create_local_dataframe(
            spark, list(changes.items()), "k int, v int"
        )
        table.upsert(batch_id, changes_df, deleted=col("v").isNull())
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert Counter(map(tuple, table.read().collect())) == Counter(expected.items())
    assert not any("batch_0" in file for file in table.read().inputFiles())
    retained_dirs = {"copy_2", "copy_5", *(f"batch_{i}" for i in range(2, 8))}
    assert {path.name for path in Path(output).iterdir()} == {"_run", *retained_dirs}


def test_keyed_table_preserves_files_written_before_restart(spark, output):
    for batch_id in range(3):
        table = KeyedTable(
            RunFolder.start(spark, output, "table"), "id long", ["id"], copy_every=1
        )
        table.upsert(batch_id, spark.range(batch_id + 1))
    assert len(table.folder.finished()) == 6


def test_stream_uses_rocksdb_state_store(spark, tmp_path, output):
    for table in (LOANS, HOLDS):
        write_table(f"{tmp_path}/inbox/{table}/0.parquet", table, [{"id": 1, "usr": 7}])
    activity.track_last_activity(spark, f"{tmp_path}/inbox", output).catch_up()
    assert (
        "RocksDBStateStoreProvider"
        in Path(output, "checkpoints/main/offsets/0").read_text()
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


@pytest.mark.parametrize(
    "build", [review.count_review_edits, review.queue_purge_requests]
)
def test_files_read_per_batch_do_not_increase(spark, tmp_path, monkeypatch, build):
    source = write_snapshot(
        tmp_path / "in", {BUCKETS: [{"id": 1, "name": BUCKET_NAME_PREFIX}]}
    )
    input_dir = f"{tmp_path}/inbox"
    output_dir = f"{tmp_path}/output"
    for batch_index in range(5):
        base_event = {"bucket": 1, "target_user": 7, "change_type": "add"}
        # Each batch has one event for its own day and one late-arriving event.
        events = [
            {
                "event_id": 10 * batch_index + day,
                "event_time": utc(f"2024-02-0{day}"),
                **base_event,
            }
            for day in (1, batch_index + 2)
        ]
        write_table(f"{input_dir}/{EVENTS}/{batch_index}.parquet", EVENTS, events)
    with settings(spark, {MAX_FILES_CONF_KEY: "1"}):
        job = build(spark, input_dir, output_dir, source)

    files_by_batch = []
    original_parquet = DataFrameReader.parquet

    def read_and_record_files(reader, *paths):
        df = original_parquet(reader, *paths)
        files_by_batch[-1].update(
            file for file in df.inputFiles() if output_dir in file
        )
        return df

    def store_and_track_reads(batch_df, batch_id):
        files_by_batch.append(set())
        with monkeypatch.context() as patch:
            patch.setattr(DataFrameReader, "parquet", read_and_record_files)
            job.store_batch(batch_df, batch_id)

    replace(job, store_batch=store_and_track_reads).catch_up()
    assert len(files_by_batch) == 5 and 0 < len(files_by_batch[4]) <= len(
        files_by_batch[1]
    )
