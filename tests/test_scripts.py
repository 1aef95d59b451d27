"""Tests for SQL script quoting, export and replay."""

import csv
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, spark_partition_id

from fallow.functions.dates import format_pg_timestamp
from fallow.functions.statements import quote_literal, unquote_literal
from fallow.jobs.scripts import (
    bucket_script,
    bucket_script_pages,
    export_purge_script,
    export_staging_script,
)
from fallow.operators.scripts import build_script_pages, add_page_numbers
from fallow.plans.scripts import read_script_csv, replay_script, write_script_csv
from fallow.session import create_local_dataframe, materialize
from fallow.settings import DEFAULT_CAMPAIGN, CampaignError
from fallow.sources.run_folder import RunFolder
from tests.support import one_by_one
from tests.support.messy import BUCKET_NAME_PREFIX
from tests.support.tables import (
    read_snapshot,
    collect_dicts,
    collect_unique_tuples,
    utc,
)

pytestmark = pytest.mark.side_by_side


def test_literal_quoting_round_trips(spark):
    cases = {
        "O'NEIL": "'O''NEIL'",
        "a\\b": "E'a\\\\b'",
        "": "''",
        "''\\\n": "E'''''\\\\\n'",
        None: None,
    }
    texts_df = create_local_dataframe(spark, [(text,) for text in cases], "text string")
    quoted = quote_literal(col("text"))
    assert collect_unique_tuples(
        texts_df.select("text", quoted, unquote_literal(quoted))
    ) == {(text, literal, text) for text, literal in cases.items()}


@pytest.mark.parametrize("text", ["2024-02-29 12:00:00", "2024-02-29 12:00:10.25"])
def test_timestamps_are_formatted_without_trailing_zeros(text):
    assert format_pg_timestamp(utc(text)) == f"{text}+00"


@pytest.mark.parametrize("export", [export_staging_script, export_purge_script])
def test_exported_files_match_returned_statements(spark, messy, output, export):
    rows = collect_dicts(export(spark, messy, output=output))
    for phase in (1, 2):
        written = b"".join(
            file.read_bytes() for file in Path(output, f"phase-{phase}").glob("part-*")
        )
        expected = "".join(
            f"{r['statement']}\n"
            for r in rows
            if r["phase"] == phase and r["statement"]
        )
        assert expected and Counter(written.decode().split("\n")) == Counter(
            expected.split("\n")
        )


@pytest.mark.usefixtures("either_strategy")
def test_paginated_script_matches_full_script(spark, sample):
    expected = set()
    for library, create_sql, insert_sql in collect_unique_tuples(
        bucket_script(spark, sample).dropna()
    ):
        lines = insert_sql.split("\n")
        for page, start in enumerate(range(0, len(lines), 10), start=1):
            text = "\n".join(lines[start : start + 10])
            expected.add((library, page, None if start else create_sql, text))
    pages_df = bucket_script_pages(spark, sample, page_size=10)
    assert (
        collect_unique_tuples(pages_df.filter("insert_user_statements IS NOT NULL"))
        == expected
    )


def test_bucket_script_enforces_size_limit_per_library(spark, sample):
    rows = collect_dicts(bucket_script(spark, sample))
    max_bytes = max(len((row["insert_user_statements"] or "").encode()) for row in rows)
    assert bucket_script(spark, sample, most_bytes=max_bytes + 1).count() == len(rows)
    with pytest.raises(CampaignError, match="use bucket_script_pages"):
        bucket_script(spark, sample, most_bytes=max_bytes - 1)


def build_single_library_script(spark, num_accounts, shortname):
    eligible_df = spark.range(num_accounts).select("id", lit(5), lit(shortname))
    eligible_df = materialize(eligible_df.toDF("patron_id", "home_ou", "shortname"))
    return build_script_pages(add_page_numbers(eligible_df, 50), DEFAULT_CAMPAIGN)


def test_single_library_pages_replay_across_multiple_partitions(spark, output):
    script_path = write_script_csv(
        RunFolder.start(spark, output, "save"),
        build_single_library_script(spark, 4000, "A"),
    )
    partition_counts_df = (
        read_script_csv(spark, script_path).groupBy(spark_partition_id()).count()
    )
    assert max(row["count"] for row in collect_dicts(partition_counts_df)) <= 40
    assert collect_unique_tuples(replay_script(spark, script_path)) == {
        (user_id, 5, BUCKET_NAME_PREFIX + "A", 1916108) for user_id in range(4000)
    }


def test_write_script_csv_rejects_nul_in_library_name(spark, output):
    with pytest.raises(PySparkException, match="NUL"):
        write_script_csv(
            RunFolder.start(spark, output, "save"),
            build_single_library_script(spark, 1, "A\0B"),
        )


def test_replaying_saved_script_returns_eligible_accounts(spark, source, output):
    script_path = write_script_csv(
        RunFolder.start(spark, output, "save"), bucket_script(spark, source)
    )
    assert collect_unique_tuples(replay_script(spark, script_path)) == {
        (user_id, unit["id"], BUCKET_NAME_PREFIX + unit["shortname"], 1916108)
        for user_id, unit in one_by_one.eligible(read_snapshot(source)).items()
        if unit["shortname"] is not None
    }


def test_unrecognized_statements_are_quarantined(spark, tmp_path, output):
    def build_item_insert(library_id, user_id):
        return (
            "INSERT INTO container.user_bucket_item (bucket, target_user) VALUES ((SELECT id FROM "
            f"container.user_bucket WHERE owning_lib = {library_id} AND name = 'A''s'), {user_id});"
        )

    create_sql = (
        "INSERT INTO container.user_bucket (owning_lib, owner, name) "
        "VALUES (5, 9, 'A''s') RETURNING id;"
    )
    # Synthetic statements, deliberately malformed for this test.
    malformed = [
        "DROP TABLE it's;",
        build_item_insert(5, 2)[:-30],
        build_item_insert(5, 3) + " --",
        build_item_insert(5, 10**20),
    ]
    with open(tmp_path / "script.csv", "w", newline="") as file:
        writer = csv.writer(file, quoting=csv.QUOTE_ALL)
        writer.writerow(["create_bucket_statement", "insert_user_statements"])
        writer.writerow(
            [
                create_sql,
                "\n".join(
                    [
                        build_item_insert(5, 1),
                        *malformed,
                        build_item_insert(5, -4),
                        build_item_insert(6, 7),
                    ]
                ),
            ]
        )

    replayed_df = replay_script(spark, str(tmp_path / "script.csv"), output)
    assert collect_unique_tuples(replayed_df) == {
        (1, 5, "A's", 9),
        (-4, 5, "A's", 9),
        (7, 6, "A's", None),
    }
    assert collect_unique_tuples(RunFolder(spark, output).read("unrecognized")) == {
        (text,) for text in malformed
    }
