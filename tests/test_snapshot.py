"""Tests for reading, validating and writing snapshots."""

from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col

from fallow import Campaign, Snapshot, open_snapshot
from fallow.jobs.intake import load_snapshot
from fallow.jobs.staging import count_bucketed_users, drop_buckets
from fallow.session import (
    create_local_dataframe,
    materialize,
    get_shared_folder,
    short_lived_tables,
)
from fallow.sources import schemas
from fallow.sources.run_folder import RunFolderError
from fallow.sources.schemas import BILLS, BUCKETS, COPIES, EVENTS, ITEMS, LINKED
from fallow.sources.snapshot import SchemaError
from tests.support.tables import (
    assert_same_rows,
    get_file_stats,
    read_snapshot,
    collect_dicts,
    collect_unique_tuples,
    utc,
    write_snapshot,
)


def test_load_snapshot_preserves_all_rows(spark, messy, output):
    load_snapshot(spark, messy, output)
    snapshot = open_snapshot(spark, output)
    expected = read_snapshot(messy)
    for table, rows in expected.items():
        assert snapshot[table].dtypes == list(schemas.COLUMNS[table].items())
        assert_same_rows(collect_dicts(snapshot[table]), rows)
    partition_dirs = {path.name for path in Path(output, LINKED).glob("source_table=*")}
    assert partition_dirs == {
        f"source_table={row['source_table']}" for row in expected[LINKED]
    }


def test_load_snapshot_reports_all_schema_errors_before_writing(spark, messy, output):
    snapshot = open_snapshot(spark, messy)
    dfs = {name: snapshot[name] for name in schemas.ALL_TABLES if name != EVENTS}
    dfs[COPIES] = dfs[COPIES].drop("status")
    dfs[BILLS] = dfs[BILLS].withColumn("usr", col("usr").cast("string"))
    with pytest.raises(SchemaError) as exc_info:
        load_snapshot(spark, Snapshot.from_frames(spark, dfs), output)
    for message in (
        f"{EVENTS} is missing",
        f"{COPIES}.status is missing",
        f"{BILLS}.usr is string",
    ):
        assert message in str(exc_info.value)
    assert not Path(output).exists()


def test_snapshot_widens_integers_and_reads_timestamp_ntz_as_utc(spark):
    # This timestamp falls in a daylight saving gap in the session time zone.
    row = (1, 2, datetime(2023, 9, 24, 2, 30, 0, 1), None)
    bills_df = create_local_dataframe(
        spark,
        [row],
        "id int, usr smallint, xact_start timestamp_ntz, xact_finish timestamp",
    )
    conformed_df = Snapshot.from_frames(spark, {BILLS: bills_df})[BILLS]
    assert dict(conformed_df.dtypes) == schemas.COLUMNS[BILLS]
    assert collect_unique_tuples(conformed_df) == {
        (1, 2, utc("2023-09-24 02:30:00.000001"), None)
    }


def test_linked_sources_load_from_separate_tables_and_reporter_tables_are_optional(
    spark, tmp_path
):
    required = schemas.LINKED_SOURCES.keys() - schemas.OPTIONAL_SOURCES
    snapshot_path = write_snapshot(
        tmp_path,
        {"actor_card": [{"id": 1, "usr": 7}]},
        required - {"biblio_record_entry"},
    )
    with pytest.raises(SchemaError, match="tables biblio_record_entry are missing"):
        open_snapshot(spark, snapshot_path, LINKED)

    entries_df = create_local_dataframe(
        spark, [(2, 7, 7, 101)], "id int, creator int, editor int, owner int"
    )
    entries_df.write.parquet(f"{snapshot_path}/biblio_record_entry.parquet")
    linked_df = open_snapshot(spark, snapshot_path)[LINKED]
    assert collect_unique_tuples(
        linked_df.select(
            "source_table", "usr", "creator", "owner", "biblio_record_entry__owner"
        )
    ) == {
        ("actor_card", 7, None, None, None),
        ("biblio_record_entry", None, 7, None, 101),
    }


def test_catalog_source_matches_file_source(spark, messy):
    for table in (BUCKETS, ITEMS):
        open_snapshot(spark, messy)[table].write.saveAsTable(table)
    catalog_counts_df = count_bucketed_users(
        spark, Snapshot.from_catalog(spark, "default")
    )
    assert collect_unique_tuples(catalog_counts_df) == collect_unique_tuples(
        count_bucketed_users(spark, messy)
    )


def test_rejects_output_folder_with_different_settings_or_unrelated_files(
    spark, messy, output
):
    drop_buckets(spark, messy, output=output)
    stats_before = get_file_stats(output), get_file_stats(messy)
    with pytest.raises(RunFolderError, match="other settings"):
        drop_buckets(spark, messy, Campaign(bucket_prefix="Gifts"), output)
    with pytest.raises(RunFolderError, match="not empty"):
        drop_buckets(spark, messy, output=messy)
    assert (get_file_stats(output), get_file_stats(messy)) == stats_before


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)


def test_only_short_lived_tables_are_cleaned_up(spark):
    def get_data_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    retained_df = materialize(spark.range(3))
    with short_lived_tables():
        temp_dir = get_data_dir(materialize(spark.range(3)))
        materialize(retained_df)
    assert get_data_dir(retained_df).exists() and not temp_dir.exists()
