"""Tests that the output of a batch erasure matches erasing the accounts sequentially."""

import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from fallow import Campaign, Snapshot, open_snapshot
from fallow.jobs import audits, erasure, selection
from fallow.operators.id_set import IdSet
from fallow.operators.rules import OWNER_HISTORY_RULES, STANDARD_RULES
from fallow.operators.verification import find_erasure_violations
from fallow.session import create_local_dataframe
from fallow.settings import CampaignError
from fallow.sources import schemas
from fallow.sources.run_folder import RunFolder, RunFolderError
from fallow.sources.schemas import ACCOUNTS, ITEMS, LINKED, LOANS
from fallow.sources.snapshot import SchemaError
from tests.support import one_by_one
from tests.support.messy import BUCKET_NAME_PREFIX
from tests.support.one_by_one import assert_same_state
from tests.support.tables import (
    to_multiset,
    get_file_stats,
    read_snapshot,
    collect_unique_tuples,
    write_snapshot,
)

pytestmark = pytest.mark.side_by_side


def ids(spark, *user_ids):
    return create_local_dataframe(
        spark, [(user_id,) for user_id in user_ids], "user_id bigint"
    )


def shuffle_users(user_ids):
    return random.Random(0).sample(sorted(user_ids), len(user_ids))


def test_purge_from_buckets(spark, source, output):
    state = read_snapshot(source)
    stats_before = get_file_stats(source)
    erasure.purge_from_buckets(spark, source, output=output)
    expected = one_by_one.erase(state, shuffle_users(one_by_one.purged(state)))
    assert_same_state(open_snapshot(spark, output), expected)
    assert get_file_stats(source) == stats_before


def test_purge_with_retries_preserves_referential_integrity(spark, source, output):
    state = read_snapshot(source)
    attempts = {
        user: n for user, n in one_by_one.simulate_erase_attempts(state).items() if n
    }
    outcomes_df = erasure.purge_with_retries(spark, source, output=output)
    assert (
        dict(
            collect_unique_tuples(
                outcomes_df.filter("status = 'purged'").drop("status")
            )
        )
        == attempts
    )
    assert outcomes_df.count() == len(one_by_one.targets(state))

    erased = open_snapshot(spark, output)
    assert_same_state(erased, one_by_one.erase(state, attempts))
    violations_df = find_erasure_violations(
        open_snapshot(spark, source), erased, IdSet(ids(spark, *attempts))
    )
    assert violations_df.filter("finding = 'broken_pointer'").isEmpty()


def test_verification_reports_data_not_covered_by_rules(spark, tmp_path):
    # Synthetic account and notice.
    notice = {
        "id": 1,
        "source_table": schemas.NOTICES,
        "message": "ann@example.org, ann@example.org",
    }
    tables = {
        ACCOUNTS: [{"id": 7, "profile": 1, "email": "ann@example.org"}],
        schemas.BUCKETS: [{"id": 1, "name": BUCKET_NAME_PREFIX}],
        ITEMS: [{"bucket": 1, "target_user": 7}],
        LOANS: [{"id": 1, "usr": 7}],
        LINKED: [notice, {"id": 1, "source_table": schemas.ADDRESS_HISTORY, "usr": 7}],
    }
    assert collect_unique_tuples(
        erasure.verify_erasure(spark, write_snapshot(tmp_path, tables))
    ) == {
        ("email_in_text", schemas.NOTICES, "message", 1),
        ("still_mentioned", schemas.ADDRESS_HISTORY, "usr", 1),
    }


def test_verification_detects_erasure_without_guards_or_anonymization(
    spark, messy, output
):
    erasure.purge_user_data(spark, messy, output=output)
    targets = IdSet(RunFolder(spark, output).read("targets"))
    violations_df = find_erasure_violations(
        open_snapshot(spark, messy), open_snapshot(spark, output), targets
    )
    assert collect_unique_tuples(violations_df.distinct()) >= {
        (ACCOUNTS, "billing_address", "broken_pointer"),
        (schemas.ADDRESSES, "replaces", "broken_pointer"),
        (ACCOUNTS, "email", "not_anonymous"),
    }


def test_delete_users_skips_unknown_accounts_and_null_profiles(spark, source, output):
    state = read_snapshot(source)
    accounts_df = erasure.delete_users(spark, source, output=output)
    assert dict(accounts_df.dtypes) == schemas.COLUMNS[ACCOUNTS]
    assert accounts_df.columns == list(schemas.COLUMNS[ACCOUNTS])
    assert_same_state(
        open_snapshot(spark, output),
        one_by_one.erase(state, one_by_one.get_resolved_targets(state)),
    )


@pytest.mark.parametrize(
    ("rules", "gaps"),
    [(STANDARD_RULES, {(schemas.ADDRESS_HISTORY,)}), (OWNER_HISTORY_RULES, set())],
)
def test_audits_report_only_known_gaps_after_erasure(
    spark, sample, output, rules, gaps
):
    erasure.delete_users(spark, sample, output=output, rules=rules)
    targets_df = RunFolder(spark, output).read("targets")
    residual_df = audits.erasure_leftovers(spark, output).join(targets_df, "user_id")
    assert collect_unique_tuples(residual_df.select("table_name").distinct()) == gaps
    assert (
        audits.anonymization_audit(spark, output).join(targets_df, "user_id").isEmpty()
    )
    assert (
        selection.eligible_patrons(spark, output)
        .join(targets_df.toDF("patron_id"), "patron_id")
        .isEmpty()
    )


def test_purge_user_data_with_explicit_ids_and_heir(spark, messy, output):
    user_ids = [3, 17, 9001, *range(100, 200)]
    erasure.purge_user_data(
        spark, messy, Campaign(heir=2), output, ids(spark, None, 3, *user_ids)
    )
    expected = one_by_one.erase(read_snapshot(messy), user_ids, heir=2, anonymize=False)
    assert_same_state(open_snapshot(spark, output), expected, schemas.ERASURE_TABLES)


def test_heir_must_exist_and_cannot_be_erased(spark, messy, output):
    with pytest.raises(CampaignError, match="protected"):
        erasure.delete_users(spark, messy, Campaign(heir=2), output, ids(spark, 2, 5))
    with pytest.raises(CampaignError, match="does not exist"):
        erasure.purge_from_buckets(spark, messy, Campaign(heir=9001), output)
    assert not Path(output).exists()


def test_existing_run_folder_rejects_different_ids(spark, empty, output):
    erasure.delete_users(spark, empty, output=output, ids=ids(spark, 5, 6))
    erasure.delete_users(spark, empty, output=output, ids=ids(spark, 6, 5, 5))
    with pytest.raises(RunFolderError, match="other settings"):
        erasure.delete_users(spark, empty, output=output, ids=ids(spark, 5, 7))


def test_existing_run_folder_rejects_changed_input(spark, tmp_path, output):
    source = write_snapshot(tmp_path / "in", {})
    erasure.purge_from_buckets(spark, source, output=output)
    erasure.purge_from_buckets(spark, source, output=output)
    write_snapshot(source, {ITEMS: [{"bucket": 1, "target_user": 7}]}, [ITEMS])
    with pytest.raises(RunFolderError, match="other input"):
        erasure.purge_from_buckets(spark, source, output=output)


def test_resuming_from_dataframes_requires_same_explicit_version(
    spark, empty, tmp_path
):
    dfs = {name: open_snapshot(spark, empty)[name] for name in (schemas.BUCKETS, ITEMS)}

    def start_run(folder, version=None):
        snapshot = Snapshot.from_frames(spark, dfs, version)
        RunFolder.start(spark, str(tmp_path / folder), "job", source=snapshot)

    for folder, version in [
        ("unnamed", None),
        ("named", "Monday"),
        ("named", "Monday"),
    ]:
        start_run(folder, version)
    for folder, version in [("unnamed", None), ("named", "Tuesday")]:
        with pytest.raises(RunFolderError, match="other input"):
            start_run(folder, version)


def test_address_history_can_be_deleted_by_owner(spark, tmp_path):
    history = [
        {"id": 1, "source_table": schemas.ADDRESS_HISTORY, "address_id": 7, "usr": 8},
        {"id": 2, "source_table": schemas.ADDRESS_HISTORY, "address_id": 9, "usr": 7},
    ]
    source = write_snapshot(tmp_path / "in", {LINKED: history})
    for name, options, retained_id in [
        ("standard", {}, 2),
        ("by_owner", {"rules": OWNER_HISTORY_RULES}, 1),
    ]:
        output = str(tmp_path / name)
        erasure.purge_user_data(
            spark, source, output=output, ids=ids(spark, 7), **options
        )
        assert collect_unique_tuples(
            open_snapshot(spark, output)[LINKED].select("id")
        ) == {(retained_id,)}


def test_undeclared_columns_pass_through_except_on_erased_accounts(
    spark, messy, output
):
    snapshot = open_snapshot(spark, messy)
    extended_tables = {
        name: snapshot[name].withColumn("remark", lit("x"))
        for name in (ACCOUNTS, LOANS)
    }
    accounts_df = erasure.delete_users(
        spark, snapshot.with_tables(extended_tables), output=output
    )
    is_newly_erased = col("usrname").contains("-PURGED-2024").eqNullSafe(True)
    assert collect_unique_tuples(
        accounts_df.select(is_newly_erased, "remark").distinct()
    ) == {(True, None), (False, "x")}
    assert collect_unique_tuples(
        open_snapshot(spark, output)[LOANS].select("remark").distinct()
    ) == {("x",)}


def test_nothing_is_written_if_a_table_is_missing(spark, tmp_path, output):
    source = write_snapshot(
        tmp_path / "in", {}, set(schemas.ALL_TABLES) - {schemas.HOLDS}
    )
    with pytest.raises(SchemaError, match=schemas.HOLDS):
        erasure.purge_from_buckets(spark, source, output=output)
    assert not Path(output).exists()


def expected_counts(before, after):
    row_counts = Counter(
        {table: 0 for table in schemas.STATE_TABLES if table != LINKED}
    )
    changed_counts = Counter()
    for table in schemas.STATE_TABLES:
        row_counts.update(row.get("source_table", table) for row in after[table])
        changed_counts.update(
            dict(r).get("source_table", table)
            for r in to_multiset(after[table]) - to_multiset(before[table])
        )
    return {(name, count, changed_counts[name]) for name, count in row_counts.items()}


def test_resume_purge(spark, source, output):
    state = read_snapshot(source)
    expected = one_by_one.after_purge(source)
    assert collect_unique_tuples(
        erasure.resume_purge(spark, source, output=output)
    ) == expected_counts(state, expected)
    assert_same_state(open_snapshot(spark, output), expected)


def test_resumes_after_partial_table_write(spark, messy, output):
    snapshot = open_snapshot(spark, messy)
    failing_expr = when(col("id") % 100 == 99, raise_error("disk full")).otherwise(
        col("id")
    )
    with pytest.raises(PySparkException, match="disk full"):
        failing_tables = {LOANS: snapshot[LOANS].withColumn("id", failing_expr)}
        erasure.purge_from_buckets(
            spark, snapshot.with_tables(failing_tables, snapshot.version), output=output
        )
    # Simulate a partial file left by a node that crashed mid-write.
    Path(output, LOANS).mkdir(exist_ok=True)
    Path(output, LOANS, "part-00000.parquet").write_text("half a file")
    assert {ACCOUNTS, ITEMS} <= RunFolder(spark, output).finished().keys()
    with pytest.raises(RunFolderError, match="did not finish"):
        open_snapshot(spark, output)

    partial_stats = get_file_stats(output)
    erasure.resume_purge(spark, messy, output=output)
    final_stats = get_file_stats(output)
    assert partial_stats.items() <= final_stats.items()
    state = read_snapshot(messy)
    assert_same_state(
        open_snapshot(spark, output), one_by_one.erase(state, one_by_one.purged(state))
    )
    assert max(final_stats, key=lambda path: final_stats[path][1]).endswith(
        ("_COMPLETE", "_COMPLETE.crc")
    )

    erasure.resume_purge(spark, messy, output=output)
    assert get_file_stats(output) == final_stats
