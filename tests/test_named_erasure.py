"""Tests for erasing caller-supplied accounts and running campaigns on source-format exports."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fallow import Campaign, open_snapshot
from fallow.jobs import erasure, screening
from fallow.session import create_local_dataframe
from fallow.settings import CampaignError
from fallow.sources import schemas
from fallow.sources.run_folder import RunFolder
from fallow.sources.schemas import (
    ACCOUNT_HISTORY,
    ACCOUNTS,
    ADDRESS_HISTORY,
    ADDRESSES,
    BUCKETS,
    GROUPS,
    LINKED,
    LOANS,
    UNITS,
)
from fallow.sources.snapshot import SchemaError
from tests.support import one_by_one
from tests.support.tables import (
    read_snapshot,
    collect_unique_tuples,
    utc,
    write_snapshot,
    write_table,
)

pytestmark = pytest.mark.side_by_side


def requests(spark, pairs):
    return create_local_dataframe(spark, list(pairs), "user_id bigint, heir_id bigint")


@pytest.mark.usefixtures("either_strategy")
def test_reassigns_records_to_per_account_heir(spark, messy, output):
    state = read_snapshot(messy)
    accounts = one_by_one.index_by_id(state[ACCOUNTS])
    heirs = {user: (1, 3, 399, 9001, 20)[user % 5] for user in (*range(10, 250), 9002)}

    def get_expected_status(user):
        if accounts.get(user, {}).get("profile") is None:
            return "missing"
        if one_by_one.blockers(state, user):
            return "referenced"
        return (
            "bad_heir"
            if heirs[user] in heirs or heirs[user] not in accounts
            else "purged"
        )

    statuses = {user: get_expected_status(user) for user in heirs}
    assert len(set(statuses.values())) == 4
    for heir in set(heirs.values()):
        purged_ids = [
            user for user in heirs if heirs[user] == heir and statuses[user] == "purged"
        ]
        state = one_by_one.erase(state, purged_ids, heir)
    reference_counts = Counter(
        row.get(column)
        for table in schemas.DEPENDENT_TABLES
        for row in state[table]
        for column in schemas.AGENT_COLUMNS
    )

    requests_df = requests(spark, [*heirs.items(), (10, None), (11, 3), (None, 3)])
    assert collect_unique_tuples(
        erasure.erase_named_accounts(spark, messy, requests_df, output=output)
    ) == {
        (user, heir, statuses[user], reference_counts[heir])
        for user, heir in heirs.items()
    }
    one_by_one.assert_same_state(open_snapshot(spark, output), state)


def test_dry_run_writes_nothing_and_name_collisions_are_resolved_per_heir(
    spark, tmp_path, output
):
    buckets = [(5, "Gifts"), (6, "Gifts"), (7, "Gifts (5)"), (7, "Gifts (6)")]
    tables = {
        ACCOUNTS: [{"id": user, "profile": 10} for user in (5, 6, 7, 8)],
        BUCKETS: [
            {"id": n, "owner": owner, "name": name}
            for n, (owner, name) in enumerate(buckets)
        ],
    }
    source = write_snapshot(tmp_path / "in", tables)
    requests_df = requests(spark, [(5, 7), (6, 8)])
    for is_dry_run in (True, False):
        result_df = erasure.erase_named_accounts(
            spark, source, requests_df, output=output, trial=is_dry_run
        )
        assert collect_unique_tuples(result_df) == {
            (5, 7, "purged", 3),
            (6, 8, "purged", 1),
        }
        assert Path(output).exists() != is_dry_run
    reassigned_df = (
        open_snapshot(spark, output)[BUCKETS].filter("id < 2").select("owner", "name")
    )
    assert collect_unique_tuples(reassigned_df) == {(7, "Gifts (5) "), (8, "Gifts (6)")}


@pytest.mark.parametrize(
    ("pairs", "problem"), [([(1, 2)], "protected"), ([(5, 2), (5, 3)], "several heirs")]
)
def test_rejects_invalid_requests(spark, empty, pairs, problem):
    with pytest.raises(CampaignError, match=problem):
        erasure.erase_named_accounts(spark, empty, requests(spark, pairs))


def test_screening_jobs_accept_explicit_ids(spark, tmp_path):
    tables = {
        ACCOUNTS: [
            {"id": 5, "profile": 10},
            {"id": 6, "profile": 10, "billing_address": 50},
        ],
        ADDRESSES: [{"id": 50, "usr": 5}],
    }
    source = write_snapshot(tmp_path, tables)
    ids_df = create_local_dataframe(
        spark, [(5,), (6,), (6,), (7,), (None,)], "user_id int"
    )
    statuses = {(5, "referenced"), (6, "purged"), (7, "missing")}
    assert (
        collect_unique_tuples(screening.dry_run(spark, source, ids=ids_df)) == statuses
    )
    conflicts_df = screening.reference_conflicts(spark, source, ids=ids_df)
    assert collect_unique_tuples(conflicts_df) == {
        (5, 50, ACCOUNTS, "billing_address", 6)
    }


def test_campaign_preserves_source_export_schema(spark, tmp_path, output):
    name_fields = dict.fromkeys(("usrname", "first_given_name", "family_name"), "x")
    dormant_account = {"profile": 10, "home_ou": 1, "deleted": True, **name_fields}
    tables = {
        UNITS: [{"id": 1, "shortname": "TOWN"}],
        GROUPS: [{"id": 10, "parent": 2}],
        ACCOUNTS: [{"id": 7, **dormant_account}, {"id": 8, **dormant_account}],
        LOANS: [{"id": 1, "usr": 7}, {"id": 2, "usr": 8}],
        ACCOUNT_HISTORY: [{"id": 8, "usr": 7}, {"id": 7, "usr": 8}],
        ADDRESS_HISTORY: [
            {"id": 1, "address_id": 7},
            {"id": 7, "usr": 7, "address_id": 9},
        ],
    }
    exported_tables = (
        {*schemas.ALL_TABLES, *schemas.LINKED_SOURCES}
        - schemas.OPTIONAL_SOURCES
        - {LINKED}
    )
    export_dir = write_snapshot(tmp_path / "in", tables, exported_tables)
    audit_columns = {
        ACCOUNT_HISTORY: ["audit_id", "id"],
        ADDRESS_HISTORY: ["audit_id", "usr", "id"],
    }
    for table, columns in audit_columns.items():
        path = f"{export_dir}/{table}.parquet"
        pq.write_table(pq.read_table(path).rename_columns(columns), path)
    with pytest.raises(SchemaError, match="action_all_circulation is missing"):
        erasure.campaign_from_source_export(spark, export_dir, output=output)

    # The loan that account 8 returned last year appears only in the circulation history.
    history = [*tables[LOANS], {"id": 3, "usr": 8, "xact_finish": utc("2023-05-01")}]
    write_table(f"{export_dir}/action_all_circulation.parquet", LOANS, history)
    campaign = Campaign(column_defaults={"standing": 2, "last_xact_id": "reset"})
    outcomes_df = erasure.campaign_from_source_export(
        spark, export_dir, campaign, output
    )
    assert collect_unique_tuples(outcomes_df) == {
        (7, True, "purged", 0, 0, 2, 1, "reset")
    }

    erasure_run = RunFolder(spark, f"{output}/erased")
    assert erasure_run.is_complete() and erasure_run.finished().keys() == {
        *exported_tables,
        "outcomes",
    }
    assert {
        table: erasure_run.read(table).columns for table in audit_columns
    } == audit_columns
    assert collect_unique_tuples(erasure_run.read(ACCOUNT_HISTORY)) == {(7, 8)}
    assert collect_unique_tuples(erasure_run.read(ADDRESS_HISTORY)) == {(7, 7, 9)}
    assert collect_unique_tuples(erasure_run.read(LOANS).select("id")) == {(2,)}


def test_rejects_default_for_non_resettable_column():
    with pytest.raises(CampaignError, match="email"):
        Campaign(column_defaults={"email": "nobody@example.org"})
