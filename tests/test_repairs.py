"""Tests for releasing shared addresses and repairing incomplete erasures."""

from collections import Counter
from datetime import date

import pytest

from fallow import open_snapshot
from fallow.jobs import audits, erasure, repairs
from fallow.sources import schemas
from fallow.sources.schemas import ACCOUNTS, ADDRESSES, BUCKETS, ITEMS, LINKED, LOANS
from tests.support import one_by_one
from tests.support.tables import (
    assert_same_rows,
    read_snapshot,
    collect_dicts,
    collect_unique_tuples,
    write_snapshot,
)

pytestmark = pytest.mark.side_by_side


@pytest.mark.usefixtures("either_strategy")
def test_release_unblocks_all_targets_and_preserves_referenced_addresses(
    spark, messy, tmp_path
):
    state = read_snapshot(messy)
    released_dir = f"{tmp_path}/released"
    erased_dir = f"{tmp_path}/erased"
    target_ids = one_by_one.get_resolved_targets(state)
    expected = {
        t: one_by_one.index_by_id(map(dict, state[t])) for t in (ACCOUNTS, ADDRESSES)
    }
    changes_df = repairs.release_shared_addresses(spark, messy, output=released_dir)
    for table, row_id, column, _, value in collect_unique_tuples(changes_df):
        expected[table][row_id][column] = value
    for table, rows in expected.items():
        assert_same_rows(
            collect_dicts(open_snapshot(spark, released_dir)[table]), rows.values()
        )
    assert repairs.release_shared_addresses(spark, [messy, released_dir]).isEmpty()

    outcomes_df = erasure.purge_from_buckets(
        spark, [messy, released_dir], output=erased_dir
    )
    assert collect_unique_tuples(outcomes_df.filter("status <> 'missing'")) == {
        (user, "purged") for user in target_ids
    }
    retained_accounts = (
        account for account in state[ACCOUNTS] if account["id"] not in target_ids
    )
    referenced_address_ids = (
        set().union(*map(one_by_one.addresses_of, retained_accounts))
        & expected[ADDRESSES].keys()
    )
    assert referenced_address_ids <= {
        row["id"] for row in collect_dicts(open_snapshot(spark, erased_dir)[ADDRESSES])
    }


def test_repair_counts_match_audit_results(spark, source, output):
    state = read_snapshot(source)
    result = collect_unique_tuples(
        repairs.repair_earlier_erasures(spark, source, output=output)
    )
    audit_counts = [
        Counter(row["user_id"] for row in collect_dicts(audit(spark, folder)))
        for folder in (source, output)
        for audit in (audits.anonymization_audit, audits.erasure_leftovers)
    ]
    usernames = {account["id"]: account["usrname"] or "" for account in state[ACCOUNTS]}
    erased_ids = {
        user
        for user, username in usernames.items()
        if username.startswith(f"{user}-PURGED-")
    }
    assert result == {
        (
            user,
            bool(one_by_one.blockers(state, user)),
            *(counts[user] for counts in audit_counts),
        )
        for user in erased_ids - {1}
    }
    assert all(row[4:] == (0, 0) for row in result if not row[1])


def test_repair_changes_only_incompletely_erased_data(spark, tmp_path, output):
    # Synthetic accounts. Account 6 is blocked by account 7, which does not count as erased
    # because the purge marker in its username contains another account's ID.
    residual_fields = {
        "email": "ann@example.org",
        "dob": date(1950, 6, 1),
        "passwd": "0.5",
        "standing": 3,
    }
    tables = {
        ACCOUNTS: [
            {"id": 5, "usrname": "5-PURGED-2019", **residual_fields},
            {"id": 6, "usrname": "6-PURGED-2019", **residual_fields},
            {"id": 7, "usrname": "5-PURGED-2019", "mailing_address": 60},
        ],
        ADDRESSES: [{"id": 50, "usr": 5}, {"id": 60, "usr": 6}],
        LOANS: [
            {"id": 1, "usr": 5, "circ_staff": 6},
            {"id": 2, "usr": 7, "circ_staff": 5},
        ],
        BUCKETS: [{"id": 1, "owner": 5, "name": "Gifts"}],
        ITEMS: [{"bucket": 1, "target_user": 5}] * 2,
        LINKED: [
            {"id": 1, "source_table": schemas.PICKUPS, "patron": 5, "notes": "red car"},
            {
                "id": 2,
                "source_table": schemas.ADDRESS_HISTORY,
                "usr": 5,
                "address_id": 50,
            },
            {
                "id": 3,
                "source_table": schemas.ADDRESS_HISTORY,
                "usr": 7,
                "address_id": 5,
            },
        ],
    }
    source = write_snapshot(tmp_path / "in", tables)
    audit_df = repairs.repair_earlier_erasures(spark, source, output=output)
    assert collect_unique_tuples(audit_df) == {
        (5, False, 10, 7, 0, 0),
        (6, True, 10, 2, 10, 1),
    }

    snapshot, (first_account, *other_accounts) = (
        open_snapshot(spark, output),
        read_snapshot(source)[ACCOUNTS],
    )
    flags = dict.fromkeys(
        ("active", "barred", "juvenile", "master_account", "super_user"), False
    )
    name_fields = dict.fromkeys(("first_given_name", "family_name"), "5-PURGED-2019")
    repaired_account = {
        **first_account,
        **flags,
        **name_fields,
        "deleted": True,
        "email": None,
        "dob": date(1950, 1, 1),
    }
    assert_same_rows(
        collect_dicts(snapshot[ACCOUNTS]), [repaired_account, *other_accounts]
    )
    assert collect_unique_tuples(snapshot[LOANS].select("id", "circ_staff")) == {(2, 1)}
    assert collect_unique_tuples(snapshot[BUCKETS].select("owner", "name")) == {
        (1, "Gifts (5)")
    }
    assert collect_unique_tuples(snapshot[LINKED].select("id", "patron", "notes")) == {
        (1, 5, None),
        (3, None, None),
    }
