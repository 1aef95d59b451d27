"""Tests that compare job output with hand-computed results for a small synthetic consortium.

Accounts 5 to 9 are the candidates. Only 5 is eligible: 6 once borrowed a lost copy, 7 has a loan
within its library's retention period, 8 has open bills and 9 has a recent hold. Account 12 is in a
nested group and 13 is already erased. The buckets contain 5, 6, 7 and the unknown account 99.
Account 6 shares an address with 9, and an address of account 9 replaces that of account 7.
"""

from collections import Counter
from datetime import date

import pytest

from fallow.jobs import all_jobs
from fallow.sources.schemas import (
    ACCOUNTS,
    ADDRESS_HISTORY,
    ADDRESSES,
    BILLS,
    BUCKETS,
    COLUMNS,
    COPIES,
    EVENTS,
    GROUPS,
    HOLDS,
    ITEMS,
    LINKED,
    LOANS,
    MESSAGES,
    PICKUPS,
    UNITS,
)
from tests.support.messy import BUCKET_NAME_PREFIX
from tests.support.tables import (
    collect_dicts,
    collect_unique_tuples,
    utc,
    write_snapshot,
)

pytestmark = pytest.mark.side_by_side

TOWN = BUCKET_NAME_PREFIX + "TOWN"
ROCKVL = BUCKET_NAME_PREFIX + "ROCKVL"
NOW = utc("2024-02-29 12:00")
USUAL = utc("2019-02-28 12:00")
LONGER = utc("2016-02-29 12:00")


def account(user_id, name="x", **overrides):
    name_fields = dict.fromkeys(("usrname", "first_given_name", "family_name"), name)
    return {
        "id": user_id,
        "profile": 10,
        "home_ou": 2,
        "deleted": True,
        **name_fields,
        **overrides,
    }


@pytest.fixture(scope="module")
def town(tmp_path_factory):
    tuples_by_table = {
        UNITS: [(1, None, "ALL"), (2, 1, "TOWN"), (3, 1, "ROCKVL"), (4, 4)],
        GROUPS: [(1, None), (2, 1), (10, 2), (11, 10)],
        ADDRESSES: [(50, 5, 49), (60, 6), (70, 7), (90, 9, 70)],
        COPIES: [(100, 3, 5, 8), (101, 0)],
        LOANS: [
            (1, 5, 101, None, None, utc("2023-01-01")),
            (2, 6, 100, None, None, utc("2010-01-01"), utc("2010-02-01")),
            (3, 7, 101, None, None, utc("2017-06-01"), utc("2017-06-15")),
            (4, 13, 100, 5, 8, utc("2011-01-01")),
        ],
        HOLDS: [(1, 9, utc("2020-03-10"), 6), (2, 6, utc("2012-03-01"))],
        BILLS: [(1, 8, utc("2010-05-01")), (2, 8), (3, 5, None, utc("2023-01-01"))],
        BUCKETS: [(692, 2, 1, TOWN), (693, 3, 1, ROCKVL), (700, None, 5, "Gifts")],
        ITEMS: [(692, 5), (692, 5), (692, 6), (692, 7), (693, 7), (693, 99), (700, 8)],
        EVENTS: [
            (1, 692, 5, "remove", 8, utc("2024-01-10")),
            (2, 692, 5, "add", 9, utc("2024-01-11")),
            (3, 692, 6, "remove", 8, utc("2024-02-02")),
            (3, 692, 6, "remove", 8, utc("2024-02-02")),
            (4, 692, 7, "remove", 8, utc("2024-01-12")),
        ],
    }
    tables = {
        table: [dict(zip(COLUMNS[table], row)) for row in rows]
        for table, rows in tuples_by_table.items()
    }
    cleared_flags = dict.fromkeys(
        ("active", "barred", "juvenile", "master_account", "super_user"), False
    )
    tables[ACCOUNTS] = [
        account(1, profile=1, home_ou=1, deleted=False),
        account(5, mailing_address=50, dob=date(1950, 3, 1)),
        account(6, mailing_address=60, dob=date(1950, 7, 1)),
        account(7, home_ou=3),
        account(8),
        account(9, billing_address=60),
        account(12, profile=11),
        account(
            13,
            "13-PURGED-2019",
            profile=1,
            home_ou=1,
            email="old@example.org",
            **cleared_flags,
        ),
    ]
    tables[LINKED] = [
        {"source_table": MESSAGES, "id": 1, "usr": 5, "editor": 6, "title": "Hello"},
        {"source_table": PICKUPS, "id": 1, "patron": 5, "notes": "red car"},
        {"source_table": ADDRESS_HISTORY, "id": 1, "address_id": 50, "usr": 5},
        {"source_table": ADDRESS_HISTORY, "id": 2, "address_id": 6, "usr": 9},
    ]
    return write_snapshot(tmp_path_factory.mktemp("town"), tables)


def ids(*user_ids):
    return [(user_id,) for user_id in user_ids]


# Expected rows per job. Tuples shorter than the output schema cover only its leading columns.
EXPECTED = {
    "retention_policy": [
        (1, "ALL", 5, USUAL, 2, 1),
        (2, "TOWN", 5, USUAL, 5, 5),
        (3, "ROCKVL", 8, LONGER, 1, 1),
        (4, None, 5, USUAL, 0, 0),
    ],
    "filter_soft_deleted": ids(5, 6, 7, 8, 9, 12, 13),
    "filter_not_anonymized": ids(1, 5, 6, 7, 8, 9, 12),
    "filter_patron_groups": ids(5, 6, 7, 8, 9),
    "patron_candidates": [
        (7, 3, "ROCKVL", 8),
        *((user_id, 2, "TOWN", 5) for user_id in (5, 6, 8, 9)),
    ],
    "exclude_lost_items": ids(5, 7, 8, 9),
    "exclude_recent_loans": ids(5, 6, 8, 9),
    "exclude_recent_holds": ids(5, 6, 7, 8),
    "exclude_open_bills": ids(5, 6, 7, 9),
    "eligibility_reasons": [
        (5, 2, 0, None, None, False, False, 0, True),
        (6, 2, 1, utc("2010-02-01"), utc("2012-03-01"), False, False, 0, False),
        (7, 3, 0, utc("2017-06-15"), None, True, False, 0, False),
        (8, 2, 0, None, None, False, False, 2, False),
        (9, 2, 0, None, utc("2020-03-10"), False, True, 0, False),
    ],
    "eligibility_funnel": [
        (1, 2, 1, 0, 0, 0, 0, 0, 0),
        (2, 5, 5, 5, 4, 3, 3, 2, 1),
        (3, 1, 1, 1, 1, 1, 0, 0, 0),
    ],
    "retention_what_if": [
        *((2, years, 2 if years <= 3 else 1, 1) for years in range(1, 11)),
        *((3, years, 1, 1) for years in range(1, 7)),
        *((3, years, 0, 0) for years in range(7, 11)),
    ],
    "eligibility_forecast": [(2, date(2025, 3, 1), 1, 1), (3, date(2025, 6, 1), 1, 1)],
    "lost_item_attribution": [(6, 100, 1, 4, 13, False)],
    "open_bill_aging": [(2, 2010, 1, 2)],
    "eligible_with_open_loans": [(5, 2, 1, 1, utc("2023-01-01"), True)],
    "nested_group_accounts": [(12, 2, 11, 2)],
    "return_after_dormancy": [
        (2, 4, 1, 0.75),
        (3, 3, 0, 0.75),
        (6, 2, 0, 0.75),
        (12, 1, 0, 0.75),
    ],
    "approx_active_borrowers": [(2, 2010, 2), (2, 2012, 2), (2, 2020, 1), (3, 2017, 1)],
    "org_roots": [(1, 1, 0, 2), (2, 1, 1, 5), (3, 1, 1, 1), (4, None, None, 0)],
    "group_roots": [(1, 1, 0, 2), (2, 1, 1, 0), (10, 1, 2, 5), (11, 1, 3, 1)],
    "org_rollup": [(1, 3, 8, 1), (2, 1, 5, 1), (3, 1, 1, 0), (4, 1, 0, 0)],
    "create_bucket_statements": [
        (
            2,
            "INSERT INTO container.user_bucket (owning_lib, owner, name)"
            f" VALUES (2, 1916108, '{TOWN}') RETURNING id;",
        )
    ],
    "insert_item_statements": [
        (
            2,
            5,
            "INSERT INTO container.user_bucket_item (bucket, target_user) VALUES ((SELECT id FROM"
            f" container.user_bucket WHERE owning_lib = 2 AND name = '{TOWN}'), 5);",
        )
    ],
    "count_bucketed_users": [(4,)],
    "bucket_reconciliation": [
        (5, 1, "confirmed", True),
        (6, 1, "held_back", True),
        (7, 2, "held_back", True),
        (99, 1, "unknown_account", False),
    ],
    "review_progress": [
        (692, 3, 1, 0, 2, 2, utc("2024-01-12"), 1),
        (693, 2, 0, 0, 2, 0, None, 0),
    ],
    "ineffective_opt_outs": [
        (692, 5, utc("2024-01-10"), "put_back"),
        (692, 6, utc("2024-02-02"), "too_late"),
        (692, 7, utc("2024-01-12"), "other_bucket"),
    ],
    "bucket_worklist": [(692, 5), (692, 5), (692, 6), (692, 7), (693, 7), (693, 99)],
    "exclude_shared_addresses": [(692, 5), (692, 5), (692, 7), (693, 7), (693, 99)],
    "delete_user_statements": [
        (n, f"SELECT actor.usr_delete({n}, 1);") for n in (5, 5, 7, 7, 99)
    ],
    "purge_summary": [(1, 2, 1)],
    "bucket_residue": [(692, TOWN, 4, 2), (693, ROCKVL, 2, 2)],
    "shared_address_blocks": [(6, 60, 1, 0, 9)],
    "address_replacement_chains": [
        (50, "dangling", 50, 0, 1),
        (90, "complete", 70, 1, 2),
    ],
    "release_shared_addresses": [
        (ADDRESSES, 60, "usr", 6, 9),
        (ACCOUNTS, 6, "mailing_address", 60, None),
        (ADDRESSES, 90, "replaces", 70, None),
    ],
    "resolve_targets": [(5, 10, 2), (6, 10, 2), (7, 10, 3)],
    "anonymize_users": [
        (user_id, f"{user_id}-PURGED-2024-02-29 12:00:00+00", 1, 1, dob, None)
        for user_id, dob in ((5, date(1950, 1, 1)), (6, date(1950, 1, 1)), (7, None))
    ],
    "reidentification_risk": [
        ("before", 1, 3, 3),
        ("after", 1, 1, 1),
        ("after", 2, 1, 2),
    ],
    "erase_circulation": [(4, 13, 100, 1, 8, utc("2011-01-01"), None)],
    "erase_hold_requests": [(1, 9, utc("2020-03-10"), 1, None, None)],
    "erase_addresses": [(60, 6, None), (70, 7, None), (90, 9, 70)],
    "reassign_copy_references": [(100, 3, 1, 8), (101, 0, None, None)],
    "deactivate_accounts": [
        *((user_id, "x", False, None, None, None) for user_id in (5, 6, 7)),
        *((user_id, "x", None, None, None, None) for user_id in (1, 8, 12)),
        (9, "x", None, None, None, 60),
        (13, "13-PURGED-2019", False, None, None, None),
    ],
    "cascade_delete": [
        (BILLS, 1, 8),
        (BILLS, 2, 8),
        (PICKUPS, 1, 5),
        (ADDRESS_HISTORY, 1, 5),
    ],
    "reassign_references": [
        (MESSAGES, 1, 5, None, None, 1),
        (PICKUPS, 1, None, None, None, None),
        (ADDRESS_HISTORY, 1, 5, None, None, None),
        (ADDRESS_HISTORY, 2, 9, None, None, None),
    ],
    "clear_columns": [(50, 5, None), (60, 6, None), (70, 7, None), (90, 9, 70)],
    "clear_curbside_notes": [(1, 5, None)],
    "redact_messages": [(1, 5, 1, "purged", "purged", NOW)],
    "transfer_with_rename": [
        (BUCKETS, 692, 1, TOWN),
        (BUCKETS, 693, 1, ROCKVL),
        (BUCKETS, 700, 1, "Gifts (5)"),
    ],
    "address_history_gap": [(1, 50, 5, "left_behind"), (2, 6, 9, "wrongly_deleted")],
    "erasure_leftovers": [(LOANS, 4, "usr", 13, "delete")],
    "anonymization_audit": [(13, "email")],
    "erasure_footprint": [
        *(
            (5, table, 1, 0)
            for table in (ADDRESSES, BILLS, MESSAGES, PICKUPS, ADDRESS_HISTORY)
        ),
        *((5, COPIES, 0, 1), (5, BUCKETS, 0, 1), (5, LOANS, 1, 1), (5, ITEMS, 2, 0)),
        *((6, table, 1, 0) for table in (ADDRESSES, LOANS, ITEMS)),
        *((6, HOLDS, 1, 1), (6, MESSAGES, 0, 1)),
        *((7, ADDRESSES, 1, 0), (7, LOANS, 1, 0), (7, ITEMS, 2, 0), (99, ITEMS, 1, 0)),
    ],
    "erasure_change_log": [
        *((ADDRESSES, row_id, "*", "deleted") for row_id in (50, 60, 70)),
        *((LOANS, row_id, "*", "deleted") for row_id in (1, 2, 3)),
        *((HOLDS, 2, "*", "deleted"), (BILLS, 3, "*", "deleted")),
        *((MESSAGES, 1, "*", "deleted"), (ADDRESS_HISTORY, 2, "*", "deleted")),
        *((ACCOUNTS, user_id, "active", "deactivated") for user_id in (5, 6, 7)),
        *((ACCOUNTS, user_id, "mailing_address", "cleared") for user_id in (5, 6)),
        *(
            (COPIES, 100, "creator", "reassigned"),
            (LOANS, 4, "circ_staff", "reassigned"),
        ),
        *((HOLDS, 1, "requestor", "reassigned"), (PICKUPS, 1, "notes", "cleared")),
        *((BUCKETS, 700, "owner", "reassigned"), (BUCKETS, 700, "name", "renamed")),
    ],
    "purge_user_data": [
        *(
            (ACCOUNTS, 8, 0, 3),
            (ADDRESSES, 4, 3, 0),
            (COPIES, 2, 0, 1),
            (LOANS, 4, 3, 1),
        ),
        *((HOLDS, 2, 1, 1), (BILLS, 3, 1, 0), (BUCKETS, 3, 0, 1), (ITEMS, 7, 6, 0)),
        *((MESSAGES, 1, 1, 0), (PICKUPS, 1, 0, 1), (ADDRESS_HISTORY, 2, 1, 0)),
    ],
}


@pytest.mark.parametrize("job", EXPECTED)
def test_job_returns_expected_rows(spark, town, job):
    num_columns = len(EXPECTED[job][0])
    rows = [
        tuple(row.values())[:num_columns]
        for row in collect_dicts(all_jobs()[job](spark, town))
    ]
    assert Counter(rows) == Counter(EXPECTED[job])


def test_reports_dangling_references(spark, town):
    report_df = all_jobs()["dangling_references"](spark, town)
    assert collect_unique_tuples(report_df.filter("dangling_rows > 0")) == {
        (ADDRESSES, "replaces", ADDRESSES, 2, 1, 1),
        (ITEMS, "target_user", ACCOUNTS, 7, 1, 1),
    }
