"""Brute-force reference implementations of the jobs, run per account on lists of dictionaries."""

from decimal import Decimal
from functools import cache

from fallow.sources import schemas
from fallow.sources.schemas import (
    ACCOUNTS,
    ADDRESSES,
    BUCKETS,
    GROUPS,
    ITEMS,
    LINKED,
    UNITS,
)
from tests.support.messy import BUCKET_NAME_PREFIX
from tests.support.tables import assert_same_rows, read_snapshot, collect_dicts, utc

NOW = utc("2024-02-29 12:00")
RANDOM_PASSWORD = "<random>"


def index_by_id(rows):
    return {row["id"]: row for row in rows}


def targets(state):
    bucket_ids = {
        b["id"]
        for b in state[BUCKETS]
        if (b["name"] or "").startswith(BUCKET_NAME_PREFIX)
    }
    return {
        item["target_user"] for item in state[ITEMS] if item["bucket"] in bucket_ids
    } - {None, 1}


def addresses_of(account):
    return {account["mailing_address"], account["billing_address"]} - {None}


def find_address_sharers(state):
    """Map each account ID to the IDs of other accounts that share an address with it."""
    users_by_address = {}
    for account in state[ACCOUNTS]:
        for address_id in addresses_of(account):
            users_by_address.setdefault(address_id, set()).add(account["id"])
    return {
        account["id"]: set().union(
            *(users_by_address[a] for a in addresses_of(account))
        )
        - {account["id"]}
        for account in state[ACCOUNTS]
    }


def blockers(state, user_id):
    owned_address_ids = {
        address["id"] for address in state[ADDRESSES] if address["usr"] == user_id
    }
    referencing_users = {
        account["id"]
        for account in state[ACCOUNTS]
        if addresses_of(account) & owned_address_ids
    }
    replacement_owners = {
        address["usr"]
        for address in state[ADDRESSES]
        if address["replaces"] in owned_address_ids
    }
    return (referencing_users | replacement_owners) - {user_id}


def get_resolved_targets(state):
    return targets(state) & {
        a["id"] for a in state[ACCOUNTS] if a["profile"] is not None
    }


def simulate_attempts(dependencies):
    """Return the attempt on which each key succeeds, or None if its dependencies never resolve."""
    completed, attempt = {}, 1
    while ready := [
        key
        for key in dependencies
        if key not in completed and dependencies[key] <= completed.keys()
    ]:
        completed.update(dict.fromkeys(ready, attempt))
        attempt += 1
    return {key: completed.get(key) for key in dependencies}


def simulate_erase_attempts(state):
    address_sharers = find_address_sharers(state)
    return simulate_attempts(
        {
            user_id: blockers(state, user_id)
            for user_id in get_resolved_targets(state)
            if not address_sharers[user_id]
        }
    )


def purged(state):
    return {
        user_id
        for user_id, attempt in simulate_erase_attempts(state).items()
        if attempt == 1
    }


@cache
def after_purge(folder):
    """Return the expected state after purging the accounts in a snapshot's buckets."""
    state = read_snapshot(folder)
    return erase(state, purged(state))


def erase(state, user_ids, heir=1, anonymize=True):
    """Return the state after erasing users in order. Name conflicts are resolved before deletes."""
    state = {table: [dict(row) for row in rows] for table, rows in state.items()}
    for table in (BUCKETS, LINKED):
        _transfer_ownership(state[table], table, set(user_ids), heir)
    erase_order = {user_id: position for position, user_id in enumerate(user_ids)}
    for table in schemas.DEPENDENT_TABLES:
        state[table] = [
            row
            for row in state[table]
            if _apply_erasure_to_row(row, table, erase_order, heir)
        ]
    accounts = index_by_id(state[ACCOUNTS])
    for user_id in user_ids:
        account = accounts.get(user_id, {})
        account.update(
            active=False, card=None, mailing_address=None, billing_address=None
        )
        if anonymize:
            _anonymize(account, state)
    return state


def _transfer_ownership(rows, table, user_ids, heir):
    for source in (BUCKETS, *schemas.NAMED_SOURCES):
        source_rows = [row for row in rows if row.get("source_table", table) == source]
        for row in sorted(source_rows, key=lambda row: row["id"]):
            if row["owner"] in user_ids and row["name"] is not None:
                existing_names = {
                    other["name"] for other in source_rows if other["owner"] == heir
                }
                row.update(name=f"{row['name']} ({row['owner']})", owner=heir)
                while row["name"] in existing_names:
                    row["name"] += " "


def _apply_erasure_to_row(row, table, erase_order, heir):
    """Erase each referenced user from the row, in order. Return False if it should be deleted."""
    source = row.get("source_table", table)
    subject_columns = {
        "action_curbside": (),
        "vandelay_session_tracker": (),
        "auditor_actor_usr_address_history": ("address_id",),
    }.get(source, schemas.SUBJECT_COLUMNS)
    reassigned_columns = schemas.AGENT_COLUMNS + (
        ("usr",) if source == "vandelay_session_tracker" else ()
    )
    for user_id in sorted(erase_order.keys() & row.values(), key=erase_order.get):
        if user_id in [row.get(column) for column in subject_columns]:
            return False
        if source == "action_curbside" and row["patron"] == user_id:
            row["notes"] = None
        row.update(
            {
                column: heir
                for column in reassigned_columns
                if row.get(column) == user_id
            }
        )
    return True


def _root(rows, parent_column, node):
    tree = index_by_id(rows)
    for _ in rows:
        if node not in tree:
            break
        if tree[node][parent_column] is None:
            return node
        node = tree[node][parent_column]
    return None


def _anonymize(account, state):
    original = dict(account)
    ident_type_ids = [
        r["id"]
        for r in state[LINKED]
        if r["source_table"] == "config_identification_type"
    ]
    for column, dtype in schemas.COLUMNS[ACCOUNTS].items():
        account[column] = {"boolean": column == "deleted", "timestamp": NOW}.get(dtype)
    for column in ("usrname", "first_given_name", "family_name"):
        account[column] = f"{original['id']}-PURGED-2024-02-29 12:00:00+00"
    account.update(
        id=original["id"],
        profile=_root(state[GROUPS], "parent", original["profile"]),
        home_ou=_root(state[UNITS], "parent_ou", original["home_ou"]),
        dob=original["dob"] and original["dob"].replace(month=1, day=1),
        ident_type=min(ident_type_ids, default=None),
        passwd=RANDOM_PASSWORD,
        standing=1,
        net_access_level=1,
        usrgroup=0,
        claims_returned_count=0,
        credit_forward_balance=Decimal(0),
        last_xact_id="none",
    )


def assert_same_state(snapshot, expected, tables=schemas.STATE_TABLES):
    """Assert that the rows match and that each reset password is a distinct number in [0, 1)."""
    anonymized_ids = {
        a["id"] for a in expected[ACCOUNTS] if a["passwd"] == RANDOM_PASSWORD
    }
    for table in tables:
        rows = collect_dicts(snapshot[table])
        if table == ACCOUNTS:
            passwords = {
                float(row["passwd"]) for row in rows if row["id"] in anonymized_ids
            }
            assert len(passwords) == len(anonymized_ids) and all(
                0 <= password < 1 for password in passwords
            )
            rows = [
                {**r, "passwd": RANDOM_PASSWORD} if r["id"] in anonymized_ids else r
                for r in rows
            ]
        assert_same_rows(rows, expected[table])


def eligible(
    state,
    default_cutoff=utc("2019-02-28 12:00"),
    extended_cutoff=utc("2016-02-29 12:00"),
):
    """Map each purge-eligible account ID to its home unit."""
    units = index_by_id(state[UNITS])
    groups = index_by_id(state[GROUPS])
    lost_copy_ids = {
        copy["id"] for copy in state[schemas.COPIES] if copy["status"] == 3
    }
    excluded_users = {
        loan["usr"]
        for loan in state[schemas.LOANS]
        if loan["target_copy"] in lost_copy_ids
    }
    excluded_users |= {
        bill["usr"] for bill in state[schemas.BILLS] if bill["xact_finish"] is None
    }
    activity_times = {}
    for row in state[schemas.LOANS] + state[schemas.HOLDS]:
        activity_times.setdefault(row["usr"], []).append(
            row.get("xact_finish") or row.get("request_time")
        )

    def is_eligible(account):
        cutoff = (
            extended_cutoff
            if units[account["home_ou"]]["shortname"] == "ROCKVL"
            else default_cutoff
        )
        names = [
            account["usrname"],
            account["first_given_name"],
            account["family_name"],
        ]
        return (
            account["deleted"]
            and account["id"] not in excluded_users
            and groups.get(account["profile"], {}).get("parent") == 2
            and all(name is not None and "PURGED" not in name for name in names)
            and not any(
                ts and ts > cutoff for ts in activity_times.get(account["id"], [])
            )
        )

    return {
        a["id"]: units[a["home_ou"]]
        for a in state[ACCOUNTS]
        if a["home_ou"] in units and is_eligible(a)
    }


def placements(state, home_units):
    """Yield the expected bucket assignment for each account. New buckets have an ID of None."""
    existing_items = {(item["bucket"], item["target_user"]) for item in state[ITEMS]}
    for user_id, unit in home_units.items():
        name = (
            None
            if unit["shortname"] is None
            else BUCKET_NAME_PREFIX + unit["shortname"]
        )
        matching_ids = [
            b["id"]
            for b in state[BUCKETS]
            if name and (b["owning_lib"], b["name"]) == (unit["id"], name)
        ]
        bucket_id = matching_ids[0] if len(matching_ids) == 1 else None
        outcome = (
            "present"
            if matching_ids and (bucket_id, user_id) in existing_items
            else "added"
        )
        yield {
            "patron_id": user_id,
            "library_id": unit["id"],
            "bucket_name": name,
            "bucket_id": bucket_id,
            "new_bucket": name is not None and not matching_ids,
            "outcome": "unplaced" if name is None or len(matching_ids) > 1 else outcome,
        }
