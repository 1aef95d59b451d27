"""Tests for the eligibility criteria and purge guards."""

from datetime import datetime

import pytest

from fallow import Campaign
from fallow.jobs import screening, selection
from fallow.jobs.erasure import purge_from_buckets
from fallow.sources import schemas
from fallow.sources.schemas import (
    ACCOUNTS,
    ADDRESSES,
    BILLS,
    BUCKETS,
    HOLDS,
    ITEMS,
    LOANS,
)
from tests.support import one_by_one
from tests.support.messy import BUCKET_NAME_PREFIX
from tests.support.tables import (
    read_snapshot,
    collect_unique_tuples,
    utc,
    write_snapshot,
)

pytestmark = pytest.mark.side_by_side

CUTOFF = utc("2019-02-28 12:00")
JUST_AFTER = utc("2019-02-28 12:00:00.000001")
SIX_YEARS_AGO = utc("2018-03-01")
LONG_AGO = utc("2004-01-01")

# A synthetic account that is eligible by default.
BASE_ACCOUNT = {"deleted": True, "profile": 10, "home_ou": 1} | dict.fromkeys(
    ["usrname", "first_given_name", "family_name"], "x"
)
DIMENSIONS = {
    schemas.UNITS: [
        {"id": 1, "shortname": "TOWN"},
        {"id": 2, "shortname": "ROCKVL"},
        {"id": 3, "shortname": "VAN", "parent_ou": 2},
    ],
    schemas.GROUPS: [{"id": 2}, {"id": 10, "parent": 2}, {"id": 20, "parent": 10}],
    schemas.COPIES: [{"id": 1, "status": 0}, {"id": 2, "status": 3}],
}

# Each case is (expected eligibility, BASE_ACCOUNT overrides, related row by table).
CASES = {
    "no history": (True, {}, {}),
    "not flagged": (False, {"deleted": False}, {}),
    "null flag": (False, {"deleted": None}, {}),
    "marker in a name": (False, {"family_name": "xPURGEDx"}, {}),
    "marker in lower case": (True, {"usrname": "purged"}, {}),
    "null name": (False, {"first_given_name": None}, {}),
    "the borrowers' group itself": (False, {"profile": 2}, {}),
    "a grandchild group": (False, {"profile": 20}, {}),
    "unknown library": (False, {"home_ou": 9}, {}),
    "copy lost by someone later": (
        False,
        {},
        {LOANS: {"target_copy": 2, "xact_finish": LONG_AGO}},
    ),
    "loan at the cutoff": (True, {}, {LOANS: {"xact_finish": CUTOFF}}),
    "loan just after the cutoff": (False, {}, {LOANS: {"xact_finish": JUST_AFTER}}),
    "open loan": (True, {}, {LOANS: {"target_copy": 1, "xact_start": JUST_AFTER}}),
    "hold at the cutoff": (True, {}, {HOLDS: {"request_time": CUTOFF}}),
    "hold just after the cutoff": (False, {}, {HOLDS: {"request_time": JUST_AFTER}}),
    "library with a longer period": (
        False,
        {"home_ou": 2},
        {LOANS: {"xact_finish": SIX_YEARS_AGO}},
    ),
    "unit below that library": (
        True,
        {"home_ou": 3},
        {LOANS: {"xact_finish": SIX_YEARS_AGO}},
    ),
    "old open bill": (False, {}, {BILLS: {"xact_start": LONG_AGO}}),
    "bill settled yesterday": (True, {}, {BILLS: {"xact_finish": utc("2024-02-28")}}),
}
DEFAULT_ELIGIBLE_CASES = {case for case, (eligible, _, _) in CASES.items() if eligible}


@pytest.fixture(scope="module")
def eligible_cases(spark, tmp_path_factory):
    tables = {**DIMENSIONS, ACCOUNTS: [], LOANS: [], HOLDS: [], BILLS: []}
    for user_id, (_, overrides, related_rows) in enumerate(CASES.values()):
        tables[ACCOUNTS].append({"id": user_id, **BASE_ACCOUNT, **overrides})
        for table, row in related_rows.items():
            tables[table].append({"id": user_id, "usr": user_id, **row})
    source = write_snapshot(tmp_path_factory.mktemp("cases"), tables)

    def get_eligible_cases(**settings):
        rows = collect_unique_tuples(
            selection.eligible_patrons(spark, source, Campaign(**settings))
        )
        return {list(CASES)[row[0]] for row in rows}

    return get_eligible_cases


def test_default_criteria(eligible_cases):
    assert eligible_cases() == DEFAULT_ELIGIBLE_CASES


@pytest.mark.parametrize(
    ("settings", "flipped"),
    [
        ({"overrides": {}}, {"library with a longer period"}),
        ({"overrides": {"ROCKVL": 8, "VAN": 7}}, {"unit below that library"}),
        (
            {"default_years": 4},
            {"loan just after the cutoff", "hold just after the cutoff"},
        ),
        ({"as_of": utc("2024-02-27")}, {"loan at the cutoff", "hold at the cutoff"}),
        ({"lost_status": 0}, {"copy lost by someone later", "open loan"}),
        ({"marker": "purged"}, {"marker in a name", "marker in lower case"}),
    ],
)
def test_campaign_settings_change_eligibility(eligible_cases, settings, flipped):
    assert eligible_cases(**settings) ^ DEFAULT_ELIGIBLE_CASES == flipped


def test_cutoffs_use_calendar_years_in_utc():
    campaign = Campaign(as_of=datetime.fromisoformat("2024-03-01 01:00+13:00"))
    assert (campaign.cutoff(5), campaign.cutoff(8)) == (CUTOFF, utc("2016-02-29 12:00"))


@pytest.mark.parametrize(
    "settings",
    [{"as_of": datetime(2024, 1, 1)}, {"overrides": {"A": -1}}, {"bucket_prefix": ""}],
)
def test_campaign_rejects_unsafe_settings(settings):
    with pytest.raises(ValueError):
        Campaign(**settings)


def test_purge_guards_assign_expected_statuses(spark, tmp_path):
    # User ID -> (mailing address, billing address, expected status).
    accounts = {
        10: (100, 100, "purged"),
        11: (None, None, "purged"),
        12: (120, None, "shared_address"),
        13: (None, 120, "shared_address"),
        14: (None, None, "referenced"),
        15: (140, None, "purged"),
        16: (160, None, "referenced"),
        17: (170, None, "purged"),
    }
    tables = {
        ACCOUNTS: [
            {
                "id": user_id,
                "profile": 10,
                "mailing_address": mailing,
                "billing_address": billing,
            }
            for user_id, (mailing, billing, _) in accounts.items()
        ]
        + [{"id": 1, "profile": 10}, {"id": 18}],
        ADDRESSES: [
            {"id": 100, "usr": 10},
            {"id": 140, "usr": 14},
            {"id": 160, "usr": 16},
            {"id": 161, "usr": None, "replaces": 160},
            {"id": 170, "usr": 17, "replaces": 171},
            {"id": 171, "usr": 17},
        ],
        BUCKETS: [{"id": 1, "name": BUCKET_NAME_PREFIX + "TOWN"}],
        ITEMS: [
            {"bucket": 1, "target_user": user_id}
            for user_id in (None, 1, 18, 19, *accounts, 10)
        ],
    }
    expected = {user_id: status for user_id, (_, _, status) in accounts.items()} | {
        18: "missing",
        19: "missing",
    }
    assert collect_unique_tuples(
        purge_from_buckets(spark, write_snapshot(tmp_path, tables))
    ) == set(expected.items())


def test_retry_attempts_match_reference(spark, source):
    expected = one_by_one.simulate_erase_attempts(read_snapshot(source))
    assert collect_unique_tuples(screening.purge_retry_rounds(spark, source)) == set(
        expected.items()
    )


def test_address_sharing_groups_match_connected_components(spark, source):
    tables = read_snapshot(source)
    neighbours = one_by_one.find_address_sharers(tables)
    targets = one_by_one.targets(tables)
    expected = set()
    unvisited = {user_id for user_id, adjacent in neighbours.items() if adjacent}
    while unvisited:
        component = frontier = {unvisited.pop()}
        while (
            frontier := set().union(*(neighbours[user_id] for user_id in frontier))
            - component
        ):
            component = component | frontier
        unvisited -= component
        expected |= {
            (
                user_id,
                min(component),
                len(component),
                len(component & targets),
                component <= targets,
            )
            for user_id in component
        }
    assert (
        collect_unique_tuples(screening.address_sharing_groups(spark, source))
        == expected
    )
