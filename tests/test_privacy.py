"""Tests for loan statistics and notice text retention. All addresses and texts are synthetic."""

from collections import Counter
from datetime import date

import pytest

from fallow import open_snapshot
from fallow.jobs.erasure import purge_from_buckets
from fallow.jobs.privacy import (
    age_loans,
    age_loans_by_site,
    expire_event_output,
    expire_old_notices,
    personal_data_mentions,
)
from fallow.sources.schemas import (
    ACCOUNTS,
    ADDRESSES,
    ALL_TABLES,
    BUCKETS,
    ITEMS,
    LINKED,
    LOAN_SITES,
    LOANS,
    MESSAGES,
    NOTICE_TIMES,
    NOTICES,
    UNITS,
)
from tests.support import one_by_one
from tests.support.messy import BUCKET_NAME_PREFIX
from tests.support.tables import (
    assert_same_rows,
    read_snapshot,
    collect_dicts,
    collect_unique_tuples,
    utc,
    write_snapshot,
)

pytestmark = pytest.mark.side_by_side


def make_bucket_tables(*user_ids):
    items = [{"bucket": 1, "target_user": user_id} for user_id in user_ids]
    return {BUCKETS: [{"id": 1, "name": BUCKET_NAME_PREFIX + "TOWN"}], ITEMS: items}


def test_loan_statistics_count_all_erased_loans_and_suppress_small_group_attributes(
    spark, source
):
    state = read_snapshot(source)
    purged_ids = one_by_one.purged(state)
    loans = [loan for loan in state[LOANS] if loan["usr"] in purged_ids]
    counts_by_year = Counter()
    for row in collect_dicts(age_loans(spark, source)):
        counts_by_year[row["loan_year"]] += row["loans"]
        assert (
            row["borrowers"] >= 5
            or row["library_id"] is row["birth_decade"] is row["city"] is None
        )
    assert counts_by_year == Counter(
        loan["xact_start"] and loan["xact_start"].year for loan in loans
    )


def test_quasi_identifiers_are_progressively_suppressed_for_small_groups(
    spark, tmp_path
):
    borrowers = {
        10: (1951, "Ayr"),
        11: (1959, "Ayr"),
        12: (1950, "Bray"),
        13: (1955, "Cork"),
        14: (1980, "Ayr"),
    }
    loan = {"xact_start": utc("2010-12-31 23:00"), "xact_finish": utc("2011-01-03")}
    tables = {
        **make_bucket_tables(*borrowers),
        ACCOUNTS: [
            {
                "id": user,
                "profile": 10,
                "home_ou": 1,
                "dob": date(year, 5, 5),
                "billing_address": user,
            }
            for user, (year, _) in borrowers.items()
        ],
        ADDRESSES: [
            {"id": user, "usr": user, "city": city}
            for user, (_, city) in borrowers.items()
        ],
        LOANS: [{"id": user, "usr": user, **loan} for user in (*borrowers, 99)]
        + [{**loan, "id": 1, "usr": 10, "xact_finish": None}],
    }
    assert collect_unique_tuples(
        age_loans(spark, write_snapshot(tmp_path, tables), min_borrowers=2)
    ) == {
        (2010, 1, 1950, "Ayr", 2, 3, 1, 6),
        (2010, 1, 1950, None, 2, 2, 0, 6),
        (2010, None, None, None, 1, 1, 0, 3),
    }


def test_counts_distinct_borrowers_across_merged_sites(spark, tmp_path):
    # Maps loan ID to (borrower, lending library).
    loans = dict(enumerate([(10, 1), (11, 1), (10, 2), (10, 3), (10, None)]))
    tables = {
        **make_bucket_tables(10, 11),
        ACCOUNTS: [{"id": user, "profile": 10, "home_ou": 9} for user in (10, 11)],
        LOANS: [{"id": loan_id, "usr": user} for loan_id, (user, _) in loans.items()],
        LOAN_SITES: [
            {"circ": loan_id, "circ_lib": site}
            for loan_id, (_, site) in loans.items()
            if site
        ],
    }
    source = write_snapshot(tmp_path, tables, [*ALL_TABLES, LOAN_SITES])
    stats_df = age_loans_by_site(spark, source, min_borrowers=2)
    assert collect_unique_tuples(
        stats_df.select("library_id", "borrowers", "loans")
    ) == {(1, 2, 2), (None, 1, 3)}


def test_notice_texts_follow_redaction_policy(spark, tmp_path, either_strategy):
    cases = [
        (7, None, None, "no_text"),
        (7, "due", None, "subject_listed"),
        (1, "due", None, "no_subject"),
        (None, "due", None, "no_subject"),
        (
            8,
            "Ask <a.b@example.org>, or C@example.org.",
            "Ask <[email]>, or [email].",
            "masked",
        ),
        (8, None, None, "no_text"),
        *[(8, "Zoë\n", "Zoë\n", "kept")] * 50,
    ]
    notices = [
        {
            "id": notice_id,
            "source_table": NOTICES,
            "context_user": user,
            "message": text,
        }
        for notice_id, (user, text, _, _) in enumerate(cases)
    ]
    source = write_snapshot(tmp_path, {**make_bucket_tables(7), LINKED: notices})
    assert collect_unique_tuples(expire_event_output(spark, source)) == {
        (notice_id, user, text, disposition)
        for notice_id, (user, _, text, disposition) in enumerate(cases)
    }


def test_removed_texts_are_absent_after_erasure(spark, sample, tmp_path):
    expired_dir = str(tmp_path / "expired")
    erased_dir = str(tmp_path / "erased")
    dispositions_df = expire_event_output(spark, sample, output=expired_dir)
    texts_by_id = dict(collect_unique_tuples(dispositions_df.select("id", "message")))
    purge_from_buckets(spark, [sample, expired_dir], output=erased_dir)

    baseline_rows = one_by_one.after_purge(sample)[LINKED]
    expected = [
        (
            {**row, "message": texts_by_id[row["id"]]}
            if row["source_table"] == NOTICES
            else row
        )
        for row in baseline_rows
    ]
    assert any(
        old["message"] and not new["message"]
        for old, new in zip(baseline_rows, expected)
    )
    assert_same_rows(collect_dicts(open_snapshot(spark, erased_dir)[LINKED]), expected)


def test_notice_texts_expire_after_library_retention_period(
    spark, tmp_path, either_strategy
):
    cases = [
        (7, "2016-02-29 12:00:00", "expired"),
        (7, "2016-02-29 12:00:00.000001", "kept"),
        (8, "2019-02-28 12:00:00", "expired"),
        (None, "2019-02-28 12:00:00.000001", "kept"),
        (8, "2030-01-01", "kept"),
        (8, None, "undated"),
    ]
    tables = {
        UNITS: [{"id": 1, "shortname": "ROCKVL"}],
        ACCOUNTS: [{"id": 7, "home_ou": 1}],
        LINKED: [
            {
                "id": row_id,
                "source_table": source_table,
                "context_user": user,
                "message": "due",
            }
            for row_id, (user, _, _) in enumerate(cases)
            for source_table in (NOTICES, MESSAGES)
        ],
        NOTICE_TIMES: [
            {"notice": n, "sent_time": utc(sent_at)}
            for n, (_, sent_at, _) in enumerate(cases)
            if sent_at
        ],
    }
    source = write_snapshot(tmp_path / "in", tables, list(tables))
    output = str(tmp_path / "out")
    assert collect_unique_tuples(expire_old_notices(spark, source, output=output)) == {
        (notice_id, user, "due" if disposition == "kept" else None, disposition)
        for notice_id, (user, _, disposition) in enumerate(cases)
    }
    texts_by_source = (
        open_snapshot(spark, output)[LINKED]
        .dropna(subset="message")
        .groupBy("source_table")
    )
    assert collect_unique_tuples(texts_by_source.count()) == {
        (NOTICES, 3),
        (MESSAGES, 6),
    }


def test_finds_mentions_at_end_of_long_text(spark, tmp_path):
    suffix = " ann@example.org.x a+ann@example.org (ANN@example.org...) ann@example.org"
    text = "x" * 500_000 + suffix
    tables = {
        **make_bucket_tables(7),
        ACCOUNTS: [{"id": 7, "email": " Ann@Example.org "}],
        LINKED: [{"id": 1, "source_table": NOTICES, "message": text}],
    }
    assert collect_unique_tuples(
        personal_data_mentions(spark, write_snapshot(tmp_path, tables))
    ) == {(NOTICES, 1, "message", 7, 2)}
