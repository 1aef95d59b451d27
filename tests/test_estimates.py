"""Tests that approximate aggregations and models stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from pathlib import Path
from statistics import fmean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fallow import open_snapshot
from fallow.jobs.audits import approx_most_referenced_accounts
from fallow.jobs.dormancy import approx_dormancy_quantiles
from fallow.jobs.models import return_risk_model, review_keep_model
from fallow.jobs.sql import prepend_ctes
from fallow.sources import schemas
from fallow.sources.schemas import ACCOUNTS, BILLS, COPIES, EVENTS, HOLDS, LINKED, LOANS
from tests.support.tables import (
    assert_matches_sql,
    read_snapshot,
    collect_dicts,
    run_sql,
    utc,
)

pytestmark = pytest.mark.side_by_side

CUTOFF_SQL = "TIMESTAMPTZ '2019-02-28 12:00:00+00'"
RETURN_LABELS_SQL = f"""
    SELECT usr AS user_id, max(active_at) > {CUTOFF_SQL} AS returned, usr % 5 = 0 AS held_out
    FROM activity WHERE usr IN (SELECT id FROM actor_usr)
    GROUP BY usr HAVING min(active_at) <= {CUTOFF_SQL}
"""
KEEP_LABELS_SQL = """
    SELECT DISTINCT i.*, m.user_id IS NULL AS kept, i.user_id % 5 = 0 AS held_out
    FROM campaign_items i
    LEFT JOIN reviewed_members m ON m.bucket_id = i.bucket_id AND m.user_id = i.user_id
    WHERE i.user_id IN (SELECT id FROM actor_usr)
"""


@pytest.fixture(scope="module")
def large_sample(sample):
    return str(Path(sample).with_name("sf0.1"))


def roc_auc(rows, label_col, score_fn):
    negative_scores = sorted(score_fn(row) for row in rows if not row[label_col])
    ranks = [
        bisect_left(negative_scores, score_fn(r))
        + bisect_right(negative_scores, score_fn(r))
        for r in rows
        if r[label_col]
    ]
    return fmean(ranks) / 2 / len(negative_scores)


def split(df):
    rows = collect_dicts(df)
    return [row for row in rows if not row["held_out"]], [
        row for row in rows if row["held_out"]
    ]


def check_quantiles(spark, source):
    state = read_snapshot(source)
    last_activity = {}
    idle_days_by_library = defaultdict(list)
    for row in state[LOANS] + state[HOLDS]:
        if active_at := row.get("xact_finish") or row.get("request_time"):
            last_activity[row["usr"]] = max(
                active_at, last_activity.get(row["usr"], active_at)
            )
    unit_ids = {unit["id"] for unit in state[schemas.UNITS]}
    for account in state[ACCOUNTS]:
        if account["id"] in last_activity and account["home_ou"] in unit_ids:
            idle_days_by_library[account["home_ou"]].append(
                (date(2024, 2, 29) - last_activity[account["id"]].date()).days
            )

    rows = collect_dicts(approx_dormancy_quantiles(spark, source))
    assert {row["library_id"]: row["accounts"] for row in rows} == {
        k: len(v) for k, v in idle_days_by_library.items()
    }
    for row in rows:
        days = sorted(idle_days_by_library[row["library_id"]])
        for percentile in (50, 90, 99):
            ranks = [
                n + 1
                for n, value in enumerate(days)
                if value == row[f"p{percentile}_days"]
            ]
            assert any(
                abs(rank - percentile / 100 * len(days)) <= len(days) / 1000 + 1
                for rank in ranks
            )


def test_dormancy_quantiles(spark, source):
    check_quantiles(spark, source)


def test_dormancy_quantiles_of_large_libraries(spark, large_sample):
    check_quantiles(spark, large_sample)


def check_most_referenced(spark, source):
    state = read_snapshot(source)
    rows = [
        row for table in (COPIES, LOANS, HOLDS, BILLS, LINKED) for row in state[table]
    ]
    exact_counts = Counter(
        v
        for row in rows
        for c, v in row.items()
        if v is not None and c in schemas.ACCOUNT_COLUMNS
    )
    total = exact_counts.total()
    estimates = {
        row["user_id"]: row
        for row in collect_dicts(approx_most_referenced_accounts(spark, source))
    }
    assert {
        user for user, count in exact_counts.items() if count >= 0.005 * total
    } <= estimates.keys()
    for user, row in estimates.items():
        assert exact_counts[user] >= 0.004 * total and row["total_references"] == total
        assert abs(row["reference_count"] - exact_counts[user]) <= 0.0005 * total


def test_most_referenced_accounts(spark, source):
    check_most_referenced(spark, source)


def test_most_referenced_accounts_when_cardinality_exceeds_sketch_capacity(
    spark, large_sample
):
    check_most_referenced(spark, large_sample)


@pytest.mark.parametrize(
    ("model", "labels"),
    [(return_risk_model, RETURN_LABELS_SQL), (review_keep_model, KEEP_LABELS_SQL)],
    ids=["return", "keep"],
)
def test_models_label_and_score_every_row(spark, source, output, model, labels):
    scored_df = model(spark, source, output=output)
    assert_matches_sql(scored_df.drop("score"), prepend_ctes(labels), source)
    assert all(0 <= row["score"] <= 1 for row in collect_dicts(scored_df))
    errors = [row["score"] - row[scored_df.columns[-3]] for row in split(scored_df)[0]]
    assert abs(sum(errors)) <= 0.005 * len(errors)
    assert Path(output, "model").is_dir()


def test_return_risk_model_beats_baselines_on_holdout_set(spark, large_sample):
    train_rows, holdout_rows = split(return_risk_model(spark, large_sample))
    query = prepend_ctes(
        f"SELECT usr, max(active_at) FROM activity WHERE active_at <= {CUTOFF_SQL} GROUP BY usr"
    )
    last_activity = dict(
        tuple(row.values()) for row in run_sql(query, large_sample).to_pylist()
    )
    recency_auc = roc_auc(
        holdout_rows, "returned", lambda row: last_activity[row["user_id"]]
    )
    assert (
        roc_auc(holdout_rows, "returned", lambda row: row["score"])
        >= recency_auc - 0.005
    )

    base_rate = fmean(row["returned"] for row in train_rows)
    brier_score = fmean((row["score"] - row["returned"]) ** 2 for row in holdout_rows)
    assert brier_score < 0.7 * fmean(
        (base_rate - row["returned"]) ** 2 for row in holdout_rows
    )


def test_keep_model_is_calibrated_and_beats_bucket_rate_baseline(spark, large_sample):
    train_rows, holdout_rows = split(review_keep_model(spark, large_sample))
    base_rate = fmean(row["kept"] for row in train_rows)
    assert fmean(row["score"] for row in train_rows) == pytest.approx(
        base_rate, abs=0.005
    )

    labels_by_bucket = defaultdict(list)
    for row in train_rows:
        labels_by_bucket[row["bucket_id"]].append(row["kept"])
    bucket_auc = roc_auc(
        holdout_rows,
        "kept",
        lambda row: fmean(labels_by_bucket[row["bucket_id"]] or [base_rate]),
    )
    assert roc_auc(holdout_rows, "kept", lambda row: row["score"]) > bucket_auc + 0.05


def test_holdout_labels_do_not_leak_into_scores(spark, sample):
    snapshot = open_snapshot(spark, sample)
    is_after_cutoff = col("xact_finish") > utc("2019-02-28 12:00")
    overrides_by_model = {
        return_risk_model: {
            LOANS: snapshot[LOANS].where(
                ~(is_after_cutoff & (col("usr") % 5 == 0)).eqNullSafe(True)
            )
        },
        review_keep_model: {EVENTS: snapshot[EVENTS].where("target_user % 5 <> 0")},
    }
    for model, overrides in overrides_by_model.items():
        before_pdf, after_pdf = (
            model(spark, state).toPandas()
            for state in (snapshot, snapshot.with_tables(overrides))
        )
        *join_keys, label_col, _, _ = before_pdf.columns
        merged_pdf = before_pdf.merge(after_pdf, on=join_keys)
        assert (
            len(merged_pdf) == len(before_pdf)
            and (merged_pdf[f"{label_col}_x"] != merged_pdf[f"{label_col}_y"]).any()
        )
        assert merged_pdf["score_x"].tolist() == pytest.approx(
            merged_pdf["score_y"].tolist(), abs=2e-6
        )


def test_keep_model_scores_near_zero_without_positive_labels(spark, sample):
    snapshot = open_snapshot(spark, sample)
    scored_df = review_keep_model(
        spark, snapshot.with_tables({EVENTS: snapshot[EVENTS].where("false")})
    )
    assert scored_df.agg(F.max("score")).first()[0] < 0.01
