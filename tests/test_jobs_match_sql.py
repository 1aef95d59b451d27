"""Tests that every job with an equivalent SQL query matches it exactly on all test datasets."""

import re

import pytest

from fallow.jobs import all_jobs
from fallow.jobs.sql import SQL_FOLDER, load_statements
from tests.support.tables import assert_matches_sql, get_physical_plan

pytestmark = pytest.mark.side_by_side

JOBS = all_jobs()
STATEMENTS = load_statements(SQL_FOLDER)


@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_its_sql(spark, source, job):
    result_df = JOBS[job](spark, source)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result_df)
    )
    assert_matches_sql(result_df, STATEMENTS[job], source)
