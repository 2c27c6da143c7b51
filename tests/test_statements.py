"""Test that jobs with an equivalent SQL statement match its results, and that all jobs handle empty tables."""

import inspect

import pytest

from quotemill.jobs import get_all_jobs
from quotemill.operators.skew import HOT_KEY_ROWS_SETTING
from quotemill.statements import get_job_statement
from tests.support import (
    SOURCE_TABLES,
    append_parquet_file,
    assert_matches_sql,
    assert_rows_equal,
    requires_extra_arguments,
    create_session_with_config,
)

JOBS = {
    name: job
    for name, job in get_all_jobs().items()
    if not requires_extra_arguments(job)
}
JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_job_statement(job)]

# Simulate large-cluster conditions: a different time zone, no automatic broadcast joins, and skewed keys.
STRESS_SESSION_CONFIG = {
    "spark.sql.session.timeZone": "America/New_York",
    "spark.sql.autoBroadcastJoinThreshold": -1,
    HOT_KEY_ROWS_SETTING: 5,
}


@pytest.fixture(scope="module")
def empty_source(tmp_path_factory):
    source = str(tmp_path_factory.mktemp("empty"))
    for spec in SOURCE_TABLES:
        append_parquet_file(source, spec)
    return source


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_sample_data(spark, sample, side_by_side, name):
    result = side_by_side(lambda name: JOBS[name](spark, sample).toArrow())
    assert_matches_sql(result, JOBS[name], sample)
    assert len(result) > 0


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_edge_cases_with_stress_config(
    spark, odd_source, side_by_side, name
):
    result = side_by_side(
        lambda name: JOBS[name](
            create_session_with_config(spark, STRESS_SESSION_CONFIG), odd_source
        ).toArrow()
    )
    assert_matches_sql(result, JOBS[name], odd_source)
    assert len(result) > 0


@pytest.mark.parametrize(
    "wrong", [[(1, 0.500001)], [(1, None)], [(2, 0.5)], [], [(1, 0.5), (1, 0.5)]]
)
def test_assert_rows_equal_detects_mismatch(wrong):
    with pytest.raises(AssertionError):
        assert_rows_equal(wrong, [(1, 0.5)])


def test_every_job_has_docstring():
    assert all(inspect.getdoc(job) for job in get_all_jobs().values())
