"""Tests that each job with a plain SQL equivalent returns the same result as that query."""

import pytest

from forecourt.catalog import get_all_jobs
from forecourt.plain_sql import plain_sql
from tests.support.compare import assert_rows_equal

SQL_JOBS = {name: job for name, job in get_all_jobs().items() if plain_sql(job)}


def assert_sql_matches_job(spark, dataset, job_name):
    expected = dataset.query(plain_sql(SQL_JOBS[job_name]))
    result_df = SQL_JOBS[job_name](spark, dataset)
    assert result_df.columns == list(expected[0])
    assert_rows_equal(result_df, expected)


@pytest.mark.parametrize("name", SQL_JOBS)
def test_job_matches_sql_on_sample_crawl(spark, sample, name):
    assert_sql_matches_job(spark, sample, name)


@pytest.mark.parametrize("name", SQL_JOBS)
def test_job_matches_sql_on_edge_cases_with_many_partitions(
    spark, awkward, like_a_cluster, name
):
    assert_sql_matches_job(spark, awkward, name)
