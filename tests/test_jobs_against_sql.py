"""Every job with a DuckDB reference query must return exactly the same result as that query."""

import pytest

from loanlens.catalog import discover_jobs, read_job_sql
from tests.comparing import assert_matches_sql

JOBS_WITH_SQL = [
    pytest.param(job, id=name)
    for name, job in discover_jobs().items()
    if read_job_sql(job)
]


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, sample_dir, job):
    assert_matches_sql(job(spark, sample_dir), read_job_sql(job), sample_dir)


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_matches_sql_on_edge_cases_with_large_table_query_plans(
    crowded_spark, odd_dir, job
):
    assert_matches_sql(job(crowded_spark, odd_dir), read_job_sql(job), odd_dir)


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_matches_sql_on_empty_tables(spark, empty_dir, job):
    assert_matches_sql(job(spark, empty_dir), read_job_sql(job), empty_dir)
