"""Compare each job that has reference SQL with DuckDB's result on the same tables.

Streaming jobs run on the edge-case tables in ``test_recovery``, with multiple batches and injected failures.
"""

import pytest

from lastro.catalog import load_reference_sql, jobs
from tests.compare import assert_matches_sql

JOBS = jobs()
JOBS_WITH_EXPECTED_SQL = sorted(
    name for name, job in JOBS.items() if load_reference_sql(job)
)


@pytest.mark.parametrize("name", JOBS_WITH_EXPECTED_SQL)
def test_job_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_matches_sql(JOBS[name](spark, sample_dir), JOBS[name], sample_dir)


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in JOBS_WITH_EXPECTED_SQL
        if JOBS[name].__module__.startswith("lastro.plans")
    ],
)
def test_job_matches_sql_on_edge_case_tables(spark, awkward_dir, as_if_large, name):
    assert_matches_sql(JOBS[name](spark, awkward_dir), JOBS[name], awkward_dir)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_handles_empty_tables(spark, empty_dir, name):
    result_df = JOBS[name](spark, empty_dir)
    if name in JOBS_WITH_EXPECTED_SQL:
        assert_matches_sql(result_df, JOBS[name], empty_dir)
    else:
        assert len(result_df.collect()) == (1 if name == "portfolio_report_job" else 0)
