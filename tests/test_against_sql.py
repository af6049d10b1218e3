"""Check that every job with a reference SQL query matches that query's result in DuckDB."""

import pytest

from afterglow import plans, reports, streaming
from afterglow.cli.registry import build_job_kwargs, discover_jobs
from afterglow.crosscheck import load_duckdb_sql
from tests.support.tables import assert_same_rows, run_sql

# These must match the dates that the reference queries assume.
DATE_PARAMS = {"run_date": "2026-03-10", "target_date": "2026-03-09"}
DATE_PARAM_OVERRIDES = {"rerun_day": {"target_date": "2026-03-08"}}

JOBS = {
    name: job
    for name, job in discover_jobs(plans, reports, streaming).items()
    if load_duckdb_sql(job)
}


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, mixed_tables, name):
    expected_columns, expected_rows = run_sql(mixed_tables, load_duckdb_sql(JOBS[name]))
    date_kwargs = build_job_kwargs(
        JOBS[name], DATE_PARAM_OVERRIDES.get(name, DATE_PARAMS), ()
    )
    result_df = JOBS[name](spark, mixed_tables, **date_kwargs)
    assert expected_rows, "the input does not exercise this job"
    assert result_df.columns == expected_columns
    assert_same_rows(result_df.collect(), expected_rows)
