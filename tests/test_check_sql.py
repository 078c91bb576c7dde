"""Every job with a plain-SQL statement of its result matches DuckDB."""

from __future__ import annotations

import pytest

from tests.sql_compare import duckdb_rows, job_checks, normalized

CHECKS = job_checks()


@pytest.mark.parametrize("name,job,sql", CHECKS, ids=[c[0] for c in CHECKS])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_job_matches_sql(request, spark, name, job, sql, folder):
    data_dir = request.getfixturevalue(folder)
    df = job(spark, data_dir)
    got = normalized(df.collect())
    cols, want = duckdb_rows(data_dir, sql)
    assert df.columns == cols
    assert got == want


def test_every_check_is_discovered():
    names = {c[0] for c in CHECKS}
    assert {"clean_trips", "revenue_summary", "cleaning_funnel", "warehouse_refresh"} <= names
