"""Corpus jobs match plain SQL statements of their results."""

from __future__ import annotations

import duckdb
import pytest

from farebox.llm import jobs
from tests.sql_compare import normalized


@pytest.mark.parametrize("job, sql", [(jobs.repeated_lines, jobs.REPEATED_LINES_SQL),
                                      (jobs.best_documents, jobs.BEST_DOCUMENTS_SQL)])
@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_job_matches_sql(request, spark, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    for name in ("documents", "benchmark"):
        duckdb.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    want = duckdb.execute(sql)
    got = job(spark, data_dir)
    assert got.columns == [c[0] for c in want.description]
    assert normalized(got.collect()) == normalized(want.fetchall())
