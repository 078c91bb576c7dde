"""Raw-input profiles against per-column counts computed one by one."""

from __future__ import annotations

import duckdb

from farebox.plans import cleaning_jobs


def test_null_profile_matches_column_by_column_counts(spark, odd_dir):
    got = {(r.table_name, r.column_name): (r.total_rows, r.null_count, r.nan_count, r.empty_text_count)
           for r in cleaning_jobs.null_profile(spark, odd_dir).collect()}
    con = duckdb.connect()
    want = {}
    for table in ("trip_records", "trip_records_text"):
        path = f"{odd_dir}/{table}.parquet"
        for name, dtype, *_ in con.execute(f"DESCRIBE SELECT * FROM '{path}'").fetchall():
            col = f'"{name}"'
            nan = f"count_if(isnan({col}))" if dtype == "DOUBLE" else "0"
            blank = f"count_if(trim(regexp_replace({col}, '\\s', ' ', 'g')) = '')" if dtype == "VARCHAR" else "0"
            row = con.execute(f"SELECT count(*), count(*) - count({col}), {nan}, {blank} FROM '{path}'").fetchone()
            want[(table, name)] = tuple(int(x) for x in row)
    assert got == want


def test_input_profile_lists_every_stored_column(spark, odd_dir):
    rows = cleaning_jobs.input_profile(spark, odd_dir).collect()
    con = duckdb.connect()
    for table in ("trip_records", "trip_records_text"):
        path = f"{odd_dir}/{table}.parquet"
        names = [r[0] for r in con.execute(f"DESCRIBE SELECT * FROM '{path}'").fetchall()]
        mine = sorted((r.column_position, r.column_name) for r in rows if r.table_name == table)
        assert mine == list(enumerate(names, start=1))
        n = con.execute(f"SELECT count(*) FROM '{path}'").fetchone()[0]
        assert {r.total_rows for r in rows if r.table_name == table} == {n}
