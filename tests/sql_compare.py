"""Compare a Spark job's rows with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import importlib
import inspect
import math
import pkgutil

import duckdb

import farebox.plans

RAW_VIEWS = ("trip_records", "trip_records_text", "payment_types")


def job_checks() -> list[tuple[str, object, str]]:
    """(name, job, sql) for every job with a ``NAME_SQL`` constant beside it."""
    found = []
    for mod in pkgutil.iter_modules(farebox.plans.__path__):
        m = importlib.import_module(f"farebox.plans.{mod.name}")
        for name, fn in inspect.getmembers(m, inspect.isfunction):
            sql = getattr(m, f"{name.upper()}_SQL", None)
            if fn.__module__ == m.__name__ and isinstance(sql, str):
                found.append((name, fn, sql))
    return sorted(found, key=lambda t: t[0])


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in RAW_VIEWS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [c[0] for c in rel.description]
    return cols, normalized(rel.fetchall())
