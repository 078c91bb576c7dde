"""Command line: run one job over a folder of raw trip tables.

    python -m farebox list
    python -m farebox run warehouse_refresh /data/trips
    python -m farebox run revenue_summary /data/trips --show 50
    python -m farebox refresh /data/monthly-files --database trip_warehouse
    python -m farebox reissue /data/monthly-files 2025-02 /data/corrected/2025-02.parquet

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster
settings (master, warehouse, checkpoint folder) come from spark-submit or
the Spark configuration files; the web UI is not started.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

import farebox.plans
from farebox.plans.reissue import reissue_source
from farebox.plans.warehouse_jobs import folder_refresh
from farebox.sources.codes import default_payment_types


def available_jobs() -> dict:
    jobs = {}
    for mod in pkgutil.iter_modules(farebox.plans.__path__):
        m = importlib.import_module(f"farebox.plans.{mod.name}")
        for name, fn in inspect.getmembers(m, inspect.isfunction):
            sig = inspect.signature(fn)
            returns_frame = sig.return_annotation in ("DataFrame", "pyspark.sql.DataFrame")
            if (fn.__module__ == m.__name__ and list(sig.parameters)[:2] == ["spark", "data_dir"]
                    and returns_frame and not name.startswith("_")):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="farebox", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the available jobs")
    run = sub.add_parser("run", help="run one job and show its result")
    run.add_argument("job")
    run.add_argument("data_dir", help="folder holding trip_records.parquet, "
                                      "trip_records_text.parquet and payment_types.parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print")
    refresh = sub.add_parser("refresh", help="refresh the warehouse from all trip files in a folder")
    refresh.add_argument("folder", help="any folder of Parquet trip files, such as one for each month")
    refresh.add_argument("--database", default="trip_warehouse")
    reissue = sub.add_parser("reissue", help="put a corrected file in place of one that was refreshed from")
    reissue.add_argument("folder", help="the folder of the last refresh, with the old file still in it")
    reissue.add_argument("source", help="name of the old file, without .parquet")
    reissue.add_argument("new_issue", help="the corrected file")
    reissue.add_argument("--database", default="trip_warehouse")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            print(f"{name:40s} {(jobs[name].__doc__ or '').strip().partition(chr(10))[0]}")
        return
    if args.command == "run" and args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'python -m farebox list'")
    from pyspark.sql import SparkSession
    spark = SparkSession.builder.appName("farebox").config("spark.ui.enabled", "false").getOrCreate()
    if args.command == "refresh":
        result = folder_refresh(spark, args.folder, args.database)
        result.orderBy("source_name").show(result.count(), truncate=False)
    elif args.command == "reissue":
        changes = reissue_source(spark, args.folder, args.source, args.new_issue,
                                 default_payment_types(spark), args.database)
        changes.orderBy("pickup_date").show(changes.count(), truncate=False)
    else:
        jobs[args.job](spark, args.data_dir).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
