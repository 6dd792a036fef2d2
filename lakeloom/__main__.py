"""Command line: run one of the table-folder queries and show or save its rows.

    python -m lakeloom list
    python -m lakeloom run sector_daily_return /data/tables --show 20
    python -m lakeloom run rfm_scores /data/tables --output /data/out/rfm_scores
"""

from __future__ import annotations

import argparse
import importlib
import inspect

JOB_MODULES = ["equity", "club", "retail", "grades", "indicators", "text_search", "telemetry", "vectors", "streams", "raw_catalog"]


def available() -> dict:
    """Every public function of the job modules that takes (spark, tables_dir)."""
    found = {}
    for m in JOB_MODULES:
        mod = importlib.import_module(f"lakeloom.jobs.{m}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:1] == ["spark"] and len(sig.parameters) == 2 and sig.return_annotation == "DataFrame":
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="lakeloom")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("query")
    run.add_argument("tables_dir")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--output", help="write the rows as Parquet to this new folder")
    run.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[8]")
    args = parser.parse_args(argv)

    jobs = available()
    if args.cmd == "list":
        for name in sorted(jobs):
            print(name)
        return

    from pyspark.sql import SparkSession

    from lakeloom.session import RECOMMENDED_CONF, ensure_checkpoint_dir

    builder = SparkSession.builder.appName(f"lakeloom-{args.query}")
    if args.master:
        builder = builder.master(args.master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    df = jobs[args.query](spark, args.tables_dir)
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
