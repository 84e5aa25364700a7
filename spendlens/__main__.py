"""Run one job from the command line and write or show its result.

    python -m spendlens JOB TABLES_DIR [--out PATH] [--format parquet|csv] [--show N]
    python -m spendlens dashboard --naics FILE... [--psc FILE...] [--keywords TEXT] [--top K] [--out PATH]
    python -m spendlens notebook --naics FILE... [--psc FILE...] [--subawards FILE...] [--top K] [--out PATH]

The last two start from downloaded files (CSV, XLSX or Parquet) and write their reports under PATH.

On a cluster, submit a script that calls ``main()``. The session comes from
``SparkSession.builder.getOrCreate()``, so settings given to ``spark-submit``
apply.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from spendlens import jobs
from spendlens.plans.report_sets import run_dashboard, run_notebook
from spendlens.session import delete_scratch


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def run_files(argv: list[str]) -> None:
    """Run one of the report sets from download files."""
    parser = argparse.ArgumentParser(prog="spendlens", description="Run a report set over downloaded files.")
    parser.add_argument("run", choices=["dashboard", "notebook"])
    parser.add_argument("--naics", nargs="+", required=True, help="files of the download selected by industry code")
    parser.add_argument("--psc", nargs="+", help="files of the download selected by product or service code")
    parser.add_argument("--subawards", nargs="+", help="subaward files, for the notebook's subcontracting report")
    parser.add_argument("--keywords", help="comma-separated patterns that descriptions must match (dashboard)")
    parser.add_argument("--top", type=int, default=3, help="agencies to report on")
    parser.add_argument("--out", help="write the reports here")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"spendlens-{args.run}").getOrCreate()
    if args.run == "dashboard":
        result = run_dashboard(spark, args.naics, args.psc, args.keywords, args.top, args.out)
    else:
        result = run_notebook(spark, args.naics, args.psc, args.subawards, k=args.top, out_root=args.out)
    result.orderBy("position", "row_number").show(truncate=False)
    delete_scratch(spark)


def main(argv: list[str] | None = None) -> None:
    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] in (["dashboard"], ["notebook"]):
        return run_files(argv)
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="spendlens", description="Run a spendlens job over a folder of tables.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("tables_dir", help="folder holding naics_extract.parquet, psc_extract.parquet, ...")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"spendlens-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.tables_dir)
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer.option("header", True).csv(args.out)
        else:
            writer.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    delete_scratch(spark)


if __name__ == "__main__":
    main()
