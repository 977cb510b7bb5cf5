"""Command line: load the lake, refresh shards, or run an analytics job.

    python -m registry_lake load --raw R --trusted T --refined F [--datasets Empresas,Cnaes]
    python -m registry_lake refresh --pages PAGES.parquet --lake ROOT [--page-url URL]
    python -m registry_lake run JOB --tables ROOT --out PATH
    python -m registry_lake explain JOB --tables ROOT
    python -m registry_lake list

The same file can be given to spark-submit (with the package on
``--py-files``). Jobs that store intermediate tables use
``spark.checkpoint.dir``, which must name a folder shared by all executors.
"""

from __future__ import annotations

import argparse
import sys


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="registry_lake")
    sub = parser.add_subparsers(dest="command", required=True)
    p_load = sub.add_parser("load", help="load datasets into trusted and refined zones")
    p_load.add_argument("--raw", required=True)
    p_load.add_argument("--trusted", required=True)
    p_load.add_argument("--refined", required=True)
    p_load.add_argument("--datasets", default="", help="comma-separated registry names; all when empty")
    p_load.add_argument("--compat", action="store_true", help="legacy inferred-type reading")
    p_ref = sub.add_parser("refresh", help="classify published shards and land the stale staged ones")
    p_ref.add_argument("--pages", required=True, help="Parquet table of stored index pages")
    p_ref.add_argument("--lake", required=True, help="lake root holding raw/ and staging/")
    p_ref.add_argument("--page-url", default=None)
    p_run = sub.add_parser("run", help="run an analytics job and store its result")
    p_run.add_argument("job")
    p_run.add_argument("--tables", required=True, help="folder of <table>.parquet inputs")
    p_run.add_argument("--out", required=True)
    p_exp = sub.add_parser("explain", help="print a job's physical plan without running it")
    p_exp.add_argument("job")
    p_exp.add_argument("--tables", required=True)
    sub.add_parser("list", help="list job names")
    args = parser.parse_args(argv)

    from registry_lake.jobs import JOBS

    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"registry_lake {args.command}").getOrCreate()
    if args.command == "load":
        from registry_lake.plans.load import Lake, full_load

        datasets = [d for d in args.datasets.split(",") if d] or None
        report = full_load(spark, Lake(args.raw, args.trusted, args.refined), datasets, compat=args.compat)
        report.show(truncate=False)
        return 0 if report.where("status = 'failed'").count() == 0 else 1
    if args.command == "refresh":
        from registry_lake.plans.ingestion import LATEST_RELEASE_PAGE, refresh

        report = refresh(spark, spark.read.parquet(args.pages), args.lake, args.page_url or LATEST_RELEASE_PAGE)
        report.show(100, truncate=False)
        return 0
    if args.job not in JOBS:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    result = JOBS[args.job](spark, args.tables)
    if args.command == "explain":
        result.explain("formatted")
        return 0
    result.write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
