"""Run one job from the command line.

    python -m picsift JOB TABLES [--out PATH] [--show N] [--conf key=value ...]
    spark-submit picsift/cli.py JOB TABLES --out s3a://bucket/results/JOB

The job reads its input tables below TABLES.  With ``--out`` its result is
written there as Parquet (overwriting); with ``--show`` the first rows are
printed.  ``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import sys

from picsift.plans.catalog import jobs
from picsift.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="picsift", description="Run an image-curation job on Spark.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables", nargs="?", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--conf", action="append", default=[], help="extra Spark setting key=value")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    catalog = jobs()
    if args.list:
        print("\n".join(sorted(catalog)))
        return 0
    if not args.job or not args.tables or args.job not in catalog:
        parser.error("give a job from --list and the tables folder")
    conf = {key.replace(".", "__"): value for key, value in (item.split("=", 1) for item in args.conf)}
    spark = build_session(f"picsift-{args.job}", **conf)
    result = catalog[args.job](spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
