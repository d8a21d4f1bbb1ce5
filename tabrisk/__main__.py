"""Run a job from the command line (or through spark-submit).

    python -m tabrisk list
    python -m tabrisk run JOB DATA_DIR [--output PATH [--replace]] [--show N]

Without ``--output`` the first rows are printed; with it the result is
written as Parquet, and an existing folder is an error unless
``--replace`` is given.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tabrisk.plans import jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tabrisk")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--output")
    run.add_argument("--replace", action="store_true")
    run.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            print(name)
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = SparkSession.builder.appName(f"tabrisk-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite" if args.replace else "errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
