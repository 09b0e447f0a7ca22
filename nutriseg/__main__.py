"""Run a job over a folder of product tables and store its result.

    python -m nutriseg train_food_clusters /data/tables /data/out/labels
    python -m nutriseg --list
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from .jobs import available_jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="nutriseg", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("folder", nargs="?", help="folder holding the product tables")
    parser.add_argument("out", nargs="?", help="where to write the result as Parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs or not args.folder or not args.out:
        parser.error("give a known job, the tables folder and an output path")
    logging.basicConfig(level=logging.INFO, format="%(message)s")
    logging.getLogger("py4j").setLevel(logging.WARNING)
    spark = SparkSession.builder.appName(f"nutriseg-{args.job}").getOrCreate()
    jobs[args.job](spark, args.folder).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
