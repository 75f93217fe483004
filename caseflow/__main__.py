"""Run one job from the command line and write its result as Parquet.

    spark-submit --py-files caseflow.zip caseflow/__main__.py covid_overview /data/covid /out/overview

or, with a local Spark, ``python -m caseflow JOB DATA_DIR OUTPUT``.  The job
names are the functions of ``caseflow.jobs``; ``--list`` prints them.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from caseflow import jobs

_TABLE_READERS = {"cases_table", "updates_table", "municipalities_table", "people_table"}
_PARAMETERS = ["spark", "data_dir"]


def available_jobs() -> dict:
    """Job name to function, for every public job that needs no more than ``(spark, data_dir)``."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_") or name in _TABLE_READERS:
            continue
        parameters = inspect.signature(fn).parameters
        required = [p.name for p in parameters.values() if p.default is inspect.Parameter.empty]
        if required == _PARAMETERS:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="caseflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, e.g. covid_overview")
    parser.add_argument("data_dir", nargs="?", help="folder holding the case tables")
    parser.add_argument("output", nargs="?", help="new folder for the result (Parquet)")
    parser.add_argument(
        "--work-dir",
        help="folder for the tables, stream checkpoints and models that a job keeps; given again, "
        "a stream goes on where it stopped",
    )
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list:
        print("\n".join(sorted(registry)))
        return 0
    if not (args.job and args.data_dir and args.output):
        parser.error("job, data_dir and output are required")
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; use --list")
    if args.work_dir and "work_dir" not in inspect.signature(registry[args.job]).parameters:
        parser.error(f"{args.job} keeps nothing, so it takes no --work-dir")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"caseflow {args.job}").getOrCreate()
    kept = {"work_dir": args.work_dir} if args.work_dir else {}
    registry[args.job](spark, args.data_dir, **kept).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
