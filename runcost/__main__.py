"""Command line: run one job over a table folder and show or write its result.

    python -m runcost report_stage_runtime /data/tables
    python -m runcost report_case_distribution /data/tables --out /shared/reports/case_distribution
    python -m runcost collect_builds /data/tables --warehouse /shared/warehouse --lo 140 --hi 400 --entries 18
    python -m runcost --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from runcost.plans import jobs
from runcost.session import build_session

#: Options that go to the job, if it has a parameter of that name.
JOB_OPTIONS = ("warehouse", "lo", "hi", "entries")


def available_jobs() -> dict[str, object]:
    """Every public function of :mod:`runcost.plans.jobs` taking ``(spark, data_dir, ...)``."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="runcost", description="Run a runcost job over a table folder.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result as Parquet to this new folder instead of showing it")
    parser.add_argument("--warehouse", help="folder that a collecting job adds to and remembers its builds in")
    parser.add_argument("--lo", type=int, help="lower bound of build numbers")
    parser.add_argument("--hi", type=int, help="upper bound of build numbers, inclusive")
    parser.add_argument("--entries", type=int, help="collect only builds with exactly so many data lines")
    parser.add_argument("--master", default="local[*]", help="Spark master for a local run")
    parser.add_argument("--rows", type=int, default=50, help="rows to show")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    table = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(table)))
        return 0
    if args.job not in table or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing table folder")
    given = {k: v for k in JOB_OPTIONS if (v := getattr(args, k)) is not None}
    if unknown := given.keys() - inspect.signature(table[args.job]).parameters.keys():
        parser.error(f"{args.job} takes no --{', --'.join(sorted(unknown))}")
    spark = build_session(args.master)
    result = table[args.job](spark, args.data_dir, **given)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
