"""Run one job from the command line.

    python -m ringledger <job> <data_dir> [--out PATH] [--format parquet|csv] [--show N]

Without ``--out`` the first rows are printed; with it the result is written
to that new folder (Parquet by default, or headed CSV).  ``python -m ringledger --list`` lists
the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ringledger.plans import jobs
from ringledger.session import build_session
from ringledger.sources import csv


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ringledger", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.data_dir:
        parser.error("give a job name from --list and a data folder")
    spark = build_session()
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.out is None:
        result.show(args.show, truncate=False)
    elif args.format == "csv":
        csv.write_csv(result, args.out)
    else:
        result.write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
