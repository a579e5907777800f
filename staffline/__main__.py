"""Run one job from the command line.

    python -m staffline <job> <folder> [--show N] [--output PATH]

``folder`` holds the input tables (employee_roster.parquet, employee_extract.parquet,
load_manifest.parquet, pay_scenarios.parquet). The result is printed, and
written as Parquet when ``--output`` is given.
"""

from __future__ import annotations

import argparse
import inspect

from staffline import jobs
from staffline.session import build_session


def available_jobs() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_")
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"])


def main() -> None:
    parser = argparse.ArgumentParser(prog="staffline", description="Run a workforce analytics job.")
    parser.add_argument("job", choices=available_jobs())
    parser.add_argument("folder", help="folder holding the input tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args()
    spark = build_session(master=args.master)
    result = getattr(jobs, args.job)(spark, args.folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
