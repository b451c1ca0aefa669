"""Run one named job: ``python -m dealtrail JOB TABLE_FOLDER OUTPUT_FOLDER``.

The job's result is written as Parquet to a new folder OUTPUT_FOLDER (which must not exist).
``python -m dealtrail --list`` prints the job names.
"""

from __future__ import annotations

import argparse

from dealtrail.jobs import JOBS
from dealtrail.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="dealtrail", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("tables", nargs="?", help="folder holding the stored tables")
    parser.add_argument("output", nargs="?", help="new folder for the result")
    parser.add_argument("--list", action="store_true", help="print the job names")
    parser.add_argument("--master", default=None, help="Spark master, for example local[8]")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return
    if args.job not in JOBS or not args.tables or not args.output:
        parser.error("give a known job, a table folder and an output folder")
    spark = build_session(args.master)
    JOBS[args.job](spark, args.tables).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
