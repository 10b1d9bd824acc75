"""Run one named job from the command line.

    python -m pitwall JOB ARCHIVE_FOLDER [--season N] [--root PATH] [--out PATH] [--show N] [--master URL]

Without ``--out`` the first rows are printed; with it the result is written
as Parquet (partitioned by season when it has that column). ``--season`` and
``--root`` are for the jobs that take them, such as ``refresh_season``.
"""

from __future__ import annotations

import argparse
import inspect

from pitwall import jobs
from pitwall.session import build_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pitwall", description="Run a pitwall job over an archive folder.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("archive", help="folder holding <table>.parquet for each landed table")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from the environment")
    parser.add_argument("--season", type=int, help="replace only this season")
    parser.add_argument("--root", help="folder in which a refresh keeps its tables from run to run")
    args = parser.parse_args(argv)

    job = getattr(jobs, args.job)
    options = {name: value for name in ("season", "root") if (value := getattr(args, name)) is not None}
    if unknown := options.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")
    result = job(build_session(args.master), args.archive, **options)
    if args.out:
        writer = result.write.mode("overwrite")
        if "season" in result.columns:
            writer = writer.partitionBy("season")
        writer.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
