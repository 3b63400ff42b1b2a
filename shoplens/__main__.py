"""Run one shoplens job from the command line.

    python -m shoplens --list
    python -m shoplens <job> <folder> [--root PATH] [--output PATH] [--format parquet|csv] [--master local[8]]

Without ``--output`` the first rows are printed. Jobs are looked up by name
in the ``shoplens.jobs`` modules.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from shoplens.jobs import approximate, behaviour, features, ingest, prediction, recommendations, reports, stores, streaming
from shoplens.session import get_session

JOB_MODULES = (reports, features, stores, ingest, prediction, streaming, approximate, behaviour, recommendations)


def job_names() -> list[str]:
    """Public functions taking (spark, folder) in the job modules."""
    names = set()
    for module in JOB_MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]:
                names.add(name)
    return sorted(names)


def find_job(name: str):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if inspect.isfunction(fn) and name in job_names():
            return fn
    raise SystemExit(f"unknown job {name!r}; see --list")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shoplens", description="Run a shoplens job over a folder of shop tables.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    parser.add_argument("--root", help="where a job that writes keeps its tables from run to run")
    parser.add_argument("--output", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv"))
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from the environment")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not args.job or not args.folder:
        parser.error("a job and a folder are required")
    job = find_job(args.job)
    if args.root and "root" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} takes no --root")
    spark = get_session(args.master)
    df = job(spark, args.folder, **({"root": args.root} if args.root else {}))
    if args.output:
        writer = df.write.mode("errorifexists")
        (writer.option("header", True).csv(args.output) if args.format == "csv" else writer.parquet(args.output))
    else:
        df.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
