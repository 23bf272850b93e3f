"""Run one job from the command line (for spark-submit) and write its result.

    spark-submit -m cinelytics content_popularity /data/tables /data/out/popularity --format parquet
    python -m cinelytics --list

``fill_warehouse`` takes a warehouse folder as its output and fills the declared tables there.
"""

from __future__ import annotations

import argparse
import sys

from cinelytics.plans import aggregates, engagement, features, intake, maintenance, model, serving, streams, warehouse
from cinelytics.session import build_session

JOB_MODULES = [aggregates, features, intake, serving, model, streams, engagement, maintenance, warehouse]


def available_jobs() -> dict:
    """Every public job of the plan modules that takes (spark, tables_folder)."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in vars(module).items():
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                args = fn.__code__.co_varnames[:2]
                if args == ("spark", "tables_dir"):
                    jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cinelytics", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables", nargs="?", help="folder of <table>.parquet inputs")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet", help="output format (parquet, csv, json, ...)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        print("\n".join(sorted(jobs)))
        return 0
    if not (args.job and args.tables and args.output) or args.job not in jobs:
        parser.error("give a known job, a tables folder and an output path (see --list)")
    spark = build_session(app_name=f"cinelytics-{args.job}")
    if args.job == "fill_warehouse":
        warehouse.fill_warehouse(spark, args.tables, args.output).show(truncate=False)
        return 0
    result = jobs[args.job](spark, args.tables)
    result.write.mode("overwrite").format(args.format).option("header", "true").save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
