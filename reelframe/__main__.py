"""Run one job from the command line and store or show its result.

    python -m reelframe analytics.top_rated_films /data/films --out /warehouse/top_rated
    spark-submit --py-files reelframe.zip -m reelframe catalog.movies /data/films --out /warehouse

The job is named as ``<module>.<function>`` of :mod:`reelframe.jobs`; it receives the session
and the data folder. Without ``--out`` the first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib

from reelframe.session import build_session
from reelframe.sources.sinks import write_table


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="reelframe", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function in reelframe.jobs, e.g. analytics.top_countries")
    parser.add_argument("data_dir", help="folder holding the raw tables")
    parser.add_argument("--out", help="new folder to write the result to (Parquet); an existing folder is an error")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"reelframe.jobs.{module_name}"), function_name)
    spark = build_session(f"reelframe {args.job}", master=args.master)
    result = job(spark, args.data_dir)
    if args.out:
        write_table(result, args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
