"""Run one job from the command line.

    python -m civicflow <job> <folder of tables> [--out <folder>] [--show N]

With ``--out`` the job's rows are written there as Parquet; otherwise the
first rows are printed.  ``python -m civicflow --list`` names every job.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from civicflow import jobs
from civicflow.session import RECOMMENDED_CONF


def _jobs() -> dict:
    return {
        name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    }


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="civicflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = _jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    builder = SparkSession.builder.appName(f"civicflow-{args.job}")
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    df = available[args.job](spark, args.tables)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
