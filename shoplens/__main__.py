"""Run one ready-made job from the command line.

    python -m shoplens <module>.<job> <base_dir> [--out PATH] [--show N]

``<module>.<job>`` names a function in ``shoplens.plans`` (for example
``sales.department_summary`` or ``drift.column_drift_auto``).  The result is written as
Parquet to ``--out`` (replacing it) or shown.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(name: str):
    module, _, job = name.partition(".")
    if not job:
        raise SystemExit(f"expected <module>.<job>, got {name!r}")
    return getattr(importlib.import_module(f"shoplens.plans.{module}"), job)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m shoplens", description="Run one shoplens job.")
    parser.add_argument("job", help="<module>.<job> in shoplens.plans, such as sales.department_summary")
    parser.add_argument("base_dir", help="folder holding the tables as <table>.parquet")
    parser.add_argument("--out", help="write the result as Parquet here (replacing it)")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = SparkSession.builder.appName(f"shoplens {args.job}").getOrCreate()
    result = job(spark, args.base_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
