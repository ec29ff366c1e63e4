"""Run one job from the command line.

    python -m lendwise JOB FOLDER [--out PATH] [--show N]

JOB is the name of a function in ``lendwise.plans`` (for example
``approval_rate_by_segment`` or ``validate_raw_datasets``); FOLDER holds the
tables as ``<name>.parquet``. The result is written as Parquet to PATH, or
its first N rows are printed.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from pyspark.sql import SparkSession

PLAN_MODULES = ("catalog", "checks", "cleaning", "reports", "audits", "deliveries", "discovery", "stages")


def jobs() -> dict:
    found = {}
    for name in PLAN_MODULES:
        module = importlib.import_module(f"lendwise.plans.{name}")
        for attr, fn in vars(module).items():
            if (
                callable(fn)
                and not attr.startswith("_")
                and getattr(fn, "__module__", "") == module.__name__
                and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]
                and all(p.default is not p.empty for p in list(inspect.signature(fn).parameters.values())[2:])
            ):
                found[attr] = fn
    return found


def main(argv=None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="python -m lendwise", description="Run one lendwise job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("folder", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--out", help="write the result as Parquet here, replacing what is there")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"lendwise-{args.job}").getOrCreate()
    result = available[args.job](spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
