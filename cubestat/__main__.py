"""Run one job from the command line and write its result as Parquet.

    python -m cubestat JOB INPUT_FOLDER OUTPUT_PATH [--show N]

``JOB`` is the name of a job function in ``cubestat.plans`` (for example
``spend_cube_build`` or ``churn_model_selection``); ``INPUT_FOLDER`` holds the
input tables as ``{name}.parquet``.  The session comes from the usual Spark
configuration (``spark-submit`` options or ``spark-defaults.conf``); jobs that
keep intermediate tables write them below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from pyspark.sql import SparkSession

PLAN_MODULES = ["spend", "vendors", "customers", "loads", "products", "churn", "documents", "points", "staff", "places"]


def find_job(name: str):
    for module_name in PLAN_MODULES:
        module = importlib.import_module(f"cubestat.plans.{module_name}")
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"no job named {name!r} in cubestat.plans")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m cubestat", description=__doc__.split("\n")[0])
    parser.add_argument("job")
    parser.add_argument("input_folder")
    parser.add_argument("output_path")
    parser.add_argument("--show", type=int, default=0, help="also print the first N rows")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = SparkSession.builder.appName(f"cubestat {args.job}").getOrCreate()
    result = job(spark, args.input_folder)
    result.write.mode("errorifexists").parquet(args.output_path)
    if args.show:
        spark.read.parquet(args.output_path).show(args.show, truncate=False)


if __name__ == "__main__":
    main(sys.argv[1:])
