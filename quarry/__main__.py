"""Run one job from the command line and write or show its result.

    python -m quarry plans.sales.sales_summary_publish /data/retail --out /data/out/summary
    spark-submit --py-files quarry.zip quarry/__main__.py plans.orders.customer_sales_sum /data/retail --show 20

The job is named by its module path under ``quarry`` and must take
``(spark, data_dir)``.  The session comes from ``SparkSession.builder``, so
cluster settings are whatever ``spark-submit`` or ``spark-defaults.conf`` give.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(path: str):
    """``plans.orders.customer_sales_sum`` -> the function ``quarry.plans.orders.customer_sales_sum``."""
    module, _, name = path.rpartition(".")
    if not module:
        raise ValueError(f"name a job as <module>.<function>, got {path!r}")
    return getattr(importlib.import_module(f"quarry.{module}"), name)


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the job and write or show its result."""
    parser = argparse.ArgumentParser(prog="quarry", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module path of the job under quarry, e.g. plans.sales.sales_summary_publish")
    parser.add_argument("data_dir", help="folder holding one Parquet table per name")
    parser.add_argument("--out", help="write the result to this folder, which must not exist yet")
    parser.add_argument("--format", default="parquet", help="output format for --out (parquet, csv, json)")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"quarry {args.job}").getOrCreate()
    result = resolve(args.job)(spark, args.data_dir)
    if args.out:
        writer = result.write.mode("errorifexists").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.save(args.out)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
