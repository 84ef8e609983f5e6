"""Run the batch job from the command line.

    python -m daymart --data /data/tables --store /lake/taxi_covid
    python -m daymart --csv /data/published --store /lake/taxi_covid
    python -m daymart --data /data/tables --store /lake/taxi_covid_editions --editions
    python -m daymart --data /data/tables --report

On a cluster, submit this file with the package on the Python path, for example
``spark-submit --py-files daymart.zip daymart/__main__.py --data ... --store ...``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from daymart.config import PUBLISHED_FILES, TAXI_COVID
from daymart.operators.model import STAR_TABLES
from daymart.operators.quality import star_quality
from daymart.plans import star_load
from daymart.plans.checks import study_frames
from daymart.plans.study import load_inputs
from daymart.sinks.editions import Editions
from daymart.sinks.star_store import StarStore
from daymart.sources.csv import scan_csv_folder


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="daymart", description=__doc__.splitlines()[0])
    inputs = parser.add_mutually_exclusive_group(required=True)
    inputs.add_argument("--data", help="folder of the input Parquet tables")
    inputs.add_argument("--csv", help="folder of the trip and case CSV files, named as published")
    parser.add_argument("--store", help="location of the star schema (any Hadoop URI)")
    parser.add_argument("--editions", action="store_true", help="store a new edition and show it to readers once it is whole")
    parser.add_argument("--report", action="store_true", help="print the checks and store nothing")
    args = parser.parse_args(argv)

    if not args.store and not args.report:
        parser.error("--store is required unless --report is given")

    spark = SparkSession.builder.appName("daymart").getOrCreate()
    if args.csv:
        tables = scan_csv_folder(spark, args.csv, PUBLISHED_FILES, TAXI_COVID.needed_columns)
    else:
        tables = load_inputs(spark, args.data)
    if args.report:
        frames = study_frames(spark, tables, TAXI_COVID)
        star_quality(frames.sizes, frames.star, STAR_TABLES).show(truncate=False)
        return 0
    try:
        if args.editions:
            fact = star_load.publish_star(spark, tables, TAXI_COVID, Editions(spark, args.store))
        else:
            fact = star_load.load_star(spark, tables, TAXI_COVID, StarStore(spark, args.store))
    except star_load.StarCheckError as failure:
        print(failure, file=sys.stderr)
        return 1
    print(f"stored {fact.count()} fact rows at {args.store}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
