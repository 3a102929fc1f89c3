"""The daily hotel weather job as a program to submit to a cluster.

    spark-submit --py-files geoenrich.zip geoenrich/__main__.py \\
        --hotels s3a://data/hotels --weather s3a://data/weather \\
        --gazetteer s3a://data/gazetteer --output s3a://data/hotel_weather_daily

The cluster, its resources and its storage are those of the submission. The program ends with
status 2 when an argument is missing, and with status 1 when the job fails; a failed run leaves
the earlier output unchanged.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from geoenrich.plans.hotel_weather import run_hotel_weather_daily
from geoenrich.schemas import MissingColumnsError, conform_gazetteer
from geoenrich.storage import ForeignFilesError, NoSharedFolderError


def arguments(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="geoenrich", description="Average the weather around each hotel for each day.")
    parser.add_argument("--hotels", required=True, help="CSV files with a header row: a file, folder or pattern")
    parser.add_argument("--weather", required=True, help="readings as Parquet, in year=/month=/day= folders or not")
    parser.add_argument("--gazetteer", required=True, help="answers of the geocoding service as Parquet")
    parser.add_argument("--output", required=True, help="folder whose one Parquet file the result replaces")
    parser.add_argument("--quarantine", help="folder for readings that cannot be used, each with its reason")
    parser.add_argument("--shared-dir", help="folder that all executors share, where spark.checkpoint.dir is not set")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    """Run the job with these program arguments; returns the exit status."""
    args = arguments(argv)
    builder = SparkSession.builder.appName("geoenrich daily hotel weather")
    if args.shared_dir:
        builder = builder.config("spark.checkpoint.dir", args.shared_dir)
    spark = builder.getOrCreate()
    try:
        gazetteer = conform_gazetteer(spark.read.parquet(args.gazetteer))
        run_hotel_weather_daily(spark, args.hotels, args.weather, gazetteer, args.output, quarantine_path=args.quarantine)
    except (PySparkException, MissingColumnsError, ForeignFilesError, NoSharedFolderError) as error:
        print(f"geoenrich: {error}", file=sys.stderr)
        return 1
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
