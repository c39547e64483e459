"""Command line: run a publishing job once (a scheduler runs it daily).

    python -m orderlens daily   --input s3a://bucket/raw --output s3a://bucket/kpi
    python -m orderlens analysis --input hdfs:///raw     --output hdfs:///analysis
    python -m orderlens land    --input file:///data/csv --output s3a://bucket/landing --format csv

Run it where ``orderlens`` can be imported: with the package installed, or from
the folder that holds it.  The Spark master and resources come from
``spark-defaults.conf`` or ``PYSPARK_SUBMIT_ARGS``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from orderlens.plans import pipelines
from orderlens.sources.landing import latest_landing


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="orderlens")
    parser.add_argument("job", choices=["daily", "analysis", "land"])
    parser.add_argument("--input", required=True, help="root holding the raw tables")
    parser.add_argument("--output", required=True, help="root to publish under")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--days", type=int, default=180)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"orderlens-{args.job}").getOrCreate()
    if args.job == "land":
        result = pipelines.raw_table_landing(spark, args.input, args.output, args.format)
    else:
        source = args.input
        if args.format == "csv":
            # parse and type the text files once; every KPI then reads typed Parquet
            landing = f"{args.output.rstrip('/')}/_landing"
            pipelines.raw_table_landing(spark, args.input, landing, "csv")
            source = latest_landing(spark, landing)
        job = pipelines.daily_kpi_publish if args.job == "daily" else pipelines.notebook_kpi_export
        result = job(spark, source, args.output, days=args.days)
    for row in result.collect():
        print(f"{row[0]}\t{row[1]}")


if __name__ == "__main__":
    main()
