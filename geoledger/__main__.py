"""Run one named job and write its result.

    python -m geoledger JOB TABLES_DIR OUTPUT [--format parquet|csv|json] [--master local[*]]
    spark-submit --py-files geoledger.zip -m geoledger ...   (or a one-line driver script)

JOB is a function name in `geoledger.jobs` (for example `validate_occurrences`), TABLES_DIR the
folder of `<table>.parquet` inputs, OUTPUT the folder the result is written to (replaced).
"""

from __future__ import annotations

import argparse
import inspect

from geoledger import jobs


def job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if f.__module__ == jobs.__name__ and not n.startswith("_")
                  and list(inspect.signature(f).parameters)[:2] == ["spark", "tables_dir"])


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="geoledger", description="Run one geoledger job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables_dir")
    parser.add_argument("output")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--master", default=None, help="Spark master when not launched by spark-submit")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession
    builder = SparkSession.builder.appName(f"geoledger-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    df = getattr(jobs, args.job)(spark, args.tables_dir)
    writer = df.write.mode("overwrite")
    if args.format == "csv":
        writer = writer.option("header", "true")
    getattr(writer, args.format)(args.output)


if __name__ == "__main__":
    main()
