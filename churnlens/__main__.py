"""Command line for the scheduled jobs.

    python -m churnlens full-refresh --input <customer csv> --store <staging folder>
    python -m churnlens daily-refresh --updates <lines> --manifest <manifest> --store <staging folder>
    python -m churnlens withdraw-file --file <name> --updates <lines> --manifest <manifest> --store <staging folder>
    python -m churnlens purge-departed --store <staging folder>
    python -m churnlens stream-ingest --landing <folder> --history <folder> --checkpoint <folder>

On a cluster, ship the package with ``--py-files`` and submit this file:
``spark-submit --py-files churnlens.zip churnlens/__main__.py full-refresh ...``.

Paths may be any file system Spark reads (HDFS, object stores, local in
single-machine runs). ``--format`` selects how delta lines and the manifest
are stored (``parquet`` or ``csv`` with a header). The session comes from the
submitting environment; its ``spark.checkpoint.dir`` must name shared storage.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import DataFrame, SparkSession

from churnlens.plans import incremental, jobs, removals
from churnlens.schema import DELTA_LINE_SCHEMA, MANIFEST_SCHEMA
from churnlens.sources import ParquetStore, read_csv, read_customer_csv
from churnlens.streaming import read_delta_stream, run_to_completion, start_delta_ingest


def _read(spark: SparkSession, path: str, fmt: str, schema) -> DataFrame:
    if fmt == "csv":
        return read_csv(spark, path, schema)
    return spark.read.parquet(path)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="churnlens", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)

    full = sub.add_parser("full-refresh", help="rebuild staging from a customer file, then the six reports")
    full.add_argument("--input", required=True)
    full.add_argument("--store", required=True)
    full.add_argument(
        "--multiline",
        action="store_true",
        help="fields may hold quoted line breaks (each file is then read by one task)",
    )

    publish = sub.add_parser("publish", help="rebuild the six reports from the staging table")
    publish.add_argument("--store", required=True)

    daily = sub.add_parser("daily-refresh", help="load new delta files, merge them, rebuild the reports")
    daily.add_argument("--updates", required=True)
    daily.add_argument("--manifest", required=True)
    daily.add_argument("--store", required=True)
    daily.add_argument("--format", choices=["parquet", "csv"], default="parquet")

    withdraw = sub.add_parser("withdraw-file", help="take back a loaded delta file, as if it had never been delivered")
    withdraw.add_argument("--file", required=True, help="its name in the manifest")
    withdraw.add_argument("--updates", required=True)
    withdraw.add_argument("--manifest", required=True)
    withdraw.add_argument("--store", required=True)
    withdraw.add_argument("--format", choices=["parquet", "csv"], default="parquet")

    purge = sub.add_parser("purge-departed", help="erase customers who left and keep them from coming back")
    purge.add_argument("--store", required=True)
    purge.add_argument("--inactive-days", type=int, default=90)

    stream = sub.add_parser("stream-ingest", help="ingest delta files as they land, each change once")
    stream.add_argument("--landing", required=True)
    stream.add_argument("--history", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--manifest", help="delivery times, which decide between differing copies of a change")
    stream.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    stream.add_argument("--continuous", action="store_true", help="keep running instead of stopping when drained")

    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(levelname)s %(message)s")
    spark = SparkSession.builder.appName(f"churnlens-{args.command}").getOrCreate()

    if args.command == "full-refresh":
        raw = read_customer_csv(spark, args.input, multi_line=args.multiline)
        jobs.full_refresh(spark, raw, ParquetStore(args.store))
    elif args.command == "publish":
        jobs.publish_reports(spark, ParquetStore(args.store))
    elif args.command == "daily-refresh":
        updates = _read(spark, args.updates, args.format, DELTA_LINE_SCHEMA)
        manifest = _read(spark, args.manifest, args.format, MANIFEST_SCHEMA)
        incremental.daily_refresh_with_deltas(spark, updates, manifest, ParquetStore(args.store))
    elif args.command == "withdraw-file":
        updates = _read(spark, args.updates, args.format, DELTA_LINE_SCHEMA)
        manifest = _read(spark, args.manifest, args.format, MANIFEST_SCHEMA)
        removals.withdraw_delta_file(spark, updates, manifest, ParquetStore(args.store), args.file)
    elif args.command == "purge-departed":
        removals.purge_departed_customers(spark, ParquetStore(args.store), args.inactive_days)
    elif args.command == "stream-ingest":
        lines = read_delta_stream(spark, args.landing, fmt=args.format)
        trigger = {"processingTime": "1 minute"} if args.continuous else None
        manifest = _read(spark, args.manifest, args.format, MANIFEST_SCHEMA) if args.manifest else None
        run_to_completion(start_delta_ingest(lines, args.history, args.checkpoint, trigger, manifest))
    return 0


if __name__ == "__main__":
    sys.exit(main())
