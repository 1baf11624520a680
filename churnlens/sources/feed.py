"""The delta feed as a folder that consumers read on from where they stopped.

Every delta file has a position: its place in the order of delivery. The folder
has one partition a position. A batch read and a stream both read that folder,
so they give the same lines, and skip finished positions without opening them.
A stream keeps its consumer's progress in its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.schema import DELTA_LINE_SCHEMA

FEED_SCHEMA = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in DELTA_LINE_SCHEMA)}, feed_position bigint"
FEED_COLUMNS = ["feed_position", *DELTA_LINE_SCHEMA.fieldNames()]


def feed_positions(manifest: DataFrame) -> DataFrame:
    """``file_name`` and ``feed_position`` (from 1) of every announced file, empty ones too, by delivery, then name."""
    in_order = Window.orderBy("delivered_at", "file_name")  # one row per file
    return manifest.select("file_name", F.row_number().over(in_order).cast("bigint").alias("feed_position"))


def publish_feed(updates: DataFrame, manifest: DataFrame, feed_dir: str, after: int = 0) -> None:
    """Write the lines of every announced file with a position above ``after``, all lines as given.

    Files that aren't announced yet have no position and wait. Publishing a position
    again replaces it. Large files are split over several tasks.
    """
    lines = updates.join(feed_positions(manifest).where(F.col("feed_position") > after), "file_name")
    writer = lines.select(*FEED_COLUMNS).hint("rebalance", "feed_position").write.mode("overwrite")
    writer.partitionBy("feed_position").option("partitionOverwriteMode", "dynamic").parquet(feed_dir)


def read_feed(spark: SparkSession, feed_dir: str, after: int = 0) -> DataFrame:
    """All lines with a position above ``after``, the last one that the consumer finished."""
    return spark.read.schema(FEED_SCHEMA).parquet(feed_dir).where(F.col("feed_position") > after).select(*FEED_COLUMNS)


def stream_feed(spark: SparkSession, feed_dir: str, after: int = 0, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same lines as a stream, which goes on with positions published later."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(feed_dir).where(F.col("feed_position") > after).select(*FEED_COLUMNS)
