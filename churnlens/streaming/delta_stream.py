"""Structured Streaming jobs over a landing folder of delta files.

Each job reads the folder as a file stream with a declared schema, keeps its
progress and state in a checkpoint folder, and can be stopped and restarted
at any point: files already processed are not read again and state is
restored, so results neither lose nor double-count lines. Results do not
depend on file order or on how files are grouped into micro-batches, except
for :func:`start_windowed_counts`, whose watermark deliberately drops lines
that arrive too late.

Jobs run with ``availableNow`` by default (process everything that has
landed, then stop), which suits a scheduled run; pass ``trigger`` to run
continuously instead. State grows with the feed's changes and customers, so it
lives in RocksDB on local disk rather than on the executor heap, unless the
session sets ``spark.sql.streaming.stateStore.providerClass``. A job restarted
from its checkpoint keeps the provider that it began with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from churnlens.functions.cleaning import clean_customer_lines, is_missing, sha256_hex
from churnlens.functions.dates import utc_day
from churnlens.operators.deltas import split_copies
from churnlens.operators.reports import churn_aggregates
from churnlens.schema import DELTA_LINE_SCHEMA, RECORD_COLUMNS


def read_delta_stream(
    spark: SparkSession,
    landing_dir: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the lines of delta files landing in ``landing_dir`` (declared schema)."""
    reader = spark.readStream.schema(DELTA_LINE_SCHEMA).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).option("escape", '"')
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing_dir)


#: Settings that keep state on local disk, with one memory limit for all of an executor's partitions.
_STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def _start(spark: SparkSession, writer: DataStreamWriter, trigger: dict | None) -> StreamingQuery:
    """Start a job; it copies the session's settings, so those added here are taken back at once."""
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None):
        return writer.start()
    added = {k: v for k, v in _STATE_ON_DISK.items() if spark.conf.get(k, None) is None}
    try:
        for name, value in added.items():
            spark.conf.set(name, value)
        return writer.start()
    finally:
        for name in added:
            spark.conf.unset(name)


def start_delta_ingest(
    lines: DataFrame,
    history_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    manifest: DataFrame | None = None,
) -> StreamingQuery:
    """Add cleaned, pseudonymized changes to ``history_dir``; read them with ``read_delta_history``.

    Copies of a change can differ. The state store keeps, for each ``seq_no``, the
    copy whose file was delivered first by ``manifest`` (files not listed there come
    last; equal ones go by file name), whatever order the files are read in. A
    micro-batch writes the changes it touched to a folder of its own, so running it
    again after a stop replaces them.
    """
    cleaned = clean_customer_lines(lines).select("seq_no", "file_name", "changed_at", *RECORD_COLUMNS)
    delivered = F.lit(None).cast("bigint")
    if manifest is not None:
        cleaned = cleaned.join(manifest.select("file_name", F.unix_micros("delivered_at").alias("_delivered")), "file_name", "left")
        delivered = F.col("_delivered")
    first = cleaned.groupBy("seq_no").agg(F.min(_first_delivered(delivered)).alias("_copy")).select("seq_no", "_copy.*")

    def add(batch: DataFrame, epoch: int) -> None:
        # Zstandard halves the room that digests take
        batch.write.mode("overwrite").option("compression", "zstd").parquet(f"{history_dir}/batch={epoch}")

    writer = first.writeStream.outputMode("update").foreachBatch(add).option("checkpointLocation", checkpoint_dir)
    return _start(lines.sparkSession, writer, trigger)


def _first_delivered(delivered: Column) -> Column:
    """A change's copy, least for the file delivered first."""
    return F.struct(F.coalesce(delivered, F.lit(2**63 - 1)).alias("_delivered"), "file_name", "changed_at", *RECORD_COLUMNS)


def read_delta_history(spark: SparkSession, history_dir: str) -> DataFrame:
    """The changes ingested so far, one row per ``seq_no``: a later micro-batch may have found an earlier copy.

    Only changes that several micro-batches wrote are grouped.
    """
    single, copies = split_copies(spark.read.parquet(history_dir))
    first = copies.groupBy("seq_no").agg(F.min(_first_delivered(F.col("_delivered"))).alias("_copy")).select("seq_no", "_copy.*")
    columns = ["seq_no", "changed_at", *RECORD_COLUMNS]
    return single.select(*columns).unionByName(first.select(*columns))


def start_daily_update_counts(
    lines: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Per UTC day of change: distinct changes and distinct customers, late lines included.

    Both distinct counts come from one deduplication: each line contributes a
    (``change``, day, seq_no) key and, with an ID, a (``customer``, day, ID) key;
    first-seen keys are then counted per day. The complete result (one row
    per day) replaces ``output_dir`` after every micro-batch.
    """
    day = utc_day("changed_at").alias("day")
    change_keys = lines.select(F.lit("change").alias("kind"), day, F.col("seq_no").cast("string").alias("key"))
    customer_keys = lines.filter(~is_missing("CustomerID")).select(
        F.lit("customer").alias("kind"), day, F.col("CustomerID").alias("key")
    )
    first_seen = change_keys.unionByName(customer_keys).dropDuplicates(["kind", "day", "key"])
    counts = first_seen.groupBy("day").agg(
        F.count_if(F.col("kind") == "change").cast("bigint").alias("changes"),
        F.count_if(F.col("kind") == "customer").cast("bigint").alias("customers"),
    )

    def publish(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").parquet(output_dir)

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint_dir)
    return _start(lines.sparkSession, writer, trigger)


def start_churn_report(
    lines: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the churn report current, each customer counted by its latest record.

    The state store keeps one row per customer digest: the maximum of
    ``(changed_at, seq_no, record)``, which a late line cannot displace
    wrongly and which Spark pre-aggregates within each partition before the
    shuffle. After every micro-batch the report is recomputed from the full
    per-customer state and replaces ``output_dir``. IDs are hashed before they
    reach the state, so the checkpoint holds no raw identifiers.
    """
    present = lines.filter(~is_missing("CustomerID"))
    latest = present.groupBy(sha256_hex("CustomerID").alias("CustomerID")).agg(
        F.max(F.struct("changed_at", "seq_no", "Churn", "Tenure", "MonthlyCharges", "TotalCharges")).alias("_s")
    )

    def publish(batch: DataFrame, _epoch: int) -> None:
        churn_aggregates(batch.select("CustomerID", "_s.*")).write.mode("overwrite").parquet(output_dir)

    writer = latest.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint_dir)
    return _start(lines.sparkSession, writer, trigger)


#: Lines without a customer ID still move the feed's clock; they are spread over so many sessions at a time.
_CLOCKS = 64


def start_silent_customers(
    lines: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    days: int = 60,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Report each customer who goes ``days`` days without a change, once for each silence.

    A session of a customer's changes ends when none follows within that time. It is
    a silence as soon as the feed's latest change, of any customer, is that much
    later. The state store has one row for each session, so a late line can still
    join two of them or move an end. After every micro-batch the silences known by
    then replace ``output_dir``: ``CustomerID`` (digest), ``silent_since`` and
    ``silent_until``, the customer's next change if there is one. For customers with
    very many changes set
    ``spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition``, which
    merges sessions before they are shuffled.
    """
    gap = F.expr(f"INTERVAL {int(days) * 24} HOURS")
    clock = F.pmod(F.xxhash64("seq_no"), F.lit(_CLOCKS)).cast("string")
    sessions = (
        lines.select("changed_at", F.when(~is_missing("CustomerID"), sha256_hex("CustomerID")).alias("CustomerID"), F.when(is_missing("CustomerID"), clock).alias("clock"))
        .groupBy(F.session_window("changed_at", f"{int(days) * 24} hours").alias("w"), "CustomerID", "clock")
        .agg(F.max("changed_at").alias("last_change"))
        .select("CustomerID", F.col("w.start").alias("first_change"), "last_change")
    )

    def publish(batch: DataFrame, _epoch: int) -> None:
        known = batch.persist()
        latest = known.agg(F.max("last_change").alias("latest"))
        following = F.lead("first_change").over(Window.partitionBy("CustomerID").orderBy("first_change"))  # a few sessions each
        silences = (
            known.where(F.col("CustomerID").isNotNull())
            .withColumn("silent_until", following)
            .join(F.broadcast(latest), F.col("last_change") + gap <= F.col("latest"))
            .select("CustomerID", F.col("last_change").alias("silent_since"), "silent_until")
        )
        silences.write.mode("overwrite").parquet(output_dir)
        known.unpersist()

    writer = sessions.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint_dir)
    return _start(lines.sparkSession, writer, trigger)


def start_windowed_counts(
    lines: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    lateness: str = "2 days",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Daily line counts per UTC day that close once the watermark passes the day.

    The watermark trails the latest change time seen by ``lateness``. A day is
    written once, when it closes. Lines within the allowance are always
    counted; a line for a day that closed in an earlier micro-batch is
    dropped (one arriving in the very micro-batch that closes its day is still
    counted, since Spark judges lateness by the previous batch's watermark).
    State is bounded: only open days are kept.
    """
    windowed = (
        lines.withWatermark("changed_at", lateness)
        .groupBy(F.window("changed_at", "1 day").alias("w"))
        .agg(F.count(F.lit(1)).alias("lines"), F.approx_count_distinct("seq_no").alias("approx_changes"))
        .select(
            utc_day(F.col("w.start")).alias("day"),
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "lines",
            "approx_changes",
        )
    )
    writer = (
        windowed.writeStream.format("parquet")
        .outputMode("append")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    return _start(lines.sparkSession, writer, trigger)


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
