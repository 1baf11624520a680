"""Taking back what was loaded: a faulty delta file, or the records of departed customers.

Both jobs first note what goes, in a table that every later load respects, and
then remove it from the stored tables. Of the change history and the customer
state they rewrite only the partitions concerned. A run that stopped on the way
is finished by running the job again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.cleaning import unknown_digest
from churnlens.operators.deltas import OK, accepted_changes, initial_state, merge_changes
from churnlens.plans import incremental
from churnlens.plans.incremental import HISTORY_TABLE, LOAD_LOG_TABLE, REJECTED_TABLE, WITHDRAWN_TABLE
from churnlens.plans.jobs import ERASED_TABLE, STAGING_TABLE, read_complete, replace_reports, without_erased
from churnlens.schema import CHURNED
from churnlens.sources.workspace import saved

_DAY_MICROS = 24 * 60 * 60 * 1_000_000


def _with_file(state: DataFrame, history: DataFrame, prefix: str) -> DataFrame:
    """``CustomerID`` with number and file of the change that stands in ``state``."""
    applied = state.filter(F.col("seq_no").isNotNull()).select("CustomerID", "seq_no")
    named = applied.join(history.select("seq_no", "file_name"), "seq_no", "left")
    return named.select("CustomerID", F.col("seq_no").alias(f"{prefix}_seq_no"), F.col("file_name").alias(f"{prefix}_file"))


def withdraw_delta_file(spark: SparkSession, updates: DataFrame, manifest: DataFrame, store, file_name: str) -> DataFrame:
    """Make history, state and reports what they would be had ``file_name`` never been delivered.

    ``updates`` and ``manifest`` are the feed the file was loaded from: a change
    that another loaded file holds too comes back in the copy delivered first.
    Customers left without a change get their rows of the staged extract back, or
    leave the state if they have none. Needs a store with loaded delta files. Returns one row for each customer whose
    applied change is another one now: ``CustomerID``, ``old_seq_no``, ``old_file``,
    ``new_seq_no``, ``new_file`` and ``restored_from`` (``change``, ``extract`` or
    ``nothing``). A file that isn't loaded, or was withdrawn before, gives no rows.
    """
    incremental.merge_pending(spark, store)
    note = spark.range(1).select(F.lit(file_name).alias("file_name"), F.current_timestamp().alias("withdrawn_at"))
    store.write(note, WITHDRAWN_TABLE, mode="append")

    history = incremental.read_history(spark, store)
    removed = history.filter(F.col("file_name") == file_name)
    others = history.filter(F.col("file_name") != file_name)
    withdrawn = store.read(spark, WITHDRAWN_TABLE).select("file_name")
    loaded = store.read(spark, LOAD_LOG_TABLE).select("file_name").distinct().join(withdrawn, "file_name", "left_anti")
    sent_again = updates.join(removed.select("seq_no"), "seq_no", "left_semi")
    copies = accepted_changes(sent_again, manifest, loaded.withColumn("status", F.lit(OK)))
    copies = without_erased(spark, store, copies).join(others.select("seq_no"), "seq_no", "left_anti").select(history.columns).checkpoint()

    touched = removed.select("CustomerID").unionByName(copies.select("CustomerID")).distinct()
    touched = touched.filter(F.col("CustomerID") != unknown_digest()).checkpoint()
    remaining = others.unionByName(copies)
    extract = read_complete(spark, store, STAGING_TABLE).join(touched, "CustomerID", "left_semi")
    restored = merge_changes(initial_state(extract), remaining.join(touched, "CustomerID", "left_semi")).checkpoint()

    before = _with_file(incremental.read_state(spark, store).join(touched, "CustomerID", "left_semi"), history, "old")
    after = _with_file(restored, remaining, "new")
    in_extract = restored.filter(F.col("seq_no").isNull()).select("CustomerID", F.lit("extract").alias("_source")).distinct()
    every = touched.join(before, "CustomerID", "left").join(after, "CustomerID", "left").join(in_extract, "CustomerID", "left")
    source = F.when(F.col("new_seq_no").isNotNull(), "change").otherwise(F.coalesce("_source", F.lit("nothing")))
    same = F.col("old_seq_no").eqNullSafe(F.col("new_seq_no")) & F.col("old_file").eqNullSafe(F.col("new_file"))
    report = every.filter(~same).select(
        "CustomerID", "old_seq_no", "old_file", "new_seq_no", "new_file", source.alias("restored_from")
    ).checkpoint()

    incremental.rewrite_customers(
        spark, store, touched, lambda rows: rows.join(touched, "CustomerID", "left_anti").select(rows.columns).unionByName(restored)
    )
    if not removed.isEmpty():
        incremental.append_history(store, copies)
        incremental.replace_partitions(store, HISTORY_TABLE, "file_name", note, history.limit(0))
    replace_reports(spark, store, incremental.read_state(spark, store))
    return report


def purge_departed_customers(spark: SparkSession, store, inactive_days: int = 90) -> DataFrame:
    """Erase customers who left and whose last change is over ``inactive_days`` older than the newest in the history.

    A customer has left if all their state rows have ``Churn`` exactly ``Yes``; one
    without any change counts as inactive. Lines without a customer ID stay. Their
    rows go from the state, the history, the staged extract and the rejected lines.
    Returns one row for each erased customer: ``CustomerID``, ``last_change``,
    ``staging_rows`` and ``history_rows`` (rows removed from state and history).
    """
    state = incremental.merge_pending(spark, store)
    history = incremental.read_history(spark, store)
    newest = history.select(F.max(F.unix_micros("changed_at"))).first()[0]
    changes = history.groupBy("CustomerID").agg(F.max("changed_at").alias("last_change"), F.count(F.lit(1)).alias("history_rows"))
    customers = state.filter(F.col("CustomerID") != unknown_digest()).groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("staging_rows"), F.bool_and(F.col("Churn").eqNullSafe(F.lit(CHURNED))).alias("left")
    )
    active_since = F.lit(newest).cast("bigint") - F.lit(inactive_days * _DAY_MICROS)
    inactive = F.col("last_change").isNull() | (F.unix_micros("last_change") < active_since)
    departed = customers.filter("left").join(changes, "CustomerID", "left").filter(inactive).select(
        "CustomerID", "last_change", "staging_rows", F.coalesce("history_rows", F.lit(0)).cast("bigint").alias("history_rows")
    ).checkpoint()
    store.write(departed.select("CustomerID", F.current_timestamp().alias("erased_at")), ERASED_TABLE, mode="append")

    erased = store.read(spark, ERASED_TABLE).select("CustomerID").distinct()
    files = history.join(erased, "CustomerID", "left_semi").select("file_name").distinct().checkpoint()
    if not files.isEmpty():
        kept = without_erased(spark, store, history.join(F.broadcast(files), "file_name", "left_semi").select(history.columns))
        incremental.replace_partitions(store, HISTORY_TABLE, "file_name", files, kept)
    stored = state.join(erased, "CustomerID", "left_semi").select("CustomerID")
    incremental.rewrite_customers(spark, store, stored, lambda rows: without_erased(spark, store, rows))
    for table in filter(lambda name: store.exists(spark, name), (REJECTED_TABLE, STAGING_TABLE)):
        rows = store.read(spark, table)
        if not rows.join(erased, "CustomerID", "left_semi").isEmpty():
            store.write(saved(without_erased(spark, store, rows), "kept"), table)
    incremental.follow_staging(spark, store)
    return departed
