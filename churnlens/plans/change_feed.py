"""Named jobs over the change feed and the delta-file manifest, as ``(spark, base_dir)`` functions.

``base_dir`` holds ``customer_updates`` (one row per delta-file line),
``delta_manifest`` (one row per announced file) and ``customer_extract``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import accounts, activity, approximate, changes, deltas, modeling, revenue_bridge
from churnlens.plans import incremental, jobs, removals
from churnlens.plans.customer_file import extract, staged, work_store
from churnlens.sources import feed
from churnlens.sources.files import read_table
from churnlens.sources.workspace import new_work_dir
from churnlens.streaming import run_to_completion

UPDATES = "customer_updates"
MANIFEST = "delta_manifest"

# Point in time for the as-of state, and the month ends of the snapshot report.
STATE_AS_OF = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
# The feed position that the example consumer has finished.
LAST_FINISHED_FILE = 3
SNAPSHOT_FIRST_MONTH_END = dt.date(2026, 1, 31)
SNAPSHOT_LAST_MONTH_END = dt.date(2026, 6, 30)


def updates(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, UPDATES)


def manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, MANIFEST)


# -- history views ---------------------------------------------------------


def customer_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the version history table (replacing it) and return it."""
    store = work_store(spark, "history")
    store.write(changes.customer_version_history(updates(spark, base_dir)), "customer_version_history")
    return store.read(spark, "customer_version_history")


def churn_transitions_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    return changes.churn_transitions_monthly(updates(spark, base_dir))


def churned_revenue_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    return changes.churned_revenue_monthly(updates(spark, base_dir))


def delivery_lag_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return changes.delivery_lag_distribution(updates(spark, base_dir), manifest(spark, base_dir))


def out_of_order_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    return changes.out_of_order_updates(updates(spark, base_dir), manifest(spark, base_dir))


def most_updated_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return changes.most_updated_customers(updates(spark, base_dir), 20)


def update_count_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return changes.update_count_distribution(updates(spark, base_dir))


def resent_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return changes.resent_changes(updates(spark, base_dir))


def churn_after_price_change(spark: SparkSession, base_dir: str) -> DataFrame:
    return changes.churn_after_price_change(updates(spark, base_dir))


def active_returning_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store one summary a day, then answer every calendar month and quarter from the stored summaries."""
    store = work_store(spark, "activity")
    store.write(activity.daily_activity(updates(spark, base_dir)), "daily_activity")
    days = store.read(spark, "daily_activity")
    return activity.active_and_returning(days, activity.calendar_ranges(days))


def linked_account_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Linked customer IDs of the customer file and the change feed."""
    both = [table.select("CustomerID", "Email") for table in (extract(spark, base_dir), updates(spark, base_dir))]
    return accounts.linked_account_groups(both[0].unionByName(both[1]))


# -- delta files -----------------------------------------------------------


def validate_delta_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return deltas.validate_delta_files(updates(spark, base_dir), manifest(spark, base_dir))


def empty_delta_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return deltas.empty_delta_files(updates(spark, base_dir), manifest(spark, base_dir))


def ingest_delta_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load all accepted delta files into a change history; return the history."""
    store = work_store(spark, "deltas")
    incremental.load_delta_files(spark, updates(spark, base_dir), manifest(spark, base_dir), store)
    return incremental.read_history(spark, store)


def _merged_store(spark: SparkSession, base_dir: str):
    store = work_store(spark, "state")
    jobs.ingest(extract(spark, base_dir), store)
    incremental.load_delta_files(spark, updates(spark, base_dir), manifest(spark, base_dir), store)
    incremental.merge_pending(spark, store)
    return store


def upsert_customer_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage the extract, load accepted delta files, merge them; return the state table."""
    store = _merged_store(spark, base_dir)
    return incremental.read_state(spark, store)


def staging_change_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    store = _merged_store(spark, base_dir)
    return deltas.staging_change_summary(
        store.read(spark, jobs.STAGING_TABLE), incremental.read_state(spark, store)
    )


def daily_refresh_with_deltas(spark: SparkSession, base_dir: str) -> DataFrame:
    store = work_store(spark, "daily")
    jobs.ingest(extract(spark, base_dir), store)
    return incremental.daily_refresh_with_deltas(spark, updates(spark, base_dir), manifest(spark, base_dir), store)


def withdraw_delta_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load and merge all delta files, then take back the largest accepted one; return whose record changed."""
    store = _merged_store(spark, base_dir)
    accepted = store.read(spark, incremental.FILE_STATUS_TABLE).filter(F.col("status") == deltas.OK)
    largest = accepted.orderBy(F.desc("actual_rows"), "file_name").first()
    # Without an accepted file there is none to take back; no file has an empty name.
    name = largest.file_name if largest else ""
    return removals.withdraw_delta_file(spark, updates(spark, base_dir), manifest(spark, base_dir), store, name)


def purge_departed_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load and merge all delta files, then erase customers who left at least 90 days ago; return them."""
    return removals.purge_departed_customers(spark, _merged_store(spark, base_dir))


def report_history_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """The churn report of every past daily run, written as a table with one partition a run."""
    store = work_store(spark, "report-history")
    jobs.ingest(extract(spark, base_dir), store)
    return incremental.backfill_report_history(spark, updates(spark, base_dir), manifest(spark, base_dir), store)


def customer_state_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return deltas.customer_state_as_of(staged(spark, base_dir), updates(spark, base_dir), STATE_AS_OF)


def month_end_churn_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    return deltas.month_end_churn_snapshot(
        staged(spark, base_dir), updates(spark, base_dir), SNAPSHOT_FIRST_MONTH_END, SNAPSHOT_LAST_MONTH_END
    )


def monthly_revenue_bridge(spark: SparkSession, base_dir: str) -> DataFrame:
    """What moved monthly revenue in each month of the change feed's first half-year."""
    return revenue_bridge.monthly_revenue_bridge(
        staged(spark, base_dir), updates(spark, base_dir), SNAPSHOT_FIRST_MONTH_END, SNAPSHOT_LAST_MONTH_END
    )


def delta_feed_resume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the delta feed, then copy it by a stream that starts after file 3 and goes on from its checkpoint."""
    work = new_work_dir(spark, "feed")
    feed.publish_feed(updates(spark, base_dir), manifest(spark, base_dir), f"{work}/feed")
    lines = feed.stream_feed(spark, f"{work}/feed", after=LAST_FINISHED_FILE)
    copy = lines.writeStream.option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True)
    run_to_completion(copy.format("parquet").start(f"{work}/copy"))
    return spark.read.schema(lines.schema).parquet(f"{work}/copy")


# -- approximate statistics ------------------------------------------------


def approx_distinct_customers_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return approximate.approx_distinct_customers_daily(updates(spark, base_dir))


def approx_charge_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approximate.approx_charge_quantiles(extract(spark, base_dir))


def approx_heavy_updaters(spark: SparkSession, base_dir: str) -> DataFrame:
    return approximate.approx_heavy_updaters(updates(spark, base_dir), 0.01)


# -- churn models ----------------------------------------------------------


def churn_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train on labelled lines outside the held-out digests; save the model; score the held-out rows."""
    scores = modeling.churn_classifier(staged(spark, base_dir), new_work_dir(spark, "churn-model"))
    store = work_store(spark, "churn-scores")
    store.write(scores, "churn_test_scores")
    return store.read(spark, "churn_test_scores")


def churn_risk_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score and rank retained customers; write the table for retention campaigns."""
    scores = modeling.churn_risk_scores(staged(spark, base_dir), new_work_dir(spark, "risk-model"))
    store = work_store(spark, "risk-scores")
    store.write(scores, "churn_risk_scores")
    return store.read(spark, "churn_risk_scores")


def churn_driver_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    return modeling.churn_driver_weights(spark, staged(spark, base_dir))
