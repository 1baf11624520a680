"""Streaming jobs: results independent of batching, and restarts neither lose nor repeat lines."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from churnlens.functions import pseudonymize_id
from churnlens.operators.reports import churn_aggregates
from churnlens.schema import DELTA_LINE_SCHEMA
from churnlens.sources import read_table
from churnlens.streaming import (
    read_delta_history,
    read_delta_stream,
    run_to_completion,
    start_churn_report,
    start_daily_update_counts,
    start_delta_ingest,
    start_silent_customers,
)
from frames import compare


def land(updates, files, landing):
    for name in files:
        updates.filter(F.col("file_name") == name).coalesce(1).write.mode("append").parquet(landing)


def run(spark, starter, landing, out, ckpt, per_batch):
    lines = read_delta_stream(spark, landing, max_files_per_trigger=per_batch)
    run_to_completion(starter(lines, out, ckpt))


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: [(v is not None, str(v)) for v in row])


def test_ingest_restart_and_batching(spark, sf0001, scratch):
    updates = read_table(spark, sf0001, "customer_updates").select(*DELTA_LINE_SCHEMA.fieldNames())
    files = sorted(r.file_name for r in updates.select("file_name").distinct().collect())
    work = Path(scratch)
    # Run A: all files at once. Run B: one file per batch, stopped and restarted after each half,
    # with the second half re-landed once more to simulate a re-delivery.
    land(updates, files, str(work / "a_land"))
    run(spark, start_delta_ingest, str(work / "a_land"), str(work / "a_out"), str(work / "a_ck"), None)
    half = len(files) // 2
    land(updates, files[:half], str(work / "b_land"))
    run(spark, start_delta_ingest, str(work / "b_land"), str(work / "b_out"), str(work / "b_ck"), 1)
    land(updates, files[half:], str(work / "b_land"))
    run(spark, start_delta_ingest, str(work / "b_land"), str(work / "b_out"), str(work / "b_ck"), 1)
    land(updates, files[half:], str(work / "b_land"))
    run(spark, start_delta_ingest, str(work / "b_land"), str(work / "b_out"), str(work / "b_ck"), 2)

    a = read_delta_history(spark, str(work / "a_out"))
    b = read_delta_history(spark, str(work / "b_out"))
    n_changes = updates.select("seq_no").distinct().count()
    assert a.count() == b.count() == n_changes
    assert a.select("seq_no").distinct().count() == n_changes
    assert sorted_rows(a.select("seq_no", "CustomerID")) == sorted_rows(b.select("seq_no", "CustomerID"))


def test_daily_counts_and_churn_report_match_batch(spark, sf0001, scratch):
    updates = read_table(spark, sf0001, "customer_updates").select(*DELTA_LINE_SCHEMA.fieldNames())
    files = sorted(r.file_name for r in updates.select("file_name").distinct().collect())
    work = Path(scratch)
    landing = str(work / "land")
    half = len(files) // 2
    for wave in (files[:half], files[half:]):
        land(updates, wave, landing)
        run(spark, start_daily_update_counts, landing, str(work / "days"), str(work / "days_ck"), 1)
        run(spark, start_churn_report, landing, str(work / "churn"), str(work / "churn_ck"), 2)

    days = spark.read.parquet(str(work / "days"))
    assert days.agg(F.sum("changes")).first()[0] == updates.select("seq_no").distinct().count()

    present = updates.filter(F.coalesce(F.col("CustomerID"), F.lit("")) != "")
    latest = present.groupBy(pseudonymize_id("CustomerID").alias("CustomerID")).agg(
        F.max(F.struct("changed_at", "seq_no", "Churn", "Tenure", "MonthlyCharges", "TotalCharges")).alias("_s")
    )
    expected = churn_aggregates(latest.select("CustomerID", "_s.*"))
    got = spark.read.parquet(str(work / "churn"))
    assert not compare(got.columns, got.collect(), expected.columns, expected.collect())  # sums of doubles depend on row order


def test_ingest_reads_csv_delta_files(spark, sf0001, scratch):
    from churnlens.sources import write_csv

    updates = read_table(spark, sf0001, "customer_updates").select(*DELTA_LINE_SCHEMA.fieldNames())
    files = sorted(r.file_name for r in updates.select("file_name").distinct().collect())
    landing = str(Path(scratch) / "csv_land")
    for name in files[:3]:
        write_csv(updates.filter(F.col("file_name") == name).coalesce(1), landing, mode="append")
    out, ckpt = str(Path(scratch) / "csv_out"), str(Path(scratch) / "csv_ck")
    run_to_completion(start_delta_ingest(read_delta_stream(spark, landing, fmt="csv"), out, ckpt))
    expected = updates.filter(F.col("file_name").isin(*files[:3])).select("seq_no", "changed_at").distinct()
    got = read_delta_history(spark, out)
    assert got.count() == expected.select("seq_no").distinct().count()
    assert sorted_rows(got.select("seq_no", "changed_at")) == sorted_rows(expected)


def change(seq_no, file_name, day, customer, churn="No"):
    """A made-up delta line; days count from 1 January 2026."""
    at = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)
    return (seq_no, file_name, at, customer, "30", "Female", "5", "70.0", "One-Year", "DSL", "350.0", "Yes", churn, None, "Central")


def test_the_copy_delivered_first_holds_in_any_order(spark, scratch):
    day = lambda n: dt.datetime(2026, 1, n, tzinfo=dt.timezone.utc)
    manifest = spark.createDataFrame([("late", day(9)), ("early", day(2)), ("also early", day(2))], "file_name string, delivered_at timestamp")
    copies = {"unlisted": "1", "late": "2", "early": "3", "also early": "4"}
    for i, order in enumerate([list(copies), list(copies)[::-1]]):
        landing, out, ckpt = (f"{scratch}/{i}{x}" for x in ("land", "out", "ck"))
        for name in order:
            spark.createDataFrame([change(1, name, 0, "7", copies[name])], DELTA_LINE_SCHEMA).write.mode("append").parquet(landing)
            lines = read_delta_stream(spark, landing)
            run_to_completion(start_delta_ingest(lines, out, ckpt, manifest=manifest))
        assert [r.Churn for r in read_delta_history(spark, out).collect()] == ["4"]


def test_silences_are_reported_while_running_and_corrected_by_late_lines(spark, scratch):
    waves = [
        ([change(1, "a", 0, "1"), change(2, "a", 30, "2"), change(3, "a", 59, "2")], {}),
        ([change(4, "b", 60, None)], {("1", 0): None}),  # a line without an ID still shows how far the feed has come
        ([change(5, "c", 100, "1"), change(1, "c", 0, "1")], {("1", 0): 100}),
        ([change(6, "d", 41, "1"), change(7, "d", 119, "3")], {("2", 59): None}),  # late: 0, 41 and 100 leave no gap
        ([change(8, "e", 220, "")], {("2", 59): None, ("1", 100): None, ("3", 119): None}),
    ]
    names = {r[0]: n for n in "123" for r in spark.createDataFrame([(n,)], "c string").select(pseudonymize_id("c")).collect()}
    number = lambda at: at and (at.replace(tzinfo=dt.timezone.utc) - dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)).days
    for rows, expected in waves:
        spark.createDataFrame(rows, DELTA_LINE_SCHEMA).write.mode("append").parquet(f"{scratch}/land")
        run_to_completion(start_silent_customers(read_delta_stream(spark, f"{scratch}/land"), f"{scratch}/out", f"{scratch}/ck"))
        found = spark.read.parquet(f"{scratch}/out").collect()
        assert {(names[r.CustomerID], number(r.silent_since)): number(r.silent_until) for r in found} == expected
        assert len(found) == len(expected)


def test_state_is_kept_on_disk_unless_the_session_or_checkpoint_says_otherwise(spark, scratch):
    setting = "spark.sql.streaming.stateStore.providerClass"
    in_memory = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"

    def on_disk(name, seq_no):
        spark.createDataFrame([change(seq_no, "a", 0, "1")], DELTA_LINE_SCHEMA).write.mode("append").parquet(f"{scratch}/{name}/land")
        lines = read_delta_stream(spark, f"{scratch}/{name}/land")
        query = start_daily_update_counts(lines, f"{scratch}/{name}/out", f"{scratch}/{name}/ck")
        run_to_completion(query)
        assert [(r.changes, r.customers) for r in spark.read.parquet(f"{scratch}/{name}/out").collect()] == [(seq_no, 1)]
        operators = [o for p in query.recentProgress for o in p["stateOperators"]]
        assert operators
        return all("rocksdbGetCount" in o["customMetrics"] for o in operators)

    assert spark.conf.get(setting, None) is None
    assert on_disk("new", 1)
    assert spark.conf.get(setting, None) is None
    spark.conf.set(setting, in_memory)
    try:
        assert not on_disk("old", 1)
    finally:
        spark.conf.unset(setting)
    assert not on_disk("old", 2)
