"""Feeds with many delivery files: few data files, no shuffle just to pick files, no rows stored twice."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from churnlens.functions import clean_customer_lines
from churnlens.schema import DELTA_LINE_SCHEMA, MANIFEST_SCHEMA, RECORD_COLUMNS
from churnlens.streaming import read_delta_history

FILES, LINES = 6, 240


@pytest.fixture
def uncoalesced(spark):
    """Shuffles and joins as for large tables, however small these are."""
    conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.fixture
def feed(spark):
    """Made-up changes of 40 customers in six delivery files, and the manifest that announces them."""
    start = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    record = [None] * (len(RECORD_COLUMNS) - 1)
    lines = [(n, f"file{n % FILES}", start + dt.timedelta(hours=n), f"c{n % 40}", *record) for n in range(LINES)]
    files = [(f"file{k}", "crm", start + dt.timedelta(days=30 + k), LINES // FILES) for k in range(FILES)]
    return spark.createDataFrame(lines, DELTA_LINE_SCHEMA), spark.createDataFrame(files, MANIFEST_SCHEMA)


def data_files(store, table):
    return [f for f in Path(store.path(table)).rglob("*.parquet")]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_history_of_a_stream_groups_only_changes_of_several_batches(spark, uncoalesced, feed, scratch):
    lines = clean_customer_lines(feed[0])
    for batch, delivered, some in [(0, 2, "seq_no < 200"), (1, 1, "seq_no >= 190")]:
        rows = lines.where(some).selectExpr(f"{delivered}L as _delivered", "*").withColumn("Churn", F.lit(str(batch)))
        rows.write.parquet(f"{scratch}/history/batch={batch}")
    history = read_delta_history(spark, f"{scratch}/history")
    assert {r.seq_no: r.Churn for r in history.collect()} == {n: "0" if n < 190 else "1" for n in range(LINES)}
    assert history.count() == LINES
    assert plan_text(history).count("BroadcastHashJoin") >= 2
