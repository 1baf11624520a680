"""Database loads that stop half-way, customer files with different headers, and the published feed."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from churnlens.plans.customer_file import embedded_database
from churnlens.sources import  read_customer_deliveries, read_table
from churnlens.sources.feed import publish_feed, read_feed, stream_feed
from churnlens.streaming import run_to_completion


def values(store, spark):
    return sorted(r.v for r in store.read(spark, "t").collect())


def test_tables_are_read_in_several_tasks_whatever_their_keys(spark):
    store = embedded_database()
    store.write(spark.range(400).select(F.lit("same key").alias("k")), "t")
    sizes = store.read(spark, "t").groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) == store.max_connections and max(r["count"] for r in sizes) <= 150
    assert store.read(spark, "t").columns == ["k"]


def test_columns_go_by_name_and_required_ones_must_be_there(spark, tmp_path):
    for name, text in {"a": "CustomerID,Age,Extra\n1, x ,\n", "b": "EXTRA,age,CUSTOMERID\ne,5,2\n", "c": "Age,Gender\n5,M\n"}.items():
        (tmp_path / f"{name}.csv").write_text(text)
    a, b, c = (str(tmp_path / f"{x}.csv") for x in "abc")
    lines = read_customer_deliveries(spark, [a, b])
    assert sorted((r.CustomerID, r.Age, r.Extra, r.Churn) for r in lines.collect()) == [("1", " x ", None, None), ("2", "5", "e", None)]
    with pytest.raises(ValueError, match="c.csv lacks required columns: CustomerID"):
        read_customer_deliveries(spark, [a, c])


def test_feed_gives_the_same_lines_in_batch_and_as_a_stopped_stream(spark, sf0001, scratch):
    updates, manifest = read_table(spark, sf0001, "customer_updates"), read_table(spark, sf0001, "delta_manifest")
    feed, copy = f"{scratch}/feed", f"{scratch}/copy"
    known = manifest.orderBy("delivered_at", "file_name").limit(5).checkpoint()
    for announced in (known, manifest, manifest):  # published again, nothing changes
        publish_feed(updates, announced, feed, after=0 if announced is known else 5)
        lines = stream_feed(spark, feed, after=2, max_files_per_trigger=3)
        run_to_completion(lines.writeStream.trigger(availableNow=True).option("checkpointLocation", f"{scratch}/ck").start(copy, "parquet"))
        if announced is known:
            assert spark.read.parquet(copy).agg(F.max("feed_position")).first()[0] <= 5
    full, rest = read_feed(spark, feed), read_feed(spark, feed, after=2)
    assert full.count() == updates.join(manifest, "file_name").count()
    assert full.where("feed_position <= 2").unionAll(rest).exceptAll(full).count() == 0
    assert rest.where("feed_position <= 5").count() <= spark.read.parquet(copy).count()
