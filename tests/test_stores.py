"""Round trips through CSV, Parquet and JDBC stores."""

from __future__ import annotations

import uuid
from pathlib import Path

import pytest

from churnlens.schema import CUSTOMER_COLUMNS, CUSTOMER_TEXT_SCHEMA
from churnlens.sources import JdbcStore, ParquetStore, load_batched, read_customer_csv, write_csv


def tricky_rows():
    # Made-up customer lines whose notes hold separators, quotes, line breaks and non-ASCII text.
    base = ["1", "30", "Female", "5", "70.35", "Two-Year", "DSL", "351.75", "Yes", "No", "a@example.com", "Central"]
    notes = [
        'said "call me", later',
        "line one\nline two",
        "  padded  ",
        " ",
        "",
        None,
        "Øresby, Südhafen — ✓",
    ]
    return [tuple(base[:-1] + [base[-1], n]) for n in notes]


def test_csv_round_trip_keeps_values_but_empty_becomes_null(spark, scratch):
    df = spark.createDataFrame(tricky_rows(), CUSTOMER_TEXT_SCHEMA)
    path = str(Path(scratch) / "csv")
    write_csv(df, path)
    back = read_customer_csv(spark, path, multi_line=True)
    got = sorted((r.Notes is None, r.Notes or "") for r in back.collect())
    want = sorted((n in (None, ""), n or "") for n in [r[-1] for r in tricky_rows()])
    assert got == want
    assert back.columns == CUSTOMER_COLUMNS


def test_parquet_store_replaces(spark, scratch):
    store = ParquetStore(str(Path(scratch) / "store"))
    df = spark.createDataFrame(tricky_rows(), CUSTOMER_TEXT_SCHEMA)
    store.write(df, "t")
    store.write(df, "t")
    assert store.read(spark, "t").count() == len(tricky_rows())
    assert store.exists(spark, "t") and not store.exists(spark, "absent")


@pytest.mark.parametrize("n", [1, 499, 500, 501, 1201])
def test_batched_jdbc_load_keeps_every_row(spark, n):
    url = f"jdbc:derby:memory:t{uuid.uuid4().hex[:10]};create=true"
    store = JdbcStore(url, {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}, max_connections=3)
    df = spark.range(n).selectExpr("CAST(id % 97 AS STRING) AS CustomerID", "CAST(id AS STRING) AS Age")
    load_batched(df, store, "stage", batch_size=500)
    load_batched(df, store, "stage", batch_size=500)
    back = store.read(spark, "stage")
    assert back.count() == n
    assert sorted(r.Age for r in back.collect()) == sorted(str(i) for i in range(n))


def test_partitioned_jdbc_read_keeps_null_and_out_of_range_keys(spark):
    url = f"jdbc:derby:memory:t{uuid.uuid4().hex[:10]};create=true"
    store = JdbcStore(url, {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}, max_connections=4)
    rows = [(i, f"v{i}") for i in range(-5, 120)] + [(None, "null key")]
    store.write(spark.createDataFrame(rows, "k int, v string"), "parts")
    back = store.read(spark, "parts", partition_column="k", lower_bound=0, upper_bound=100)
    assert back.rdd.getNumPartitions() == 4
    assert sorted(r.v for r in back.collect()) == sorted(v for _, v in rows)
