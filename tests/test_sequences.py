"""Skew-safe neighbour walk and distributed ranking against brute force."""

from __future__ import annotations

import random
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from churnlens.operators.sequences import number_rows, rank_descending, with_neighbors


def generated_rows(seed=3, n=4000):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # One hot key holds a third of the rows; a few rows have a NULL key.
        if rng.random() < 0.33:
            key = "hot"
        elif rng.random() < 0.02:
            key = None
        else:
            key = f"k{rng.randint(0, 300)}"
        rows.append((key, rng.randint(0, 500), i, rng.choice(["Yes", "No", None])))
    return rows



@pytest.mark.parametrize("parts", [1, 7, 40])
def test_neighbors_match_pandas_shift(spark, parts):
    rows = generated_rows()
    df = spark.createDataFrame(rows, "k string, t long, s long, v string")
    out = with_neighbors(df, "k", ["t", "s"], prev_cols=["v"], next_cols=["t"], num_partitions=parts).toPandas()

    ref = pd.DataFrame(rows, columns=["k", "t", "s", "v"])
    ref = ref[ref.k.notna()].sort_values(["k", "t", "s"])
    g = ref.groupby("k", sort=False)
    ref["prev_v"] = g.v.shift(1)
    ref["next_t"] = g.t.shift(-1)
    ref["has_prev"] = g.cumcount() > 0
    ref["has_next"] = g.cumcount(ascending=False) > 0
    got = out[out.k.notna()].set_index("s").sort_index()
    ref = ref.set_index("s").sort_index()
    assert (got.has_prev == ref.has_prev).all()
    assert (got.has_next == ref.has_next).all()
    assert [None if pd.isna(x) else x for x in got.prev_v] == [None if pd.isna(x) else x for x in ref.prev_v]
    assert [None if pd.isna(x) else int(x) for x in got.next_t] == [None if pd.isna(x) else int(x) for x in ref.next_t]
    nulls = out[out.k.isna()]
    assert not nulls.has_prev.any() and not nulls.has_next.any()


def test_rank_descending_matches_min_rank(spark):
    rng = random.Random(5)
    values = [(i, rng.choice([None, *[round(rng.random(), 2) for _ in range(3)]])) for i in range(3000)]
    df = spark.createDataFrame(values, "id long, risk double")
    got = rank_descending(df, "risk", "r", num_partitions=6).toPandas().set_index("id").sort_index()
    ref = pd.DataFrame(values, columns=["id", "risk"]).set_index("id").sort_index()
    non_null = ref.risk.notna()
    expected = ref.risk[non_null].rank(method="min", ascending=False).astype(int)
    assert (got.r[non_null] == expected).all()
    assert (got.r[~non_null] == non_null.sum() + 1).all()


def test_hot_key_is_spread_over_partitions(spark):
    from pyspark.sql import functions as F

    rows = generated_rows(seed=11, n=12000)
    df = spark.createDataFrame(rows, "k string, t long, s long, v string")
    out = with_neighbors(df, "k", ["t", "s"], prev_cols=["v"], num_partitions=8)
    sizes = [r["count"] for r in out.groupBy(F.spark_partition_id().alias("p")).count().collect()]
    hot = sum(1 for r in rows if r[0] == "hot")
    assert hot > len(rows) / 4
    # Range bounds split the hot key: no partition holds much more than an even share.
    assert max(sizes) <= 2.5 * len(rows) / 8


def test_windows_are_never_by_customer_alone(spark, sf0001):
    from churnlens.operators.changes import customer_version_history
    from churnlens.sources import read_table

    df = customer_version_history(read_table(spark, sf0001, "customer_updates"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if re.search(r"\bWindow \[", line)]
    # Besides the window over one row per slice, all are split by slice.
    by = [re.findall(r"\], \[([^\]]*)\], \[", line)[-1:] for line in windows]
    assert windows and all("_slice" in line for line in windows)
    assert all("_slice" in keys[0] for keys in by if keys and "CustomerID" in keys[0])


def test_neighbors_and_ranks_survive_other_partitions(spark):
    df = spark.createDataFrame(generated_rows(n=1500), "k string, t long, s long, v string")
    linked = with_neighbors(df, "k", ["t", "s"], prev_cols=["s"], num_partitions=9)
    ranked = rank_descending(df, "t", "r", num_partitions=9)
    for out in (linked, ranked):
        expected = sorted(map(repr, out.collect()))
        assert sorted(map(repr, out.coalesce(2).collect())) == expected
        assert sorted(map(repr, out.limit(0).union(out).collect())) == expected


def test_rows_are_numbered_in_order_across_slices(spark):
    rows = [(i * 7 % 50, i) for i in range(200)] + [(None, 200)]
    df = spark.createDataFrame(rows, "v int, id int")
    found = {r.id: r.number for r in number_rows(df, [F.col("v").desc_nulls_last(), F.col("id")], num_partitions=6).collect()}
    expected = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    assert found == {i: n for n, (_, i) in enumerate(expected, 1)}
    assert number_rows(df.limit(0), [F.col("id")]).count() == 0
