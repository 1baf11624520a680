"""Approximate statistics stay within their stated error."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from churnlens.functions import is_missing, parse_double, utc_day
from churnlens.operators.approximate import (
    approx_charge_quantiles,
    approx_distinct_customers_daily,
    approx_heavy_updaters,
)
from churnlens.sources import read_table


def test_distinct_customers_within_five_percent(spark, sf001):
    updates = read_table(spark, sf001, "customer_updates")
    approx = {r.day: r.customers for r in approx_distinct_customers_daily(updates).collect()}
    exact = {
        r.day: r.n
        for r in updates.filter(~is_missing("CustomerID"))
        .groupBy(utc_day("changed_at").alias("day"))
        .agg(F.count_distinct("CustomerID").alias("n"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_quantiles_within_rank_tolerance(spark, sf001):
    raw = read_table(spark, sf001, "customer_extract")
    got = approx_charge_quantiles(raw).toPandas().set_index("ContractType", drop=True)
    charges = raw.select("ContractType", parse_double("MonthlyCharges").alias("c")).toPandas().dropna()
    for key, group in charges.groupby("ContractType", dropna=False):
        values = sorted(group.c)
        n = len(values)
        row = got.loc[key] if not (isinstance(key, float) and math.isnan(key)) else got[got.index.isna()].iloc[0]
        for f, col in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.95, "q95")]:
            v = row[col]
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions, f"{col} of {key} is not one of the charges"
            tol = max(0.01 * n, 1.0 if n <= 100 else 0.0)
            assert min(abs(p - f * n) for p in positions) <= tol


def test_heavy_updaters_exact_threshold(spark, sf001):
    updates = read_table(spark, sf001, "customer_updates")
    got = {r.CustomerID: r.lines for r in approx_heavy_updaters(updates, 0.01).collect()}
    total = updates.count()
    counts = (
        updates.filter(~is_missing("CustomerID")).groupBy(F.sha2("CustomerID", 256).alias("id")).count().toPandas()
    )
    heavy = counts[counts["count"] >= 0.01 * total]
    assert set(heavy.id) <= set(got)
    light = counts[counts["count"] < 0.005 * total]
    assert not set(light.id) & set(got)
    for _, r in heavy.iterrows():
        assert abs(got[r.id] - r["count"]) <= 0.005 * total


def test_small_groups_get_exact_nearest_rank(spark):
    import random
    from collections import defaultdict

    rng = random.Random(1)
    rows = []
    for g in range(120):
        for _ in range(rng.randint(1, 100)):
            # Few distinct made-up charges, so ties are common.
            rows.append((f"type{g}", f"{rng.randint(0, 30)}.00"))
    raw = spark.createDataFrame(rows, "ContractType string, MonthlyCharges string").repartition(7)
    got = {r.ContractType: [r.q25, r.q50, r.q75, r.q95] for r in approx_charge_quantiles(raw).collect()}
    groups = defaultdict(list)
    for key, charge in rows:
        groups[key].append(float(charge))
    for key, values in groups.items():
        values.sort()
        n = len(values)
        want = [values[max(1, math.ceil(f * n)) - 1] for f in (0.25, 0.5, 0.75, 0.95)]
        assert got[key] == want
