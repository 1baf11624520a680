"""Report history, price changes, staying customers and activity estimates on hand-built and generated rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from churnlens.functions import pseudonymize_id
from churnlens.operators.activity import active_and_returning, calendar_ranges, daily_activity
from churnlens.operators.changes import churn_after_price_change
from churnlens.operators.sequences import with_next_event
from churnlens.operators.survival import survival_curve
from churnlens.schema import DELTA_LINE_SCHEMA

START = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def change(seq_no, file_name, day, customer, charge="70.0", churn="No"):
    """A made-up delta line; days count from 1 January 2026."""
    at = START + dt.timedelta(days=day)
    return (seq_no, file_name, at, customer, "30", "Female", "5", charge, "One-Year", "DSL", "100.0", "Yes", churn, None, "Central")


def test_next_event_is_found_across_slices(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["hot"] * 5 + ["a", "b", "c", None]), i, rng.random() < 0.004 or i == 2990) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, at int, hit boolean")
    following = {}
    expected = {}
    for k, at, hit in reversed(rows):
        expected[at] = following.get(k) if k else None
        if hit:
            following[k] = at
    for parts in (1, 7, 40):
        found = with_next_event(df, "k", ["at"], F.col("hit"), ["at"], num_partitions=parts).collect()
        assert {r["at"]: r.event_at for r in found} == expected and len(found) == len(rows)


def test_price_changes_and_leaving_within_90_days(spark):
    lines = [
        change(1, "f", 0, "1", "50"), change(2, "f", 10, "1", "60"), change(3, "f", 100, "1", "60", "Yes"),  # rise, left on day 90
        change(4, "f", 0, "2", "50"), change(5, "f", 9, "2", "60.0"), change(6, "f", 100, "2", "60", "Yes"),  # rise, left a day too late
        change(7, "f", 0, "3", "50"), change(8, "f", 5, "3", "50.00"), change(9, "f", 6, "3", "40"), change(10, "f", 7, "3", "40", "Yes"),
        change(11, "f", 0, "4", "x"), change(12, "f", 5, "4", "50"), change(13, "f", 150, "4", "70"), change(14, "f", 200, "", "1"),
    ]
    found = {r.price_change: (r.customers, r.churned, r.churn_share) for r in churn_after_price_change(spark.createDataFrame(lines, DELTA_LINE_SCHEMA)).collect()}
    assert found == {"rise": (2, 1, 0.5), "same": (1, 1, 1.0), "fall": (1, 1, 1.0)}


def test_survival_by_hand(spark):
    rows = [("M", "0", "No"), ("M", "2", "Yes"), ("M", "2", "No"), ("M", "3", "Yes"), ("M", "3", "x"), ("M", "-1", "Yes"), ("M", None, "No"), (None, "4", "No")]
    curve = survival_curve(spark.createDataFrame(rows, "ContractType string, Tenure string, Churn string"), "ContractType")
    found = {(r.ContractType, r.tenure): (r.at_risk, r.churned, round(r.survival, 9)) for r in curve.collect()}
    assert found == {("M", 0): (4, 0, 1.0), ("M", 2): (3, 1, round(2 / 3, 9)), ("M", 3): (1, 1, 0.0), (None, 4): (1, 0, 1.0)}


def test_activity_estimates_stay_within_their_error(spark):
    rng = random.Random(2)
    lines = [(START + dt.timedelta(days=min(180, rng.randrange(200))), f"c{int(rng.paretovariate(0.3)) % 60_000}") for _ in range(60_000)]
    updates = spark.createDataFrame(lines + [(START, None), (START, "")], "changed_at timestamp, CustomerID string")
    early = daily_activity(updates.where("changed_at < '2026-03-10 00:00:00'"))  # a later load adds its own sketches
    activity = early.unionByName(daily_activity(updates.where("changed_at >= '2026-03-10 00:00:00'"))).checkpoint()
    found = active_and_returning(activity, calendar_ranges(activity)).collect()
    assert len(found) == 6 + 2
    for r in found:
        inside = {c for at, c in lines if r.range_start <= at.date() <= r.range_end}
        before = {c for at, c in lines if at.date() < r.range_start}
        assert abs(r.active - len(inside)) <= 0.05 * len(inside)
        assert abs(r.returning - len(inside & before)) <= 0.05 * len(inside | before)
