"""How recurring revenue moves from month to month: who came, left or returned, and whose charge changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.cleaning import unknown_digest
from churnlens.functions.parsing import parse_double
from churnlens.operators.deltas import clean_change_lines, initial_state, month_ends, month_index, one_copy
from churnlens.schema import CHURNED

#: Reasons for a change in revenue, in the order in which they are tried.
REASONS = ["unreadable", "new", "churned", "won_back", "raised", "lowered"]


def _summed(rows: DataFrame, *keys: str) -> DataFrame:
    """Per key, the number of active rows, of those without a readable charge, and the sum of their charges."""
    active = ~F.col("Churn").eqNullSafe(CHURNED)
    charge = parse_double("MonthlyCharges")
    return rows.groupBy(*keys).agg(
        F.count_if(active).alias("active"),
        F.count_if(active & charge.isNull()).alias("no_charge"),
        F.coalesce(F.sum(F.when(active, charge)), F.lit(0.0)).alias("charge"),
    )


def monthly_revenue_bridge(staged: DataFrame, updates: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Opening and closing monthly charges of each month from ``first`` to ``last``, and what lies between them.

    Customers count with their active rows, those whose Churn isn't 'Yes'. The first
    opening is the staged extract; changes from before the first month count in it.
    A customer's difference goes to the first reason that fits: ``unreadable`` (an
    active row before or after has no readable charge), ``new`` (no row before),
    ``churned`` (no active row after), ``won_back`` (none before), ``raised`` or
    ``lowered``. One row a month, also where nothing changed.

    Each customer's changes are first reduced to the latest of each month, so a
    customer has at most one row a month and one for the extract.
    """
    n, start = len(month_ends(first, last)), first.replace(day=1)
    changes = clean_change_lines(one_copy(updates)).where(F.col("CustomerID") != unknown_digest())
    newest = F.max_by(F.struct("Churn", "MonthlyCharges"), F.struct("changed_at", "seq_no")).alias("latest")
    monthly = changes.withColumn("month", F.greatest(month_index("changed_at", start), F.lit(0))).where(F.col("month") < n)
    after = _summed(monthly.groupBy("CustomerID", "month").agg(newest).select("CustomerID", "month", "latest.*"), "CustomerID", "month")
    before = _summed(initial_state(staged), "CustomerID").withColumn("month", F.lit(-1))

    in_time = Window.partitionBy("CustomerID").orderBy("month")
    states = before.unionByName(after).withColumn("old", F.lag(F.struct("active", "no_charge", "charge")).over(in_time))
    old_charge = F.coalesce("old.charge", F.lit(0.0))
    reason = (
        F.when((F.col("no_charge") > 0) | (F.coalesce("old.no_charge", F.lit(0)) > 0), "unreadable")
        .when(F.col("old").isNull(), "new")
        .when(F.col("active") == 0, "churned")
        .when(F.col("old.active") == 0, "won_back")
        .when(F.col("charge") > old_charge, "raised")
        .otherwise("lowered")
    )
    moved = states.select("month", F.when(F.col("month") >= 0, reason).alias("reason"), (F.col("charge") - old_charge).alias("difference"))
    sums = [F.coalesce(F.sum(F.when(F.col("reason") == r, F.col("difference"))), F.lit(0.0)).alias(r) for r in REASONS]
    per_month = moved.groupBy("month").agg(*sums, F.sum("difference").alias("total"))

    every = staged.sparkSession.range(-1, n, 1, 1).select(F.col("id").cast("int").alias("month")).join(per_month, "month", "left").na.fill(0.0)
    so_far = F.sum("total").over(Window.orderBy("month"))  # one row a month
    bridge = every.withColumn("closing", so_far).withColumn("opening", F.lag("closing").over(Window.orderBy("month")))
    month_end = F.last_day(F.add_months(F.lit(start), F.col("month"))).alias("month_end")
    return bridge.where("month >= 0").select(month_end, "opening", "new", "churned", "won_back", "raised", "lowered", "unreadable", "closing")
