"""The revenue bridge on made-up customers, with every amount worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from churnlens.functions.cleaning import clean_customer_lines
from churnlens.operators.revenue_bridge import monthly_revenue_bridge
from churnlens.schema import RECORD_COLUMNS

KEYS = ["CustomerID", "Churn", "MonthlyCharges"]


def records(spark, rows, columns, schema):
    known = spark.createDataFrame(rows, schema)
    return known.select(*columns, *(F.col(c) if c in KEYS else F.lit(None).cast("string").alias(c) for c in RECORD_COLUMNS))


def extract_and_feed(spark):
    extract = [("a", "No", "10"), ("b", "Yes", "20"), ("c", "No", "30"), ("c", "No", "31"), ("d", None, "n/a"), (None, "No", "5"), ("a", "No", "10")]
    feed = [
        (1, "f1", "2026-01-05", "a", "No", "12"),  # replaced within the month
        (2, "f1", "2026-01-20", "a", "No", "15"),  # raised by 5
        (3, "f1", "2025-12-30", "e", "No", "7"),  # new, counted in the first month
        (4, "f1", "2026-02-28", "b", "No", "20"),  # won back
        (5, "f1", "2026-02-03", "c", "Yes", "30"),  # churned with both rows
        (6, "f1", "2026-02-04", "d", "No", "9"),  # unreadable before
        (7, "f2", "2026-02-05", "a", "No", "1"),  # a copy in a later file: not used
        (7, "f1", "2026-05-05", "a", "No", "2"),  # after the last month
        (8, "f1", "2026-02-06", None, "No", "1000"),  # nobody's change
        (9, "f1", "2026-02-28", "e", "No", "6.5"),  # lowered
    ]
    staged = clean_customer_lines(records(spark, extract, [], "CustomerID string, Churn string, MonthlyCharges string"))
    updates = records(spark, feed, ["seq_no", "file_name", F.to_timestamp("day").alias("changed_at")], "seq_no long, file_name string, day string, CustomerID string, Churn string, MonthlyCharges string")
    return staged, updates


def test_each_customer_goes_to_the_first_reason_that_fits(spark):
    found = monthly_revenue_bridge(*extract_and_feed(spark), dt.date(2026, 1, 31), dt.date(2026, 3, 31)).orderBy("month_end").collect()
    assert found[0].asDict() == dict(month_end=dt.date(2026, 1, 31), opening=76, new=7, churned=0, won_back=0, raised=5, lowered=0, unreadable=0, closing=88)
    assert found[1].asDict() == dict(month_end=dt.date(2026, 2, 28), opening=88, new=0, churned=-61, won_back=20, raised=0, lowered=-0.5, unreadable=9, closing=55.5)
    assert found[2].asDict() == dict(month_end=dt.date(2026, 3, 31), opening=55.5, new=0, churned=0, won_back=0, raised=0, lowered=0, unreadable=0, closing=55.5)


def test_empty_tables_give_months_of_zeros(spark):
    staged, updates = extract_and_feed(spark)
    found = monthly_revenue_bridge(staged.limit(0), updates.limit(0), dt.date(2026, 1, 31), dt.date(2026, 2, 28)).collect()
    assert len(found) == 2 and all(sum(r[1:]) == 0 for r in found)
