"""Amounts of any size count in reports, e-mail addresses are masked whole, and days without IDs stay."""

from __future__ import annotations

from datetime import datetime

import pytest

from churnlens.functions import mask_pii
from churnlens.operators import reports
from churnlens.operators.approximate import approx_distinct_customers_daily, approx_heavy_updaters
from churnlens.plans import jobs
from churnlens.schema import CUSTOMER_TEXT_SCHEMA
from churnlens.sources.stores import ParquetStore


def test_reports_add_very_large_and_very_small_amounts(spark):
    names = CUSTOMER_TEXT_SCHEMA.fieldNames()
    rows = [tuple({"Churn": "No", "MonthlyCharges": x, "TotalCharges": x}.get(n) for n in names) for x in ("1e15", "10", "0.00001", "n/a")]
    staged = spark.createDataFrame(rows, CUSTOMER_TEXT_SCHEMA)
    for name in reports.REPORTS:
        found = reports.report(staged, name).first().asDict()
        assert found["Total_Customers"] == 4
        assert found["Total_Revenue"] == pytest.approx(1e15 + 10.00001, rel=1e-15)
        if "Avg_MonthlyCharges" in found:
            assert found["Avg_MonthlyCharges"] == pytest.approx((1e15 + 10.00001) / 3, rel=1e-15)


def test_addresses_are_masked_whole(spark):
    # Invented notes.
    cases = {
        "bob@corp-mail": "[email]", "bob@example.co1": "[email]", "bob@7": "bob@7", "søren@example.com!": "[email]!",
        "x bob@a.b1c2.99 y": "x [email].99 y", "call 555-1234": "call [phone]",
    }
    frame = spark.createDataFrame([(k,) for k in cases], "note string")
    assert {r.note: r.masked for r in frame.withColumn("masked", mask_pii("note")).collect()} == cases


def test_days_without_customer_ids_have_no_customers(spark):
    rows = [("7", datetime(2026, 1, 1, 12)), (None, datetime(2026, 1, 2, 12)), ("", datetime(2026, 1, 2, 13))]
    updates = spark.createDataFrame(rows, "CustomerID string, changed_at timestamp")
    assert sorted(r.customers for r in approx_distinct_customers_daily(updates).collect()) == [0, 1]
    assert [r.lines for r in approx_heavy_updaters(updates, 0.3).collect()] == [1]


def test_reconciliation_finds_a_damaged_report_table(spark, tmp_path):
    names = CUSTOMER_TEXT_SCHEMA.fieldNames()
    rows = [tuple({"Churn": churn, "TotalCharges": x, "CustomerID": x, "Age": "30"}.get(n) for n in names) for churn, x in (("No", "5"), ("Yes", "7"))]
    store = ParquetStore(str(tmp_path))
    published = jobs.full_refresh(spark, spark.createDataFrame(rows, CUSTOMER_TEXT_SCHEMA), store)
    staged = jobs.read_complete(spark, store, jobs.STAGING_TABLE)
    assert all(r.balanced and r.revenue == 12 for r in reports.reconcile_reports(published, staged).collect())
    store.write(spark.createDataFrame(published.where("report = 'churn_aggregates'").limit(1).collect(), published.schema).select(*store.read(spark, "churn_aggregates").columns), "churn_aggregates")
    found = {r.report: r.balanced for r in reports.reconcile_reports(jobs.read_reports(spark, store), staged).collect()}
    assert [name for name, balanced in found.items() if not balanced] == ["churn_aggregates"]
