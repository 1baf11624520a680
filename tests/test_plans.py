"""Physical plans: single scans, pruned columns, no shuffles where none is needed, no Python rows."""

from __future__ import annotations

from churnlens.functions import clean_customer_lines
from churnlens.operators import reports, segments
from churnlens.plans import customer_file
from churnlens.sources import read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_is_one_projection_without_shuffle(spark, sf0001):
    staged = clean_customer_lines(read_table(spark, sf0001, "customer_extract"))
    text = plan_text(staged)
    assert "Exchange" not in text
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_six_reports_scan_staging_once_with_pruned_columns(spark, sf0001):
    staged = clean_customer_lines(read_table(spark, sf0001, "customer_extract"))
    text = plan_text(reports.all_reports(staged))
    assert text.count("FileScan parquet") == 1
    assert "Email" not in text.split("ReadSchema")[1].split("\n")[0]
    assert "Notes" not in text.split("ReadSchema")[1].split("\n")[0]
    assert "Expand" in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_single_report_reads_only_its_columns(spark, sf0001):
    staged = clean_customer_lines(read_table(spark, sf0001, "customer_extract"))
    schema_line = plan_text(reports.churn_aggregates(staged)).split("ReadSchema: ")[1].split("\n")[0]
    for col in ("Churn", "Tenure", "MonthlyCharges", "TotalCharges"):
        assert col in schema_line
    for col in ("Email", "Notes", "Region", "Gender"):
        assert col not in schema_line


def test_top_k_limits_before_the_shuffle(spark, sf0001):
    staged = clean_customer_lines(read_table(spark, sf0001, "customer_extract"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(segments.top_customers_by_revenue(staged, 10))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in text
    assert text.index("WindowGroupLimit") < text.rindex("Exchange") or text.count("WindowGroupLimit") >= 2


def test_chunk_difference_broadcasts_the_chunk(spark, sf0001):
    text = plan_text(customer_file.remaining_rows(spark, sf0001))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
