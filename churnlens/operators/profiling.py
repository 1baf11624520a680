"""Data-quality views of the raw customer file.

All of these run as one scan plus aggregations whose partial step happens
before the shuffle, so a value (or a line) repeated millions of times is
reduced map-side rather than sent to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.functions.cleaning import clean_customer_lines, is_missing, sha256_hex
from churnlens.functions.parsing import is_number_text, is_unreadable_number, trim_ws
from churnlens.schema import CATEGORY_COLUMNS, NUMERIC_TEXT_COLUMNS


def missing_value_profile(raw: DataFrame, numeric_columns: list[str] | None = None) -> DataFrame:
    """Per column: rows, missing (NULL or ''), blank (white space only) and unreadable counts.

    ``unreadable`` counts values of the numeric text columns that are neither
    missing nor blank and do not read as a number; it is NULL for other
    columns. One pass over the data, one row per column.
    """
    numeric = set(numeric_columns if numeric_columns is not None else NUMERIC_TEXT_COLUMNS)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(raw.columns):
        v = F.col(c).cast("string")
        missing = is_missing(v)
        blank = ~missing & (F.length(trim_ws(v)) == 0)
        aggs.append(F.count_if(missing).alias(f"m{i}"))
        aggs.append(F.count_if(blank).alias(f"b{i}"))
        if c in numeric:
            aggs.append(F.count_if(~missing & ~blank & ~F.coalesce(is_number_text(v), F.lit(False))).alias(f"u{i}"))
    totals = raw.agg(*aggs)
    rows = []
    for i, c in enumerate(raw.columns):
        unreadable = F.col(f"u{i}") if c in numeric else F.lit(None).cast("bigint")
        rows.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.col("rows").alias("rows"),
                F.col(f"m{i}").alias("missing"),
                F.col(f"b{i}").alias("blank"),
                unreadable.alias("unreadable"),
            )
        )
    return totals.select(F.inline(F.array(*rows)))


def category_value_inventory(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Every raw value of the categorical columns with its line count and share.

    Lines are first counted per combination of all the columns (a result
    bounded by the category combinations), then unpivoted and summed, which
    avoids multiplying the input rows by the number of columns. Every line has
    exactly one value per column, so a column's counts add up to all lines.
    """
    cols = list(columns or CATEGORY_COLUMNS)
    combos = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    long = combos.select(*[F.col(c).cast("string").alias(c) for c in cols], "n").unpivot(
        ["n"], cols, "column_name", "value"
    )
    counted = long.groupBy("column_name", "value").agg(F.sum("n").alias("lines"))
    total = F.sum("lines").over(Window.partitionBy("column_name"))
    return counted.select("column_name", "value", "lines", (F.col("lines") / total).alias("share"))


def duplicate_lines(raw: DataFrame) -> DataFrame:
    """Lines that occur more than once, pseudonymized, with their number of copies."""
    groups = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)
    staged = clean_customer_lines(groups)
    return staged.select("CustomerID", "Email", "ContractType", "Churn", "copies")


def conflicting_customer_records(raw: DataFrame) -> DataFrame:
    """Customer IDs that appear on at least two different lines.

    ``lines`` counts every line of the ID, ``distinct_lines`` the different
    ones and ``churn_values`` the distinct non-NULL churn texts. Lines are
    first reduced to distinct lines with counts, so a repeated hot line costs
    one row per partition before the shuffle.
    """
    present = raw.filter(~is_missing("CustomerID"))
    distinct = present.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("n"))
    per_id = distinct.groupBy("CustomerID").agg(
        F.sum("n").alias("lines"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.count_distinct("Churn").alias("churn_values"),
    )
    return per_id.filter(F.col("distinct_lines") >= 2).select(
        sha256_hex("CustomerID").alias("CustomerID"), "lines", "distinct_lines", "churn_values"
    )


# Reasons a line is kept out of staging, in reporting order.
QUARANTINE_REASONS = [
    ("missing_id", "CustomerID"),
    ("bad_age", "Age"),
    ("bad_tenure", "Tenure"),
    ("bad_monthly", "MonthlyCharges"),
    ("bad_total", "TotalCharges"),
]


def with_quarantine_reasons(raw: DataFrame) -> DataFrame:
    """Add ``reasons``: why a line cannot be loaded, in a fixed order; empty when loadable."""
    checks = []
    for reason, column in QUARANTINE_REASONS:
        bad = is_missing(column) if reason == "missing_id" else is_unreadable_number(column)
        checks.append(F.when(bad, F.lit(reason)))
    return raw.withColumn("reasons", F.array_compact(F.array(*checks)))


def split_quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(loadable raw lines, quarantined staged lines with reasons)``."""
    flagged = with_quarantine_reasons(raw)
    loadable = flagged.filter(F.size("reasons") == 0).drop("reasons")
    quarantined = clean_customer_lines(flagged.filter(F.size("reasons") > 0))
    return loadable, quarantined


def quarantine_bad_records(raw: DataFrame) -> DataFrame:
    """Quarantined lines: staged ID, age, tenure and charges, with the reasons."""
    _, quarantined = split_quarantine(raw)
    return quarantined.select("CustomerID", "Age", "Tenure", "MonthlyCharges", "TotalCharges", "reasons")


def column_types(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """A schema as rows: position, column name, Spark type name and nullability."""
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string, nullable boolean")
