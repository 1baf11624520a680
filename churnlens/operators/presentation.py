"""Display-ready and chart-ready forms of a report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.formatting import fixed_decimals, with_separators


def format_report(
    df: DataFrame,
    fixed: tuple[str, ...] = ("Avg_Tenure", "Avg_MonthlyCharges"),
    separated: tuple[str, ...] = ("Total_Revenue",),
) -> DataFrame:
    """Averages as text with two decimals; revenue with two decimals and separators."""
    cols = {c: fixed_decimals(c) for c in fixed if c in df.columns}
    cols.update({c: with_separators(c) for c in separated if c in df.columns})
    return df.withColumns(cols)


def metric_series(df: DataFrame, key: str, metrics: list[str]) -> DataFrame:
    """Long form ``(key, metric, value)``: one row per input row and metric."""
    typed = df.select(F.col(key), *[F.col(m).cast("double").alias(m) for m in metrics])
    return typed.unpivot([key], metrics, "metric", "value")
