"""How long customers stay, counting those who haven't left yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.parsing import parse_int
from churnlens.schema import CHURNED, RETAINED


def survival_curve(staged: DataFrame, key: str) -> DataFrame:
    """Product-limit estimate of the share of customers who stay beyond each month of service, per ``key``.

    Churned rows leave at their tenure, retained ones are last seen at theirs. Rows
    with another churn value, or with an unreadable or negative tenure, don't count.
    One row per key and tenure that occurs: ``at_risk`` (rows with that tenure or
    more), ``churned`` (those leaving at it) and ``survival``. Rows are first
    counted by key and tenure; the running windows only see these counts.
    """
    months = (
        staged.withColumn("tenure", parse_int("Tenure"))
        .where(F.col("Churn").isin(CHURNED, RETAINED) & (F.col("tenure") >= 0))
        .groupBy(key, "tenure")
        .agg(F.count(F.lit(1)).alias("_rows"), F.count_if(F.col("Churn") == CHURNED).alias("churned"))
    )
    onward = Window.partitionBy(key).orderBy(F.col("tenure").desc())
    upto = Window.partitionBy(key).orderBy("tenure").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.withColumn("at_risk", F.sum("_rows").over(onward)).select(
        key, "tenure", "at_risk", "churned", F.product(1 - F.col("churned") / F.col("at_risk")).over(upto).alias("survival")
    )
