"""Churn models rank held-out and later-churning customers well enough."""

from __future__ import annotations

from pathlib import Path

import pandas as pd
from pyspark.sql import functions as F

from churnlens.functions import clean_customer_lines, is_missing, sha256_hex
from churnlens.operators import modeling
from churnlens.sources import read_table


def auc(scores, positive) -> float:
    ranks = pd.Series(list(scores)).rank(method="average").to_numpy()
    pos = pd.Series(list(positive)).to_numpy(dtype=bool)
    n1, n0 = pos.sum(), (~pos).sum()
    return float((ranks[pos].sum() - n1 * (n1 + 1) / 2) / (n1 * n0))


def test_classifier_ranks_held_out_rows(spark, sf001, scratch):
    staged = clean_customer_lines(read_table(spark, sf001, "customer_extract"))
    scores = modeling.churn_classifier(staged, str(Path(scratch) / "model")).toPandas()
    labelled = staged.filter(F.col("Churn").isin("Yes", "No")).filter(modeling.is_test_row()).count()
    assert len(scores) == labelled
    assert scores.churn_probability.between(0, 1).all()
    assert auc(scores.churn_probability, scores.Churn == "Yes") >= 0.72


def test_risk_scores_predict_later_churn(spark, sf001, scratch):
    staged = clean_customer_lines(read_table(spark, sf001, "customer_extract"))
    risk = modeling.churn_risk_scores(staged, str(Path(scratch) / "model"))
    updates = read_table(spark, sf001, "customer_updates")
    later = (
        updates.filter(~is_missing("CustomerID") & (F.col("Churn") == "Yes"))
        .select(sha256_hex("CustomerID").alias("CustomerID"))
        .distinct()
        .withColumn("later", F.lit(True))
    )
    pdf = risk.join(later, "CustomerID", "left").toPandas()
    assert pdf.CustomerID.is_unique
    assert auc(pdf.risk, pdf.later.notna()) >= 0.65
    top = pdf.sort_values("risk", ascending=False)
    assert top.risk_rank.iloc[0] == 1 and top.risk_rank.is_monotonic_increasing
