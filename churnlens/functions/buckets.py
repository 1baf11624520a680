"""Tenure bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnlens.functions.columns import as_column

# Upper bounds (exclusive, in months) and labels of the tenure bands; the last
# label takes everything else, NULL included.
TENURE_BOUNDS = [12, 24, 48]
TENURE_LABELS = ["0-12 months", "12-24 months", "24-48 months", "48+ months"]


def bucketize(col, bounds: list[float], labels: list[str]) -> Column:
    """First band whose bound exceeds the value; the last label otherwise.

    ``labels`` has one more entry than ``bounds``. NULL falls into the last
    band, negative values into the first. Never NULL.
    """
    if len(labels) != len(bounds) + 1:
        raise ValueError("labels must have one more entry than bounds")
    c = as_column(col)
    expr = F.when(c < F.lit(bounds[0]), F.lit(labels[0]))
    for bound, label in zip(bounds[1:], labels[1:-1]):
        expr = expr.when(c < F.lit(bound), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def tenure_bucket(tenure_int) -> Column:
    """Tenure band of an integer tenure in months."""
    return bucketize(tenure_int, TENURE_BOUNDS, TENURE_LABELS)
