"""Broadcast hints behind a measured size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, row_bytes: int, limit_bytes: int = 64 << 20) -> DataFrame:
    """Hint a broadcast when ``df`` holds at most ``limit_bytes``; else Spark joins it by shuffling.

    Counts the rows, so ``df`` should be cheap to read, for example a checkpoint.
    """
    return F.broadcast(df) if df.count() * row_bytes <= limit_bytes else df
