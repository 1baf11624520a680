"""Row counts, ordered chunks and set difference of customer lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_count(df: DataFrame, name: str = "rows") -> DataFrame:
    """One row with the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias(name))


def is_empty(df: DataFrame) -> bool:
    """True when ``df`` has no row; reads at most one row."""
    return df.isEmpty()


def emptiness(df: DataFrame) -> DataFrame:
    """One row with ``empty``: whether ``df`` has no row; scans until the first row only."""
    return df.limit(1).agg((F.count(F.lit(1)) == 0).alias("empty"))


def take_chunk(df: DataFrame, n: int = 500, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a stated total order.

    Orders by ``order_by`` (default: every column in column order), each
    ascending with NULL first; strings compare by code point. Spark runs this
    as a per-partition top-n followed by a merge of at most ``n`` rows per
    partition, so it never sorts the whole input.
    """
    cols = order_by or df.columns
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in cols]).limit(n)


def remaining_rows(df: DataFrame, loaded: DataFrame) -> DataFrame:
    """Distinct rows of ``df`` that equal no row of ``loaded`` (``EXCEPT DISTINCT``).

    Rows compare on all columns with NULLs equal. Written as a null-safe left
    anti join followed by a distinct; Spark picks the join from the sides'
    measured sizes.
    """
    left, right = df.alias("_l"), loaded.select(*df.columns).alias("_r")
    same = [F.col(f"_l.{c}").eqNullSafe(F.col(f"_r.{c}")) for c in df.columns]
    return left.join(right, same, "left_anti").select(*[F.col(f"_l.{c}").alias(c) for c in df.columns]).distinct()
