"""Neighbouring rows and ranks under key skew.

``lag``/``lead`` over ``Window.partitionBy(key)`` sends every row of a key to
one task; when one customer holds a large share of all rows, so does that task.
Here rows are range-partitioned on ``(key, order...)`` first, which cuts a hot
key's sequence into contiguous slices. Each row keeps its slice's number as a
column, and windows run over ``(slice, key)``. Where a key goes on in another
slice, a table with one row per slice gives the row across the cut.

The sliced rows are checkpointed to the shared checkpoint folder, so that all
later steps see the same cuts even if executors are lost and tasks run again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE = "_slice"


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _sliced(df: DataFrame, order: list[Column], num_partitions: int | None) -> DataFrame:
    """The rows cut into contiguous ranges of ``order``, numbered in that order."""
    return df.repartitionByRange(num_partitions or _partitions(df), *order).withColumn(SLICE, F.spark_partition_id()).checkpoint(eager=True)


def with_neighbors(
    df: DataFrame,
    key: str,
    order: list[str],
    prev_cols: list[str] | None = None,
    next_cols: list[str] | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``prev_<c>``/``next_<c>`` and ``has_prev``/``has_next`` per row.

    ``prev_<c>`` is column ``c`` of the previous row with the same ``key`` in
    ascending ``order`` (NULL for a key's first row); ``next_<c>`` likewise for
    the next row. ``order`` must make rows of a key unique. Rows with a NULL
    key get no neighbours.
    """
    prev_cols, next_cols = list(prev_cols or []), list(next_cols or [])
    rows = _sliced(df, [F.col(c) for c in [key, *order]], num_partitions)
    row = F.struct(*dict.fromkeys([key, *order, *prev_cols, *next_cols]))
    by_slice = Window.orderBy(SLICE)  # one row per slice
    cuts = (
        rows.groupBy(SLICE)
        .agg(F.min(row).alias("_first"), F.max(row).alias("_last"))
        .select(SLICE, F.lag("_last").over(by_slice).alias("_before"), F.lead("_first").over(by_slice).alias("_after"))
    )
    within = Window.partitionBy(SLICE, key).orderBy(*order)
    spread = rows.repartitionByRange(num_partitions or _partitions(df), SLICE)  # hashing would put several slices in one task
    linked = (
        spread.withColumns({"_prev": F.lag(row).over(within), "_next": F.lead(row).over(within)})
        .join(F.broadcast(cuts), SLICE)
        .withColumns({
            "_prev": F.when(F.col(key).isNotNull(), F.coalesce("_prev", F.when(F.col("_before")[key] == F.col(key), F.col("_before")))),
            "_next": F.when(F.col(key).isNotNull(), F.coalesce("_next", F.when(F.col("_after")[key] == F.col(key), F.col("_after")))),
        })
    )
    return linked.select(
        *df.columns,
        *[F.col("_prev")[c].alias(f"prev_{c}") for c in prev_cols],
        *[F.col("_next")[c].alias(f"next_{c}") for c in next_cols],
        F.col("_prev").isNotNull().alias("has_prev"),
        F.col("_next").isNotNull().alias("has_next"),
    )


def with_next_event(
    df: DataFrame, key: str, order: list[str], event: Column, cols: list[str], num_partitions: int | None = None
) -> DataFrame:
    """Add ``event_<c>`` for each of ``cols``: its value in the key's next row, in ``order``, for which ``event`` holds.

    NULL when no later row of the key is an event, or when the key is NULL. The next
    event may lie any number of slices further on; a table with one row per slice
    tells each slice the first event that its last key has in those after it.
    """
    rows = _sliced(df.withColumn("_event", F.when(event, F.struct(*cols))), [F.col(c) for c in [key, *order]], num_partitions)
    earliest = F.min(F.when(F.col("_event").isNotNull(), F.struct(key, *order, "_event")))
    edges = rows.groupBy(SLICE).agg(F.min(key).alias("_first"), F.max(key).alias("_last"), earliest.alias("_hit"))
    onward = Window.partitionBy("_first").orderBy(F.col(SLICE).desc())  # one row per slice; so is the next
    by_slice = Window.orderBy(SLICE)
    own_hit = F.when(F.col("_hit")[key] == F.col("_first"), F.col("_hit._event"))
    edges = edges.withColumn("_onward", F.last(own_hit, ignorenulls=True).over(onward.rowsBetween(Window.unboundedPreceding, 0))).select(
        SLICE, "_last", F.lead(F.struct("_first", "_onward")).over(by_slice).alias("_next")
    )
    carried = edges.select(SLICE, F.when(F.col("_next._first") == F.col("_last"), F.col("_last")).alias("_key"), F.col("_next._onward").alias("_carried"))
    backwards = Window.partitionBy(SLICE, key).orderBy(*[F.col(c).desc() for c in order]).rowsBetween(Window.unboundedPreceding, -1)
    spread = rows.repartitionByRange(num_partitions or _partitions(df), SLICE)
    found = F.coalesce("_within", F.when(F.col("_key") == F.col(key), F.col("_carried")))
    linked = spread.withColumn("_within", F.last("_event", ignorenulls=True).over(backwards)).join(F.broadcast(carried), SLICE).withColumn(
        "_found", F.when(F.col(key).isNotNull(), found)
    )
    return linked.select(*df.columns, *[F.col("_found")[c].alias(f"event_{c}") for c in cols])


def rank_descending(df: DataFrame, col: str, rank_col: str = "rank", num_partitions: int | None = None) -> DataFrame:
    """Add ``rank_col``: 1 + the number of rows with a strictly greater ``col``.

    Equal values share the smallest rank; NULLs rank last. A global ``rank()``
    window would move every row into one task. Instead the distinct values with
    their counts are sliced in descending order, counted up within each slice
    from the total of the slices before it, and joined back by value.
    """
    order = F.col(col).desc_nulls_last()
    values = _sliced(df.groupBy(col).agg(F.count(F.lit(1)).alias("_n")), [order], num_partitions)
    earlier = Window.orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)  # one row per slice
    totals = values.groupBy(SLICE).agg(F.sum("_n").alias("_n")).select(SLICE, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    greater = Window.partitionBy(SLICE).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (
        values.withColumn("_greater", F.coalesce(F.sum("_n").over(greater), F.lit(0)))
        .join(F.broadcast(totals), SLICE)
        .select(F.col(col).alias("_value"), (F.col("_start") + F.col("_greater") + 1).alias(rank_col))
    )
    return df.join(ranks, df[col].eqNullSafe(ranks["_value"]), "left").drop("_value")


def number_rows(df: DataFrame, order: list[Column], col: str = "number", num_partitions: int | None = None) -> DataFrame:
    """Add ``col``: each row's place in ``order``, from 1.

    Rows are numbered within contiguous slices of the order, each from the number
    of rows in the slices before it, so no task holds them all. Rows that tie in
    every column of ``order`` are numbered in any order.
    """
    rows = _sliced(df, order, num_partitions)
    earlier = Window.orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)  # one row per slice
    starts = rows.groupBy(SLICE).agg(F.count(F.lit(1)).alias("_n")).select(SLICE, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(SLICE).orderBy(*order))
    return rows.withColumn("_within", within).join(F.broadcast(starts), SLICE).select(*df.columns, (F.col("_start") + F.col("_within")).alias(col))
