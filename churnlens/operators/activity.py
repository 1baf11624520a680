"""Active and returning customers for any range of days, from one small sketch a day.

A theta sketch stands for the set of customers active on a day. Sketches of
several days unite and intersect like the sets, so every range is answered from
them without reading the change feed again. A day may have several sketches, one
from each load that brought lines for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.cleaning import is_missing
from churnlens.functions.dates import utc_day

#: Logarithm of the hashes a sketch keeps: 2**15 give a standard error of 0.6 % and at most 256 KB a day.
SKETCH_SIZE = 15


def daily_activity(updates: DataFrame) -> DataFrame:
    """``day`` (UTC) and ``customers``, the sketch of the customer IDs with a change on it; missing IDs don't count."""
    present = updates.where(~is_missing("CustomerID"))
    return present.groupBy(utc_day("changed_at").alias("day")).agg(F.theta_sketch_agg("CustomerID", SKETCH_SIZE).alias("customers"))


def calendar_ranges(activity: DataFrame) -> DataFrame:
    """Every calendar month and quarter with an active day: ``range_start`` and ``range_end``, both included."""
    starts = activity.select(F.explode(F.array(*[F.struct(F.trunc("day", unit).alias("start"), F.lit(n).alias("months")) for unit, n in (("month", 1), ("quarter", 3))])).alias("r"))
    return starts.select(F.col("r.start").alias("range_start"), F.date_sub(F.add_months("r.start", F.col("r.months")), 1).alias("range_end")).distinct()


def active_and_returning(activity: DataFrame, ranges: DataFrame) -> DataFrame:
    """For each range, the estimated customers active in it, and those of them also active on any earlier day.

    ``activity`` is the stored result of ``daily_activity``. A range without an active
    day has no row.
    """
    first_day = activity.select(F.min("day")).scalar()
    days = ranges.where(F.col("range_end") >= first_day).withColumn("day", F.explode(F.sequence(F.least("range_start", first_day), "range_end")))
    inside = F.col("day") >= F.col("range_start")
    sets = days.join(activity, "day").groupBy("range_start", "range_end").agg(
        F.theta_union_agg(F.when(inside, F.col("customers")), SKETCH_SIZE).alias("now"),
        F.theta_union_agg(F.when(~inside, F.col("customers")), SKETCH_SIZE).alias("before"),
        F.count_if(inside).alias("_days"),
    )
    return sets.where("_days > 0").select(
        "range_start", "range_end", F.theta_sketch_estimate("now").alias("active"),
        F.coalesce(F.theta_sketch_estimate(F.theta_intersection("now", "before")), F.lit(0)).cast("bigint").alias("returning"),
    )
