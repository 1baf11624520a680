"""The churn report as each past daily run would have published it.

Changes have two times: when they happened and when their file was delivered. A
run sees what was delivered by its day and takes each customer's latest change
from that. So a customer's record holds from the run that first sees it to the
run that sees a later change. All runs come from one pass: records are added up
by the first and last run they hold for, and only these sums are spread over the
runs. Their number depends on the number of runs, not of customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.cleaning import unknown_digest
from churnlens.functions.dates import utc_day
from churnlens.operators.deltas import initial_state
from churnlens.operators.reports import REPORTS, final_measure, merged_partials, partial_aggregates, with_measure_inputs

RECORD = ["Churn", "Tenure", "MonthlyCharges", "TotalCharges"]


def delivery_days(manifest: DataFrame) -> DataFrame:
    """``run_date`` and ``run`` (from 1) of each UTC day on which a file was delivered."""
    days = manifest.select(utc_day("delivered_at").alias("run_date")).distinct()
    return days.withColumn("run", F.row_number().over(Window.orderBy("run_date")))  # one row per day


def churn_report_history(staged: DataFrame, changes: DataFrame, manifest: DataFrame) -> DataFrame:
    """The churn report of every run: ``run_date``, ``Churn`` and the report's measures.

    ``changes`` are the cleaned changes of accepted files, one row per ``seq_no``, in
    the copy delivered first. The report counts the staged extract merged with the
    changes delivered by the end of the run's day.
    """
    runs = delivery_days(manifest)
    after_last = runs.select(F.count(F.lit(1)) + 1).scalar().cast("int")
    sent = manifest.select("file_name", utc_day("delivered_at").alias("run_date")).join(runs, "run_date").select("file_name", "run")
    newest_first = F.struct((-F.unix_micros("changed_at")).alias("_t"), (-F.col("seq_no")).alias("_q"), *RECORD)
    by_run = (
        changes.where(F.col("CustomerID") != unknown_digest())
        .join(sent, "file_name")
        .groupBy("CustomerID", "run")
        .agg(F.min(newest_first).alias("_best"))
    )
    runs_of_customer = Window.partitionBy("CustomerID").orderBy("run")  # one row per run at most
    seen = F.min("_best").over(runs_of_customer.rowsBetween(Window.unboundedPreceding, -1))
    held = (
        by_run.withColumn("_seen", seen)
        .where(F.col("_seen").isNull() | (F.col("_best") < F.col("_seen")))
        .withColumn("until", F.coalesce(F.lead("run").over(runs_of_customer), after_last))
        .select("run", "until", *[F.col("_best")[c].alias(c) for c in RECORD])
    )
    first = by_run.groupBy("CustomerID").agg(F.min("run").alias("until"))
    base = initial_state(staged).select("CustomerID", *RECORD)
    known = base.where(F.col("CustomerID") != unknown_digest()).join(first, "CustomerID", "left")
    unchanged = known.unionByName(base.where(F.col("CustomerID") == unknown_digest()), allowMissingColumns=True)
    original = unchanged.select(F.lit(1).alias("run"), F.coalesce("until", after_last).alias("until"), *RECORD)

    measures = REPORTS["churn_aggregates"][1]
    sums = (
        with_measure_inputs(held.unionByName(original).where(F.col("until") > F.col("run")))
        .groupBy("run", "until", "Churn")
        .agg(*partial_aggregates(measures))
    )
    each_run = sums.withColumn("run", F.explode(F.sequence("run", F.col("until") - 1))).groupBy("run", "Churn").agg(*merged_partials(measures))
    return each_run.join(runs, "run").select("run_date", "Churn", *[final_measure(m) for m in measures])
