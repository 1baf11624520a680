"""Hand-built inputs for queries whose result SQL cannot state: model weights,
watermarked windows, inferred CSV types, and delta-file statuses."""

from __future__ import annotations

import datetime as dt
import math
import random
from pathlib import Path


from churnlens.operators import modeling, profiling
from churnlens.schema import CUSTOMER_TEXT_SCHEMA, DELTA_LINE_SCHEMA
from churnlens.sources import infer_csv_schema, write_csv
from churnlens.streaming import read_delta_stream, run_to_completion, start_windowed_counts

UTC = dt.timezone.utc


def test_driver_weights_find_the_deciding_attribute(spark):
    rng = random.Random(2)
    rows = []
    for i in range(600):
        contract = rng.choice(["Month-to-Month", "One-Year", "Two-Year"])
        churn = "Yes" if contract == "Month-to-Month" and rng.random() < 0.9 else "No"
        # Made-up customers: churn depends on contract type only; the rest is noise.
        rows.append(
            (str(i), str(rng.randint(18, 80)), rng.choice(["Male", "Female", None]), str(rng.randint(0, 72)),
             f"{rng.uniform(20, 120):.2f}", contract, rng.choice(["DSL", "None", None]), "n/a",
             rng.choice(["Yes", "No"]), churn, None, rng.choice(["North", "Øresby"]), None)
        )
    staged = spark.createDataFrame(rows, CUSTOMER_TEXT_SCHEMA)
    weights = modeling.churn_driver_weights(spark, staged).toPandas()
    assert weights.weight.map(math.isfinite).all()
    top = weights.sort_values("importance_rank").iloc[0]
    assert top.attribute == "ContractType"
    assert weights.importance_rank.min() == 1


def test_windowed_counts_close_days_and_drop_late_lines(spark, scratch):
    def line(seq, file, when):
        return (seq, file, when, str(seq), "30", "Male", "5", "50.00", "One-Year", "DSL", "250.00", "No", "No", None, None)

    def d(day, hour):
        return dt.datetime(2026, 1, day, hour, tzinfo=UTC)

    files = [
        ("a", [line(1, "a", d(1, 10)), line(2, "a", d(1, 11)), line(3, "a", d(2, 10))]),
        ("b", [line(4, "b", d(5, 10)), line(5, "b", d(1, 12))]),  # day 1 line within the allowance
        ("c", [line(6, "c", d(6, 10))]),  # closes days 1 and 2
        ("d", [line(7, "d", d(1, 13)), line(8, "d", d(8, 10))]),  # day 1 line after day 1 closed
    ]
    landing = str(Path(scratch) / "landing")
    for _, rows in files:
        spark.createDataFrame(rows, DELTA_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    out, ckpt = str(Path(scratch) / "out"), str(Path(scratch) / "ckpt")
    lines = read_delta_stream(spark, landing, max_files_per_trigger=1)
    run_to_completion(start_windowed_counts(lines, out, ckpt, lateness="1 day"))
    got = {str(r.day): r.lines for r in spark.read.parquet(out).collect()}
    assert got == {"2026-01-01": 3, "2026-01-02": 1, "2026-01-05": 1, "2026-01-06": 1}


def test_inferred_csv_types(spark, scratch):
    rows = [
        ("1", "30", "Male", "5", "70.50", None, None, "351.75", None, "No", None, None, "said hello"),
        ("2", "unknown", "Female", "12", "20.00", None, None, "", None, "Yes", None, None, None),
    ]
    path = str(Path(scratch) / "csv")
    write_csv(spark.createDataFrame(rows, CUSTOMER_TEXT_SCHEMA), path)
    types = {r.column_name: r.data_type for r in profiling.column_types(spark, infer_csv_schema(spark, path)).collect()}
    assert types["CustomerID"] == "int" and types["Tenure"] == "int"
    assert types["MonthlyCharges"] == "double" and types["TotalCharges"] == "double"
    assert types["Age"] == "string" and types["Notes"] == "string"
