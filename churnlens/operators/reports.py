"""Segment reports over staged customer rows.

A report groups staged rows by one or more key columns and computes some of
five measures:

* ``Total_Customers``     rows in the group;
* ``Avg_Tenure``          mean of the readable tenures (int, truncated);
* ``Avg_MonthlyCharges``  mean of the readable monthly charges;
* ``Avg_Age``             mean of the readable ages (filled zeros count);
* ``Total_Revenue``       sum of the readable total charges, NULL if none.

Keys are compared as exact text and NULL is a group of its own. Money is
read and added as doubles, so amounts of any size count; the last digits of a
sum can depend on row order.

Every measure is built from sums and counts that merge by addition. That lets
:func:`all_reports` compute the six standard reports from one scan: it first
aggregates staged rows by all six report dimensions together (a small result
whose size depends on the number of category combinations, not on the row
count; the hot groups are reduced map-side before any shuffle), then derives
each report from that with grouping sets.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.buckets import tenure_bucket
from churnlens.functions.parsing import parse_double, parse_int

# Typed inputs the measures read, derived from the staged text columns.
_TENURE, _AGE, _MONTHLY, _TOTAL = "_tenure", "_age", "_monthly", "_total"


@dataclass(frozen=True)
class Measure:
    """A report measure: partial sums/counts and the final value built from them."""

    name: str
    partials: tuple[tuple[str, str, str], ...]  # (partial column, function, input column)
    kind: str  # "count", "mean" or "sum"


MEASURES: dict[str, Measure] = {
    "Total_Customers": Measure("Total_Customers", (("p_rows", "count_all", ""),), "count"),
    "Avg_Tenure": Measure("Avg_Tenure", (("p_tenure_sum", "sum", _TENURE), ("p_tenure_n", "count", _TENURE)), "mean"),
    "Avg_MonthlyCharges": Measure(
        "Avg_MonthlyCharges", (("p_monthly_sum", "sum", _MONTHLY), ("p_monthly_n", "count", _MONTHLY)), "mean"
    ),
    "Avg_Age": Measure("Avg_Age", (("p_age_sum", "sum", _AGE), ("p_age_n", "count", _AGE)), "mean"),
    "Total_Revenue": Measure("Total_Revenue", (("p_revenue_sum", "sum", _TOTAL),), "sum"),
}

# Order of measures in stacked output.
MEASURE_ORDER = ["Total_Customers", "Avg_Tenure", "Avg_MonthlyCharges", "Avg_Age", "Total_Revenue"]

# The six standard reports: keys and measures, in output column order.
REPORTS: dict[str, tuple[list[str], list[str]]] = {
    "churn_aggregates": (["Churn"], ["Total_Customers", "Avg_Tenure", "Avg_MonthlyCharges", "Total_Revenue"]),
    "contract_type_aggregates": (["ContractType"], ["Total_Customers", "Avg_Tenure", "Total_Revenue"]),
    "internet_service_aggregates": (["InternetService"], ["Total_Customers", "Avg_MonthlyCharges", "Total_Revenue"]),
    "tech_support_aggregates": (["TechSupport"], ["Total_Customers", "Avg_Tenure", "Total_Revenue"]),
    "gender_aggregates": (["Gender"], ["Total_Customers", "Avg_Age", "Avg_Tenure", "Total_Revenue"]),
    "tenure_churn_aggregates": (["Tenure_Bucket", "Churn"], ["Total_Customers", "Avg_MonthlyCharges", "Total_Revenue"]),
}

# Dimensions of the stacked output, in column order.
DIMENSIONS = ["Churn", "ContractType", "InternetService", "TechSupport", "Gender", "Tenure_Bucket"]


def with_measure_inputs(staged: DataFrame) -> DataFrame:
    """Add the typed measure inputs and ``Tenure_Bucket`` to staged text rows."""
    cols = {
        _TENURE: parse_int("Tenure"),
        _MONTHLY: parse_double("MonthlyCharges"),
        _TOTAL: parse_double("TotalCharges"),
    }
    if "Age" in staged.columns:
        cols[_AGE] = parse_int("Age")
    typed = staged.withColumns(cols)
    if "Tenure_Bucket" not in staged.columns:
        typed = typed.withColumn("Tenure_Bucket", tenure_bucket(F.col(_TENURE)))
    return typed


def _partial_expr(func: str, column: str) -> Column:
    if func == "count_all":
        return F.count(F.lit(1))
    if func == "count":
        return F.count(F.col(column))
    return F.sum(F.col(column))


def _partials(measures: list[str]) -> list[tuple[str, str, str]]:
    seen: dict[str, tuple[str, str, str]] = {}
    for name in measures:
        for spec in MEASURES[name].partials:
            seen.setdefault(spec[0], spec)
    return list(seen.values())


def partial_aggregates(measures: list[str]) -> list[Column]:
    """First-level aggregates feeding ``measures``."""
    return [_partial_expr(func, col).alias(name) for name, func, col in _partials(measures)]


def merged_partials(measures: list[str]) -> list[Column]:
    """Aggregates that merge already computed partials."""
    return [F.sum(name).alias(name) for name, _, _ in _partials(measures)]


def final_measure(name: str) -> Column:
    """Final value of a measure from its partial columns."""
    m = MEASURES[name]
    if m.kind == "count":
        return F.col(m.partials[0][0]).cast("bigint").alias(name)
    if m.kind == "sum":
        return F.col(m.partials[0][0]).cast("double").alias(name)
    total, n = m.partials[0][0], m.partials[1][0]
    return F.try_divide(F.col(total).cast("double"), F.col(n).cast("double")).alias(name)


def segment_report(staged: DataFrame, keys: list[str], measures: list[str] | None = None) -> DataFrame:
    """Group staged rows by ``keys`` and compute ``measures`` (default: all five).

    Output: the keys, then the measures in the order given. One row per
    present key combination.
    """
    measures = list(measures or MEASURE_ORDER)
    unknown = [m for m in measures if m not in MEASURES]
    if unknown:
        raise ValueError(f"unknown measures: {unknown}")
    typed = with_measure_inputs(staged)
    grouped = typed.groupBy(*keys).agg(*partial_aggregates(measures))
    return grouped.select(*keys, *[final_measure(m) for m in measures])


def report(staged: DataFrame, name: str) -> DataFrame:
    """One of the six standard reports by name."""
    keys, measures = REPORTS[name]
    return segment_report(staged, keys, measures)


def churn_aggregates(staged: DataFrame) -> DataFrame:
    return report(staged, "churn_aggregates")


def contract_type_aggregates(staged: DataFrame) -> DataFrame:
    return report(staged, "contract_type_aggregates")


def internet_service_aggregates(staged: DataFrame) -> DataFrame:
    return report(staged, "internet_service_aggregates")


def tech_support_aggregates(staged: DataFrame) -> DataFrame:
    return report(staged, "tech_support_aggregates")


def gender_aggregates(staged: DataFrame) -> DataFrame:
    return report(staged, "gender_aggregates")


def tenure_churn_aggregates(staged: DataFrame) -> DataFrame:
    return report(staged, "tenure_churn_aggregates")


def all_reports(staged: DataFrame, dimensions: list[str] | None = None) -> DataFrame:
    """The six standard reports stacked, from a single scan of ``staged``.

    Columns: ``report``, the six dimensions, then the five measures. A
    dimension that is not a key of a row's report is NULL there, as is a
    measure the report does not define; the ``report`` column tells a rolled-up
    key from a real NULL group.
    """
    dims = list(dimensions or DIMENSIONS)
    typed = with_measure_inputs(staged)
    fine = typed.groupBy(*dims).agg(*partial_aggregates(MEASURE_ORDER))

    sets = [[F.col(k) for k in keys] for keys, _ in REPORTS.values()]
    grouped = fine.groupingSets(sets, *[F.col(d) for d in dims]).agg(
        *merged_partials(MEASURE_ORDER), F.grouping_id().alias("_gid")
    )

    # grouping_id sets bit (n-1-i) when dimension i is rolled up.
    def gid(keys: list[str]) -> int:
        return sum(1 << (len(dims) - 1 - i) for i, d in enumerate(dims) if d not in keys)

    name_of = None
    for name, (keys, _) in REPORTS.items():
        cond = F.col("_gid") == F.lit(gid(keys))
        name_of = F.when(cond, F.lit(name)) if name_of is None else name_of.when(cond, F.lit(name))

    def measure_for(measure: str) -> Column:
        value = None
        for name, (_, measures) in REPORTS.items():
            if measure in measures:
                value = F.col("report") == F.lit(name) if value is None else value | (F.col("report") == F.lit(name))
        return F.when(value, final_measure(measure)).alias(measure)

    labelled = grouped.withColumn("report", name_of)
    return labelled.select("report", *dims, *[measure_for(m) for m in MEASURE_ORDER])


def split_reports(stacked: DataFrame) -> dict[str, DataFrame]:
    """Each report's own table (its keys and measures) from stacked output."""
    out = {}
    for name, (keys, measures) in REPORTS.items():
        out[name] = stacked.filter(F.col("report") == F.lit(name)).select(*keys, *measures)
    return out


def stack_reports(tables: dict[str, DataFrame]) -> DataFrame:
    """Stack report tables into the ``report``-plus-all-columns layout."""
    frames = []
    for name, df in tables.items():
        cols = [F.lit(name).alias("report")]
        cols += [F.col(d).cast("string").alias(d) if d in df.columns else F.lit(None).cast("string").alias(d) for d in DIMENSIONS]
        for m in MEASURE_ORDER:
            kind = "bigint" if m == "Total_Customers" else "double"
            cols.append(F.col(m).cast(kind).alias(m) if m in df.columns else F.lit(None).cast(kind).alias(m))
        frames.append(df.select(*cols))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def reconcile_reports(stacked: DataFrame, staged_rows: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Per report: groups, customers and revenue, checked against the staged rows."""
    staged_count = staged_rows.select(F.count(F.lit(1))).scalar()
    staged_revenue = staged_rows.select(F.sum(parse_double("TotalCharges")).cast("double")).scalar()
    per = stacked.groupBy("report").agg(
        F.count(F.lit(1)).alias("groups"),
        F.sum("Total_Customers").alias("customers"),
        F.sum("Total_Revenue").alias("revenue"),
    )
    revenue_ok = (F.col("revenue").isNull() & staged_revenue.isNull()) | (
        F.abs(F.col("revenue") - staged_revenue) <= F.lit(rel_tol) * F.abs(staged_revenue)
    )
    return per.select(
        "report",
        "groups",
        "customers",
        "revenue",
        staged_count.alias("staged_rows"),
        F.coalesce((F.col("customers") == staged_count) & revenue_ok, F.lit(False)).alias("balanced"),
    )


def cast_charges(df: DataFrame) -> DataFrame:
    """TotalCharges and MonthlyCharges read as double; unreadable text becomes NULL."""
    return df.withColumns({"TotalCharges": parse_double("TotalCharges"), "MonthlyCharges": parse_double("MonthlyCharges")})


def cast_tenure_age(df: DataFrame) -> DataFrame:
    """Tenure and Age read as int, truncated toward zero; unreadable text becomes NULL."""
    return df.withColumns({"Tenure": parse_int("Tenure"), "Age": parse_int("Age")})
