"""Approximate statistics that stay cheap on very large feeds.

* Distinct customers per day: HyperLogLog++ sketches merged across partitions.
* Charge quantiles: Greenwald-Khanna summaries (``percentile_approx``).
* Heavy updaters: counts with a partial step in each task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.cleaning import is_missing, sha256_hex
from churnlens.functions.dates import utc_day
from churnlens.functions.parsing import parse_double


def approx_distinct_customers_daily(updates: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customer IDs per UTC day of change (relative std. error ``rsd``).

    A day whose lines all lack an ID has 0 customers.
    """
    known = F.when(~is_missing("CustomerID"), F.col("CustomerID"))
    return updates.groupBy(utc_day("changed_at").alias("day")).agg(
        F.approx_count_distinct(known, rsd).alias("customers")
    )


def approx_charge_quantiles(
    raw: DataFrame,
    fractions: tuple[float, ...] = (0.25, 0.5, 0.75, 0.95),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate monthly-charge quantiles per contract type.

    Each result is a charge from the group whose rank is within ``n/accuracy``
    of the target; with the default accuracy, groups of up to a few thousand
    charges get exact values.
    """
    charge = parse_double("MonthlyCharges")
    grouped = (
        raw.select("ContractType", charge.alias("_c"))
        .filter(F.col("_c").isNotNull())
        .groupBy("ContractType")
        .agg(F.percentile_approx("_c", list(fractions), accuracy).alias("_q"))
    )
    names = [f"q{round(f * 100)}" for f in fractions]
    return grouped.select("ContractType", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_heavy_updaters(updates: DataFrame, support: float = 0.01) -> DataFrame:
    """Customers holding at least ``support`` of all feed lines, with their exact line counts.

    Counting adds up within each task first, so a heavy customer costs one row a task.
    """
    counted = updates.filter(~is_missing("CustomerID")).groupBy("CustomerID").agg(F.count(F.lit(1)).alias("lines"))
    total = updates.select(F.count(F.lit(1))).scalar()
    return counted.filter(F.col("lines") >= F.lit(support) * total).select(
        sha256_hex("CustomerID").alias("CustomerID"), "lines"
    )
