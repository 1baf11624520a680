"""Segment analytics over staged (or raw) customer lines.

Every function is a declarative DataFrame plan: one scan, built-in
expressions, and aggregations whose partial step runs before the shuffle.
Where several groupings are needed, lines are first reduced to the finest
combination of keys and the coarser results are derived from that small
table, so the input is never multiplied by the number of groupings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.buckets import tenure_bucket
from churnlens.functions.cleaning import is_missing, sha256_hex, unknown_digest
from churnlens.functions.masking import contains_email, contains_phone, mask_pii
from churnlens.functions.parsing import parse_double, parse_int, trim_ws
from churnlens.schema import CHURNED

SEGMENT_DIMENSIONS = ["ContractType", "InternetService", "TechSupport", "Gender", "Tenure_Bucket"]


def _is_churned():
    return F.coalesce(F.col("Churn") == F.lit(CHURNED), F.lit(False))


def churn_rate_by_segment(staged: DataFrame, dimensions: list[str] | None = None) -> DataFrame:
    """Customers, churned customers and churn rate for every value of each dimension.

    Churned means ``Churn`` is exactly ``Yes``.
    """
    dims = list(dimensions or SEGMENT_DIMENSIONS)
    typed = staged.withColumn("Tenure_Bucket", tenure_bucket(parse_int("Tenure")))
    fine = typed.groupBy(*dims).agg(F.count(F.lit(1)).alias("customers"), F.count_if(_is_churned()).alias("churned"))
    long = fine.select(*[F.col(d).cast("string").alias(d) for d in dims], "customers", "churned").unpivot(
        ["customers", "churned"], dims, "dimension", "value"
    )
    out = long.groupBy("dimension", "value").agg(F.sum("customers").alias("customers"), F.sum("churned").alias("churned"))
    return out.withColumn("churn_rate", F.col("churned") / F.col("customers"))


def revenue_at_risk(staged: DataFrame) -> DataFrame:
    """Monthly revenue per contract type, the part held by churned customers and its share."""
    monthly = parse_double("MonthlyCharges")
    grouped = staged.groupBy("ContractType").agg(
        F.coalesce(F.sum(monthly), F.lit(0)).alias("_total"),
        F.coalesce(F.sum(F.when(_is_churned(), monthly)), F.lit(0)).alias("_churned"),
    )
    total, churned = F.col("_total").cast("double"), F.col("_churned").cast("double")
    return grouped.select(
        "ContractType",
        total.alias("monthly_total"),
        churned.alias("churned_monthly"),
        F.when(total != 0, churned / total).alias("churned_share"),
    )


# Internet service values given their own crosstab column, in column order.
INTERNET_COLUMNS = [("fiber_optic", "Fiber Optic"), ("dsl", "DSL"), ("no_internet", "None")]


def contract_internet_crosstab(raw: DataFrame) -> DataFrame:
    """Line counts per contract type, one column per internet service plus ``other`` and ``total``.

    Conditional counts in one aggregation: no pivot pass to discover values.
    """
    service = F.col("InternetService")
    known = [v for _, v in INTERNET_COLUMNS]
    aggs = [F.count_if(service == F.lit(v)).alias(name) for name, v in INTERNET_COLUMNS]
    aggs.append(F.count_if(service.isNull() | ~service.isin(*known)).alias("other"))
    aggs.append(F.count(F.lit(1)).alias("total"))
    return raw.groupBy("ContractType").agg(*aggs)


def revenue_rollup(staged: DataFrame) -> DataFrame:
    """Customers and revenue per (contract type, internet service), per contract type and overall.

    ``level`` is ``detail``, ``contract`` or ``total``; it tells a subtotal's
    rolled-up NULL from a real NULL key.
    """
    fine = staged.groupBy("ContractType", "InternetService").agg(
        F.count(F.lit(1)).alias("n"), F.sum(parse_double("TotalCharges")).alias("revenue")
    )
    rolled = fine.rollup("ContractType", "InternetService").agg(
        F.sum("n").alias("Total_Customers"), F.sum("revenue").alias("revenue"), F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, "detail").when(F.col("_gid") == 1, "contract").otherwise("total")
    return rolled.select(
        level.alias("level"),
        "ContractType",
        "InternetService",
        F.col("Total_Customers").cast("bigint").alias("Total_Customers"),
        F.col("revenue").cast("double").alias("Total_Revenue"),
    )


def top_customers_by_revenue(staged: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-billed distinct lines per contract type.

    Order: TotalCharges descending, then the ID digest, then the monthly
    charge text (NULL first). Exact duplicate lines count once. The ranking
    uses ``dense_rank`` over all columns, which Spark limits per partition
    before the shuffle (window group limit), so only about ``k`` rows per
    contract type and partition move, however large a contract type is.
    """
    total = parse_double("TotalCharges")
    rows = staged.withColumn("_total", total).filter(
        F.col("_total").isNotNull() & (F.col("CustomerID") != unknown_digest())
    )
    order = [F.col("_total").desc(), F.col("CustomerID").asc(), F.col("MonthlyCharges").asc_nulls_first()]
    rest = [F.col(c).asc_nulls_first() for c in staged.columns if c not in ("ContractType", "CustomerID", "MonthlyCharges")]
    w = Window.partitionBy("ContractType").orderBy(*order, *rest)
    ranked = rows.withColumn("rank", F.dense_rank().over(w)).filter(F.col("rank") <= k)
    return ranked.select(
        "ContractType",
        F.col("rank").cast("int").alias("rank"),
        "CustomerID",
        F.col("_total").alias("TotalCharges"),
        "Churn",
    ).dropDuplicates(["ContractType", "rank"])


def charge_mismatch(staged: DataFrame, threshold: float = 0.2) -> DataFrame:
    """Lines whose total charges differ from monthly charge times tenure by more than ``threshold``."""
    lines = staged.select(
        "CustomerID",
        parse_int("Tenure").alias("Tenure"),
        parse_double("MonthlyCharges").alias("MonthlyCharges"),
        parse_double("TotalCharges").alias("TotalCharges"),
    )
    valid = lines.filter(
        F.col("Tenure").isNotNull()
        & F.col("MonthlyCharges").isNotNull()
        & F.col("TotalCharges").isNotNull()
        & (F.col("Tenure") > 0)
        & (F.col("MonthlyCharges") > 0)
    )
    ratio = F.col("TotalCharges") / (F.col("MonthlyCharges") * F.col("Tenure"))
    with_ratio = valid.withColumn("ratio", ratio)
    return with_ratio.filter((F.col("ratio") < F.lit(1 - threshold)) | (F.col("ratio") > F.lit(1 + threshold)))


def monthly_charge_histogram(raw: DataFrame, width: float = 10.0) -> DataFrame:
    """Lines per monthly-charge bin of ``width`` and churn status; unreadable charges left out."""
    charge = parse_double("MonthlyCharges")
    bins = raw.select((F.floor(charge / F.lit(width)) * F.lit(width)).cast("double").alias("bin_start"), "Churn")
    return bins.filter(F.col("bin_start").isNotNull()).groupBy("bin_start", "Churn").agg(F.count(F.lit(1)).alias("lines"))


def tenure_distribution(raw: DataFrame) -> DataFrame:
    """Lines per tenure month (NULL when unreadable) and churn status."""
    return raw.groupBy(parse_int("Tenure").alias("Tenure"), "Churn").agg(F.count(F.lit(1)).alias("lines"))


def shared_email_customers(raw: DataFrame) -> DataFrame:
    """Normalized e-mail addresses used by at least two customer IDs, as digests."""
    lines = raw.filter(F.col("Email").isNotNull() & ~is_missing("CustomerID"))
    normalized = lines.select(F.lower(trim_ws("Email")).alias("_email"), "CustomerID")
    grouped = normalized.groupBy("_email").agg(
        F.count_distinct("CustomerID").alias("customers"), F.count(F.lit(1)).alias("lines")
    )
    return grouped.filter(F.col("customers") >= 2).select(
        sha256_hex("_email").alias("email_key"), "customers", "lines"
    )


def notes_pii_scan(staged: DataFrame) -> DataFrame:
    """Lines whose notes hold an e-mail address or phone number, with masked notes."""
    flagged = staged.select(
        "CustomerID",
        contains_email("Notes").alias("has_email"),
        contains_phone("Notes").alias("has_phone"),
        mask_pii(F.col("Notes")).alias("masked_notes"),
    )
    return flagged.filter(F.col("has_email") | F.col("has_phone"))


def mask_notes(staged: DataFrame) -> DataFrame:
    """Staged lines with addresses and phone numbers in ``Notes`` masked in place."""
    return staged.withColumn("Notes", mask_pii(F.col("Notes")))
