"""History views of the customer change feed.

A *change* is one ``seq_no``: re-sent and repeated lines carry the same
record and count once. A customer is a distinct ``CustomerID`` text (exact
comparison); lines without an ID are left out. A customer's versions are
ordered by ``changed_at`` then ``seq_no``, whatever order the files arrived
in.

The feed is heavily skewed (one account holds about a tenth of all lines), so
nothing here groups a whole customer into one task: per-customer counts use
aggregations with a map-side partial step, and version ordering uses the
range-partitioned neighbour walk of :mod:`churnlens.operators.sequences`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.cleaning import is_missing, pseudonymize_id, sha256_hex
from churnlens.functions.dates import utc_month
from churnlens.functions.parsing import parse_double
from churnlens.operators.sequences import with_neighbors, with_next_event
from churnlens.schema import CHURNED, RETAINED

# Sort key of delivery for files missing from the manifest: after every listed file.
_UNLISTED_DELIVERY = 2**63 - 1


def distinct_changes(updates: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One line per ``seq_no`` among lines with a non-missing customer ID.

    Copies of a change are expected to agree; should they not, the copy from
    the smallest file name is kept, so the choice never depends on row order.
    ``columns`` limits the carried columns (besides ``seq_no`` and
    ``file_name``) to those the caller needs, which shrinks the per-change
    records the aggregation sorts; lines within one file are copies, so the
    chosen copy is the same whatever columns are carried.
    """
    lines = updates.filter(~is_missing("CustomerID"))
    rest = list(columns) if columns is not None else [c for c in lines.columns if c not in ("seq_no", "file_name")]
    first = F.min(F.struct("file_name", *rest)).alias("_c")
    return lines.groupBy("seq_no").agg(first).select("seq_no", "_c.*")


def customer_version_history(updates: DataFrame) -> DataFrame:
    """Every version of every customer with its validity interval.

    ``valid_to`` is the next version's ``valid_from`` (NULL for the latest),
    ``is_current`` marks the latest. Customer IDs are returned as digests.
    """
    carried = ["CustomerID", "changed_at", "Churn", "ContractType", "Tenure", "MonthlyCharges"]
    versions = distinct_changes(updates, carried).select(
        "CustomerID",
        "seq_no",
        F.unix_micros("changed_at").alias("_at"),
        "Churn",
        "ContractType",
        "Tenure",
        "MonthlyCharges",
    )
    linked = with_neighbors(versions, "CustomerID", ["_at", "seq_no"], next_cols=["_at"])
    return linked.select(
        sha256_hex("CustomerID").alias("CustomerID"),
        "seq_no",
        F.timestamp_micros("_at").alias("valid_from"),
        F.timestamp_micros("next__at").alias("valid_to"),
        (~F.col("has_next")).alias("is_current"),
        "Churn",
        "ContractType",
        "Tenure",
        "MonthlyCharges",
    )


def churn_transitions_monthly(updates: DataFrame) -> DataFrame:
    """Per UTC month: versions that turned ``No`` to ``Yes`` (churned), ``Yes`` to ``No``
    (won back), and distinct customers with a version in the month."""
    versions = distinct_changes(updates, ["CustomerID", "changed_at", "Churn"]).select(
        "CustomerID", "seq_no", F.unix_micros("changed_at").alias("_at"), "changed_at", "Churn"
    )
    linked = with_neighbors(versions, "CustomerID", ["_at", "seq_no"], prev_cols=["Churn"])
    churned = F.col("has_prev") & (F.col("prev_Churn") == RETAINED) & (F.col("Churn") == CHURNED)
    won_back = F.col("has_prev") & (F.col("prev_Churn") == CHURNED) & (F.col("Churn") == RETAINED)
    return linked.groupBy(utc_month("changed_at").alias("month")).agg(
        F.count_if(F.coalesce(churned, F.lit(False))).alias("churned"),
        F.count_if(F.coalesce(won_back, F.lit(False))).alias("won_back"),
        F.count_distinct("CustomerID").alias("customers"),
    )


def changes_per_customer(updates: DataFrame) -> DataFrame:
    """Distinct changes and first/last change time per customer ID text.

    The distinct count is planned as an aggregation by (customer, seq_no)
    followed by partial counts, so a hot customer is spread by ``seq_no``.
    """
    lines = updates.filter(~is_missing("CustomerID"))
    return lines.groupBy("CustomerID").agg(
        F.count_distinct("seq_no").alias("changes"),
        F.min("changed_at").alias("first_change"),
        F.max("changed_at").alias("last_change"),
    )


def most_updated_customers(updates: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` customers with most distinct changes; ties by ID digest."""
    per = changes_per_customer(updates).select(
        sha256_hex("CustomerID").alias("CustomerID"), "changes", "first_change", "last_change"
    )
    top = per.orderBy(F.col("changes").desc(), F.col("CustomerID").asc()).limit(k)
    # At most k rows remain, so a window over all of them is cheap.
    rank = F.row_number().over(Window.orderBy(F.col("changes").desc(), F.col("CustomerID").asc()))
    return top.select(rank.cast("int").alias("rank"), "CustomerID", "changes", "first_change", "last_change")


def update_count_distribution(updates: DataFrame) -> DataFrame:
    """How many customers have exactly n distinct changes, for each n that occurs."""
    per = changes_per_customer(updates)
    dist = per.groupBy("changes").agg(F.count(F.lit(1)).alias("customers"))
    # One row per distinct change count: a small table, so a global window is cheap.
    total = F.sum("customers").over(Window.partitionBy())
    return dist.select("changes", "customers", (F.col("customers") / total).alias("share"))


def resent_changes(updates: DataFrame) -> DataFrame:
    """Changes (``seq_no``) found on more than one line, with their files."""
    grouped = updates.groupBy("seq_no").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("file_name").alias("files"),
        F.min("file_name").alias("first_file"),
        F.max("file_name").alias("last_file"),
        F.min("CustomerID").alias("_id"),
    )
    return grouped.filter(F.col("lines") > 1).select(
        "seq_no", "lines", "files", "first_file", "last_file", pseudonymize_id("_id").alias("CustomerID")
    )


def out_of_order_updates(updates: DataFrame, manifest: DataFrame) -> DataFrame:
    """Lines delivered after a newer version of the same customer had been delivered.

    Delivery time is the file's manifest ``delivered_at``; unlisted files count
    as delivered after every listed file, together. Per (customer, file) the
    newest change is computed first (partial aggregation), then a running
    maximum over the customer's files in delivery order finds the newest
    change delivered strictly earlier. A customer has at most one row per
    file there, so the window is bounded by the number of files.
    """
    delivery = manifest.select("file_name", F.unix_micros("delivered_at").alias("_d"))
    lines = (
        updates.filter(~is_missing("CustomerID"))
        .select("file_name", "seq_no", "CustomerID", "changed_at")
        .join(delivery, "file_name", "left")
        .withColumn("_d", F.coalesce(F.col("_d"), F.lit(_UNLISTED_DELIVERY)))
        .withColumn("_k", F.struct("changed_at", "seq_no"))
    )
    per_file = lines.groupBy("CustomerID", "file_name", "_d").agg(F.max("_k").alias("_file_max"))
    earlier = Window.partitionBy("CustomerID").orderBy("_d").rangeBetween(Window.unboundedPreceding, -1)
    per_file = per_file.withColumn("_earlier_max", F.max("_file_max").over(earlier)).select(
        "CustomerID", "file_name", "_earlier_max"
    )
    flagged = lines.join(per_file, ["CustomerID", "file_name"]).filter(F.col("_earlier_max") > F.col("_k"))
    return flagged.select(
        "file_name",
        "seq_no",
        sha256_hex("CustomerID").alias("CustomerID"),
        "changed_at",
        F.col("_earlier_max.changed_at").alias("newer_changed_at"),
    ).dropDuplicates(["file_name", "seq_no"])


def _money_or_zero(col: str):
    """A monthly charge as a double; unreadable charges count as 0."""
    return F.coalesce(parse_double(col), F.lit(0.0))


def churned_revenue_monthly(updates: DataFrame) -> DataFrame:
    """Monthly charges lost to churn and regained by win-backs, per UTC month.

    A churn is a version with ``Churn`` exactly ``Yes`` after one with ``No``;
    the revenue lost is the monthly charge of that previous (retained)
    version. A win-back is ``No`` after ``Yes``; the revenue regained is the
    win-back version's monthly charge. Unreadable charges count as 0. One row
    per month with at least one version.
    """
    versions = distinct_changes(updates, ["CustomerID", "changed_at", "Churn", "MonthlyCharges"]).select(
        "CustomerID", "seq_no", F.unix_micros("changed_at").alias("_at"), "changed_at", "Churn", "MonthlyCharges"
    )
    linked = with_neighbors(versions, "CustomerID", ["_at", "seq_no"], prev_cols=["Churn", "MonthlyCharges"])
    churned = F.coalesce(
        F.col("has_prev") & (F.col("prev_Churn") == RETAINED) & (F.col("Churn") == CHURNED), F.lit(False)
    )
    won_back = F.coalesce(
        F.col("has_prev") & (F.col("prev_Churn") == CHURNED) & (F.col("Churn") == RETAINED), F.lit(False)
    )
    grouped = linked.groupBy(utc_month("changed_at").alias("month")).agg(
        F.count_if(churned).alias("churned"),
        F.sum(F.when(churned, _money_or_zero("prev_MonthlyCharges")).otherwise(F.lit(0.0))).alias("_lost"),
        F.count_if(won_back).alias("won_back"),
        F.sum(F.when(won_back, _money_or_zero("MonthlyCharges")).otherwise(F.lit(0.0))).alias("_regained"),
    )
    return grouped.select(
        "month",
        "churned",
        F.col("_lost").cast("double").alias("lost_monthly_revenue"),
        "won_back",
        F.col("_regained").cast("double").alias("regained_monthly_revenue"),
    )


def delivery_lag_distribution(updates: DataFrame, manifest: DataFrame) -> DataFrame:
    """Lines and distinct changes per source system and whole days between change and delivery.

    Only lines of files listed in the manifest have a delivery time. The lag
    is the floor of (delivered_at - changed_at) in days; a growing tail marks
    a source system that delivers late.
    """
    delivery = manifest.select("file_name", "source_system", F.unix_micros("delivered_at").alias("_d"))
    lines = updates.select("file_name", "seq_no", F.unix_micros("changed_at").alias("_c")).join(delivery, "file_name")
    lag = F.floor((F.col("_d") - F.col("_c")) / F.lit(86_400_000_000)).cast("int").alias("lag_days")
    return lines.groupBy("source_system", lag).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("seq_no").alias("changes")
    )


def churn_after_price_change(updates: DataFrame, days: int = 90) -> DataFrame:
    """Customers whose monthly charge rose, fell or stayed the same, and how many of them left within ``days``.

    A version counts when it and the customer's version before it are both retained
    and have readable charges, and when the feed goes on for ``days`` after it. A
    customer can count under several kinds of change, once in each.
    """
    span = days * 86_400_000_000
    versions = distinct_changes(updates, ["CustomerID", "changed_at", "Churn", "MonthlyCharges"]).select(
        "CustomerID", "seq_no", F.unix_micros("changed_at").alias("_at"), "Churn", parse_double("MonthlyCharges").alias("_charge")
    )
    linked = with_neighbors(versions, "CustomerID", ["_at", "seq_no"], prev_cols=["Churn", "_charge"])
    followed = with_next_event(linked, "CustomerID", ["_at", "seq_no"], F.col("Churn") == CHURNED, ["_at"])
    newest = updates.select(F.unix_micros(F.max("changed_at"))).scalar()
    rise = F.col("_charge") - F.col("prev__charge")
    kind = F.when(rise > 0, "rise").when(rise < 0, "fall").when(rise == 0, "same")
    per_customer = (
        followed.where((F.col("Churn") == RETAINED) & (F.col("prev_Churn") == RETAINED) & (F.col("_at") + span <= newest) & kind.isNotNull())
        .groupBy(kind.alias("price_change"), "CustomerID")
        .agg(F.max(F.coalesce(F.col("event__at") <= F.col("_at") + span, F.lit(False))).alias("_left"))
    )
    counts = per_customer.groupBy("price_change").agg(F.count(F.lit(1)).alias("customers"), F.count_if("_left").alias("churned"))
    return counts.withColumn("churn_share", F.col("churned") / F.col("customers"))
