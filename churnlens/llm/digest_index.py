"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. New documents are
deduplicated among themselves, then against the index by a sort-merge join that
reads the index bucket by bucket without shuffling it, and their new digests
are appended. Texts themselves are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A run of ASCII white space that is not already one space.
UNEVEN_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with each run of white space as one space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), UNEVEN_SPACE, " "), 256)


def open_index(spark: SparkSession, name: str, path: str, buckets: int = 64) -> str:
    """Register the index stored at ``path`` as table ``name``, creating it when it is new.

    ``buckets`` must stay the same for one index; choose it so that a bucket fits a task.
    """
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS `{name}` (text_sha256 STRING, keep_id BIGINT) USING parquet"
        f" CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {int(buckets)} BUCKETS LOCATION '{path}'"
    )
    return name


def add_documents(docs: DataFrame, index: str, buckets: int = 64) -> DataFrame:
    """Deduplicate ``docs`` (``doc_id``, ``text``) against ``index`` and themselves; append what is new.

    One row per input row: ``doc_id``, ``keep_id`` (the document that stays: the
    indexed one, else the smallest new ID), ``group_size`` (equal texts in
    ``docs``), ``kept`` and ``text_sha256``. Null and empty texts are equal to
    each other. Rows that repeat a kept ID with the same text all stay; a null ID
    stays only if its text has no other. Adding the same documents again appends
    nothing and returns the same rows.
    """
    spark = docs.sparkSession
    digests = docs.select(F.col("doc_id").cast("long"), text_digest(F.col("text")).alias("text_sha256")).checkpoint()
    groups = digests.groupBy("text_sha256").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    new = groups.drop("group_size").join(spark.table(index).hint("merge"), "text_sha256", "left_anti")
    (
        new.repartition(buckets, "text_sha256").write.mode("append").format("parquet")
        .bucketBy(buckets, "text_sha256").sortBy("text_sha256").saveAsTable(index)
    )
    winners = groups.drop("keep_id").join(spark.table(index).hint("merge"), "text_sha256")
    return digests.join(winners, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
