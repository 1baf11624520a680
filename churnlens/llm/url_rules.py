"""Allow and block rules for URLs, matched by hashed host-suffix and path-prefix expressions.

Each URL is expanded into every host suffix joined with every path prefix that
could be a rule. Expressions and rules meet in an equi-join on a short hash
prefix, so long rule lists stay small to compare; full digests confirm a match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _keyed(df: DataFrame) -> DataFrame:
    """Digest of host and path; its first four bytes are the join key."""
    digest = F.sha2(F.concat_ws("\n", "rule_host", "rule_path"), 256)
    return df.withColumn("digest", digest).withColumn("short", F.conv(F.substring("digest", 1, 8), 16, 10).cast("long"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The verdict for each page's ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). A
    rule fits its host and all subdomains when the URL's path starts with the
    rule's path. The longest fitting rule wins; of two equal ones, ``block``.
    One row per page: ``page_id``, ``url``, ``host``, ``path``, ``rule`` (host and
    path; null if none fits) and ``verdict`` (``default`` if none fits). A null
    URL, or one without ``://``, has an empty host and path, which no rule fits.
    Only the distinct path lengths of the rules come to the driver.
    """
    rules = _keyed(rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict").dropna())
    lengths = [r[0] for r in rules.select(F.length("rule_path")).distinct().collect()]
    urls = pages.select("url").where(F.col("url").isNotNull()).distinct()
    labels = F.split(url_host(F.col("url")), r"\.")
    path = url_path(F.col("url"))
    expressions = (
        urls.withColumn("path", path)
        .withColumn("labels", labels)
        .select("url", "path", F.explode(F.transform(F.sequence(F.lit(1), F.size("labels")), lambda i: F.array_join(F.slice("labels", i, F.size("labels")), "."))).alias("rule_host"))
        .where("rule_host != ''")
        .withColumn("n", F.explode(F.array(*map(F.lit, lengths)).cast("array<int>")))
        .where(F.length("path") >= F.col("n"))
        .select("url", "rule_host", F.col("path").substr(F.lit(1), F.col("n")).alias("rule_path"))
    )
    keys = _keyed(expressions).select("url", "short", "digest")
    rule = F.concat("rule_host", "rule_path")
    found = (
        keys.join(rules.withColumnRenamed("digest", "rule_digest"), "short")
        .where(F.col("digest") == F.col("rule_digest"))
        .groupBy("url")
        .agg(F.max(F.struct(F.length(rule).alias("length"), F.col("verdict"), rule.alias("rule"))).alias("best"))
    )
    return pages.select("page_id", "url").join(found, "url", "left").select(
        "page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
        F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
