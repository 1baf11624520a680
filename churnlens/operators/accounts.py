"""Customer IDs that belong to one account holder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.cleaning import is_missing, sha256_hex
from churnlens.functions.parsing import trim_ws
from churnlens.operators.components import connected_components


def linked_account_groups(lines: DataFrame) -> DataFrame:
    """Group IDs that are spellings of one number or share an e-mail address, directly or through others.

    ``lines`` has ``CustomerID`` and ``Email``. Numbers are compared without
    surrounding white space and leading zeros, addresses without surrounding white
    space and case; what is empty then links nothing, and lines without an ID don't
    count. One row per ID text: ``CustomerID`` (digest), ``group_id`` (the smallest
    digest of its group) and ``group_size``. All IDs with one number or address link
    to the smallest of them, so a very common address adds one link an ID.
    """
    present = lines.where(~is_missing("CustomerID")).select(
        sha256_hex("CustomerID").alias("id"),
        F.regexp_replace(trim_ws("CustomerID"), "^0+", "").alias("number"),
        F.lower(trim_ws("Email")).alias("email"),
    )
    marks = F.array(*[F.struct(F.lit(c).alias("kind"), F.col(c).alias("value")) for c in ("number", "email")])
    known = present.select("id", F.explode(marks).alias("mark")).distinct().checkpoint()
    held = known.where(F.col("mark.value") != "")
    smallest = held.groupBy("mark").agg(F.min("id").alias("first"))
    links = held.join(smallest, "mark").where(F.col("id") != F.col("first")).select("id", "first")
    groups = connected_components(links).select("id", F.col("component").alias("group_id"))
    every = known.select("id").distinct().join(groups, "id", "left").withColumn("group_id", F.coalesce("group_id", "id"))
    sizes = every.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return every.join(sizes, "group_id").select(F.col("id").alias("CustomerID"), "group_id", "group_size")
