"""Find where known word shingles start in texts, without moving a text once for each of its words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII characters outside words, before A-Z are lower-cased: all but digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Largest table that is broadcast.
BROADCAST_BYTES = 64 << 20


def split_text(text: Column) -> Column:
    """Runs of ASCII letters and digits and any other characters beyond ASCII; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def shingle_at(words: str, at: Column, size: int) -> Column:
    """Hash of ``size`` words from position ``at`` (from 0), or of those left there; case is folded more widely than in words."""
    return F.xxhash64(*(F.lower(F.get(words, at + j)) for j in range(size)))


def text_shingles(docs: DataFrame, sizes: list[int]) -> DataFrame:
    """For each word position ``at`` and each size a ``shingle``; a text without words has one row for each size."""
    words = docs.withColumn("words", split_text(F.col("text"))).drop("text")
    each = words.select("*", F.posexplode_outer("words").alias("at", "word")).drop("word")
    shingles = [shingle_at("words", F.col("at"), size) for size in sizes]
    return each.withColumn("shingle", shingles[0] if len(sizes) == 1 else F.explode(F.array(*shingles)))


def match_shingles(docs: DataFrame, known: DataFrame, sizes: list[int], row_bytes: int, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Each place in ``docs`` where a row of ``known`` has its ``shingle``, with the text's ``words`` and the place's ``at``.

    ``docs`` has ``doc_id`` and ``text``; ``text_key`` is added, as IDs may repeat.
    ``known`` should be cheap to count; a row takes up to ``row_bytes``. Every
    document has rows with ``first`` set, matched or not. A small ``known`` is
    broadcast to the texts. A larger one meets the shingles' hashes alone, and each
    text is then read once more with all places found in it.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    if known.count() * row_bytes <= broadcast_bytes:
        found = text_shingles(docs, sizes).join(F.broadcast(known), "shingle", "left")
        return found.withColumn("first", F.coalesce(F.col("at"), F.lit(0)) == 0)
    place = ["at", *known.columns]
    hashes = text_shingles(docs, sizes).select("doc_id", "text_key", "at", "shingle")
    places = (
        hashes.join(known, "shingle")
        .groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
        .agg(F.collect_set(F.struct(*place)).alias("_places"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
    return (
        docs.join(places, same, "left")
        .select("doc_id", "text_key", split_text(F.col("text")).alias("words"), F.posexplode_outer("_places").alias("_n", "_place"))
        .select("doc_id", "text_key", "words", "_place.*", (F.coalesce(F.col("_n"), F.lit(0)) == 0).alias("first"))
    )
