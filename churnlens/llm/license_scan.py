"""Find license notices in texts by MinHash bands over overlapping windows.

A template is looked for in windows of its own length, a quarter apart. Each band
has its own order of shingles; a window and a template collide in a band when
their first shingle is the same. As that shingle must be in the window, bands are
joined on it, and only windows around such a match are examined. A full copy is
within an eighth of some window, so their similarity is at least 7/9 and one of
16 bands collides with a chance of 1 - (2/9)**16. With a fifth of the shingles
changed it is still above 0.9999. Collisions are then verified by the exact share
of the template's shingles found there. Versions of one license share most of
their wording; where matches overlap, the one with the most shingles counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.shingle_join import BROADCAST_BYTES, match_shingles, shingle_at, split_text

#: Upper estimate of a broadcast row: a template's shingles and the hash table's overhead.
TEMPLATE_BYTES = 4000


def _in_band(shingle: Column, band: Column) -> Column:
    return F.xxhash64(shingle, band)


def _shingles(words: str, size: int) -> Column:
    """Hashes of all shingles; of a shorter text none."""
    last = F.size(words) - size
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: shingle_at(words, i, size))).otherwise(F.array().cast("array<bigint>"))


def _banded_templates(templates: DataFrame, size: int, bands: int) -> DataFrame:
    """Each template's shingles, with those that come first in some band and the bands in which they do."""
    known = templates.withColumn("words", split_text(F.col("text"))).select("license", F.array_distinct(_shingles("words", size)).alias("wanted")).distinct()
    each = known.where(F.size("wanted") > 0).withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(bands)))).withColumn("x", F.explode("wanted"))
    first = each.groupBy("license", "band", "wanted").agg(F.min_by("x", _in_band(F.col("x"), F.col("band"))).alias("shingle"))
    return first.groupBy("license", "wanted", "shingle").agg(F.collect_set("band").alias("bands"))


def _matches(docs: DataFrame, templates: DataFrame, size: int, bands: int, percent: int, whole_below: int, broadcast_bytes: int) -> DataFrame:
    """Verified matches: the share and number of the template's shingles, and the words ``start`` to ``end`` that hold them."""
    first = _banded_templates(templates, size, bands)
    length, at = F.size("wanted"), F.col("at")
    stride = F.ceil(length / 4).cast("int")
    found = (
        match_shingles(docs, first, [size], TEMPLATE_BYTES, broadcast_bytes)
        .where("wanted IS NOT NULL")
        .withColumn("base", F.greatest(at - 2 * length, F.lit(0)))
        .withColumn("near", F.slice("words", F.col("base") + 1, 4 * length + size))
        .drop("words")
        .withColumn("hashes", _shingles("near", size))
    )
    lowest = F.floor(F.greatest(at - length + stride, F.lit(0)) / stride).cast("int") * stride
    windows = found.withColumn("from", F.explode(F.sequence(lowest, F.floor(at / stride).cast("int") * stride, stride)))
    own = F.slice("hashes", F.greatest(F.col("from") - F.col("base"), F.lit(0)) + 1, length)
    collide = F.exists("bands", lambda band: F.array_min(F.transform(own, lambda x: _in_band(x, band))) == _in_band(F.col("shingle"), band))
    low = F.greatest(F.col("from") - stride, F.col("base"))
    around = F.slice("hashes", low - F.col("base") + 1, F.col("from") - low + length + stride)
    n = F.size(F.array_intersect("wanted", "around"))
    places = F.filter(F.sequence(F.lit(0), F.size("around") - 1), lambda i: F.array_contains("wanted", F.get("around", i)))
    return (
        windows.where(collide)
        .select("doc_id", "text_key", "license", "wanted", low.alias("low"), around.alias("around"))
        .withColumn("n", n)
        .where((F.col("n") * 100 >= length * percent) & ((F.col("n") == length) | (length >= whole_below)))
        .withColumn("places", places)
        .select(
            "doc_id", "text_key", "license", "n", (F.col("n") / length).alias("containment"),
            (F.col("low") + F.array_min("places")).alias("start"), (F.col("low") + F.array_max("places") + size - 1).alias("end"),
        )
        .distinct()
    )


def scan_licenses(
    docs: DataFrame, templates: DataFrame, size: int = 5, bands: int = 16, percent: int = 80, whole_below: int = 10, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """License notices in each document: ``doc_id``, ``license``, ``containment`` (0 to 1) and ``at_word``.

    ``templates`` has ``license`` and ``text``; a license may have several texts.
    Words are runs of letters and digits, compared without case. A notice is found
    where at least ``percent`` hundredths of a template's distinct ``size``-word
    shingles occur in a window and a quarter of its length on either side. Templates
    with fewer than ``whole_below`` shingles must be there in full, as one word can
    tell their versions apart. Of matches that share words, the one with the most
    shingles counts, then the fuller one; equal ones all do. One row for each
    document and license with its best match (of equal ones the first). Null and
    shorter texts hold none; templates under ``size`` words are ignored. Different
    texts under one ID are judged apart and listed under that ID.
    """
    matches = _matches(docs, templates, size, bands, percent, whole_below, broadcast_bytes)
    word = Window.partitionBy("doc_id", "text_key", "word").orderBy(F.desc("n"), F.desc("containment"))
    best = matches.withColumn("word", F.explode(F.sequence("start", "end"))).withColumn("rank", F.rank().over(word)).where("rank = 1")
    return (
        best.groupBy("doc_id", "license")
        .agg(F.max(F.struct("containment", (-F.col("start")).alias("place"))).alias("best"))
        .select("doc_id", "license", "best.containment", (-F.col("best.place")).alias("at_word"))
    )
