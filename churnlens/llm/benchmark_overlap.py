"""Find benchmark passages in documents by a prefix-filtered join on rare shingles.

An item occurs where all words of one of its windows occur in order, so every
shingle of the window is necessary and its rarest one is a sufficient join
prefix. Shingles are ranked by their count in all documents; a window with a
shingle that no document has is dropped. A match fixes where the window must
start in the document: it has to fit there (position and length bounds), and is
then compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.shingle_join import BROADCAST_BYTES, match_shingles, shingle_at, split_text, text_shingles
from churnlens.llm.sizes import broadcast_if_small
from churnlens.llm.url_rules import LOWER, UPPER

#: Upper estimate of a broadcast row: a window of words, its items and the hash table's overhead.
WINDOW_BYTES = 600


def _passage(words: Column | str) -> Column:
    """Words in one string, A-Z lower-cased. No lambda: the comparison stays in generated code, before rows are copied."""
    return F.translate(F.array_join(words, " "), UPPER, LOWER)


def _item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Each distinct window of ``window`` words with its items; a shorter item is one window."""
    n = F.size("words")
    return (
        benchmark.select(F.col("item_id").cast("string"), split_text(F.col("text")).alias("words"))
        .where(n > 0)
        .select("item_id", F.explode(F.transform(F.sequence(F.lit(1), F.greatest(n - window + 1, F.lit(1))), lambda i: F.slice("words", i, window))).alias("window"))
        .groupBy(_passage("window").alias("passage"))
        .agg(F.collect_set("item_id").alias("items"))
        .withColumn("window", F.split("passage", " "))
    )


def _rarest_shingles(docs: DataFrame, windows: DataFrame, size: int, sizes: list[int], broadcast_bytes: int) -> DataFrame:
    """Each window that may occur, with its rarest shingle and that shingle's offset."""
    last = F.greatest(F.size("window") - size, F.lit(0))
    shingles = windows.select("*", F.explode(F.sequence(F.lit(0), last)).alias("offset"))
    shingles = shingles.withColumn("shingle", shingle_at("window", F.col("offset"), size)).checkpoint()
    wanted = broadcast_if_small(shingles.select("shingle").distinct(), 64, broadcast_bytes)
    counts = text_shingles(docs.select("text"), sizes).select("shingle").join(wanted, "shingle").groupBy("shingle").count()
    return (
        shingles.join(counts, "shingle")
        .groupBy("passage", "items")
        .agg(F.first(F.size("window")).alias("length"), F.min(F.struct("count", "shingle", "offset")).alias("rarest"), F.count(F.lit(1)).alias("found"))
        .where(F.col("found") == F.greatest(F.col("length") - size, F.lit(0)) + 1)
        .select("passage", "length", "items", "rarest.shingle", "rarest.offset")
        .checkpoint()
    )


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, shingle: int = 3, percent: int = 5, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """How much of each document is covered by benchmark passages.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``. A passage is ``window`` consecutive words of an item, or a whole
    shorter item. Shingles have ``shingle`` words, or all words of a shorter
    item. Windows of up to ``broadcast_bytes`` are sent to the texts, more are joined
    on shingles. One row per document: ``doc_id``, ``n_words``, ``n_hit`` (words inside
    any occurrence), ``items`` (their IDs as sorted strings) and ``contaminated``
    (hit, and at least ``percent`` of the words are). Null or wordless texts have
    no words and no hits; an item without an ID covers words but is not listed.
    Rows that repeat both ID and text count as one document.
    """
    docs = docs.select("doc_id", "text")
    windows = _item_windows(benchmark, window).checkpoint()
    sizes = sorted(r[0] for r in windows.select(F.least(F.size("window"), F.lit(shingle))).distinct().collect()) or [shingle]
    rarest = _rarest_shingles(docs, windows, shingle, sizes, broadcast_bytes)

    start, n, n_words = F.col("at") - F.col("offset"), F.col("length"), F.size("words")
    fits = F.col("passage").isNotNull() & (start >= 0) & (start + n <= n_words)
    hit = F.when(fits, _passage(F.slice("words", start + 1, n)) == F.col("passage")).otherwise(False)
    key = ["doc_id", "text_key"]
    found = (
        match_shingles(docs, rarest, sizes, WINDOW_BYTES, broadcast_bytes)
        .where(hit | F.col("first"))  # a text's first row also counts its words
        .select(*key, n_words.alias("n_words"), F.when(hit, start).alias("start"), F.when(hit, start + n).alias("end"), F.when(hit, F.col("items")).alias("items"))
    )
    in_order = Window.partitionBy(*key).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest(F.coalesce(F.max("end").over(in_order), F.lit(0)), F.col("start"))
    n_hit = F.col("n_hit")
    return (
        found.withColumn("fresh", F.greatest(F.col("end") - covered, F.lit(0)))
        .groupBy(*key)
        .agg(
            F.max("n_words").cast("long").alias("n_words"),
            F.coalesce(F.sum(F.when(F.col("end").isNotNull(), F.col("fresh"))), F.lit(0)).alias("n_hit"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        )
        .select("doc_id", "n_words", "n_hit", "items", ((n_hit > 0) & (n_hit * 100 >= F.col("n_words") * percent)).alias("contaminated"))
    )
