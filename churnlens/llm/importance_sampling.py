"""Draw the documents whose words are distributed most like those of a target.

Features are the runs of one or two neighbouring words, counted in hash buckets.
A bucket's gain says how much commoner it is in the target than in the corpus; a
document's weight is the mean gain of its features. Adding Gumbel noise to the
weights and keeping the highest scores draws documents without replacement, in
proportion to their importance.

Texts are read once: each document's buckets are kept in the shared checkpoint
folder for the second step, which adds up gains.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from churnlens.operators.sequences import number_rows

#: What separates words once A-Z are lower-cased: ASCII characters other than digits and a-z.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORDS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def feature_hashes(words: pre_tokenizers.PreTokenizer, text: str, longest: int) -> tuple[int, list[int]]:
    """Number of words, and the CRC-32 of each run of up to ``longest`` words.

    Words in ``text`` are one space apart, so a run is what lies between its first
    word's start and its last word's end.
    """
    places = [place for _, place in words.pre_tokenize_str(text)]
    starts, ends = [a for a, _ in places], [b for _, b in places]
    if text.isascii():
        data = memoryview(text.encode())
        return len(places), [zlib.crc32(data[a:b]) for n in range(longest) for a, b in zip(starts, ends[n:])]
    return len(places), [zlib.crc32(text[a:b].encode()) for n in range(longest) for a, b in zip(starts, ends[n:])]


def _features(docs: DataFrame, longest: int, buckets: int) -> DataFrame:
    """``doc_id``, ``n_words`` and the bucket of each feature, as packed integers."""
    dtype = np.min_scalar_type(buckets - 1)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = pre_tokenizers.Split(Regex(WORDS), "removed", invert=True)
        for batch in batches:
            texts = pc.replace_substring_regex(pc.ascii_lower(pc.fill_null(batch.column("text"), "")), SEPARATORS, " ")
            found = [feature_hashes(words, text.as_py(), longest) for text in texts]
            packed = [(np.array(x, np.uint32) % buckets).astype(dtype).tobytes() for _, x in found]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_words": pa.array([n for n, _ in found], pa.int64()), "features": pa.array(packed, pa.binary())})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, "doc_id long, n_words long, features binary")


def _histogram(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features fall into each bucket. Each task sends one row for each of its buckets."""
    dtype = np.min_scalar_type(buckets - 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for x in batch.column("features"):
                total += np.bincount(np.frombuffer(x.as_py(), dtype), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch({"bucket": used, "n": total[used]})

    out = np.zeros(buckets, np.int64)
    for bucket, n in features.select("features").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much commoner each bucket is in the target, smoothed by one count a bucket."""
    s_all, t_all = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variate that depends only on the seed and the document's ID."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(uniform)))


def sample_by_importance(
    docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, longest: int = 2, buckets: int = 10_000, seed: int = 7
) -> DataFrame:
    """Draw ``percent`` hundredths of the documents that have ``min_words`` words or more.

    ``docs`` has an integer ``doc_id`` and ``text``, ``target`` has ``text``. A-Z are
    lower-cased; words are runs of digits, letters a-z and characters beyond ASCII.
    One row per input row: ``doc_id``, ``n_features``, ``weight``, ``score`` and
    ``rank`` (1 for the highest score drawn; null for documents not drawn). Equal
    scores go by the smaller ID. Null, empty and wordless texts have no features,
    weight 0 and are drawn only if ``min_words`` is 0. An empty target makes every
    corpus feature a loss, which leaves the draw well defined. The histograms have
    ``buckets`` numbers each and are all that comes to the driver.
    """
    features = _features(docs, longest, buckets).checkpoint()
    goal = _features(target.select(F.lit(None).alias("doc_id"), "text"), longest, buckets)
    gains = bucket_gains(_histogram(features, buckets), _histogram(goal, buckets))
    dtype = np.min_scalar_type(buckets - 1)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [gains[np.frombuffer(x.as_py(), dtype)] for x in batch.column("features")]
            weights = [int(x.sum()) // len(x) if len(x) else 0 for x in own]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_words": batch.column("n_words"),
                "n_features": pa.array([len(x) for x in own], pa.int64()), "weight": pa.array(weights, pa.int64()),
            })

    weighed = features.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
    scored = weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)).checkpoint()
    able = scored.where(F.col("n_words") >= min_words)
    drawn = able.count() * percent // 100
    ranked = number_rows(able, [F.col("score").desc(), F.col("doc_id").asc_nulls_last()], "place").withColumn("rank", F.when(F.col("place") <= drawn, F.col("place")))
    rest = scored.where(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("long"))
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    return ranked.select(columns).unionByName(rest.select(columns))
