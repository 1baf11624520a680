"""Named corpus queries: each takes (spark, base_dir) and reads ``<base_dir>/<table>.parquet``."""

from __future__ import annotations

import json
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import benchmark_overlap as overlap
from churnlens.llm import digest_index, importance_sampling, languages, license_scan, line_alignment, ranked_search, repeated_passages, sampled_segmentations, similar_documents, token_counts, token_files, url_rules
from churnlens.llm.license_notices import license_wordings
from churnlens.llm.vocabulary import default_model, read_vocabulary
from churnlens.sources import new_work_dir

#: Rules of the URL query: host, path and verdict.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def repeated_passage_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of each document that remain after removing passages of 13 or more words seen earlier."""
    kept = repeated_passages.remove_repeated_passages(_table(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block verdict for every crawled page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(_table(spark, base_dir, "pages"), rules).drop("url")


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Equal texts of the corpus, found through a new digest index that keeps the first of each."""
    path = new_work_dir(spark, "digests")
    index = digest_index.open_index(spark, path.rsplit("/", 1)[1].replace("-", "_"), path)
    return digest_index.add_documents(_table(spark, base_dir, "documents"), index)


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, and which items they hold."""
    found = overlap.benchmark_overlap(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated",
    )


def token_counts_by_document(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of tokens of every document."""
    return token_counts.count_tokens(_table(spark, base_dir, "documents"), read_vocabulary(default_model()))


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents that language models never learn from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main language of every document, learned from the labelled documents that aren't held out."""
    docs = _table(spark, base_dir, "documents")
    model = languages.train_languages(docs.where(~held_out(F.col("doc_id"))))
    found = languages.identify_languages(docs, model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("lang").alias("lang_pred"), F.col("share").alias("score"), "languages")


def sampled_encodings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two distinct random segmentations of every document, with a digest of their piece IDs."""
    found = sampled_segmentations.sample_segmentations(_table(spark, base_dir, "documents"), read_vocabulary(default_model()))
    return found.select("doc_id", "sample", F.size("ids").alias("n_pieces"), F.xxhash64("ids").alias("ids_hash"), "log_inclusion", "restored")


def similar_document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles agree to 85 % or more."""
    return similar_documents.similar_documents(_table(spark, base_dir, "documents"))


def aligned_line_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of each document that remain after removing blocks shared with an earlier document."""
    kept = line_alignment.remove_aligned_blocks(_table(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """License notices that documents carry, with how much of the known wording is there."""
    wordings = F.from_json(F.lit(json.dumps([{"license": name, "text": text} for name, text in license_wordings()])), "array<struct<license string, text string>>")
    return license_scan.scan_licenses(_table(spark, base_dir, "documents"), spark.range(1).select(F.inline(wordings)))


def documents_like_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    path = new_work_dir(spark, "search-index")
    ranked_search.write_index(_table(spark, base_dir, "documents"), path)
    return ranked_search.search(spark, path, _table(spark, base_dir, "benchmark"))


def stored_token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document's token IDs lie in the token files, with their checksum as read back."""
    path = new_work_dir(spark, "token-ids")
    token_files.write_tokens(_table(spark, base_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path)
    return token_files.read_checksums(spark, path)


def documents_like_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by how much their wording is like the benchmark's."""
    return importance_sampling.sample_by_importance(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))
