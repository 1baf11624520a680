"""Clean a training corpus in five stages, each on what the one before it kept.

Every stage takes (spark, docs, base_dir) and returns a DataFrame: all but the
last the remaining rows of ``documents`` with their columns, the last the
encoded corpus. ``run`` writes each result as Parquet below the session's shared
folder and reads it again, so a lost executor never repeats earlier stages. An
empty table stays empty in every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import benchmark_overlap, digest_index, languages, queries, sampled_segmentations, similar_documents
from churnlens.llm.vocabulary import default_model, read_vocabulary
from churnlens.sources import new_work_dir


def own_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with an ID for each row: rows that share one, or have none, get new ones below all others.

    Decisions are applied by ID. Tables whose IDs are in order pass as they are; only IDs are grouped to see that.
    """
    ids = docs.groupBy("doc_id").count()
    shared = ids.where("doc_id IS NULL OR count > 1").select(F.col("doc_id").alias("shared_id"))
    if shared.isEmpty():
        return docs
    lowest = docs.select(F.least(F.min("doc_id"), F.lit(0))).scalar()
    marked = docs.join(shared, docs["doc_id"].eqNullSafe(shared["shared_id"]), "left_semi")
    renamed = marked.withColumn("doc_id", (lowest - 1 - F.monotonically_increasing_id()).cast(docs.schema["doc_id"].dataType))
    others = docs.join(shared, docs["doc_id"].eqNullSafe(shared["shared_id"]), "left_anti")
    return others.unionByName(renamed).checkpoint()


def _keep(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ID is in ``kept``."""
    return docs.join(kept.select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep documents in a language that can be told; null texts and those without letters go.

    Where no document is labelled, there is no language to tell: texts with letters stay.
    """
    docs = own_ids(docs)
    model = languages.train_languages(docs.where(~queries.held_out(F.col("doc_id"))))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return _keep(docs, languages.identify_languages(docs, model).where(F.col("lang") != languages.UNKNOWN))


def first_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the first of equal texts; null and empty ones are equal."""
    docs = own_ids(docs)
    path = new_work_dir(spark, "digests")
    index = digest_index.open_index(spark, path.rsplit("/", 1)[1].replace("-", "_"), path)
    return _keep(docs, digest_index.add_documents(docs, index).where("kept"))


def one_of_similar(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the first document of each group whose five-word shingles agree to 80 % or more; texts without words stay."""
    docs = own_ids(docs)
    groups = similar_documents.similar_documents(docs, size=5, percent=80)
    return _keep(docs, groups.where("doc_id = component_id"))


def without_benchmark(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents contaminated by benchmark passages; texts without words stay."""
    docs = own_ids(docs)
    benchmark = spark.read.parquet(f"{base_dir}/benchmark.parquet")
    return _keep(docs, benchmark_overlap.benchmark_overlap(docs, benchmark).where("NOT contaminated"))


def encoded(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Encode each document in two distinct random ways: piece IDs and chance of inclusion."""
    return sampled_segmentations.sample_segmentations(docs, read_vocabulary(default_model()))


STAGES = [
    ("language", known_language),
    ("exact copies", first_copies),
    ("similar documents", one_of_similar),
    ("benchmark passages", without_benchmark),
    ("encoding", encoded),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the encoded corpus."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_work_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
