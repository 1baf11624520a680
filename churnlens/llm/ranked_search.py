"""Ranked search over an inverted index, with Block-Max MaxScore.

The index cuts the corpus into shards and these into blocks of documents. For
each term of a block it stores the compressed postings and, beside them, what
bounds a document's score: the highest term count and the shortest length.
These bounds hold whatever the corpus statistics are, so shards can be added.

A query's terms are ordered by the highest score they can give anywhere. Once it
has enough results, its lowest terms can't lift a document among them any more:
only documents with one of the other, essential terms are candidates. For the
rest, the block's own bounds reject candidates before postings are unpacked.
Each shard gives its best documents, which are merged.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.llm.words import split_words

#: ASCII bytes that separate terms: all but digits and letters.
OTHER = np.zeros(256, dtype=bool)
OTHER[:128] = [not chr(c).isalnum() for c in range(128)]
#: Stands for a missing document ID inside a block.
NO_ID = -(2**63)
#: One row for each term of a block, and one without a term for its documents: their IDs, and their lengths as ``postings``.
INDEX = "shard long, block int, term long, n_docs long, n_terms long, most long, shortest long, postings binary, doc_ids binary"
SHARDS_MERGED = 1000


def _terms(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash and the text's number of each term occurrence, and each text's number of terms."""
    words = split_words(texts, lower=True, between=OTHER)
    return words.hashes().view(np.int64), words.text_of(), words.counts


def _starts(sorted_values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.diff(sorted_values, prepend=sorted_values[:1] - 1))


def _pack(at: np.ndarray, counts: np.ndarray, most: int) -> bytes:
    """Documents' numbers in a block in two bytes each, then their term counts in one byte, or four if one of them needs it."""
    return at.astype("<u2").tobytes() + counts.astype("u1" if most < 256 else "<u4").tobytes()


def _unpack(postings: bytes, n: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(postings, "<u2", n).astype(np.int64), np.frombuffer(postings, "u1" if most < 256 else "<u4", n, 2 * n).astype(np.int64)


def block_rows(shard: int, block: int, docs: pa.Table | pa.RecordBatch) -> pa.RecordBatch:
    """A block's part of the index."""
    terms, doc, lengths = _terms(docs.column("text"))
    order = np.argsort(terms, kind="stable")
    terms, doc = terms[order], doc[order]
    postings = np.flatnonzero((np.diff(terms, prepend=terms[:1] - 1) != 0) | (np.diff(doc, prepend=-1) != 0))
    counts = np.diff(postings, append=len(terms))
    terms, doc = terms[postings], doc[postings]
    first = _starts(terms)
    ends = np.append(first[1:], len(terms))[: len(first)]
    most, total, shortest = (f.reduceat(x, first) if len(first) else np.empty(0, np.int64) for f, x in ((np.maximum, counts), (np.add, counts), (np.minimum, lengths[doc])))
    packed = [_pack(doc[a:b], counts[a:b], m) for a, b, m in zip(first.tolist(), ends.tolist(), most.tolist())]
    ids = pc.fill_null(docs.column("doc_id"), NO_ID).to_numpy(zero_copy_only=False) if docs.num_rows else np.empty(0, np.int64)
    n = len(first) + 1
    own = (int((lengths > 0).sum()), int(lengths.sum()), 0, 0)
    n_docs, n_terms, most, shortest = (np.append(x, y) for x, y in zip((ends - first, total, most, shortest), own))
    return pa.record_batch({
        "shard": np.full(n, shard, np.int64), "block": np.full(n, block, np.int32), "term": pa.array([*terms[first].tolist(), None], pa.int64()),
        "n_docs": n_docs, "n_terms": n_terms, "most": most, "shortest": shortest,
        "postings": pa.array([*packed, lengths.astype("<i8").tobytes()], pa.binary()),
        "doc_ids": pa.array([None] * (n - 1) + [ids.astype("<i8").tobytes()], pa.binary()),
    })


def write_index(docs: DataFrame, path: str, block_bytes: int = 2 << 20, blocks_per_shard: int = 16) -> None:
    """Index ``docs`` (integer ``doc_id``, ``text``) into the new Parquet folder ``path``.

    A term is a run of digits, letters and characters beyond ASCII, A-Z lower-cased
    (two terms share a 64-bit hash with chance 2**-64). A block has about
    ``block_bytes`` of text. Texts are indexed where they are read, without a shuffle.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = 0
        for batch in batches:
            # 64 bytes a row on top keep the number of documents in a block below 2**16
            size = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 64)
            cuts = [*_starts(size // block_bytes).tolist(), batch.num_rows]
            for a, b in zip(cuts, cuts[1:]):
                shard = (TaskContext.get().partitionId() << 32) + number // blocks_per_shard
                yield block_rows(shard, number % blocks_per_shard, batch.slice(a, b - a))
                number += 1

    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(index, INDEX).write.parquet(path)


def _impact(counts: np.ndarray, lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """How much a term's occurrences in a document count, in whole millionths."""
    return 1_000_000_000 * counts // (1000 * counts + 20 * (50 + 50 * lengths * n_docs // max(1, n_terms)))


class Query:
    """A query's terms from the lowest to the highest possible score, and its best documents so far."""

    def __init__(self, bounds: list[tuple[int, int]], k: int):
        self.terms = [term for _, term in bounds]
        self.reach = list(accumulate(bound for bound, _ in bounds))
        self.k, self.least = k, 1
        self.scores, self.ids = np.empty(0, np.int64), np.empty(0, np.int64)

    def search(self, block: Block) -> None:
        """Take up the block's documents that belong among the best."""
        essential = bisect_left(self.reach, self.least)
        own = [term for term in self.terms[essential:] if term in block.bounds]
        rest = [term for term in self.terms[:essential] if term in block.bounds]
        reach = list(accumulate((block.bounds[term] for term in rest), initial=0))
        if not own or reach[-1] + sum(block.bounds[term] for term in own) < self.least:
            return
        score = np.zeros(len(block.ids), np.int64)
        for term in own:
            at, gain = block.open(term)
            score[at] += gain
        live = np.flatnonzero(score)
        for term, most in zip(reversed(rest), reversed(reach)):
            live = live[score[live] + most >= self.least]
            if not len(live):
                return
            at, gain = block.open(term)
            score[at] += gain
        live = live[score[live] >= self.least]
        scores, ids = np.append(self.scores, score[live]), np.append(self.ids, block.ids[live])
        best = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[best], ids[best]
        if len(best) == self.k:
            self.least = int(self.scores[-1])


class Block:
    """A block's documents, the bounds of its terms, and those postings that were needed so far."""

    def __init__(self, rows: dict, weights: dict[int, int], n_docs: int, n_terms: int):
        own = rows["term"].index(None)
        self.ids, self.lengths = (np.frombuffer(rows[c][own], "<i8") for c in ("doc_ids", "postings"))
        self.rows, self.weights, self.totals = rows, weights, (n_docs, n_terms)
        self.place = {term: i for i, term in enumerate(rows["term"]) if i != own}
        most = _impact(np.array(rows["most"]), np.array(rows["shortest"]), *self.totals)
        self.bounds = {term: weights[term] * int(most[i]) for term, i in self.place.items()}
        self.opened: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def open(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents that have a term, and the score that it gives them."""
        if term not in self.opened:
            i = self.place[term]
            at, counts = _unpack(self.rows["postings"][i], self.rows["n_docs"][i], self.rows["most"][i])
            self.opened[term] = at, self.weights[term] * _impact(counts, self.lengths[at], *self.totals)
        return self.opened[term]


def _query_terms(queries: DataFrame) -> DataFrame:
    """The distinct terms of each query, named by its ID as text."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, text, _ = _terms(batch.column("text"))
            yield pa.record_batch({"query": batch.column("query").take(pa.array(text)), "term": terms})

    return queries.select(F.col("item_id").cast("string").alias("query"), "text").mapInArrow(split, "query string, term long").distinct()


def search(spark: SparkSession, path: str, queries: DataFrame, k: int = 50, terms_per_pass: int = 1_000_000) -> DataFrame:
    """The ``k`` best documents of the index at ``path`` for each query.

    ``queries`` has ``item_id`` and ``text``; rows with the same ID are one query, and
    each of its terms counts once. Scores are whole numbers: a term's weight falls
    with the number of documents that have it; its count in a document saturates,
    the later the longer the document is. One row per result: ``item_id``, ``rank``
    (1 for the highest score), ``doc_id`` and ``score`` (above 0); equal scores go by
    the smaller document ID, a missing one first. Queries without terms, and terms
    that no document has, give no results. The query set is searched in passes of
    about ``terms_per_pass`` terms, which bounds what is sent to each task.
    """
    index = spark.read.schema(INDEX).parquet(path)
    documents = index.where("term IS NULL")
    n_docs, n_terms = documents.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    wanted = _query_terms(queries).checkpoint()
    held = index.join(wanted.select("term").distinct(), "term").groupBy("term").agg(F.sum("n_docs").alias("n_docs"), F.max("most").alias("most"), F.min("shortest").alias("shortest"))
    known = wanted.join(held, "term").checkpoint()
    passes = 1 + known.count() // terms_per_pass
    found = [_search_pass(index, known.where(F.pmod(F.xxhash64("query"), F.lit(passes)) == i), n_docs, n_terms, k) for i in range(passes)]
    results = found[0]
    for more in found[1:]:
        results = results.unionByName(more)
    best = [F.col("score").desc(), F.col("doc_id").asc_nulls_first()]
    for key in (["query", F.floor(F.col("shard") / SHARDS_MERGED)], ["query"]):  # some shards at a time, then all
        results = results.withColumn("rank", F.row_number().over(Window.partitionBy(*key).orderBy(*best))).where(F.col("rank") <= k)
    return results.select(F.col("query").cast(queries.schema["item_id"].dataType).alias("item_id"), "rank", "doc_id", "score")


def _search_pass(index: DataFrame, known: DataFrame, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """Each shard's best documents for the queries in ``known``, whose terms come to the driver."""
    weights, bounds = {}, defaultdict(list)
    for r in known.collect():
        weights[r.term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * r.n_docs + 1)))
        bounds[r.query].append((weights[r.term] * int(_impact(np.int64(r.most), np.int64(r.shortest), n_docs, n_terms)), r.term))
    ordered = {query: sorted(terms) for query, terms in bounds.items()}

    def best_of_shard(table: pa.Table) -> pa.Table:
        queries = {query: Query(terms, k) for query, terms in ordered.items()}
        for block in pc.unique(table["block"]):
            rows = table.filter(pc.equal(table["block"], block)).to_pydict()
            opened = Block(rows, weights, n_docs, n_terms)
            for query in queries.values():
                query.search(opened)
        names = [name for name, query in queries.items() for _ in query.ids]
        ids, scores = (np.concatenate([np.empty(0, np.int64), *(getattr(q, c) for q in queries.values())]) for c in ("ids", "scores"))
        return pa.table({"query": pa.array(names, pa.string()), "shard": pa.array([table["shard"][0].as_py()] * len(ids), pa.int64()), "doc_id": pa.array(ids, mask=ids == NO_ID), "score": scores})

    lists = index.join(known.select("term").distinct(), "term", "left_semi").select(*index.columns)
    return lists.unionByName(index.where("term IS NULL")).groupBy("shard").applyInArrow(best_of_shard, "query string, shard long, doc_id long, score long")
