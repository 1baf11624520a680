"""Remove passages that an earlier document already has, word window by word window.

A first pass over the texts sketches which word windows may occur in more than
one chunk of the corpus (``sketches``); it may say so of a unique window, never
the reverse. The second pass groups exactly those windows by their hash and
finds the first document that holds each. Windows repeated within one chunk
need no exchange. Shards of the exact pass are cut by a second hash, so a window
is known by 64 bits and more as the corpus grows. A window in a very large number of documents costs one entry
a chunk, so no task gathers a hot passage.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.sketches import ANSWER, chunk_of, found_elsewhere, layout_for, merge_sketches, sketch_rows
from churnlens.llm.words import WHITE, Words, split_words, whole_windows, window_hashes

CANDIDATES = "chunk int, shard int, hashes binary, first_docs binary"
EARLIER = "chunk int, hashes binary"
RESULT = "doc_id long, n_words long, n_removed long, kept_text string"
NO_ID = np.iinfo(np.int64).max


class _Chunk:
    """The windows of one chunk of documents, sorted and grouped by hash."""

    def __init__(self, docs: pa.Table, size: int):
        self.words: Words = split_words(docs["text"])
        self.word_hashes = self.words.hashes()
        text_of = self.words.text_of()
        at = whole_windows(text_of, size)
        hashes = window_hashes(self.word_hashes, size)[at]
        order = np.argsort(hashes)
        hashes = hashes[order]
        self.at = at[order]
        self.doc = docs["doc_id"].fill_null(NO_ID).to_numpy()[text_of[self.at]]
        new = np.diff(hashes, prepend=hashes[:1] - np.uint64(1)) != 0
        self.heads, self.group = np.flatnonzero(new), np.cumsum(new) - 1
        self.hashes = hashes[self.heads]
        self.first_docs = np.minimum.reduceat(self.doc, self.heads) if len(self.heads) else self.doc


def remove_repeated_passages(docs: DataFrame, size: int = 13, chunk_bytes: int = 8 << 20, windows_per_shard: int = 2 << 20) -> DataFrame:
    """Drop each word covered by a ``size``-word window that also starts in a document with a smaller ID.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored.
    Words are runs of anything but ASCII white space. Windows are judged on the
    input. One row per input row: ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept_text``, the kept words joined by single spaces. A null or empty text
    has no words and gives an empty ``kept_text``. Rows with the same ID never
    remove words from each other; a null ID counts as the largest one. Raise
    ``chunk_bytes`` and ``windows_per_shard`` with the executors' memory.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    layout = layout_for(docs, chunk_bytes, windows_per_shard)
    chunks = docs.withColumn("chunk", chunk_of(F.col("doc_id"), layout)).groupBy("chunk")

    def sketch(docs: pa.Table) -> pa.Table:
        words = split_words(docs["text"])
        hashes = window_hashes(words.hashes(), size)[whole_windows(words.text_of(), size)]
        return sketch_rows(docs["chunk"][0].as_py(), hashes, layout)

    def candidates(docs: pa.Table, answers: pa.Table) -> pa.Table:
        """The first document in this chunk for each window that other chunks may have."""
        if not docs.num_rows or not answers.num_rows:
            return pa.table({"chunk": pa.array([], pa.int32()), "shard": pa.array([], pa.int32()), "hashes": pa.array([], pa.binary()), "first_docs": pa.array([], pa.binary())})
        own = _Chunk(docs, size)
        maybe = np.flatnonzero(found_elsewhere(own.hashes, answers, layout))
        second = window_hashes(own.word_hashes, size, seed=2)[own.at[own.heads[maybe]]]
        shards = (second >> np.uint64(32)).astype(np.int64) >> (32 - layout.shard_bits)
        order = np.argsort(shards, kind="stable")
        hashes, shards, first_docs = own.hashes[maybe[order]], shards[order], own.first_docs[maybe[order]]
        cut = np.flatnonzero(np.diff(shards, prepend=-1, append=-1))
        parts = [slice(a, b) for a, b in zip(cut[:-1], cut[1:])]
        return pa.table({
            "chunk": pa.array([docs["chunk"][0].as_py()] * len(parts), pa.int32()),
            "shard": pa.array([int(shards[p.start]) for p in parts], pa.int32()),
            "hashes": pa.array([hashes[p].tobytes() for p in parts], pa.binary()),
            "first_docs": pa.array([first_docs[p].tobytes() for p in parts], pa.binary()),
        })

    def exact(rows: pa.Table) -> pa.Table:
        """For each chunk, the windows that start in an earlier document of another chunk."""
        hashes = [np.frombuffer(x, np.uint64) for x in rows["hashes"].to_pylist()]
        docs = [np.frombuffer(x, np.int64) for x in rows["first_docs"].to_pylist()]
        distinct, where = np.unique(np.concatenate(hashes), return_inverse=True)
        first = np.full(len(distinct), NO_ID)
        np.minimum.at(first, where, np.concatenate(docs))
        earlier = np.split(first[where], np.cumsum([len(x) for x in hashes])[:-1])
        found = [h[e < d].tobytes() for h, e, d in zip(hashes, earlier, docs)]
        return pa.table({"chunk": rows["chunk"], "hashes": pa.array(found, pa.binary())})

    def remove(docs: pa.Table, earlier: pa.Table) -> pa.Table:
        own = _Chunk(docs, size)
        elsewhere = np.zeros(len(own.hashes), dtype=bool)
        for found in earlier["hashes"].to_pylist():
            elsewhere[np.searchsorted(own.hashes, np.frombuffer(found, np.uint64))] = True
        starts = own.at[elsewhere[own.group] | (own.first_docs[own.group] < own.doc)]
        n = len(own.words.starts)
        covered = np.cumsum(np.bincount(starts, minlength=n + 1)[: n + 1] - np.bincount(starts + size, minlength=n + 1)[: n + 1])[:n] > 0
        removed = np.diff(np.append(0, np.cumsum(covered))[own.words.first])
        return pa.table({"doc_id": docs["doc_id"], "n_words": own.words.counts, "n_removed": removed, "kept_text": _joined(own.words, ~covered)})

    answers = merge_sketches(chunks.applyInArrow(sketch, ANSWER), layout)
    maybe = chunks.cogroup(answers.groupBy("chunk")).applyInArrow(candidates, CANDIDATES)
    earlier = maybe.groupBy("shard").applyInArrow(exact, EARLIER)
    return chunks.cogroup(earlier.groupBy("chunk")).applyInArrow(remove, RESULT)


def _joined(words: Words, kept: np.ndarray) -> pa.Array:
    """Each text's kept words joined by single spaces."""
    starts, ends = words.starts[kept], words.ends[kept]
    edges = np.zeros(len(words.data) + 1, dtype=np.int8)
    edges[starts] += 1
    edges[ends + 1] -= 1  # a word keeps the delimiter after it
    data = np.where(WHITE[words.data], np.uint8(0x20), words.data)[np.cumsum(edges[:-1], dtype=np.int8) > 0]
    size = np.append(0, np.cumsum(ends - starts + 1))[np.append(0, np.cumsum(kept))[words.first]]
    view = data.tobytes()
    return pa.array([view[a : max(a, b - 1)].decode() for a, b in zip(size[:-1], size[1:])], pa.string())
