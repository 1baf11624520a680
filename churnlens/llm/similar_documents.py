"""All pairs of documents with similar shingle sets, found with signature trees.

A document can only have a partner if most of its shingles occur elsewhere. A
sketch of the corpus (``sketches``) tells which may; documents with too many
shingles of their own drop out at once. The others, one for each distinct set,
are brought together where they share one of the few shingles that a partner
can't avoid. As similar sets have similar sizes, such a block is cut by size. Each
part gets a signature tree: leaves are documents, nodes
hold the combined token bitmap and the size range of what is below them. Walking
two nodes at a time, a pair of nodes is dropped when its largest possible
overlap is too small. What is left is compared exactly, unless earlier links
already connect it.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.sketches import ANSWER, chunk_of, found_elsewhere, layout_for, merge_sketches, sketch_rows
from churnlens.llm.words import split_words, whole_windows, window_hashes
from churnlens.operators.components import connected_components

SETS = "doc_id long, n_shingles long, set_key binary, probes array<long>"
FAN_OUT = 8
#: Bitmap words compared at a time while walking a tree; bounds a task's memory.
BLOCK_WORDS = 1 << 21


def shingle_sets(texts: pa.ChunkedArray, size: int) -> list[np.ndarray]:
    """Each text's sorted distinct shingle hashes; a text with fewer words has its whole sequence as one."""
    words = split_words(texts, lower=True)
    hashes, text_of, first = words.hashes(), words.text_of(), words.first
    whole = whole_windows(text_of, size)
    shingles, owner = window_hashes(hashes, size)[whole], text_of[whole]
    cut = np.searchsorted(owner, np.arange(len(first)))
    out = [np.unique(shingles[a:b]) for a, b in zip(cut[:-1], cut[1:])]
    for n in range(1, size):
        short = np.flatnonzero(words.counts == n)
        for i, x in zip(short.tolist(), window_hashes(hashes, n, seed=100 + n)[first[short]]):
            out[i] = np.array([x], dtype=np.uint64)
    return out


class _Level:
    """Nodes of one height: combined bitmaps, size range, and the most tokens that share a bit."""

    def __init__(self, bits: np.ndarray, low: np.ndarray, high: np.ndarray, slack: np.ndarray):
        self.bits, self.low, self.high, self.slack = bits, low, high, slack

    def above(self) -> _Level:
        heads = np.arange(0, len(self.low), FAN_OUT)
        return _Level(
            np.bitwise_or.reduceat(self.bits, heads), np.minimum.reduceat(self.low, heads),
            np.maximum.reduceat(self.high, heads), np.maximum.reduceat(self.slack, heads),
        )

    def possible(self, i: np.ndarray, j: np.ndarray, percent: int) -> np.ndarray:
        """Can a document below node i and one below node j be similar enough?"""
        out = np.empty(len(i), dtype=bool)
        step = max(1, BLOCK_WORDS // self.bits.shape[1])
        for a in range(0, len(i), step):
            x, y = i[a : a + step], j[a : a + step]
            shared = np.bitwise_count(self.bits[x] & self.bits[y]).sum(axis=1, dtype=np.int64) + np.minimum(self.slack[x], self.slack[y])
            most = np.minimum(shared, np.minimum(self.high[x], self.high[y]))
            out[a : a + step] = most * (100 + percent) >= percent * (self.low[x] + self.low[y])
        return out


def linking_pairs(sets: list[np.ndarray], tiles: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets with a Jaccard similarity of ``percent`` or more, without redundant ones.

    With two ``tiles``, only links between them are looked for.
    """
    order = sorted(range(len(sets)), key=lambda i: (sets[i][0], len(sets[i])))
    size = np.array([len(sets[i]) for i in order])
    width = 1 << max(6, int(8 * np.median(size)).bit_length())
    flags = np.zeros((len(sets), width), dtype=bool)
    for row, i in enumerate(order):
        flags[row, (sets[i] & np.uint64(width - 1)).astype(np.int64)] = True
    leaves = _Level(np.packbits(flags, axis=1).view(np.uint64), size, size, size - flags.sum(axis=1))
    levels = [leaves]
    while len(levels[-1].low) > 1:
        levels.append(levels[-1].above())
    i = j = np.zeros(1, dtype=np.int64)
    for level in reversed(levels[:-1]):
        a, b = (x.ravel() for x in np.broadcast_arrays((i[:, None] * FAN_OUT + np.arange(FAN_OUT))[:, :, None], (j[:, None] * FAN_OUT + np.arange(FAN_OUT))[:, None, :]))
        real = (a <= b) & (b < len(level.low))
        i, j = a[real], b[real]
        if level is leaves:
            side = tiles[order]
            cross = (i < j) & ((side[i] != side[j]) | (side.min() == side.max()))
            i, j = i[cross], j[cross]
        fits = level.possible(i, j, percent)
        i, j = i[fits], j[fits]
    group, links = list(range(len(sets))), []

    def top(x: int) -> int:
        while group[x] != x:
            group[x] = x = group[group[x]]
        return x

    for x, y in zip(i.tolist(), j.tolist()):
        if top(x) != top(y):
            a, b = sets[order[x]], sets[order[y]]
            common = int(np.isin(a, b, assume_unique=True).sum())
            if 100 * common >= percent * (len(a) + len(b) - common):
                group[top(x)] = top(y)
                links.append((order[x], order[y]))
    return links


def similar_documents(docs: DataFrame, size: int = 4, percent: int = 85, chunk_bytes: int = 8 << 20, shingles_per_shard: int = 2 << 20, tile_docs: int = 1000) -> DataFrame:
    """Group documents that are linked by similar word shingles.

    ``docs`` has an integer ``doc_id`` and ``text``. A-Z are lower-cased; words are
    runs of anything but ASCII white space; a document's set has its distinct
    ``size``-word shingles. Two documents link when their sets' intersection is at
    least ``percent`` hundredths of the union. One row per input row: ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest ID reachable by links. Null,
    empty and wordless texts have no shingles and stay alone; so do null IDs.
    Blocks of more than ``tile_docs`` sets are compared tile by tile in separate tasks.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    layout = layout_for(docs, chunk_bytes, shingles_per_shard)
    chunks = docs.withColumn("chunk", chunk_of(F.col("doc_id"), layout)).groupBy("chunk")

    def sketch(docs: pa.Table) -> pa.Table:
        return sketch_rows(docs["chunk"][0].as_py(), np.concatenate([np.empty(0, np.uint64), *shingle_sets(docs["text"], size)]), layout)

    def describe(docs: pa.Table, answers: pa.Table) -> pa.Table:
        sets = shingle_sets(docs["text"], size)
        every, count = np.unique(np.concatenate([np.empty(0, np.uint64), *sets]), return_counts=True)
        shared = (count > 1) | found_elsewhere(every, answers, layout)
        keys, probes = [], []
        for own in sets:
            common = own[shared[np.searchsorted(every, own)]]
            spare = len(common) - -(-percent * len(own) // 100)
            alone = spare < 0 or not len(own)
            keys.append(None if alone else hashlib.blake2b(own.tobytes(), digest_size=16).digest())
            probes.append(None if alone else common[: spare + 1].view(np.int64))
        return pa.table({
            "doc_id": docs["doc_id"], "n_shingles": pa.array([len(x) for x in sets], pa.int64()), "set_key": pa.array(keys, pa.binary()),
            "probes": pa.array(probes, pa.list_(pa.int64())),
        })

    answers = merge_sketches(chunks.applyInArrow(sketch, ANSWER), layout)
    sets = chunks.cogroup(answers.groupBy("chunk")).applyInArrow(describe, SETS).checkpoint()
    maybe = sets.where("set_key IS NOT NULL AND doc_id IS NOT NULL")
    classes = maybe.groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("class_size"))
    probes = maybe.select("set_key", "doc_id", "probes").join(classes.drop("class_size"), ["set_key", "doc_id"]).select("doc_id", F.explode("probes").alias("probe"))
    holders = probes.groupBy("probe").agg(F.min("doc_id").alias("first_doc"))
    met = probes.join(holders, "probe").where("doc_id > first_doc").select("doc_id", "first_doc")
    met_sets = connected_components(met).select(F.col("id").alias("doc_id"), F.col("component").alias("block")).join(classes, "doc_id")
    blocks = _cut_by_size(met_sets, percent).checkpoint()
    links = _links(docs.join(blocks, "doc_id"), blocks, size, percent, tile_docs)
    components = connected_components(links).select(F.col("id").alias("first_id"), "component")
    named = classes.select("set_key", F.col("doc_id").alias("first_id")).join(components, "first_id", "left")
    return sets.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first_id", "doc_id")).alias("component_id")
    )


def _cut_by_size(members: DataFrame, percent: int) -> DataFrame:
    """``doc_id`` and ``block``, with each block cut into steps of set size.

    Two linked sets differ in size by less than one step, so each set goes to its
    own step and the next, and every possible link is within one of them. Steps are
    a little wider than they have to be, for rounding. Those with one set drop out.
    """
    step = F.floor(F.log("class_size") / (math.log(100 / percent) * 1.0001 if percent < 100 else 1.0))
    parts = members.select("doc_id", F.explode(F.array(step, step + 1)).alias("step"), "block")
    parts = parts.select("doc_id", F.xxhash64("block", "step").bitwiseAND(F.lit(2**63 - 1)).alias("block")).distinct()
    return parts.join(parts.groupBy("block").count().where("count > 1").select("block"), "block", "left_semi")


def _links(members: DataFrame, blocks: DataFrame, size: int, percent: int, tile_docs: int) -> DataFrame:
    """Links within each block: small blocks share a task, large ones are cut into pairs of tiles."""
    sizes = blocks.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / tile_docs).cast("int").alias("tiles"))
    units = max(1, blocks.count() // tile_docs)
    tile, other = F.pmod(F.xxhash64("doc_id"), F.col("tiles")).cast("int"), F.col("other")
    placed = (
        members.join(sizes, "block")
        .withColumn("tile", tile)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select(
            "doc_id", "block", "tile", "text", F.least("tile", other).alias("low"), F.greatest("tile", other).alias("high"),
            F.when(F.col("tiles") == 1, -1 - F.pmod(F.xxhash64("block"), F.lit(units))).otherwise(F.col("block")).alias("unit"),
        )
    )

    def link(table: pa.Table) -> pa.Table:
        ids, block, tile = (table[c].to_numpy() for c in ("doc_id", "block", "tile"))
        sets, found = shingle_sets(table["text"], size), []
        for rows in np.split(np.argsort(block, kind="stable"), np.flatnonzero(np.diff(np.sort(block))) + 1):
            own = linking_pairs([sets[i] for i in rows], tile[rows], percent)
            found += [(ids[rows[a]], ids[rows[b]]) for a, b in own]
        return pa.table({"a": pa.array([x[0] for x in found], pa.int64()), "b": pa.array([x[1] for x in found], pa.int64())})

    return placed.groupBy("unit", "low", "high").applyInArrow(link, "a long, b long")
