"""A distributed count-min sketch: which hashes may occur in more than one part of a corpus?

The corpus is cut into chunks. Each chunk's sketch is the set of cells that its
hashes fall into, cut into shards by hash and stored as gaps, about two
bytes a cell. Merging a shard counts the chunks of each cell. As other hashes can
share a cell, the count is never too low: a cell of one chunk proves that its
hashes occur nowhere else. The answers go back to the chunks as one bit a cell,
so nothing is broadcast and every shard and chunk has a bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Cells a hash: one in so many unrelated hashes is wrongly taken for repeated.
CELLS_PER_HASH = 24
LONG = 65535
ANSWER = "chunk int, shard int, answer binary"


@dataclass(frozen=True)
class Layout:
    """How a corpus is cut: documents into chunks, hashes into shards of 2**cell_bits cells."""

    chunks: int
    shard_bits: int
    cell_bits: int

    def cells(self, hashes: np.ndarray) -> np.ndarray:
        """The cell of each hash, numbered through all shards; sorted hashes have sorted cells."""
        return (hashes >> np.uint64(64 - self.shard_bits - self.cell_bits)).astype(np.int64)

    def by_shard(self, cells: np.ndarray) -> Iterator[tuple[int, slice]]:
        """Each shard's slice of sorted cells."""
        cut = np.searchsorted(cells, np.arange((1 << self.shard_bits) + 1, dtype=np.int64) << self.cell_bits)
        return ((k, slice(a, b)) for k, (a, b) in enumerate(zip(cut[:-1], cut[1:])) if a < b)


def layout_for(docs: DataFrame, chunk_bytes: int, hashes_per_shard: int) -> Layout:
    """Chunks and shards of bounded size for the texts of ``docs``, from their total length."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shard_bits = max(0, math.ceil(math.log2(max(1, total / 6 / hashes_per_shard))))
    return Layout(max(1, math.ceil(total / chunk_bytes)), shard_bits, math.ceil(math.log2(hashes_per_shard * CELLS_PER_HASH)))


def chunk_of(doc_id: Column, layout: Layout) -> Column:
    return F.pmod(F.xxhash64(doc_id), F.lit(layout.chunks)).cast("int")


def pack(cells: np.ndarray) -> bytes:
    """Sorted distinct cells as two-byte gaps; ``LONG`` stands for so many cells without an end."""
    gaps = np.diff(cells, prepend=-1) - 1
    out = np.full(len(gaps) + int((gaps // LONG).sum()), LONG, dtype=np.uint16)
    out[np.arange(len(gaps)) + np.cumsum(gaps // LONG)] = gaps % LONG
    return out.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    """The cells that ``pack`` was given."""
    gaps = np.frombuffer(packed, dtype=np.uint16)
    ends = gaps != LONG
    return np.cumsum(gaps.astype(np.int64) + ends)[ends] - 1


def distinct_sorted(values: np.ndarray) -> np.ndarray:
    """Sorted values without their repeats."""
    return values[np.diff(values, prepend=values[:1] - 1) != 0]


def sketch_rows(chunk: int, hashes: np.ndarray, layout: Layout) -> pa.Table:
    """A chunk's sketch, one row a shard."""
    cells = distinct_sorted(layout.cells(np.sort(hashes)))
    rows = [(chunk, k, pack(cells[part] - (k << layout.cell_bits))) for k, part in layout.by_shard(cells)]
    return pa.table({"chunk": pa.array([r[0] for r in rows], pa.int32()), "shard": pa.array([r[1] for r in rows], pa.int32()), "answer": pa.array([r[2] for r in rows], pa.binary())})


def merge_sketches(sketches: DataFrame, layout: Layout) -> DataFrame:
    """For each chunk and shard, a bit for each of the chunk's cells: does another chunk have it too?"""

    def merge(table: pa.Table) -> pa.Table:
        packed = table["answer"].to_pylist()
        seen = np.zeros(1 << layout.cell_bits, dtype=np.uint8)
        for x in packed:
            cells = unpack(x)
            seen[cells] = np.minimum(seen[cells] + 1, 2)
        answers = [np.packbits(seen[unpack(x)] > 1).tobytes() for x in packed]
        return pa.table({"chunk": table["chunk"], "shard": table["shard"], "answer": pa.array(answers, pa.binary())})

    return sketches.groupBy("shard").applyInArrow(merge, ANSWER)


def found_elsewhere(hashes: np.ndarray, answers: pa.Table, layout: Layout) -> np.ndarray:
    """Read a chunk's answers back: True for each of its sorted hashes that another chunk may have."""
    each = layout.cells(hashes)
    cells = distinct_sorted(each)
    out = np.zeros(len(cells), dtype=bool)
    bits = dict(zip(answers["shard"].to_pylist(), answers["answer"].to_pylist()))
    for k, part in layout.by_shard(cells):
        out[part] = np.unpackbits(np.frombuffer(bits[k], np.uint8), count=part.stop - part.start).astype(bool)
    return out[np.cumsum(np.diff(each, prepend=each[:1]) != 0)] if len(each) else out
