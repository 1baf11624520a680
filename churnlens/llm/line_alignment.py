"""Remove blocks of lines that a document shares with an earlier one.

From each line on, and up to each line, a document has a shortest run of lines
that is long enough to be removed. A shared block is made up of such runs. Each
document is paired with the first holder of each of its runs, so every shared
block is found, and a common one adds no more than one pair a document. Pairs are
aligned by patience diff: lines that occur once in either document are matched in
the longest common order, and the gaps between them are aligned likewise. Pairs
carry line hashes and lengths, not texts.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.words import mix

#: An odd factor and its inverse modulo 2**64, for hashes of runs from running sums.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 2**64)


def run_hashes(keys: np.ndarray, sizes: np.ndarray, min_chars: int) -> np.ndarray:
    """Hashes of the shortest runs of lines from each line on, and up to each line, with ``min_chars`` characters."""
    n = len(keys)
    upto = np.concatenate([[0], np.cumsum(sizes)])
    edges = np.arange(n + 1)
    end = np.searchsorted(upto, upto + min_chars)
    start = np.searchsorted(upto, upto - min_chars, side="right") - 1
    starts, ends = np.concatenate([edges, start]), np.concatenate([end, edges])
    whole = (starts >= 0) & (ends <= n)
    starts, ends = starts[whole], ends[whole]
    powers, inverses = (np.cumprod(np.append(np.uint64(1), np.full(n, x, np.uint64))) for x in (FACTOR, INVERSE))
    sums = np.append(np.uint64(0), np.cumsum(mix(keys.view(np.uint64)) * powers[:n]))
    return np.unique(mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))).view(np.int64)


def _rising(values: list[int]) -> list[int]:
    """Positions of a longest strictly rising subsequence."""
    ends, tails, before = [], [], []
    for i, value in enumerate(values):
        k = bisect_left(ends, value)
        before.append(tails[k - 1] if k else -1)
        ends[k : k + 1], tails[k : k + 1] = [value], [i]
    out, i = [], tails[-1] if tails else -1
    while i >= 0:
        out.append(i)
        i = before[i]
    return out[::-1]


def _numbered(lines: list[int]) -> list[tuple[int, int]]:
    """Each line with how often it occurred before."""
    seen = Counter()
    out = []
    for x in lines:
        out.append((x, seen[x]))
        seen[x] += 1
    return out


def patience_matches(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Pairs of positions at which the lines of ``a`` and ``b`` are aligned, in order."""
    matches, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            matches.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            matches.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {b[j]: j for j in range(b0, b1) if in_b[b[j]] == 1}
        once = [(i, place[a[i]]) for i in range(a0, a1) if in_a[a[i]] == 1 and a[i] in place]
        if not once:  # no line is unique: the first occurrence goes with the first, the second with the second
            place = {x: b0 + j for j, x in enumerate(_numbered(b[b0:b1]))}
            once = [(a0 + i, place[x]) for i, x in enumerate(_numbered(a[a0:a1])) if x in place]
        anchors = [once[k] for k in _rising([j for _, j in once])]
        matches += anchors
        if anchors:
            edges = [(a0 - 1, b0 - 1), *anchors, (a1, b1)]
            todo += [(i + 1, k, j + 1, n) for (i, j), (k, n) in zip(edges, edges[1:])]
    return sorted(matches)


def common_blocks(earlier: list[int], later: list[int], sizes: list[int], min_chars: int) -> list[int]:
    """Lines of ``later`` in aligned blocks of at least ``min_chars`` characters."""
    out, block, last = [], [], None
    for i, j in [*patience_matches(earlier, later), (-1, -1)]:
        if last != (i - 1, j - 1):
            if sum(sizes[x] for x in block) >= min_chars:
                out += block
            block = []
        block.append(j)
        last = (i, j)
    return out


def remove_aligned_blocks(docs: DataFrame, min_chars: int = 100) -> DataFrame:
    """Delete from each document the line blocks that it shares with an earlier one.

    ``docs`` has an integer ``doc_id`` and ``text``. Lines are compared without
    spaces at their ends; a block is a run of lines that follow each other in both
    documents and have ``min_chars`` characters or more together. Documents are
    judged on the input; the smaller ID is the earlier one. A block that stands in
    another order among the lines of the two documents can stay, as an alignment
    keeps the order; so can a second copy within one document. One row per input row:
    ``doc_id``, ``n_lines``, ``n_removed``, ``kept_text``. A null text has no lines and
    stays null; rows with a null ID are left as they are, and rows with one ID are
    treated alike.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    lines = F.split("text", "\n")
    known = (
        docs.dropna()
        .select("doc_id", F.transform(lines, lambda x: F.xxhash64(F.trim(x))).alias("keys"), F.transform(lines, lambda x: F.length(F.trim(x))).alias("sizes"))
        .dropDuplicates(["doc_id"])
        .checkpoint()
    )

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(c) for c in ("keys", "sizes")))
            found = [run_hashes(*(x.values.to_numpy(zero_copy_only=False) for x in row), min_chars) for row in rows]
            yield pa.record_batch({"doc_id": np.repeat(batch.column("doc_id").to_numpy(), [len(x) for x in found]), "run": np.concatenate([np.empty(0, np.int64), *found])})

    each = known.mapInArrow(runs, "doc_id long, run long")
    holders = each.groupBy("run").agg(F.min("doc_id").alias("first_doc"), F.count(F.lit(1)).alias("n_docs")).where("n_docs > 1")
    pairs = (
        each.join(holders, "run").where("doc_id > first_doc")
        .select("doc_id", "first_doc").distinct()
        .join(known, "doc_id")
        .join(known.select(F.col("doc_id").alias("first_doc"), F.col("keys").alias("first_keys")), "first_doc")
    )

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("first_keys", "keys", "sizes")))
            found = [common_blocks(a, b, sizes, min_chars) for a, b, sizes in rows]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "removed": pa.array(found, pa.list_(pa.int32()))})

    removed = (
        pairs.select("doc_id", "keys", "sizes", "first_keys").mapInArrow(align, "doc_id long, removed array<int>")
        .where(F.size("removed") > 0)
        .groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_list("removed"))).alias("removed"))
    )
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "removed")
    kept = F.array_join(F.transform(left, lambda i: F.get(F.col("lines"), i)), "\n")
    return docs.join(removed, "doc_id", "left").withColumn("lines", lines).select(
        "doc_id", F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).cast("long").alias("n_lines"),
        F.when(F.col("removed").isNull(), 0).otherwise(F.size("removed")).cast("long").alias("n_removed"),
        F.when(F.col("removed").isNull(), F.col("text")).otherwise(kept).alias("kept_text"),
    )
