"""Distinct random segmentations of texts into pieces, by a perturbed best-first search.

A text's segmentations are the paths through its lattice of pieces, each drawn
in proportion to the product of its pieces' smoothed scores. Adding Gumbel noise
to the log-probability of every path and taking the k highest draws k paths
without replacement. The noise is drawn top-down: a set of paths gets the noise
of its best member, so only the sets on the way to the next best path are
opened. Each row's noise is seeded by its own key.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.vocabulary import SPACE, Vocabulary

#: Bytes of text whose parts share one lattice; small arrays also stay in the processor's cache.
SLICE_BYTES = 1 << 20
NONE = -np.inf
#: Turning off where the path so far has less than exp(-40) of all weight is left out: it never wins.
FAINT = -40.0


class Lattice:
    """The pieces of many parts as a graph: nodes are positions in a part, edges pieces.

    Node n has edges ``first[n]`` to ``first[n + 1]``. Nodes are numbered by their
    distance to the part's end, so that all with the same distance lie together;
    the first ``len(parts)`` are the ends and have no edges.
    """

    def __init__(self, parts: list[str], vocabulary: Vocabulary, smoothing: float):
        size = np.fromiter(map(len, parts), np.int64, len(parts))
        rank = np.empty(len(parts), dtype=np.int64)
        rank[np.argsort(-size, kind="stable")] = np.arange(len(parts))
        self.n_ends, self.n_pieces, self.byte_ids = len(parts), len(vocabulary.pieces), vocabulary.byte_ids
        wide = len(parts) - np.append(0, np.cumsum(np.bincount(size)))[:-1] if len(parts) else np.zeros(1, np.int64)
        level = np.append(0, np.cumsum(wide))  # level l has the nodes level[l] to level[l + 1], longest part first
        self.roots = level[size] + rank
        base = int(level[-1])
        below = np.arange(base) - np.repeat(np.append(0, wide[:-1]), wide)  # the node one character further on
        character = np.zeros(base, dtype=np.int32)
        left = np.repeat(np.cumsum(size), size) - np.arange(size.sum())
        character[level[left] + np.repeat(rank, size)] = np.frombuffer("".join(parts).encode("utf-32-le"), np.int32)

        trie = vocabulary.trie
        letter = trie.letter[character]
        start = at = np.arange(self.n_ends, base)
        state = np.zeros(len(start), dtype=np.int32)
        bare = np.ones(base, dtype=bool)
        edges = []
        while len(start):
            state = trie.step(state, letter[at])
            going = np.flatnonzero(state >= 0)
            start, state, at = start[going], state[going], below[at[going]]
            piece = trie.piece[state]
            ended = np.flatnonzero(piece >= 0)
            if not edges:
                bare[start[ended]] = bare[: self.n_ends] = False
            edges.append((start[ended], at[ended], piece[ended]))
            inside = np.flatnonzero(at >= self.n_ends)
            start, state, at = start[inside], state[inside], at[inside]
        bare = np.flatnonzero(bare)  # characters that are no piece by themselves can be spelled in bytes
        edges.append((bare, below[bare], character[bare] + len(vocabulary.pieces)))

        used = np.zeros(base, dtype=np.int64)
        for source, _, _ in edges:
            used[source] += 1
        self.first = np.append(0, np.cumsum(used))
        self.to, self.ids = np.empty((2, self.first[-1]), dtype=np.int32)
        free = self.first[:-1].copy()
        for source, to, piece in edges:
            slots = free[source]
            self.to[slots], self.ids[slots] = to, piece
            free[source] += 1

        source = np.repeat(np.arange(base, dtype=np.int32), used)
        weight = vocabulary.weights[np.minimum(self.ids, self.n_pieces)] * smoothing
        total = np.zeros(base)  # log of the summed weight of all ways from a node to the part's end
        for low, high in zip(level[1:-1].tolist(), level[2:].tolist()):
            a, b = self.first[low], self.first[high]
            weight[a:b] += total[self.to[a:b]]
            total[low:high] = np.logaddexp.reduceat(weight[a:b], self.first[low:high] - a)
        self.log_p = np.minimum(np.subtract(weight, total[source], out=weight), 0.0, out=weight)
        summed = np.cumsum(np.exp(self.log_p))
        before = np.append(0, summed)[self.first[:-1]]
        self.upto = np.subtract(summed, before[source], out=summed)  # chance of this edge or one before it
        self.upto[self.first[self.n_ends + 1 :] - 1] = 1.0

    def piece_ids(self, paths: list[np.ndarray]) -> pa.ListArray:
        """The IDs along each path, with characters that are no piece spelled in bytes."""
        ids = self.ids[np.concatenate([np.empty(0, np.int64), *paths])]
        spelled = np.flatnonzero(ids >= self.n_pieces)
        characters, which = np.unique(ids[spelled] - self.n_pieces, return_inverse=True)
        in_bytes = [chr(c).encode() for c in characters.tolist()]
        length = np.ones(len(ids), dtype=np.int64)
        length[spelled] = np.array([len(x) for x in in_bytes], dtype=np.int64)[which]
        begins = np.append(0, np.cumsum(length))
        ids = np.repeat(ids, length)
        for i in range(4):
            byte = np.array([self.byte_ids[x[i]] if i < len(x) else -1 for x in in_bytes], dtype=np.int32)[which]
            ids[begins[spelled[byte >= 0]] + i] = byte[byte >= 0]
        offsets = begins[np.append(0, np.cumsum([len(x) for x in paths])).astype(np.int64)]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))

    def walk(self, nodes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Draw a way from each node to the end of its part, with randomness from its key.

        Gives the edges of all ways in order, and where each way begins among them.
        """
        which, taken = np.flatnonzero(nodes >= self.n_ends), []
        steps = np.zeros(len(nodes), dtype=np.int64)
        nodes, keys = nodes[which], keys[which]
        while len(nodes):
            keys = keys + STRIDE
            edges, chance = self.first[nodes], uniform(keys)
            later = np.flatnonzero(self.upto[edges] <= chance)
            while len(later):
                edges[later] += 1
                later = later[self.upto[edges[later]] <= chance[later]]
            taken.append((which, edges))
            steps[which] += 1
            nodes = self.to[edges]
            going = np.flatnonzero(nodes >= self.n_ends)
            nodes, keys, which = nodes[going], keys[going], which[going]
        begins = np.append(0, np.cumsum(steps))
        out = np.empty(begins[-1], dtype=np.int64)
        for step, (which, edges) in enumerate(taken):
            out[begins[which] + step] = edges
        return out, begins


STRIDE = np.uint64(0x9E3779B97F4A7C15)


def uniform(keys: np.ndarray) -> np.ndarray:
    """A number from 0 up to 1 for each key, by the SplitMix64 generator's mixing step."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((keys ^ (keys >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53


def _below(location: np.ndarray, bound: float, rng: np.random.Generator) -> np.ndarray:
    """Gumbel noise around ``location``, given that it stays under ``bound``."""
    noise = np.log(-np.log(np.maximum(rng.random(np.shape(location)), 1e-300)))
    return location - np.logaddexp(location - bound, noise)


class _Search:
    """The paths found so far for one text, and the best noise of those that turn off from them."""

    def __init__(self, lattice: Lattice, roots: np.ndarray, seed: int):
        self.lattice, self.roots = lattice, roots
        self.rng = np.random.default_rng(seed)
        self.found: list[tuple[np.ndarray, float]] = []
        self.others: list[np.ndarray] = []  # for each path and step: the best noise of the paths that turn off there
        self.taken: dict[tuple[int, int], list[int]] = {}
        self.prefix, self.ahead, self.noise = np.empty(0, dtype=np.int64), roots, float(self.rng.gumbel())

    def add(self, rest: np.ndarray) -> None:
        """Take up the path of ``prefix`` and ``rest``, then find the noise of the next best."""
        own, path = len(self.prefix), np.concatenate([self.prefix, rest])
        log_p = self.lattice.log_p[path]
        before = np.cumsum(log_p) - log_p
        near = int(np.searchsorted(-before, -(FAINT + (before[own] if own < len(path) else 0.0)), side="right"))
        turn = np.full(max(near, own), NONE)
        with np.errstate(divide="ignore"):
            turn[own:near] = _below(before[own:near] + np.log1p(-np.exp(log_p[own:near])), self.noise, self.rng)
        self.found.append((path, float(log_p.sum())))
        self.others.append(turn)
        self.noise = max(float(x.max(initial=NONE)) for x in self.others)

    def turn_off(self) -> None:
        """Open the set of paths with the best noise: its common start, and the nodes to walk on from."""
        lattice = self.lattice
        best = max(range(len(self.others)), key=lambda i: self.others[i].max(initial=NONE))
        parent, step = self.found[best][0], int(self.others[best].argmax())
        used = self.taken.setdefault((best, step), [int(parent[step])])
        node = int(np.searchsorted(lattice.first, parent[step], side="right")) - 1
        edges = np.setdiff1d(np.arange(lattice.first[node], lattice.first[node + 1]), used)
        chances = np.exp(lattice.log_p[edges])
        edge = int(self.rng.choice(edges, p=chances / chances.sum()))
        used.append(edge)
        rest = 1 - np.exp(lattice.log_p[used]).sum()
        ahead = lattice.log_p[parent[:step]].sum()
        self.others[best][step] = _below(ahead + np.log(rest), self.noise, self.rng) if rest > 1e-15 and len(edges) > 1 else NONE
        part = int((lattice.to[parent[:step]] < lattice.n_ends).sum())
        self.prefix = np.append(parent[:step], edge)
        self.ahead = np.append(lattice.to[edge], self.roots[part + 1 :])


def sample_paths(lattice: Lattice, roots: list[np.ndarray], k: int, seeds: list[int]) -> list[list[tuple[np.ndarray, float]]]:
    """For each text up to ``k`` distinct paths through the parts at its ``roots``, each with the log of its chance of inclusion.

    That chance is taken given the noise of the first path left out, as in
    priority sampling. Alternatives with less than exp(-40) of a path's weight are
    left out. Results depend on a text and its seed, not on the texts beside it.
    """
    searches = [_Search(lattice, own, seed) for own, seed in zip(roots, seeds)]
    active = searches
    for _ in range(k):
        if not active:
            break
        counts = [len(s.ahead) for s in active]
        cuts = np.append(0, np.cumsum(counts))
        own = np.repeat(np.array([s.rng.integers(2**64, dtype=np.uint64) for s in active]), counts)
        place = (np.arange(cuts[-1]) - np.repeat(cuts[:-1], counts)).astype(np.uint64)
        edges, begins = lattice.walk(np.concatenate([s.ahead for s in active]), own + (place << np.uint64(32)))
        for s, a, b in zip(active, begins[cuts[:-1]], begins[cuts[1:]]):
            s.add(edges[a:b])
        active = [s for s in active if s.noise != NONE]
        if len(active[0].found if active else []) < k:
            for s in active:
                s.turn_off()
    return [[(path, _log_inclusion(log_p - s.noise) if s.noise != NONE else 0.0) for path, log_p in s.found] for s in searches]


def _log_inclusion(x: float) -> float:
    """log(1 - exp(-exp(x))), which is x itself where that is tiny."""
    return x if x < -30 else float(np.log(-np.expm1(-np.exp(min(x, 5.0)))))


def sample_segmentations(docs: DataFrame, vocabulary: Vocabulary, k: int = 2, smoothing: float = 0.001) -> DataFrame:
    """Encode each text in up to ``k`` distinct random ways and decode them again.

    One row per sample: ``doc_id``, ``sample`` (from 0), ``ids`` (piece IDs),
    ``log_inclusion`` and ``restored`` (the IDs decode to the text). ``smoothing``
    scales the pieces' scores; 0 makes all segmentations equally likely. Texts with
    fewer segmentations give fewer samples; a null or empty text gives one without
    pieces. The same key and text always give the same samples.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy()) // SLICE_BYTES
            cuts = np.flatnonzero(np.diff(size, prepend=-1, append=-1))
            for a, b in zip(cuts[:-1], cuts[1:]):
                yield encode_slice(batch.slice(a, b - a))

    def encode_slice(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = pc.fill_null(batch.column("text"), "")
        numbers: dict[str, int] = defaultdict()
        numbers.default_factory = numbers.__len__
        parts = [np.array([*map(numbers.__getitem__, vocabulary.parts(t))], dtype=np.int64) for t in texts.to_pylist()]
        lattice = Lattice(list(numbers), vocabulary, smoothing)
        seeds = [seed & (2**63 - 1) for seed in batch.column("seed").to_pylist()]
        found = sample_paths(lattice, [lattice.roots[own] for own in parts], k, seeds)
        rows = pa.array([row for row, own in enumerate(found) for _ in own], pa.int32())
        ids = lattice.piece_ids([path for own in found for path, _ in own])
        return pa.record_batch({
            "doc_id": batch.column("doc_id").take(rows), "sample": pa.array([i for own in found for i in range(len(own))], pa.int32()), "ids": ids,
            "log_inclusion": pa.array([chance for own in found for _, chance in own], pa.float64()),
            "restored": pc.equal(vocabulary.decode(ids), pc.replace_substring(texts, SPACE, " ").take(rows)),
        })

    docs = docs.select("doc_id", "text").withColumn("seed", F.xxhash64("doc_id"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(encode, f"doc_id {kind}, sample int, ids array<int>, log_inclusion double, restored boolean")
