"""Language identification for texts that may mix languages.

Each word has a likelihood under each language, from the language's letter
trigrams. A text is a mixture: expectation-maximisation finds the share of words
from each language. Languages enter the mixture while they raise the likelihood
by more than a penalty, so a few odd words don't make a text bilingual.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.words import LOWER

#: Trigrams are hashed into so many bins: the size of a language's model.
BINS = 1 << 16
UNKNOWN = "und"
SLICE_BYTES = 2 << 20
#: A text's shares have settled when a step moves none of them by more.
SETTLED = 1e-3
#: Ends steps that rounding keeps from settling.
MOST_STEPS = 1000

_LETTERS = LOWER.copy()
_LETTERS[[i for i in range(128) if not chr(i).isalpha()]] = 32


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of trigram bins, one column for each language."""

    languages: list[str]
    log_p: np.ndarray


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bin of the trigram around each letter, each word's first letter, each text's first word."""
    closed = pc.binary_join_element_wise(pc.fill_null(texts, ""), "", "\n").cast(pa.large_binary())
    offsets = np.frombuffer(closed.buffers()[1], np.int64)[closed.offset : closed.offset + len(closed) + 1]
    data = _LETTERS[np.frombuffer(closed.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]]
    wide = np.pad(data, 1, constant_values=32).astype(np.uint32)
    code = (wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]) * np.uint32(2654435761) >> np.uint32(16)
    inside = data != 32
    starts = np.flatnonzero(inside & (wide[:-2] == 32))
    place = np.append(0, np.cumsum(inside))
    return code[inside], place[starts], np.searchsorted(starts, offsets - offsets[0])


def train_languages(labelled: DataFrame) -> LanguageModel:
    """Count letter trigrams over all rows with ``text`` and a non-null ``lang``.

    Each task sends one count a language and bin; the driver receives the model,
    whose size depends on the number of languages alone.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(BINS, dtype=np.int64))
        for batch in batches:
            for lang in pc.unique(batch.column("lang")).to_pylist():
                own = batch.filter(pc.equal(batch.column("lang"), lang)).column("text")
                for at in range(0, len(own), 500):
                    counts[lang] += np.bincount(_trigrams(own.slice(at, 500))[0], minlength=BINS)
        for lang, n in counts.items():
            bins = np.flatnonzero(n)
            yield pa.record_batch({"lang": pa.array([lang] * len(bins), pa.string()), "bin": bins.astype(np.int32), "n": n[bins]})

    rows = labelled.select("text", "lang").dropna().mapInArrow(count, "lang string, bin int, n long")
    found = rows.groupBy("lang", "bin").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(pc.unique(found["lang"]).to_pylist())
    counts = np.full((BINS, len(languages)), 0.5)
    np.add.at(counts, (found["bin"].to_numpy(), pc.index_in(found["lang"], pa.array(languages, pa.string())).to_numpy()), found["n"].to_numpy())
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32))


def settled_shares(relative: np.ndarray, size: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Expectation-maximisation from ``share`` until each text's shares settle, for each text by itself.

    ``relative`` has a row of likelihoods for each word; text i has ``size[i]`` of them.
    A text with one language left has settled already.
    """
    out = share.copy()
    todo = np.flatnonzero((share > 0).sum(axis=1) > 1)
    moving = np.zeros(len(size), dtype=bool)
    moving[todo] = True
    words = relative[np.repeat(moving, size)]
    size, share, moving = size[todo], share[todo], moving[todo]
    for _ in range(MOST_STEPS):
        if not len(todo):
            break
        text, first = np.repeat(np.arange(len(todo)), size), np.cumsum(size) - size
        part = words / np.einsum("ij,ij->i", words, share[text])[:, None]
        after = share * np.add.reduceat(part, first, axis=0) / size[:, None]
        out[todo[moving]] = after[moving]
        moving &= np.abs(after - share).max(axis=1) > SETTLED
        share = after
        if moving.sum() < 0.8 * len(todo):  # leave out settled texts now and then: doing so copies the rest
            words = words[moving[text]]
            todo, size, share, moving = todo[moving], size[moving], share[moving], moving[moving]
    return out


def mixtures(likelihood: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """Each text's share of each language, zero outside the selected set.

    ``likelihood`` has a row of log-likelihoods for each word; text i, which must
    have words, has the rows from ``first[i]`` on.
    """
    size = np.diff(np.append(first, len(likelihood)))
    text = np.repeat(np.arange(len(first)), size)
    best = likelihood.max(axis=1)
    relative = np.exp(np.maximum(likelihood - best[:, None], -500.0).astype(np.float64))

    def fit(share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        share = settled_shares(relative, size, share)
        return share, np.add.reduceat(np.log(np.einsum("ij,ij->i", relative, share[text])), first)

    full = np.full((len(first), likelihood.shape[1]), 1 / likelihood.shape[1])
    rank = np.argsort(np.argsort(-fit(full)[0], axis=1, kind="stable"), axis=1)
    chosen, score = fit((rank < 1) / 1.0)
    growing = np.ones(len(first), dtype=bool)
    for n in range(2, likelihood.shape[1] + 1):
        share, fitted = fit(np.where(growing[:, None], (rank < n) / n, chosen))
        fitted -= penalty * (n - 1) * np.log(size + 1)
        growing &= fitted > score
        chosen, score = np.where(growing[:, None], share, chosen), np.where(growing, fitted, score)
        if not growing.any():
            break
    return chosen


def identify_languages(docs: DataFrame, model: LanguageModel, penalty: float = 4.0) -> DataFrame:
    """The languages of each row's whole ``text``.

    One row per input row: ``doc_id``, ``lang`` (the language with the largest
    share; of equal ones the first by name), ``share`` (0 to 1) and ``languages``
    (the selected set, largest first). A null text, or one without letters, is
    ``und`` with share 0 and no languages. ``penalty`` is the gain in log-likelihood
    that a further language needs, times the logarithm of the number of words.
    """

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy()) // SLICE_BYTES
            cuts = np.flatnonzero(np.diff(size, prepend=-1, append=-1))
            for a, b in zip(cuts[:-1], cuts[1:]):
                yield identify_slice(batch.slice(a, b - a))

    def identify_slice(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column("text")
        share = np.zeros((len(batch), len(model.languages)))
        code, starts, first = _trigrams(texts)
        worded = np.flatnonzero(np.diff(first))
        if len(worded) and model.languages:
            share[worded] = mixtures(np.add.reduceat(model.log_p[code], starts, axis=0), first[worded], penalty)
        share[~pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)] = 0
        order = np.argsort(-share, axis=1, kind="stable")
        sets = [[model.languages[j] for j in row if own[j] > 0] for row, own in zip(order, share)]
        return pa.record_batch({
            "doc_id": batch.column("doc_id"), "lang": pa.array([x[0] if x else UNKNOWN for x in sets], pa.string()),
            "share": np.minimum(share.max(axis=1, initial=0.0), 1.0), "languages": pa.array(sets, pa.list_(pa.string())),
        })

    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(identify, f"doc_id {kind}, lang string, share double, languages array<string>")
