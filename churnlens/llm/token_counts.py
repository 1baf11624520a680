"""Count a text's tokens under a unigram vocabulary without building them.

For each part of a text, Aho-Corasick lists the pieces that end at each
character. Dynamic programming carries only the best score and its number of
pieces. Ties go to the piece that starts first, as the tokenizer has it.
Parts repeat a lot, so each task remembers their counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from churnlens.llm.vocabulary import Vocabulary

#: Parts remembered by a task before it starts afresh; bounds its memory.
REMEMBERED = 500_000


class PartCounts(dict):
    """The number of tokens of each part, worked out when first asked for."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.automaton, self.unknown = vocabulary.automaton, vocabulary.unknown_score
        self.single = frozenset(piece for piece in vocabulary.scores if len(piece) == 1)

    def __missing__(self, part: str) -> int:
        out = self[part] = self.count(part) if self.single.issuperset(part) else self.count_with_bytes(part)
        return out

    def count(self, part: str) -> int:
        """For parts whose every character is a piece, so that some piece ends at each."""
        scores, counts = [0.0], [0]
        for last, (length, _, score) in self.automaton.iter(part):
            start = last + 1 - length
            total = scores[start] + score
            if last + 1 == len(scores):
                scores.append(total)
                counts.append(counts[start] + 1)
            elif total > scores[-1]:
                scores[-1], counts[-1] = total, counts[start] + 1
        return counts[-1]

    def count_with_bytes(self, part: str) -> int:
        """For parts with characters that may have to be spelled in bytes."""
        scores, counts = [0.0] + [None] * len(part), [0] * (len(part) + 1)
        ended = 0

        def close(upto: int) -> None:
            """A character that is no piece by itself may also be spelled in bytes."""
            for end in range(ended + 1, upto + 1):
                if part[end - 1] not in self.single and (scores[end] is None or scores[end - 1] + self.unknown > scores[end]):
                    scores[end] = scores[end - 1] + self.unknown
                    counts[end] = counts[end - 1] + len(part[end - 1].encode())

        for last, (length, _, score) in self.automaton.iter(part):
            if last > ended:
                close(last)
                ended = last
            end = last + 1
            total = scores[end - length] + score
            if scores[end] is None or total > scores[end]:
                scores[end], counts[end] = total, counts[end - length] + 1
        close(len(part))
        return counts[-1]


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id`` and ``n_tokens`` (long) of each row's ``text``.

    A null or empty text has no tokens. Characters without a piece count as their
    UTF-8 bytes. Scores are added up in double precision within each part; the
    tokenizer adds in single precision over the text, so where its sums round, a
    tie can fall differently in very long texts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = PartCounts(vocabulary)
        for batch in batches:
            counts = []
            for text in batch.column("text"):
                counts.append(sum(map(known.__getitem__, vocabulary.parts(text.as_py() or ""))))
                if len(known) > REMEMBERED:
                    known.clear()
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_tokens": np.array(counts, dtype=np.int64)})

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(count, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long")
