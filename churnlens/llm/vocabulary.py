"""A piece vocabulary with scores, read from a SentencePiece model and matched by Aho-Corasick.

The vocabulary is small and fixed, so it travels with a task's function. Texts
are cut where no piece can cross, before a space mark that follows another
character and around line feeds. The parts are independent of each other.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass, field
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
#: What an unknown character scores below the worst piece, as in SentencePiece.
UNKNOWN_PENALTY = 10.0
#: Scores below this are placeholders of pieces that were never ranked; they count as just below the worst piece.
UNRANKED = -1e8


def default_model() -> str:
    """The piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Trie:
    """The pieces as a prefix tree in flat arrays, for vectorized steps.

    State s goes to ``following[base[s] + letter[c]]`` by character c if ``owner`` of
    that slot is s. ``piece[s]`` is the ID of the piece that ends there, or -1.
    """

    def __init__(self, numbers: dict[str, int]):
        children: list[dict[int, int]] = [{}]
        ended: dict[int, int] = {}
        letters = {c: i for i, c in enumerate(sorted(set("".join(numbers))), 1)}
        for text, number in numbers.items():
            state = 0
            for c in text:
                after = children[state].setdefault(letters[c], len(children))
                if after == len(children):
                    children.append({})
                state = after
            ended[state] = number
        self.letter = np.zeros(0x110000, dtype=np.int32)  # 0 stands for characters of no piece
        self.letter[[ord(c) for c in letters]] = list(letters.values())
        self.piece = np.full(len(children), -1, dtype=np.int32)
        self.piece[list(ended)] = list(ended.values())
        self.base = np.zeros(len(children), dtype=np.int32)
        slots: dict[int, tuple[int, int]] = {}
        base = 0
        for state, own in enumerate(children):
            while any(base + c in slots for c in own):
                base += 1
            self.base[state] = base
            slots |= {base + c: (state, after) for c, after in own.items()}
        self.owner, self.following = np.full((2, base + len(letters) + 1), -1, dtype=np.int32)
        self.owner[list(slots)], self.following[list(slots)] = np.array(list(slots.values()), dtype=np.int32).reshape(-1, 2).T

    def step(self, states: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """Where each state goes by its letter; -1 where no piece continues so."""
        slots = self.base[states] + letters
        return np.where(self.owner[slots] == states, self.following[slots], -1)


@dataclass
class Vocabulary:
    """Pieces by ID; ``scores`` has the pieces that can match text, ``byte_ids`` the ID of each byte."""

    pieces: list[bytes]
    scores: dict[str, tuple[int, float]]
    byte_ids: list[int]
    _parts: re.Pattern = field(default=re.compile(rf"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n"), repr=False)

    @property
    def unknown_score(self) -> float:
        return min(score for _, score in self.scores.values()) - UNKNOWN_PENALTY

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Finds every piece in a string; at each end the longest comes first."""
        out = ahocorasick.Automaton()
        for piece, (number, score) in self.scores.items():
            out.add_word(piece, (len(piece), number, score))
        out.make_automaton()
        return out

    @cached_property
    def trie(self) -> Trie:
        """Follows the pieces of many positions at once."""
        return Trie({piece: number for piece, (number, _) in self.scores.items()})

    @cached_property
    def weights(self) -> np.ndarray:
        """The score of each ID; the last is that of a character spelled in bytes."""
        out = np.full(len(self.pieces) + 1, self.unknown_score)
        for number, score in self.scores.values():
            out[number] = score
        return out

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("automaton", "trie", "weights")}

    def parts(self, text: str) -> list[str]:
        """The independent parts of a text: spaces become marks, with one more in front."""
        return self._parts.findall(SPACE + text.replace(" ", SPACE)) if text else []

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each sequence of IDs; a space mark in the original reads as a space."""
        pieces = pa.ListArray.from_arrays(ids.offsets, pa.array(self.pieces, pa.binary()).take(ids.values))
        marked = pc.binary_join(pieces, b"").cast(pa.string())
        return pc.utf8_slice_codeunits(pc.replace_substring(marked, SPACE, " "), 1)


def read_vocabulary(model_file: str) -> Vocabulary:
    """Read a model with byte pieces and plain normalization (no rewriting of characters)."""
    model = SentencePieceProcessor(model_file=model_file)
    pieces, scores, byte_ids = [], {}, [0] * 256
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[1:-1], 16)] = i
            pieces.append(bytes([int(piece[1:-1], 16)]))
        else:
            pieces.append(piece.encode())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                scores[piece] = (i, model.get_score(i))
    worst = min(score for _, score in scores.values() if score > UNRANKED)
    scores = {piece: (i, max(score, worst - 1)) for piece, (i, score) in scores.items()}
    if crossing := [p for p in scores if re.search(rf"[^{SPACE}]{SPACE}|\n", p)]:
        raise ValueError(f"pieces cross word starts or lines, so texts can't be cut there: {crossing[:3]}")
    return Vocabulary(pieces, scores, byte_ids)
