"""Word and word-window hashes of whole Arrow batches of texts, in numpy.

Texts are UTF-8 bytes; every delimiter is an ASCII byte, so words are found on
bytes. A word's 64-bit hash mixes its bytes eight at a time; a window's hash is
a weighted sum of its words' hashes, mixed again. Two windows with the same
words have the same hash; different ones collide with chance 2**-64.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: True for the bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE = np.zeros(256, dtype=bool)
WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: Maps A-Z to a-z and keeps every other byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_M1, _M2 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(33))) * _M1
    x = (x ^ (x >> np.uint64(33))) * _M2
    return x ^ (x >> np.uint64(33))


@dataclass
class Words:
    """The words of a batch of texts; text i has words first[i] to first[i + 1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """The text's number for each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash for each word."""
        blocks = np.ndarray(len(self.data), dtype="<u8", buffer=np.append(self.data, np.zeros(8, np.uint8)), strides=(1,))
        length = self.ends - self.starts
        out = length.astype(np.uint64)
        todo, at = np.arange(len(out)), 0
        while len(todo):
            left = length[todo] - at
            out[todo] = mix(out[todo] ^ (blocks[self.starts[todo] + at] & _LOW_BYTES[np.minimum(left, 8)])) + np.uint64(at + 1)
            todo, at = todo[left > 8], at + 8
        return out


def split_words(texts: pa.ChunkedArray | pa.Array, lower: bool = False, between: np.ndarray = WHITE) -> Words:
    """Words between white space, or other ASCII bytes flagged in ``between``, of each text; a null text has none."""
    closed = pc.binary_join_element_wise(pc.fill_null(texts, ""), "", "\n")
    if isinstance(closed, pa.ChunkedArray):
        closed = closed.combine_chunks()
    wide = closed.cast(pa.large_string())
    offsets = np.frombuffer(wide.buffers()[1], dtype=np.int64)[wide.offset : wide.offset + len(wide) + 1] if len(wide) else np.zeros(1, np.int64)
    data = np.frombuffer(wide.buffers()[2] or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    if lower:
        data = LOWER[data]
    edge = np.flatnonzero(np.diff(between[data], prepend=True))
    starts, ends = edge[0::2], edge[1::2]
    return Words(data, starts, ends, np.searchsorted(starts, offsets - offsets[0]))


def window_hashes(hashes: np.ndarray, size: int, seed: int = 1) -> np.ndarray:
    """A hash for each run of ``size`` neighbouring words, across texts; mask with ``whole_windows``."""
    n = max(0, len(hashes) - size + 1)
    out = np.full(n, seed, dtype=np.uint64)
    weights = mix(np.arange(1, size + 1, dtype=np.uint64) + np.uint64(seed << 20)) | np.uint64(1)
    for j in range(size):
        out += hashes[j : j + n] * weights[j]
    return mix(out)


def whole_windows(text_of: np.ndarray, size: int) -> np.ndarray:
    """Positions of the windows that lie within one text."""
    n = max(0, len(text_of) - size + 1)
    return np.flatnonzero(text_of[:n] == text_of[size - 1 : size - 1 + n])
