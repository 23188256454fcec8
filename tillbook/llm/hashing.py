"""64-bit hashes of spans and words over whole batches of texts, as numpy arrays.

A text column's bytes lie in one buffer. Prefix sums of a polynomial over that
buffer give the hash of any span in constant time, so that words, shingles and
byte windows need no Python string each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_LETTERS = np.random.default_rng(11).integers(0, 2**64, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
# All ASCII but letters and digits; the bytes of other characters are never here.
NO_TERM = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def text_batches(column: pa.Array, most_bytes: int = 1 << 22) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole texts of about `most_bytes` or one text each.

    Yields the row number of the first text, the run's UTF-8 bytes and the
    texts' bounds in them (one more than texts). Nulls count as empty.
    """
    column = column.fill_null("") if column.null_count else column
    if not len(column):
        return
    _, offsets, data = column.buffers()
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    bounds = np.frombuffer(offsets, dtype=kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + most_bytes, "right")) - 1)
        last = min(last, len(column))
        own = bounds[first:last + 1]
        yield first, data[own[0]:own[-1]], own - own[0]
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_kept_powers: list[np.ndarray] = []


def _powers(n: int) -> list[np.ndarray]:
    """Powers 0 to `n` or more of the base and of its inverse, kept until more are needed."""
    if not _kept_powers or len(_kept_powers[0]) <= n:
        size = 1 << max(20, n.bit_length())
        _kept_powers[:] = [
            np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size, b, dtype=np.uint64))])
            for b in (_BASE, pow(_BASE, -1, 2**64))
        ]
    return _kept_powers


class Spans:
    """Hashes of any spans of one run of bytes."""

    def __init__(self, data: np.ndarray):
        powers, self.inverse = _powers(len(data))
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_LETTERS[data] * powers[:len(data)], out=self.sums[1:])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])

    def rolling(self, width: int) -> np.ndarray:
        """Hashes of all spans of `width` bytes, by start."""
        n = len(self.sums) - width
        return mix((self.sums[width:] - self.sums[:n]) * self.inverse[:n])


def words(data: np.ndarray, bounds: np.ndarray, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text, A-Z in lower case, and where each text's words begin.

    Words are runs of bytes other than those marked in `between`, by default ASCII white
    space. The second array has one more entry than there are texts.
    """
    solid = ~between[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[bounds] = True
    before = np.concatenate([[False], solid])
    start = np.flatnonzero(solid & (~before[:-1] | edge[:-1]))
    end = np.flatnonzero(before[1:] & (~np.concatenate([solid[1:], [False]]) | edge[1:])) + 1
    return Spans(_LOWER[data]).hash(start, end), np.searchsorted(start, bounds)


def shingles(word: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of `width` words of one text; of its whole sequence if it has fewer words."""
    if not len(word):
        return word
    width = min(width, len(word))
    total = np.full(len(word) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        total = mix(total + word[i:len(word) - width + 1 + i])
    return total
