"""Fill-in-the-middle examples: documents cut at line ends into prefix, middle and suffix, and put in another order."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from struct import unpack

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.hashing import Spans, text_batches

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_EXAMPLE = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
_WINDOW = 32  # bytes that decide whether a chunk ends
_CHUNK = 1024  # mean bytes of a chunk
_CONTINUED = bytes(range(0x80, 0xC0))  # UTF-8 bytes that start no character


class ChunkCounts:
    """What lies in each chunk of text: its characters and where its lines end.

    Chunks end where a hash of the last bytes says so, so that texts which share a
    passage share its chunks, wherever it stands. A chunk's counts are made once and found
    again by its content, which the dictionary compares in full. `remembered` bounds the chunks kept in memory.
    """

    def __init__(self, remembered: int = 50_000):
        self.remembered = remembered
        self.known: dict[bytes, tuple[int, np.ndarray]] = {}

    def of(self, chunk: bytes) -> tuple[int, np.ndarray]:
        """Characters of `chunk`, and the positions behind its line feeds."""
        found = self.known.get(chunk)
        if found is None:
            if len(self.known) >= self.remembered:
                self.known.clear()
            found = characters(chunk), np.flatnonzero(np.frombuffer(chunk, dtype=np.uint8) == 10) + 1
            self.known[chunk] = found
        return found


def characters(text: bytes) -> int:
    """Code points of UTF-8 text; a character counts where it starts."""
    return len(text.translate(None, _CONTINUED))


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Where the content-defined chunks of a run of bytes end, whatever texts it holds."""
    if len(data) < _WINDOW:
        return np.zeros(0, dtype=np.int64)
    return np.flatnonzero(Spans(data).rolling(_WINDOW) % np.uint64(_CHUNK) == 0) + _WINDOW


class _Text:
    """One text as chunks with running totals, which place any line end without a scan of the whole."""

    def __init__(self, text: bytes, ends: np.ndarray, counts: ChunkCounts):
        self.text, self.bounds = text, [0, *ends.tolist(), len(text)]
        self.chunks = [counts.of(text[a:b]) for a, b in zip(self.bounds, self.bounds[1:])]
        self.chars = np.cumsum([0, *(c for c, _ in self.chunks)])
        self.lines = np.cumsum([0, *(len(e) for _, e in self.chunks)])
        self.units = int(self.lines[-1]) + (len(text) > 0 and text[-1:] != b"\n")

    def after(self, units: int) -> tuple[int, int]:
        """Bytes and characters of the first `units` lines."""
        if units == 0:
            return 0, 0
        if units > self.lines[-1]:
            return len(self.text), int(self.chars[-1])
        chunk = int(np.searchsorted(self.lines, units)) - 1
        start = self.bounds[chunk]
        end = start + int(self.chunks[chunk][1][units - self.lines[chunk] - 1])
        return end, int(self.chars[chunk]) + characters(self.text[start:end])


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first: int = 50) -> DataFrame:
    """Turn `docs` (doc_id, text) into examples that ask for the middle of a text after both its sides.

    Lines (with their line feed) are the units. Two cuts, drawn from a hash of `seed` and doc_id, part a
    text into prefix, middle and suffix, each of which may be empty. `percent` of the documents are
    turned; of these, `suffix_first` in a hundred have the form "spm", which starts with the suffix, and the others
    "psm", which starts with the prefix. A text that is empty or holds one of the markers stays "plain", as it is.

    Returns one row per input row: doc_id, n (lines), form, prefix_chars and middle_chars (characters;
    null if plain) and output. `restored` turns an output back. A null text counts as empty, rows that repeat a
    doc_id are cut by the same draw, a null doc_id draws as the word "null", other columns are ignored and an empty table gives no rows.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = ChunkCounts()
        for batch in batches:
            for first, data, bounds in text_batches(batch.column(1)):
                ends, whole = chunk_ends(data), data.tobytes()
                keys = batch.column(0).slice(first, len(bounds) - 1)
                low, high = np.searchsorted(ends, bounds[:-1], "right"), np.searchsorted(ends, bounds[1:], "left")
                rows = []
                for key, a, b, i, j in zip(keys.to_pylist(), bounds.tolist(), bounds[1:].tolist(), low, high):
                    text = _Text(whole[a:b], ends[i:j] - a, counts)
                    rows.append((text.units, *_example(text, f"{seed}:{'null' if key is None else key}", percent, suffix_first)))
                kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
                columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays(
                    [keys, *columns], names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(build, _EXAMPLE)


def _example(text: _Text, draw: str, percent: int, suffix_first: int) -> tuple[str, int | None, int | None, bytes]:
    first, second, turned, order = unpack(">4I", sha256(draw.encode()).digest()[:16])
    p, s, m = (x.encode() for x in (PREFIX, SUFFIX, MIDDLE))
    whole = text.text
    if not whole or p in whole or s in whole or m in whole or turned % 100 >= percent:
        return "plain", None, None, whole
    cuts = sorted((first % (text.units + 1), second % (text.units + 1)))
    (a, before), (b, until) = (text.after(x) for x in cuts)
    if order % 100 < suffix_first:
        return "spm", before, until - before, b"".join((s, whole[b:], p, whole[:a], m, whole[a:b]))
    return "psm", before, until - before, b"".join((p, whole[:a], s, whole[b:], m, whole[a:b]))


def restored(output: Column, form: Column) -> Column:
    """The text that `fill_in_middle` made an output of."""

    def between(start: str, end: str) -> Column:
        return F.substring_index(F.substring_index(output, start, -1), end, 1)

    middle = F.substring_index(output, MIDDLE, -1)
    prefix = F.when(form == "spm", between(PREFIX, MIDDLE)).otherwise(between(PREFIX, SUFFIX))
    suffix = F.when(form == "spm", between(SUFFIX, PREFIX)).otherwise(between(SUFFIX, MIDDLE))
    return F.when(form == "plain", output).otherwise(F.concat(prefix, middle, suffix))
