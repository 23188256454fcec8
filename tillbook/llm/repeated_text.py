"""Exact repeated passages: suffixes sampled by content, named, and induced level by level.

A passage of `width` bytes repeats if two suffixes of the corpus share their
first `width` bytes. Ordering every suffix takes many times the corpus in disk
space, so this module keeps the two ideas of induced sorting and leaves the rest to Spark's
spilling shuffles. Only sampled suffixes are ordered at first: in every `width`
bytes the sample is chosen by content alone, so equal passages choose the same
sample. And what the sample settles is induced for all suffixes that lead up to it; only
what stays open is looked at again, in finer pieces.

At each level a piece is a run of neighbouring passages with two names: `core`,
of bytes that all its passages contain, and `full`, of all bytes that they cover. A core that occurs once settles that
none of them repeats. A full name that occurs again settles that all of them
do. Otherwise the piece is cut into finer ones, down to single passages.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.keys import materialize
from tillbook.llm.hashing import Spans, mix, text_batches

_PIECE = "key long, at int, n int, anchor int, core long, full long"
_NAMES = [c.split()[0] for c in _PIECE.split(", ")]
_FINER = (16, 1)
_PLACE = np.uint64((1 << 24) - 1)
_AT_ONCE = 1 << 19  # bytes of text; each takes up to 80 bytes of memory while it is looked at


def _samples(data: np.ndarray, bounds: np.ndarray, width: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of passages that share a sample: text, start, length and sample (places in `data`), core and full name.

    The sample of a passage is the place of its smallest `gram`-byte hash.
    """
    if len(data) < width:
        return (np.zeros(0, int),) * 6
    spans = Spans(data)
    name = spans.rolling(gram)
    least = (name & ~_PLACE) | np.arange(len(name), dtype=np.uint64)
    span, grams = 1, width - gram + 1
    while 2 * span <= grams:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < grams:
        least = np.minimum(least[:span - grams], least[grams - span:])
    sample = (least & _PLACE).astype(np.int64)
    whole = np.flatnonzero(np.diff(bounds) >= width)
    inside = np.zeros(len(sample) + 1, dtype=np.int8)
    inside[bounds[whole]] = 1
    inside[bounds[whole + 1] - width + 1] -= 1
    inside = np.cumsum(inside[:-1]).astype(bool)
    cut = np.concatenate([[True], (sample[1:] != sample[:-1]) | (inside[1:] != inside[:-1])])
    start = np.flatnonzero(cut)
    end = np.append(start[1:], len(sample))
    start, end = start[inside[start]], end[inside[start]]
    sample = sample[start]
    full = mix(spans.hash(start, end + width - 1) + (sample - start).astype(np.uint64))
    return np.searchsorted(bounds, start, "right") - 1, start, end - start, sample, name[sample], full


def _sampled(docs: DataFrame, width: int, gram: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = batch.column(0).to_numpy()
            for first, data, bounds in text_batches(batch.column(1), _AT_ONCE):
                for begin in range(0, max(1, len(data)), 2 * _AT_ONCE):  # more than one step for a very long text only
                    part = data[begin:begin + 2 * _AT_ONCE + width - 1]
                    own = bounds if len(part) == len(data) else np.array([0, len(part)])
                    text, start, n, sample, core, full = _samples(part, own, width, gram)
                    yield _pieces(key[first + text], start - own[text] + begin, n, sample - own[text] + begin, core, full)

    return docs.mapInArrow(run, _PIECE)


def _pieces(*columns: np.ndarray) -> pa.RecordBatch:
    kinds = [np.int64, np.int32, np.int32, np.int32, np.int64, np.int64]
    return pa.RecordBatch.from_arrays([pa.array(c.astype(k)) for c, k in zip(columns, kinds)], names=_NAMES)


def _finer(texts: DataFrame, runs: DataFrame, width: int, step: int) -> DataFrame:
    """Cut runs of passages into pieces of up to `step`, at places that depend on their distance from the sample."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for key, packed, found in zip(*(batch.column(c) for c in ("key", "packed", "runs"))):
                spans = Spans(np.frombuffer(unpack(packed.as_py()), dtype=np.uint8))
                at, n, anchor = (found.values.field(i).to_numpy().astype(np.int64) for i in range(3))
                passage = np.repeat(at, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                sample = np.repeat(anchor, n)
                block = (sample - passage) // step
                cut = np.concatenate([[True], (block[1:] != block[:-1]) | (np.diff(passage) != 1) | (np.diff(sample) != 0)])
                first = np.flatnonzero(cut)
                size = np.diff(np.append(first, len(passage)))
                start, sample, block = passage[first], sample[first], block[first]
                # All passages of a block start between its far and its near end, whether or not this text has them all.
                core = spans.hash(sample - block * step, sample - (block + 1) * step + 1 + width)
                full = mix(spans.hash(start, start + size - 1 + width) + (sample - start).astype(np.uint64))
                yield _pieces(np.full(len(start), key.as_py()), start, size, sample, mix(core + block.astype(np.uint64)), full)

    return _with_runs(texts, runs).mapInArrow(run, _PIECE)


def _with_runs(texts: DataFrame, runs: DataFrame) -> DataFrame:
    listed = runs.groupBy("key").agg(F.collect_set(F.struct("at", "n", "anchor")).alias("runs"))
    return texts.join(listed, "key").select("key", "packed", F.sort_array("runs").alias("runs"))


def _settle(pieces: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Runs of repeated passages, and runs that need a closer look."""
    # Stored names let the joins split a core that very many pieces share.
    again = materialize(pieces.groupBy("core").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("core"))
    live = materialize(pieces.join(again, "core"))
    classes = materialize(
        live.groupBy("core", "full").agg(
            F.count(F.lit(1)).alias("count"), F.min(F.struct("key", "at", "n", "anchor")).alias("one")
        )
    )
    repeated = live.join(classes.where("count > 1").select("core", "full"), ["core", "full"])
    unlike = classes.groupBy("core").agg(F.count(F.lit(1)).alias("_n"), F.min("count").alias("_least"))
    unlike = materialize(unlike.where("_n > 1 and _least = 1").select("core"))
    runs = ["key", "at", "n", "anchor"]
    return repeated.select(runs), classes.join(unlike, "core").select("one.*")


def remove_repeats(docs: DataFrame, width: int = 200, gram: int = 48) -> DataFrame:
    """Remove from `docs` (doc_id, text) every byte that a repeated passage of `width` bytes covers.

    A passage repeats if the same bytes start anywhere else, in the same text or
    another, overlapping or not; passages do not cross texts. All is judged on the input.

    Returns one row per input row: doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept_sha256 (of the remaining
    bytes, joined) and removed (those runs as start and end). Nulls count as empty texts, repeated rows remove each
    other, other columns are ignored, and an empty table gives an empty result.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    slim = docs.select(F.xxhash64(text).alias("key"), text.alias("text"), F.col("doc_id").cast("long"))
    rows = materialize(
        slim.select("doc_id", "key", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("whole"))
    )
    found, unsettled = _settle(_sampled(slim.select("key", "text"), width, gram))
    settled = [found]
    texts = _texts(slim, rows, found.select("key").union(unsettled.select("key")))
    for step in _FINER:
        found, unsettled = _settle(materialize(_finer(texts, unsettled, width, step)))
        settled.append(found)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            out = []
            for key, packed, runs in zip(*(batch.column(c) for c in ("key", "packed", "runs"))):
                data = unpack(packed.as_py())
                start = runs.values.field(0).to_numpy().astype(np.int64)
                end = np.maximum.accumulate(start + runs.values.field(1).to_numpy() - 1 + width)
                apart = np.flatnonzero(start[1:] > end[:-1])
                spans = list(zip(start[np.append(0, apart + 1)].tolist(), end[np.append(apart, len(end) - 1)].tolist()))
                rest, last = hashlib.sha256(), 0
                for a, b in spans:
                    rest.update(data[last:a])
                    last = b
                rest.update(data[last:])
                out.append((key.as_py(), sum(b - a for a, b in spans), len(spans), rest.hexdigest(), spans))
            if out:
                span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), span]
                columns = [list(c) for c in zip(*out)]
                columns[4] = [[{"start": a, "end": b} for a, b in s] for s in columns[4]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds)], names=["key", "n_removed", "n_spans", "rest", "removed"]
                )

    removed = _with_runs(texts, reduce(DataFrame.union, settled)).mapInArrow(
        cut, "key long, n_removed long, n_spans long, rest string, removed array<struct<start:long,end:long>>"
    )
    return rows.join(removed, "key", "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).cast("long").alias("n_spans"),
        F.coalesce("rest", "whole").alias("kept_sha256"),
        "removed",
    )


def _texts(slim: DataFrame, rows: DataFrame, keys: DataFrame) -> DataFrame:
    """One compressed copy of each text that `keys` name."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            packed = [squeeze(t.as_py().encode()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(packed, pa.binary()), batch.column(2)], names=["key", "packed", "doc_id"]
            )

    one_each = rows.groupBy("key").agg(F.min("doc_id").alias("_doc")).join(keys.distinct(), "key")
    packed = slim.mapInArrow(pack, "key long, packed binary, doc_id long")
    chosen = packed.join(one_each, (packed["key"] == one_each["key"]) & packed["doc_id"].eqNullSafe(one_each["_doc"]))
    return materialize(chosen.select(packed["key"], "packed").dropDuplicates(["key"]))
