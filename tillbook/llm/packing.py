"""Concatenate-and-cut packing of documents into training sequences of one length."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.keys import materialize
from tillbook.llm.text_ids import word_encoder

_ENCODED = "part int, doc_id long, local_start long, tokens long, width int, ids binary"
_PIECE = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)
_ENCODED_AT_ONCE = 500
_PIECES_AT_ONCE = 4096


def pack(docs: DataFrame, tokenizer_path: str, end_id: int, window: int = 1024) -> DataFrame:
    """Lay all `docs` (doc_id, text) end to end and cut the stream every `window` tokens.

    First pass: encode each document (its ids, then `end_id`), and total the
    tokens of each partition. Prefix sums over those totals give every partition, and with
    it every document, its place in the whole stream. Second pass: cut at the
    multiples of `window`. Only the last sequence can need padding.

    Returns one boundary record per piece: doc_id, start (the document's ids
    before it), length, ids_crc32 (of the piece's ids as little-endian unsigned
    32-bit integers), doc_tokens, sequence_id, offset (the piece's place in its
    sequence) and ids (packed little-endian, 16 or 32 bits each). A null text
    is empty and still has its end id, repeated rows are packed separately,
    other columns are ignored, and an empty table gives no pieces.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        width = encoder.dtype.itemsize
        end = np.array([end_id], dtype=encoder.dtype).tobytes()
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, _ENCODED_AT_ONCE):
                some = batch.slice(at, _ENCODED_AT_ONCE)
                ids = [packed + end for packed in encoder.encode(some.column(1).to_pylist())]
                tokens = np.array([len(x) // width for x in ids])
                starts = start + np.cumsum(tokens) - tokens
                start += int(tokens.sum())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(ids), part), pa.int32()),
                        some.column(0),
                        pa.array(starts, pa.int64()),
                        pa.array(tokens, pa.int64()),
                        pa.array(np.full(len(ids), width), pa.int32()),
                        pa.array(ids, pa.binary()),
                    ],
                    names=["part", "doc_id", "local_start", "tokens", "width", "ids"],
                )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:
            for doc_id, begin, width, packed in zip(*(c.to_pylist() for c in batch.columns)):
                ids = np.frombuffer(packed, dtype=f"<u{width}")
                bounds = [0, *range(window - begin % window, len(ids), window), len(ids)]
                for a, b in zip(bounds, bounds[1:]):
                    crc = zlib.crc32(ids[a:b].astype("<u4").tobytes())
                    place = divmod(begin + a, window)
                    rows.append((doc_id, a, b - a, crc, len(ids), *place, ids[a:b].tobytes()))
                    if len(rows) == _PIECES_AT_ONCE:
                        yield _pieces(rows)
                        rows = []
        if rows:
            yield _pieces(rows)

    slim = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    encoded = materialize(slim.mapInArrow(encode, _ENCODED))
    # The packed bytes are not read for the totals, which have one row per partition.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    last = encoded.groupBy("part").agg(F.max(F.col("local_start") + F.col("tokens")).alias("tokens"))
    bases = last.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base"))
    placed = encoded.join(F.broadcast(bases), "part").select(
        "doc_id", (F.col("base") + F.col("local_start")).alias("begin"), "width", "ids"
    )
    return placed.mapInArrow(cut, _PIECE)


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64()] * 7 + [pa.binary()]
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
