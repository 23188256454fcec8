"""Token-id files: flat unsigned integers plus 64-bit document offsets.

Format of a written folder:

* `<shard>.ids`: the token ids of the shard's documents, one after the other,
  as little-endian unsigned integers of the width given in the manifest
* `<shard>.offsets`: little-endian 64-bit integers, one per document and a last
  one for the end: where in `<shard>.ids` each document starts, in ids
* `<shard>.keys`: the documents' doc_id as little-endian 64-bit integers
* `manifest`: a Parquet table with one row per shard in corpus order: its
  number of documents, tokens and null keys (which come first), and `base`,
  the ids of all shards before it

A training job maps the files into memory and finds document i at
base + offsets[i] without reading anything else.
"""

from __future__ import annotations

import posixpath
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.keys import materialize
from tillbook.llm.text_ids import word_encoder

_SHARD = "part int, shard string, width int, documents long, null_keys long, tokens long"
_DOCUMENT = "doc_id long, start long, n_tokens long, ids_crc32 long"
_ENCODED_AT_ONCE = 500
_READ_AT_ONCE = 4096


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int) -> DataFrame:
    """Encode `docs` (doc_id, text) into token files below `folder`, in ascending doc_id order.

    Each document is its text's ids and then `end_id`. A null text counts as
    empty, a null doc_id sorts first, rows that repeat a doc_id are separate
    documents, other columns are ignored, and an empty table gives an empty
    manifest. Returns the manifest.

    Every attempt of a task writes files under names of its own and only the
    attempt that Spark commits enters the manifest, so a lost executor leaves
    unused files at worst.
    """
    spark = docs.sparkSession

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        end = np.array([end_id], dtype=encoder.dtype).tobytes()
        shard = uuid.uuid4().hex
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        ids = None
        lengths, keys, nulls = [], [], 0
        for batch in batches:
            if ids is None:
                ids = store.open_output_stream(posixpath.join(path, f"{shard}.ids"))
            key = batch.column(0)
            nulls += key.null_count
            keys.append(key.fill_null(0).to_numpy(zero_copy_only=False).astype("<i8"))
            for at in range(0, batch.num_rows, _ENCODED_AT_ONCE):
                for packed in encoder.encode(batch.column(1).slice(at, _ENCODED_AT_ONCE).to_pylist()):
                    lengths.append(len(packed) // encoder.dtype.itemsize + 1)
                    ids.write(packed)
                    ids.write(end)
        if ids is None:
            return
        ids.close()
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype("<i8")
        for name, values in (("offsets", offsets), ("keys", np.concatenate(keys))):
            with store.open_output_stream(posixpath.join(path, f"{shard}.{name}")) as out:
                out.write(values.tobytes())
        row = [TaskContext.get().partitionId(), shard, encoder.dtype.itemsize, len(lengths), nulls, int(offsets[-1])]
        names = ["part", "shard", "width", "documents", "null_keys", "tokens"]
        kinds = [pa.int32(), pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names=names)

    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        # The text's hash parts the rows that share a doc_id or have none.
        .repartitionByRange(shards, "doc_id", F.xxhash64("text"))
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
    )
    written = materialize(ordered.mapInArrow(write, _SHARD))
    # One row per shard: a single window task over them stays small at any corpus size.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    manifest = written.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    path = posixpath.join(folder, "manifest")
    manifest.coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


def _map(store: fs.FileSystem, path: str, dtype: str) -> np.ndarray:
    """A file as an array: mapped into memory where the store allows it, else read."""
    if isinstance(store, fs.LocalFileSystem):
        with pa.memory_map(path) as source:
            return np.frombuffer(source.read_buffer(), dtype=dtype)
    with store.open_input_file(path) as source:
        return np.frombuffer(source.read_buffer(), dtype=dtype)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents of a written folder back: doc_id, start (ids of all documents before
    it), n_tokens and ids_crc32 (of its ids as little-endian unsigned 32-bit integers)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for shard in batch.to_pylist():
                ids, offsets, keys = (
                    _map(store, posixpath.join(path, f"{shard['shard']}.{name}"), kind)
                    for name, kind in (("ids", f"<u{shard['width']}"), ("offsets", "<i8"), ("keys", "<i8"))
                )
                for at in range(0, len(keys), _READ_AT_ONCE):
                    rows = range(at, min(at + _READ_AT_ONCE, len(keys)))
                    crc = [zlib.crc32(ids[offsets[i]:offsets[i + 1]].astype("<u4").tobytes()) for i in rows]
                    part = slice(rows.start, rows.stop)
                    null = np.arange(rows.start, rows.stop) < shard["null_keys"]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(keys[part], pa.int64(), mask=null),
                            pa.array(offsets[part] + shard["base"], pa.int64()),
                            pa.array(np.diff(offsets[rows.start:rows.stop + 1]), pa.int64()),
                            pa.array(crc, pa.int64()),
                        ],
                        names=["doc_id", "start", "n_tokens", "ids_crc32"],
                    )

    manifest = spark.read.parquet(posixpath.join(folder, "manifest"))
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return manifest.repartition(shards).mapInArrow(read, _DOCUMENT)
