"""Chat conversations as a prefix tree of token ids: shared turns are stored and trained on once."""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.keys import materialize, number_rows
from tillbook.llm.text_ids import word_encoder

_TURN = (
    "part int, local_start long, node long, tree long, depth int, length int, loss_start int, loss_end int, "
    "width int, ids binary"
)
_MARK = re.compile(r"(?<!\\)(?:\\\\)*<turn ((?:[^>\\]|\\.)*)>\n((?:[^<\\]|\\.)*)</turn>\n", re.DOTALL)
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def escape(text: str) -> str:
    """Put a backslash before each character that could start or end a control string."""
    return text.replace("\\", "\\\\").replace("<", "\\<").replace(">", "\\>")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def format_turn(role: str, text: str) -> tuple[str, str, str]:
    """Opening mark, escaped text and closing mark of one turn."""
    return f"<turn {escape(role)}>\n", escape(text), "</turn>\n"


def parse_turn(formatted: str) -> tuple[str, str]:
    """Role and text of one formatted turn."""
    match = _MARK.fullmatch(formatted)
    return unescape(match[1]), unescape(match[2])


class ChatTrees(NamedTuple):
    """`turns`: one row per distinct turn with its history, depth first; `paths`: the turns of each distinct
    conversation; `conversations`: which of those each conv_id is."""

    turns: DataFrame
    paths: DataFrame
    conversations: DataFrame


def build_trees(conversations: DataFrame, tokenizer_path: str) -> ChatTrees:
    """Merge `conversations` (conv_id, turn, role, text) that begin with the same turns.

    A node of the tree is a turn with everything said before it, so two conversations share nodes up to their first
    difference. Distinct conversations are ordered by their nodes; that order is depth first, and each node belongs to the first
    conversation that passes it. `turns` holds, in that order: `start` (the ids before it in the whole stream),
    `ids` (its formatted turn, packed little-endian), `length`, the loss interval [loss_start, loss_end) within it (an assistant's
    text; empty for other roles), `position` (the position id of its first token: the tokens of its history)
    and `ancestors` (the intervals of the stream that its tokens may attend to besides themselves, adjoining ones merged).

    Turns are ordered by turn, role and text, nulls first; null roles and texts count as empty; repeated rows
    are turns of their own; rows without conv_id form one conversation. An empty table gives empty results. Other columns are ignored.
    """
    said = conversations.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    said = said.withColumn("depth", F.row_number().over(in_order))
    # The combined hash of all turns so far, each with its place, names the history.
    said = materialize(said.withColumn("node", F.bit_xor(F.xxhash64("depth", "role", "text")).over(so_far)))

    ends = said.groupBy("conv_id").agg(F.max_by("node", "depth").alias("leaf"))
    one_each = ends.groupBy("leaf").agg(F.min(F.struct(F.col("conv_id").isNull().alias("null"), "conv_id")).alias("of"))
    distinct = said.join(
        one_each.select("leaf", F.col("of.conv_id").alias("_conv")), F.col("conv_id").eqNullSafe(F.col("_conv"))
    )
    routes = distinct.groupBy("leaf").agg(F.sort_array(F.collect_list(F.struct("depth", "node"))).alias("route"))
    trees = number_rows(routes, [F.col("route").asc()], "tree", start=0)
    paths = materialize(trees.select("leaf", "tree", F.inline("route")))
    owners = paths.groupBy("node").agg(F.min("tree").alias("owner"))
    owned = distinct.select("leaf", "depth", "node", "role", "text").join(
        paths.join(owners, "node").where("tree = owner").select("leaf", "node", "tree"), ["leaf", "node"]
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            rows = []
            for node, tree, depth, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                ids = encoder.encode(format_turn(role, text))
                ends = np.cumsum([len(x) // encoder.dtype.itemsize for x in ids]).tolist()
                loss = ends[:2] if role == "assistant" else [0, 0]
                rows.append((part, start, node, tree, depth, ends[2], *loss, encoder.dtype.itemsize, b"".join(ids)))
                start += ends[2]
            if rows:
                kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), *[pa.int32()] * 5, pa.binary()]
                names = [c.split()[0] for c in _TURN.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    shards = int(conversations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    in_stream = owned.select("node", "tree", "depth", "role", "text").repartitionByRange(shards, "tree", "depth")
    turns = materialize(in_stream.sortWithinPartitions("tree", "depth").mapInArrow(encode, _TURN))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    totals = turns.groupBy("part").agg(F.sum("length").alias("length"))
    bases = totals.select("part", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("base"))
    turns = turns.join(F.broadcast(bases), "part").withColumn("start", F.col("base") + F.col("local_start"))

    # A conversation's history outside its own turns: one interval per tree that it runs through.
    placed = turns.select("node", F.col("tree").alias("owner"), "start", "length")
    runs = paths.join(placed, "node").groupBy("tree", "owner").agg(
        F.min("start").alias("start"), F.max(F.col("start") + F.col("length")).alias("end")
    )
    runs = runs.withColumn("interval", F.struct("start", "end"))
    history = runs.groupBy("tree").agg(
        F.sort_array(F.collect_list(F.when(F.col("owner") != F.col("tree"), F.col("interval")))).alias("shared"),
        F.min(F.when(F.col("owner") == F.col("tree"), F.col("start"))).alias("own"),
    )
    own = F.struct(F.col("own").alias("start"), F.col("start").alias("end"))
    merged = F.aggregate(
        F.concat("shared", F.when(F.col("start") > F.col("own"), F.array(own)).otherwise(F.array().cast("array<struct<start:bigint,end:bigint>>"))),
        F.array().cast("array<struct<start:bigint,end:bigint>>"),
        lambda done, x: F.when(
            F.coalesce(F.try_element_at(done, F.lit(-1))["end"] == x["start"], F.lit(False)),
            F.concat(
                F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0))),
                F.array(F.struct(F.try_element_at(done, F.lit(-1))["start"].alias("start"), x["end"].alias("end"))),
            ),
        ).otherwise(F.concat(done, F.array(x))),
    )
    turns = turns.join(history, "tree").withColumn("ancestors", merged).withColumn(
        "position", F.aggregate("ancestors", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    )
    columns = ["start", "node", "tree", "depth", "length", "loss_start", "loss_end", "position", "ancestors", "width", "ids"]
    by_conversation = ends.join(paths.select("leaf", "tree").distinct(), "leaf").select("conv_id", "tree")
    return ChatTrees(turns.select(columns), paths.select("tree", "depth", "node"), by_conversation)


@lru_cache(maxsize=1)
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def read_conversations(trees: ChatTrees, tokenizer_path: str) -> DataFrame:
    """Decode every conversation from its trees and describe what was read.

    Returns conv_id, n_turns, turns_sha256 (of role, newline, text, newline per turn), loss_chars and loss_sha256 (of the text
    under the loss mask, without escapes) and formatted_chars.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, tree, rows = _tokenizer(tokenizer_path), None, []
        turns, loss, counts = hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
        done = lambda: (tree, counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), counts[2])
        for batch in batches:
            for now, a, b, width, packed in zip(*(c.to_pylist() for c in batch.columns)):
                if now != tree:
                    if tree is not None:
                        rows.append(done())
                    tree, turns, loss, counts = now, hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
                ids = np.frombuffer(packed, dtype=f"<u{width}").tolist()
                formatted = tokenizer.decode(ids, skip_special_tokens=False)
                turns.update("{}\n{}\n".format(*parse_turn(formatted)).encode())
                masked = unescape(tokenizer.decode(ids[a:b], skip_special_tokens=False))
                loss.update(masked.encode())
                counts = [counts[0] + 1, counts[1] + len(masked), counts[2] + len(formatted)]
            yield _read(rows)
            rows = []
        if tree is not None:
            yield _read([done()])

    columns = ["tree", "loss_start", "loss_end", "width", "ids"]
    spoken = trees.paths.join(trees.turns.select("node", *columns[1:]), "node").repartition("tree")
    read_back = spoken.sortWithinPartitions("tree", "depth").select(columns).mapInArrow(read, _READ)
    return trees.conversations.join(read_back, "tree").drop("tree")


_READ = "tree long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def _read(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    columns = zip(*rows) if rows else [[]] * len(kinds)
    names = [c.split()[0] for c in _READ.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)
