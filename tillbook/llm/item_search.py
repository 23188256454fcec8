"""Ranked lexical search: the best documents of a corpus for each item of a query set."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.keys import materialize
from tillbook.llm.hashing import NO_TERM, text_batches, words

_TERM = "item_id long, term long"
_BAG = "doc_id long, n long, bag binary"
_COUNT = "term int, holding long"
_BEST = "item int, score long, docs array<long>"
_SCORES_AT_ONCE = 1 << 23
_ENTRY = np.dtype([("term", "<u4"), ("tf", "<u4")])


def search_items(docs: DataFrame, items: DataFrame, k: int = 10, block_terms: int = 1_000_000) -> DataFrame:
    """Rank `docs` (doc_id, text) for each of `items` (item_id, text): item_id, rank, doc_id, score.

    Terms are runs of ASCII letters, digits and any other characters beyond ASCII, A-Z in lower case. A
    document scores w * (10**9 tf div (1000 tf + 8 m)) for each term that it shares with the item, where w
    falls with the number of documents that hold the term and m grows with the document's length.

    A document is first cut down to its bag: the terms that any item has, with their counts. Documents with equal
    bags and equal m are one class (compared in full, not by hash alone), which is scored once and then gives its documents in ascending
    doc_id. The items are the query set; they visit the tasks in blocks of about `block_terms` terms, one stored
    before the next begins, and each task hands on its `k` best classes per item only.

    Each item gets its `k` best documents with a score above 0, equal scores by ascending doc_id; fewer if there are no
    more. Null and empty texts have no terms. Rows that repeat a doc_id are documents of their own, and a row without doc_id comes
    before the others of its score. Rows of one item_id are one item with the terms of all its texts; so are those
    without item_id. Other columns are ignored, and an empty table on either side gives no rows.
    """

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in text_batches(batch.column(1)):
                term, begin = words(data, bounds, NO_TERM)
                owner = np.repeat(np.arange(len(bounds) - 1), np.diff(begin)) + first
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(owner)), pa.array(term.view(np.int64))], names=["item_id", "term"]
                )

    wanted = materialize(_slim(items, "item_id").mapInArrow(terms, _TERM).distinct())
    blocks = max(1, -(-wanted.count() // block_terms))
    block = F.pmod(F.xxhash64(F.coalesce("item_id", F.lit(-1))), F.lit(blocks))
    return reduce(
        DataFrame.union, [_search(_slim(docs, "doc_id"), wanted.where(block == i).toArrow(), k) for i in range(blocks)]
    )


def _slim(rows: DataFrame, key: str) -> DataFrame:
    return rows.select(F.col(key).cast("long"), F.col("text").cast("string"))


def _search(docs: DataFrame, wanted: pa.Table, k: int) -> DataFrame:
    """The ranked documents of one block of items, given as their distinct terms."""
    spark = docs.sparkSession
    item_ids = wanted["item_id"].unique()
    vocabulary, term = np.unique(wanted["term"].to_numpy().view(np.uint64), return_inverse=True)
    item = np.array(wanted["item_id"].combine_chunks().dictionary_encode("encode").indices)
    shared = spark.sparkContext.broadcast(vocabulary)

    def restrict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in text_batches(batch.column(1)):
                found, begin = words(data, bounds, NO_TERM)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(bounds) - 1), pa.array(np.diff(begin), pa.int64()),
                     _bags(found, begin, shared.value)],
                    names=["doc_id", "n", "bag"],
                )

    bags = materialize(docs.mapInArrow(restrict, _BAG))
    documents, length = bags.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    if not documents or not len(vocabulary):
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    weight = _weights(bags, len(vocabulary), documents)
    classes = _classes(bags.where("length(bag) > 0").selectExpr(
        "doc_id", "bag", f"100 - 90 + ((90 * n * {documents}) div {length}) AS m"), k)
    order = np.argsort(term, kind="stable")
    scorer = spark.sparkContext.broadcast((weight, np.searchsorted(term[order], np.arange(len(vocabulary) + 1)), item[order]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(len(item_ids), k)
        at_once = max(1, _SCORES_AT_ONCE // len(item_ids))
        for batch in batches:
            for at in range(0, batch.num_rows, at_once):
                some = batch.slice(at, at_once)
                best.add(_scores(some.column("bag"), some.column("m").to_numpy(), len(item_ids), *scorer.value), some.column("docs"))
        yield from best.rows()

    ids = spark.createDataFrame(list(enumerate(item_ids.to_pylist())), "item int, item_id long")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    found = classes.mapInArrow(score, _BEST).select("item", "score", F.explode("docs").alias("doc_id"))
    ranked = materialize(found.withColumn("rank", rank).where(F.col("rank") <= k))
    for sent in (shared, scorer):
        sent.destroy()
    return ranked.join(ids, "item").select("item_id", "rank", "doc_id", "score")


def _bags(found: np.ndarray, begin: np.ndarray, vocabulary: np.ndarray) -> pa.Array:
    """Per text, its terms of the vocabulary in ascending order with their counts, as packed entries."""
    texts = len(begin) - 1
    place = np.searchsorted(vocabulary, found)
    known = np.zeros(0, dtype=np.int64)
    if len(vocabulary):
        known = np.flatnonzero(vocabulary[np.minimum(place, len(vocabulary) - 1)] == found)
    owner = np.repeat(np.arange(texts), np.diff(begin))[known]
    key, count = np.unique(owner * max(1, len(vocabulary)) + place[known], return_counts=True)
    entry = np.empty(len(key), dtype=_ENTRY)
    entry["term"], entry["tf"] = key % max(1, len(vocabulary)), count
    ends = np.searchsorted(key, np.arange(texts + 1) * max(1, len(vocabulary))) * _ENTRY.itemsize
    return pa.Array.from_buffers(pa.binary(), texts, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(entry)])


def _entries(bags: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The entries of all bags in a row, and the bag of each."""
    sizes = pc.binary_length(bags).to_numpy() // _ENTRY.itemsize
    return np.frombuffer(b"".join(bags.to_pylist()), dtype=_ENTRY), np.repeat(np.arange(len(bags)), sizes)


def _weights(bags: DataFrame, terms: int, documents: int) -> np.ndarray:
    """w of each term: floor(1000 ln((2 N + 2) / (2 df + 1)))."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, dtype=np.int64)
        for batch in batches:
            total += np.bincount(_entries(batch.column(0))[0]["term"], minlength=terms)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(total[held])], names=["term", "holding"])

    holding = np.zeros(terms, dtype=np.int64)
    found = bags.select("bag").mapInArrow(count, _COUNT).groupBy("term").agg(F.sum("holding").alias("holding")).toArrow()
    holding[found["term"].to_numpy()] = found["holding"].to_numpy()
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * h + 1))) for h in holding.tolist()], dtype=np.int64)


def _classes(bags: DataFrame, k: int) -> DataFrame:
    """One row per distinct bag and m with its `k` smallest doc_ids: no other of its documents can be among the best."""
    key = ["hash", "m", "bag"]
    first = F.row_number().over(Window.partitionBy(key).orderBy("doc_id"))
    some = bags.withColumn("hash", F.xxhash64("m", "bag")).withColumn("nth", first).where(F.col("nth") <= k)
    # A struct keeps the place of a null, which collect_list would leave out.
    docs = F.sort_array(F.collect_list(F.struct("nth", "doc_id")))
    return some.groupBy(key).agg(docs.alias("docs")).select("bag", "m", F.col("docs.doc_id").alias("docs"))


def _scores(
    bags: pa.Array, m: np.ndarray, items: int, weight: np.ndarray, begin: np.ndarray, item: np.ndarray
) -> np.ndarray:
    """Scores of each item (row) for each class (column); `item[begin[t]:begin[t + 1]]` are the items with term t."""
    entry, owner = _entries(bags)
    tf = entry["tf"].astype(np.int64)
    gain = 1_000_000_000 * tf // (1000 * tf + 8 * m[owner])
    order = np.argsort(entry["term"], kind="stable")
    terms, start = np.unique(entry["term"][order], return_index=True)
    total = np.zeros((items, len(bags)), dtype=np.int64)
    for t, a, b in zip(terms.tolist(), start.tolist(), [*start[1:].tolist(), len(order)]):
        mine, holders = order[a:b], item[begin[t]:begin[t + 1]]
        if 4 * len(mine) > len(bags):  # a whole row at once costs less than many single places
            row = np.zeros(len(bags), dtype=np.int64)
            row[owner[mine]] = weight[t] * gain[mine]
            for i in holders.tolist():
                total[i] += row
        else:
            total[np.ix_(holders, owner[mine])] += weight[t] * gain[mine]
    return total


class _Best:
    """The `k` best classes of each item so far; equal scores by their smallest doc_id."""

    def __init__(self, items: int, k: int):
        self.k, self.least = k, np.ones(items, dtype=np.int64)
        self.item, self.score, self.first = np.zeros((3, 0), dtype=np.int64)
        self.docs: list[list[int | None]] = []

    def add(self, scores: np.ndarray, docs: pa.Array) -> None:
        if scores.shape[1] > self.k:
            np.maximum(self.least, np.partition(scores, -self.k, axis=1)[:, -self.k], out=self.least)
        item, column = np.nonzero(scores >= self.least[:, None])
        lists = docs.take(pa.array(column)).to_pylist()
        first = np.array([np.iinfo(np.int64).min if x[0] is None else x[0] for x in lists], dtype=np.int64)
        item, first = np.concatenate([self.item, item]), np.concatenate([self.first, first])
        score = np.concatenate([self.score, scores[scores >= self.least[:, None]]])
        order = np.lexsort((first, -score, item))
        begin = np.searchsorted(item[order], np.arange(len(self.least)))
        nth = np.arange(len(order)) - begin[item[order]]
        full = order[nth == self.k - 1]
        self.least[item[full]] = score[full]
        order = order[nth < self.k]
        lists = self.docs + lists
        self.item, self.score, self.first, self.docs = item[order], score[order], first[order], [lists[i] for i in order]

    def rows(self) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64())]
        columns = [pa.array(c, kind) for c, kind in zip((self.item, self.score, self.docs), kinds)]
        yield pa.RecordBatch.from_arrays(columns, names=["item", "score", "docs"])
