"""Benchmark passages in documents: spaced-seed hashing and overlaps that tolerate substitutions."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.keys import materialize
from tillbook.llm.hashing import mix, text_batches, words

# Word positions that a seed compares; the others are free. Any window of 5 to 13 words
# of which a fifth differs holds one of these without a difference.
MASKS = ("1111", "11011", "10111", "11101")
# Items of fewer words than a seed are found by all of their words.
SHORT = ("1", "11", "111")
_LEAK = "doc_id long, item_id long, matched long, compared long, doc_word long, item_word long"


def _seeds(word: np.ndarray, text_end: np.ndarray, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the masked words at each position whose whole span lies in one text, and those positions."""
    at = np.arange(max(0, len(word) - len(mask) + 1))
    at = at[at + len(mask) <= text_end[at]]
    total = np.full(len(at), len(mask), dtype=np.uint64)
    for i, used in enumerate(mask):
        if used == "1":
            total = mix(total + word[at + i])
    return total, at


class _Items:
    """The words of some benchmark items and an index of their seeds."""

    def __init__(self, rows: list[tuple[int, str]], window: int):
        self.ids = np.array([i for i, _ in rows], dtype=np.int64)
        word, begin = [], [0]
        for _, data, bounds in text_batches(pa.array([t for _, t in rows], pa.large_string())):
            found, starts = words(data, bounds)
            word.append(found)
            begin += (starts[1:] + begin[-1]).tolist()
        self.word, self.begin = np.concatenate(word), np.array(begin)
        self.item = np.repeat(np.arange(len(rows)), np.diff(self.begin))
        self.size = np.minimum(np.diff(self.begin), window)
        self.seeds = []
        for mask in (*MASKS, *SHORT):
            seed, at = _seeds(self.word, self.begin[1:][self.item], mask)
            if mask in SHORT:
                whole = self.size[self.item[at]] == len(mask)
                seed, at = seed[whole], at[whole]
            order = np.argsort(seed)
            self.seeds.append((seed[order], at[order]))


def _overlaps(word: np.ndarray, begin: np.ndarray, items: _Items, window: int) -> np.ndarray:
    """Rows (text, item, matched, compared, word in text, word in item) of the best overlap of each pair."""
    text = np.repeat(np.arange(len(begin) - 1), np.diff(begin))
    pairs = []
    for mask, (index, place) in zip((*MASKS, *SHORT), items.seeds):
        if not len(index):
            continue
        seed, at = _seeds(word, begin[1:][text], mask)
        low, high = np.searchsorted(index, seed), np.searchsorted(index, seed, "right")
        count = high - low
        hit = np.repeat(np.arange(len(seed)), count)
        nth = np.arange(len(hit)) - np.repeat(np.cumsum(count) - count, count)
        pairs.append(np.stack([at[hit], place[low[hit] + nth]]))
    at, place = np.unique(np.concatenate(pairs, axis=1), axis=1) if pairs else np.zeros((2, 0), int)
    found = []
    for some in np.array_split(np.arange(len(at)), len(at) // 50_000 + 1):
        if not len(some):
            continue
        p, q = at[some], place[some]
        t, i = text[p], items.item[q]
        step = np.arange(1 - window, window)
        x, y = p[:, None] + step, q[:, None] + step
        inside = (x >= begin[t][:, None]) & (x < begin[t + 1][:, None])
        inside &= (y >= items.begin[i][:, None]) & (y < items.begin[i + 1][:, None])
        same = inside & (word[np.clip(x, 0, len(word) - 1)] == items.word[np.clip(y, 0, len(items.word) - 1)])
        sums = [np.concatenate([np.zeros((len(some), 1), int), z.cumsum(axis=1)], axis=1) for z in (same, inside)]
        size, row = items.size[i], np.arange(len(some))
        for start in range(window):  # every window that holds the hit's first word
            end = np.minimum(start + size, len(step))
            matched, held = (s[row, end] - s[row, start] for s in sums)
            good = (held == size) & (5 * matched >= 4 * size)
            found.append(np.stack([t, i, matched, size, p + step[start] - begin[t], q + step[start] - items.begin[i]], 1)[good])
    if not found:
        return np.zeros((0, 6), int)
    found = np.concatenate(found)
    found = found[np.lexsort((found[:, 5], found[:, 4], -found[:, 2], found[:, 1], found[:, 0]))]
    first = np.ones(len(found), dtype=bool)
    first[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    return found[first]


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 13, block_words: int = 2_000_000) -> DataFrame:
    """Find passages of `benchmark` (item_id, text) in `docs` (doc_id, text), with up to a fifth of the words replaced.

    A document leaks an item if `window` words in a row (the whole item, if it is
    shorter) stand in both with at least 80 % equal, place by place. Seeds that leave fixed word positions
    free find where to look, and each hit is verified on the words around it. Words are compared without
    case.

    The benchmark is the query set: it visits the tasks in blocks of about `block_words` words. A block's leaks are stored before
    the next one is read, so that the benchmark's part in memory is bounded, and the documents are never shuffled. Returns one row per
    document and item: doc_id, item_id, matched and compared words of the best overlap, and where
    it starts in both (in words). Items of fewer than five words are found where all of their words stand, which can be chance: `compared`
    tells them apart. Items without words or id are not searched. Rows that repeat are reported again for documents and once for items. Other columns are ignored.
    """
    items = (
        benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
        .where("text is not null and item_id is not null").distinct()
        .withColumn("words", F.size(F.split(F.trim("text"), r"\s+")))
        .where("trim(text) != ''")
    )
    blocks = max(1, -(-(items.agg(F.sum("words")).first()[0] or 0) // block_words))
    slim = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = []
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text")
        found.append(_search(slim, [tuple(r) for r in own.collect()], window))
    return reduce(DataFrame.union, found)


def _search(docs: DataFrame, rows: list[tuple[int, str]], window: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = _Items(shared.value, window) if shared.value else None
        for batch in batches if items else ():
            for first, data, bounds in text_batches(batch.column(1)):
                word, begin = words(data, bounds)
                leaks = _overlaps(word, begin, items, window)
                if len(leaks):
                    doc = batch.column(0).take(pa.array(first + leaks[:, 0]))
                    rest = [items.ids[leaks[:, 1]], *leaks[:, 2:].T]
                    yield pa.RecordBatch.from_arrays(
                        [doc, *(pa.array(c, pa.int64()) for c in rest)],
                        names=["doc_id", "item_id", "matched", "compared", "doc_word", "item_word"],
                    )

    leaks = materialize(docs.mapInArrow(run, _LEAK))
    shared.destroy()
    return leaks
