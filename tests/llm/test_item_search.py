"""Ranked search against scoring every document for every item term by term."""

from __future__ import annotations

import math
import posixpath
import random
import re
from collections import Counter

import pytest

from tests.conftest import scale_folder
from tillbook.llm.item_search import search_items

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda x: x[0].lower(), text or ""))


def plain_way(rows, items, k=10):
    bags = [(i, Counter(terms(t))) for i, t in rows]
    n, length = sum(1 for _, b in bags if b), sum(b.total() for _, b in bags)
    holding = Counter(t for _, b in bags for t in b)
    wanted = {}
    for i, text in items:
        wanted.setdefault(i, set()).update(terms(text))
    out = []
    for item, own in wanted.items():
        found = []
        for doc, bag in bags:
            m = 100 - 90 + (90 * bag.total() * n) // length if length else 0
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m))
                for t in own if t in bag
            )
            if score > 0:
                found.append((-score, doc is not None, doc or 0))
        out += [(item, r, d if some else None, -s) for r, (s, some, d) in enumerate(sorted(found)[:k], 1)]
    return out


@pytest.fixture
def made_up():
    draw = random.Random(5)
    words = ["the", "The", "éa", "x1", "x2", *(f"w{i}" for i in range(40))]
    rows = [(i, " ".join(draw.choices(words, k=draw.randrange(1, 30)))) for i in range(400)]
    rows += [(1000 - i, "same words; in many copies, w1 w2") for i in range(60)]
    rows += [(2000, None), (2001, ""), (2002, "--- !"), (None, "w1 w2"), (5, "w1 w2"), (5, "w1 w2"), (2003, "w3 " * 30_000)]
    items = [(1, "w1, W2"), (2, "the"), (3, None), (4, "same copies"), (4, "w3"), (5, "unseen"), (None, "x1-x2 éa"), (1, "w1, W2")]
    return rows, items


@pytest.mark.parametrize("block_terms", [1_000_000, 3])
def test_ranks_equal_the_plain_way(spark, documents, made_up, block_terms):
    rows, items = made_up
    frame = spark.createDataFrame([(*x, 0) for x in items], "item_id long, text string, score int")
    got = search_items(documents(rows), frame, block_terms=block_terms).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, plain_way(rows, items)))


def test_empty_tables(spark, documents, made_up):
    items = spark.createDataFrame([(1, "w1")], "item_id long, text string")
    docs = documents(made_up[0])
    assert search_items(docs.limit(0), items).count() == search_items(docs, items.limit(0)).count() == 0


def test_whole_tables(spark):
    folder = scale_folder("sf0.001")
    docs, items = (spark.read.parquet(posixpath.join(folder, f"{t}.parquet")) for t in ("documents", "benchmark"))
    got = {tuple(r) for r in search_items(docs, items).collect()}
    assert got == set(plain_way(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect()))
