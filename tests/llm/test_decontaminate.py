"""Benchmark passages in documents."""

from __future__ import annotations

import posixpath
import random
from itertools import combinations

import pytest

from tests.conftest import scale_folder
from tillbook.llm.decontaminate import MASKS, find_leaks


def test_every_tolerated_pattern_holds_a_seed():
    for size in range(5, 14):
        for wrong in combinations(range(size), size // 5):
            line = "".join("0" if i in wrong else "1" for i in range(size))
            spots = [(m, i) for m in MASKS for i in range(size - len(m) + 1)]
            assert any(all(line[i + k] == "1" for k, used in enumerate(m) if used == "1") for m, i in spots), line


@pytest.fixture
def benchmark(spark):
    words = [f"b{i}" for i in range(40)]
    rows = [(1, " ".join(words)), (2, "Five words make an item"), (3, "too short here"), (4, None), (None, "an item without any id"), (1, " ".join(words))]
    return spark.createDataFrame([(i, t, 0) for i, t in rows], "item_id long, text string, doc_id int")


def test_planted_passages(documents, benchmark):
    words = [f"b{i}" for i in range(40)]
    changed = [w if i % 6 else "other" for i, w in enumerate(words)]
    half = [w if i % 3 else "other" for i, w in enumerate(words)]
    rows = [
        (10, "before " * 30 + " ".join(words) + " after" * 9), (11, "x " + " ".join(changed[3:20])), (12, " ".join(half)),
        (13, " ".join(words[5:17])), (14, " ".join(words[5:18]).upper()), (15, "so FIVE words make one item"), (16, "five words or six"),
        (17, None), (18, ""), (None, " ".join(words)), (19, "not Too short here"), (20, "too short or here"), (10, "five words make an item"),
    ]
    expected = [("10", 1), ("10", 2), ("11", 1), ("14", 1), ("15", 2), ("19", 3), ("None", 1)]
    for words_at_once in (2_000_000, 20):
        got = find_leaks(documents(rows), benchmark, block_words=words_at_once).collect()
        assert sorted((str(r.doc_id), r.item_id) for r in got) == expected
    whole = next(r for r in got if (r.doc_id, r.item_id) == (10, 1))
    assert (whole.matched, whole.compared, whole.doc_word - whole.item_word) == (13, 13, 30)
    assert find_leaks(documents(rows).limit(0), benchmark).count() == find_leaks(documents(rows), benchmark.limit(0)).count() == 0


def test_random_texts_against_every_window(spark, documents):
    """Few different words, so that passages overlap by chance in all degrees."""
    draw = random.Random(8)

    def text(most):
        return [draw.choice("abcd") for _ in range(draw.randrange(most))]

    items, docs = [(i, text(20)) for i in range(60)], [(i, text(60)) for i in range(60)]
    for i in range(40):  # whole items with some words replaced
        own = [w if draw.random() < 0.85 else "x" for w in items[i][1]]
        docs.append((100 + i, [*text(8), *own, *text(8)]))
    expected = set()
    for doc, d in docs:
        for item, q in items:
            size = min(13, len(q))
            windows = ((d[i:i + size], q[j:j + size]) for i in range(len(d) - size + 1) for j in range(len(q) - size + 1))
            if q and any(5 * sum(x == y for x, y in zip(a, b)) >= 4 * size for a, b in windows):
                expected.add((doc, item))
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in items], "item_id long, text string")
    got = find_leaks(documents([(i, " ".join(t)) for i, t in docs]), frame).collect()
    assert {(r.doc_id, r.item_id) for r in got} == expected and len(got) == len(expected)


def test_whole_items_in_a_table(spark):
    folder = scale_folder()
    docs, items = (spark.read.parquet(posixpath.join(folder, f"{t}.parquet")) for t in ("documents", "benchmark"))
    got = {(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()}
    texts, wanted = docs.select("doc_id", "text").collect(), items.collect()
    planted = {(d.doc_id, i.item_id) for d in texts for i in wanted if i.text in (d.text or "")}
    assert planted and planted <= got and len(got) <= 1.2 * len(planted)
