"""Near-duplicate documents and embeddings against comparing every pair."""

from __future__ import annotations

import posixpath
import random
import re

import numpy as np
import pytest

from tests.conftest import scale_folder
from tillbook.llm import minhash_dedup
from tillbook.llm.components import connected_components
from tillbook.llm.embedding_dedup import hash_tables, link_embeddings
from tillbook.llm.minhash_dedup import near_duplicates


def reached(n, pairs):
    root = list(range(n))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return [find(x) for x in range(n)]


def shingle_set(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def check_documents(frame, width=3, percent=85, **options):
    rows = frame.select("doc_id", "text").collect()
    sets = [shingle_set(r.text, width) for r in rows]
    pairs = [
        (i, j) for i in range(len(rows)) for j in range(i)
        if sets[i] and sets[j] and 100 * min(len(sets[i]), len(sets[j])) >= percent * max(len(sets[i]), len(sets[j]))
        and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])
    ]
    root = reached(len(rows), pairs)
    least = {}
    for r, part in zip(rows, root):
        if r.doc_id is not None:
            least[part] = min(least.get(part, r.doc_id), r.doc_id)
    expected = sorted((str(r.doc_id), len(s), str(least.get(p))) for r, s, p in zip(rows, sets, root))
    got = near_duplicates(frame, width, percent, **options).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in got) == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    return pairs


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_documents_of_a_table(spark, scale):
    docs = spark.read.parquet(posixpath.join(scale_folder(scale), "documents.parquet"))
    assert check_documents(docs)


def test_documents_in_blocks(documents):
    """Copies of one text that are alike only through it, in a group larger than a block."""
    chance = random.Random(3)
    text = [f"w{i}" for i in range(300)]
    rows = [(50, " ".join(text)), (7, None), (8, ""), (9, " \n "), (10, "One"), (11, "one"), (12, "one two"), (None, "one")]
    for i in range(100, 160):
        copy = list(text)
        for at in chance.sample(range(300), 7):
            copy[at] = f"x{i}-{at}"
        rows.append((i, " ".join(copy)))
    assert check_documents(documents(rows), block_rows=20)
    assert check_documents(documents(rows), width=5, percent=80)
    assert near_duplicates(documents(rows).limit(0)).count() == 0


def test_copies_without_doc_id(documents, monkeypatch):
    """Each candidate brings its own text alone, however many rows lack a doc_id or share one."""
    fetched = []

    def counted(docs, wanted):
        found = texts(docs, wanted)
        fetched.append(found.count())
        return found

    texts = minhash_dedup._texts
    monkeypatch.setattr(minhash_dedup, "_texts", counted)
    near = [" ".join([*(f"w{i}-{j}" for j in range(60)), end]) for i in range(20) for end in ("x", "y")]
    assert check_documents(documents([(None if i % 4 < 2 else 7, t) for i, t in enumerate(near)]))
    assert fetched == [len(near)]
    assert check_documents(documents([(None, t) for t in near[:4] * 5]))
    assert fetched[1:] == [4 * 5]


def test_pages_of_one_template_are_no_candidates(documents, monkeypatch):
    """Pages that share six words in ten: however many there are, hardly any text is fetched to be compared."""
    fetched = []

    def counted(docs, wanted):
        found = texts(docs, wanted)
        fetched.append(found.count())
        return found

    texts = minhash_dedup._texts
    monkeypatch.setattr(minhash_dedup, "_texts", counted)
    template = [f"t{i}" for i in range(300)]
    for pages in (500, 1000):
        rows = [(i, " ".join([*template, *(f"p{i}-{j}" for j in range(100))])) for i in range(pages)]
        assert near_duplicates(documents(rows)).where("kept").count() == pages
    assert max(fetched) <= 20


def check_vectors(rows, got):
    good = [
        r.label is not None and r.embedding and all(x is not None and np.isfinite(x) for x in r.embedding) and any(r.embedding)
        for r in rows
    ]
    links, pairs = [0] * len(rows), []
    unit = [np.array(r.embedding, float) / np.linalg.norm(np.array(r.embedding, float)) if g else None for r, g in zip(rows, good)]
    for i in range(len(rows)):
        for j in range(i):
            if good[i] and good[j] and rows[i].label == rows[j].label and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= 0.93:
                pairs.append((i, j))
                links[i] += 1
                links[j] += 1
    root = reached(len(rows), pairs)
    least = {p: min(r.vec_id for r, q in zip(rows, root) if q == p) for p in set(root)}
    expected = sorted((r.vec_id, n, least[p]) for r, n, p in zip(rows, links, root))
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == expected
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)
    return pairs


def test_vectors_of_a_table(spark):
    vectors = spark.read.parquet(posixpath.join(scale_folder("sf0.1"), "embeddings.parquet"))
    check_vectors(vectors.collect(), link_embeddings(vectors).collect())


def test_vectors_in_blocks(spark):
    random_ = np.random.default_rng(2)
    centre = random_.standard_normal(16)
    rows = [(i, (centre + 0.22 * random_.standard_normal(16)).tolist(), i % 2, i) for i in range(120)]
    rows += [(200 + i, rows[0][1], 0, 0) for i in range(5)]
    rows += [(300, None, 0, 0), (301, [], 0, 0), (302, [0.0] * 16, 0, 0), (303, [float("nan")] + [1.0] * 15, 0, 0)]
    rows += [(304, [None] + [1.0] * 15, 0, 0), (305, rows[0][1], None, 0), (306, [1.0, 2.0], 0, 0), (307, [1.0, 2.0], 0, 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, node int")
    assert check_vectors(frame.collect(), link_embeddings(frame, block_rows=15).collect())
    assert link_embeddings(frame.limit(0)).count() == 0


def test_tables_keep_comparisons_per_vector_nearly_flat():
    """Chance neighbours per vector: those in its bucket, over all tables."""
    chance = [t * n / 2**b for n in (1 << 12, 1 << 16, 1 << 20, 1 << 24) for b, t in [hash_tables(n, 0.93, 1e-4)]]
    assert all(later < 1.8 * earlier for earlier, later in zip(chance, chance[1:]))


def test_components_of_paths_and_stars(spark):
    chain = [(i, i + 1) for i in range(0, 60)]
    star = [(1000, i) for i in range(1001, 1100)]
    edges = [*chain, *star, (5, 5), (3, 2), (-4, 2000), (None, 3)]
    random.Random(1).shuffle(edges)
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    expected = {i: 0 for i in range(61)} | {i: 1000 for i in range(1000, 1100)} | {-4: -4, 2000: -4}
    assert got == expected
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
