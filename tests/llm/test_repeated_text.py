"""Removed passages against a plain count of every byte window."""

from __future__ import annotations

import hashlib
import posixpath
import random
import tracemalloc
from collections import Counter
from types import SimpleNamespace

import pyarrow as pa
import pytest

from tests.conftest import scale_folder
from tillbook.llm.repeated_text import _sampled, remove_repeats


def expected(rows, width):
    data = [(r.text or "").encode() for r in rows]
    seen = Counter(d[i:i + width] for d in data for i in range(len(d) - width + 1))
    out = []
    for row, d in zip(rows, data):
        gone = bytearray(len(d))
        for i in range(len(d) - width + 1):
            if seen[d[i:i + width]] > 1:
                gone[i:i + width] = b"\1" * width
        kept = bytes(c for c, g in zip(d, gone) if not g)
        spans = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        out.append((str(row.doc_id), len(d), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def check(docs, width, **options):
    got = remove_repeats(docs, width, **options).collect()
    rows = docs.select("doc_id", "text").collect()
    found = sorted((str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got)
    assert found == expected(rows, width)
    return sum(r.n_removed for r in got)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_documents_of_a_table(spark, scale):
    docs = spark.read.parquet(posixpath.join(scale_folder(scale), "documents.parquet"))
    docs = docs.where("length(text) < 6000 or text is null")  # the plain count keeps every window in memory
    assert check(docs, 200)


def test_passages_at_every_offset(documents):
    """Shared passages in other surroundings, around the least length, and runs of one letter."""
    chance = random.Random(4)
    letters = lambda n: "".join(chance.choices("abcdé \n", k=n))
    shared = [letters(n) for n in (39, 40, 41, 60, 130, 300)]
    rows = [(i, letters(chance.randrange(50)) + chance.choice(shared)[chance.randrange(12):] + letters(chance.randrange(90))) for i in range(150)]
    rows += [(200, "a" * 39), (201, "a" * 40), (202, "a" * 90), (203, "xyz" * 50), (204, None), (205, ""), (None, letters(80))]
    rows += [(206, shared[4] * 2), (207, shared[5]), (207, shared[5]), (208, "b" * 41)]
    assert check(documents(rows), 40, gram=12)


def test_nothing_to_remove(documents):
    assert check(documents([(1, "short"), (2, None)]), 200) == 0
    assert remove_repeats(documents([(1, "x")]).limit(0)).count() == 0


def test_passage_in_a_very_long_text(documents):
    """Long texts are looked at in parts; a passage across their border is found like any other."""
    text = "".join(random.Random(8).choices("abcdefghij ", k=(1 << 20) + 5000))
    rows = [(1, text), (2, text[(1 << 20) - 300:(1 << 20) + 300])]
    found = {r.doc_id: (r.n_removed, r.n_spans) for r in remove_repeats(documents(rows)).collect()}
    assert found == {1: (600, 1), 2: (600, 1)}


@pytest.mark.parametrize("texts", [4000, 1])
def test_memory_does_not_follow_the_batch(texts):
    """A batch of 16 MB, in many texts or in one, is sampled in less than 100 MB."""
    text = "".join(random.Random(9).choices("abcdefghij ", k=16_000_000 // texts))
    batch = pa.RecordBatch.from_arrays([pa.array(range(texts)), pa.array([text] * texts)], names=["key", "text"])
    sample = _sampled(SimpleNamespace(mapInArrow=lambda run, schema: run), 200, 48)
    tracemalloc.start()
    try:
        assert sum(pieces.num_rows for pieces in sample([batch])) > 0
        assert tracemalloc.get_traced_memory()[1] < 100e6
    finally:
        tracemalloc.stop()
