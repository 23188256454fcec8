"""Fill-in-the-middle examples against cutting each text by a plain pattern."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillbook.llm.fill_middle import ChunkCounts, _Text, chunk_ends, fill_in_middle, restored

SHARED = "".join(f"shared line {i} of a passage, naïve Σ\n" for i in range(300))
TEXTS = [
    "", None, "one line", "\n", "\n\n\n", "a\nb\r\nc", "a\nb\n", "with <P> inside\nb\n", "x <M>", "é\nü\U0001f600\n\nend", SHARED,
    "before\n" + SHARED, SHARED * 9 + "after", "no line end " * 4000,
]


def plain_way(doc_id, text, percent):
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("percent", [100, 40])
def test_examples_equal_the_plain_way_and_turn_back(documents, percent):
    rows = [(i, t) for i, t in enumerate(TEXTS * 6)] + [(3, "a\nb"), (3, "a\nb"), (-5, "a\nb\nc\nd")]
    got = fill_in_middle(documents(rows), percent=percent).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    expected = [(i, *plain_way(i, t or "", percent), t or "") for i, t in rows]
    assert sorted(map(str, (tuple(r) for r in got))) == sorted(map(str, expected))
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_rows_without_id_and_without_rows(documents):
    [row] = fill_in_middle(documents([(None, "a\nb\n")])).collect()
    assert row.doc_id is None and row[1:] == plain_way("null", "a\nb\n", 100)
    assert fill_in_middle(documents([(1, "x")]).limit(0)).count() == 0


def test_shared_passages_share_chunks_and_counts():
    counts, draw = ChunkCounts(), random.Random(3)
    for size in range(0, 40, 3):
        text = ("x" * size + SHARED).encode()
        whole = _Text(text, chunk_ends(np.frombuffer(text, dtype=np.uint8)), counts)
        assert (whole.units, whole.chars[-1]) == (300, size + len(SHARED))
        at = draw.randrange(301)
        end, chars = whole.after(at)
        assert text[:end].count(b"\n") == at and len(text[:end].decode()) == chars
    # The first chunk differs for each of the 14 texts, the others do not.
    assert len(counts.known) < 14 + len(whole.chunks)
