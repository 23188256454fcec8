"""Forest search against comparing every query with every vector."""

from __future__ import annotations

import posixpath

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import scale_folder
from tillbook.llm import forest_search
from tillbook.llm.forest_search import search_forest

SCHEMA = "vec_id long, embedding array<double>, label int, node string"


def plain_way(rows, k=20):
    """Every usable row with an id divisible by 20 against all other rows, by position."""
    usable = [(i, np.array(v, dtype=float)) for i, v, *_ in rows if v and None not in v and np.isfinite(v).all() and any(v)]
    out = []
    for at, (query, q) in enumerate(usable):
        if query is None or query % 20:
            continue
        found = [(-float((q * v).sum()), i is None, i or 0) for j, (i, v) in enumerate(usable) if j != at and len(v) == len(q)]
        out += [(query, n, None if none else i, -s) for n, (s, none, i) in enumerate(sorted(found)[:k], 1)]
    return out


def same(got, expected):
    got, expected = (sorted(map(tuple, x), key=lambda r: r[:2]) for x in (got, expected))
    assert [r[:3] for r in got] == [r[:3] for r in expected]
    assert np.allclose([r[3] for r in got], [r[3] for r in expected], rtol=1e-12)


@pytest.fixture
def odd_rows():
    draw = np.random.default_rng(1)
    rows = [(i, draw.integers(-3, 4, 5).astype(float).tolist(), 1, "x") for i in range(90)]
    rows += [(200 + i, [1.0, 2.0, 0.0, 0.0, 1.0], 1, "x") for i in range(40)]
    rows += [(300, [1e-200] * 5, 1, "x"), (320, [1e-200, 0.0, 0.0, 0.0, -1e-210], 1, "x")]
    rows += [(1000, None, 1, "x"), (1020, [], 1, "x"), (1040, [0.0] * 5, 1, "x"), (1060, [float("nan")] * 5, 1, "x"), (1080, [None] * 5, 1, "x")]
    return rows + [(None, [9.0, 0.0, 0.0, 0.0, 0.0], 1, "x"), (1100, [1.0, 2.0], 1, "x"), (1120, [1.0, -2.0], 1, "x"), (1140, [1.0], 1, "x")]


def test_few_vectors_are_searched_exactly(spark, odd_rows):
    table = spark.createDataFrame(odd_rows, SCHEMA)
    same(search_forest(table, table.where("vec_id % 20 = 0")).collect(), plain_way(odd_rows))
    assert search_forest(table.limit(0), table).count() == search_forest(table, table.limit(0)).count() == 0


def test_small_leaves_visited_in_full_are_exact(spark, odd_rows):
    """Prefixes of up to three letters, and blocks where they do not suffice."""
    table = spark.createDataFrame(odd_rows, SCHEMA)
    got = search_forest(table, table.where("vec_id % 20 = 0"), k=7, leaf=10, share=1.0).collect()
    same(got, plain_way(odd_rows, 7))


def test_a_query_far_from_all_leaves_still_gets_k(spark):
    draw = np.random.default_rng(2)
    rows = [(i, [1.0, *draw.normal(0, 1e-3, 7).tolist()], 0, "x") for i in range(1, 300) if i % 20] + [(0, [-1.0] + [0.0] * 7, 0, "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    got = search_forest(table, table.where("vec_id % 20 = 0"), leaf=50, visited=1, share=0.05).collect()
    same(got, plain_way(rows))


@pytest.mark.parametrize("stretched", [False, True])
def test_recall_in_a_table(spark, stretched):
    table = spark.read.parquet(posixpath.join(scale_folder("sf0.1"), "embeddings.parquet")).select("vec_id", "embedding")
    if stretched:  # lengths from 1 to 3
        table = table.withColumn("embedding", F.transform("embedding", lambda x: x * (1 + F.col("vec_id") % 3)))
    got = search_forest(table, table.where("vec_id % 20 = 0"), leaf=200, visited=600).collect()
    expected = {r[:3:2] for r in plain_way([tuple(r) for r in table.collect()])}
    assert len(got) == len(expected)
    assert len(expected & {(r.query_id, r.vec_id) for r in got}) >= 0.9 * len(expected)


def test_other_leaves_hand_on_only_what_can_still_be_among_the_nearest(spark):
    """A query that has found enough in its own leaf looks for no less than that; one that has not, for anything."""
    visits = spark.createDataFrame([(1, float("-inf"), 0.5), (2, float("-inf"), 0.5), (3, 8.0, 0.5)], "node long, least double, slack double")
    found = [(q, n, float(9 - n)) for q in (1, 3) for n in range(5)] + [(1, 0, 9.0), (2, 0, 9.0), (2, 1, 8.0)]
    bounded = forest_search._bounded(visits, spark.createDataFrame(found, "query long, node long, score double"), k=2)
    assert {r.node: r.least for r in bounded.collect()} == {1: 6.5, 2: float("-inf"), 3: 8.0}
