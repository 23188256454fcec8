"""Dropped and likely matches against plain joins, and which rows they move."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_leaks, keep_one_copy
from tillbook.functions.matches import drop_matches, likely_matches


def test_same_rows_as_a_plain_join(spark):
    rows = spark.range(20_000).select(
        F.when(F.col("id") % 7 != 0, F.col("id") % 9000).alias("k"), F.concat(F.lit("t"), F.col("id") % 3).alias("t"), F.col("id").alias("word")
    )
    keys = rows.where("word % 50 = 0").select("t", "k")
    on = ["k", "t"]
    ids = lambda frame: sorted(r.word for r in frame.collect())
    assert ids(drop_matches(rows, keys, on)) == ids(rows.join(keys, on, "left_anti"))
    likely = ids(likely_matches(rows, keys, on))
    found = ids(rows.alias("r").join(keys.toDF("t_", "k_"), F.expr("r.k <=> k_ and r.t = t_"), "left_semi"))
    assert set(found) <= set(likely)
    assert len(likely) <= len(found) + 20
    assert ids(drop_matches(rows, keys.limit(0), on)) == ids(rows)


@pytest.fixture
def no_small_tables(spark):
    """Joins as they are planned once neither side is small."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("stage", [keep_one_copy, drop_leaks])
def test_documents_that_stay_are_not_moved(spark, no_small_tables, tmp_path, stage):
    """They keep the order in which they are stored; rows that a join moves would be dealt out by a hash."""
    spark.createDataFrame([(1, "q1 q2 q3 q4 q5 q6 q7 q8 q9 q10 q11 q12 q13 q14 q15")], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    passage = " ".join(f"q{i}" for i in range(1, 16))
    texts = [" ".join(f"w{i}x{j}" for j in range(30)) for i in range(200)] + [passage] * 2
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    left = [r.doc_id for r in stage(spark, docs, str(tmp_path)).collect()]
    assert [i for i in left if i < 200] == list(range(200))
    assert len(left) == (201 if stage is keep_one_copy else 200)
