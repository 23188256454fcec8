"""Quality scores: accuracy on held-out labels, and odd inputs."""

from __future__ import annotations

import posixpath

from tests.conftest import scale_folder
from tillbook.llm.quality import score_quality


def test_held_out_accuracy(spark):
    folder = scale_folder("sf0.1")
    docs, labels = (spark.read.parquet(posixpath.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    scored = score_quality(docs, labels)
    assert scored.count() == docs.count()
    judged = scored.join(labels, "doc_id").where("held_out").select("score", "predicted", "quality").toPandas()
    assert len(judged) > 1000
    assert (judged.predicted == judged.quality).mean() > 0.95
    good, bad = judged.score[judged.quality == 1], judged.score[judged.quality == 0]
    assert good.quantile(0.05) > bad.quantile(0.9)


def test_threshold_covers_all_labels(spark):
    """As many labelled documents score below 0.5 as are labelled bad, though few of them are trained on."""
    folder = scale_folder("sf0.01")
    docs, labels = (spark.read.parquet(posixpath.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    known = score_quality(docs, labels, training_rows=40).join(labels, "doc_id").where("not held_out").toPandas()
    assert len(known) > 100
    assert (known.predicted == 0).sum() == (known.quality == 0).sum()


def test_odd_rows(spark, documents):
    docs = documents([(1, None), (2, ""), (3, "A text. " * 50_000), (None, "a b"), (4, "a b"), (4, "a b")])
    labels = spark.createDataFrame([(1, 1, 0), (2, None, 1), (None, 0, 0), (3, 0, 0), (3, 1, 0)], "doc_id long, quality int, text int")
    for known in (labels, labels.limit(0)):
        got = score_quality(docs, known).collect()
        assert len(got) == 6 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)
    assert score_quality(docs.limit(0), labels).count() == 0
