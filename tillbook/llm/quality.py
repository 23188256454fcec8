"""Document quality scores learnt from preference pairs (Bradley-Terry)."""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.keys import materialize
from tillbook.functions.windows import running_total_before
from tillbook.llm.hashing import text_batches


def _shares(text: str, data: np.ndarray) -> list[float]:
    """Shares, all from 0 to 1, that tell prose from junk; of the whole text."""
    words = text.split()
    n, size = max(len(words), 1), max(len(data), 1)
    byte = np.bincount(data, minlength=256)
    lines = text.split("\n")
    of = lambda letters: float(byte[[ord(c) for c in letters]].sum())
    return [
        len(set(words)) / n,
        len(set(zip(words, words[1:]))) / n,
        sum(map(eq, words, words[1:])) / n,
        len(set(lines)) / len(lines),
        min(1.0, of("#$%&*") / n),
        min(1.0, of("!?") / n),
        min(1.0, of("|") / n),
        min(1.0, of(".,;:") / n),
        byte[65:91].sum() / size,
        byte[97:123].sum() / size,
        byte[48:58].sum() / size,
        min(1.0, n / size),
        min(1.0, len(lines) / n),
        1 / (1 + np.log1p(len(words))),
    ]


def _features(text: str, data: np.ndarray) -> list[float]:
    shares = np.array(_shares(text, data))
    return np.concatenate([shares, np.sqrt(shares), shares * shares]).tolist()


def learn_weights(good: np.ndarray, bad: np.ndarray, pairs: int = 100_000, steps: int = 400) -> np.ndarray:
    """Weights of a linear score from features of preferred and other documents.

    Bradley-Terry: the chance that one document is preferred to another is the
    logistic function of the difference of their scores, so the weights minimise the
    logistic loss on feature differences of `pairs` drawn pairs.
    """
    random = np.random.default_rng(3)
    every = np.concatenate([good, bad])
    centre, spread = every.mean(axis=0), every.std(axis=0) + 1e-9
    good, bad = (good - centre) / spread, (bad - centre) / spread
    difference = good[random.integers(0, len(good), pairs)] - bad[random.integers(0, len(bad), pairs)]
    weights = np.zeros(difference.shape[1])
    rate = 1 / (0.25 * np.linalg.norm(difference, 2) ** 2 / pairs + 1e-4)
    ahead, speed = weights, 1.0
    for _ in range(steps):  # accelerated gradient descent
        lost = 1 / (1 + np.exp(np.clip(difference @ ahead, -50, 50)))
        new = ahead + rate * (difference.T @ lost / pairs - 1e-4 * ahead)
        faster = (1 + np.sqrt(1 + 4 * speed * speed)) / 2
        ahead, weights, speed = new + (speed - 1) / faster * (new - weights), new, faster
    return weights / spread


class QualityModel(NamedTuple):
    """A linear score of text features; zero is the threshold between the two kinds of document."""

    weights: np.ndarray
    offset: float


def _measured(column: pa.Array) -> Iterator[np.ndarray]:
    """Features of each text of a column, from nothing but the text, for runs of rows; null counts as empty."""
    for _, data, bounds in text_batches(column):
        whole = data.tobytes()
        yield np.array([_features(whole[a:b].decode("utf-8", "replace"), data[a:b]) for a, b in zip(bounds, bounds[1:])])


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: crc32 of its doc_id as text leaves 1 on division by 3."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(3)) == 1, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, training_rows: int = 20_000) -> QualityModel:
    """Learn from `docs` (doc_id, text) what `labels` (doc_id, quality) prefer.

    The weights come from up to `training_rows` labelled documents that are not held out, picked by a hash of doc_id. That bound
    holds for what is broadcast to find their texts and for what comes to the driver: one short list of features each. The
    threshold comes from the scores of all labelled documents that are not held out. Labels other than 0 and 1 are
    left out, and a doc_id with several labels has their average, rounded. If one of the two labels is missing,
    every text scores 0.5.
    """
    docs = docs.select("doc_id", F.col("text").cast("string"))
    marks = (
        labels.where("quality in (0, 1) and doc_id is not null")
        .groupBy(F.col("doc_id").cast("long").alias("_id"))
        .agg(F.round(F.avg("quality")).cast("int").alias("quality"))
        .where(~held_out("_id"))
    )
    picked = marks.orderBy(F.xxhash64("_id")).limit(training_rows)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [row for some in _measured(batch.column(1)) for row in some.tolist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.float64()))], names=["quality", "x"])

    known = docs.join(F.broadcast(picked), docs["doc_id"] == picked["_id"]).select("quality", "text")
    sample = known.mapInArrow(measure, "quality int, x array<double>").collect()
    sample = sorted((r.quality, r.x) for r in sample)  # the same model whatever task ends first
    quality, features = np.array([q for q, _ in sample]), np.array([x for _, x in sample])
    if len(set(quality.tolist())) < 2:
        return QualityModel(np.zeros(len(_features("", np.zeros(0, np.uint8)))), 0.0)
    weights = learn_weights(features[quality == 1], features[quality == 0])
    return QualityModel(weights, -_threshold(docs, marks, weights))


def _threshold(docs: DataFrame, marks: DataFrame, weights: np.ndarray) -> float:
    """The quantile of the scores of all `docs` in `marks` (_id, quality) that matches the share of documents not preferred."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.concatenate([np.zeros(0), *(x @ weights for x in _measured(batch.column(1)))])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], names=["_id", "score"])

    slim = docs.select(F.col("doc_id").cast("long").alias("_id"), F.col("text").cast("string"))
    scores = slim.where(F.col("_id").isNotNull() & ~held_out("_id")).mapInArrow(score, "_id long, score double")
    counts = scores.join(marks, "_id").groupBy("score").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("quality") == 0, 1)).alias("bad")
    )
    # Equal scores are one row, and the others are counted range by range.
    counts = materialize(counts.repartitionByRange("score").withColumn("range", F.spark_partition_id()))
    n, bad = counts.agg(F.sum("n"), F.sum("bad")).first()
    placed = running_total_before(counts, [], [F.col("score")], F.col("range"), "n", "before")
    around = [r.score for r in placed.where((F.col("before") <= bad) & (F.col("before") + F.col("n") >= bad)).collect()]
    return min(around) + (1 - bad / n) * (max(around) - min(around))


def with_quality(docs: DataFrame, model: QualityModel, name: str = "score") -> DataFrame:
    """All rows and columns of `docs`, and as `name` the score of `text`: 0 to 1, good from 0.5 on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column(batch.schema.get_field_index("text"))
            found = [1 / (1 + np.exp(-np.clip(x @ model.weights + model.offset, -500, 500))) for x in _measured(text)]
            score = pa.array(np.concatenate([np.zeros(0), *found]))
            yield pa.RecordBatch.from_arrays([*batch.columns, score], names=[*batch.schema.names, name])

    plain = docs.drop(name)
    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in plain.schema]
    return plain.mapInArrow(run, ", ".join([*columns, f"`{name}` double"]))


def score_quality(docs: DataFrame, labels: DataFrame, training_rows: int = 20_000) -> DataFrame:
    """Score the quality of `docs` (doc_id, text) as `labels` (doc_id, quality) marks it.

    Returns one row per input row: doc_id, held_out (kept from training, for measuring), score (0 to 1,
    higher is better) and predicted (1 from 0.5 on). Null texts score as empty ones; a null doc_id is not
    held out; repeated rows score alike; other columns are ignored.
    """
    slim = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    scored = with_quality(slim, fit_quality(slim, labels, training_rows))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
