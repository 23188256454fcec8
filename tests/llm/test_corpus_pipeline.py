"""Stages that drop documents, on rows without doc_id and rows that share one."""

from __future__ import annotations

import posixpath

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, drop_leaks, keep_one_copy, run
from tests.conftest import scale_folder


def text(name, words=40):
    return " ".join(f"{name}{i}" for i in range(words))


def kept(frame):
    return sorted((str(r.doc_id), r.text.split()[0]) for r in frame.collect())


def test_one_copy_of_each_group_stays(spark, documents):
    rows = [(5, text("a")), (3, text("a")), (None, text("a")), (None, text("b")), (None, text("c")), (None, text("c"))]
    rows += [(7, text("d")), (7, text("d")), (7, text("e")), (2, text("e")), (7, text("f"))]
    docs = documents(rows)
    got = keep_one_copy(spark, docs, "")
    assert got.columns == docs.columns
    assert kept(got) == [("2", "e0"), ("3", "a0"), ("7", "d0"), ("7", "f0"), ("None", "b0"), ("None", "c0")]


def test_only_rows_with_a_leak_go(spark, documents, tmp_path):
    spark.createDataFrame([(1, text("q", 15))], "item_id long, text string").write.parquet(
        posixpath.join(str(tmp_path), "benchmark.parquet"))
    leak = text("x") + " " + text("q", 15)
    docs = documents([(None, leak), (None, text("a")), (4, leak), (4, text("b")), (5, text("c")), (5, text("c"))])
    got = drop_leaks(spark, docs, str(tmp_path))
    assert got.columns == docs.columns
    assert kept(got) == [("4", "b0"), ("5", "c0"), ("5", "c0"), ("None", "a0")]


@pytest.fixture
def tables(spark, tmp_path):
    """A folder with made-up labels and a benchmark of one item."""
    folder = str(tmp_path)
    spark.createDataFrame([(i, i % 2) for i in range(40)] + [(1, 7), (None, 1)], "doc_id long, quality int").write.parquet(
        posixpath.join(folder, "labels.parquet"))
    spark.createDataFrame([(1, text("q", 15))], "item_id long, text string").write.parquet(
        posixpath.join(folder, "benchmark.parquet"))
    return folder


@pytest.mark.parametrize("name, stage", STAGES)
def test_stages_on_clashing_columns_and_empty_tables(spark, documents, tables, name, stage):
    rows = [(i, f"{text(f'g{i}-')} and more of it." if i % 2 else "x!! " * 40 + f"{i}") for i in range(40)] + [(None, None), (3, "")]
    clashing = ["quality", "_quality", "score", "row", "_row", "row_", "replaced", "doc", "group"]
    docs = documents(rows).select("doc_id", "text", *[F.concat(F.lit(c), F.coalesce("doc_id", F.lit(-1))).alias(c) for c in clashing])
    got = stage(spark, docs, tables)
    if name != "packing":
        assert got.columns == docs.columns
        found = got.collect()
        assert found and all(r[c] == f"{c}{-1 if r.doc_id is None else r.doc_id}" for r in found for c in clashing)
    else:
        assert got.where("start = 0").count() == len(rows)
    assert stage(spark, docs.limit(0), tables).count() == 0


def test_whole_run(spark):
    """What comes out are the pieces of documents that went in, none of them twice."""
    folder = scale_folder("sf0.001")
    docs = spark.read.parquet(posixpath.join(folder, "documents.parquet"))
    pieces = run(spark, folder)
    ends = pieces.where("start + length = doc_tokens")
    assert 0 < ends.count() == ends.select("doc_id").distinct().count() < docs.count()
    assert pieces.join(docs, "doc_id", "left_anti").isEmpty()
    assert pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n != 1024").count() <= 1
