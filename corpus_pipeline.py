"""From raw documents to packed training sequences, one stored table after the other.

Each stage takes (spark, docs, folder) and returns what it keeps, with the
columns of `documents`; the last one returns the packed pieces.
"""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.keys import materialize
from tillbook.functions.matches import drop_matches
from tillbook.functions.workspace import shared_folder
from tillbook.llm.decontaminate import find_leaks
from tillbook.llm.minhash_dedup import near_duplicates
from tillbook.llm.packing import pack
from tillbook.llm.pseudonyms import pseudonymize
from tillbook.llm.quality import fit_quality, with_quality
from tillbook.llm.queries import pseudonym_key


def _free_name(docs: DataFrame, name: str) -> str:
    """`name`, or a longer one if `docs` has a column of that name."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that score as good. Null texts score as empty ones, and repeated rows alike."""
    labels = spark.read.parquet(posixpath.join(folder, "labels.parquet"))
    score = _free_name(docs, "score")
    scored = with_quality(docs, fit_quality(docs, labels), score)
    return scored.where(F.col(score) >= 0.5).select(docs.columns)


def _with_row(docs: DataFrame) -> tuple[DataFrame, str]:
    """Store `docs` with a number of its own for each row, as a doc_id can be null or stand in several rows."""
    row = _free_name(docs, "row")
    return materialize(docs.withColumn(row, F.monotonically_increasing_id())), row


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles overlap by 80 % or more.

    It is the one with the smallest doc_id; rows without doc_id come last. Texts without words are no copies of each other.
    """
    rows, row = _with_row(docs)
    keys = rows.select(F.col(row).alias("row"), "doc_id")
    copies = near_duplicates(rows.select(F.col(row).alias("doc_id"), "text"), width=5, percent=80)
    grouped = materialize(copies.select(F.col("doc_id").alias("row"), F.col("component_id").alias("group")))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row"))
    kept = grouped.join(keys, "row").groupBy("group").agg(first.alias("first"))
    dropped = grouped.join(kept.select(F.col("first.row").alias("row")), "row", "left_anti")
    return drop_matches(rows, dropped.select(F.col("row").alias(row)), [row]).select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark; fewer than five words in a row can be chance and don't count."""
    benchmark = spark.read.parquet(posixpath.join(folder, "benchmark.parquet"))
    rows, row = _with_row(docs)
    leaking = find_leaks(rows.select(F.col(row).alias("doc_id"), "text"), benchmark).where("compared >= 5")
    return drop_matches(rows, leaking.select(F.col("doc_id").alias(row)).distinct(), [row]).select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by pseudonyms. No row is dropped."""
    own = _free_name(docs, "replaced")  # the operator's counts take this name
    hidden = pseudonymize(docs.withColumnRenamed("replaced", own), pseudonym_key(spark))
    return hidden.drop("replaced").withColumnRenamed(own, "replaced").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences of 1024 tokens. Null texts count as empty, and each has its end token."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=0, window=1024)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_copy),
    ("benchmark leaks", drop_leaks),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is stored and read again by the next stage."""
    docs = spark.read.parquet(posixpath.join(folder, "documents.parquet"))
    stored = shared_folder(spark, "corpus")
    for name, stage in STAGES:
        path = posixpath.join(stored, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
