"""The operators of this package applied to whole tables of one data folder."""

from __future__ import annotations

import logging
import os
import posixpath
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.workspace import shared_folder
from tillbook.llm.decontaminate import find_leaks
from tillbook.llm.embedding_dedup import link_embeddings
from tillbook.llm.fill_middle import fill_in_middle, restored
from tillbook.llm.forest_search import search_forest
from tillbook.llm.item_search import search_items
from tillbook.llm.minhash_dedup import near_duplicates
from tillbook.llm.packing import pack
from tillbook.llm.pseudonyms import pseudonymize
from tillbook.llm.quality import score_quality
from tillbook.llm.repeated_text import remove_repeats
from tillbook.llm.token_files import read_token_files, write_token_files
from tillbook.llm.url_filter import judge_urls

# Host and path, and what to do with URLs there.
URL_RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]


def pseudonym_key(spark: SparkSession) -> bytes:
    """The key of the setting spark.tillbook.pseudonymKey; if it is not set, a random one for this run alone."""
    key = spark.conf.get("spark.tillbook.pseudonymKey", None)
    if key:
        return key.encode()
    logging.getLogger(__name__).warning(
        "spark.tillbook.pseudonymKey is not set: the key of this run is random and not kept, so later runs give other pseudonyms"
    )
    return secrets.token_bytes(32)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(folder, f"{name}.parquet"))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token-id files and return what the files hold, per document."""
    out = shared_folder(spark, "token-files")
    write_token_files(_table(spark, folder, "documents"), out, _tokenizer("word_bpe_49k.json"), end_id=1)
    return read_token_files(spark, out)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens; one row per piece."""
    docs = _table(spark, folder, "documents")
    return pack(docs, _tokenizer("byte_bpe_50k.json"), end_id=0, window=1024).drop("ids")


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Link all embeddings of one label that are near copies."""
    return link_embeddings(_table(spark, folder, "embeddings"))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Link all documents whose three-word shingles overlap by 85 % or more."""
    return near_duplicates(_table(spark, folder, "documents"), width=3, percent=85)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every byte of the documents that a passage of 200 bytes repeated anywhere covers."""
    return remove_repeats(_table(spark, folder, "documents"), width=200).drop("removed")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find the benchmark's passages in all documents; one row per document and item."""
    return find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents by what the labels call good."""
    return score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """Replace personal data in all documents; one row per document with its new text."""
    return pseudonymize(_table(spark, folder, "documents"), pseudonym_key(spark))


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Judge all pages by their URL."""
    return judge_urls(_table(spark, folder, "pages"), URL_RULES)


def fill_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Turn all documents into fill-in-the-middle examples; hashes of each output and of the text it turns back to."""
    examples = fill_in_middle(_table(spark, folder, "documents"))
    back = restored(F.col("output"), F.col("form"))
    return examples.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(back.cast("binary"), 256).alias("restored_sha256"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest of all embeddings for each one whose vec_id is divisible by 20."""
    vectors = _table(spark, folder, "embeddings")
    return search_forest(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all documents for each item of the benchmark and return its ten best."""
    return search_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
