"""Stream the order feed into accepted order headers and a quarantine of rejected lines.

Files landing in the feed folder are read with a declared all-text schema, staged and validated against
the masters. Two queries then run side by side, each with a checkpoint of its own:

* Rejected lines need no memory; Spark's file sink writes each of them exactly once.
* Acceptance of an order depends on all of its lines. Spark's state store keeps one small aggregate for each order: its
  bad lines so far and the maximum of each header column. A batch hands on the aggregates that it has changed. An order is
  accepted while it has no bad line, so a late bad line withdraws an order accepted earlier.

The work per batch is in proportion to the batch, not to everything seen so far.
"""

from __future__ import annotations

import datetime as dt
import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook.operators import orders
from tillbook.sources.staging import stage_order_feed
from tillbook.streaming.results import append_states, newest_states

FEED_TEXT_COLUMNS = (
    "external_order_ref", "customer_no", "order_date_text", "sku", "qty", "unit_price_text",
    "promo_code", "currency_code", "source_system", "source_file",
)
ORDER_FEED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in FEED_TEXT_COLUMNS]
    + [T.StructField("loaded_at", T.TimestampNTZType())]
)
HEADER_MAX_COLUMNS = ["customer_no", "customer_id", "order_date", "currency_code", "promo_code", "source_system"]
HEADER_COLUMNS = [
    "external_order_ref", "customer_no", "customer_id", "order_date", "currency_code", "promo_code", "source_system",
]


@dataclass
class FeedIngest:
    """Paths of one ingestion: changed headers, quarantine and the queries' checkpoints."""

    work_dir: str

    @property
    def headers(self) -> str:
        return posixpath.join(self.work_dir, "headers")

    @property
    def quarantine(self) -> str:
        return posixpath.join(self.work_dir, "quarantine")

    def checkpoint(self, query: str) -> str:
        return posixpath.join(self.work_dir, "checkpoint", query)


def read_feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a file stream; `source` is a folder or a glob of Parquet files."""
    reader = spark.readStream.schema(ORDER_FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def header_states(validated: DataFrame) -> DataFrame:
    """Per reference: the number of bad lines and the maximum of each header column."""
    return (
        validated.where(F.col("external_order_ref").isNotNull())
        .groupBy("external_order_ref")
        .agg(F.count_if(F.col("reject_reason").isNotNull()).alias("bad_lines"), *[F.max(c).alias(c) for c in HEADER_MAX_COLUMNS])
    )


class StreamHandle:
    """Queries that run together."""

    def __init__(self, *queries):
        self.queries = queries

    def awaitTermination(self) -> None:
        for query in self.queries:
            query.awaitTermination()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def start_feed_ingest(
    spark: SparkSession,
    source: str,
    paths: FeedIngest,
    customers: DataFrame,
    products: DataFrame,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamHandle:
    """Start the ingestion queries. Validation joins each batch with the static masters."""
    feed = stage_order_feed(read_feed_stream(spark, source, max_files_per_trigger), with_row_id=False)
    validated = orders.validate_order_lines(feed, customers, products)
    when = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}

    def keep(batch: DataFrame, batch_id: int) -> None:
        append_states(batch, paths.headers, batch_id)

    headers = (
        header_states(validated).writeStream.outputMode("update").foreachBatch(keep)
        .option("checkpointLocation", paths.checkpoint("headers")).trigger(**when).start()
    )
    rejected = validated.where(F.col("reject_reason").isNotNull()).select(
        "external_order_ref", "customer_no", "sku", "qty", "order_date", "reject_reason", "loaded_at"
    )
    quarantine = (
        rejected.writeStream.format("parquet").option("path", paths.quarantine)
        .option("checkpointLocation", paths.checkpoint("quarantine")).trigger(**when).start()
    )
    return StreamHandle(headers, quarantine)


def read_headers(spark: SparkSession, paths: FeedIngest, as_of: dt.date) -> DataFrame:
    """The accepted headers as of everything ingested so far; orders without any date are dated `as_of`."""
    current = newest_states(spark, paths.headers, "external_order_ref").where("bad_lines = 0")
    dated = current.withColumn("order_date", F.coalesce("order_date", F.lit(as_of).cast("date")))
    return dated.select(*HEADER_COLUMNS)


def read_quarantine(spark: SparkSession, paths: FeedIngest) -> DataFrame:
    """The rejected lines with their reasons."""
    return spark.read.parquet(paths.quarantine)
