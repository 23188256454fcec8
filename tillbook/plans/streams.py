"""Streaming jobs run to completion over a folder's landed files, returning their output tables.

Each run works in a fresh folder under the session's checkpoint folder
(spark.checkpoint.dir), which holds the streams' checkpoints and state, and the
outputs; the returned DataFrame reads the output table.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.workspace import shared_folder
from tillbook.plans.facts import DEFAULT_AS_OF, OrderFacts
from tillbook.sources.tables import Tables
from tillbook.streaming import daily_sales as daily_stream
from tillbook.streaming import order_feed, order_status


def _feed_source(folder: str) -> str:
    return posixpath.join(folder, "order_feed*.parquet")


def stream_order_feed(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Ingest the order feed as a file stream into accepted headers and a quarantine."""
    t = Tables(spark, folder)
    paths = order_feed.FeedIngest(shared_folder(spark, "stream_order_feed"))
    q = order_feed.start_feed_ingest(spark, _feed_source(folder), paths, t.customer_master, t.product_master)
    q.awaitTermination()
    return order_feed.read_headers(spark, paths, as_of)


def daily_sales_incremental(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The daily sales summary maintained by rebuilding the dates each feed batch touches."""
    work = shared_folder(spark, "daily_sales_incremental")
    q = daily_stream.start_daily_sales(spark, _feed_source(folder), Tables(spark, folder), work, as_of)
    q.awaitTermination()
    return daily_stream.read_summary(spark, work)


def order_status_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Each imported order's current state, maintained from the order event stream."""
    facts = OrderFacts(Tables(spark, folder))
    work = shared_folder(spark, "order_status_stream")
    q = order_status.start_order_status(spark, posixpath.join(folder, "order_events*.parquet"), facts, work)
    q.awaitTermination()
    return order_status.read_status(spark, work, facts)
