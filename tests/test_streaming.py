"""Streams fed in several landings, with restarts and replays, must equal the batch views."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.conftest import scale_folder
from tillbook.operators import events
from tillbook.plans import feeds, sales
from tillbook.plans.facts import DEFAULT_AS_OF, OrderFacts
from tillbook.sources.staging import stage_order_feed
from tillbook.sources.tables import Tables
from tillbook.streaming import daily_sales as daily_stream
from tillbook.streaming import order_feed, order_status


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _landings(spark, table: str, folder: str, parts: int) -> list[str]:
    """Split a landed table into `parts` Parquet files, each holding every part-th slice of rows."""
    src = spark.read.parquet(os.path.join(folder, f"{table}.parquet"))
    out = tempfile.mkdtemp(prefix="landing-src-")
    files = []
    for i in range(parts):
        d = os.path.join(out, f"part{i}")
        src.where(F.pmod(F.xxhash64(*src.columns), F.lit(parts)) == i).coalesce(1).write.parquet(d)
        f = [x for x in os.listdir(d) if x.endswith(".parquet")][0]
        files.append(os.path.join(d, f))
    return files


def _land(files, landing, table):
    for i, f in enumerate(files):
        shutil.copy(f, os.path.join(landing, f"{table}_{i:03d}.parquet"))


@pytest.fixture(scope="module")
def folder():
    return scale_folder("sf0.01")


def test_feed_stream_equals_batch_across_restarts(spark, folder):
    t = Tables(spark, folder)
    files = _landings(spark, "order_feed", folder, 4)
    landing = tempfile.mkdtemp(prefix="landing-")
    paths = order_feed.FeedIngest(tempfile.mkdtemp(prefix="ingest-"))
    glob = os.path.join(landing, "order_feed_*.parquet")
    _land(files[:2], landing, "order_feed")
    order_feed.start_feed_ingest(spark, glob, paths, t.customer_master, t.product_master,
                                 max_files_per_trigger=1).awaitTermination()
    _land(files, landing, "order_feed")
    order_feed.start_feed_ingest(spark, glob, paths, t.customer_master, t.product_master,
                                 max_files_per_trigger=1).awaitTermination()
    first = _rows(order_feed.read_headers(spark, paths, DEFAULT_AS_OF))
    # a restart with nothing new changes nothing
    order_feed.start_feed_ingest(spark, glob, paths, t.customer_master, t.product_master).awaitTermination()
    assert _rows(order_feed.read_headers(spark, paths, DEFAULT_AS_OF)) == first
    assert first == _rows(feeds.accept_order_refs(spark, folder))
    rejected = order_feed.read_quarantine(spark, paths).count()
    assert rejected == OrderFacts(t).validated.where(F.col("reject_reason").isNotNull()).count()


def test_daily_sales_stream_equals_batch(spark, folder):
    files = _landings(spark, "order_feed", folder, 3)
    landing = tempfile.mkdtemp(prefix="landing-")
    work = tempfile.mkdtemp(prefix="daily-")
    glob = os.path.join(landing, "order_feed_*.parquet")
    t = Tables(spark, folder)
    _land(files[:1], landing, "order_feed")
    daily_stream.start_daily_sales(spark, glob, t, work, DEFAULT_AS_OF).awaitTermination()
    _land(files, landing, "order_feed")
    daily_stream.start_daily_sales(spark, glob, t, work, DEFAULT_AS_OF, max_files_per_trigger=1).awaitTermination()
    assert _rows(daily_stream.read_summary(spark, work)) == _rows(sales.daily_sales(spark, folder))


def test_order_status_stream_equals_batch(spark, folder):
    files = _landings(spark, "order_events", folder, 3)
    landing = tempfile.mkdtemp(prefix="landing-")
    work = tempfile.mkdtemp(prefix="status-")
    glob = os.path.join(landing, "order_events_*.parquet")
    facts = OrderFacts(Tables(spark, folder))
    _land(files[:2], landing, "order_events")
    order_status.start_order_status(spark, glob, facts, work, max_files_per_trigger=1).awaitTermination()
    _land(files, landing, "order_events")
    order_status.start_order_status(spark, glob, facts, work).awaitTermination()
    streamed = _rows(order_status.read_status(spark, work, facts))
    evs = events.dedupe_order_events(facts.tables.order_events)
    paid = events.capture_payments(evs, facts.orders, facts.merged_rates).orders
    shipped = events.ship_orders(evs, facts.orders, facts.order_lines, paid, facts.tables.stock_levels)
    cancelled = events.cancel_orders(evs, facts.orders, facts.order_lines, paid, shipped.lines, paid.limit(0),
                                     facts.tables.stock_levels)
    batch = events.order_status(facts.orders, evs, paid, shipped.lines, cancelled.outcomes)
    assert streamed == _rows(batch)
    assert {r.status for r in order_status.read_status(spark, work, facts).select("status").distinct().collect()} >= {
        "CONFIRMED", "PAID", "COMPLETED"
    }


@pytest.fixture
def changing_feed(spark, folder):
    """Made-up lines in two landings: order A moves to another date, B is withdrawn by a bad line, C comes late."""
    rows = [
        ("A", "2025-03-01", "SKU-30-000001", "2", "10"), ("B", "2025-03-02", "SKU-30-000001", "1", "7.5"),
        ("A", "2025-03-05", "SKU-30-000001", "1", "10"), ("B", "2025-03-02", "no such product", "1", "7.5"), ("C", "2025-03-01", "SKU-30-000001", "4", ""),
    ]
    active = spark.read.parquet(os.path.join(folder, "customer_master.parquet")).where("status = 'ACTIVE'").first().customer_no
    landing = tempfile.mkdtemp(prefix="landing-")
    schema = order_feed.ORDER_FEED_SCHEMA
    when = dt.datetime(2025, 3, 6)
    lines = [(ref, active, day, sku, qty, price, None, "USD", "web", None, when) for ref, day, sku, qty, price in rows]

    def land(name, some):
        spark.createDataFrame(some, schema).coalesce(1).write.parquet(os.path.join(landing, name))

    return os.path.join(landing, "*"), land, lines, spark.createDataFrame(lines, schema)


class Stopped(Exception):
    """What a test throws to stop a stream."""


def _stops(write, before):
    """`write`, but its first call ends in an exception, before or after it has written."""
    calls = []

    def once(*args, **kwargs):
        calls.append(1)
        if len(calls) > 1 or not before:
            write(*args, **kwargs)
        if len(calls) == 1:
            raise Stopped

    return once


def test_feed_stream_stopped_after_a_write(spark, folder, changing_feed, monkeypatch):
    source, land, lines, feed = changing_feed
    t, paths = Tables(spark, folder), order_feed.FeedIngest(tempfile.mkdtemp(prefix="ingest-"))
    for name, some, accepted in (("first", lines[:2], ["A", "B"]), ("second", lines[2:], ["A", "C"])):
        land(name, some)
        with monkeypatch.context() as patch:
            patch.setattr(order_feed, "append_states", _stops(order_feed.append_states, False))
            with pytest.raises(StreamingQueryException):
                order_feed.start_feed_ingest(spark, source, paths, t.customer_master, t.product_master).awaitTermination()
        order_feed.start_feed_ingest(spark, source, paths, t.customer_master, t.product_master).awaitTermination()
        got = order_feed.read_headers(spark, paths, DEFAULT_AS_OF).orderBy("external_order_ref").collect()
        assert [r.external_order_ref for r in got] == accepted
    assert str(got[0].order_date) == "2025-03-05"
    assert [r.reject_reason for r in order_feed.read_quarantine(spark, paths).collect()] == ["unknown sku no such product"]
