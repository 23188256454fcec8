"""Tables stored by order: what is moved to them, and what later steps need not move again."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from tillbook.functions.keys import materialize, place_by
from tillbook.operators import events, orders
from tillbook.plans import facts as plan
from tillbook.plans.facts import OrderFacts
from tillbook.plans.lifecycle import Lifecycle
from tillbook.sources.staging import stage_order_feed
from tillbook.sources.tables import Tables
from tests.conftest import scale_folder


@pytest.fixture
def no_broadcast(spark):
    """Join as large tables are joined."""
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    yield
    spark.conf.set(setting, before)


def _moves(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange")


def test_stored_rows_stay_where_they_are(spark, no_broadcast):
    rows = spark.range(100).select((F.col("id") % 7).alias("k"), "id")
    stored = materialize(place_by(rows, "k"), "k")
    assert _moves(stored.groupBy("k").count()) == 0
    assert _moves(stored.join(stored.groupBy("k").agg(F.max("id").alias("most")), "k")) == 0
    assert sorted(stored.collect()) == sorted(rows.collect())
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("stored_")]


def test_orders_lines_and_events_are_not_moved_again(spark, no_broadcast):
    life = Lifecycle(OrderFacts(Tables(spark, scale_folder("sf0.001"))))
    assert _moves(life.facts.order_lines) == 0
    assert _moves(orders.accept_order_refs(life.facts.validated, dt.date(2026, 1, 1))) == 0
    assert _moves(events.match_events(life.events, life.facts.orders)[0]) == 0


def test_stored_tables_get_more_buckets_as_the_feed_grows(spark, no_broadcast, monkeypatch):
    """However long the feed, a task has few lines to sort, and rows still stay where they are."""
    monkeypatch.setattr(plan, "LINES_PER_PARTITION", 150)
    tables = Tables(spark, scale_folder("sf0.001"))
    life = Lifecycle(OrderFacts(tables))
    buckets = -(-tables.order_feed.count() // 150)
    assert buckets > int(spark.conf.get("spark.sql.shuffle.partitions"))
    for stored in (life.facts.validated, life.facts.lines, life.facts.orders, life.events, life.captured.orders):
        assert len({re.search(r"_(\d+)\.c", path)[1] for path in stored.inputFiles()}) == buckets
    assert _moves(life.facts.order_lines) == 0


def test_raw_feed_is_judged_like_staged_lines(spark):
    # Made-up lines: white space, missing keys, unknown and repeated customers, repeated lines.
    lines = [
        (" A1", "C1", "2025-01-02", "S1", "2", "1.5"), ("A1 ", "C1", "2025-01-02", "S2", "1", ""), ("A1", "C1", "2025-01-02", "S2", "1", ""),
        ("A2", "C2", "2025-01-02", "S1", "0", "1"), ("A3", "C9", None, "S1", "1", "1"), (None, "C1", None, "S1", "1", "1"),
        ("  ", None, None, "S9", "1", "1"), ("A4", "C1", None, None, "1", "1"), ("A5", "C3", None, "S1", "x", "1"),
    ]
    feed = spark.createDataFrame(
        [(*x, None, "", "WEB", dt.datetime(2025, 1, 3)) for x in lines],
        "external_order_ref string, customer_no string, order_date_text string, sku string, qty string, unit_price_text string, "
        "promo_code string, currency_code string, source_system string, loaded_at timestamp",
    )
    customers = spark.createDataFrame(
        [(1, "C1", "ACTIVE"), (2, "C2", "ACTIVE"), (3, "C3", "BLOCKED"), (4, "C2", "ACTIVE")], "customer_id long, customer_no string, status string")
    products = spark.createDataFrame(
        [(1, "S1", "ACTIVE", 5, 2.0, 1.0), (2, "S2", "ACTIVE", 6, 3.0, 1.0)],
        "product_id long, sku string, status string, category_id long, list_price double, unit_cost double")
    expected = orders.validate_order_lines(stage_order_feed(feed, with_row_id=False), customers, products)
    found = orders.validate_order_feed(feed, customers, products).select(*expected.columns)
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))
    assert found.count() == len(lines) + 1
