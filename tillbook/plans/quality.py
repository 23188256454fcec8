"""Data tests over the facts and landed tables; each returns offending rows (empty is a pass)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import quality, reports
from tillbook.plans.facts import OrderFacts
from tillbook.sources.tables import Tables

EVENT_TYPES = ("PAYMENT", "SHIPMENT", "CANCEL", "RETURN")


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated keys of the order fact (order_id) and the daily summary (date, warehouse, category)."""
    f = OrderFacts(Tables(spark, folder))
    orders = quality.check_unique(f.orders, ["order_id"])
    daily = quality.check_unique(reports.daily_sales(f.orders, f.order_lines), ["summary_date", "warehouse_id", "category_id"])
    return orders.unionByName(daily)


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Stock moves whose product is not in the product master."""
    t = Tables(spark, folder)
    return quality.check_relationships(t.stock_moves, "product_id", t.product_master, "product_id")


def check_not_null_and_values(spark: SparkSession, folder: str) -> DataFrame:
    """Order events missing an id or carrying an unknown event type."""
    t = Tables(spark, folder)
    return quality.check_not_null_and_values(
        t.order_events, ["event_id"], required=["event_id"], allowed={"event_type": EVENT_TYPES}
    )
