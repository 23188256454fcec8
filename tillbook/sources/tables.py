"""Access to the landed Parquet tables of one data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "order_feed",
    "order_events",
    "customer_master",
    "customer_feed",
    "product_master",
    "product_feed",
    "price_list_items",
    "promotions",
    "stock_levels",
    "stock_moves",
    "fx_rates",
    "fx_feed",
    "master_records",
    "requests",
    "purchase_order_lines",
    "shop_records",
    "customer",
    "orders",
    "lineitem",
    "nation",
    "region",
    "part",
    "supplier",
    "events",
)


class Tables:
    """Lazily opened tables `<folder>/<name>.parquet`, one DataFrame per name.

    Reading is lazy: a table is only scanned when a query that uses it runs,
    and Catalyst prunes columns and pushes filters into each scan.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return os.path.join(self.folder, f"{name}.parquet")

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "folder"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(self.path(name))
        return self._cache[name]
