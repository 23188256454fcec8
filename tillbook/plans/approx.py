"""Feed profiling jobs: distinct customers per day, heavy-hitter SKUs, per-order rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import profitability
from tillbook.sources.staging import stage_order_feed
from tillbook.sources.tables import Tables


def daily_active_customers_approx(spark: SparkSession, folder: str, rsd: float = 0.008) -> DataFrame:
    """Distinct customer numbers per order date, by HyperLogLog++ sketches.

    A sketch per (partition, date) is merged per date, so a date never needs
    its customer numbers gathered in one place. rsd 0.8% keeps the error
    under 2% at a 95% level.
    """
    staged = stage_order_feed(Tables(spark, folder).order_feed, with_row_id=False)
    return (
        staged.where(F.col("order_date").isNotNull())
        .groupBy("order_date")
        .agg(F.approx_count_distinct("customer_no", rsd).cast("bigint").alias("customers"))
    )


def top_skus_approx(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    """SKUs holding at least `min_share` of feed lines, with their line counts.

    Counting per SKU combines map-side to one row per SKU and partition, which
    is cheaper than a sketch and exact; the total comes from a one-row
    aggregate joined onto the counts.
    """
    staged = stage_order_feed(Tables(spark, folder).order_feed, with_row_id=False).where(F.col("sku").isNotNull())
    counts = staged.groupBy("sku").agg(F.count(F.lit(1)).alias("lines"))
    total = staged.agg(F.count(F.lit(1)).alias("_total"))
    return (
        counts.crossJoin(F.broadcast(total))
        .where(F.col("lines") >= F.col("_total") * F.lit(min_share))
        .select("sku", "lines")
    )


def order_item_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per-order rollup of feed lines in minor units: quantity, gross, lines, distinct SKUs."""
    staged = stage_order_feed(Tables(spark, folder).order_feed, with_row_id=False).where(
        F.col("external_order_ref").isNotNull()
    )
    price_minor = F.round(F.col("unit_price") * F.lit(100), 0).cast("bigint")
    return profitability.item_rollup(staged, "external_order_ref", "sku", F.col("qty").cast("bigint"), price_minor)
