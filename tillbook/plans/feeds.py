"""Jobs over the landed feeds: staging, validation, acceptance and exchange rates.

Each job takes (spark, folder), where `folder` holds the landed tables as
`<name>.parquet`, and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import events, fx, orders
from tillbook.plans.facts import DEFAULT_AS_OF, OrderFacts
from tillbook.sources import staging
from tillbook.sources.tables import Tables

STAGED_ORDER_COLUMNS = [
    "row_id", "external_order_ref", "customer_no", "order_date", "sku", "qty", "unit_price",
    "promo_code", "currency_code", "source_system",
]


def stage_order_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw order line, typed and cleaned."""
    return staging.stage_order_feed(Tables(spark, folder).order_feed, with_row_id=True).select(
        *STAGED_ORDER_COLUMNS
    )


def stage_customer_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw customer row, trimmed."""
    return staging.stage_customer_feed(Tables(spark, folder).customer_feed).drop("loaded_at")


def stage_product_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw product row, trimmed, with money parsed."""
    return staging.stage_product_feed(Tables(spark, folder).product_feed).drop("loaded_at")


def stage_fx_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw exchange-rate row with its date and rate parsed."""
    return staging.stage_fx_feed(Tables(spark, folder).fx_feed)


def fx_feed_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rates with valid feed rates overwriting on (from, to, date)."""
    t = Tables(spark, folder)
    return fx.fx_feed_upsert(t.fx_rates, staging.stage_fx_feed(t.fx_feed))


def insert_missing_fx_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rates plus feed rates for keys not yet stored."""
    t = Tables(spark, folder)
    return fx.insert_missing_fx_rates(t.fx_rates, staging.stage_fx_feed(t.fx_feed))


def fx_rate_table(spark: SparkSession, folder: str) -> DataFrame:
    """Merged rates as direct (priority 0) and inverse (priority 1) rows."""
    return fx.fx_rate_table(fx_feed_upsert(spark, folder))


def validate_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every staged order line with its first validation failure, or NULL."""
    return OrderFacts(Tables(spark, folder), with_row_ids=True).validated.select(*orders.VALIDATED_COLUMNS)


def accept_order_refs(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One header per order reference whose lines all validate."""
    return OrderFacts(Tables(spark, folder), as_of).accepted


def order_register(spark: SparkSession, folder: str) -> DataFrame:
    """Every order's lasting number, given on the night on which the order was first accepted."""
    return orders.order_register(OrderFacts(Tables(spark, folder)).validated)


def assign_order_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Dense, repeatable order ids and numbers for the accepted references."""
    return OrderFacts(Tables(spark, folder)).ids


def feed_reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected raw order lines per load date and reason."""
    v = OrderFacts(Tables(spark, folder)).validated.where(F.col("reject_reason").isNotNull())
    reason = (
        F.when(F.col("reject_reason").startswith("unknown customer"), F.lit("unknown customer"))
        .when(F.col("reject_reason").startswith("unknown sku"), F.lit("unknown sku"))
        .otherwise(F.col("reject_reason"))
    )
    return (
        v.select(F.to_date("loaded_at").alias("load_date"), reason.alias("reason"))
        .groupBy("load_date", "reason")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def order_usd_rates(spark: SparkSession, folder: str) -> DataFrame:
    """As-of USD rate for each accepted order, direct quotes before inverses."""
    f = OrderFacts(Tables(spark, folder))
    return f.order_usd_rates.select("order_id", "currency_code", "order_date", "usd_rate", "rate_missing")


def convert_payments_to_usd(spark: SparkSession, folder: str) -> DataFrame:
    """Each payment event converted to USD at its event date."""
    f = OrderFacts(Tables(spark, folder))
    pay = events.dedupe_order_events(f.tables.order_events).where(F.col("event_type") == "PAYMENT")
    return events.payments_in_usd(pay, f.merged_rates)
