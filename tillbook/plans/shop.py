"""Jobs over the second shop's records: cleaning, memberships and order profitability."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import profitability
from tillbook.operators.shop_metrics import shop_metrics as metrics_by_dimension
from tillbook.plans.facts import DEFAULT_AS_OF
from tillbook.sources.records import shop_records
from tillbook.sources.tables import Tables


def cleaned(tables: Tables) -> profitability.CleanSources:
    """Typed orders, customers and shops."""
    return profitability.clean_sales_sources(
        shop_records(tables, "ORDER", "order_id", "customer_id", "shop_id", "ordered_at", "status", "channel",
                     "discount_copper"),
        shop_records(tables, "CUSTOMER", "customer_id", "full_name", "email", "home_region", "signed_up_at",
                     "birth_year", "favored_discipline"),
        shop_records(tables, "SHOP", "shop_id", "shop_name", "city", "region", "opened_at"),
    )


def memberships(tables: Tables) -> DataFrame:
    return profitability.current_membership(
        shop_records(tables, "MEMBERSHIP", "membership_id", "customer_id", "guild_id", "tier", "valid_from", "valid_to")
    )


def clean_sales_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned shop orders."""
    return cleaned(Tables(spark, folder)).orders


def current_membership(spark: SparkSession, folder: str) -> DataFrame:
    """Latest guild membership of each customer."""
    return memberships(Tables(spark, folder))


def order_profitability(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """What each shop order earned and was paid, with its customer, membership and shop."""
    t = Tables(spark, folder)
    items = profitability.item_rollup(
        shop_records(t, "ITEM", "item_id", "order_id", "potion_sku", "quantity", "unit_price_copper"),
        "order_id", "potion_sku", profitability.number("quantity"), profitability.number("unit_price_copper"),
    )
    payments = profitability.payment_rollup(
        shop_records(t, "PAYMENT", "payment_id", "order_id", "status", "amount_copper", "paid_at")
    )
    loaded_at = dt.datetime.combine(as_of, dt.time())
    return profitability.order_profitability(cleaned(t), items, payments, memberships(t), loaded_at)


def shop_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Order and revenue measures by date, status, channel, tier, region, discipline and payment state."""
    t = Tables(spark, folder)
    return metrics_by_dimension(
        shop_records(t, "ORDER", "order_id", "customer_id", "shop_id", "ordered_at", "status", "channel", "discount_copper"),
        shop_records(t, "ITEM", "item_id", "order_id", "potion_sku", "quantity", "unit_price_copper"),
        shop_records(t, "PAYMENT", "payment_id", "order_id", "status", "amount_copper"),
        shop_records(t, "CUSTOMER", "customer_id", "home_region", "favored_discipline"),
        shop_records(t, "MEMBERSHIP", "membership_id", "customer_id", "tier", "valid_from", "valid_to"),
        shop_records(t, "SHOP", "shop_id", "region"),
    )
