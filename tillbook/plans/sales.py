"""Jobs built on the order fact: import, pricing, promotions, loyalty, reports and journals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import baskets, finance, loyalty, orders, promotions, reports
from tillbook.plans.facts import DEFAULT_AS_OF, OrderFacts
from tillbook.sources.tables import Tables

# Reporting window used when a ranking job is run without one.
DEFAULT_START = dt.date(2025, 1, 1)
DEFAULT_END = dt.date(2025, 12, 31)


def _facts(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> OrderFacts:
    return OrderFacts(Tables(spark, folder), as_of)


def price_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Resolved unit price and tax rate for every line of an accepted order."""
    return OrderFacts(Tables(spark, folder), with_row_ids=True).priced.select("row_id", "order_id", "product_id", "qty", "unit_price", "tax_rate")


def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line fact with repeated products merged and numbered."""
    return _facts(spark, folder).lines.select(*orders.ORDER_LINE_COLUMNS)


def validate_promotions(spark: SparkSession, folder: str) -> DataFrame:
    """First failure of each accepted order's promo code."""
    return _facts(spark, folder).promo_checks.select("order_id", "promo_code", "promotion_id", "subtotal", "invalid_reason")


def apply_promotions(spark: SparkSession, folder: str) -> DataFrame:
    """Discount per accepted order with a promo code."""
    return _facts(spark, folder).promo_discounts.select("order_id", "promotion_id", "invalid_reason", "discount_total")


def redeem_promotions(spark: SparkSession, folder: str) -> DataFrame:
    """Granted uses of valid promotions, caps enforced in order-date order."""
    f = _facts(spark, folder)
    return promotions.redeem_promotions(f.promo_discounts, f.tables.promotions)


def import_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order header fact from the raw order feed."""
    return _facts(spark, folder).orders


def order_totals_apportioned(spark: SparkSession, folder: str) -> DataFrame:
    """Order totals with the header discount spread over lines and tax on the net."""
    f = _facts(spark, folder)
    return orders.order_totals_apportioned(f.orders, f.order_lines)


def restate_orders(spark: SparkSession, folder: str, cutoff: dt.date = dt.date(2020, 1, 1)) -> DataFrame:
    """Apportioned totals before the cutoff date, plain totals after."""
    f = _facts(spark, folder)
    return orders.restate_orders(f.orders, f.order_lines, cutoff)


def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sales per date, warehouse and category."""
    f = _facts(spark, folder)
    return reports.daily_sales(f.orders, f.order_lines)


def customer_ltv(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Customer lifetime value in USD with score and segment."""
    f = _facts(spark, folder, as_of)
    return reports.customer_ltv(f.orders, f.usd_by_order, as_of)


def product_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, units and first and last order date per product."""
    f = _facts(spark, folder)
    return reports.product_revenue(f.orders, f.order_lines, f.tables.product_master)


def top_products(
    spark: SparkSession, folder: str, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END,
    category: int | None = None, n: int = 20,
) -> DataFrame:
    """Top products by revenue within a date range."""
    f = _facts(spark, folder)
    return reports.top_products(f.orders, f.order_lines, f.tables.product_master, start, end, category, n)


def top_categories(
    spark: SparkSession, folder: str, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END, n: int = 20
) -> DataFrame:
    """Top categories by net revenue from the daily sales summary."""
    return reports.top_categories(daily_sales(spark, folder), start, end, n)


def sales_journal(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced USD sales journal per order date."""
    f = _facts(spark, folder)
    return finance.sales_journal(f.orders, f.order_lines, f.usd_by_order)


def journal_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Debits, credits and balance flag per journal date and source."""
    return finance.journal_balance(sales_journal(spark, folder))


def loyalty_accruals(spark: SparkSession, folder: str, rate_text: str | None = "1") -> DataFrame:
    """Points earned per accepted order."""
    return loyalty.loyalty_accruals(_facts(spark, folder).orders, rate_text)


def enroll_loyalty(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze accounts for every customer with accrued points."""
    return loyalty.enroll_loyalty(loyalty_accruals(spark, folder))


def check_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Data test: order headers whose subtotal or tax differ from their lines."""
    from tillbook.operators import quality

    f = _facts(spark, folder)
    return quality.check_order_totals(f.orders, f.order_lines)


def sales_restatements(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """How late orders changed each day's published sales, publication by publication."""
    f = _facts(spark, folder, as_of)
    return reports.sales_restatements(f.orders, f.validated)


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """For every product, the ten products most often bought on the same order."""
    return baskets.bought_together(_facts(spark, folder).lines)
