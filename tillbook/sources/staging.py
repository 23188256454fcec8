"""Typing and cleaning of the raw text feeds.

Each stage keeps every landed row (repeats included), trims text, turns blank
text into NULL and parses numbers and dates leniently, so a malformed value
becomes NULL instead of failing the load. Each staged row gets a `row_id`,
a dense 1..n number in a stated order, used later for "first row wins" rules.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.keys import number_rows
from tillbook.functions.money import MONEY, RATE
from tillbook.functions.text import clean_text, parse_date, parse_decimal, parse_int

__all__ = ["clean_text", "stage_order_feed", "stage_customer_feed", "stage_product_feed", "stage_fx_feed"]

DEFAULT_CURRENCY = "USD"


# What staging reads of a raw order line.
ORDER_FEED_COLUMNS = (
    "external_order_ref", "customer_no", "order_date_text", "sku", "qty", "unit_price_text", "promo_code", "currency_code",
    "source_system", "loaded_at",
)
ORDER_FEED_SORT = ("external_order_ref", "sku", "qty", "unit_price_text")


def stage_order_feed(feed: DataFrame, with_row_id: bool = True, more: Sequence[str] = ()) -> DataFrame:
    """Raw order lines to typed lines.

    row_id follows the raw (external_order_ref, sku, qty, unit_price_text),
    NULLs first. The same raw values are kept as the struct `feed_order`, so
    later "first row wins" rules can compare rows without a global
    numbering; rows that tie on it are identical in everything those rules
    read. Currency defaults to USD when blank; case is kept. The columns named in
    `more` are passed on as they are.
    """
    keep = feed.withColumn("feed_order", F.struct(*[F.col(c) for c in ORDER_FEED_SORT]))
    if with_row_id:
        keep = number_rows(keep, [F.col(c).asc_nulls_first() for c in ORDER_FEED_SORT], "row_id")
    else:
        keep = keep.withColumn("row_id", F.lit(None).cast("bigint"))
    return keep.select(
        "row_id",
        "feed_order",
        clean_text("external_order_ref").alias("external_order_ref"),
        clean_text("customer_no").alias("customer_no"),
        parse_date("order_date_text").alias("order_date"),
        clean_text("sku").alias("sku"),
        parse_int("qty").alias("qty"),
        parse_decimal("unit_price_text", 4).alias("unit_price"),
        clean_text("promo_code").alias("promo_code"),
        F.coalesce(clean_text("currency_code"), F.lit(DEFAULT_CURRENCY)).alias("currency_code"),
        clean_text("source_system").alias("source_system"),
        "loaded_at",
        *more,
    )


def stage_customer_feed(feed: DataFrame) -> DataFrame:
    """Raw customer rows, trimmed; row_id follows raw (customer_no, email)."""
    order = [F.col(c).asc_nulls_first() for c in ("customer_no", "email")]
    numbered = number_rows(feed, order, "row_id")
    return numbered.select(
        "row_id",
        clean_text("customer_no").alias("customer_no"),
        clean_text("first_name").alias("first_name"),
        clean_text("last_name").alias("last_name"),
        clean_text("email").alias("email"),
        clean_text("phone").alias("phone"),
        clean_text("country").alias("country_raw"),
        "loaded_at",
    )


def stage_product_feed(feed: DataFrame) -> DataFrame:
    """Raw product rows with money parsed; row_id follows raw (sku, product_name)."""
    order = [F.col(c).asc_nulls_first() for c in ("sku", "product_name")]
    numbered = number_rows(feed, order, "row_id")
    return numbered.select(
        "row_id",
        clean_text("sku").alias("sku"),
        clean_text("product_name").alias("product_name"),
        clean_text("category_name").alias("category_name"),
        clean_text("supplier_name").alias("supplier_name"),
        parse_decimal("unit_cost", 4).cast(MONEY).alias("unit_cost"),
        parse_decimal("list_price", 4).cast(MONEY).alias("list_price"),
        "loaded_at",
    )


def stage_fx_feed(feed: DataFrame) -> DataFrame:
    """Raw daily rates with an ISO date and an eight-place rate, NULL when malformed."""
    return feed.select(
        clean_text("from_currency").alias("from_currency"),
        clean_text("to_currency").alias("to_currency"),
        parse_date("rate_date_text").alias("rate_date"),
        parse_decimal("rate_text", 8).cast(RATE).alias("rate"),
        "loaded_at",
    )
