"""Order profitability over the shop schema, where money is whole minor units.

Minor units ("copper") divided by 100 give major units ("gold"). Numbers and
times arrive as text; anything unparseable counts as 0 (amounts) or NULL
(times). The fact is built from per-order rollups joined to the orders, so
the joins never fan out.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


OPEN_END = dt.date(2999, 12, 31)
# Region codes spelled out for customers' home regions.
REGION_NAMES = {"NR": "Northern Reaches"}


def number(c: str | Column) -> Column:
    """Lenient number: the decimal value of the trimmed text, or NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.trim(col).try_cast("decimal(38,6)")


def timestamp(c: str) -> Column:
    return F.try_to_timestamp(F.trim(F.col(c))).cast("timestamp_ntz")


def day(c: str) -> Column:
    t = F.trim(F.col(c))
    return F.when(t != "", F.try_to_date(t))


class CleanSources(NamedTuple):
    orders: DataFrame
    customers: DataFrame
    shops: DataFrame


def clean_sales_sources(raw_orders: DataFrame, raw_customers: DataFrame, raw_shops: DataFrame) -> CleanSources:
    """Typed, case-normalised orders, customers and shops.

    Orders without an id are dropped; a bad discount is 0. Customers' home
    region codes are spelled out, other regions and disciplines title-cased.
    """
    discount = F.coalesce(number("discount_copper"), F.lit(0))
    orders = raw_orders.where(F.col("order_id").isNotNull()).select(
        "order_id", "customer_id", "shop_id", timestamp("ordered_at").alias("ordered_at"),
        F.lower(F.trim("status")).alias("order_status"), F.lower(F.trim("channel")).alias("order_channel"),
        discount.cast("decimal(38,0)").alias("discount_copper"),
        (discount / F.lit(100)).cast("decimal(38,2)").alias("discount_gold"),
    )
    region_code = F.upper(F.trim("home_region"))
    region_map = F.create_map(*[F.lit(x) for kv in REGION_NAMES.items() for x in kv])
    customers = raw_customers.select(
        "customer_id", "full_name", F.lower(F.trim("email")).alias("email"),
        F.coalesce(region_map[region_code], F.initcap(F.trim("home_region"))).alias("home_region"),
        day("signed_up_at").alias("signed_up_at"),
        number("birth_year").cast("int").alias("birth_year"),
        F.initcap(F.trim("favored_discipline")).alias("favored_discipline"),
    )
    shops = raw_shops.select(
        "shop_id", "shop_name", "city", F.initcap(F.trim("region")).alias("shop_region"),
        day("opened_at").alias("opened_at"),
    )
    return CleanSources(orders, customers, shops)


def item_rollup(items: DataFrame, order_col: str, sku_col: str, qty: Column, price_minor: Column) -> DataFrame:
    """Per order: quantity, gross in minor and major units, line count and distinct SKUs.

    Unparseable quantities and prices count as 0; repeated rows count as lines.
    """
    q = F.coalesce(qty, F.lit(0))
    gross = q * F.coalesce(price_minor, F.lit(0))
    return items.groupBy(order_col).agg(
        F.sum(q).cast("bigint").alias("total_qty"),
        F.sum(gross).cast("bigint").alias("gross_minor"),
        (F.sum(gross).cast("decimal(38,0)") / F.lit(100)).cast("decimal(18,2)").alias("gross_major"),
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct(sku_col).alias("distinct_skus"),
    )


def payment_rollup(raw_payments: DataFrame, success: str = "success") -> DataFrame:
    """Per order: paid amount over successful payments, latest payment time and attempts."""
    ok = F.lower(F.trim("status")) == success
    amount = F.coalesce(number("amount_copper"), F.lit(0))
    return raw_payments.groupBy("order_id").agg(
        F.sum(F.when(ok, amount).otherwise(0)).cast("decimal(38,0)").alias("paid_amount_copper"),
        (F.sum(F.when(ok, amount).otherwise(0)) / F.lit(100)).cast("decimal(38,2)").alias("paid_amount_gold"),
        F.max(timestamp("paid_at")).alias("latest_paid_at"),
        F.max(F.when(ok, 1).otherwise(0)).alias("has_successful_payment"),
        F.count(F.lit(1)).alias("payment_attempt_count"),
    )


def current_membership(memberships: DataFrame) -> DataFrame:
    """Latest membership per customer: by end date (open is 2999-12-31), then start, then id.

    Expired memberships still count. A NULL start date sorts first among
    equal end dates.
    """
    valid_to = day("valid_to")
    end = F.coalesce(valid_to, F.lit(OPEN_END))
    w = Window.partitionBy("customer_id").orderBy(
        end.desc(), day("valid_from").desc_nulls_first(), F.col("membership_id").desc()
    )
    ranked = memberships.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return ranked.select(
        "customer_id", "guild_id", F.lower(F.trim("tier")).alias("guild_tier"),
        day("valid_from").alias("valid_from"), valid_to.alias("valid_to"),
    )


def order_profitability(
    clean: CleanSources, items: DataFrame, payments: DataFrame, membership: DataFrame, loaded_at: dt.datetime
) -> DataFrame:
    """The 32-column order fact: orders with item, payment, customer, membership and shop rollups."""
    o = clean.orders
    c = clean.customers
    s = clean.shops
    j = (
        o.join(items.withColumnRenamed(items.columns[0], "order_id"), "order_id", "left")
        .join(payments, "order_id", "left")
        .join(c, "customer_id", "left")
        .join(membership.select("customer_id", "guild_id", "guild_tier"), "customer_id", "left")
        .join(s, "shop_id", "left")
    )
    state = (
        F.when(F.coalesce("has_successful_payment", F.lit(0)) == 1, F.lit("paid"))
        .when(F.col("order_status").isin("cancelled", "canceled"), F.lit("cancelled"))
        .otherwise(F.lit("unpaid"))
    )
    return j.select(
        "order_id", "customer_id", F.col("full_name").alias("customer_name"), F.col("email").alias("customer_email"),
        "home_region", "favored_discipline", "guild_id", "guild_tier", "shop_id", "shop_name",
        F.col("city").alias("shop_city"), "shop_region", "ordered_at", F.to_date("ordered_at").alias("ordered_date"),
        "order_status", "order_channel", F.col("total_qty").alias("item_quantity"), "line_count",
        F.col("distinct_skus").alias("distinct_potions"), F.col("gross_minor").alias("gross_revenue_copper"),
        F.col("gross_major").alias("gross_revenue_gold"), "discount_copper", "discount_gold",
        (F.col("gross_minor") - F.col("discount_copper")).alias("net_revenue_copper"),
        (F.col("gross_major") - F.col("discount_gold")).alias("net_revenue_gold"),
        "paid_amount_copper", "paid_amount_gold", "latest_paid_at", "payment_attempt_count",
        state.alias("payment_state"),
        F.coalesce(F.col("home_region") == F.col("shop_region"), F.lit(False)).alias("is_home_region_order"),
        F.lit(loaded_at).cast("timestamp_ntz").alias("loaded_at"),
    )
