"""The second shop's order and revenue measures by dimension, from its records as landed.

Amounts are whole copper coins in text; a hundred make one gold coin. NULL and empty text are
values of a dimension like any other, so each dimension covers all orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.keys import materialize
from tillbook.functions.text import WHITE_SPACE
from tillbook.operators.profitability import REGION_NAMES

NUMBER_SHAPE = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)$"
DAY_SHAPE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T].*)?$"
GOLD = "decimal(18,2)"


def _trimmed(c: str) -> Column:
    return F.btrim(F.col(c), F.lit(WHITE_SPACE))


def _label(c: str) -> Column:
    return F.lower(_trimmed(c))


def _name(c: str) -> Column:
    """Each word capitalised, also after a hyphen."""
    return F.array_join(F.transform(F.split(_trimmed(c), "-"), F.initcap), "-")


def _whole(c: str) -> Column:
    """The number rounded half up to a whole one; 0 for any other text."""
    text = _trimmed(c)
    return F.coalesce(F.when(text.rlike(NUMBER_SHAPE), text.try_cast("decimal(18,0)")), F.lit(0).cast("decimal(18,0)"))


def _day(c: str) -> Column:
    """The date of a text that begins with yyyy-MM-dd, else NULL."""
    return F.try_to_date(F.nullif(F.regexp_extract(_trimmed(c), DAY_SHAPE, 1), F.lit("")), "yyyy-MM-dd")


def latest_tiers(memberships: DataFrame) -> DataFrame:
    """(customer_id, guild_tier) of each customer's latest membership; a missing or unreadable date is the latest."""
    latest = Window.partitionBy("customer_id").orderBy(
        _day("valid_to").desc_nulls_first(), _day("valid_from").desc_nulls_first(), F.col("membership_id").desc()
    )
    ranked = memberships.withColumn("_rank", F.row_number().over(latest)).where("_rank = 1")
    return ranked.select("customer_id", _label("tier").alias("guild_tier"))


def shop_metrics(
    orders: DataFrame, items: DataFrame, payments: DataFrame, customers: DataFrame, memberships: DataFrame, shops: DataFrame
) -> DataFrame:
    """One row per dimension and value with its orders, quantities, revenue, payments and different potions.

    Items and payments are added up per order first, so no join repeats an order. Net revenue takes off the discounts of orders with items only.
    """
    sold = items.groupBy("order_id").agg(
        F.sum(_whole("quantity")).alias("quantity"),
        F.sum(_whole("quantity") * _whole("unit_price_copper")).alias("gross"),
        F.collect_set("potion_sku").alias("potions"),
    )
    paid = payments.where(_label("status") == "success").groupBy("order_id").agg(F.sum(_whole("amount_copper")).alias("paid"))
    region = _name("home_region")
    for code, name in REGION_NAMES.items():
        region = F.when(F.upper(_trimmed("home_region")) == code, F.lit(name)).otherwise(region)
    people = customers.select("customer_id", region.alias("home_region"), _name("favored_discipline").alias("favored_discipline"))
    state = (
        F.when(F.col("paid").isNotNull(), F.lit("paid"))
        .when(F.col("order_status").isin("cancelled", "canceled"), F.lit("cancelled"))
        .otherwise(F.lit("unpaid"))
    )
    typed = orders.select(
        "order_id", "customer_id", "shop_id", F.date_format(_day("ordered_at"), "yyyy-MM-dd").alias("ordered_date"),
        _label("status").alias("order_status"), _label("channel").alias("order_channel"), _whole("discount_copper").alias("discount"),
    )
    full = (
        typed.join(sold, "order_id", "left").join(paid, "order_id", "left").join(people, "customer_id", "left")
        .join(latest_tiers(memberships), "customer_id", "left")
        .join(shops.select("shop_id", _name("region").alias("shop_region")), "shop_id", "left")
        .withColumn("payment_state", state)
    )
    dimensions = ["ordered_date", "order_status", "order_channel", "guild_tier", "home_region", "favored_discipline",
                  "shop_region", "payment_state"]
    values = F.inline(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dimensions]))
    measures = ["quantity", "gross", "discount", "paid", "potions"]
    by_value = materialize(full.select(*dimensions, *measures)).select(values, *measures)
    amounts = by_value.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("quantity").alias("quantity"), F.sum("gross").alias("gross"),
        F.sum("discount").alias("discount"), F.sum(F.when(F.col("gross").isNotNull(), F.col("discount"))).alias("item_discount"),
        F.sum("paid").alias("paid"),
    )
    potions = by_value.select("dimension", "value", F.explode("potions").alias("potion")).distinct().groupBy(
        "dimension", "value").agg(F.count(F.lit(1)).alias("potions"))
    same_value = [amounts["dimension"] == potions["dimension"], amounts["value"].eqNullSafe(potions["value"])]

    def gold(copper: Column) -> Column:
        return (copper.cast("decimal(30,0)") / F.lit(100)).cast(GOLD)

    def total(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0))

    return amounts.join(potions, same_value, "left").select(
        amounts["dimension"], amounts["value"], "order_count", total("quantity").cast("bigint").alias("item_quantity"),
        gold(total("gross")).alias("gross_gold"), gold(total("discount")).alias("discount_gold"),
        gold(total("gross") - total("item_discount")).alias("net_gold"), gold(total("paid")).alias("paid_gold"),
        total("potions").cast("bigint").alias("distinct_potions"),
    )
