"""Products that are bought on the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Products of one basket whose pairs are counted by the same task.
BLOCK = 256


def pair_counts(lines: DataFrame, block: int = BLOCK) -> DataFrame:
    """(product_id, partner_id, orders_together) for each two products with a common order, the smaller id first.

    Orders with the same products are counted as one basket with a weight. A basket is cut into blocks of its products, and
    each block meets the whole basket in a task of its own, so a very large order is spread over many tasks. Pairs are added up
    where they arise; what is shuffled grows with the different pairs, not with the orders.
    """
    baskets = lines.select("order_id", "product_id").distinct().groupBy("order_id").agg(
        F.array_sort(F.collect_list("product_id")).alias("products")
    ).where(F.size("products") > 1).groupBy("products").agg(F.count(F.lit(1)).alias("weight"))
    blocks = baskets.select(
        "products", "weight", F.explode(F.sequence(F.lit(1), F.size("products"), F.lit(block))).alias("start")
    )
    spread = blocks.repartition(F.col("products"), F.col("start"))
    firsts = spread.select("products", "weight", F.explode(F.slice("products", F.col("start"), F.lit(block))).alias("product_id"))
    pairs = firsts.select("product_id", "weight", F.explode("products").alias("partner_id")).where("product_id < partner_id")
    return pairs.groupBy("product_id", "partner_id").agg(F.sum("weight").alias("orders_together"))


def bought_together(lines: DataFrame, partners: int = 10, block: int = BLOCK) -> DataFrame:
    """For every product, the `partners` products most often bought on the same order.

    `lines`: (order_id, product_id); repeated lines don't matter. Confidence is the share of the product's orders that
    also have the partner; lift compares it with the partner's share of all orders. Ties go to the smaller partner_id.
    """
    baskets = lines.select("order_id", "product_id").distinct()
    bought = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("_orders"))
    total = baskets.agg(F.count_distinct("order_id").alias("_all"))
    counts = pair_counts(lines, block)
    both = counts.unionByName(counts.select(
        F.col("partner_id").alias("product_id"), F.col("product_id").alias("partner_id"), "orders_together"))
    best = Window.partitionBy("product_id").orderBy(F.col("orders_together").desc(), F.col("partner_id").asc())
    top = both.withColumn("partner_rank", F.row_number().over(best)).where(F.col("partner_rank") <= partners)
    partner = bought.select(F.col("product_id").alias("partner_id"), F.col("_orders").alias("_partner_orders"))
    together = F.col("orders_together")
    return top.join(bought, "product_id").join(partner, "partner_id").crossJoin(F.broadcast(total)).select(
        "product_id", "partner_id", "partner_rank", "orders_together",
        (together / F.col("_orders")).alias("confidence"),
        (together * F.col("_all") / (F.col("_orders") * F.col("_partner_orders"))).alias("lift"),
    )
