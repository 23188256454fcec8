"""Loyalty points: earning, clawback on refunds, accounts, balances and tiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.keys import rank_keys
from tillbook.functions.money import MONEY, POINTS_RATE
from tillbook.functions.text import parse_decimal

# Tier thresholds on lifetime points, highest first.
TIERS: Sequence[tuple[str, int]] = (("PLATINUM", 50000), ("GOLD", 10000), ("SILVER", 2500))
BASE_TIER = "BRONZE"


def points_rate(rate_text: str | None) -> Column:
    """The configured points rate; missing or non-numeric text means 1, zero stays 0."""
    parsed = parse_decimal(F.lit(rate_text).cast("string"), 6)
    return F.coalesce(parsed, F.lit(1)).cast(POINTS_RATE)


def loyalty_accruals(orders: DataFrame, rate_text: str | None = "1") -> DataFrame:
    """EARN points per order: floor(max(subtotal - discount, 0) * rate); zero rows dropped."""
    rate = points_rate(rate_text)
    net = F.greatest(F.col("subtotal") - F.col("discount_total"), F.lit(0)).cast(MONEY)
    out = orders.select(
        "order_id", "external_order_ref", "customer_id", "order_date", "currency_code",
        net.alias("net_amount"), rate.alias("points_rate"),
    ).withColumn("points", F.floor(F.col("net_amount") * F.col("points_rate")).cast("bigint"))
    return out.where(F.col("points") != 0).withColumn("txn_type", F.lit("EARN"))


def loyalty_clawbacks(requests: DataFrame, orders: DataFrame, rate_text: str | None = "1") -> DataFrame:
    """REDEEM points for accepted refunds: -floor(refund * non-tax share * rate).

    The share is round((grand - tax) / grand, 6), or 1 when grand is 0. A
    zero refund claws back nothing.
    """
    rate = points_rate(rate_text)
    hdr = orders.select("order_id", "customer_id", "grand_total", "tax_total")
    j = requests.where(F.col("accepted") & (F.col("refund_total") > 0)).join(hdr, "order_id")
    share = F.when(F.col("grand_total") == 0, F.lit(1)).otherwise(
        F.round((F.col("grand_total") - F.col("tax_total")) / F.col("grand_total"), 6)
    )
    pts = (-F.floor(F.col("refund_total") * share * rate)).cast("bigint")
    out = j.select("rma_ref", "order_id", "customer_id", pts.alias("points"))
    return out.where(F.col("points") != 0).withColumn("txn_type", F.lit("REDEEM"))


def tier_of(lifetime: Column, tiers: Sequence[tuple[str, int]] = TIERS, base: str = BASE_TIER) -> Column:
    expr = None
    for name, floor_points in tiers:
        cond = lifetime >= floor_points
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(base)) if expr is not None else F.lit(base)


def enroll_loyalty(customers: DataFrame, accounts: DataFrame | None = None, id_base: int = 0) -> DataFrame:
    """A BRONZE account with zero points for each given customer without one."""
    want = customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    if accounts is not None:
        want = want.join(accounts.select("customer_id"), "customer_id", "left_anti")
    ids = rank_keys(want, "customer_id", "loyalty_account_id", base=id_base)
    return ids.select(
        "loyalty_account_id", "customer_id", F.lit(BASE_TIER).alias("tier"),
        F.lit(0).cast("bigint").alias("points_balance"), F.lit(0).cast("bigint").alias("lifetime_points"),
    )


def loyalty_balances(txns: DataFrame) -> DataFrame:
    """Per customer: balance of all points, lifetime of positive points, and tier."""
    g = txns.groupBy("customer_id").agg(
        F.sum("points").cast("bigint").alias("points_balance"),
        F.coalesce(F.sum(F.when(F.col("points") > 0, F.col("points"))), F.lit(0)).cast("bigint").alias("lifetime_points"),
    )
    return g.withColumn("tier", tier_of(F.col("lifetime_points")))
