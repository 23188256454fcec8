"""Promotion codes: validation, discount amounts and capped redemptions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.keys import number_rows
from tillbook.functions.money import MONEY, money, round_money


def validate_promotions(headers: DataFrame, lines: DataFrame, promotions: DataFrame) -> DataFrame:
    """First failure of each accepted order's promo code, or NULL when valid.

    Checks in order: unknown code (exact, case matters), inactive, outside
    the inclusive effective window (NULL end is open), subtotal below the
    minimum spend, cap already reached.
    """
    sums = lines.groupBy("order_id").agg(
        F.sum(money("unit_price") * F.col("qty")).cast(MONEY).alias("subtotal")
    )
    promo = promotions.select(
        F.col("promo_code"), "promotion_id", "is_active", "effective_from", "effective_to",
        "min_spend", "max_redemptions", "times_redeemed",
    )
    base = (
        headers.where(F.col("promo_code").isNotNull())
        .select("order_id", "external_order_ref", "order_date", "promo_code")
        .join(sums, "order_id", "left")
        .join(promo, "promo_code", "left")
    )
    reason = (
        F.when(F.col("promotion_id").isNull(), F.lit("Unknown promo code"))
        .when(~F.col("is_active"), F.lit("Promotion inactive"))
        .when(
            (F.col("order_date") < F.col("effective_from"))
            | (F.col("effective_to").isNotNull() & (F.col("order_date") > F.col("effective_to"))),
            F.lit("Promotion not in effective window"),
        )
        .when(
            F.col("min_spend").isNotNull() & (F.col("subtotal") < F.col("min_spend")),
            F.lit("Subtotal below minimum spend"),
        )
        .when(
            F.col("max_redemptions").isNotNull()
            & (F.col("times_redeemed") >= F.col("max_redemptions")),
            F.lit("Promotion fully redeemed"),
        )
    )
    return base.select(
        "order_id", "external_order_ref", "order_date", "promo_code", "promotion_id",
        "subtotal", reason.alias("invalid_reason"),
    )


def apply_promotions(checked: DataFrame, lines: DataFrame, promotions: DataFrame) -> DataFrame:
    """Discount per checked order; invalid codes give 0, never a reject.

    PCT takes discount_pct percent of the subtotal, or of the order's lines
    in the promotion's category (0 when none), rounded half up to 4 places.
    AMOUNT is the flat amount. FREESHIP and BOGO give 0. The discount never
    exceeds the subtotal.
    """
    promo = promotions.select(
        "promotion_id", "promo_type", "discount_pct", "discount_amt",
        F.col("category_id").alias("promo_category_id"),
    )
    base = checked.join(promo, "promotion_id", "left")
    cat_lines = lines.select("order_id", "category_id", "unit_price", "qty").join(
        base.where(F.col("promo_category_id").isNotNull()).select("order_id", "promo_category_id"), "order_id"
    ).where(F.col("category_id") == F.col("promo_category_id"))
    cat_gross = cat_lines.groupBy("order_id").agg(
        F.sum(money("unit_price") * F.col("qty")).cast(MONEY).alias("category_gross")
    )
    base = base.join(cat_gross, "order_id", "left")
    pct_base = F.when(
        F.col("promo_category_id").isNotNull(), F.coalesce("category_gross", F.lit(0))
    ).otherwise(F.col("subtotal"))
    pct = round_money(F.col("discount_pct") * money(pct_base) / F.lit(100))
    raw = (
        F.when(F.col("invalid_reason").isNotNull(), F.lit(0))
        .when(F.col("promo_type") == "PCT", F.coalesce(pct, F.lit(0)))
        .when(F.col("promo_type") == "AMOUNT", F.coalesce("discount_amt", F.lit(0)))
        .otherwise(F.lit(0))
        .cast(MONEY)
    )
    capped = F.least(raw, F.coalesce("subtotal", F.lit(0)).cast(MONEY)).cast(MONEY)
    return base.select(
        "order_id", "external_order_ref", "order_date", "promotion_id", "invalid_reason",
        capped.alias("discount_total"),
    )


def redeem_promotions(applied: DataFrame, promotions: DataFrame) -> DataFrame:
    """Granted uses of valid promotions, capped ones in (order_date, ref) order.

    A capped promotion grants its remaining uses (max_redemptions -
    times_redeemed) to the earliest candidates; the rest are refused.
    Uncapped promotions grant every candidate. Returns one row per grant.

    Candidates of all capped promotions are numbered in one order that is cut into ranges, so a promotion with a large share
    of them is spread over tasks; a candidate's position follows from its promotion's first number.
    """
    promo = promotions.select("promotion_id", "max_redemptions", "times_redeemed")
    cand = applied.where(F.col("invalid_reason").isNull()).join(promo, "promotion_id")
    uncapped = cand.where(F.col("max_redemptions").isNull())
    order = [F.col(c).asc() for c in ("promotion_id", "order_date", "external_order_ref")]
    numbered = number_rows(cand.where(F.col("max_redemptions").isNotNull()), order, "_number")
    first = numbered.groupBy("promotion_id").agg(F.min("_number").alias("_first"))
    capped = numbered.join(first, "promotion_id").where(
        F.col("_number") - F.col("_first") < F.col("max_redemptions") - F.col("times_redeemed")
    ).drop("_number", "_first")
    granted = uncapped.unionByName(capped)
    return granted.select(
        "promotion_id", "order_id",
        F.col("discount_total").cast(MONEY).alias("discount_applied"),
        F.col("order_date").alias("redeemed_on"),
    )


def redemption_counters(granted: DataFrame, promotions: DataFrame) -> DataFrame:
    """Each promotion's times_redeemed after the granted uses."""
    uses = granted.groupBy("promotion_id").agg(F.count(F.lit(1)).alias("_uses"))
    return promotions.join(uses, "promotion_id", "left").select(
        "promotion_id", "promo_code",
        (F.col("times_redeemed") + F.coalesce("_uses", F.lit(0))).cast("int").alias("times_redeemed"),
    )
