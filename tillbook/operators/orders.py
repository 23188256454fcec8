"""From staged order lines to accepted orders, priced lines and the order fact.

Order of work: validate every line, accept whole orders whose lines are all
clean, give accepted orders dense ids, price and tax their lines, merge
repeated products into numbered lines, then total each order. Rejected lines
and unpriced orders are returned as data, never dropped silently.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.keys import document_number, keep_keys, number_once, number_rows, place_by
from tillbook.functions.money import MONEY, TAX_RATE, money, round_money
from tillbook.functions.text import clean_text
from tillbook.sources.staging import ORDER_FEED_COLUMNS, stage_order_feed

ORDER_ID_BASE = 100000

# Sales tax by customer country; every other country, and no country, is 0.
TAX_RATES: Mapping[str, str] = {"GB": "0.20", "FR": "0.20", "IE": "0.23", "DE": "0.19", "CA": "0.05"}
# Category ids sold at a zero rate, and the countries where that applies.
ZERO_RATED_CATEGORIES: Sequence[int] = (12, 19)
ZERO_RATED_COUNTRIES: Sequence[str] = ("GB", "IE")


def validate_order_lines(staged: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every staged line with its matched ids and first failure, or NULL when clean.

    Only ACTIVE masters match, by exact customer_no and exact sku. The
    product's category, list price and cost are carried along for pricing,
    tax and margin.
    """
    cust, prod = _active_masters(customers, products)
    return judge_order_lines(staged.join(cust, "customer_no", "left").join(prod, "sku", "left"))


def _active_masters(customers: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ids by customer_no, and ids with what pricing and margins need by sku."""
    cust = customers.where(F.col("status") == "ACTIVE").select("customer_no", "customer_id")
    prod = products.where(F.col("status") == "ACTIVE").select(
        "sku", "product_id", "category_id", "list_price", "unit_cost"
    )
    return cust, prod


def validate_order_feed(
    feed: DataFrame, customers: DataFrame, products: DataFrame, partitions: int | None = None
) -> DataFrame:
    """What `validate_order_lines` returns for the raw order feed, with the lines of an order in one partition.

    Whole lines are moved once, raw, to their order. Only the keys of an order's customers and products travel to the
    masters, and the ids back to the order. `partitions` are the session's, if not given.
    """
    order = F.coalesce(clean_text("external_order_ref"), F.lit(""))  # a cleaned reference is never empty
    placed = place_by(feed.select(*ORDER_FEED_COLUMNS), order, partitions).withColumn("_order", order)
    staged = stage_order_feed(placed, with_row_id=False, more=["_order"])
    for key, master in zip(("customer_no", "sku"), _active_masters(customers, products)):
        keys = feed.select(order.alias("_order"), clean_text(key).alias(key)).where(F.col(key).isNotNull())
        asked = place_by(keys, key, partitions)
        found = asked.distinct().join(master, key)
        staged = staged.join(place_by(found, "_order", partitions), ["_order", key], "left")
    return judge_order_lines(staged.drop("_order"))


def judge_order_lines(matched: DataFrame) -> DataFrame:
    """Add to lines with matched ids their first failure, or NULL when clean."""
    reason = (
        F.when(F.col("customer_no").isNull(), F.lit("missing customer no"))
        .when(F.col("customer_id").isNull(), F.concat(F.lit("unknown customer "), F.col("customer_no")))
        .when(
            F.col("product_id").isNull(),
            F.concat(F.lit("unknown sku "), F.coalesce(F.col("sku"), F.lit("(null)"))),
        )
        .when(F.col("qty").isNull() | (F.col("qty") <= 0), F.lit("bad qty"))
    )
    return matched.withColumn("reject_reason", reason)


VALIDATED_COLUMNS = [
    "row_id", "external_order_ref", "customer_no", "customer_id", "sku", "product_id",
    "order_date", "qty", "unit_price", "promo_code", "currency_code", "source_system",
    "reject_reason",
]


def accept_order_refs(validated: DataFrame, as_of: dt.date) -> DataFrame:
    """One header per order reference whose lines all pass validation.

    Each header column is the maximum over the ref's lines; a ref whose dates
    are all NULL is dated `as_of`. Repeated lines count as lines.
    """
    g = validated.where(F.col("external_order_ref").isNotNull()).groupBy("external_order_ref")
    agg = g.agg(
        F.count_if(F.col("reject_reason").isNotNull()).alias("_bad"),
        F.max("customer_no").alias("customer_no"),
        F.max("customer_id").alias("customer_id"),
        F.max("order_date").alias("order_date"),
        F.max("currency_code").alias("currency_code"),
        F.max("promo_code").alias("promo_code"),
        F.max("source_system").alias("source_system"),
    )
    return agg.where(F.col("_bad") == 0).select(
        "external_order_ref",
        "customer_no",
        "customer_id",
        F.coalesce("order_date", F.lit(as_of).cast("date")).alias("order_date"),
        "currency_code",
        "promo_code",
        "source_system",
    )


def order_number(order_id: Column, prefix: str = "ORD-", digits: int = 8) -> Column:
    """prefix + id zero-padded to at least `digits`; longer ids are never cut."""
    return F.concat(F.lit(prefix), F.format_string(f"%0{digits}d", order_id))


def assign_order_ids(accepted: DataFrame, known: DataFrame | None = None, base: int = ORDER_ID_BASE) -> DataFrame:
    """(external_order_ref, order_id, order_no): base + dense rank of the ref.

    With a registry of `known` ids (external_order_ref, order_id), orders in it keep theirs and
    only the others are numbered, on from the highest known id.
    """
    ids = keep_keys(known, accepted, "external_order_ref", "order_id", base=base)
    return ids.select("external_order_ref", "order_id", order_number(F.col("order_id")).alias("order_no"))


def tax_rate_expr(
    country: Column,
    category: Column,
    rates: Mapping[str, str] = TAX_RATES,
    zero_categories: Sequence[int] = ZERO_RATED_CATEGORIES,
    zero_countries: Sequence[str] = ZERO_RATED_COUNTRIES,
) -> Column:
    """Tax rate from customer country and product category, as a `when` chain."""
    expr = F.when(country.isin(*zero_countries) & category.isin(*zero_categories), F.lit(0))
    for code, rate in rates.items():
        expr = expr.when(country == code, F.lit(rate).cast(TAX_RATE))
    return expr.otherwise(F.lit(0)).cast(TAX_RATE)


def list_prices_for(keys: DataFrame, price_items: DataFrame) -> DataFrame:
    """Price-list price per distinct (product_id, currency_code, order_date).

    The active list in that currency whose dates cover the order date (an
    open end never expires): latest effective_from, then highest list id,
    then highest item id.
    """
    items = price_items.where(F.col("is_active")).select(
        "product_id", "currency_code", "effective_from", "effective_to",
        "price_list_id", "price_list_item_id", "unit_price",
    )
    cand = keys.join(items, ["product_id", "currency_code"]).where(
        (F.col("effective_from") <= F.col("order_date"))
        & (F.col("effective_to").isNull() | (F.col("order_date") <= F.col("effective_to")))
    )
    return cand.groupBy("product_id", "currency_code", "order_date").agg(
        F.max_by(
            "unit_price", F.struct("effective_from", "price_list_id", "price_list_item_id")
        ).alias("list_unit_price")
    )


def order_register(validated: DataFrame, known: DataFrame | None = None, base: int = ORDER_ID_BASE) -> DataFrame:
    """Number each order once, on the night on which it is first accepted.

    A night is a loading date of the `validated` lines. An order is accepted on the first night on which it has lines,
    if all of these pass; failed lines stay, so it cannot be accepted later. Orders are numbered by night, then by reference. An order with a
    line that fails on a later night is withdrawn, but keeps its number.

    With the register of earlier nights as `known` (external_order_ref, order_id, accepted_on), orders in it keep their number
    whatever their lines say now, and new ones are numbered on from the highest. Returns one row per numbered order.
    """
    night = F.to_date("loaded_at")
    seen = validated.where(F.col("external_order_ref").isNotNull()).groupBy("external_order_ref").agg(
        F.min(night).alias("accepted_on"), F.min(F.when(F.col("reject_reason").isNotNull(), night)).alias("_failed_on")
    )
    new = seen.where(F.col("_failed_on").isNull() | (F.col("_failed_on") > F.col("accepted_on")))
    if known is not None:
        new = new.join(known, "external_order_ref", "left_anti")
        base = known.agg(F.coalesce(F.max("order_id"), F.lit(base))).first()[0]
    order = [F.col("accepted_on").asc(), F.col("external_order_ref").asc()]
    register = number_rows(new, order, "order_id", start=base + 1)
    if known is not None:
        kept = known.select("external_order_ref", "order_id", "accepted_on").join(
            seen.select("external_order_ref", "_failed_on"), "external_order_ref", "left")
        register = register.unionByName(kept)
    return register.select(
        "external_order_ref", "order_id", order_number(F.col("order_id")).alias("order_no"), "accepted_on",
        F.col("_failed_on").isNotNull().alias("is_withdrawn"),
    )


def price_order_lines(
    validated: DataFrame,
    headers: DataFrame,
    price_items: DataFrame,
    rates_from_usd: DataFrame,
    partitions: int | None = None,
) -> DataFrame:
    """Lines of accepted orders with resolved unit price and tax rate.

    `headers` are accepted orders with order_id and the customer's
    `customer_country`; the order's currency and date drive price lists and
    conversion, the country and the line's category the tax rate. `rates_from_usd` holds
    (currency_code, order_date, rate) for USD -> currency as of each date.
    The line's own price wins; else the price list; else the USD list price
    converted and rounded; else NULL. `partitions` are those of `validated`, the session's if not given.
    """
    hdr = headers.select(
        "external_order_ref", "order_id", "currency_code", "order_date", "customer_country",
    )
    lines = validated.select(
        "row_id", "feed_order", "external_order_ref", "product_id", "qty", "unit_price",
        "category_id", "list_price", "unit_cost",
    ).join(hdr, "external_order_ref")
    # Only lines without a price of their own are looked up; the others stay where they are.
    needs = lines.where(F.col("unit_price").isNull()).select(
        "external_order_ref", "product_id", "currency_code", "order_date"
    ).distinct()
    listed = list_prices_for(needs.select("product_id", "currency_code", "order_date").distinct(), price_items)
    found = needs.join(listed, ["product_id", "currency_code", "order_date"], "left").join(
        rates_from_usd, ["currency_code", "order_date"], "left"
    ).select("external_order_ref", "product_id", "list_unit_price", "rate")
    priced = lines.join(place_by(found, "external_order_ref", partitions), ["external_order_ref", "product_id"], "left")
    price = F.coalesce(
        F.col("unit_price"),
        F.col("list_unit_price"),
        round_money(F.col("list_price") * F.col("rate")),
    ).cast(MONEY)
    tax = tax_rate_expr(F.col("customer_country"), F.col("category_id"))
    return priced.select(
        "row_id", "feed_order", "external_order_ref", "order_id", "product_id", "qty", price.alias("unit_price"),
        tax.alias("tax_rate"), "category_id", "unit_cost",
    )


def order_lines(priced: DataFrame, order: Sequence[str] = ("order_id",), place: bool = False, partitions: int | None = None) -> DataFrame:
    """Line fact: one line per (order, product), numbered by first appearance.

    Quantities of repeated products add up; price and tax rate come from the
    product's first feed row (lowest in the feed's row order, `feed_order`).
    `order` names the columns that tell orders apart; rows stored by one of them are not moved.
    With `place` the lines of an order_id come to one of `partitions`; what follows from other columns is added only then.
    """
    g = priced.groupBy(*order, "product_id").agg(
        F.sum("qty").alias("qty"),
        F.min_by("unit_price", "feed_order").alias("unit_price"),
        F.min_by("tax_rate", "feed_order").alias("tax_rate"),
        F.min("feed_order").alias("first_row_id"),
        F.first("category_id").alias("category_id"),
        F.first("unit_cost").alias("unit_cost"),
        F.bool_or(F.col("unit_price").isNull()).alias("has_unpriced_row"),
    )
    w = Window.partitionBy(*order).orderBy("first_row_id")
    numbered = g.withColumn("line_no", F.row_number().over(w)).drop("first_row_id", "external_order_ref")
    if place:
        numbered = place_by(numbered, "order_id", partitions)
    gross = money("unit_price") * F.col("qty")
    return numbered.select(
        (F.col("order_id") * 1000 + F.col("line_no")).alias("order_line_id"),
        "order_id",
        F.col("line_no").cast("int").alias("line_no"),
        "product_id",
        F.col("qty").cast("int").alias("qty"),
        money("unit_price").alias("unit_price"),
        F.lit(0).cast(MONEY).alias("line_discount"),
        F.col("tax_rate").cast(TAX_RATE).alias("tax_rate"),
        round_money(gross * F.col("tax_rate")).alias("line_tax"),
        round_money(gross * (F.lit(1) + F.col("tax_rate"))).alias("line_total"),
        "category_id",
        "unit_cost",
        "has_unpriced_row",
    )


ORDER_LINE_COLUMNS = [
    "order_line_id", "order_id", "line_no", "product_id", "qty", "unit_price",
    "line_discount", "tax_rate", "line_tax", "line_total",
]


def line_sums(lines: DataFrame) -> DataFrame:
    """Per order: gross subtotal and tax of its lines."""
    return lines.groupBy("order_id").agg(
        F.sum(money("unit_price") * F.col("qty")).cast(MONEY).alias("subtotal"),
        F.sum("line_tax").cast(MONEY).alias("tax_total"),
    )


def import_orders(
    headers: DataFrame,
    lines: DataFrame,
    discounts: DataFrame,
    warehouse_id: int = 1,
) -> DataFrame:
    """Order header fact, one row per accepted and fully priced order.

    `headers`: accepted orders with order_id and order_no. `lines`: the line
    fact, whose has_unpriced_row flags a product with any unpriced feed row.
    `discounts`: (order_id, promotion_id, invalid_reason, discount_total) per
    order with a promo code. The header discount does not reduce tax.
    """
    unpriced = lines.where(F.col("has_unpriced_row")).select("order_id").distinct()
    sums = line_sums(lines)
    disc = discounts.select(
        "order_id", "promotion_id", F.col("invalid_reason").alias("promo_reject_reason"),
        "discount_total",
    )
    base = headers.join(unpriced, "order_id", "left_anti").join(sums, "order_id", "left").join(
        disc, "order_id", "left"
    )
    subtotal = F.coalesce("subtotal", F.lit(0)).cast(MONEY)
    discount = F.coalesce("discount_total", F.lit(0)).cast(MONEY)
    tax = F.coalesce("tax_total", F.lit(0)).cast(MONEY)
    return base.select(
        "order_id",
        "order_no",
        "external_order_ref",
        "customer_id",
        "order_date",
        F.lit("CONFIRMED").alias("status"),
        "currency_code",
        F.col("promotion_id").cast("bigint").alias("promotion_id"),
        subtotal.alias("subtotal"),
        discount.alias("discount_total"),
        tax.alias("tax_total"),
        F.lit(0).cast(MONEY).alias("shipping_total"),
        (subtotal - discount + tax).cast(MONEY).alias("grand_total"),
        F.lit(warehouse_id).cast("bigint").alias("warehouse_id"),
        "source_system",
        "promo_reject_reason",
    )


def unpriced_orders(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Accepted orders left out of the fact because a line has no price."""
    bad = lines.where(F.col("has_unpriced_row")).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("unpriced_lines")
    )
    return headers.join(bad, "order_id").select(
        "order_id", "external_order_ref", "unpriced_lines",
        F.lit("no price for line").alias("reason"),
    )


def order_totals_apportioned(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Totals with the header discount spread over lines by gross share.

    share = round(discount * line gross / order gross, 4) with no remainder
    fix (0 when the order gross is 0); tax is charged on the line net.
    subtotal is the net; grand = net + tax + shipping.
    """
    hdr = orders.select("order_id", "subtotal", "discount_total", "shipping_total")
    j = lines.select("order_id", "qty", "unit_price", "tax_rate").join(hdr, "order_id")
    gross = money("unit_price") * F.col("qty")
    from tillbook.functions.money import prorate

    share = prorate("discount_total", gross, "subtotal")
    per_line = j.select(
        "order_id", "shipping_total", share.alias("share"), (gross - share).alias("net"), "tax_rate"
    ).withColumn("line_tax", round_money(F.col("net") * F.col("tax_rate")))
    g = per_line.groupBy("order_id").agg(
        F.sum("net").cast(MONEY).alias("subtotal"),
        F.sum("share").cast(MONEY).alias("header_discount_share"),
        F.sum("line_tax").cast(MONEY).alias("tax_total"),
        F.first("shipping_total").alias("_ship"),
    )
    return g.select(
        "order_id", "subtotal", "header_discount_share", "tax_total",
        (F.col("subtotal") + F.col("tax_total") + F.coalesce("_ship", F.lit(0))).cast(MONEY).alias("grand_total"),
    )


def restate_orders(orders: DataFrame, lines: DataFrame, cutoff: dt.date) -> DataFrame:
    """Apportioned totals for orders dated before `cutoff`, plain totals otherwise."""
    app = order_totals_apportioned(orders, lines).select(
        "order_id", F.col("subtotal").alias("_s"), F.col("tax_total").alias("_t"), F.col("grand_total").alias("_g")
    )
    j = orders.select("order_id", "order_date", "subtotal", "tax_total", "grand_total").join(app, "order_id", "left")
    early = F.col("order_date") < F.lit(cutoff).cast("date")
    return j.select(
        "order_id",
        F.when(early, F.lit("APPORTIONED")).otherwise(F.lit("PLAIN")).alias("method"),
        F.when(early, F.coalesce("_s", F.lit(0))).otherwise(F.col("subtotal")).cast(MONEY).alias("subtotal"),
        F.when(early, F.coalesce("_t", F.lit(0))).otherwise(F.col("tax_total")).cast(MONEY).alias("tax_total"),
        F.when(early, F.coalesce("_g", F.lit(0))).otherwise(F.col("grand_total")).cast(MONEY).alias("grand_total"),
    )


# Default billing currency by customer country.
COUNTRY_CURRENCY: Mapping[str, str] = {"US": "USD", "GB": "GBP", "IE": "EUR", "DE": "EUR", "FR": "EUR", "CA": "CAD"}


def create_orders(requests: DataFrame, customers: DataFrame, addresses: DataFrame, warehouse_id: int = 1,
                  last_number: int = 0, prefix: str = "ORD", known: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """NEW orders from requests (request_id, customer_id, currency_code, ship_address_id, bill_address_id, requested_at).

    The customer must exist and be ACTIVE. Currency is the request's, else the
    country's default, else USD. Goods go to the requested address, else to
    the customer's default SHIP address, else to their SHIP address with the
    lowest id; the bill follows the goods unless the request says otherwise.
    Orders are numbered PREFIX-yyyy-000001 in (requested_at, request_id) order,
    on from `last_number`; the counter does not reset by year. Orders of earlier runs, `known` by (request_id, order_seq),
    keep their number. Returns (orders, rejects).
    """
    from tillbook.operators.masters import _lookup

    cust = customers.select("customer_id", F.col("status").alias("_cstatus"), F.col("country_code").alias("_country"))
    home = addresses.where(F.col("address_type") == "SHIP").groupBy("customer_id").agg(
        F.min_by("address_id", F.struct(~F.coalesce("is_default", F.lit(False)), "address_id")).alias("_home")
    )
    j = requests.join(cust, "customer_id", "left")
    reason = F.when(F.col("_cstatus").isNull(), F.lit("unknown customer")).when(
        F.col("_cstatus") != "ACTIVE", F.lit("customer not active")
    )
    checked = j.withColumn("reason", reason)
    rejects = checked.where(F.col("reason").isNotNull()).select("request_id", "customer_id", "reason")
    ok = checked.where(F.col("reason").isNull()).join(home, "customer_id", "left")
    numbered = number_once(
        ok, "request_id", [F.col("requested_at").asc(), F.col("request_id").asc()], "order_seq", last_number, known
    )
    currency = F.coalesce(F.col("currency_code"), _lookup(F.col("_country"), COUNTRY_CURRENCY), F.lit("USD"))
    ship_to = F.coalesce("ship_address_id", "_home")
    out = numbered.select(
        "request_id",
        document_number(prefix, F.col("requested_at"), F.col("order_seq")).alias("order_no"),
        "customer_id",
        F.to_date("requested_at").alias("order_date"),
        F.lit("NEW").alias("status"),
        currency.alias("currency_code"),
        ship_to.alias("ship_address_id"),
        F.coalesce(F.col("bill_address_id"), ship_to).alias("bill_address_id"),
        F.lit(warehouse_id).cast("bigint").alias("warehouse_id"),
        F.col("requested_at").alias("created_at"),
        "order_seq",
    )
    return out, rejects


def add_order_lines(
    orders: DataFrame, lines: DataFrame, requests: DataFrame, products: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Amend NEW or CONFIRMED orders with requested (request_id, order_id, product_id, qty, unit_price, tax_rate, seq) lines.

    A product already on the order gains quantity at its existing price; a
    new product becomes the next line, with the price and tax rate of its
    first request in `seq` order. Requests with qty <= 0, for unknown or locked orders, inactive products or no
    price are rejected. Returns (the order's lines after amendment, rejects).
    """
    hdr = orders.select("order_id", F.col("status").alias("_ostatus"))
    prod = products.select("product_id", F.col("status").alias("_pstatus"))
    have = lines.select("order_id", "product_id", F.col("unit_price").alias("_old_price"))
    j = requests.join(hdr, "order_id", "left").join(prod, "product_id", "left").join(
        have, ["order_id", "product_id"], "left"
    )
    price = F.coalesce("_old_price", "unit_price")
    reason = (
        F.when(F.col("qty").isNull() | (F.col("qty") <= 0), F.lit("bad qty"))
        .when(F.col("_ostatus").isNull(), F.lit("unknown order"))
        .when(~F.col("_ostatus").isin("NEW", "CONFIRMED"), F.lit("order locked"))
        .when(F.coalesce(F.col("_pstatus"), F.lit("")) != "ACTIVE", F.lit("product inactive"))
        .when(price.isNull(), F.lit("no price"))
    )
    checked = j.withColumn("reason", reason)
    rejects = checked.where(F.col("reason").isNotNull()).select("request_id", "order_id", "product_id", "reason")
    ok = checked.where(F.col("reason").isNull())
    add = ok.groupBy("order_id", "product_id").agg(
        F.sum("qty").alias("_add"), F.min("seq").alias("_first"), F.min_by(price, "seq").alias("_price"),
        F.min_by("tax_rate", "seq").alias("_tax"),
    )
    existing = lines.select("order_id", "line_no", "product_id", "qty", "unit_price", "tax_rate")
    merged = existing.join(add, ["order_id", "product_id"], "full_outer")
    top = existing.groupBy("order_id").agg(F.max("line_no").alias("_top"))
    new_rows = merged.where(F.col("line_no").isNull()).join(top, "order_id", "left")
    w = Window.partitionBy("order_id").orderBy("_first", "product_id")
    new_rows = new_rows.withColumn(
        "line_no", (F.coalesce("_top", F.lit(0)) + F.row_number().over(w)).cast("int")
    ).drop("_top")
    old_rows = merged.where(F.col("line_no").isNotNull())
    both = old_rows.unionByName(new_rows)
    out = both.select(
        "order_id", "line_no", "product_id",
        (F.coalesce("qty", F.lit(0)) + F.coalesce("_add", F.lit(0))).cast("int").alias("qty"),
        F.coalesce("unit_price", "_price").cast(MONEY).alias("unit_price"),
        F.coalesce("tax_rate", "_tax", F.lit(0)).cast(TAX_RATE).alias("tax_rate"),
    )
    return out, rejects
