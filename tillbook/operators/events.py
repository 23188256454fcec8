"""Order lifecycle from the order event stream: payments, shipments, cancels, returns.

Events can arrive twice (same event_id, identical row), late and out of
order. Every operator here first keeps each event_id once, then matches
events to the order fact by exact external_order_ref; events for orders that
never landed or were rejected come back as rejects.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.keys import materialize
from tillbook.functions.money import MONEY, money, round_money
from tillbook.operators import fx


def dedupe_order_events(events: DataFrame) -> DataFrame:
    """Each event_id once; repeats of an event_id are identical rows."""
    return events.dropDuplicates(["event_id"])


def with_orders(events: DataFrame, orders: DataFrame) -> DataFrame:
    """All events with the order_id and order_currency of their order, NULL where it is unknown."""
    hdr = orders.select("external_order_ref", "order_id", F.col("currency_code").alias("order_currency"))
    return events.join(hdr, "external_order_ref", "left")


def match_events(events: DataFrame, orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(matched events with order columns, rejected events of unknown orders).

    Events that come from `with_orders` are not matched again.
    """
    known = events if "order_id" in events.columns else with_orders(events, orders)
    rejected = known.where(F.col("order_id").isNull()).drop("order_id", "order_currency").withColumn(
        "reason", F.lit("unknown order")
    )
    return known.where(F.col("order_id").isNotNull()), rejected


def payments_in_usd(payments: DataFrame, merged_rates: DataFrame) -> DataFrame:
    """Each payment event's amount in USD at the date of event_at, rounded to 4 places."""
    p = payments.withColumn("on_date", F.to_date("event_at"))
    rates = fx.usd_rates(p, merged_rates, currency="currency_code", on="on_date")
    j = p.join(rates, ["currency_code", "on_date"], "left")
    return j.select(
        "event_id",
        "currency_code",
        money("amount").alias("amount"),
        round_money(F.col("amount") * F.coalesce("usd_rate", F.lit(1))).alias("usd_amount"),
        F.coalesce("rate_missing", F.lit(True)).alias("rate_missing"),
    )


class Captured(NamedTuple):
    orders: DataFrame  # order_id, paid_amount, payment_count, status
    payments: DataFrame  # stored payment rows in their own currency
    rejects: DataFrame  # events of unknown orders


def capture_payments(
    events: DataFrame, orders: DataFrame, merged_rates: DataFrame, keep: Callable[[DataFrame], DataFrame] = lambda df: df
) -> Captured:
    """Captured payments converted to each order's currency; PAID once covered.

    Only CAPTURED payments with an amount count. Each is converted at its
    event date (same currency is 1; else the latest direct quote; else the
    inverted reverse quote; else 1) and rounded to 4 places before summing.
    `keep` stores the converted payments, which the sums per order read.
    """
    matched, rejected = match_events(events, orders)
    pays = matched.where(
        (F.col("event_type") == "PAYMENT")
        & (F.col("payment_status") == "CAPTURED")
        & F.col("amount").isNotNull()
    ).withColumn("on_date", F.to_date("event_at"))
    req = pays.select(
        F.col("currency_code").alias("from_currency"),
        F.col("order_currency").alias("to_currency"),
        "on_date",
    ).where(F.col("from_currency").isNotNull())
    rates = fx.asof_rates(req, merged_rates).select(
        F.col("from_currency").alias("currency_code"),
        F.col("to_currency").alias("order_currency"),
        "on_date",
        "rate",
    )
    # There is one rate for each pair of currencies and day, so the payments need not move.
    conv = pays.join(F.broadcast(rates), ["currency_code", "order_currency", "on_date"], "left").withColumn(
        "order_amount", round_money(F.col("amount") * F.coalesce("rate", F.lit(1)))
    )
    stored = keep(conv.select(
        "event_id", "order_id", "payment_method", money("amount").alias("amount"),
        "currency_code", F.lit("CAPTURED").alias("status"), F.col("event_at").alias("processed_at"),
        F.col("order_amount").alias("amount_in_order_currency"),
    ))
    per_order = stored.groupBy("order_id").agg(
        F.sum("amount_in_order_currency").cast(MONEY).alias("paid_amount"),
        F.count(F.lit(1)).alias("payment_count"),
    )
    out = orders.select("order_id", "grand_total").join(per_order, "order_id", "left")
    paid = F.coalesce("paid_amount", F.lit(0)).cast(MONEY)
    result = out.select(
        "order_id",
        paid.alias("paid_amount"),
        F.coalesce("payment_count", F.lit(0)).cast("bigint").alias("payment_count"),
        F.when(paid >= F.col("grand_total"), F.lit("PAID")).otherwise(F.lit("CONFIRMED")).alias("status"),
    )
    return Captured(result, stored, rejected)


class Shipped(NamedTuple):
    lines: DataFrame  # order_id, line_no, product_id, qty_shipped, shipped_at
    movements: DataFrame  # SHIP stock movements
    stock: DataFrame  # stock rows with allocation released
    loyalty: DataFrame  # orders completed, for points


def ship_orders(
    events: DataFrame, orders: DataFrame, lines: DataFrame, paid: DataFrame, stock: DataFrame,
    keep: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> Shipped:
    """Ship everything outstanding for PAID orders that have a SHIPMENT event.

    One shipment per order, dated by its earliest SHIPMENT event. No stock
    check is made; allocation is released with a floor of 0. `keep` stores the shipped lines, which movements and stock read.
    """
    matched, _ = match_events(events, orders)
    ship_ev = matched.where(F.col("event_type") == "SHIPMENT").groupBy("order_id").agg(
        F.min("event_at").alias("shipped_at")
    )
    paid_ids = paid.where(F.col("status") == "PAID").select("order_id")
    shipping = ship_ev.join(paid_ids, "order_id")
    hdr = orders.select("order_id", "warehouse_id")
    out = keep(lines.select("order_id", "line_no", "product_id", "qty").join(shipping, "order_id").select(
        "order_id", "line_no", "product_id", F.col("qty").cast("int").alias("qty_shipped"), "shipped_at"
    ))
    movements = out.join(hdr, "order_id").select(
        "warehouse_id", "product_id", F.lit("SHIP").alias("movement_type"),
        (-F.col("qty_shipped")).cast("int").alias("qty"), F.lit("ORDER").alias("ref_type"),
        F.col("order_id").alias("ref_id"), F.col("shipped_at").alias("created_at"),
    )
    released = movements.groupBy("warehouse_id", "product_id").agg(F.sum(-F.col("qty")).alias("_rel"))
    new_stock = stock.join(released, ["warehouse_id", "product_id"], "left").withColumn(
        "qty_allocated",
        F.greatest(F.col("qty_allocated") - F.coalesce("_rel", F.lit(0)), F.lit(0)).cast("int"),
    ).drop("_rel")
    completed = orders.join(shipping.select("order_id"), "order_id").withColumn(
        "status", F.lit("COMPLETED")
    )
    return Shipped(out, movements, new_stock, completed)


class Cancelled(NamedTuple):
    outcomes: DataFrame  # order_id, outcome, reason, refunded_amount
    payments: DataFrame  # captured payments of cancelled orders, now REFUNDED
    stock: DataFrame  # allocation released


def cancel_orders(
    events: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    paid: DataFrame,
    shipped_lines: DataFrame,
    payments: DataFrame,
    stock: DataFrame,
) -> Cancelled:
    """Cancel orders with a CANCEL event unless they were shipped."""
    matched, _ = match_events(events, orders)
    asked = matched.where(F.col("event_type") == "CANCEL").select("order_id").distinct()
    shipped_ids = shipped_lines.select("order_id").distinct().withColumn("_shipped", F.lit(True))
    j = asked.join(shipped_ids, "order_id", "left").join(paid.select("order_id", "paid_amount"), "order_id", "left")
    cancelled = F.col("_shipped").isNull()
    outcomes = j.select(
        "order_id",
        F.when(cancelled, F.lit("CANCELLED")).otherwise(F.lit("REJECTED")).alias("outcome"),
        F.when(cancelled, F.lit(None).cast("string")).otherwise(F.lit("already shipped")).alias("reason"),
        F.when(cancelled, F.coalesce("paid_amount", F.lit(0))).otherwise(F.lit(0)).cast(MONEY).alias(
            "refunded_amount"
        ),
    )
    done = outcomes.where(F.col("outcome") == "CANCELLED").select("order_id")
    refunded = payments.join(done, "order_id").withColumn("status", F.lit("REFUNDED"))
    hdr = orders.select("order_id", "warehouse_id")
    release = (
        lines.select("order_id", "product_id", "qty").join(done, "order_id").join(hdr, "order_id")
        .groupBy("warehouse_id", "product_id").agg(F.sum("qty").alias("_rel"))
    )
    new_stock = stock.join(release, ["warehouse_id", "product_id"], "left").withColumn(
        "qty_allocated",
        F.greatest(F.col("qty_allocated") - F.coalesce("_rel", F.lit(0)), F.lit(0)).cast("int"),
    ).drop("_rel")
    return Cancelled(outcomes, refunded, new_stock)


class Returned(NamedTuple):
    lines: DataFrame  # rma_ref, order_id, line_no, qty, refund_amount, restock
    requests: DataFrame  # rma_ref, order_id, accepted, reason, refund_total, first_at
    movements: DataFrame  # RETURN stock movements for restocked lines
    payments: DataFrame  # negative STORECREDIT payments


def decide_returns(cand: DataFrame) -> DataFrame:
    """Accept or reject each return request of an order, in (first_at, rma_ref) order.

    `cand` has one row per request line: rma_ref, order_id, first_at,
    line_no (NULL when the sku is not on the order), qty, qty_shipped and
    order_shipped. An order's requests are collected (an order has few) and
    folded with `aggregate`, carrying a map of quantity already returned per
    line, so the whole decision stays in the JVM. A rejected request adds
    nothing to the map.
    """
    req = cand.groupBy("order_id", "rma_ref", "first_at").agg(
        F.collect_list(F.struct("line_no", "qty", "qty_shipped")).alias("lines"),
        F.bool_and("order_shipped").alias("order_shipped"),
    )
    per_order = req.groupBy("order_id").agg(
        F.sort_array(F.collect_list(F.struct("first_at", "rma_ref", "order_shipped", "lines"))).alias("reqs")
    )
    empty_map = F.create_map().cast("map<int,bigint>")
    init = F.struct(empty_map.alias("returned"), F.array().cast(
        "array<struct<rma_ref:string,accepted:boolean,reason:string>>").alias("out"))

    def step(acc, r):
        lines = r["lines"]
        bad_line = F.exists(lines, lambda l: l["line_no"].isNull())
        bad_qty = F.exists(lines, lambda l: l["qty"] <= 0)
        too_many = F.exists(
            lines,
            lambda l: l["qty"] > l["qty_shipped"] - F.coalesce(F.element_at(acc["returned"], l["line_no"]), F.lit(0)),
        )
        reason = (
            F.when(~r["order_shipped"], F.lit("order not shipped"))
            .when(bad_line, F.lit("sku not on order"))
            .when(bad_qty, F.lit("bad qty"))
            .when(too_many, F.lit("qty exceeds returnable"))
        )
        added = F.map_from_entries(F.transform(lines, lambda l: F.struct(l["line_no"].cast("int"), l["qty"].cast("bigint"))))
        merged = F.map_zip_with(
            acc["returned"], added, lambda k, v1, v2: F.coalesce(v1, F.lit(0)) + F.coalesce(v2, F.lit(0))
        )
        return F.struct(
            F.when(reason.isNull(), merged).otherwise(acc["returned"]).alias("returned"),
            F.concat(acc["out"], F.array(F.struct(r["rma_ref"].alias("rma_ref"), reason.isNull().alias("accepted"),
                                                  reason.alias("reason")))).alias("out"),
        )

    folded = per_order.select("order_id", F.aggregate("reqs", init, step)["out"].alias("out"))
    decisions = folded.select("order_id", F.inline("out"))
    return cand.select("rma_ref", "order_id", "line_no", F.col("qty").cast("bigint").alias("qty")).join(
        decisions, ["order_id", "rma_ref"]
    )


def process_returns(
    events: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    shipped_lines: DataFrame,
    products: DataFrame,
) -> Returned:
    """Return requests (RETURN events sharing an rma_ref), all or nothing per request.

    Requests are taken per order in ascending (earliest event_at, rma_ref).
    A request fails whole when its order was not shipped, a sku is not on
    the order, a quantity is not positive, or a quantity exceeds shipped
    minus already returned. Refund = round(line_total * qty / line qty, 4).
    The sequential rule is a fold over each order's requests (see
    `decide_returns`).
    """
    matched, _ = match_events(events, orders)
    ret = matched.where(F.col("event_type") == "RETURN")
    req_order = ret.groupBy("rma_ref").agg(
        F.min("order_id").alias("order_id"), F.min("event_at").alias("first_at")
    )
    req_lines = (
        ret.groupBy("rma_ref", "sku")
        .agg(
            F.sum(F.coalesce("qty", F.lit(0))).alias("qty"),
            F.bool_or(F.coalesce("restock", F.lit(False))).alias("restock"),
        )
        .join(req_order, "rma_ref")
    )
    sku_ids = products.select("sku", "product_id")
    # Few orders have returns; only their lines take part in what follows.
    asked = req_order.select("order_id").distinct()
    line_keys = lines.select("order_id", "line_no", "product_id", F.col("qty").alias("line_qty"), "line_total").join(
        asked, "order_id", "left_semi")
    shipped = shipped_lines.select("order_id", "line_no", "qty_shipped").join(asked, "order_id", "left_semi")
    ship_flag = shipped.select("order_id").distinct().withColumn("order_shipped", F.lit(True))
    cand = (
        req_lines.join(sku_ids, "sku", "left")
        .join(line_keys, ["order_id", "product_id"], "left")
        .join(shipped, ["order_id", "line_no"], "left")
        .join(ship_flag, "order_id", "left")
        .select(
            "rma_ref", "order_id", "first_at", "line_no", "qty",
            F.coalesce("qty_shipped", F.lit(0)).alias("qty_shipped"),
            F.coalesce("order_shipped", F.lit(False)).alias("order_shipped"),
        )
    )
    decided = materialize(decide_returns(cand))
    per_req = decided.groupBy("rma_ref", "order_id").agg(
        F.bool_and("accepted").alias("accepted"), F.max("reason").alias("reason")
    ).join(req_order.select("rma_ref", "first_at"), "rma_ref")
    ok_lines = decided.where(F.col("accepted")).join(
        req_lines.select("rma_ref", "sku", "restock", "order_id").join(sku_ids, "sku", "left")
        .join(line_keys.select("order_id", "product_id", "line_no"), ["order_id", "product_id"]),
        ["rma_ref", "order_id", "line_no"],
    ).join(line_keys.drop("product_id"), ["order_id", "line_no"])
    refund = round_money(
        (money("line_total") * F.col("qty")).cast("decimal(28,8)") / F.col("line_qty")
    )
    out_lines = materialize(ok_lines.select(
        "rma_ref", "order_id", F.col("line_no").cast("int").alias("line_no"),
        F.col("qty").cast("int").alias("qty"), refund.alias("refund_amount"), "restock", "product_id",
    ))
    totals = out_lines.groupBy("rma_ref").agg(F.sum("refund_amount").cast(MONEY).alias("refund_total"))
    requests = materialize(per_req.join(totals, "rma_ref", "left").select(
        "rma_ref", "order_id", "accepted", "reason", "first_at",
        F.coalesce("refund_total", F.lit(0)).cast(MONEY).alias("refund_total"),
    ))
    hdr = orders.select("order_id", "warehouse_id", "currency_code")
    movements = out_lines.where(F.col("restock")).join(hdr, "order_id").join(
        requests.select("rma_ref", "first_at"), "rma_ref"
    ).select(
        "warehouse_id", "product_id", F.lit("RETURN").alias("movement_type"),
        F.col("qty").cast("int").alias("qty"), F.lit("RETURN").alias("ref_type"),
        F.col("rma_ref").alias("ref"), F.col("first_at").alias("created_at"),
    )
    credits = requests.where(F.col("accepted") & (F.col("refund_total") > 0)).join(hdr, "order_id").select(
        "order_id", F.lit("STORECREDIT").alias("payment_method"),
        (-F.col("refund_total")).cast(MONEY).alias("amount"), "currency_code",
        F.lit("REFUNDED").alias("status"), F.col("first_at").alias("processed_at"), "rma_ref",
    )
    return Returned(out_lines, requests, movements, credits)


def payment_rollup(events: DataFrame) -> DataFrame:
    """Per order reference: captured amount and flag, latest payment time, attempts."""
    pays = events.where(F.col("event_type") == "PAYMENT")
    captured = F.col("payment_status") == "CAPTURED"
    return pays.groupBy("external_order_ref").agg(
        F.coalesce(F.sum(F.when(captured, F.col("amount"))), F.lit(0)).cast(MONEY).alias("captured_amount"),
        F.coalesce(F.bool_or(captured), F.lit(False)).alias("is_paid"),
        F.max("event_at").alias("last_payment_at"),
        F.count(F.lit(1)).alias("attempts"),
    )


def order_status(
    orders: DataFrame, events: DataFrame, paid: DataFrame, shipped_lines: DataFrame, cancelled: DataFrame
) -> DataFrame:
    """Current state per order: CANCELLED, else COMPLETED, else PAID or CONFIRMED."""
    matched, _ = match_events(events, orders)
    last = matched.groupBy("order_id").agg(F.max("event_at").alias("last_event_at"))
    shipped = shipped_lines.select("order_id").distinct().withColumn("_shipped", F.lit(True))
    canc = cancelled.where(F.col("outcome") == "CANCELLED").select("order_id").withColumn("_cancel", F.lit(True))
    j = (
        orders.select("order_id")
        .join(paid.select("order_id", F.col("status").alias("_pay")), "order_id", "left")
        .join(shipped, "order_id", "left")
        .join(canc, "order_id", "left")
        .join(last, "order_id", "left")
    )
    status = (
        F.when(F.col("_cancel"), F.lit("CANCELLED"))
        .when(F.col("_shipped"), F.lit("COMPLETED"))
        .otherwise(F.coalesce("_pay", F.lit("CONFIRMED")))
    )
    return j.select("order_id", status.alias("status"), "last_event_at")


def order_book(
    orders: DataFrame, lines: DataFrame, status: DataFrame, paid: DataFrame, shipped_lines: DataFrame,
    cancelled: DataFrame, return_lines: DataFrame,
) -> DataFrame:
    """One row per order with the effects of all its events: money paid, refunded and due, and quantities.

    A cancelled order has nothing paid and nothing due; what it had paid counts as refunded.
    An overpaid order has a negative balance. Returns change neither the status nor the amount paid.
    """
    def total(df: DataFrame, column: str, name: str) -> DataFrame:
        return df.groupBy("order_id").agg(F.sum(column).alias(name))

    undone = cancelled.where(F.col("outcome") == "CANCELLED").select("order_id", F.col("refunded_amount").alias("_undone"))
    book = orders.select("order_id", "grand_total")
    for part in (
        status.select("order_id", "status"),
        paid.select("order_id", F.col("paid_amount").alias("_paid")),
        undone,
        total(lines, "qty", "_ordered"),
        total(shipped_lines, "qty_shipped", "_shipped"),
        return_lines.groupBy("order_id").agg(F.sum("qty").alias("_returned"), F.sum("refund_amount").alias("_refund")),
    ):
        book = book.join(part, "order_id", "left")
    is_cancelled = F.col("status") == "CANCELLED"
    paid_amount = F.when(is_cancelled, F.lit(0)).otherwise(F.coalesce("_paid", F.lit(0)))
    due = F.when(is_cancelled, F.lit(0)).otherwise(F.col("grand_total") - paid_amount)
    return book.select(
        "order_id", "status", paid_amount.cast(MONEY).alias("paid_amount"),
        F.coalesce("_undone", "_refund", F.lit(0)).cast(MONEY).alias("refunded_amount"),
        due.cast(MONEY).alias("balance_due"),
        *[F.coalesce(f"_{n}", F.lit(0)).cast("bigint").alias(f"qty_{n}") for n in ("ordered", "shipped", "returned")],
    )
