"""Small made-up cases of returns, clawbacks, data tests, journals and purchasing, worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from tillbook.operators import events, loyalty, quality

MONEY = "decimal(18,4)"


def d(text) -> Decimal:
    return Decimal(str(text))


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_planted_violations_are_found(spark):
    table = spark.createDataFrame([(1, "A"), (1, "B"), (2, "x"), (None, None), (3, "A")], "k long, kind string")
    assert rows(quality.check_unique(table, ["k"])) == [("1", 2)]
    found = quality.check_not_null_and_values(table, ["k"], required=["k"], allowed={"kind": ("A", "B")})
    assert rows(found.select("column_name", "problem")) == [("k", "missing"), ("kind", "not allowed")]
    assert rows(quality.check_relationships(table, "k", table.where("k < 3"), "k")) == [(3,)]


def test_order_totals_that_differ_from_their_lines(spark):
    orders = spark.createDataFrame(
        [(1, d(20), d(2)), (2, d("20.01"), d(2)), (3, d(20), d("2.005")), (4, d(20), d("2.0051")), (5, d(0), d(0)), (6, d(1), d(0))],
        f"order_id long, subtotal {MONEY}, tax_total {MONEY}",
    )
    lines = spark.createDataFrame(
        [(i, d(5), q, d(1)) for i in (1, 2, 3, 4) for q in (1, 3)], f"order_id long, unit_price {MONEY}, qty int, line_tax {MONEY}"
    )
    assert [r[0] for r in rows(quality.check_order_totals(orders, lines))] == [2, 4, 6]


def test_points_taken_back_for_refunds(spark):
    orders = spark.createDataFrame(
        [(1, 7, d(120), d(20)), (2, 8, d(0), d(0))], f"order_id long, customer_id long, grand_total {MONEY}, tax_total {MONEY}"
    )
    requests = spark.createDataFrame(
        [("a", 1, True, d(60)), ("b", 1, False, d(60)), ("c", 1, True, d(0)), ("d", 2, True, d(5)), ("e", 1, True, d("1.1"))],
        f"rma_ref string, order_id long, accepted boolean, refund_total {MONEY}",
    )
    # 60 * 0.833333 is just below 50; 1.1 * 0.833333 is below one point.
    assert rows(loyalty.loyalty_clawbacks(requests, orders)) == [("a", 1, 7, -49, "REDEEM"), ("d", 2, 8, -5, "REDEEM")]


def test_refunds_are_shares_of_the_line(spark):
    orders = spark.createDataFrame([("R", 1, 1, "USD")], "external_order_ref string, order_id long, warehouse_id long, currency_code string")
    lines = spark.createDataFrame([(1, 1, 10, 3, d(10)), (1, 2, 11, 2, d(8))], f"order_id long, line_no int, product_id long, qty int, line_total {MONEY}")
    shipped = spark.createDataFrame([(1, 1, 3), (1, 2, 1)], "order_id long, line_no int, qty_shipped int")
    products = spark.createDataFrame([("s10", 10), ("s11", 11)], "sku string, product_id long")
    asked = [("a", "s10", 1, True), ("b", "s10", 2, False), ("b", "s11", 1, True), ("c", "s10", 1, True), ("d", "s11", 2, True)]
    returns = spark.createDataFrame(
        [(i, "R", "RETURN", dt.datetime(2025, 1, 1 + i), rma, sku, qty, restock, None) for i, (rma, sku, qty, restock) in enumerate(asked)],
        "event_id long, external_order_ref string, event_type string, event_at timestamp_ntz, rma_ref string, sku string, qty int, restock boolean, reason string",
    )
    got = events.process_returns(returns, orders, lines, shipped, products)
    assert rows(got.lines.select("rma_ref", "line_no", "refund_amount")) == [("a", 1, d("3.3333")), ("b", 1, d("6.6667")), ("b", 2, d("4"))]
    assert rows(got.requests.select("rma_ref", "accepted", "refund_total")) == [
        ("a", True, d("3.3333")), ("b", True, d("10.6667")), ("c", False, d(0)), ("d", False, d(0))]
