"""Small cases of exchange rates, loyalty points and customer value."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tillbook.operators import fx, loyalty

RATE = "from_currency string, to_currency string, rate_date date, rate decimal(18,8)"


def day(n: int) -> dt.date:
    return dt.date(2024, 6, 1) + dt.timedelta(days=n)


def test_latest_delivery_of_a_rate_wins(spark):
    stored = spark.createDataFrame([("CAD", "USD", day(0), Decimal("0.7")), ("CAD", "USD", day(1), Decimal("0.71"))], RATE)
    feed = spark.createDataFrame(
        [("CAD", "USD", day(1), Decimal(r), dt.datetime(2024, 6, 3, hour)) for r, hour in (("0.74", 9), ("0.75", 11), ("0.73", 7))],
        RATE + ", loaded_at timestamp_ntz",
    )
    got = {r.rate_date: r.rate for r in fx.fx_feed_upsert(stored, feed).collect()}
    assert got == {day(0): Decimal("0.7"), day(1): Decimal("0.75")}


def test_rate_of_the_order_day(spark):
    rates = spark.createDataFrame([("GBP", "USD", day(n), Decimal(n)) for n in (4, 8, 16)], RATE)
    orders = spark.createDataFrame([("GBP", day(n)) for n in (3, 4, 9, 40)], "currency_code string, order_date date")
    got = {r.order_date: (int(r.usd_rate), r.rate_missing) for r in fx.usd_rates(orders, rates).collect()}
    assert got == {day(3): (1, True), day(4): (4, False), day(9): (8, False), day(40): (16, False)}


def test_points_are_cut_to_whole_numbers_per_order(spark):
    rows = [(n, f"order {n}", 7, day(n), "USD", Decimal(total), Decimal(off)) for n, total, off in
            ((1, "9.99", "0"), (2, "12.50", "2.51"), (3, "0.60", "0"), (4, "5", "8"))]
    orders = spark.createDataFrame(rows, "order_id long, external_order_ref string, customer_id long, order_date date, "
                                         "currency_code string, subtotal decimal(18,4), discount_total decimal(18,4)")
    assert {r.order_id: r.points for r in loyalty.loyalty_accruals(orders, "1.5").collect()} == {1: 14, 2: 14}
    assert loyalty.loyalty_accruals(orders, "0").count() == 0
