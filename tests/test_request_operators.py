"""Operators without reference SQL, checked by round trips, small hand-worked cases and exact counts."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from tests.conftest import scale_folder
from tillbook.operators import  loyalty, masters, orders, profitability
from tillbook.plans import approx
from tillbook.sources.staging import stage_order_feed
from tillbook.sources.tables import Tables

D = dt.date
T = dt.datetime


def test_create_orders_defaults_and_rejects(spark):
    cust = spark.createDataFrame([(1, "ACTIVE", "GB"), (2, "ACTIVE", None), (3, "BLOCKED", "FR")],
                                 "customer_id long, status string, country_code string")
    homes = spark.createDataFrame([(50, 1, "SHIP", None), (51, 1, "SHIP", True), (52, 1, "SHIP", True), (49, 1, "BILL", True),
                                   (60, 2, "SHIP", False), (61, 2, "SHIP", None)],
                                  "address_id long, customer_id long, address_type string, is_default boolean")
    req = spark.createDataFrame(
        [(10, 1, None, None, None, T(2025, 1, 2)), (11, 2, None, None, 77, T(2025, 1, 1)), (12, 3, None, None, None, T(2025, 1, 3)),
         (13, 1, "EUR", 50, None, T(2026, 1, 1)), (14, 9, None, None, None, T(2025, 1, 1)), (15, None, None, None, None, T(2025, 1, 1))],
        "request_id long, customer_id long, currency_code string, ship_address_id long, bill_address_id long, "
        "requested_at timestamp_ntz",
    )
    made, rejects = orders.create_orders(req, cust, homes, warehouse_id=2, last_number=999998)
    got = {r.request_id: (r.order_no, r.currency_code, r.ship_address_id, r.bill_address_id) for r in made.collect()}
    assert got == {11: ("ORD-2025-999999", "USD", 60, 77), 10: ("ORD-2025-1000000", "GBP", 51, 51),
                   13: ("ORD-2026-1000001", "EUR", 50, 50)}
    assert {(r.request_id, r.reason) for r in rejects.collect()} == {
        (12, "customer not active"), (14, "unknown customer"), (15, "unknown customer")}


def test_add_order_lines(spark):
    hdr = spark.createDataFrame([(1, "CONFIRMED"), (2, "PAID")], "order_id long, status string")
    lines = spark.createDataFrame([(1, 1, 100, 2, Decimal("5"), Decimal("0.2")), (1, 2, 101, 1, Decimal("3"), Decimal("0"))],
                                  "order_id long, line_no int, product_id long, qty int, unit_price decimal(18,4), "
                                  "tax_rate decimal(6,4)")
    prods = spark.createDataFrame([(100, "ACTIVE"), (102, "ACTIVE"), (103, "INACTIVE"), (104, "ACTIVE")],
                                  "product_id long, status string")
    req = spark.createDataFrame(
        [("a", 1, 100, 3, Decimal("9"), 1), ("b", 1, 102, 2, Decimal("4"), 2), ("b2", 1, 102, 1, Decimal("6"), 9),
         ("c", 1, 103, 1, Decimal("1"), 3), ("d", 2, 100, 1, Decimal("9"), 4), ("e", 1, 100, 0, Decimal("9"), 5),
         ("f", 1, 104, 1, None, 6), ("g", 7, 100, 1, Decimal("9"), 7)],
        "request_id string, order_id long, product_id long, qty int, unit_price decimal(18,4), seq long",
    ).withColumn("tax_rate", F.lit(Decimal("0.19")))
    out, rejects = orders.add_order_lines(hdr, lines, req, prods)
    got = sorted((r.order_id, r.line_no, r.product_id, r.qty, r.unit_price, r.tax_rate) for r in out.collect())
    assert got == [(1, 1, 100, 5, Decimal("5"), Decimal("0.2")), (1, 2, 101, 1, Decimal("3"), Decimal("0")),
                   (1, 3, 102, 3, Decimal("4"), Decimal("0.19"))]
    assert {(r.request_id, r.reason) for r in rejects.collect()} == {
        ("c", "product inactive"), ("d", "order locked"), ("e", "bad qty"), ("f", "no price"), ("g", "unknown order")}


def test_merged_customers_hand_over_what_they_own(spark):
    cust = spark.createDataFrame([(1, "ACTIVE"), (2, "ACTIVE"), (3, "BLOCKED"), (4, "ACTIVE")], "customer_id long, status string")
    pairs = spark.createDataFrame([(2, 1), (4, 3), (1, 1)], "source_id long, target_id long")
    owned = spark.createDataFrame([(10, 1), (11, 2), (12, 4)], "order_id long, customer_id long")
    homes = spark.createDataFrame([(50, 2, True), (51, 1, True)], "address_id long, customer_id long, is_default boolean")
    points = spark.createDataFrame([(1, 600), (2, 700), (2, -100), (4, 5), (None, 9)], "customer_id long, points long")
    got = masters.merge_customers(pairs, cust, owned, homes, points)
    assert {r.customer_id: (r.status, r.merged_into) for r in got.customers.collect()} == {
        1: ("ACTIVE", None), 2: ("MERGED", 1), 3: ("BLOCKED", None), 4: ("ACTIVE", None)}
    assert {r.order_id: r.customer_id for r in got.orders.collect()} == {10: 1, 11: 1, 12: 4}
    assert {r.address_id: (r.customer_id, r.is_default) for r in got.addresses.collect()} == {50: (1, False), 51: (1, True)}
    balances = {r.customer_id: (r.points_balance, r.lifetime_points) for r in loyalty.loyalty_balances(got.points).collect()}
    assert balances == {1: (1200, 1300), 4: (5, 5), None: (9, 9)}
    assert {(r.source_id, r.reason) for r in got.rejects.collect()} == {(4, "target not active"), (1, "self merge")}


def test_membership_and_profitability(spark):
    mem = spark.createDataFrame(
        [("1", "c1", "g1", " Gold", "2024-01-01", ""), ("2", "c1", "g2", "silver", "2025-01-01", "2025-06-01"),
         ("3", "c2", "g1", "bronze", None, "2025-01-01"), ("4", "c2", "g3", "gold", "2024-01-01", "2025-01-01")],
        "membership_id string, customer_id string, guild_id string, tier string, valid_from string, valid_to string",
    )
    cur = {r.customer_id: (r.guild_id, r.guild_tier) for r in profitability.current_membership(mem).collect()}
    assert cur == {"c1": ("g1", "gold"), "c2": ("g1", "bronze")}
    raw_orders = spark.createDataFrame(
        [("o1", "c1", "s1", "2025-01-01 10:00:00", " Paid ", "WEB", "100"), ("o2", "c2", "s1", "bad", "Canceled", "pos", "x"),
         ("o3", "c1", "s1", "2025-01-02", "new", "web", None), (None, "c1", "s1", "2025-01-02", "new", "web", "5")],
        "order_id string, customer_id string, shop_id string, ordered_at string, status string, channel string, "
        "discount_copper string",
    )
    raw_customers = spark.createDataFrame([("c1", "A B", " X@Y.TEST ", "nr", "2020-01-01", "1990", "fire magic"),
                                           ("c2", "C D", None, "east", None, None, None)],
                                          "customer_id string, full_name string, email string, home_region string, "
                                          "signed_up_at string, birth_year string, favored_discipline string")
    raw_shops = spark.createDataFrame([("s1", "Shop", "Town", "northern reaches", "2019-01-01")],
                                      "shop_id string, shop_name string, city string, region string, opened_at string")
    items = spark.createDataFrame([("o1", "p1", "2", "150"), ("o1", "p2", "x", "10"), ("o2", "p1", "1", "99")],
                                  "order_id string, potion_sku string, quantity string, unit_price_copper string")
    pays = spark.createDataFrame([("o1", "Success", "250", "2025-01-01 11:00:00"), ("o2", "failed", "99", "2025-01-01")],
                                 "order_id string, status string, amount_copper string, paid_at string")
    clean = profitability.clean_sales_sources(raw_orders, raw_customers, raw_shops)
    fact = profitability.order_profitability(
        clean,
        profitability.item_rollup(items, "order_id", "potion_sku", profitability.number("quantity"),
                                  profitability.number("unit_price_copper")),
        profitability.payment_rollup(pays),
        profitability.current_membership(mem),
        T(2026, 1, 1),
    )
    got = {r.order_id: r for r in fact.collect()}
    assert set(got) == {"o1", "o2", "o3"} and len(fact.columns) == 32
    assert (got["o1"].payment_state, got["o1"].gross_revenue_copper, got["o1"].net_revenue_copper) == ("paid", 300, 200)
    assert (got["o2"].payment_state, got["o2"].discount_copper, got["o2"].ordered_at) == ("cancelled", 0, None)
    assert (got["o3"].payment_state, got["o3"].net_revenue_copper) == ("unpaid", None)
    assert got["o1"].home_region == "Northern Reaches" and got["o1"].is_home_region_order
    assert got["o1"].customer_email == "x@y.test" and got["o1"].guild_tier == "gold"


def test_approximate_jobs_against_exact_counts(spark):
    folder = scale_folder("sf0.01")
    staged = stage_order_feed(Tables(spark, folder).order_feed, with_row_id=False)
    exact = {r.order_date: r.n for r in staged.where(F.col("order_date").isNotNull()).groupBy("order_date")
             .agg(F.count_distinct("customer_no").alias("n")).collect()}
    approx_counts = {r.order_date: r.customers for r in approx.daily_active_customers_approx(spark, folder).collect()}
    assert set(approx_counts) == set(exact)
    within = sum(abs(approx_counts[d] - n) <= 0.02 * n for d, n in exact.items())
    assert within >= 0.95 * len(exact)
    total = staged.where(F.col("sku").isNotNull()).count()
    heavy = {r.sku: r.n for r in staged.where(F.col("sku").isNotNull()).groupBy("sku").agg(F.count(F.lit(1)).alias("n"))
             .where(F.col("n") >= 0.01 * total).collect()}
    assert {r.sku: r.lines for r in approx.top_skus_approx(spark, folder).collect()} == heavy
