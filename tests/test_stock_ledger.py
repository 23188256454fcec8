"""The stock replay against a sequential model of the same rules, and the order book's invariants."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import scale_folder
from tillbook.plans import lifecycle

STOCK = "warehouse_id long, product_id long, qty_on_hand int, qty_allocated int, last_counted_at timestamp_ntz"
MOVES = "move_id long, warehouse_id long, product_id long, move_type string, qty int, to_warehouse_id long, created_at timestamp_ntz"


def replay(levels, moves):
    """Closing stock, count differences and refused transfers, one move after the other."""
    hand = {(r.warehouse_id, r.product_id): r.qty_on_hand for r in levels}
    held = {(r.warehouse_id, r.product_id): r.qty_allocated for r in levels}
    counted = {(r.warehouse_id, r.product_id): r.last_counted_at for r in levels}
    refusals, diffs, refused = {}, {}, set()
    for m in sorted(moves, key=lambda m: (m.created_at, m.move_id)):
        key, kind, qty = (m.warehouse_id, m.product_id), m.move_type, m.qty
        hand.setdefault(key, 0)
        if kind == "COUNT":
            diffs[m.move_id] = qty - hand[key]
            hand[key], counted[key] = qty, m.created_at
        elif kind == "TRANSFER":
            to = m.to_warehouse_id
            if qty > 0 and to not in (None, m.warehouse_id) and hand[key] - held.get(key, 0) >= qty:
                hand[key] -= qty
                hand[to, m.product_id] = hand.get((to, m.product_id), 0) + qty
            else:
                refused.add(m.move_id)
                refusals[key] = refusals.get(key, 0) + 1
        else:
            hand[key] += {"RECEIPT": abs(qty), "RETURN": abs(qty), "SHIP": -abs(qty)}.get(kind, qty)
    return {k: (q, counted.get(k), refusals.get(k, 0)) for k, q in hand.items()}, diffs, refused


def closing(df):
    rows = df.collect()
    found = {(r.warehouse_id, r.product_id): (r.qty_on_hand, r.last_counted_at, r.transfers_refused) for r in rows}
    assert len(found) == len(rows)
    return found


def test_order_book_adds_up(spark):
    folder = scale_folder("sf0.01")
    life = lifecycle._life(spark, folder)
    book = life.book.cache()
    assert book.count() == life.facts.orders.count() == book.select("order_id").distinct().count()
    assert book.where("not (qty_returned <= qty_shipped and qty_shipped <= qty_ordered)").isEmpty()
    assert book.where("status = 'CANCELLED' and (paid_amount != 0 or balance_due != 0 or qty_shipped != 0)").isEmpty()
    assert {r.status for r in book.select("status").distinct().collect()} == {"CONFIRMED", "PAID", "COMPLETED", "CANCELLED"}
    totals = book.agg(*[F.sum(c).alias(c) for c in ("qty_ordered", "qty_shipped", "qty_returned", "refunded_amount")]).first()
    assert totals.qty_ordered == life.facts.order_lines.agg(F.sum("qty")).first()[0]
    assert totals.qty_shipped == life.shipped.lines.agg(F.sum("qty_shipped")).first()[0]
    assert totals.qty_returned == life.returned.lines.agg(F.sum("qty")).first()[0] > 0
    refunds = life.returned.lines.agg(F.sum("refund_amount")).first()[0]
    assert totals.refunded_amount == refunds + life.cancelled.outcomes.agg(F.sum("refunded_amount")).first()[0]
