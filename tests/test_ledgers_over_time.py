"""Registers and ledgers that later runs go on from: order numbers, customer versions, reversals and monthly balances."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from tests.conftest import scale_folder
from tillbook.operators import baskets, orders
from tillbook.plans import ledger, lifecycle, sales

ACCOUNTS = {"1200", "1300", "2200", "4000", "5000", "9999"}


def test_trial_balance_adds_up_all_journals(spark):
    """The balances follow from the journals and requests, added up here one by one."""
    folder = scale_folder("sf0.01")
    entries = defaultdict(list)
    for source, journal in (("SALES", sales.sales_journal(spark, folder)), ("RETURNS", lifecycle.returns_journal(spark, folder))):
        for r in journal.collect():
            entries[source, r.entry_date].append((r.entry_date, r.account_code, r.debit_amount, r.credit_amount))
    asked = spark.read.parquet(f"{folder}/requests.parquet").collect()
    for r in asked:
        if r.request_type == "JOURNAL" and r.lines:
            day = r.requested_at.date()
            known = [(day, (a or "").strip(), d or Decimal(0), c or Decimal(0)) for a, d, c in r.lines if (a or "").strip() in ACCOUNTS]
            if abs(sum(x[2] - x[3] for x in known)) <= Decimal("0.005"):
                entries["MANUAL", r.request_id] = known
    named = {(r.source, r.draft_id if r.source == "MANUAL" else r.entry_date) for r in asked if r.request_type == "REVERSAL"}
    undone = [(day, a, c, d) for key in named for day, a, d, c in entries.get(key, [])]
    assert undone
    moved = defaultdict(lambda: [Decimal(0), Decimal(0)])
    for day, account, debit, credit in undone + [x for rows in entries.values() for x in rows]:
        total = moved[account, day.replace(day=1)]
        total[0] += debit
        total[1] += credit
    months = sorted({m for _, m in moved})
    expected = {}
    for account in {a for a, _ in moved}:
        balance = Decimal(0)
        for month in months:
            if month >= min(m for a, m in moved if a == account):
                debit, credit = moved.get((account, month), (Decimal(0), Decimal(0)))
                expected[month, account] = (balance, debit, credit, balance + debit - credit)
                balance += debit - credit
    got = {(r.month, r.account_code): tuple(r)[2:] for r in ledger.trial_balance(spark, folder).collect()}
    assert got == expected


def test_order_numbers_last_from_night_to_night(spark):
    nights = [dt.datetime(2025, 1, d, 20) for d in (1, 2, 3)]
    lines = spark.createDataFrame(
        [("b", None, nights[0]), ("b", "bad qty", nights[2]), ("c", "bad qty", nights[0]), ("c", None, nights[1]),
         ("a", None, nights[1]), ("a", None, nights[1]), ("d", None, nights[0]), (None, None, nights[0]), ("e", None, nights[2])],
        "external_order_ref string, reject_reason string, loaded_at timestamp_ntz")
    full = {tuple(r) for r in orders.order_register(lines).collect()}
    assert {(r[0], r[1], r[3].day, r[4]) for r in full} == {
        ("b", 100001, 1, True), ("d", 100002, 1, False), ("a", 100003, 2, False), ("e", 100004, 3, False)}
    register = None
    for night in nights:
        register = orders.order_register(lines.where(F.col("loaded_at") <= F.lit(night)), register)
    assert {tuple(r) for r in register.collect()} == full
    earlier = orders.order_register(lines.where(F.col("loaded_at") <= F.lit(nights[0])), register)
    assert {tuple(r)[:4] for r in earlier.collect()} == {r[:4] for r in full}


def test_large_baskets_are_counted_in_blocks(spark):
    """Any block size counts each pair once per order."""
    rows = [(order, product) for order in range(1, 5) for product in range(1, 12) if product % order == 0] + [(1, 3), (9, 4)]
    lines = spark.createDataFrame(rows, "order_id long, product_id long")
    whole = {tuple(r) for r in baskets.pair_counts(lines).collect()}
    for block in (1, 3, 11):
        assert {tuple(r) for r in baskets.pair_counts(lines, block).collect()} == whole
    bought = {o: {p for q, p in rows if q == o} for o, _ in rows}
    assert whole == {(a, b, n) for a in range(1, 12) for b in range(a + 1, 12) if (n := sum({a, b} <= s for s in bought.values()))}
