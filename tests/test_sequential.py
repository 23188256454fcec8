"""Order-dependent operators against plain-Python sequential models on random small inputs."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillbook.functions.keys import number_rows, rank_keys
from tillbook.operators import events, masters, promotions

D = dt.date


@pytest.mark.parametrize("seed", [4, 5])
def test_returns_match_sequential_model(spark, seed):
    rnd = random.Random(seed)
    cand = []
    for o in range(1, 6):
        shipped = rnd.random() < 0.8
        for r in range(rnd.randint(1, 4)):
            rma = f"RMA-{o}-{r}"
            first = dt.datetime(2025, 1, 1 + rnd.randint(0, 5))
            for ln in rnd.sample([1, 2, 3, None], rnd.randint(1, 2)):
                cand.append((rma, o, first, ln, rnd.choice([0, 1, 2, 3]), 4, shipped))
    df = spark.createDataFrame(cand, "rma_ref string, order_id long, first_at timestamp_ntz, line_no int, qty long, "
                                     "qty_shipped long, order_shipped boolean")
    got = {(r.rma_ref, r.line_no): (r.accepted, r.reason) for r in events.decide_returns(df).collect()}
    want = {}
    for o in sorted({c[1] for c in cand}):
        reqs = {}
        for c in cand:
            if c[1] == o:
                reqs.setdefault((c[2], c[0]), []).append(c)
        returned = {}
        for (first, rma), lines in sorted(reqs.items()):
            reason = None
            if not lines[0][6]:
                reason = "order not shipped"
            elif any(c[3] is None for c in lines):
                reason = "sku not on order"
            elif any(c[4] <= 0 for c in lines):
                reason = "bad qty"
            elif any(c[4] > c[5] - returned.get(c[3], 0) for c in lines):
                reason = "qty exceeds returnable"
            if reason is None:
                for c in lines:
                    returned[c[3]] = returned.get(c[3], 0) + c[4]
            for c in lines:
                want[(rma, c[3])] = (reason is None, reason)
    assert got == want


def test_survivors_follow_ascending_sources(spark):
    # chain 3->2->1: 2 merges into 1, so 3 has no available candidate and survives;
    # 5 has candidates 4 (merged away) and 1 (available).
    pairs = spark.createDataFrame([(2, 1), (3, 2), (4, 1), (5, 4), (5, 1), (7, 6)], "source_id long, target_id long")
    got = {(r.source_id, r.target_id) for r in masters.resolve_survivors(pairs).collect()}
    assert got == {(2, 1), (4, 1), (5, 1), (7, 6)}


def test_duplicate_pairs_by_email_and_surname_phone(spark):
    # Names, e-mails and phone numbers are made up for the test.
    rows = [
        (1, "Ann", "Lee", " A@x.test", "+1-555-1", "ACTIVE"),
        (2, "Ann", "Lee", "a@x.test", None, "ACTIVE"),
        (3, "Bo", "Kim", "b@x.test", "555 2", "ACTIVE"),
        (4, "Bo", " kim ", "c@x.test", "(555)-2", "ACTIVE"),
        (5, "Cy", "Kim", "a@x.test", "5552", "BLOCKED"),
        (6, "Di", "Ng", None, None, "ACTIVE"),
        (7, "Ed", "Ng", None, None, "ACTIVE"),
    ]
    cust = spark.createDataFrame(rows, "customer_id long, first_name string, last_name string, email string, "
                                       "phone string, status string")
    got = {(r.source_id, r.target_id) for r in masters.find_duplicate_customers(cust).collect()}
    assert got == {(2, 1), (4, 3)}


def test_capped_promotions_grant_earliest(spark):
    applied = spark.createDataFrame(
        [(i, f"R{i:03d}", D(2025, 1, 1 + i % 5), 1 if i % 3 else 2, None, Decimal("1")) for i in range(40)]
        + [(99, "R099", D(2025, 1, 1), 1, "Promotion inactive", Decimal("0"))],
        "order_id long, external_order_ref string, order_date date, promotion_id long, invalid_reason string, "
        "discount_total decimal(18,4)",
    )
    promos = spark.createDataFrame([(1, "A", 10, 4), (2, "B", None, 0)],
                                   "promotion_id long, promo_code string, max_redemptions int, times_redeemed int")
    granted = promotions.redeem_promotions(applied, promos).collect()
    cands = sorted((d, r, o) for o, r, d, p, inv, _ in applied.collect() if p == 1 and inv is None)
    assert {g.order_id for g in granted if g.promotion_id == 1} == {o for _, _, o in cands[:6]}
    assert sum(1 for g in granted if g.promotion_id == 2) == sum(1 for r in applied.collect() if r.promotion_id == 2)


def test_numbering_is_dense_and_ordered(spark):
    rows = [(f"k{random.Random(i).randint(0, 50):02d}" if i % 7 else None, i) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, v long").repartition(5)
    out = number_rows(df, [F.col("k").asc_nulls_first(), F.col("v").asc()], "n", partitions=7).collect()
    ordered = sorted(out, key=lambda r: r.n)
    assert [r.n for r in ordered] == list(range(1, 501))
    keys = [((r.k is not None), r.k or "", r.v) for r in ordered]
    assert keys == sorted(keys)
    ranks = {r.k: r.rid for r in rank_keys(df, "k", "rid", base=100).collect()}
    distinct = sorted({k for k, _ in rows if k is not None})
    assert ranks == {k: 101 + i for i, k in enumerate(distinct)}
