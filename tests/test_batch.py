"""The nightly batch writes every step's table, with consistent contents."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from tests.conftest import scale_folder
from tillbook.plans.batch import LandedUpTo, nightly_batch
from tillbook.plans.facts import OrderFacts


def test_nightly_batch_outputs(spark):
    folder, out = scale_folder("sf0.001"), tempfile.mkdtemp(prefix="nightly-")
    day = dt.date(2025, 6, 30)
    summary = {r.output: r for r in nightly_batch(spark, folder, day, out_dir=out).collect()}

    def read(name):
        return spark.read.parquet(summary[name].path)

    # Orders of customers who are new in the feed are accepted, because the masters are loaded first.
    before = spark.read.parquet(f"{folder}/customer_master.parquet").select("customer_id")
    assert not read("orders").join(before, "customer_id", "left_anti").isEmpty()
    assert summary["orders"].rows > OrderFacts(LandedUpTo(spark, folder, day), day).orders.count()
    assert read("journal_balance").where(~F.col("is_balanced")).isEmpty()

    # Rows landed after the business date are left for later runs.
    late = F.col("loaded_at") >= F.lit(dt.datetime(2025, 7, 1))
    assert not spark.read.parquet(f"{folder}/order_feed.parquet").where(late).isEmpty()
    assert read("rejected_lines").where(late).isEmpty()

    # Stock passes from step to step: what was shipped and returned is gone from, or back on, the shelves.
    on_hand = F.sum("qty_on_hand")
    opening = spark.read.parquet(f"{folder}/stock_levels.parquet").agg(on_hand).first()[0]
    moved = read("stock_movements").agg(F.sum("qty")).first()[0]
    arrived = read("receipt_movements").agg(F.sum("qty")).first()[0]
    assert moved < 0 < arrived and read("stock_levels").agg(on_hand).first()[0] == opening + moved + arrived
    assert not read("trial_balance").isEmpty() and not read("closing_stock").isEmpty()
    assert read("settlements").where("status = 'OPEN'").isEmpty()
    assert summary["order_book"].rows == summary["orders"].rows
    assert {r.output for r in summary.values() if r.violations} == set()
