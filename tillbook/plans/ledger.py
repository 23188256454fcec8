"""Ledger jobs: posting generated journals, the shipped-date journal, and purchasing views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.keys import materialize
from tillbook.operators import finance, fx, reports
from tillbook.plans.facts import DEFAULT_AS_OF, OrderFacts
from tillbook.plans.lifecycle import Lifecycle
from tillbook.sources import records
from tillbook.sources.tables import Tables


def posted_journals(spark: SparkSession, folder: str) -> finance.Posted:
    """Sales, returns and hand-written journals, numbered and posted when balanced."""
    life = Lifecycle(OrderFacts(Tables(spark, folder)))
    f = life.facts
    sales = finance.sales_journal(f.orders, f.order_lines, f.usd_by_order).select(
        "entry_date", "source", "account_code", "debit_amount", "credit_amount"
    )
    returns = finance.returns_journal(
        life.returned.requests, life.returned.lines, f.orders, f.usd_by_order, f.tables.product_master
    ).withColumn("source", F.lit("RETURNS"))
    entries, lines = finance.journal_entries(sales.unionByName(returns))
    written, written_lines = finance.manual_journal_entries(records.requests(f.tables, "JOURNAL"))
    return finance.post_journals(
        entries.unionByName(written), lines.unionByName(written_lines), finance.chart_of_accounts(spark),
        last_number=records.settings(f.tables)["seq_JNL"],
    )


def post_journals(spark: SparkSession, folder: str) -> DataFrame:
    """Posted journal entries with their numbers."""
    return posted_journals(spark, folder).entries


def reverse_journals(spark: SparkSession, folder: str) -> DataFrame:
    """All journal entries after the requested reversals, mirror entries included."""
    posted = posted_journals(spark, folder)
    entries = materialize(posted.entries)
    asked = records.requests(Tables(spark, folder), "REVERSAL")
    key = F.when(F.col("source") == "MANUAL", finance.manual_journal_key("draft_id")).otherwise(
        F.concat_ws("|", "source", F.col("entry_date").cast("string")))
    found = asked.select(key.alias("entry_key")).join(entries.select("entry_key", "journal_id"), "entry_key")
    last = entries.agg(F.coalesce(F.max("journal_id"), F.lit(0))).first()[0]
    return finance.reverse_journals(found, entries.drop("entry_key"), posted.lines, last).entries


def trial_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly balance of every account over all posted journals and requested reversals."""
    t = Tables(spark, folder)
    posted = posted_journals(spark, folder)
    entries, lines = materialize(posted.entries), materialize(posted.lines)
    undone = finance.requested_reversals(records.requests(t, "REVERSAL"), entries, lines)
    mirrored = finance.post_journals(undone.entries, undone.lines, finance.chart_of_accounts(spark), ledger=entries)
    return finance.trial_balance(entries.unionByName(mirrored.entries), lines.unionByName(mirrored.lines, allowMissingColumns=True))


def sales_journal_shipped(spark: SparkSession, folder: str) -> DataFrame:
    """Sales journal dated by last status change of paid and completed orders."""
    life = Lifecycle(OrderFacts(Tables(spark, folder)))
    f = life.facts
    paid = life.captured.orders.where(F.col("status") == "PAID").select("order_id")
    last_pay = (
        life.captured.payments.groupBy("order_id").agg(F.max("processed_at").alias("_paid_at")).join(paid, "order_id")
    )
    shipped_at = life.shipped.lines.groupBy("order_id").agg(F.min("shipped_at").alias("_shipped_at"))
    cancelled = life.cancelled.outcomes.where(F.col("outcome") == "CANCELLED").select("order_id")
    changes = (
        last_pay.join(shipped_at, "order_id", "full_outer")
        .join(cancelled, "order_id", "left_anti")
        .select("order_id", F.to_date(F.coalesce("_shipped_at", "_paid_at")).alias("entry_date"))
    )
    req = f.orders.select("order_id", "currency_code").join(changes, "order_id").select(
        F.col("currency_code").alias("from_currency"), F.lit("USD").alias("to_currency"),
        F.col("entry_date").alias("on_date"),
    )
    rates = fx.asof_rates(req, f.merged_rates).select(
        F.col("from_currency").alias("currency_code"), "on_date", F.col("rate").alias("usd_rate")
    )
    return finance.sales_journal_shipped(
        f.orders, changes, life.shipped.movements, f.tables.product_master, rates
    )


def low_stock_open_po(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Low stock, counting what open purchase orders still have to deliver."""
    t = Tables(spark, folder)
    po_lines = t.purchase_order_lines.select("purchase_order_id", "product_id", "qty_ordered", "qty_received")
    pos = t.purchase_order_lines.select("purchase_order_id", "warehouse_id", "status").distinct()
    snap = reports.inventory_snapshot(t.stock_levels, t.product_master, as_of)
    points = t.stock_levels.select("warehouse_id", "product_id", "reorder_point")
    products = t.product_master.join(records.suppliers(t).select("supplier_id", "supplier_name"), "supplier_id", "left")
    return reports.low_stock_open_po(snap, po_lines, pos, products, reorder_points=points)
