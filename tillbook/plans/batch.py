"""The nightly batch: every load, import, finance, report and reorder step for one business date.

Feeds are taken as landed up to the end of the business date. Each step's
output is written as a table under the run folder; the job returns one row
per written table with its path and row count. Each run writes into a fresh folder, so
earlier runs' outputs are kept, never overwritten. Each step reads what earlier
steps wrote: orders are imported against the masters just loaded, and stock passes from allocation through
shipments, cancellations and returns to reordering. Settlements, daily sales and stock snapshots are also published by
date under `current`, where a run replaces its own dates and those up to its business date, and leaves later ones as they are. The
registry `order_ids` beside them gives each order its id once: later runs keep it and number new orders on from the highest.
Orders and purchases that staff request keep their numbers in the same way. The
`journal_ledger` keeps all posted entries and reversals with their lines, and a later run posts only what is not in it.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.keys import materialize
from tillbook.functions.workspace import shared_folder
from tillbook.operators import finance, fx, inventory, loyalty, masters, orders, promotions, quality, reports, stock_ledger
from tillbook.plans.facts import OrderFacts
from tillbook.plans.lifecycle import Lifecycle
from tillbook.plans.requests import PURCHASE_FIELDS, default_warehouse
from tillbook.sources import records, sinks, staging
from tillbook.sources.specs import explode_line_specs
from tillbook.sources.tables import Tables

DEFAULT_BUSINESS_DATE = dt.date(2025, 12, 31)

# What each row of a written table must have, and the values that a column may take.
RULES = {
    "fx_rates": {"required": ["from_currency", "to_currency", "rate_date", "rate"]},
    "customer_master": {"required": ["customer_id", "customer_no"], "allowed": {"status": ["ACTIVE", "BLOCKED", "INACTIVE"]}},
    "product_master": {"required": ["product_id", "sku"], "allowed": {"status": ["ACTIVE", "DISCONTINUED", "INACTIVE"]}},
    "orders": {"required": ["order_id", "customer_id", "order_date", "grand_total"]},
    "order_lines": {"required": ["order_id", "product_id", "qty", "unit_price"]},
    "order_status": {"required": ["order_id"], "allowed": {"status": ["CONFIRMED", "PAID", "COMPLETED", "CANCELLED"]}},
    "trial_balance": {"required": ["month", "account_code", "closing_balance"]},
    "journal_entries": {"required": ["journal_id", "entry_date"], "allowed": {"status": ["POSTED"]}},
    "daily_sales": {"required": ["summary_date", "warehouse_id", "category_id"]},
    "stock_levels": {"required": ["warehouse_id", "product_id", "qty_on_hand"]},
}


JOURNAL_COLUMNS = ["entry_date", "source", "account_code", "debit_amount", "credit_amount"]


class LandedUpTo(Tables):
    """Tables with the feeds cut at the end of a business date (by loaded_at)."""

    FEEDS = ("order_feed", "customer_feed", "product_feed", "fx_feed")
    EVENTS = ("order_events",)
    MOVES = ("stock_moves",)

    def __init__(self, spark: SparkSession, folder: str, business_date: dt.date):
        super().__init__(spark, folder)
        self._cut = dt.datetime.combine(business_date + dt.timedelta(days=1), dt.time())

    def use(self, **tables: DataFrame) -> None:
        """Read these tables in place of the landed ones from now on."""
        self._cache.update(tables)

    def __getattr__(self, name: str) -> DataFrame:
        df = super().__getattr__(name)
        if name in self.FEEDS:
            return df.where(F.col("loaded_at") < F.lit(self._cut))
        if name in self.EVENTS:
            return df.where(F.col("received_at") < F.lit(self._cut))
        if name in self.MOVES:
            return df.where(F.col("created_at") < F.lit(self._cut))
        return df


def _updated(master: DataFrame, upserted: DataFrame, key: str) -> DataFrame:
    """The upserted rows with the master's remaining columns."""
    rest = [c for c in master.columns if c not in upserted.columns]
    return upserted.join(master.select(key, *rest), key, "left")


def _movements(df: DataFrame, ref: str) -> DataFrame:
    return df.select(
        "warehouse_id", "product_id", F.col("movement_type").alias("move_type"), "qty",
        F.lit(None).cast("decimal(18,4)").alias("unit_cost"), "ref_type", F.col(ref).cast("string").alias("ref"), "created_at",
    )


def nightly_batch(spark: SparkSession, folder: str, business_date: dt.date = DEFAULT_BUSINESS_DATE,
                  out_dir: str | None = None) -> DataFrame:
    """Run the nightly batch and return (step, output, path, rows, violations) for each written table.

    Violations are rows that break the table's `RULES`; they are counted while it is written.
    """
    root = out_dir or shared_folder(spark, "nightly_batch")
    out = posixpath.join(root, uuid.uuid4().hex)
    t = LandedUpTo(spark, folder, business_date)
    as_of = business_date + dt.timedelta(days=1)
    written: list[tuple[str, str, str, int, int]] = []

    def write(step: str, name: str, df: DataFrame) -> DataFrame:
        path = posixpath.join(out, name)
        counted = sinks.write_counted(df, path, violations=quality.violations(**RULES.get(name, {})))
        written.append((step, name, path, counted["rows"], counted["violations"]))
        return spark.read.parquet(path)

    def publish(df: DataFrame, name: str, date_col: str, until: dt.date | None = business_date) -> None:
        due = df.where(F.col(date_col) <= F.lit(business_date))  # later dates belong to later runs
        sinks.publish_dates(due, posixpath.join(root, "current", name), date_col, until)

    def asked(request_type: str) -> DataFrame:
        return records.requests(t, request_type).where(F.to_date("requested_at") <= F.lit(business_date))

    def numbers(name: str) -> DataFrame | None:
        return sinks.read_if_exists(spark, posixpath.join(root, "current", name))

    def keep_numbers(df: DataFrame, name: str, key: str, *columns: str) -> None:
        """Add the keys of `df` that have no number yet to the stored ones."""
        known = numbers(name)
        new = df if known is None else df.join(known, key, "left_anti")
        new.select(key, *columns).write.mode("append").option("compression", "zstd").parquet(posixpath.join(root, "current", name))

    config = records.settings(t)
    write("fx", "fx_rates", fx.fx_feed_upsert(t.fx_rates, staging.stage_fx_feed(t.fx_feed)))
    customers = masters.upsert_customers(t.customer_master, staging.stage_customer_feed(t.customer_feed))
    customers = write("masters", "customer_master", _updated(t.customer_master, customers, "customer_id"))
    products_feed = staging.stage_product_feed(t.product_feed)
    products = masters.upsert_products(t.product_master, products_feed)
    products = write("masters", "product_master", _updated(t.product_master, products, "product_id"))
    write("masters", "new_categories", masters.extend_categories(products_feed))
    write("masters", "new_suppliers", masters.extend_suppliers(products_feed))
    t.use(customer_master=customers, product_master=products)

    facts = OrderFacts(t, business_date)
    register = write("import", "order_register", orders.order_register(facts.validated, numbers("order_ids")))
    # Stored before anything refers to the new ids, so that a stopped run cannot lead to an id given twice.
    keep_numbers(register, "order_ids", "external_order_ref", "order_id", "accepted_on")
    facts.known_ids = register.select("external_order_ref", "order_id")
    facts.promo_discounts = materialize(facts.promo_discounts)
    write("import", "orders", facts.orders)
    write("import", "order_lines", facts.order_lines)
    write("import", "rejected_lines", facts.rejected_lines.drop("feed_order"))
    write("import", "unpriced_orders", facts.unpriced)
    redeemed = write("import", "promotion_redemptions", promotions.redeem_promotions(facts.promo_discounts, t.promotions))
    write("import", "promotion_counters", promotions.redemption_counters(redeemed, t.promotions))

    made, refused = orders.create_orders(
        asked("ORDER"), customers, records.addresses(t), default_warehouse(config), config["seq_ORD"], known=numbers("requested_orders"))
    keep_numbers(write("requests", "requested_orders", made), "requested_orders", "request_id", "order_seq")
    write("requests", "refused_orders", refused)

    confirmed = inventory.confirm_orders(facts.orders, facts.order_lines, t.stock_levels)
    write("confirm", "order_status_confirm", confirmed.orders)

    life = Lifecycle(facts, write("confirm", "allocated_stock", confirmed.stock))
    undone = life.cancelled.outcomes.where(F.col("outcome") == "CANCELLED").select("order_id")
    kept = life.captured.payments.join(undone, "order_id", "left_anti")  # both are stored by order
    write("events", "payments", kept.unionByName(life.cancelled.payments))
    write("events", "store_credits", life.returned.payments)
    write("events", "rejected_events", life.captured.rejects)
    write("events", "shipped_lines", life.shipped.lines)
    write("events", "cancel_outcomes", life.cancelled.outcomes)
    write("events", "return_requests", life.returned.requests)
    write("events", "return_lines", life.returned.lines)
    write("events", "order_status", life.status)
    write("events", "order_book", life.book)
    moves = write("events", "stock_movements", _movements(life.shipped.movements, "ref_id").unionByName(
        _movements(life.returned.movements, "ref")))
    stock = inventory.post_stock_movements(life.cancelled.stock, moves, products).stock.drop("moved_value")
    stock = write("events", "moved_stock", stock)

    bought = inventory.create_purchase_orders(
        asked("PURCHASE"), explode_line_specs(asked("PURCHASE"), "request_id", "line_spec", PURCHASE_FIELDS, required=2).lines,
        records.suppliers(t), products, stock, config["seq_PO"], known=numbers("requested_purchases"))
    keep_numbers(write("purchasing", "requested_purchases", bought.orders), "requested_purchases", "request_id", "po_seq")
    write("purchasing", "requested_purchase_lines", bought.lines)
    write("purchasing", "refused_purchases", bought.rejects)
    received = inventory.receive_purchase_orders(asked("RECEIPT"), t.purchase_order_lines, bought.stock)
    write("purchasing", "received_lines", received.lines)
    write("purchasing", "receipt_movements", received.movements)
    write("purchasing", "received_costs", received.product_costs)
    write("purchasing", "refused_receipts", received.rejects)
    stock = write("purchasing", "received_stock", received.stock)

    # The warehouses' own ledger, kept beside the stock that orders move.
    rolled = stock_ledger.roll_stock_forward(t.stock_levels, t.stock_moves)
    write("warehouses", "closing_stock", rolled.stock)
    write("warehouses", "count_adjustments", rolled.adjustments)
    write("warehouses", "refused_transfers", rolled.refused)

    journal = write("finance", "sales_journal", finance.sales_journal(facts.orders, facts.order_lines, facts.usd_by_order))
    write("finance", "journal_balance", finance.journal_balance(journal))
    returns = write("finance", "returns_journal", finance.returns_journal(
        life.returned.requests, life.returned.lines, facts.orders, facts.usd_by_order, products))
    # A day's journal is posted once; what lands for the day after that is left to hand-written entries.
    made = journal.select(*JOURNAL_COLUMNS).unionByName(returns.withColumn("source", F.lit("RETURNS")).select(*JOURNAL_COLUMNS))
    entries, lines = finance.journal_entries(made.where(F.col("entry_date") <= F.lit(business_date)))
    written_by_hand = asked("JOURNAL")
    more_entries, more_lines = finance.manual_journal_entries(written_by_hand)
    ledger = posixpath.join(root, "current", "journal_ledger")
    posted = finance.post_journals(
        entries.unionByName(more_entries), lines.unionByName(more_lines), finance.chart_of_accounts(spark),
        last_number=config["seq_JNL"], ledger=sinks.read_if_exists(spark, ledger),
    )
    write("finance", "journal_entries", finance.with_lines(posted)).write.mode("append").option("compression", "zstd").parquet(ledger)
    write("finance", "journal_rejects", posted.rejects)
    stored = spark.read.parquet(ledger)
    reversals = finance.requested_reversals(asked("REVERSAL"), stored, finance.ledger_lines(stored))
    mirrored = finance.post_journals(reversals.entries, reversals.lines, finance.chart_of_accounts(spark), ledger=stored)
    write("finance", "reversal_entries", finance.with_lines(mirrored)).write.mode("append").option("compression", "zstd").parquet(ledger)
    write("finance", "reversal_rejects", reversals.rejects)
    stored = spark.read.parquet(ledger)
    write("finance", "trial_balance", finance.trial_balance(stored, finance.ledger_lines(stored)))
    recon = finance.reconcile_settlements(life.payments, materialize(finance.build_settlements(life.payments)))
    publish(write("finance", "settlements", recon.settlements), "settlements", "settlement_date")
    write("finance", "reconciliations", recon.recon)
    write("finance", "settlement_alerts", recon.alerts)

    write("loyalty", "loyalty_accruals", loyalty.loyalty_accruals(facts.orders))
    earned = write("loyalty", "completed_order_points", loyalty.loyalty_accruals(life.shipped.loyalty))
    taken = write("loyalty", "loyalty_clawbacks", loyalty.loyalty_clawbacks(life.returned.requests, facts.orders))
    points = earned.select("customer_id", "points").unionByName(taken.select("customer_id", "points"))
    write("loyalty", "loyalty_balances", loyalty.loyalty_balances(points))

    publish(write("reports", "daily_sales", reports.daily_sales(facts.orders, facts.order_lines)), "daily_sales", "summary_date")
    restated = write("reports", "sales_restatements", reports.sales_restatements(facts.orders, facts.validated))
    publish(restated, "sales_restatements", "summary_date")
    snapshot = write("reports", "inventory_snapshot", reports.inventory_snapshot(stock, products, business_date))
    publish(snapshot, "inventory_snapshot", "snapshot_date", until=None)
    write("reports", "customer_ltv", reports.customer_ltv(facts.orders, facts.usd_by_order, as_of))

    drafted = inventory.replenish(inventory.reorder_recommendations(stock, products), stock, as_of)
    write("reorder", "purchase_orders", drafted.orders)
    write("reorder", "purchase_order_lines", drafted.lines)
    write("reorder", "stock_levels", drafted.stock)
    return spark.createDataFrame(written, "step string, output string, path string, rows long, violations long")
