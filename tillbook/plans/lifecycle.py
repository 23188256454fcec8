"""Jobs over the order event stream: payments, shipments, cancels, returns and settlements."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.keys import materialize, place_by
from tillbook.operators import events, finance, loyalty
from tillbook.plans.facts import OrderFacts
from tillbook.sources.tables import Tables


@dataclass
class Lifecycle:
    """What order events do to the order facts and to `stock` (the landed levels if not given)."""

    facts: OrderFacts
    stock: DataFrame | None = None

    def _keep(self, df: DataFrame, by: str = "order_id") -> DataFrame:
        return materialize(df, by, self.facts.partitions)

    @cached_property
    def events(self) -> DataFrame:
        """Each event once with its order, stored by order reference. Copies of an event name the same order."""
        placed = place_by(self.facts.tables.order_events, "external_order_ref", self.facts.partitions)
        once = placed.dropDuplicates(["external_order_ref", "event_id"])
        return self._keep(events.with_orders(once, self.facts.orders), "external_order_ref")

    @cached_property
    def captured(self) -> events.Captured:
        c = events.capture_payments(
            self.events, self.facts.orders, self.facts.merged_rates,
            lambda payments: self._keep(place_by(payments, "order_id", self.facts.partitions)),
        )
        return c._replace(orders=self._keep(c.orders))

    @cached_property
    def shipped(self) -> events.Shipped:
        return events.ship_orders(
            self.events, self.facts.orders, self.facts.order_lines, self.captured.orders,
            self.facts.tables.stock_levels if self.stock is None else self.stock, self._keep,
        )

    @cached_property
    def cancelled(self) -> events.Cancelled:
        c = events.cancel_orders(
            self.events, self.facts.orders, self.facts.order_lines, self.captured.orders,
            self.shipped.lines, self.captured.payments, self.shipped.stock,
        )
        return c._replace(outcomes=self._keep(c.outcomes))

    @cached_property
    def returned(self) -> events.Returned:
        return events.process_returns(
            self.events, self.facts.orders, self.facts.order_lines, self.shipped.lines,
            self.facts.tables.product_master,
        )

    @cached_property
    def status(self) -> DataFrame:
        return events.order_status(
            self.facts.orders, self.events, self.captured.orders, self.shipped.lines, self.cancelled.outcomes
        )

    @cached_property
    def book(self) -> DataFrame:
        return events.order_book(
            self.facts.orders, self.facts.order_lines, self.status, self.captured.orders, self.shipped.lines,
            self.cancelled.outcomes, self.returned.lines,
        )

    @cached_property
    def points(self) -> DataFrame:
        """Loyalty points earned by orders and taken back for refunds."""
        earn = loyalty.loyalty_accruals(self.facts.orders).select("customer_id", "points")
        claw = loyalty.loyalty_clawbacks(self.returned.requests, self.facts.orders).select("customer_id", "points")
        return earn.unionByName(claw)

    @cached_property
    def payments(self) -> DataFrame:
        return self.events.where(F.col("event_type") == "PAYMENT")


def _life(spark: SparkSession, folder: str) -> Lifecycle:
    return Lifecycle(OrderFacts(Tables(spark, folder)))


def dedupe_order_events(spark: SparkSession, folder: str) -> DataFrame:
    """Each order event once despite repeated delivery."""
    return events.dedupe_order_events(Tables(spark, folder).order_events).select(
        "event_id", "external_order_ref", "event_type", "event_at"
    )


def payment_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per order reference: captured amount and flag, latest payment time and attempts."""
    return events.payment_rollup(events.dedupe_order_events(Tables(spark, folder).order_events))


def capture_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payment events applied to orders; PAID once covered."""
    return _life(spark, folder).captured.orders


def ship_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Lines shipped for paid orders with a shipment event."""
    return _life(spark, folder).shipped.lines


def cancel_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of each cancel request."""
    return _life(spark, folder).cancelled.outcomes


def process_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted return lines with pro-rata refunds."""
    return _life(spark, folder).returned.lines.select(
        "rma_ref", "order_id", "line_no", "qty", "refund_amount", "restock"
    )


def loyalty_clawbacks(spark: SparkSession, folder: str) -> DataFrame:
    """Negative points for refunds."""
    life = _life(spark, folder)
    return loyalty.loyalty_clawbacks(life.returned.requests, life.facts.orders)


def loyalty_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Balance, lifetime points and tier per customer from earn and clawback rows."""
    return loyalty.loyalty_balances(_life(spark, folder).points)


def returns_journal(spark: SparkSession, folder: str) -> DataFrame:
    """USD journal for refunded returns per day."""
    life = _life(spark, folder)
    return finance.returns_journal(
        life.returned.requests, life.returned.lines, life.facts.orders, life.facts.usd_by_order,
        life.facts.tables.product_master,
    )


def build_settlements(spark: SparkSession, folder: str) -> DataFrame:
    """Daily settlement per payment method."""
    pays = events.dedupe_order_events(Tables(spark, folder).order_events).where(F.col("event_type") == "PAYMENT")
    return finance.build_settlements(pays)


def reconcile_settlements(spark: SparkSession, folder: str) -> DataFrame:
    """Expected captured payments against settlements per date and method."""
    pays = events.dedupe_order_events(Tables(spark, folder).order_events).where(F.col("event_type") == "PAYMENT")
    return finance.reconcile_settlements(pays, finance.build_settlements(pays)).recon


def order_status(spark: SparkSession, folder: str) -> DataFrame:
    """Current lifecycle state per order from all of its events."""
    return _life(spark, folder).status


def order_book(spark: SparkSession, folder: str) -> DataFrame:
    """Final state of every order: status, money paid, refunded and due, and quantities."""
    return _life(spark, folder).book
