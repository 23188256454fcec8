"""The order import chain, composed once and shared by every downstream job.

`OrderFacts` holds the chain's DataFrames. The tables that later steps read
several times (validated lines, accepted headers with ids, the line fact and
the order fact) are written once to the session's checkpoint folder (or persisted when
none is set): each is computed once, its lineage is cut, and a lost executor
recomputes from the written files rather than from the raw feed.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.keys import materialize, partitions_for, place_by
from tillbook.operators import fx, orders, promotions
from tillbook.sources.staging import stage_fx_feed, stage_order_feed
from tillbook.sources.tables import Tables

# Business date used when a job is run without one: the day after the
# period the landed data covers.
DEFAULT_AS_OF = dt.date(2026, 1, 1)

# Feed lines that one task sorts and joins at a time, at most on average; tables stored by order get more buckets beyond.
LINES_PER_PARTITION = 250_000


@dataclass
class OrderFacts:
    tables: Tables
    as_of: dt.date = DEFAULT_AS_OF
    with_row_ids: bool = False
    keep: bool = True
    staged_lines: DataFrame | None = None  # import these instead of the landed feed
    known_ids: DataFrame | None = None  # orders that have an id already

    def _keep(self, df: DataFrame, by: str) -> DataFrame:
        return materialize(df, by, self.partitions) if self.keep else df

    @cached_property
    def partitions(self) -> int | None:
        """Buckets of the stored tables. They grow with the feed, so that the memory of one task does not."""
        return partitions_for(self.tables.order_feed, LINES_PER_PARTITION) if self.staged_lines is None else None

    @cached_property
    def staged(self) -> DataFrame:
        if self.staged_lines is not None:
            return self.staged_lines
        return stage_order_feed(self.tables.order_feed, with_row_id=self.with_row_ids)

    @cached_property
    def validated(self) -> DataFrame:
        """All lines with their first failure, stored by order reference."""
        customers, products = self.tables.customer_master, self.tables.product_master
        if self.staged_lines is not None or self.with_row_ids or not self.keep:
            checked = orders.validate_order_lines(self.staged, customers, products)
            return self._keep(place_by(checked, "external_order_ref", self.partitions), "external_order_ref") if self.keep else checked
        checked = orders.validate_order_feed(self.tables.order_feed, customers, products, self.partitions)
        return self._keep(checked, "external_order_ref")

    @cached_property
    def accepted(self) -> DataFrame:
        return orders.accept_order_refs(self.validated, self.as_of)

    @cached_property
    def ids(self) -> DataFrame:
        return orders.assign_order_ids(self.accepted, self.known_ids)

    @cached_property
    def headers(self) -> DataFrame:
        """Accepted orders with ids and the customer's country."""
        cust = self.tables.customer_master.select(
            "customer_id", F.col("country_code").alias("customer_country")
        )
        country = self.accepted.select("external_order_ref", "customer_id").join(cust, "customer_id").drop("customer_id")
        numbered = self.accepted.join(self.ids, "external_order_ref").join(country, "external_order_ref", "left")
        return self._keep(numbered, "external_order_ref")

    @cached_property
    def merged_rates(self) -> DataFrame:
        return fx.fx_feed_upsert(self.tables.fx_rates, stage_fx_feed(self.tables.fx_feed))

    @cached_property
    def usd_rates(self) -> DataFrame:
        """(currency_code, order_date, usd_rate, rate_missing) for accepted orders."""
        return fx.usd_rates(self.headers, self.merged_rates)

    @cached_property
    def order_usd_rates(self) -> DataFrame:
        return self.headers.select("order_id", "currency_code", "order_date").join(
            self.usd_rates, ["currency_code", "order_date"], "left"
        )

    @cached_property
    def usd_by_order(self) -> DataFrame:
        """What `order_usd_rates` has for the orders in the fact, stored by order as they are. There is one rate a currency and day."""
        return self.orders.select("order_id", "currency_code", "order_date").join(
            F.broadcast(self.usd_rates), ["currency_code", "order_date"], "left"
        )

    @cached_property
    def rates_from_usd(self) -> DataFrame:
        req = self.headers.select(
            F.lit("USD").alias("from_currency"),
            F.col("currency_code").alias("to_currency"),
            F.col("order_date").alias("on_date"),
        )
        found = fx.asof_rates(req, self.merged_rates)
        return found.select(
            F.col("to_currency").alias("currency_code"),
            F.col("on_date").alias("order_date"),
            "rate",
        )

    @cached_property
    def priced(self) -> DataFrame:
        return orders.price_order_lines(
            self.validated, self.headers, self.tables.price_list_items, self.rates_from_usd, self.partitions
        )

    @cached_property
    def lines(self) -> DataFrame:
        made = orders.order_lines(self.priced, ("external_order_ref", "order_id"), place=True, partitions=self.partitions)
        return self._keep(made, "order_id")

    @cached_property
    def promo_checks(self) -> DataFrame:
        return promotions.validate_promotions(self.headers, self.lines, self.tables.promotions)

    @cached_property
    def promo_discounts(self) -> DataFrame:
        return promotions.apply_promotions(self.promo_checks, self.lines, self.tables.promotions)

    @cached_property
    def orders(self) -> DataFrame:
        return self._keep(
            orders.import_orders(self.headers, self.lines, self.promo_discounts), "order_id"
        )

    @cached_property
    def order_lines(self) -> DataFrame:
        """Lines of the orders in the fact (unpriced orders excluded)."""
        return self.lines.join(self.orders.select("order_id", "order_date", "warehouse_id"), "order_id")

    @cached_property
    def rejected_lines(self) -> DataFrame:
        return self.validated.where(F.col("reject_reason").isNotNull())

    @cached_property
    def unpriced(self) -> DataFrame:
        return orders.unpriced_orders(self.headers, self.lines)
