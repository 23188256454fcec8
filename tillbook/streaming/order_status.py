"""Maintain each order's current lifecycle state from the order event stream.

Spark's state store keeps the distinct events of each order, so that repeated deliveries fall away however late they come. A
micro-batch gets the orders that it has changed and hands on what their events come to: converted captured payments, whether a
shipment or cancel was seen, and the latest event time. None of these depends on the events' order, so late events
give the same state as a batch run over all of them. The work per batch depends on the orders in it.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook.functions.money import MONEY, round_money
from tillbook.operators import fx
from tillbook.plans.facts import OrderFacts
from tillbook.streaming.order_feed import StreamHandle
from tillbook.streaming.results import append_states, newest_states

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("external_order_ref", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("payment_status", T.StringType()),
        T.StructField("amount", T.DecimalType(18, 4)),
        T.StructField("currency_code", T.StringType()),
        T.StructField("rma_ref", T.StringType()),
        T.StructField("sku", T.StringType()),
        T.StructField("qty", T.IntegerType()),
        T.StructField("restock", T.BooleanType()),
        T.StructField("reason", T.StringType()),
        T.StructField("carrier", T.StringType()),
        T.StructField("tracking_no", T.StringType()),
    ]
)
# What decides an order's state.
EVENT_COLUMNS = ["event_id", "event_type", "event_at", "payment_status", "amount", "currency_code"]


def event_totals(events: DataFrame, orders: DataFrame, merged_rates: DataFrame) -> DataFrame:
    """What the distinct events of each order come to."""
    hdr = orders.select("external_order_ref", "order_id", F.col("currency_code").alias("order_currency"))
    m = events.join(hdr, "external_order_ref").withColumn("on_date", F.to_date("event_at"))
    counted = (F.col("event_type") == "PAYMENT") & (F.col("payment_status") == "CAPTURED") & F.col("amount").isNotNull()
    req = m.where(counted & F.col("currency_code").isNotNull()).select(
        F.col("currency_code").alias("from_currency"), F.col("order_currency").alias("to_currency"), "on_date"
    )
    rates = fx.asof_rates(req, merged_rates).select(
        F.col("from_currency").alias("currency_code"), F.col("to_currency").alias("order_currency"), "on_date", "rate"
    )
    conv = m.join(rates, ["currency_code", "order_currency", "on_date"], "left")
    amount = F.when(counted, round_money(F.col("amount") * F.coalesce("rate", F.lit(1))))
    return conv.groupBy("order_id").agg(
        F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(28,4)").alias("paid"),
        F.count(amount).alias("payments"),
        F.bool_or(F.col("event_type") == "SHIPMENT").alias("shipment_seen"),
        F.bool_or(F.col("event_type") == "CANCEL").alias("cancel_seen"),
        F.max("event_at").alias("last_event_at"),
    )


def order_states(orders: DataFrame, totals: DataFrame) -> DataFrame:
    """Current state per order: CANCELLED, else COMPLETED, else PAID or CONFIRMED."""
    j = orders.select("order_id", "grand_total").join(totals, "order_id", "left")
    paid = F.coalesce("paid", F.lit(0)).cast(MONEY) >= F.col("grand_total")
    shipped = paid & F.coalesce("shipment_seen", F.lit(False))
    cancelled = F.coalesce("cancel_seen", F.lit(False)) & ~shipped
    status = (
        F.when(cancelled, F.lit("CANCELLED")).when(shipped, F.lit("COMPLETED"))
        .when(paid, F.lit("PAID")).otherwise(F.lit("CONFIRMED"))
    )
    return j.select("order_id", status.alias("status"), "last_event_at")


def start_order_status(spark: SparkSession, source: str, facts: OrderFacts, work_dir: str,
                       max_files_per_trigger: int | None = None) -> StreamHandle:
    """Start the event query; the totals of changed orders land in <work_dir>/totals."""
    path = posixpath.join(work_dir, "totals")
    orders = facts.orders
    rates = facts.merged_rates
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    seen = reader.parquet(source).where("external_order_ref is not null").groupBy("external_order_ref").agg(
        F.collect_set(F.struct(*EVENT_COLUMNS)).alias("events")
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        events = batch.select("external_order_ref", F.explode("events").alias("event")).select("external_order_ref", "event.*")
        append_states(event_totals(events.dropDuplicates(["event_id"]), orders, rates), path, batch_id)

    query = (
        seen.writeStream.outputMode("update").foreachBatch(process)
        .option("checkpointLocation", posixpath.join(work_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    return StreamHandle(query)


def read_status(spark: SparkSession, work_dir: str, facts: OrderFacts) -> DataFrame:
    """The state of each imported order after all events so far."""
    return order_states(facts.orders, newest_states(spark, posixpath.join(work_dir, "totals"), "order_id"))
