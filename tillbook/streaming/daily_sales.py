"""Keep the daily sales summary current as order feed files land.

The stream keeps each order's lines in Spark's state store. A micro-batch gets the orders that it has changed, with all
of their lines, and imports them twice: as they were before the batch, and as they are now. The
difference is what the batch changes in the summary. It is added to a ledger of changes by month, and the dates that it
touches are summed up again from there and published, a date left without orders as empty.

The work of a batch thus depends on the orders in it and on the dates that they touch. A batch that is replayed after a stop adds the same
changes under the same number, and they count once.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.keys import materialize
from tillbook.operators import reports
from tillbook.plans.facts import OrderFacts
from tillbook.sources.sinks import publish_dates, read_dates
from tillbook.sources.staging import stage_order_feed
from tillbook.sources.tables import Tables
from tillbook.streaming.order_feed import read_feed_stream

SUMMARY_PART = "summary_date"
MEASURES = ["orders", "qty", "gross", "share", "cost"]


def orders_with_lines(feed: DataFrame) -> DataFrame:
    """Of a stream of raw lines, each changed order with all of its staged lines and whether each one is new."""
    staged = stage_order_feed(feed, with_row_id=False).where(F.col("external_order_ref").isNotNull())
    # The time of a batch is stored with its offsets, so a replayed batch has the same.
    timed = staged.withColumn("batch_time", F.current_timestamp())
    orders = timed.groupBy("external_order_ref").agg(F.collect_list(F.struct(*timed.columns)).alias("lines"))
    return orders.select(F.explode("lines").alias("line"), F.current_timestamp().alias("now")).select(
        "line.*", (F.col("line.batch_time") == F.col("now")).alias("is_new")
    ).drop("batch_time")


def changes(lines: DataFrame, tables: Tables, as_of: dt.date) -> DataFrame:
    """What the new lines change: each order's parts of the summary as it is now, less those from before."""
    signs = F.when(F.col("is_new"), F.array(F.lit("+"))).otherwise(F.array(F.lit("+"), F.lit("-")))
    twice = lines.withColumn("sign", F.explode(signs)).withColumn(
        "external_order_ref", F.concat("sign", "external_order_ref")
    ).drop("sign", "is_new")
    facts = OrderFacts(tables, as_of, staged_lines=twice)
    parts = reports.daily_sales_parts(facts.orders, facts.order_lines).withColumn("orders", F.lit(1).cast("long"))
    sign = F.when(F.col("external_order_ref").startswith("+"), 1).otherwise(-1)
    signed = parts.select(
        F.expr("substring(external_order_ref, 2)").alias("external_order_ref"), *reports.SALES_KEYS,
        *[(F.col(c) * sign).cast(parts.schema[c].dataType).alias(c) for c in MEASURES],
    )
    total = signed.groupBy("external_order_ref", *reports.SALES_KEYS).agg(
        *[F.sum(c).cast(parts.schema[c].dataType).alias(c) for c in MEASURES]
    )
    return total.where(" or ".join(f"{c} != 0" for c in MEASURES))


def start_daily_sales(
    spark: SparkSession,
    source: str,
    tables: Tables,
    work_dir: str,
    as_of: dt.date,
    max_files_per_trigger: int | None = None,
):
    """Start the incremental summary query; the summary is written to <work_dir>/daily_sales."""
    ledger = posixpath.join(work_dir, "changes")

    def process(batch: DataFrame, batch_id: int) -> None:
        made = materialize(changes(batch, tables, as_of))
        month = F.date_format(SUMMARY_PART, "yyyy-MM")
        numbered = made.withColumn("batch_id", F.lit(batch_id).cast("long")).withColumn("month", month)
        numbered.repartition("month").write.mode("append").partitionBy("month").parquet(ledger)
        dates = made.select(SUMMARY_PART).distinct()
        months = [r[0] for r in dates.select(month).distinct().collect()]
        if not months:
            return
        stored = batch.sparkSession.read.schema(numbered.schema).parquet(ledger).where(F.col("month").isin(months))
        touched = stored.join(dates, SUMMARY_PART, "left_semi").distinct()
        publish_dates(summary(touched), posixpath.join(work_dir, "daily_sales"), SUMMARY_PART, dates=dates, run=batch_id)

    writer = (
        orders_with_lines(read_feed_stream(spark, source, max_files_per_trigger))
        .writeStream.outputMode("update").foreachBatch(process)
        .option("checkpointLocation", posixpath.join(work_dir, "checkpoint"))
        .trigger(availableNow=True)
    )
    return writer.start()


def summary(parts: DataFrame) -> DataFrame:
    """The daily summary from changes; groups that no order is left in are gone."""
    left = parts.groupBy(*reports.SALES_KEYS).agg(*[F.sum(c).alias(c) for c in MEASURES]).where("orders > 0")
    return reports.daily_sales_columns(left)


def read_summary(spark: SparkSession, work_dir: str) -> DataFrame:
    """The summary after all batches so far."""
    return read_dates(spark, posixpath.join(work_dir, "daily_sales"), SUMMARY_PART)
