"""Window patterns that stay spread across tasks when one key is very hot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# A key with more rows than this is spread over buckets.
ROWS_PER_KEY = 50_000


def in_buckets(df: DataFrame, key: Sequence[str], bucket: Column, name: str, rows: int) -> DataFrame:
    """Add `bucket` as `name` to the rows of keys that have more than `rows` of them, and NULL to all others.

    There is at most one such key for every `rows` rows of `df`, so the list of them is small. Without a key all rows get it.
    """
    if not key:
        return df.withColumn(name, bucket)
    large = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > rows).select(*key, F.lit(True).alias("_large"))
    return df.join(F.broadcast(large), list(key), "left").withColumn(name, F.when(F.col("_large"), bucket)).drop("_large")


def running_total_before(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column],
    bucket: Column,
    value: str,
    name: str,
    rows: int = ROWS_PER_KEY,
) -> DataFrame:
    """Sum of `value` over the earlier rows of the same key, in `order`.

    `bucket` must be a column that is non-decreasing along `order` within a
    key (for example a date that leads the ordering). Totals per
    (key, bucket) are accumulated over the much smaller bucket table, so a
    key holding a large share of rows still spreads over its buckets; only
    the rows of one (key, bucket) share a task. Keys with up to `rows` rows are one bucket each, so their rows are moved once.
    """
    b = in_buckets(df, key, bucket, "_b", rows)
    per_bucket = b.where(F.col("_b").isNotNull()).groupBy(*key, "_b").agg(F.sum(value).alias("_bsum"))
    wb = Window.partitionBy(*key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*key, "_b", F.coalesce(F.sum("_bsum").over(wb), F.lit(0)).alias("_boff"))
    wl = Window.partitionBy(*key, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = b.withColumn("_loc", F.coalesce(F.sum(value).over(wl), F.lit(0)))
    out = local.join(offsets, [*key, "_b"], "left").withColumn(
        name, F.coalesce("_boff", F.lit(0)) + F.col("_loc"))
    return out.drop("_b", "_boff", "_loc")
