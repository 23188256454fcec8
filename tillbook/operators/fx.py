"""Exchange rates: merging the daily feed, inverse rates and as-of lookups.

An as-of lookup ("the latest rate on or before a date") is not a Spark join
type. The lookups here run on the distinct (from, to, date) requests, which
are bounded by currency pairs times calendar days no matter how many orders
or payments ask, and the answers are joined back to the facts by equality.
Inside the lookup, requests and rates of one pair are merged into a single
date-ordered timeline and `last(rate, ignorenulls)` carries the latest rate
forward, so no request is compared with every earlier rate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import INVERSE_RATE, RATE, invert_rate

RATE_KEY = ["from_currency", "to_currency", "rate_date"]


def valid_feed_rates(staged_feed: DataFrame) -> DataFrame:
    """One rate per (from, to, date) from staged feed rows with every field present.

    Among repeats of a key, the latest loaded_at wins, then the higher rate.
    A zero rate is a valid value and is kept.
    """
    valid = staged_feed.where(
        F.col("from_currency").isNotNull()
        & F.col("to_currency").isNotNull()
        & F.col("rate_date").isNotNull()
        & F.col("rate").isNotNull()
    )
    return valid.groupBy(*RATE_KEY).agg(
        F.max_by("rate", F.struct("loaded_at", "rate")).cast(RATE).alias("rate")
    )


def fx_feed_upsert(rates: DataFrame, staged_feed: DataFrame) -> DataFrame:
    """Stored rates merged with the feed: the feed wins on a shared key.

    An empty or all-invalid feed returns the stored rates unchanged.
    """
    feed = valid_feed_rates(staged_feed).withColumn("_src", F.lit(0))
    stored = rates.select(*RATE_KEY, F.col("rate").cast(RATE).alias("rate")).withColumn(
        "_src", F.lit(1)
    )
    both = feed.unionByName(stored)
    return both.groupBy(*RATE_KEY).agg(
        F.min_by("rate", "_src").cast(RATE).alias("rate")
    )


def insert_missing_fx_rates(rates: DataFrame, staged_feed: DataFrame) -> DataFrame:
    """Stored rates unchanged plus feed rates for keys the store lacks."""
    feed = valid_feed_rates(staged_feed)
    stored = rates.select(*RATE_KEY, F.col("rate").cast(RATE).alias("rate"))
    new = feed.join(stored.select(*RATE_KEY).distinct(), RATE_KEY, "left_anti")
    return stored.unionByName(new)


def fx_rate_table(merged: DataFrame) -> DataFrame:
    """Every rate as a direct row (priority 0) and as its inverse (priority 1)."""
    direct = merged.select(
        "from_currency",
        "to_currency",
        "rate_date",
        F.col("rate").cast(INVERSE_RATE).alias("rate"),
        F.lit(0).alias("rate_priority"),
    )
    inverse = merged.select(
        F.col("to_currency").alias("from_currency"),
        F.col("from_currency").alias("to_currency"),
        "rate_date",
        invert_rate("rate").alias("rate"),
        F.lit(1).alias("rate_priority"),
    )
    return direct.unionByName(inverse)


def _latest_on_or_before(requests: DataFrame, rates: DataFrame) -> DataFrame:
    """For each distinct (from, to, on_date) request, the latest rate dated on or before it.

    `rates` has (from_currency, to_currency, rate_date, rate). Returns
    (from_currency, to_currency, on_date, rate, found).
    """
    timeline = requests.select(
        "from_currency",
        "to_currency",
        F.col("on_date").alias("d"),
        F.lit(None).cast(INVERSE_RATE).alias("rate"),
        F.lit(False).alias("has_rate"),
        F.lit(1).alias("kind"),
    ).unionByName(
        rates.select(
            "from_currency",
            "to_currency",
            F.col("rate_date").alias("d"),
            F.col("rate").cast(INVERSE_RATE).alias("rate"),
            F.lit(True).alias("has_rate"),
            F.lit(0).alias("kind"),
        )
    )
    w = (
        Window.partitionBy("from_currency", "to_currency")
        .orderBy("d", "kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carried = timeline.select(
        "from_currency",
        "to_currency",
        "d",
        "kind",
        F.last(F.when(F.col("has_rate"), F.struct("rate")), ignorenulls=True)
        .over(w)
        .alias("latest"),
    )
    return carried.where(F.col("kind") == 1).select(
        "from_currency",
        "to_currency",
        F.col("d").alias("on_date"),
        F.col("latest.rate").alias("rate"),
        F.col("latest").isNotNull().alias("found"),
    )


def asof_rates(requests: DataFrame, merged: DataFrame) -> DataFrame:
    """Rate from one currency to another as of a date, direct quotes first.

    `requests` has (from_currency, to_currency, on_date), ideally distinct.
    Rule: the same currency is 1; else the latest direct quote from->to on or
    before the date; else the latest quote to->from on or before it, inverted
    to 10 places; else 1 with rate_missing true. A later rate never applies.
    A zero reverse quote cannot be inverted and counts as no quote.
    Returns (from_currency, to_currency, on_date, rate decimal(19,10), rate_missing).
    """
    req = requests.select("from_currency", "to_currency", "on_date").distinct()
    cross = req.where(F.col("from_currency") != F.col("to_currency"))
    direct = _latest_on_or_before(cross, merged).select(
        "from_currency", "to_currency", "on_date",
        F.col("rate").alias("direct_rate"), F.col("found").alias("direct_found"),
    )
    flipped = cross.select(
        F.col("to_currency").alias("from_currency"),
        F.col("from_currency").alias("to_currency"),
        "on_date",
    )
    inverse = _latest_on_or_before(flipped, merged).select(
        F.col("to_currency").alias("from_currency"),
        F.col("from_currency").alias("to_currency"),
        "on_date",
        invert_rate("rate").alias("inverse_rate"),
        F.col("found").alias("inverse_found"),
    )
    keys = ["from_currency", "to_currency", "on_date"]
    looked = req.join(direct, keys, "left").join(inverse, keys, "left")
    same = F.col("from_currency") == F.col("to_currency")
    rate = (
        F.when(same, F.lit(1))
        .when(F.col("direct_found"), F.col("direct_rate"))
        .when(F.col("inverse_found") & F.col("inverse_rate").isNotNull(), F.col("inverse_rate"))
        .otherwise(F.lit(1))
        .cast(INVERSE_RATE)
    )
    usable_inverse = F.coalesce(F.col("inverse_found") & F.col("inverse_rate").isNotNull(), F.lit(False))
    missing = ~same & ~F.coalesce(F.col("direct_found"), F.lit(False)) & ~usable_inverse
    return looked.select(*keys, rate.alias("rate"), missing.alias("rate_missing"))


def usd_rates(requests: DataFrame, merged: DataFrame, currency: str = "currency_code",
              on: str = "order_date") -> DataFrame:
    """USD rate per distinct (currency, date) of `requests`.

    Returns (currency, on, usd_rate, rate_missing), one row per distinct pair.
    """
    req = requests.select(
        F.col(currency).alias("from_currency"),
        F.lit("USD").alias("to_currency"),
        F.col(on).alias("on_date"),
    ).where(F.col("from_currency").isNotNull() & F.col("on_date").isNotNull())
    found = asof_rates(req, merged)
    return found.select(
        F.col("from_currency").alias(currency),
        F.col("on_date").alias(on),
        F.col("rate").alias("usd_rate"),
        "rate_missing",
    )
