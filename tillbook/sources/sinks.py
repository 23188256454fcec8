"""Output writers. They only add files; what a later run replaces is left out when reading."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write `df` as a new table at `path`; an existing table there is an error, never overwritten."""
    w = df.write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)


def write_counted(df: DataFrame, path: str, **counts: Column) -> dict[str, int]:
    """Write `df` as a new table and return its `rows` and other `counts`, taken from the rows on their way."""
    seen = Observation()
    write_table(df.observe(seen, F.count(F.lit(1)).alias("rows"), *[c.alias(name) for name, c in counts.items()]), path)
    return {name: seen.get.get(name, 0) for name in ("rows", *counts)}


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet data at `path`, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def publish_dates(
    df: DataFrame, path: str, date_col: str, until: dt.date | None = None, dates: DataFrame | None = None, run: int | None = None
) -> None:
    """Publish `df` as the new content of its own dates.

    It also empties other dates: those in `dates`, and all up to `until` that were published before. Later dates stay as
    they are. Each run adds its rows and one mark for each date that it replaces; `read_dates` takes a date from the newest run that
    marks it. `run` numbers the runs; publishing one again with the same rows changes nothing. One writer at a time.
    """
    before = read_if_exists(df.sparkSession, path)
    if run is None:
        run = 0 if before is None else before.agg(F.coalesce(F.max("_run"), F.lit(-1))).first()[0] + 1
    marks = df.select(date_col)
    if dates is not None:
        marks = marks.union(dates.select(date_col))
    if before is not None and until is not None:
        marks = marks.union(before.where(F.col(date_col) <= F.lit(until)).select(date_col))
    rows = df.withColumn("_mark", F.lit(False)).unionByName(
        marks.distinct().withColumn("_mark", F.lit(True)), allowMissingColumns=True
    )
    rows.withColumn("_run", F.lit(run).cast("long")).write.mode("append").option("compression", "zstd").parquet(path)


def read_dates(spark: SparkSession, path: str, date_col: str) -> DataFrame | None:
    """The current rows of each published date; None before the first publication. Rows of a date are distinct."""
    rows = read_if_exists(spark, path)
    if rows is None:
        return None
    newest = rows.where("_mark").groupBy(F.col(date_col).alias("_date")).agg(F.max("_run").alias("_newest"))
    current = rows[date_col].eqNullSafe(newest["_date"]) & (rows["_run"] == newest["_newest"])
    return rows.where("not _mark").join(newest, current, "left_semi").drop("_mark", "_run").distinct()
