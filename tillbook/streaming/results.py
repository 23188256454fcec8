"""What streams hand on: the new state of each key that a micro-batch has changed.

What a stream must remember lies in Spark's state store, under the query's
checkpoint. A batch appends one row per changed key, with the batch's number; readers take each key's newest row. A
batch that is replayed after a stop appends the same rows again, which changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def append_states(rows: DataFrame, path: str, batch_id: int) -> None:
    """Append the new states that batch `batch_id` has made."""
    rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)


def newest_states(spark: SparkSession, path: str, key: str) -> DataFrame:
    """The newest row of each `key`."""
    rows = spark.read.parquet(path)
    newest = F.max_by(F.struct(*[c for c in rows.columns if c != "batch_id"]), "batch_id")
    return rows.groupBy(key).agg(newest.alias("_newest")).select("_newest.*")
