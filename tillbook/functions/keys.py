"""Dense, repeatable numbering without funnelling rows through one task.

`row_number()` over an unpartitioned window sends every row to a single task.
Here the rows are range-partitioned on the ordering columns instead, each
partition counts its rows, a running total over those counts (one row per
partition) gives each partition its first number, and every row adds its
position within its partition. The counts table has exactly one row per
partition, so broadcasting it is bounded by the partition count.

The partitioned, position-tagged rows are materialized once before they are
counted and numbered: two separate evaluations of a range repartition need
not agree on partition boundaries, and counts from one evaluation must never
be combined with positions from another.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_POS_BITS = 33  # monotonically_increasing_id keeps the in-partition position in the low 33 bits


def materialize(df: DataFrame, by: str | None = None, partitions: int | None = None) -> DataFrame:
    """Compute `df` once and return a DataFrame that reads the stored result.

    With a checkpoint folder configured (spark.checkpoint.dir) the rows are
    written there as a Parquet table and read back: that cuts lineage, lets
    later plans prune columns and size joins from file statistics, and
    survives executor loss. Unlike `checkpoint()`, the rows are computed only
    once. Without a checkpoint folder they are persisted to memory and disk.

    `by` names a column by which the rows are stored in buckets, so that later joins and groupings on it
    leave them where they are. `df` has to come from `place_by`, or a join or grouping on that column. There are
    `partitions` buckets, or as many as the session's shuffles have partitions.
    """
    spark = df.sparkSession
    root = spark.sparkContext.getCheckpointDir()
    if root:
        name = uuid.uuid4().hex
        path = posixpath.join(root, "tables", name)
        writer = df.write.option("compression", "zstd")
        if by is None:
            writer.parquet(path)
            return spark.read.parquet(path)
        # Only a table of the catalog can have buckets. Once it is open, the entry can go; the files stay.
        table = f"stored_{name}"
        with _joins_in_place(spark):
            writer.format("parquet").bucketBy(_partitions(df, partitions), by).sortBy(by).option("path", path).saveAsTable(table)
        stored = spark.table(table)
        spark.sql(f"DROP TABLE {table}")
        return stored
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


@contextmanager
def _joins_in_place(spark: SparkSession) -> Iterator[None]:
    """Let joins on several columns use rows that both sides have placed by one of them."""
    setting = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def place_by(df: DataFrame, key: str | Column, partitions: int | None = None) -> DataFrame:
    """Move rows of equal `key` to one partition, as `materialize` stores them."""
    return df.repartition(_partitions(df, partitions), key)


def partitions_for(df: DataFrame, rows: int) -> int:
    """As many partitions as the session's shuffles have, or more where they would hold over `rows` rows each."""
    return max(_partitions(df, None), -(-df.count() // rows))


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "row_id",
    start: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add `name` numbering the rows start, start+1, ... in `order`.

    Rows that tie on every ordering column get consecutive numbers in an
    unspecified order among themselves.
    """
    n = _partitions(df, partitions)
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ordered.withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_part", F.shiftright("_mid", _POS_BITS)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1))
    )
    tagged = materialize(tagged)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (
            F.coalesce(
                F.sum("_n").over(
                    Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            )
        ).alias("_offset"),
    )
    out = tagged.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + F.col("_pos") + F.lit(start)).cast("bigint")
    )
    return out.drop("_mid", "_part", "_pos", "_offset")


def number_once(
    df: DataFrame, key: str, order: Sequence[Column], name: str, last: int = 0, known: DataFrame | None = None
) -> DataFrame:
    """Number rows in `order`, on from `last`; rows whose `key` has a number in `known` (key, name) keep it.

    New rows then go on from the highest known number, so a second run repeats no number and changes none.
    """
    if known is None:
        return number_rows(df, order, name, start=last + 1)
    last = max(last, known.agg(F.coalesce(F.max(name), F.lit(0))).first()[0])
    new = number_rows(df.join(known, key, "left_anti"), order, name, start=last + 1)
    return df.join(known.select(key, name), key).unionByName(new)


def rank_keys(
    df: DataFrame,
    key: str,
    name: str,
    base: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Map each distinct non-NULL `key` to base + its dense rank (1-based) in ascending order.

    Returns one row per distinct key: (key, name). Ascending string order is
    Spark's binary (code-point) order.
    """
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    return number_rows(keys, [F.col(key).asc()], name, start=base + 1, partitions=partitions)


def keep_keys(known: DataFrame | None, df: DataFrame, key: str, name: str, base: int = 0) -> DataFrame:
    """Map each distinct non-NULL `key` of `df` to its number in `known` (key, name), and new ones to the next free numbers.

    New keys are ranked in ascending order and numbered on from the highest known number, so that a key
    never changes its number and none is given twice, however often the job runs. Returns (key, name).
    """
    if known is None:
        return rank_keys(df, key, name, base=base)
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    last = known.agg(F.max(name)).first()[0]
    new = rank_keys(keys.join(known, key, "left_anti"), key, name, base=base if last is None else last)
    return keys.join(known.select(key, name), key).unionByName(new)


def document_number(prefix: str, when: Column, number: Column) -> Column:
    """PREFIX-yyyy-000123; numbers above 999999 keep all their digits."""
    return F.concat(F.lit(prefix + "-"), F.year(when).cast("string"), F.lit("-"), F.format_string("%06d", number))
