"""Data tests. Each returns the offending rows, so an empty result is a pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import MONEY, money


def _key_text(cols: Sequence[str]):
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in cols])


def check_unique(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values (single or composite) that occur more than once, with their count."""
    g = table.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
    return g.where(F.col("occurrences") > 1).select(_key_text(keys).alias("key_value"), "occurrences")


def check_not_null_and_values(
    table: DataFrame,
    row_key: Sequence[str],
    required: Sequence[str] = (),
    allowed: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """One row per offending (row, column): a missing required value or a value outside its domain."""
    checks = []
    for c in required:
        checks.append(F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("column_name"), F.lit("missing").alias("problem"))))
    for c, values in (allowed or {}).items():
        checks.append(
            F.when(
                F.col(c).isNotNull() & ~F.col(c).isin(*values),
                F.struct(F.lit(c).alias("column_name"), F.lit("not allowed").alias("problem")),
            )
        )
    if not checks:
        return table.sparkSession.createDataFrame([], "row_key string, column_name string, problem string")
    exploded = table.select(_key_text(row_key).alias("row_key"), F.explode(F.array(*checks)).alias("_c"))
    return exploded.where(F.col("_c").isNotNull()).select("row_key", "_c.column_name", "_c.problem")


def violations(required: Sequence[str] = (), allowed: Mapping[str, Sequence[str]] | None = None) -> Column:
    """The number of rows that miss a required value or hold one outside its domain.

    An aggregate that `DataFrame.observe` can count while a table is written, without a second scan.
    """
    bad = F.lit(False)
    for c in required:
        bad = bad | F.col(c).isNull()
    for c, values in (allowed or {}).items():
        bad = bad | F.coalesce(~F.col(c).isin(*values), F.lit(False))
    return F.count_if(bad)


def check_relationships(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row."""
    keys = parent.select(F.col(parent_col).alias("_pk")).distinct()
    rows = child.where(F.col(child_col).isNotNull())
    return rows.join(keys, rows[child_col] == keys["_pk"], "left_anti").select(F.col(child_col).alias("child_key"))


def check_order_totals(orders: DataFrame, lines: DataFrame, tolerance: str = "0.005") -> DataFrame:
    """Headers whose subtotal or tax differs from the sums of their lines."""
    sums = lines.groupBy("order_id").agg(
        F.sum(money("unit_price") * F.col("qty")).cast(MONEY).alias("line_subtotal"),
        F.sum("line_tax").cast(MONEY).alias("line_tax"),
    )
    j = orders.select("order_id", "subtotal", "tax_total").join(sums, "order_id", "left").select(
        "order_id", "subtotal",
        F.coalesce("line_subtotal", F.lit(0)).cast(MONEY).alias("line_subtotal"),
        "tax_total",
        F.coalesce("line_tax", F.lit(0)).cast(MONEY).alias("line_tax"),
    )
    tol = F.lit(tolerance).cast(MONEY)
    return j.where(
        (F.abs(F.col("subtotal") - F.col("line_subtotal")) > tol) | (F.abs(F.col("tax_total") - F.col("line_tax")) > tol)
    )
