"""Running totals are the same whether a key's rows share a task or are spread over buckets."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillbook.functions.windows import in_buckets, running_total_before


@pytest.mark.parametrize("rows", [1, 5, 50_000])
def test_running_total_before(spark, rows):
    sizes = {"a": 12, "b": 3, "c": 1}
    df = spark.createDataFrame([(k, i // 4, i, i + 1) for k, n in sizes.items() for i in range(n)], "k string, day int, i int, qty int")
    out = running_total_before(df, ["k"], [F.col("i")], F.col("day"), "qty", "before", rows=rows)
    assert {(r.k, r.i): r.before for r in out.collect()} == {(k, i): i * (i + 1) // 2 for k, n in sizes.items() for i in range(n)}


def test_only_large_keys_are_spread(spark):
    df = spark.createDataFrame([("a", i) for i in range(6)] + [("b", 1), ("b", 2)], "k string, day int")
    spread = in_buckets(df, ["k"], F.col("day"), "bucket", rows=5)
    assert {(r.k, r.bucket) for r in spread.collect()} == {("a", i) for i in range(6)} | {("b", None)}
