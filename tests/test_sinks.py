"""Published dates: a run replaces its own, and those that it clears, and no others."""

from __future__ import annotations

import datetime as dt
import tempfile

from tillbook.functions.keys import keep_keys
from tillbook.operators.quality import violations
from tillbook.sources.sinks import publish_dates, read_dates, write_counted

DAYS = [dt.date(2025, 1, n) for n in range(5)[1:]]


def test_runs_replace_dates_up_to_their_end(spark):
    path = tempfile.mkdtemp(prefix="dates-") + "/table"
    assert read_dates(spark, path, "d") is None

    def publish(rows, **options):
        publish_dates(spark.createDataFrame(rows, "d date, v long"), path, "d", **options)
        return {(r.d.day, r.v) for r in read_dates(spark, path, "d").collect()}

    assert publish([(DAYS[0], 1), (DAYS[1], 2), (DAYS[2], 3)], until=DAYS[2]) == {(1, 1), (2, 2), (3, 3)}
    assert publish([(DAYS[0], 10)], until=DAYS[1]) == {(1, 10), (3, 3)}  # day 2 is empty now, day 3 stays
    assert publish([(DAYS[3], 4)]) == {(1, 10), (3, 3), (4, 4)}
    emptied = spark.createDataFrame([(DAYS[0],)], "d date")
    for _ in range(2):  # the same run again changes nothing
        assert publish([(DAYS[3], 5)], dates=emptied, run=9) == {(3, 3), (4, 5)}


def test_known_keys_keep_their_numbers(spark):
    known = spark.createDataFrame([("b", 7), ("gone", 9)], "k string, n long")
    keys = spark.createDataFrame([("c",), ("a",), ("b",), (None,), ("a",)], "k string")
    assert dict(map(tuple, keep_keys(known, keys, "k", "n", base=100).collect())) == {"b": 7, "a": 10, "c": 11}
    assert dict(map(tuple, keep_keys(known.limit(0), keys, "k", "n", base=100).collect())) == {"a": 101, "b": 102, "c": 103}


def test_planted_violations_are_counted_while_writing(spark):
    path = tempfile.mkdtemp(prefix="counted-")
    table = spark.createDataFrame([(1, "A"), (None, "A"), (3, "x"), (None, "x"), (5, None)], "k long, kind string")
    rules = violations(required=["k"], allowed={"kind": ["A"]})
    assert write_counted(table, path + "/a", bad=rules) == {"rows": 5, "bad": 3}
    assert write_counted(table.limit(0), path + "/b", bad=rules) == {"rows": 0, "bad": 0}
    assert spark.read.parquet(path + "/a").count() == 5
