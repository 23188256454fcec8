"""Joins of wide rows with keys that only a few of them have, without moving the others.

Once neither side of a join is small, Spark moves both of them whole. Here a table of bits, one for each hash of a
key, tells for nearly every row without a match that it has none. The table has at most `_WORDS` rows of
64 bits, however many keys there are, so it can always be broadcast. With very many keys more rows are moved
than have a match; the result is the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.keys import materialize

_WORDS = 1 << 20


def likely_matches(rows: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """All `rows` whose columns `on` are equal to those of a row of `keys` (null equals null), and few others.

    The columns need the same types on both sides. An exact join has to follow.
    """
    return _by_bits(rows, keys, on, "left_semi")


def drop_matches(rows: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """The `rows` whose columns `on` are not equal to those of any row of `keys`; rows with a null there stay.

    `rows` is read twice and has to be the same each time.
    """
    keys = materialize(keys.select(on))
    others = _by_bits(rows, keys, on, "left_anti")
    return others.union(likely_matches(rows, keys, on).join(keys, on, "left_anti").select(rows.columns))


def _by_bits(rows: DataFrame, keys: DataFrame, on: list[str], how: str) -> DataFrame:
    def place(table: DataFrame) -> tuple[Column, Column]:
        at = F.pmod(F.xxhash64(*(table[c] for c in on)), F.lit(64 * _WORDS))
        return F.shiftright(at, 6), at.bitwiseAND(63).cast("int")

    word, bit = place(keys)
    bits = keys.select(word.alias("word"), bit.alias("bit")).groupBy("word").agg(
        F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")
    )
    word, bit = place(rows)
    return rows.join(F.broadcast(bits), (word == bits["word"]) & (F.getbit(bits["bits"], bit) == 1), how)
