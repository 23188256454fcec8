"""Lenient parsing of landed text columns.

Feeds arrive as text. Each helper turns one text column into a typed column and
yields NULL, never an error, when the text does not have the expected shape.
The shape is checked with a regular expression before casting, so Spark's more
forgiving casts ('+3' to 3, '1e3' to 1000) do not let odd text through.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
INT_SHAPE = r"^-?[0-9]+$"
PLAIN_DECIMAL_SHAPE = r"^([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


WHITE_SPACE = " \t\n\r\f\x0b"


def clean_text(c: str | Column) -> Column:
    """Trim surrounding white space; text that is then empty becomes NULL."""
    trimmed = F.btrim(col_of(c), F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.lit(None).cast("string")).otherwise(trimmed)


def parse_date(c: str | Column) -> Column:
    """A yyyy-MM-dd date, or NULL for any other text or an impossible day."""
    t = clean_text(c)
    return F.when(t.rlike(DATE_SHAPE), F.try_to_date(t, "yyyy-MM-dd"))


def parse_int(c: str | Column) -> Column:
    """An optional minus sign and digits within 32-bit range, else NULL."""
    t = clean_text(c)
    return F.when(t.rlike(INT_SHAPE), t.try_cast("int"))


def parse_decimal(c: str | Column, scale: int = 4, precision: int = 18) -> Column:
    """Plain digits with at most one point, rounded half up to `scale` places."""
    t = clean_text(c)
    return F.when(t.rlike(PLAIN_DECIMAL_SHAPE), t.try_cast(f"decimal({precision},{scale})"))
