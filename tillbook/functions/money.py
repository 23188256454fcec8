"""Exact decimal money arithmetic.

Money is decimal(18,4), exchange rates decimal(18,8) as stored and
decimal(19,10) once inverted. Spark's `round` on decimals rounds half up
(away from zero), which is the rule used throughout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.text import col_of

MONEY = "decimal(18,4)"
RATE = "decimal(18,8)"
INVERSE_RATE = "decimal(19,10)"
TAX_RATE = "decimal(6,4)"
POINTS_RATE = "decimal(18,6)"


def money(c: str | Column) -> Column:
    """Cast to decimal(18,4)."""
    return col_of(c).cast(MONEY)


def round_money(c: str | Column, places: int = 4) -> Column:
    """Round half up to `places` and store as money."""
    return F.round(col_of(c), places).cast(MONEY)


def prorate(amount: str | Column, part: str | Column, whole: str | Column) -> Column:
    """round(amount * part / whole, 4) half up, 0 when whole is 0 or NULL.

    The product is cast to decimal(28,8) before dividing so that Spark keeps
    fourteen places in the quotient; dividing the wider default type would
    keep only six and round twice.
    """
    num = (money(amount) * money(part)).cast("decimal(28,8)")
    den = money(whole)
    return F.when((den.isNull()) | (den == 0), F.lit(0).cast(MONEY)).otherwise(
        F.round(num / den, 4).cast(MONEY)
    )


def invert_rate(rate: str | Column) -> Column:
    """1 / rate rounded half up to 10 places; NULL for a zero rate."""
    r = col_of(rate).cast(RATE)
    return F.when(r == 0, F.lit(None).cast(INVERSE_RATE)).otherwise(
        F.round(F.lit(1).cast("decimal(20,0)") / r, 10).cast(INVERSE_RATE)
    )
