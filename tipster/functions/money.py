"""Exact decimal arithmetic for prices, charges and payouts.

Amounts are never held as doubles.  A price is a product of an integer or
decimal quantity and a decimal rate, divided once by an integer unit size;
the division is carried at a scale far beyond the nine places kept, so the
half-up rounding to nine places is exact for the unit sizes used here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE = "decimal(38,9)"
CENTS = "decimal(18,2)"
SHARE = "decimal(13,12)"


def dec(c: Column, precision: int = 38, scale: int = 9) -> Column:
    return c.cast(f"decimal({precision},{scale})")


def exact_ratio(numerator: Column, denominator: int | Column) -> Column:
    """numerator / denominator rounded half-up to 9 places.

    The numerator is held as decimal(38,16) (22 integer digits) and the
    integer denominator as decimal(20,0); Spark then keeps 16 decimal places
    in the quotient, whatever the inputs' own precision, before the final
    rounding to 9.
    """
    den = denominator if isinstance(denominator, Column) else F.lit(denominator)
    return F.round(numerator.cast("decimal(38,16)") / den.cast("decimal(20,0)"), 9).cast(PRICE)


def round9(c: Column) -> Column:
    return F.round(c, 9).cast(PRICE)


def ceil_cents(c: Column) -> Column:
    """Round a non-negative amount up to the next cent; exact cents stay."""
    return F.ceil(c, 2).cast(CENTS)


def round_cents(c: Column) -> Column:
    """Round to the cent, half away from zero."""
    return F.round(c, 2).cast(CENTS)
