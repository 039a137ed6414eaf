"""Exact decimal arithmetic: every result is rounded once, half away from zero (HALF_UP)."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, try_divide, try_mod

MONEY_TYPE = "decimal(20,2)"
LINE_MONEY_TYPE = "decimal(30,2)"


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return F.sum(amount).cast(MONEY_TYPE)


def line_total() -> Column:
    """Return quantity times price for a line item, or null if either is null."""
    return col("quantity") * col("price")


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def mean(amount: Column, count: Column) -> Column:
    """Return `amount / count` rounded to the cent, or null if the count is 0.

    `round(avg(x), 2)` would round twice, because `avg` keeps only six decimal places. This division
    keeps twenty, enough to avoid crossing a half-cent boundary at any row count.
    """
    return try_divide(amount.cast(MONEY_TYPE), count.cast("bigint")).cast(MONEY_TYPE)


def floor_mean(amount: Column, count: Column) -> Column:
    """Return `amount / count` floored to the cent.

    A whole-cent amount exceeds this value if and only if it exceeds the exact mean.
    """
    return floor(try_divide(amount.cast(MONEY_TYPE), count.cast("bigint")), 2).cast(
        MONEY_TYPE
    )


def ratio(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """Divide two integers or decimals of any size, returning null if the denominator is 0.

    Spark keeps as few as six decimal places when dividing high-precision decimals. Subtracting the
    remainder first truncates the quotient to `scale + 1` places, so the last digit alone determines
    the rounding.
    """
    scaled = numerator * lit(Decimal(10 ** (scale + 1)))
    truncated = try_divide(scaled - try_mod(scaled, denominator), denominator)
    return (truncated * lit(Decimal(1).scaleb(-scale - 1))).cast(f"decimal(20,{scale})")


def percent(part: Column, whole: Column) -> Column:
    """Return `100 * part / whole` to two decimal places, or null if `whole` is 0."""
    return ratio(part * lit(Decimal(100)), whole)


def revenue_uplift(
    lift: Decimal, base_count: Column, amount: Column, count: Column
) -> Column:
    """Compute revenue from `lift * base_count` extra units at the unrounded `amount / count`."""
    return ratio(lit(lift) * base_count * amount, count)
