import math
import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from tests.support import make_df, collect_rows, settings
from tillscope.functions.dates import month_end, from_month_index, to_month_index
from tillscope.functions.money import mean, percent, ratio


def round_half_up(value, places=2):
    magnitude = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return Fraction(magnitude if value >= 0 else -magnitude, 10**places)


def rounding_boundary_pairs(places):
    """Yield (numerator, denominator) pairs in cents, on or one cent off a rounding boundary."""
    rng = random.Random(3)
    for _ in range(300):
        factor = rng.randrange(1, 10 ** rng.randrange(1, 15))
        midpoint = factor * (2 * rng.randrange(1000) + 1)
        for sign in (1, -1):
            yield sign * (midpoint + rng.choice([-1, 0, 1])), rng.choice(
                [2, -2]
            ) * factor * 10**places


@pytest.mark.parametrize("places", [2, 4])
def test_ratio_avoids_double_rounding_at_max_precision(spark, places):
    pairs = [
        [Decimal(cents).scaleb(-2) for cents in pair]
        for pair in rounding_boundary_pairs(places)
    ]
    df = make_df(spark, "a decimal(38,2), b decimal(38,2)", pairs)
    for a, b, result in collect_rows(
        df.withColumn("result", ratio(df.a, df.b, places))
    ):
        assert result == round_half_up(Fraction(a) / Fraction(b), places)


def test_mean_avoids_double_rounding(spark):
    cases = [
        ("100.00", 20_001),
        ("100.00", 20_000),
        ("-0.01", 2),
        ("5000000000.00", 10**12 + 1),
    ]
    df = make_df(spark, "amount decimal(30,2), n bigint", cases)
    means = [str(value) for (value,) in collect_rows(df.select(mean(df.amount, df.n)))]
    assert means == ["0.00", "0.01", "-0.01", "0.00"]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_division_by_zero_is_null(spark, ansi):
    one, zero = lit(1), col("id")
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        row = (
            spark.range(1)
            .select(mean(one, zero), ratio(one, zero), percent(one, zero))
            .first()
        )
    assert tuple(row) == (None, None, None)


def test_month_index_round_trip(spark):
    dates_df = make_df(
        spark, "day date", [("0001-01-31",), ("2024-12-31",), ("9999-12-01",)]
    )
    months = collect_rows(dates_df.select(from_month_index(to_month_index("day"))))
    assert months == [(date(1, 1, 1),), (date(2024, 12, 1),), (date(9999, 12, 1),)]


def test_month_end():
    assert month_end(date(2024, 3, 31), -1) == date(2024, 2, 29)
    assert month_end(date(2024, 12, 5), 1) == date(2025, 1, 31)
