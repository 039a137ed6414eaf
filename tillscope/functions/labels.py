"""Labels shared across reports, and text normalization for comparing names."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import col, translate, trim, when

# Inclusive bounds on first-month spend for the middle band.
MID_SPEND_RANGE = (1000, 3000)


def spend_band(
    spend: Column, suffix: str, mid_spend: tuple[int, int] = MID_SPEND_RANGE
) -> Column:
    """Label spend as `low_`, `mid_` or `high_` followed by `suffix`. Null spend counts as high."""
    low, high = mid_spend
    return (
        when(spend < low, f"low_{suffix}")
        .when(spend <= high, f"mid_{suffix}")
        .otherwise(f"high_{suffix}")
    )


def has_reordered() -> Column:
    """Check whether a customer's rollup row has more than one order, regardless of order dates."""
    return col("order_count") > 1


def normalize_text(text: Column | str) -> Column:
    """Trim spaces and lowercase ASCII letters. Non-ASCII letters are unchanged."""
    return translate(trim(text), string.ascii_uppercase, string.ascii_lowercase)
