"""Revenue forecasts per customer and per city."""

from collections.abc import Mapping
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from tillscope.functions.dates import month_end, month_start, calendar_months_between
from tillscope.functions.money import or_zero, total
from tillscope.models.features import days_before, build_feature_snapshots
from tillscope.operators.relational import global_aggregates
from tillscope.operators.rollups import prepare_purchases, roll_up
from tillscope.sources.scratch import materialize

_HALF_LIVES_IN_DAYS = (45, 120, 365)

# Order counts at which a customer's own history gets a credibility weight of 0.5.
_CREDIBILITY_ORDER_COUNTS = (5, 100)

_SHARE_HALF_LIFE_IN_MONTHS = 6


def _fit_weighted_least_squares(
    df: DataFrame, terms: list[Column], target: Column, weight: Column
) -> list[float] | None:
    """Fit weighted least-squares coefficients in one pass, or return None without usable data."""
    products = [
        F.sum(weight * term * other) for term in terms for other in (*terms, target)
    ]
    sums = np.array(df.agg(*products).first(), dtype=float).reshape(len(terms), -1)
    if np.isnan(sums).any() or not sums.any():
        return None
    gram, moments = sums[:, :-1], sums[:, -1]
    # The terms are highly collinear; a small ridge penalty prevents large offsetting coefficients.
    return np.linalg.lstsq(gram + 1e-3 * np.diag(np.diag(gram)), moments)[0].tolist()


def future_value_forecast(
    orders: DataFrame, cutoff: date, horizon_months: int = 6
) -> DataFrame:
    """Forecast each buyer's revenue in the `horizon_months` after the month-end `cutoff`.

    The model is linear in exponentially decayed spend at several half-lives, with credibility
    weights that grow with order count. It is trained on the same months of an earlier year to
    capture seasonality. If the history is too short for that, it falls back to recent revenue.
    """
    training_cutoff = month_end(cutoff, -12 * -(-horizon_months // 12))

    def build_aggregates(as_of: date) -> list[Column]:
        month_offset = calendar_months_between(lit(as_of), "order_date")
        amount = col("order_amount")
        recent = total(when(month_offset.between(1 - horizon_months, 0), amount))
        actual = total(when(month_offset.between(1, horizon_months), amount))
        decayed_spend = {
            f"faded_{days}": F.sum(
                amount.cast("double") * F.pow(0.5, days_before(as_of) / days)
            )
            for days in _HALF_LIVES_IN_DAYS
        }
        return [
            or_zero(recent).alias("recent_revenue"),
            or_zero(actual).alias("actual_revenue"),
            *(
                greatest(spend, lit(0.0)).alias(name)
                for name, spend in decayed_spend.items()
            ),
        ]

    buyers = materialize(
        build_feature_snapshots(orders, [training_cutoff, cutoff], build_aggregates)
    )
    count = col("order_count")
    fast, medium, slow = (col(f"faded_{days}") for days in _HALF_LIVES_IN_DAYS)
    terms = [
        fast,
        medium,
        slow,
        *(medium * count / (count + k) for k in _CREDIBILITY_ORDER_COUNTS),
    ]
    # Errors grow with spend. Inverse-spend weights also align the fitted and actual totals.
    training = buyers.filter((col("cutoff") == lit(training_cutoff)) & (slow > 0))
    coefficients = _fit_weighted_least_squares(
        training, terms, col("actual_revenue"), 1 / (fast + medium + slow)
    )
    if coefficients is None:
        predicted = col("recent_revenue").cast("double")
    else:
        predicted = sum(
            term * coefficient for term, coefficient in zip(terms, coefficients)
        )
    return buyers.filter(col("cutoff") == lit(cutoff)).select(
        "customer_id",
        "recent_revenue",
        "actual_revenue",
        greatest(predicted, lit(0.0)).alias("predicted_revenue"),
    )


def forecast_total(history: Mapping[int, float], months_ahead: int) -> float:
    """Forecast a monthly series keyed by month offset, where 0 is the latest month.

    Scales the same month of last year by year-over-year growth. The trend is assumed to be linear,
    so the annual growth rate falls as the series rises. Without prior-year data, falls back to the
    mean of the last quarter.
    """
    quarter = [month for month in (-2, -1, 0) if month >= min(history, default=0)]
    level = sum(history.get(month, 0.0) for month in quarter) / len(quarter)
    prior_year_quarter = [history.get(month - 12, 0.0) for month in quarter]
    prior_year_month = history.get(months_ahead - 12, 0.0)
    if min(*prior_year_quarter, prior_year_month, level) <= 0:
        return max(level, 0.0)
    growth = level * len(quarter) / sum(prior_year_quarter)
    trend_increment = max(growth - 1, 0.0) * (months_ahead + 1) / 12
    return prior_year_month * (growth + trend_increment) / (1 + trend_increment)


def city_revenue_forecast(
    orders: DataFrame, customers: DataFrame, cutoff: date, horizon_months: int = 3
) -> DataFrame:
    """Forecast each city's revenue in the `horizon_months` after the month-end `cutoff`.

    Most cities have too little data to estimate seasonality, so the forecast is top-down: trend
    and seasonality come from the shop total, which is allocated by recent share of revenue.
    """
    monthly_revenue = materialize(
        roll_up(prepare_purchases(orders), "customer_id", "month")
        .join(customers, "customer_id")
        .groupBy("city", calendar_months_between(lit(cutoff), "month").alias("ahead"))
        .agg(total("revenue").alias("revenue"))
    )
    month_offset = col("ahead")
    revenue = col("revenue")
    # Safe to collect: one row per past month.
    history = dict(
        monthly_revenue.filter(month_offset <= 0)
        .groupBy(month_offset)
        .agg(F.sum(revenue).cast("double"))
        .collect()
    )
    decayed_revenue = F.sum(
        when(
            month_offset <= 0,
            revenue * F.pow(2.0, month_offset / _SHARE_HALF_LIFE_IN_MONTHS),
        )
    )
    monthly_forecasts = [
        struct(
            month_start(lit(month_end(cutoff, step))).alias("month"),
            or_zero(total(when(month_offset == step, revenue))).alias("actual_revenue"),
            lit(forecast_total(history, step)).alias("shop_forecast"),
        )
        for step in range(1, horizon_months + 1)
    ]
    cities = (
        monthly_revenue.groupBy("city")
        .agg(
            decayed_revenue.alias("weight"), array(*monthly_forecasts).alias("outlook")
        )
        .filter(col("weight").isNotNull())
        .withColumn("weight", greatest("weight", lit(0.0)))
    )
    total_weight = global_aggregates(
        cities.select("weight"), weight=F.sum("weight")
    ).weight
    forecast = coalesce(try_divide("weight", total_weight), lit(0.0)) * col(
        "shop_forecast"
    )
    return cities.select("city", "weight", inline("outlook")).select(
        "city", "month", "actual_revenue", forecast.alias("forecast_revenue")
    )
