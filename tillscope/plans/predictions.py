"""Jobs that fit a model to the shop tables and return its predictions or estimates.

Forecasting jobs default to a cutoff before `AS_OF`, so predictions are returned alongside actuals.
For a forward-looking forecast, pass the latest month end.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillscope.functions.dates import month_end
from tillscope.models import (
    affinity,
    bootstrap,
    first_spend,
    forecasts,
    lifecycle,
    propensity,
    segments,
    still_active,
    targeting,
)
from tillscope.plans import AS_OF
from tillscope.session import run_concurrently
from tillscope.sources.shop import Shop
from tillscope.sources.warehouse import Warehouse

QUARTER_AGO = month_end(AS_OF, -3)
HALF_YEAR_AGO = month_end(AS_OF, -6)
YEAR_AGO = month_end(AS_OF, -12)


def _save_model(
    warehouse: Warehouse, name: str, result: propensity.ScoringResult
) -> DataFrame:
    with warehouse.transaction() as transaction:
        transaction.save_model(name, result.model)
    return result.scores


def retention_uplift_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the retention uplift with its standard error and 95% confidence interval."""
    return bootstrap.retention_uplift_interval(Shop(spark, data_dir).orders())


def lifecycle_state_value(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate the discounted future revenue of a customer in each lifecycle state."""
    return lifecycle.lifecycle_state_value(Shop(spark, data_dir).orders(), as_of)


def customer_segments(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and monetary value."""
    return segments.customer_segments(Shop(spark, data_dir).orders(), as_of)


def still_active_probability(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate the probability that each buyer is still active, given their purchase cadence."""
    return still_active.still_active_probability(Shop(spark, data_dir).orders(), as_of)


def first_spend_regression(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Regress the following year's revenue on first-month spend for each cohort."""
    return first_spend.first_spend_regression(Shop(spark, data_dir).orders(), as_of)


def first_spend_causal_effect(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate the effect of high first-month spend on subsequent revenue.

    Controls for city, cohort, category and payment method.
    """
    shop = Shop(spark, data_dir)
    return first_spend.first_spend_causal_effect(
        shop.customers(), shop.orders(), shop.order_items(), as_of
    )


def repeat_purchase_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learn_through: date = YEAR_AGO,
    score_through: date = HALF_YEAR_AGO,
) -> DataFrame:
    """Train and save a repeat purchase model for new buyers, and score the later cohorts."""
    shop = Shop(spark, data_dir)
    result = propensity.repeat_purchase_model(
        shop.customers(), shop.orders(), learn_through, score_through
    )
    return _save_model(Warehouse(spark, output_dir), "repeat_purchase_model", result)


def churn_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = HALF_YEAR_AGO,
) -> DataFrame:
    """Train and save a churn model (no orders in the next 60 days), and score every buyer."""
    result = propensity.churn_risk_model(Shop(spark, data_dir).orders(), cutoff)
    return _save_model(Warehouse(spark, output_dir), "churn_risk_model", result)


def win_back_targeting(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save uplift models for a win-back campaign, and score its members."""
    shop = Shop(spark, data_dir)
    models, scores = targeting.win_back_targeting(
        shop.campaign_members(), shop.followup_orders(), shop.orders()
    )
    by_name = {f"win_back_targeting_{fold}": model for fold, model in enumerate(models)}
    with Warehouse(spark, output_dir).transaction() as transaction:
        run_concurrently(
            spark, lambda name: transaction.save_model(name, by_name[name]), by_name
        )
    return scores


def future_value_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = HALF_YEAR_AGO
) -> DataFrame:
    """Forecast each buyer's revenue for the six months after the cutoff."""
    return forecasts.future_value_forecast(Shop(spark, data_dir).orders(), cutoff)


def city_revenue_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = QUARTER_AGO
) -> DataFrame:
    """Forecast each city's monthly revenue for the quarter after the cutoff."""
    shop = Shop(spark, data_dir)
    return forecasts.city_revenue_forecast(shop.orders(), shop.customers(), cutoff)


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of categories purchased in the same order."""
    return affinity.frequent_category_sets(Shop(spark, data_dir).order_items())


def category_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = HALF_YEAR_AGO
) -> DataFrame:
    """Recommend three categories each buyer has not yet purchased, based on similar buyers."""
    shop = Shop(spark, data_dir)
    return affinity.category_recommendations(shop.orders(), shop.order_items(), cutoff)
