"""Logistic regression models of repeat purchase and churn."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from statistics import fmean
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    datediff,
    dayofmonth,
    lit,
    log,
    sqrt,
    when,
)

from tillscope.functions.dates import month_end
from tillscope.functions.labels import MID_SPEND_RANGE
from tillscope.models.features import (
    predicted_probability,
    days_before,
    first_month_features,
    build_categorical_encoder,
    levels,
    log_scale,
    build_feature_snapshots,
)
from tillscope.operators.relational import union_all
from tillscope.sources.scratch import materialize

# Precision of the normal prior on each coefficient. It keeps small groups from being overfitted.
_PRIOR_PRECISION = 30


class ScoringResult(NamedTuple):
    """A fitted model and its per-customer scores."""

    model: PipelineModel
    scores: DataFrame


def fit_logistic(
    examples: DataFrame,
    label_col: str,
    numeric_cols: Sequence[str],
    precision: float = _PRIOR_PRECISION,
) -> PipelineModel:
    """Fit a logistic regression on `numeric_cols` and, if present, the categorical `levels` column.

    Duplicate examples collapse into one weighted row. Each level gets an L2-regularized coefficient.
    """
    group_keys = [*numeric_cols, col(label_col).cast("double").alias("label")]
    # Laplace smoothing: one neutral example per class keeps the odds finite with little history.
    pseudo_examples = examples.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("double").alias("label"),
        lit(1).alias("count"),
        *(lit(0.0).alias(name) for name in numeric_cols),
    )
    stages, input_cols = [], list(numeric_cols)
    if "levels" in examples.columns:
        group_keys += ["levels"]
        pseudo_examples = pseudo_examples.withColumn("levels", array(lit("neutral")))
        stages += [build_categorical_encoder("dummies")]
        input_cols += ["dummies"]

    training = union_all(
        [materialize(examples.groupBy(*group_keys).count()), pseudo_examples]
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=precision / training.agg(F.sum("count")).first()[0],
        standardization=False,
        tol=1e-4,
    )
    stages += [VectorAssembler(inputCols=input_cols, outputCol="features"), regression]
    return Pipeline(stages=stages).fit(training)


def _first_month_numeric_features() -> Mapping[str, Column]:
    """Return numeric features. Spend is relative to a mid-range baseline, imputed if there is none."""
    spend = col("first_month_spend")
    return {
        "log_spend": when(spend > 0, log(spend / fmean(MID_SPEND_RANGE))).otherwise(
            0.0
        ),
        "spent_nothing": (spend <= 0).cast("double"),
        "log_orders": log("order_count"),
        "month_elapsed": dayofmonth("last_order_date") / 31,
    }


def new_buyer_features(
    customers: DataFrame, orders: DataFrame, horizon_months: int = 6
) -> DataFrame:
    """Build the repeat purchase model's features and `returned` label for each buyer."""
    return first_month_features(customers, orders, horizon_months).select(
        "customer_id",
        "first_month",
        "first_month_spend",
        "returned",
        levels("city").alias("levels"),
        *(
            feature.alias(name)
            for name, feature in _first_month_numeric_features().items()
        ),
    )


def repeat_purchase_model(
    customers: DataFrame,
    orders: DataFrame,
    train_through: date,
    score_through: date,
    horizon_months: int = 6,
) -> ScoringResult:
    """Predict each new buyer's reorder probability in the `horizon_months` after their first month.

    Trains on the cohorts whose labels were known at the month end `train_through`, and scores the
    cohorts after that date, through the month of `score_through`.
    """
    buyers = materialize(new_buyer_features(customers, orders, horizon_months))
    cohort = col("first_month")
    training = buyers.filter(cohort <= lit(month_end(train_through, -horizon_months)))
    model = fit_logistic(training, "returned", list(_first_month_numeric_features()))
    to_score = buyers.filter(
        (cohort > lit(train_through)) & (cohort <= lit(score_through))
    )
    scores = model.transform(to_score).select(
        "customer_id",
        "first_month",
        "first_month_spend",
        "returned",
        predicted_probability().alias("return_probability"),
    )
    return ScoringResult(model, scores)


def _churn_numeric_features() -> Mapping[str, Column]:
    recency = col("recency_days")
    order_count = col("order_count")
    # Mean gap between orders, smoothed with one 60-day gap so it is defined for one-time buyers.
    mean_gap = (col("tenure_days") - recency + 60) / order_count
    return {
        "log_recency": log_scale(recency),
        "root_recency": sqrt(recency / 30),
        "log_overdue": log_scale(recency / mean_gap),
        "log_orders": log(order_count),
        "ordered_once": (order_count == 1).cast("double"),
        "log_tenure": log_scale(col("tenure_days")),
        "log_orders_90d": log_scale(col("orders_90d")),
        "log_orders_365d": log_scale(col("orders_365d")),
    }


def churn_features(
    orders: DataFrame, cutoffs: Sequence[date], horizon_days: int = 60
) -> DataFrame:
    """Build the churn model's features and `churned` label for each buyer and cutoff."""

    def build_aggregates(cutoff: date) -> list[Column]:
        day_offset = datediff("order_date", lit(cutoff))
        return [
            *(
                count_if(days_before(cutoff) < n).alias(f"orders_{n}d")
                for n in (90, 365)
            ),
            (count_if(day_offset.between(1, horizon_days)) == 0).alias("churned"),
        ]

    return build_feature_snapshots(orders, cutoffs, build_aggregates).withColumns(
        _churn_numeric_features()
    )


def churn_risk_model(
    orders: DataFrame, cutoff: date, horizon_days: int = 60
) -> ScoringResult:
    """Predict each buyer's probability of placing no order in the `horizon_days` after the cutoff.

    Trains on two earlier cutoffs whose labels are known by `cutoff`: the latest such date, and
    the date a year ago, which captures seasonality.
    """
    training_cutoffs = {
        cutoff - timedelta(days) for days in (horizon_days, max(horizon_days, 365))
    }
    buyers = materialize(
        churn_features(orders, [*sorted(training_cutoffs), cutoff], horizon_days)
    )
    is_current = col("cutoff") == lit(cutoff)
    model = fit_logistic(
        buyers.filter(~is_current), "churned", list(_churn_numeric_features())
    )
    scores = model.transform(buyers.filter(is_current)).select(
        "customer_id",
        "recency_days",
        "order_count",
        "churned",
        predicted_probability().alias("churn_probability"),
    )
    return ScoringResult(model, scores)
