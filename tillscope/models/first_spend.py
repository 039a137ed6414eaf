"""Regression and causal analysis of the effect of first-month spend on later revenue."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    covar_pop,
    greatest,
    last_day,
    least,
    lit,
    sqrt,
    stddev_pop,
    var_pop,
    when,
)
from pyspark.sql.types import StructType

from tillscope.functions.labels import MID_SPEND_RANGE
from tillscope.functions.money import or_zero
from tillscope.models.features import (
    predicted_probability,
    first_month_features,
    build_categorical_encoder,
    levels,
)
from tillscope.operators.products import main_categories
from tillscope.operators.relational import union_all
from tillscope.operators.rollups import cohort_months, prepare_purchases
from tillscope.sources.scratch import materialize
from tillscope.sources.warehouse import empty_dataframe

_CONFOUNDERS = ("city", "first_month", "main_category", "payment_method")

# Propensity scores are clipped this far from 0 and 1, which caps each customer's weight at 50.
_MIN_PROPENSITY = 0.02

_EFFECTS_SCHEMA = (
    "outcome string, high_spenders bigint, other_customers bigint, raw_difference double, "
    "causal_effect double, standard_error double, lower_bound double, upper_bound double"
)


def _is_horizon_complete(cohort_col: str, as_of: date, horizon_months: int) -> Column:
    return last_day(add_months(cohort_col, horizon_months)) <= lit(as_of)


def first_spend_regression(
    orders: DataFrame, as_of: date, horizon_months: int = 12
) -> DataFrame:
    """Fit a least-squares regression of later revenue on first-month spend for each cohort.

    Later revenue covers the `horizon_months` after the first month. Only cohorts whose horizon
    is complete by `as_of` are fitted.
    """
    months_since = col("months_since")
    revenue = col("revenue")
    later_revenue = or_zero(
        F.sum(when(months_since.between(1, horizon_months), revenue))
    )
    customers = (
        cohort_months(prepare_purchases(orders, as_of))
        .filter(_is_horizon_complete("cohort_month", as_of, horizon_months))
        .groupBy("customer_id", "cohort_month")
        .agg(
            F.sum(when(months_since == 0, revenue)).alias("x"), later_revenue.alias("y")
        )
    )
    # Detect constant variables with exact decimals; their floating-point variance may be nonzero.
    x_varies = F.min("x") < F.max("x")
    y_varies = F.min("y") < F.max("y")
    covariance = covar_pop("x", "y")
    slope = when(x_varies & y_varies, covariance / var_pop("x")).when(x_varies, 0.0)
    correlation = covariance / (stddev_pop("x") * stddev_pop("y"))
    return customers.groupBy("cohort_month").agg(
        count("*").alias("customer_count"),
        slope.alias("slope"),
        ((F.sum("y") - slope * F.sum("x")) / count("*")).alias("intercept"),
        when(x_varies & y_varies, correlation).alias("correlation"),
    )


def _doubly_robust_effect(
    strata: DataFrame, outcome: str, reg_param: float
) -> DataFrame:
    """Estimate the effect by regression, corrected with inverse-propensity-weighted residuals."""
    strata = VectorAssembler(
        inputCols=["treated", "traits"], outputCol="features"
    ).transform(strata)
    regression = LinearRegression(
        labelCol=outcome, weightCol="n", regParam=reg_param, solver="l-bfgs"
    )
    model = regression.fit(strata)

    n = col("n")
    y = col(outcome)
    treated = col("treated")
    propensity = col("propensity")
    weight = treated / propensity - (1 - treated) / (1 - propensity)
    score = float(model.coefficients[0]) + weight * (y - col("prediction"))

    def weighted_mean(value: Column, indicator: Column | int = 1) -> Column:
        return F.sum(n * indicator * value) / F.sum(n * indicator)

    effect = weighted_mean(score)
    variance = (
        weighted_mean(score**2 + weight**2 * col(f"{outcome}_variance")) - effect**2
    )
    standard_error = sqrt(greatest(variance, lit(0.0)) / F.sum(n))
    return model.transform(strata).agg(
        lit(outcome).alias("outcome"),
        F.sum(when(treated == 1, n)).alias("high_spenders"),
        F.sum(when(treated == 0, n)).alias("other_customers"),
        (weighted_mean(y, treated) - weighted_mean(y, 1 - treated)).alias(
            "raw_difference"
        ),
        effect.alias("causal_effect"),
        standard_error.alias("standard_error"),
        (effect - 1.96 * standard_error).alias("lower_bound"),
        (effect + 1.96 * standard_error).alias("upper_bound"),
    )


def first_spend_causal_effect(
    customers: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    as_of: date,
    horizon_months: int = 12,
    spend_threshold: int = MID_SPEND_RANGE[1],
) -> DataFrame:
    """Estimate the average treatment effect of first-month spend above `spend_threshold`.

    The outcomes are later revenue and repeat purchase, each with a 95% confidence interval.
    Augmented inverse propensity weighting (AIPW) adjusts for city, cohort, first category and
    payment method. Unobserved confounders such as income still bias the estimate, so treat it as
    an upper bound on the effect of a first-order incentive. Returns no rows if the treatment or
    control group is empty.
    """
    outcomes = {
        name: col(name).cast("double") for name in ("later_revenue", "returned")
    }
    treated = (col("first_month_spend") > spend_threshold).cast("double")
    strata = materialize(
        first_month_features(customers, orders, horizon_months)
        .filter(_is_horizon_complete("first_month", as_of, horizon_months))
        .join(main_categories(items), "order_id", "left")
        .groupBy(*_CONFOUNDERS, treated.alias("treated"))
        .agg(
            count("*").alias("n"),
            *(avg(value).alias(name) for name, value in outcomes.items()),
            *(
                var_pop(value).alias(f"{name}_variance")
                for name, value in outcomes.items()
            ),
        )
    )
    group_sizes = dict(strata.groupBy("treated").sum("n").collect())
    if len(group_sizes) < 2:
        return empty_dataframe(strata.sparkSession, StructType.fromDDL(_EFFECTS_SCHEMA))

    strata = strata.withColumn("levels", levels(*_CONFOUNDERS))
    strata = build_categorical_encoder("traits").fit(strata).transform(strata)
    propensity_estimator = LogisticRegression(
        featuresCol="traits", labelCol="treated", weightCol="n", regParam=1e-3, tol=1e-3
    )
    clipped = least(
        greatest(predicted_probability(), lit(_MIN_PROPENSITY)),
        lit(1 - _MIN_PROPENSITY),
    )
    scored = propensity_estimator.fit(strata).transform(strata)
    strata = scored.select(*strata.columns, clipped.alias("propensity"))
    # Regularization equal to one extra customer per coefficient keeps the fits well posed.
    reg_param = 1 / sum(group_sizes.values())
    return union_all(
        _doubly_robust_effect(strata, name, reg_param) for name in outcomes
    )
