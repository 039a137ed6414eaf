"""Point-in-time customer features and outcome labels."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    datediff,
    greatest,
    inline,
    lit,
    log1p,
    row_number,
    struct,
    when,
)

from tillscope.functions.dates import to_month_index
from tillscope.functions.money import MONEY_TYPE, or_zero
from tillscope.operators.rollups import as_rollup, rollup_measures, prepare_purchases


def build_feature_snapshots(
    orders: DataFrame,
    cutoffs: Sequence[date],
    build_aggregates: Callable[[date], list[Column]],
) -> DataFrame:
    """Build one row per cutoff and customer who had ordered by then, in one pass over the orders.

    Each row has `order_count`, `recency_days` and `tenure_days` as of its `cutoff`, plus the
    per-customer aggregates returned by `build_aggregates(cutoff)`.
    """

    def build_snapshot(cutoff: date) -> Column:
        age_days = days_before(cutoff)
        return struct(
            lit(cutoff).alias("cutoff"),
            count(age_days).alias("order_count"),
            F.min(age_days).alias("recency_days"),
            F.max(age_days).alias("tenure_days"),
            *build_aggregates(cutoff),
        )

    return (
        prepare_purchases(orders)
        .groupBy("customer_id")
        .agg(array(*map(build_snapshot, cutoffs)).alias("snapshots"))
        .select("customer_id", inline("snapshots"))
        .filter(col("order_count") > 0)
    )


def days_before(cutoff: date) -> Column:
    """Return an order's age in days at the cutoff, or null for later orders to prevent leakage."""
    age_days = datediff(lit(cutoff), "order_date")
    return when(age_days >= 0, age_days)


def log_scale(value: Column) -> Column:
    """Return ln(1 + value), treating negative and null values as 0."""
    return log1p(greatest(value.cast("double"), lit(0.0)))


def levels(*columns: str) -> Column:
    """Encode categorical columns as an array of `name=value` tokens. Null is a separate level."""
    return array(*(concat_ws("=", lit(name), name) for name in columns))


def build_categorical_encoder(output_col: str) -> CountVectorizer:
    """Build a one-hot encoder for `levels` that keeps every level seen in fitting, however rare."""
    return CountVectorizer(inputCol="levels", outputCol=output_col, vocabSize=2**31 - 1)


def predicted_probability() -> Column:
    """Extract the positive-class probability from a logistic model's output."""
    return vector_to_array(col("probability"))[1]


def first_month_features(
    customers: DataFrame, orders: DataFrame, horizon_months: int
) -> DataFrame:
    """Return each buyer's attributes, first-month features and outcomes in the next `horizon_months`.

    `order_id` and `payment_method` come from the buyer's first order.
    """
    first_order = F.min(struct("order_date", "order_id", "payment_method"))
    customer_window = Window.partitionBy("customer_id").orderBy("month_number")
    horizon_window = customer_window.rangeBetween(1, horizon_months)
    first_months = (
        as_rollup(prepare_purchases(orders))
        .groupBy("customer_id", "month")
        .agg(*rollup_measures(), first_order.alias("first_order"))
        .withColumn("month_number", to_month_index("month"))
        .select(
            "customer_id",
            col("month").alias("first_month"),
            col("revenue").alias("first_month_spend"),
            "order_count",
            "first_order_date",
            "last_order_date",
            "first_order.order_id",
            "first_order.payment_method",
            (count("*").over(horizon_window) > 0).alias("returned"),
            or_zero(F.sum("revenue").over(horizon_window))
            .cast(MONEY_TYPE)
            .alias("later_revenue"),
            row_number().over(customer_window).alias("position"),
        )
        .filter(col("position") == 1)
        .drop("position")
    )
    return first_months.join(customers.drop("customer_name"), "customer_id", "left")
