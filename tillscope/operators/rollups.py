"""Order rollups by customer and month, which most analyses build on.

Rollups can be re-aggregated. Operators that start with `roll_up` therefore accept either raw orders
or a rollup at the same or a finer grain, which lets many reports share one pass over the orders.
Partial aggregation runs before the shuffle, so even a customer with very many orders is reduced to
one row per month.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, min_by

from tillscope.functions.dates import calendar_months_between
from tillscope.functions.money import MONEY_TYPE, or_zero
from tillscope.operators.relational import filter_not_null

_GRAIN_COLUMNS = {"order_id", "customer_id", "month", "payment_method"}


def filter_dated_purchases(
    orders: DataFrame, end_date: date | None = None
) -> DataFrame:
    """Keep orders with a non-null customer and date, optionally up to and including `end_date`."""
    purchases = filter_not_null(orders, "customer_id", "order_date")
    return (
        purchases
        if end_date is None
        else purchases.filter(col("order_date") <= lit(end_date))
    )


def prepare_purchases(orders: DataFrame, end_date: date | None = None) -> DataFrame:
    """Apply `filter_dated_purchases` and replace null amounts with 0."""
    return filter_dated_purchases(orders, end_date).withColumn(
        "order_amount", or_zero("order_amount")
    )


def as_rollup(orders: DataFrame) -> DataFrame:
    """Add the rollup columns to each order. An existing rollup is returned unchanged."""
    if "order_count" in orders.columns:
        return orders
    return orders.selectExpr(
        "*",
        "trunc(order_date, 'month') AS month",
        "1L AS order_count",
        "order_amount AS revenue",
        "bigint(order_amount IS NOT NULL) AS priced_orders",
        "bigint(order_date IS NOT NULL) AS dated_orders",
        "order_date AS first_order_date",
        "order_date AS last_order_date",
    )


def rollup_measures() -> list[Column]:
    """Return the aggregates that merge rollup rows. Spark prunes any that a query does not use."""
    return [
        expr("coalesce(sum(order_count), 0) AS order_count"),
        expr(f"CAST(sum(revenue) AS {MONEY_TYPE}) AS revenue"),
        expr("coalesce(sum(priced_orders), 0) AS priced_orders"),
        expr("coalesce(sum(dated_orders), 0) AS dated_orders"),
        expr("min(first_order_date) AS first_order_date"),
        expr("max(last_order_date) AS last_order_date"),
    ]


def roll_up(orders: DataFrame, *keys: str) -> DataFrame:
    """Aggregate `rollup_measures` by the given keys: `customer_id`, `month` or `payment_method`.

    Null keys form their own group, so all orders without a customer count as one customer.
    """
    if (
        "order_count" in orders.columns
        and keys
        and _GRAIN_COLUMNS & set(orders.columns) == set(keys)
    ):
        return orders
    return as_rollup(orders).groupBy(*keys).agg(*rollup_measures())


def with_first_month(orders: DataFrame) -> DataFrame:
    """Roll up orders by non-null customer, adding `first_month` and `first_month_spend`."""
    monthly_rollup = filter_not_null(
        roll_up(orders, "customer_id", "month"), "customer_id"
    )
    return monthly_rollup.groupBy("customer_id").agg(
        *rollup_measures(),
        F.min("month").alias("first_month"),
        min_by("revenue", "month").alias("first_month_spend"),
    )


def cohort_months(orders: DataFrame) -> DataFrame:
    """Roll up orders by customer and month, adding `cohort_month` and the `months_since` offset."""
    cohort_month = F.min("month").over(Window.partitionBy("customer_id"))
    return (
        roll_up(orders, "customer_id", "month")
        .withColumn("cohort_month", cohort_month)
        .withColumn("months_since", calendar_months_between("cohort_month", "month"))
    )


def customer_profile(orders: DataFrame) -> DataFrame:
    """Return each customer's order count, revenue, and first and last order dates."""
    return roll_up(orders, "customer_id").drop("priced_orders")


def customer_months(orders: DataFrame) -> DataFrame:
    """Return revenue per customer and active month. Undated orders go in a null month."""
    return roll_up(orders, "customer_id", "month").select(
        "customer_id", "month", "revenue"
    )


def first_month_spend(orders: DataFrame) -> DataFrame:
    """Return each non-null customer's first purchase month and total spend in that month."""
    return (
        with_first_month(orders)
        .filter(col("first_month").isNotNull())
        .select("customer_id", "first_month", "first_month_spend")
    )
