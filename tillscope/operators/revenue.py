"""Revenue metrics: overall, by month and by city.

The unpartitioned windows run after aggregation, so they only process one row per month.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    desc_nulls_first,
    grouping,
    lag,
    rank,
    row_number,
    struct,
    when,
)

from tillscope.functions.dates import (
    to_month_index,
    month_start,
    calendar_months_between,
)
from tillscope.functions.money import MONEY_TYPE, mean, or_zero, percent, ratio, total
from tillscope.operators.relational import filter_not_null, global_aggregates
from tillscope.operators.rollups import as_rollup, rollup_measures, roll_up


def total_revenue(orders: DataFrame) -> DataFrame:
    """Sum all order amounts, including refunds."""
    return roll_up(orders).select(col("revenue").alias("total_revenue"))


def total_orders(orders: DataFrame) -> DataFrame:
    """Count all orders, including those with a null customer, date or amount."""
    return roll_up(orders).select(col("order_count").alias("total_orders"))


def average_order_value(orders: DataFrame) -> DataFrame:
    """Compute the mean order amount, ignoring nulls."""
    average = mean(col("revenue"), col("priced_orders"))
    return roll_up(orders).select(average.alias("avg_order_value"))


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Sum revenue for each month with orders. Undated orders go in a null month, sorted last."""
    return (
        roll_up(orders, "month")
        .select("month", col("revenue").alias("monthly_revenue"))
        .orderBy(asc_nulls_last("month"))
    )


def revenue_growth(orders: DataFrame) -> DataFrame:
    """Compute month-over-month revenue growth against the last earlier month that has orders."""
    month_asc = asc_nulls_last("month")
    prior_revenue = col("previous_month_revenue")
    return (
        roll_up(orders, "month")
        .select("month", "revenue")
        .withColumn(
            "previous_month_revenue", lag("revenue").over(Window.orderBy(month_asc))
        )
        .withColumn(
            "mom_growth_percent", percent(col("revenue") - prior_revenue, prior_revenue)
        )
        .orderBy(month_asc)
    )


def year_over_year_growth(orders: DataFrame) -> DataFrame:
    """Compare each month with the same month of the prior year to control for seasonality."""
    prior_year_window = Window.orderBy(to_month_index("month")).rangeBetween(-12, -12)
    monthly_totals = filter_not_null(roll_up(orders, "month"), "month").select(
        "month",
        "order_count",
        "revenue",
        F.max("order_count").over(prior_year_window).alias("prior_year_orders"),
        F.max("revenue").over(prior_year_window).alias("prior_year_revenue"),
    )
    prior_orders = col("prior_year_orders")
    prior_revenue = col("prior_year_revenue")
    return monthly_totals.select(
        "*",
        percent(col("order_count") - prior_orders, prior_orders).alias(
            "order_growth_percent"
        ),
        percent(col("revenue") - prior_revenue, prior_revenue).alias(
            "revenue_growth_percent"
        ),
    ).orderBy("month")


def monthly_refunds(orders: DataFrame) -> DataFrame:
    """Aggregate sales and refunds separately by month. Refunds are orders with a negative amount."""
    amount = col("order_amount")
    sale = when(amount > 0, amount)
    refund = when(amount < 0, -amount)
    return (
        orders.groupBy(month_start("order_date").alias("month"))
        .agg(
            count(sale).alias("sale_count"),
            or_zero(total(sale)).alias("gross_revenue"),
            mean(F.sum(sale), count(sale)).alias("avg_sale_value"),
            count(refund).alias("refund_count"),
            or_zero(total(refund)).alias("refunded"),
            percent(or_zero(total(refund)), total(sale)).alias("refund_percent"),
        )
        .orderBy(asc_nulls_last("month"))
    )


def monthly_growth_drivers(orders: DataFrame) -> DataFrame:
    """Decompose each month's revenue change into order volume and order value effects.

    The volume effect is the change in order count times the prior month's mean order value; the
    value effect is the remainder. Both are null unless the prior calendar month has orders.
    """
    lagged = lag(struct("month", "order_count", "revenue")).over(
        Window.orderBy("month")
    )
    monthly_totals = (
        as_rollup(filter_not_null(orders, "order_date", "order_amount"))
        .groupBy("month")
        .agg(*rollup_measures(), count_distinct("customer_id").alias("buyers"))
        .withColumn(
            "before", when(calendar_months_between(lagged.month, "month") == 1, lagged)
        )
    )
    prior = col("before")
    revenue_change = col("revenue") - prior.revenue
    volume_effect = ratio(
        (col("order_count") - prior.order_count) * prior.revenue, prior.order_count
    )
    return monthly_totals.select(
        "month",
        "order_count",
        "buyers",
        "revenue",
        mean(col("revenue"), col("order_count")).alias("avg_order_value"),
        revenue_change.cast(MONEY_TYPE).alias("revenue_change"),
        volume_effect.alias("volume_effect"),
        (revenue_change - volume_effect).cast(MONEY_TYPE).alias("value_effect"),
    ).orderBy("month")


def city_revenue(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute each city's revenue and its share of the revenue from all known customers."""
    city_totals = (
        roll_up(orders, "customer_id")
        .join(customers, "customer_id")
        .groupBy("city")
        .agg(total("revenue").alias("revenue"))
    )
    share = percent(
        col("revenue"), global_aggregates(city_totals, revenue=F.sum("revenue")).revenue
    )
    return city_totals.withColumn("revenue_percent", share).orderBy(
        desc_nulls_first("revenue"), asc_nulls_last("city")
    )


def revenue_cube(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Build a cube of orders, exact distinct buyers and revenue by month, city and payment method.

    A distinct count inside a cube would shuffle every order eight times. Instead each customer is
    flagged on exactly one row overall, per month and per method. A customer has one city, so these
    counts are additive, and the cube runs over a small pre-aggregate at the finest grain.
    """
    is_buyer = col("customer_id").isNotNull()
    customer_window = Window.partitionBy("customer_id")
    month_window = customer_window.orderBy("month")
    method_window = customer_window.orderBy("payment_method")
    flagged = roll_up(orders, "customer_id", "month", "payment_method").withColumns(
        {
            "first_overall": row_number().over(month_window) == 1,
            "first_in_month": row_number().over(month_window)
            == rank().over(month_window),
            "first_by_method": row_number().over(method_window)
            == rank().over(method_window),
        }
    )
    pre_aggregated = (
        flagged.join(customers.select("customer_id", "city"), "customer_id", "left")
        .groupBy("month", "city", "payment_method")
        .agg(
            *rollup_measures(),
            count_if(is_buyer).alias("cell_buyers"),
            count_if(is_buyer & col("first_in_month")).alias("month_buyers"),
            count_if(is_buyer & col("first_by_method")).alias("method_buyers"),
            count_if(is_buyer & col("first_overall")).alias("all_buyers"),
        )
    )
    has_month = grouping("month") == 0
    has_method = grouping("payment_method") == 0
    buyer_count = (
        when(has_month & has_method, F.sum("cell_buyers"))
        .when(has_month, F.sum("month_buyers"))
        .when(has_method, F.sum("method_buyers"))
        .otherwise(F.sum("all_buyers"))
    )
    cube = pre_aggregated.cube("month", "city", "payment_method").agg(
        has_month.alias("by_month"),
        (grouping("city") == 0).alias("by_city"),
        has_method.alias("by_method"),
        buyer_count.alias("buyers"),
        *rollup_measures(),
    )
    return cube.select(
        "by_month",
        "by_city",
        "by_method",
        "month",
        "city",
        "payment_method",
        "order_count",
        "buyers",
        "revenue",
        mean(col("revenue"), col("priced_orders")).alias("avg_order_value"),
    )
