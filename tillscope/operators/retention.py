"""Customer retention, churn and lifetime value metrics."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc_nulls_last,
    inline,
    lit,
    struct,
    when,
)

from tillscope.functions.labels import has_reordered
from tillscope.functions.money import (
    mean,
    or_zero,
    percent,
    ratio,
    total,
    revenue_uplift,
)
from tillscope.operators.concentration import with_top_revenue
from tillscope.operators.rollups import rollup_measures, roll_up

DEFAULT_LIFT = Decimal("0.05")


def _aggregate_by_customer_type(
    orders: DataFrame, repeat_label: str, one_time_label: str
) -> DataFrame:
    """Compute customer count, mean revenue and total revenue for repeat and one-time customers."""
    label = when(has_reordered(), repeat_label).otherwise(one_time_label)
    return (
        roll_up(orders, "customer_id")
        .groupBy(label.alias("customer_type"))
        .agg(
            count("*").alias("customer_count"),
            mean(F.sum("revenue"), count("revenue")).alias("avg_clv"),
            total("revenue").alias("total_revenue"),
        )
    )


def _base_aggregates() -> list[Column]:
    """Return the aggregates over customer rollups that feed the projections.

    Means exclude customers with null revenue, hence the separate `*_valued` counts.
    """
    retained_revenue = when(has_reordered(), col("revenue"))
    one_time_revenue = when(~has_reordered(), col("revenue"))
    return [
        count("*").alias("total_customers"),
        count_if(has_reordered()).alias("retained_customers"),
        total(retained_revenue).alias("retained_revenue"),
        count(retained_revenue).alias("retained_valued"),
        total(one_time_revenue).alias("one_time_revenue"),
        count(one_time_revenue).alias("one_time_valued"),
    ]


def _retention_percent() -> Column:
    return percent(col("retained_customers"), col("total_customers"))


def _retention_uplift(lift: Decimal) -> Column:
    return revenue_uplift(
        lift, *map(col, ("total_customers", "retained_revenue", "retained_valued"))
    )


def revenue_by_customer_type(orders: DataFrame) -> DataFrame:
    """Sum revenue for repeat customers (including their first orders) and one-time customers."""
    summary = _aggregate_by_customer_type(
        orders, "repeat_customer", "one_time_customer"
    )
    return summary.select("customer_type", "total_revenue")


def retention_value(orders: DataFrame) -> DataFrame:
    """Return the count and mean lifetime revenue of repeat and one-time customers."""
    return _aggregate_by_customer_type(
        orders, "retained_customers", "one_time_customers"
    ).select(
        "customer_type", "customer_count", col("avg_clv").alias("avg_lifetime_revenue")
    )


def customer_type_summary(orders: DataFrame) -> DataFrame:
    """Return the count, mean lifetime value and total revenue of repeat and one-time customers."""
    return _aggregate_by_customer_type(orders, "retained_customer", "one_time_customer")


def early_churn(orders: DataFrame) -> DataFrame:
    """Count the customers who ordered only once.

    `buyer_churn_rate_percent` is their share of all buyers. `churn_rate_percent` is a legacy
    metric that divides the count by itself and is kept only for parity with old reports.
    """
    churned_count = count_if(~has_reordered())
    return roll_up(orders, "customer_id").agg(
        churned_count.alias("churned_after_first_purchase"),
        percent(churned_count, churned_count).alias("churn_rate_percent"),
        percent(churned_count, count("*")).alias("buyer_churn_rate_percent"),
    )


def order_count_funnel(orders: DataFrame) -> DataFrame:
    """Count the customers with exactly one, exactly two, and three or more orders."""
    order_count = col("order_count")
    return roll_up(orders, "customer_id").agg(
        count_if(order_count == 1).alias("one_order_customers"),
        count_if(order_count == 2).alias("two_order_customers"),
        count_if(order_count >= 3).alias("three_plus_order_customers"),
    )


def retention_uplift(orders: DataFrame, lift: Decimal = DEFAULT_LIFT) -> DataFrame:
    """Project the uplift from retaining a further `lift` of buyers at mean repeat-buyer revenue."""
    metrics = roll_up(orders, "customer_id").agg(*_base_aggregates())
    return metrics.select(
        "retained_customers",
        "total_customers",
        _retention_percent().alias("current_retention_percent"),
        _retention_uplift(lift).alias("projected_revenue_uplift_5_percent_retention"),
    )


def growth_lever_comparison(
    orders: DataFrame, lift: Decimal = DEFAULT_LIFT
) -> DataFrame:
    """Rank order value, retention and acquisition by the revenue uplift from a gain of `lift`."""

    def build_lever(
        name: str, base_count_col: str, amount_col: str, count_col: str
    ) -> Column:
        return struct(
            lit(name).alias("lever"),
            col(base_count_col).alias("base_count"),
            mean(col(amount_col), col(count_col)).alias("unit_value"),
            revenue_uplift(
                lift, col(base_count_col), col(amount_col), col(count_col)
            ).alias("revenue_uplift"),
        )

    levers = array(
        build_lever("order_value", "priced_orders", "revenue", "priced_orders"),
        build_lever(
            "retention", "total_customers", "retained_revenue", "retained_valued"
        ),
        build_lever(
            "acquisition", "total_customers", "one_time_revenue", "one_time_valued"
        ),
    )
    rank = F.rank().over(Window.orderBy(desc_nulls_last("revenue_uplift")))
    return (
        roll_up(orders, "customer_id")
        .agg(*rollup_measures(), *_base_aggregates())
        .select(inline(levers))
        .withColumn("lever_rank", when(col("revenue_uplift").isNotNull(), rank))
    )


def executive_summary(orders: DataFrame, lift: Decimal = DEFAULT_LIFT) -> DataFrame:
    """Compute the headline KPIs as a single row, in one pass over the orders."""
    customers = roll_up(orders, "customer_id").select(
        "order_count", "revenue", "priced_orders"
    )
    metrics = with_top_revenue(customers, 10).agg(
        total("revenue").alias("total_revenue"),
        or_zero(F.sum("order_count")).alias("total_orders"),
        mean(F.sum("revenue"), F.sum("priced_orders")).alias("avg_order_value"),
        percent(total("top_revenue"), total("revenue")).alias("top_10_revenue_percent"),
        *_base_aggregates(),
    )
    retained_revenue = col("retained_revenue")
    retained_count = col("retained_valued")
    one_time_revenue = col("one_time_revenue")
    one_time_count = col("one_time_valued")
    return metrics.select(
        "total_revenue",
        "total_orders",
        "avg_order_value",
        "total_customers",
        "retained_customers",
        _retention_percent().alias("retention_percent"),
        mean(retained_revenue, retained_count).alias("retained_avg_clv"),
        mean(one_time_revenue, one_time_count).alias("one_time_avg_clv"),
        ratio(
            retained_revenue * one_time_count, one_time_revenue * retained_count
        ).alias("clv_multiple"),
        _retention_uplift(lift).alias("retention_uplift"),
        "top_10_revenue_percent",
    )
