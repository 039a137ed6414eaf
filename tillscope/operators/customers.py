"""Customer-level metrics: lifetime value, order frequency, spend trends and RFM scores."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_and,
    coalesce,
    col,
    count,
    datediff,
    desc,
    desc_nulls_first,
    lag,
    lit,
    struct,
    when,
)

from tillscope.functions.dates import to_month_index
from tillscope.functions.labels import has_reordered
from tillscope.functions.money import (
    MONEY_TYPE,
    line_total,
    mean,
    or_zero,
    ratio,
    total,
)
from tillscope.operators.ordering import compute_quantile_bounds, quantile_bucket
from tillscope.operators.products import join_items_to_orders
from tillscope.operators.relational import filter_not_null
from tillscope.operators.rollups import rollup_measures, prepare_purchases, roll_up
from tillscope.sources.schemas import CUSTOMERS
from tillscope.sources.scratch import materialize


def top_customers(orders: DataFrame, customers: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` customers by total spend, excluding ids missing from `customers`.

    Null totals come first, as in a descending SQL sort. Ties are broken by ascending customer id.
    """
    return (
        roll_up(orders, "customer_id")
        .join(customers, "customer_id")
        .select("customer_id", "customer_name", col("revenue").alias("total_spent"))
        .orderBy(desc_nulls_first("total_spent"), "customer_id")
        .limit(n)
    )


def repeat_customers(orders: DataFrame, min_orders: int = 2) -> DataFrame:
    """Return customers with at least `min_orders` orders, sorted by descending order count."""
    return (
        roll_up(orders, "customer_id")
        .filter(col("order_count") >= min_orders)
        .select("customer_id", "order_count")
        .orderBy(desc("order_count"), asc_nulls_last("customer_id"))
    )


def customer_lifetime_value(orders: DataFrame) -> DataFrame:
    """Return order count, average order value and total spend per customer, highest spend first."""
    return (
        roll_up(orders, "customer_id")
        .select(
            "customer_id",
            col("order_count").alias("total_orders"),
            mean(col("revenue"), col("priced_orders")).alias("avg_order_value"),
            col("revenue").alias("lifetime_value"),
        )
        .orderBy(desc_nulls_first("lifetime_value"), asc_nulls_last("customer_id"))
    )


def days_between_orders(orders: DataFrame) -> DataFrame:
    """Return each repeat customer's average days between consecutive dated orders, shortest first.

    The intervals sum to the span from the first order to the last, so orders need not be sorted.
    """
    span_days = datediff("last_order_date", "first_order_date")
    avg_gap_days = mean(span_days, col("dated_orders") - 1)
    return (
        roll_up(orders, "customer_id")
        .filter(has_reordered() & (col("dated_orders") > 0))
        .select("customer_id", avg_gap_days.alias("avg_days_between_orders"))
        .orderBy(
            asc_nulls_last("avg_days_between_orders"), asc_nulls_last("customer_id")
        )
    )


def rising_spend_customers(orders: DataFrame) -> DataFrame:
    """Return customers whose spend in any month exceeded that of their previous active month."""
    customer_window = Window.partitionBy("customer_id").orderBy(asc_nulls_last("month"))
    return (
        roll_up(orders, "customer_id", "month")
        .withColumn("previous", lag("revenue").over(customer_window))
        .filter(col("revenue") > col("previous"))
        .select("customer_id")
        .distinct()
    )


def spend_trend(orders: DataFrame, min_months: int = 3) -> DataFrame:
    """Compute each customer's least-squares slope of monthly spend and longest monthly streak.

    Only customers with at least `min_months` active months are included.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("x")
    x = col("x")
    y = col("revenue")
    n = col("active_months")
    is_consecutive = coalesce(x - lag(x).over(customer_window) == 1, lit(False))
    customer_stats = (
        roll_up(prepare_purchases(orders), "customer_id", "month")
        .withColumn("x", to_month_index("month").cast("bigint"))
        .withColumns(
            {
                "rose": y > lag(y).over(customer_window),
                "run_start": when(~is_consecutive, x),
            }
        )
        .withColumn("streak", x - F.max("run_start").over(customer_window) + 1)
        .groupBy("customer_id")
        .agg(
            count("*").cast("int").alias("active_months"),
            bool_and("rose").alias("always_rising"),
            F.max("streak").cast("int").alias("longest_streak"),
            F.sum(x).alias("x"),
            F.sum(y).alias("revenue"),
            F.sum(x * x).alias("xx"),
            F.sum(x * y).alias("xy"),
        )
    )
    slope = ratio(n * col("xy") - x * y, n * col("xx") - x * x)
    return customer_stats.filter(n >= min_months).select(
        "customer_id",
        n,
        slope.alias("monthly_slope"),
        "always_rising",
        "longest_streak",
    )


def recency_frequency_spend(orders: DataFrame, as_of: date) -> DataFrame:
    """Return each buyer's days since last order, order count and revenue at the `as_of` date."""
    return roll_up(prepare_purchases(orders, as_of), "customer_id").select(
        "customer_id",
        datediff(lit(as_of), "last_order_date").alias("recency_days"),
        "order_count",
        "revenue",
    )


def rfm_scores(orders: DataFrame, as_of: date, levels: int = 5) -> DataFrame:
    """Assign RFM scores from 1 to `levels` by the exact fraction of buyers ranked strictly lower.

    Each score depends on only `levels - 1` quantile bounds, so customers are never sorted or joined.
    """
    buyers = materialize(recency_frequency_spend(orders, as_of))
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("order_count"),
        "monetary_score": col("revenue"),
    }
    metrics_df = buyers.select(
        *(metric.cast(MONEY_TYPE).alias(score) for score, metric in metrics.items())
    )
    unpivoted_df = metrics_df.unpivot([], list(metrics), "score", "merit")
    bounds = dict(
        compute_quantile_bounds(unpivoted_df, ["score"], "merit", levels).collect()
    )
    return buyers.withColumns(
        {
            score: quantile_bucket(metric, bounds.get(score, ()))
            for score, metric in metrics.items()
        }
    )


def customer_mart(
    customers: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Build one row per customer: attributes, order metrics, top payment method and top category.

    Ties between methods or categories are broken by name, in ascending code point order.
    """
    method = col("payment_method")
    most_used_method = F.min(
        when(method.isNotNull(), struct(-col("order_count"), method))
    )
    order_summary = (
        roll_up(orders, "customer_id", "payment_method")
        .groupBy("customer_id")
        .agg(
            *rollup_measures(),
            most_used_method.payment_method.alias("usual_payment_method"),
        )
    )
    complete_items = filter_not_null(items, "product_category", "quantity", "price")
    top_by_spend = F.min(struct(-col("spend"), "product_category"))
    top_categories = (
        join_items_to_orders(complete_items, orders.select("order_id", "customer_id"))
        .groupBy("customer_id", "product_category")
        .agg(F.sum(line_total()).alias("spend"))
        .groupBy("customer_id")
        .agg(top_by_spend.product_category.alias("top_category"))
    )
    customer_type = (
        when(col("order_count").isNull(), "no_orders")
        .when(has_reordered(), "repeat_customer")
        .otherwise("one_time_customer")
    )
    return (
        customers.join(order_summary, "customer_id", "left")
        .join(top_categories, "customer_id", "left")
        .select(
            *CUSTOMERS.columns,
            or_zero("order_count").alias("order_count"),
            "revenue",
            "first_order_date",
            "last_order_date",
            customer_type.alias("customer_type"),
            "usual_payment_method",
            "top_category",
        )
    )


def account_totals(
    customers: DataFrame, orders: DataFrame, items: DataFrame
) -> DataFrame:
    """Add order count, revenue and line count to each customer to reconcile all three tables."""
    line_counts = items.groupBy("order_id").agg(count("*").alias("line_count"))
    totals = (
        orders.join(line_counts, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            count("*").alias("order_count"),
            total("order_amount").alias("revenue"),
            F.sum("line_count").alias("line_count"),
        )
    )
    return customers.join(totals, "customer_id", "left").fillna(
        0, ["order_count", "line_count"]
    )
