"""Product analytics: revenue by category and reconciliation of line items against orders."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    desc_nulls_first,
    lit,
    rank,
    struct,
    when,
)

from tillscope.functions.dates import month_start
from tillscope.functions.money import LINE_MONEY_TYPE, line_total, or_zero, percent
from tillscope.operators.portions import (
    repartition_by_key,
    reduce_by_key,
    estimate_task_count,
)
from tillscope.operators.relational import filter_not_null
from tillscope.operators.skew import salted_join


def join_items_to_orders(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Join line items to their orders, salting very large orders to avoid skew."""
    return salted_join(
        filter_not_null(items, "order_id"), orders, ["order_id"], "order_item_id"
    )


def build_baskets(items: DataFrame) -> DataFrame:
    """Collect each order's distinct `categories`. The array is bounded by the catalogue size."""
    return (
        filter_not_null(items, "order_id", "product_category")
        .groupBy("order_id")
        .agg(collect_set("product_category").alias("categories"))
    )


def main_categories(items: DataFrame) -> DataFrame:
    """Return the category of each order's highest-value line item, breaking ties by lowest id."""
    top_item = F.min(struct(-line_total(), "order_item_id", "product_category"))
    return (
        filter_not_null(items, "product_category", "quantity", "price")
        .groupBy("order_id")
        .agg(top_item.product_category.alias("main_category"))
    )


def category_revenue(items: DataFrame) -> DataFrame:
    """Sum quantity times price per category, including line items with no matching order."""
    return (
        items.groupBy("product_category")
        .agg(F.sum(line_total()).cast(LINE_MONEY_TYPE).alias("revenue"))
        .orderBy(desc_nulls_first("revenue"), asc_nulls_last("product_category"))
    )


def category_monthly_mix(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute orders, buyers, units, revenue, revenue share and rank per category and month."""
    dated_orders = filter_not_null(orders, "order_date").select(
        "order_id", "customer_id", month_start("order_date").alias("month")
    )
    sums = [
        F.sum("units").alias("units"),
        F.sum("revenue").cast(LINE_MONEY_TYPE).alias("revenue"),
    ]
    # The distinct order count needs this pre-aggregation, which also reduces skew from large orders.
    order_category_totals = (
        filter_not_null(items, "quantity", "price")
        .withColumns({"units": col("quantity"), "revenue": line_total()})
        .groupBy("order_id", "product_category")
        .agg(*sums)
    )
    monthly_category_totals = (
        order_category_totals.join(dated_orders, "order_id")
        .groupBy("month", "product_category")
        .agg(
            count("*").alias("order_count"),
            count_distinct("customer_id").alias("buyers"),
            *sums,
        )
    )
    month_window = Window.partitionBy("month")
    return monthly_category_totals.withColumns(
        {
            "revenue_percent": percent(
                col("revenue"), F.sum("revenue").over(month_window)
            ),
            "revenue_rank": rank().over(month_window.orderBy(desc("revenue"))),
        }
    )


def _aggregate_by_order(lines: DataFrame) -> DataFrame:
    return lines.groupBy("order_id").agg(
        F.sum("line_count").alias("line_count"),
        F.sum("line_total").cast(LINE_MONEY_TYPE).alias("line_total"),
        bool_or("has_gaps").alias("has_gaps"),
    )


def order_item_reconciliation(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return orders that fail reconciliation and orphaned line items, with the reason in `status`."""
    line_metrics = items.select(
        "order_id",
        lit(1).alias("line_count"),
        line_total().alias("line_total"),
        (col("quantity").isNull() | col("price").isNull()).alias("has_gaps"),
    )
    num_tasks = estimate_task_count(orders, items)
    line_totals = reduce_by_key(
        line_metrics, ["order_id"], _aggregate_by_order, num_tasks
    )
    booked = orders.select("order_id", "order_amount", lit(True).alias("booked"))
    difference = (col("order_amount") - col("line_total")).cast(LINE_MONEY_TYPE)
    status = (
        when(col("booked").isNull(), "no_order")
        .when(col("line_count").isNull(), "no_lines")
        .when(col("order_amount").isNull() | col("has_gaps"), "incomplete")
        .when(difference != 0, "mismatch")
    )
    comparison = (
        repartition_by_key(booked, ["order_id"], num_tasks)
        .join(line_totals, "order_id", "full")
        .select(
            "order_id",
            "order_amount",
            or_zero("line_count").alias("line_count"),
            "line_total",
            difference.alias("difference"),
            status.alias("status"),
        )
    )
    return filter_not_null(comparison, "status")
