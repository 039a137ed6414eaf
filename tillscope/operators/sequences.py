"""Per-customer order sequences, sorted by date with ties broken by lowest order id."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    datediff,
    desc,
    get,
    inline,
    lag,
    lead,
    lit,
    pmod,
    product,
    row_number,
    sort_array,
    struct,
    unix_date,
    when,
)

from tillscope.functions.money import MONEY_TYPE, mean, or_zero, percent, total
from tillscope.operators.ordering import (
    RANGE_ID,
    assign_range_ids,
    repartition_by_range_id,
)
from tillscope.operators.relational import filter_not_null, global_aggregates, union_all
from tillscope.operators.rollups import (
    filter_dated_purchases,
    prepare_purchases,
    roll_up,
)
from tillscope.session import shuffle_partitions
from tillscope.sources.scratch import materialize


def _find_hot_customers(orders: DataFrame) -> DataFrame:
    """Find customers whose orders exceed a quarter of a partition (at most four per partition)."""
    order_counts = roll_up(orders, "customer_id").select("customer_id", "order_count")
    global_totals = global_aggregates(order_counts, orders=F.sum("order_count"))
    orders_per_partition = global_totals.orders / shuffle_partitions(
        orders.sparkSession
    )
    return order_counts.filter(col("order_count") > orders_per_partition / 4)


def compute_carryover_totals(ranged_orders: DataFrame, lookback_days: int) -> DataFrame:
    """Compute prior-order totals for each range that starts partway through a customer's history.

    Emits one row for the day on which the range starts, one for each day of the lookback, and
    one for everything older. The windows process at most one row per customer, day and range.
    """
    metric_cols = ["orders", "order_amount"]

    def sum_over(window: WindowSpec) -> Column:
        sums = (F.sum(name).over(window).alias(name) for name in metric_cols)
        return struct(F.max("order_date").over(window).alias("order_date"), *sums)

    partial_totals = ranged_orders.groupBy("customer_id", "order_date", RANGE_ID).agg(
        count("*").alias("orders"), total("order_amount").alias("order_amount")
    )
    sequence_window = Window.partitionBy("customer_id").orderBy("order_date", RANGE_ID)
    same_day_window = Window.partitionBy("customer_id", "order_date").orderBy(RANGE_ID)
    same_day_carryover = sum_over(
        same_day_window.rowsBetween(Window.unboundedPreceding, -1)
    ).alias("that_day")
    range_start = when(
        lag(RANGE_ID).over(sequence_window) < col(RANGE_ID),
        struct(RANGE_ID, same_day_carryover),
    )
    daily_totals = partial_totals.withColumn("begins", range_start).groupBy(
        "customer_id", "order_date"
    )
    daily_totals = daily_totals.agg(
        collect_list("begins").alias("begins"),
        *(F.sum(c).alias(c) for c in metric_cols),
    )

    date_window = Window.partitionBy("customer_id").orderBy(unix_date("order_date"))
    lookback_totals = collect_list(struct("order_date", *metric_cols))
    prior_totals = daily_totals.select(
        "customer_id",
        "begins",
        sum_over(
            date_window.rangeBetween(Window.unboundedPreceding, -lookback_days - 1)
        ).alias("older"),
        lookback_totals.over(date_window.rangeBetween(-lookback_days, -1)).alias(
            "recent"
        ),
    )
    carryover_rows = inline(concat(array("older", "that_day"), "recent"))
    range_carryovers = prior_totals.select(
        "customer_id", "older", "recent", inline("begins")
    )
    return filter_not_null(
        range_carryovers.select("customer_id", RANGE_ID, carryover_rows), "orders"
    )


def order_sequence(orders: DataFrame, lookback_days: int = 60) -> DataFrame:
    """Compute each order's number, days since the last, running revenue and recent order count.

    One customer may account for a large share of all orders. Hot customers' histories are split
    into evenly sized ranges, each seeded with carryover totals so that window results stay exact.
    All other histories are left unsplit and shuffled once.
    """
    keys = ["customer_id", "order_date", "order_id"]
    purchases = prepare_purchases(orders).select(*keys, "order_amount")
    hot_customers = broadcast(materialize(_find_hot_customers(purchases)))
    purchases = purchases.withColumn("orders", lit(1))
    hash_bucket = pmod(
        F.hash("customer_id"), lit(shuffle_partitions(orders.sparkSession))
    )
    regular_orders = purchases.join(
        hot_customers, "customer_id", "left_anti"
    ).withColumn(RANGE_ID, hash_bucket)
    hot_orders = assign_range_ids(
        purchases.join(hot_customers, "customer_id", "left_semi"), keys
    )
    combined = union_all(
        [
            regular_orders,
            hot_orders,
            compute_carryover_totals(hot_orders, lookback_days),
        ]
    )
    combined = repartition_by_range_id(combined).withColumn(
        "day", unix_date("order_date")
    )

    history_window = Window.partitionBy(RANGE_ID, "customer_id")
    sequence_window = history_window.orderBy("day", asc_nulls_first("order_id"))
    running_window = sequence_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def count_orders_until(days_ago: int) -> Column:
        window = history_window.orderBy("day").rangeBetween(
            Window.unboundedPreceding, -days_ago
        )
        return or_zero(F.sum("orders").over(window))

    recent_order_count = count_orders_until(1) - count_orders_until(lookback_days + 1)
    sequenced = combined.select(
        "order_id",
        "customer_id",
        "order_date",
        F.sum("orders").over(running_window).alias("order_number"),
        datediff("order_date", lag("order_date").over(sequence_window)).alias(
            "days_since_previous"
        ),
        F.sum("order_amount")
        .over(running_window)
        .cast(MONEY_TYPE)
        .alias("running_revenue"),
        recent_order_count.alias(f"orders_prior_{lookback_days}d"),
    )
    return sequenced.filter(col("order_id").isNotNull())


def repeat_purchase_ladder(orders: DataFrame, stages: int = 10) -> DataFrame:
    """Count the customers who reach each order number and those who go on to order again.

    Spark pushes the row number limit down to each map task, so long histories are truncated
    before the shuffle.
    """
    sequence_window = Window.partitionBy("customer_id").orderBy(
        "order_date", "order_id"
    )
    funnel_orders = (
        filter_dated_purchases(orders)
        .withColumn("stage", row_number().over(sequence_window))
        .filter(col("stage") <= stages + 1)
        .withColumn(
            "wait", datediff(lead("order_date").over(sequence_window), "order_date")
        )
        .filter(col("stage") <= stages)
    )
    reached_count = count("*")
    continued_count = count("wait")
    return funnel_orders.groupBy("stage").agg(
        reached_count.alias("reached"),
        continued_count.alias("continued"),
        percent(continued_count, reached_count).alias("continue_percent"),
        mean(F.sum("order_amount"), count("order_amount")).alias("avg_order_value"),
        mean(F.sum("wait"), continued_count).alias("avg_days_to_next"),
    )


def second_order_survival(orders: DataFrame, as_of: date) -> DataFrame:
    """Compute the Kaplan-Meier curve of days between a customer's first two distinct order dates.

    Customers who have not returned by `as_of` are right-censored at that date.
    """
    order_dates = sort_array(collect_set("order_date"))
    customers = (
        filter_dated_purchases(orders, as_of)
        .groupBy("customer_id")
        .agg(
            get(order_dates, 0).alias("first_day"),
            get(order_dates, 1).alias("second_day"),
        )
    )
    duration = datediff(coalesce("second_day", lit(as_of)), "first_day")
    duration_counts = customers.groupBy(duration.alias("duration_days")).agg(
        count("*").alias("customers"), count("second_day").alias("returned_customers")
    )
    # The unpartitioned windows below only process one row per distinct duration.
    at_risk_count = F.sum("customers").over(Window.orderBy(desc("duration_days")))
    conditional_survival = 1 - col("returned_customers") / col("still_waiting")
    return (
        duration_counts.select(
            "duration_days", at_risk_count.alias("still_waiting"), "returned_customers"
        )
        .filter(col("returned_customers") > 0)
        .withColumn(
            "survival",
            product(conditional_survival).over(Window.orderBy("duration_days")),
        )
    )
