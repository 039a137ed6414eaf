"""Customer activity over time: cohorts, monthly flows and rolling activity.

Per-customer arrays and windows hold one entry per active month or day, and unpartitioned windows
hold one row per month, pair of months or day. Both are bounded by the date range, regardless of
order volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_append,
    array_contains,
    array_min,
    arrays_zip,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_from_unix_date,
    explode,
    first,
    inline,
    lag,
    lead,
    least,
    lit,
    sequence,
    size,
    sort_array,
    stack,
    unix_date,
    when,
)

from tillscope.functions.dates import calendar_months_between
from tillscope.functions.money import MONEY_TYPE, mean, or_zero, percent, total
from tillscope.operators.relational import filter_not_null, union_all
from tillscope.operators.rollups import (
    as_rollup,
    cohort_months,
    prepare_purchases,
    roll_up,
)


def active_months(orders: DataFrame) -> DataFrame:
    """Collect each customer's distinct `months`, including a null if they have undated orders."""
    months = collect_set("month")
    has_null = bool_or(col("month").isNull())
    with_null = when(has_null, array_append(months, lit(None).cast("date"))).otherwise(
        months
    )
    return as_rollup(orders).groupBy("customer_id").agg(with_null.alias("months"))


def count_cohort_activity(
    customers: DataFrame, months_col: str = "months"
) -> DataFrame:
    """Count customers per cohort and activity month from each customer's array of active months."""
    return (
        customers.withColumn("cohort_month", array_min(months_col))
        .select("cohort_month", explode(months_col).alias("activity_month"))
        .groupBy("cohort_month", "activity_month")
        .agg(count("*").alias("active_customers"))
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Count distinct active customers by first order month and activity month."""
    return count_cohort_activity(
        filter_not_null(active_months(orders), "customer_id")
    ).orderBy(asc_nulls_last("cohort_month"), asc_nulls_last("activity_month"))


def monthly_retention(orders: DataFrame) -> DataFrame:
    """Compute the share of each month's buyers who also bought in the previous calendar month.

    This is backward-looking; see `monthly_customer_flows` for forward retention.
    """
    active_previous_month = array_contains("months", add_months("month", -1))
    retained = count(when(active_previous_month, col("customer_id")))
    return (
        active_months(orders)
        .withColumn("month", explode("months"))
        .groupBy("month")
        .agg(percent(retained, count("customer_id")).alias("retention_rate_percent"))
        .orderBy(asc_nulls_last("month"))
    )


def monthly_load_metrics(orders: DataFrame, loaded: DataFrame) -> DataFrame:
    """Compute monthly orders, revenue, buyers, new buyers and newly `loaded` orders."""
    is_new = col("customer_id").isNotNull() & (col("months_since") == 0)
    loaded_orders = as_rollup(loaded).select(
        "month", col("order_count").alias("loaded_orders")
    )
    return (
        union_all([cohort_months(orders), loaded_orders])
        .groupBy("month")
        .agg(
            F.sum("order_count").alias("order_count"),
            count("loaded_orders").alias("loaded_orders"),
            total("revenue").alias("revenue"),
            count("customer_id").alias("buyers"),
            count_if(is_new).alias("new_buyers"),
        )
    )


def _fill_missing_months(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Zero-fill missing months from each group's first month to the last month in the dataset."""
    next_month = lead("month").over(Window.partitionBy(*keys).orderBy("month"))
    end_exclusive = add_months(F.max("month").over(Window.partitionBy()), 1)
    gap = calendar_months_between("month", coalesce(next_month, "_end"))
    gaps = df.withColumn("_end", end_exclusive).withColumn("_gap", gap)
    offset = col("_offset")
    value_cols = [name for name in df.columns if name not in (*keys, "month")]
    return gaps.withColumn(
        "_offset", explode(sequence(lit(0), col("_gap") - 1))
    ).select(
        *keys,
        add_months("month", offset).alias("month"),
        *(or_zero(when(offset == 0, col(name))).alias(name) for name in value_cols),
    )


def cohort_matrix(orders: DataFrame) -> DataFrame:
    """Compute retention and cumulative value per customer by cohort and age, without gaps."""
    activity = (
        cohort_months(prepare_purchases(orders))
        .groupBy("cohort_month", "month")
        .agg(count("*").alias("active_customers"), total("revenue").alias("revenue"))
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("month")
    cohort_size = first("active_customers").over(cohort_window)
    return _fill_missing_months(activity, ["cohort_month"]).select(
        "cohort_month",
        calendar_months_between("cohort_month", "month").alias("months_since"),
        cohort_size.alias("cohort_size"),
        "active_customers",
        "revenue",
        percent(col("active_customers"), cohort_size).alias("retention_percent"),
        mean(F.sum("revenue").over(cohort_window), cohort_size).alias(
            "cumulative_value"
        ),
    )


def _monthly_movements(orders: DataFrame) -> DataFrame:
    """Aggregate buyers and revenue for every calendar month by new, retained or returned status."""
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    customer_months = roll_up(
        prepare_purchases(orders), "customer_id", "month"
    ).withColumns(
        {
            "absence": calendar_months_between(
                lag("month").over(customer_window), "month"
            ),
            "previous": lag("revenue").over(customer_window),
        }
    )
    month_gap = col("absence")
    spend = col("revenue")
    previous = col("previous")
    is_new = month_gap.isNull()
    is_retained = month_gap == 1
    has_returned = month_gap > 1
    movements = customer_months.groupBy("month").agg(
        count("*").alias("active_customers"),
        count_if(is_new).alias("new_customers"),
        count_if(is_retained).alias("retained_customers"),
        count_if(has_returned).alias("returned_customers"),
        total(spend).alias("closing_revenue"),
        total(when(is_new, spend)).alias("new_revenue"),
        total(when(has_returned, spend)).alias("returned_revenue"),
        total(when(is_retained & (spend > previous), spend - previous)).alias(
            "expansion"
        ),
        total(when(is_retained & (spend < previous), previous - spend)).alias(
            "contraction"
        ),
        total(when(is_retained, previous)).alias("carried_revenue"),
    )
    return _fill_missing_months(movements)


def _previous_month_value(name: str) -> Column:
    return or_zero(lag(name).over(Window.orderBy("month")))


def monthly_customer_flows(orders: DataFrame) -> DataFrame:
    """Count each month's new, retained and returned buyers, and prior-month buyers who lapsed."""
    opening = _previous_month_value("active_customers")
    retained = col("retained_customers")
    return _monthly_movements(orders).select(
        "month",
        "active_customers",
        "new_customers",
        "retained_customers",
        "returned_customers",
        (opening - retained).alias("lapsed_customers"),
        percent(retained, opening).alias("forward_retention_percent"),
    )


def monthly_revenue_bridge(orders: DataFrame) -> DataFrame:
    """Split the monthly revenue change into new, returned, expansion, contraction and lapsed."""
    opening = _previous_month_value("closing_revenue")
    return _monthly_movements(orders).select(
        "month",
        opening.alias("opening_revenue"),
        "new_revenue",
        "returned_revenue",
        "expansion",
        "contraction",
        (opening - col("carried_revenue")).cast(MONEY_TYPE).alias("lapsed_revenue"),
        "closing_revenue",
    )


def rolling_active_buyers(
    orders: DataFrame, periods: Sequence[int] = (1, 7, 30, 60), revenue_period: int = 30
) -> DataFrame:
    """Compute exact distinct buyer counts over trailing periods for each day with orders.

    A buyer is active from each order date until their next order or the end of the period.
    The counts are running sums of deltas at those interval boundaries, which avoids both exploding
    orders across each day of a period and a distinct count.
    """
    purchases = prepare_purchases(orders).withColumn("day", unix_date("order_date"))
    order_days = purchases.groupBy("customer_id").agg(
        sort_array(collect_set("day")).alias("day")
    )
    next_days = F.slice("day", 2, size("day")).alias("next_day")
    intervals = (
        order_days.select(inline(arrays_zip("day", next_days)))
        .groupBy(
            "day", least(col("next_day") - col("day"), lit(max(periods))).alias("gap")
        )
        .agg(count("*").alias("buyers"))
        .withColumn("period", explode(lit(list(periods))))
    )
    end_day = col("day") + least("gap", "period")
    deltas = stack(lit(2), "day", "buyers", end_day, -col("buyers")).alias(
        "day", "change"
    )
    sales = purchases.groupBy("day").agg(total("order_amount").alias("revenue"))
    period_deltas = {
        f"buyers_{n}d": when(col("period") == n, col("change")) for n in periods
    }
    daily = (
        union_all([intervals.select("period", deltas), sales])
        .groupBy("day")
        .agg(
            total("revenue").alias("revenue"),
            *(F.sum(delta).alias(name) for name, delta in period_deltas.items()),
        )
    )
    day_window = Window.orderBy("day")
    rolling_revenue = F.sum("revenue").over(
        day_window.rangeBetween(1 - revenue_period, 0)
    )
    rolling = daily.select(
        date_from_unix_date("day").alias("order_date"),
        *(F.sum(name).over(day_window).alias(name) for name in period_deltas),
        rolling_revenue.cast(MONEY_TYPE).alias(f"revenue_{revenue_period}d"),
        col("revenue").isNotNull().alias("has_orders"),
    )
    return rolling.filter("has_orders").drop("has_orders")
