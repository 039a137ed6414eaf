"""Retention, lifetime value and conversion reports based on customers' first purchases."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    desc,
    desc_nulls_first,
    explode_outer,
    struct,
    when,
)

from tillscope.functions.dates import month_start
from tillscope.functions.labels import MID_SPEND_RANGE, has_reordered, spend_band
from tillscope.functions.money import mean, or_zero, percent, total
from tillscope.operators.ordering import with_running_totals
from tillscope.operators.products import build_baskets
from tillscope.operators.rollups import (
    cohort_months,
    filter_dated_purchases,
    rollup_measures,
    prepare_purchases,
    roll_up,
    with_first_month,
)


def retention_by_first_spend(
    orders: DataFrame, mid_spend: tuple[int, int] = MID_SPEND_RANGE
) -> DataFrame:
    """Count customers who ordered again on a later day, by first-month spend band."""
    band = spend_band(col("first_month_spend"), "spend", mid_spend)
    return (
        with_first_month(orders)
        .filter(col("last_order_date") > col("first_order_date"))
        .groupBy(band.alias("spend_segment"))
        .agg(count("*").alias("retained_customers"))
        .orderBy(desc("retained_customers"), "spend_segment")
    )


def value_by_first_spend(
    orders: DataFrame, mid_spend: tuple[int, int] = MID_SPEND_RANGE
) -> DataFrame:
    """Compute average lifetime revenue, including the first month, by first-month spend band."""
    band = spend_band(col("first_month_spend"), "first_spend", mid_spend)
    return (
        with_first_month(orders)
        .filter(col("first_month").isNotNull())
        .groupBy(band.alias("first_purchase_quality"))
        .agg(mean(F.sum("revenue"), count("revenue")).alias("avg_lifetime_value"))
        .orderBy(desc_nulls_first("avg_lifetime_value"), "first_purchase_quality")
    )


def first_spend_scorecard(
    orders: DataFrame, mid_spend: tuple[int, int] = MID_SPEND_RANGE
) -> DataFrame:
    """Compute retention rates, later revenue and median lifetime value by first-month spend band.

    Using rates and revenue after the first month avoids two biases in the simpler reports: counts
    favour the largest band, and lifetime revenue includes the spend that defines the band.
    """
    months_since = col("months_since")
    revenue = col("revenue")
    customer_stats = (
        cohort_months(filter_dated_purchases(orders))
        .groupBy("customer_id")
        .agg(
            *rollup_measures(),
            total(when(months_since == 0, revenue)).alias("first_month_spend"),
            total(when(months_since > 0, revenue)).alias("later_revenue"),
            bool_or(months_since == 1).alias("next_month"),
        )
    )
    value_distribution = customer_stats.groupBy(
        spend_band(col("first_month_spend"), "spend", mid_spend).alias("spend_segment"),
        or_zero(revenue).alias("lifetime_value"),
    ).agg(
        count("*").alias("customers"),
        count_if(has_reordered()).alias("repeat"),
        count_if(col("last_order_date") > col("first_order_date")).alias("later_day"),
        count_if("next_month").alias("next_month"),
        or_zero(total("later_revenue")).alias("later_revenue"),
    )
    cumulative_df = with_running_totals(
        value_distribution, ["spend_segment"], ["lifetime_value"], ["customers"]
    )
    is_upper_half = col("running_customers") * 2 >= col("total_customers")
    customer_count = F.sum("customers")
    return cumulative_df.groupBy("spend_segment").agg(
        customer_count.alias("customer_count"),
        *(
            percent(F.sum(metric), customer_count).alias(f"{metric}_percent")
            for metric in ("repeat", "later_day", "next_month")
        ),
        mean(F.sum("later_revenue"), customer_count).alias("avg_later_revenue"),
        F.min(when(is_upper_half, col("lifetime_value"))).alias(
            "median_lifetime_value"
        ),
    )


def retention_by_first_category(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute retention rate and average lifetime value for each category in customers' first orders."""
    first_order = F.min(struct("order_date", "order_id"))
    customer_stats = (
        prepare_purchases(orders)
        .groupBy("customer_id")
        .agg(
            first_order.order_id.alias("order_id"),
            (F.max("order_date") > first_order.order_date).alias("returned"),
            total("order_amount").alias("revenue"),
        )
    )
    customer_count = count("*")
    retained_count = count_if("returned")
    return (
        customer_stats.join(build_baskets(items), "order_id", "left")
        .withColumn("product_category", explode_outer("categories"))
        .groupBy("product_category")
        .agg(
            customer_count.alias("customer_count"),
            retained_count.alias("returned_customers"),
            percent(retained_count, customer_count).alias("return_percent"),
            mean(F.sum("revenue"), customer_count).alias("avg_lifetime_value"),
        )
    )


def signup_conversion(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute signup-to-purchase conversion and median days to first order by signup month."""
    delay, signups = col("delay"), col("signups")
    delay_counts = (
        customers.join(roll_up(orders, "customer_id"), "customer_id", "left")
        .groupBy(
            month_start("signup_date").alias("signup_month"),
            datediff("first_order_date", "signup_date").alias("delay"),
        )
        .agg(count("*").alias("signups"), count("order_count").alias("buyers"))
    )
    month_window = Window.partitionBy("signup_month")
    conversions = F.sum(when(delay >= 0, signups))
    is_upper_half = conversions.over(
        month_window.orderBy("delay")
    ) * 2 >= conversions.over(month_window)
    return (
        delay_counts.withColumn("upper_half", is_upper_half)
        .groupBy("signup_month")
        .agg(
            F.sum(signups).alias("signups"),
            F.sum("buyers").alias("buyers"),
            or_zero(F.sum(when(delay < 0, signups))).alias("bought_before_signup"),
            or_zero(F.sum(when(delay.between(0, 30), signups))).alias("converted_30d"),
            percent(F.sum("buyers"), F.sum(signups)).alias("conversion_percent"),
            F.min(when(col("upper_half"), delay)).alias("median_delay_days"),
        )
    )
