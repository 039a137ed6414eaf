"""Customer revenue concentration metrics."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    desc_nulls_first,
    expr,
    lit,
    when,
    year,
)

from tillscope.functions.money import MONEY_TYPE, or_zero, percent, ratio, total
from tillscope.operators.ordering import (
    compute_quantile_bounds,
    quantile_bucket,
    with_running_totals,
)
from tillscope.operators.relational import global_aggregates
from tillscope.operators.rollups import prepare_purchases, roll_up
from tillscope.sources.scratch import materialize


def with_top_revenue(customers: DataFrame, n: int) -> DataFrame:
    """Add `top_revenue`: the revenue of customers ranked in the top `n`, otherwise null.

    Ties share a rank and null revenues rank first. The minimum revenue of the top `n` rows serves
    as an exact threshold, which avoids ranking all customers.
    """
    top_customers = customers.orderBy(desc_nulls_first("revenue")).limit(n)
    cutoff = global_aggregates(top_customers, least=F.min("revenue")).least
    return customers.withColumn(
        "top_revenue", when(col("revenue") >= cutoff, col("revenue"))
    )


def revenue_concentration(orders: DataFrame, n: int = 10) -> DataFrame:
    """Compute the revenue and revenue share of the top `n` customers, including ties."""
    customers = roll_up(orders, "customer_id").select("revenue")
    return with_top_revenue(customers, n).agg(
        total("top_revenue").alias("top_10_revenue"),
        total("revenue").alias("total_revenue"),
        percent(total("top_revenue"), total("revenue")).alias("top_10_revenue_percent"),
    )


def revenue_pareto(orders: DataFrame) -> DataFrame:
    """Rank known customers with positive revenue, highest first, and add their cumulative share."""
    customers = (
        roll_up(orders, "customer_id")
        .filter(col("customer_id").isNotNull() & (col("revenue") > 0))
        .select("customer_id", "revenue", lit(1).alias("customers"))
    )
    sort_keys = [desc("revenue"), "customer_id"]
    return with_running_totals(
        customers, [], sort_keys, ["customers", "revenue"]
    ).select(
        "customer_id",
        "revenue",
        col("running_customers").alias("revenue_position"),
        col("running_revenue").cast(MONEY_TYPE).alias("cumulative_revenue"),
        percent(col("running_revenue"), col("total_revenue")).alias(
            "cumulative_percent"
        ),
        expr("int(1 + 10 * (running_customers - 1) div total_customers)").alias(
            "decile"
        ),
    )


def monthly_concentration(orders: DataFrame) -> DataFrame:
    """Compute the monthly top-ten share, minimum buyers for half of revenue, and Gini coefficient.

    Buyers with equal spend are grouped into one tier, whose ranks are summed in closed form.
    """
    tiers = (
        roll_up(prepare_purchases(orders), "customer_id", "month")
        .filter(col("revenue") > 0)
        .groupBy("month", col("revenue").alias("spend"))
        .agg(count("*").alias("buyers"))
        .withColumn("revenue", (col("spend") * col("buyers")).cast(MONEY_TYPE))
    )
    ranked = with_running_totals(
        tiers, ["month"], [desc("spend")], ["buyers", "revenue"]
    )
    buyers = col("buyers")
    revenue = col("revenue")
    spend = col("spend")
    rank_offset = col("running_buyers") - buyers
    # Revenue still needed after the higher tiers to reach 50%, doubled to stay in whole cents.
    shortfall = col("total_revenue") - (col("running_revenue") - revenue) * 2
    remainder = shortfall % (spend * 2)
    buyers_needed = ((shortfall - remainder) / (spend * 2)).cast("bigint") + (
        remainder > 0
    ).cast("bigint")
    reaches_half = (shortfall > 0) & (shortfall <= revenue * 2)
    gini_numerator = F.sum((col("total_buyers") - rank_offset * 2 - buyers) * revenue)
    return ranked.groupBy("month").agg(
        F.sum(buyers).alias("buyers"),
        total(revenue).alias("revenue"),
        percent(total(when(rank_offset < 10, revenue)), total(revenue)).alias(
            "top_10_percent"
        ),
        F.max(when(reaches_half, rank_offset + buyers_needed)).alias("buyers_for_half"),
        ratio(gini_numerator, F.sum(buyers) * total(revenue), 4)
        .cast("decimal(5,4)")
        .alias("gini"),
    )


def value_tier_migration(orders: DataFrame, as_of: date, tiers: int = 5) -> DataFrame:
    """Compute year-over-year transitions between spend tiers to measure top-tier retention.

    Each year's buyers are bucketed into `tiers` spend quantiles, with 1 the lowest. A `next_tier`
    of 0 means no order in the next year. A year is reported only if the next has ended by `as_of`.
    """
    yearly = materialize(
        prepare_purchases(orders, as_of)
        .groupBy("customer_id", year("order_date").alias("year"))
        .agg(total("order_amount").alias("revenue"))
    )
    tier = quantile_bucket(col("revenue"), (col("bounds")[k] for k in range(tiers - 1)))
    next_year_window = (
        Window.partitionBy("customer_id").orderBy("year").rangeBetween(1, 1)
    )
    # The quantile bounds are small enough to broadcast: one row per year.
    transitions = (
        yearly.join(
            broadcast(compute_quantile_bounds(yearly, ["year"], "revenue", tiers)),
            "year",
        )
        .select(
            "year",
            tier.alias("tier"),
            or_zero(F.max(tier).over(next_year_window)).alias("next_tier"),
            "revenue",
            or_zero(F.max("revenue").over(next_year_window)).alias("next_revenue"),
        )
        .filter(col("year") + 1 < (as_of + timedelta(days=1)).year)
        .groupBy("year", "tier", "next_tier")
        .agg(
            count("*").alias("customer_count"),
            total("revenue").alias("revenue"),
            total("next_revenue").alias("next_revenue"),
        )
    )
    tier_size = F.sum("customer_count").over(Window.partitionBy("year", "tier"))
    return transitions.withColumn(
        "tier_percent", percent(col("customer_count"), tier_size)
    )
