"""Approximate metrics from fixed-size sketches, for when exact results are not worth a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
)

from tillscope.functions.dates import month_start, calendar_months_between
from tillscope.operators.relational import filter_not_null
from tillscope.operators.rollups import filter_dated_purchases
from tillscope.operators.skew import find_frequent_values, sketch_merge_key

# A HyperLogLog sketch of 2^14 registers takes 16 KB and has a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# A theta sketch of 2^16 entries takes under 1 MB. It is exact up to that many customers and has a
# standard error of 0.4% beyond.
_THETA_LG_NOM_ENTRIES = 16

# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def _build_monthly_sketches(
    orders: DataFrame, sketch_agg: Column, merge_agg: Column
) -> DataFrame:
    return (
        filter_dated_purchases(orders)
        .groupBy(month_start("order_date").alias("month"), sketch_merge_key())
        .agg(count("*").alias("order_count"), sketch_agg.alias("buyers"))
        .groupBy("month")
        .agg(F.sum("order_count").alias("order_count"), merge_agg.alias("buyers"))
    )


def monthly_buyer_hll_sketches(orders: DataFrame) -> DataFrame:
    """Return monthly order counts and HyperLogLog sketches of buyers, which support union."""
    return _build_monthly_sketches(
        orders, hll_sketch_agg("customer_id", _HLL_LG_CONFIG_K), hll_union_agg("buyers")
    )


def monthly_buyer_theta_sketches(orders: DataFrame) -> DataFrame:
    """Return monthly order counts and theta sketches of buyers, which support intersection."""
    sketch_agg = theta_sketch_agg("customer_id", _THETA_LG_NOM_ENTRIES)
    return _build_monthly_sketches(
        orders, sketch_agg, theta_union_agg("buyers", _THETA_LG_NOM_ENTRIES)
    )


def approx_active_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per month, quarter, year and overall.

    Expects the output of `monthly_buyer_hll_sketches`.
    """
    periods = array(
        *(
            struct(lit(unit), trunc("month", unit))
            for unit in ("month", "quarter", "year")
        ),
        struct(lit("all"), lit(None).cast("date")),
    )
    buyer_estimate = hll_sketch_estimate(hll_union_agg("buyers"))
    return (
        sketches.select(inline(periods).alias("period_type", "period_start"), "*")
        .groupBy("period_type", "period_start")
        .agg(
            F.sum("order_count").alias("order_count"),
            buyer_estimate.alias("approx_buyers"),
        )
    )


def approx_month_overlap(sketches: DataFrame) -> DataFrame:
    """Estimate the buyer overlap for each pair of months from `monthly_buyer_theta_sketches`."""
    following_window = Window.orderBy("month").rowsBetween(1, Window.unboundedFollowing)
    month_pairs = sketches.select(
        "month", collect_list("month").over(following_window).alias("later")
    ).select(col("month").alias("earlier_month"), explode("later").alias("later_month"))
    buyer_sketches = sketches.select("month", "buyers")
    intersection = theta_intersection("earlier_buyers", "later_buyers")
    return (
        month_pairs.join(
            buyer_sketches.toDF("earlier_month", "earlier_buyers"),
            "earlier_month",
            "left",
        )
        .join(buyer_sketches.toDF("later_month", "later_buyers"), "later_month", "left")
        .select(
            "earlier_month",
            "later_month",
            calendar_months_between("earlier_month", "later_month").alias(
                "months_apart"
            ),
            theta_sketch_estimate(intersection).alias("approx_shared_buyers"),
        )
    )


def approx_order_value_quantiles(
    orders: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate order amount percentiles per month, with a rank error of at most 0.05%."""
    quantiles = [percentile / 100 for percentile in percentiles]
    amounts = percentile_approx("order_amount", quantiles, _QUANTILE_ACCURACY)
    percentile_array = lit(list(percentiles)).alias("percent_point")
    return (
        filter_not_null(orders, "order_date", "order_amount")
        .groupBy(month_start("order_date").alias("month"))
        .agg(count("*").alias("order_count"), amounts.alias("approx_amount"))
        .select(
            "month",
            "order_count",
            inline(arrays_zip(percentile_array, "approx_amount")),
        )
        .select("month", "percent_point", "order_count", "approx_amount")
    )


def approx_heavy_buyers(orders: DataFrame, share: float = 0.001) -> DataFrame:
    """Find all customers with at least `share` of the orders, and none with less than half that."""
    heavy_hitters = find_frequent_values(
        filter_not_null(orders, "customer_id"), col("customer_id"), share * 0.75
    )
    return heavy_hitters.toDF("customer_id", "approx_orders", "total_orders")
