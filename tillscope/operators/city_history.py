"""Customer city history (SCD Type 2), for attributing orders to the city as of the order date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count_if,
    last,
    lead,
    length,
    lit,
    struct,
    when,
)

from tillscope.functions.money import or_zero, total
from tillscope.operators.portions import combine_hot_keys, reduce_by_key
from tillscope.operators.relational import filter_not_null, max_row_per_key, union_all
from tillscope.operators.rollups import filter_dated_purchases
from tillscope.sources.schemas import CUSTOMERS
from tillscope.sources.scratch import materialize


def _latest_daily_cities(incoming: DataFrame) -> DataFrame:
    """Return the latest valid city per customer and `day` received, ignoring other field errors."""
    is_valid_city = col("city").isNull() | (
        length("city") <= CUSTOMERS.max_lengths["city"]
    )
    updates = filter_not_null(incoming, "customer_id").filter(is_valid_city)
    day = col("received_at").cast("date").alias("day")
    daily = updates.select("customer_id", day, "city", "arrival_id")
    keys = ["customer_id", "day"]
    latest = reduce_by_key(
        daily, keys, lambda df: max_row_per_key(df, keys, "arrival_id")
    )
    return materialize(latest.drop("arrival_id"))


def _aggregate_by_day(events: DataFrame) -> DataFrame:
    return events.groupBy("customer_id", "day", "home").agg(
        F.sum("order_count").alias("order_count"), total("revenue").alias("revenue")
    )


def customer_city_history(
    customers: DataFrame, incoming: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return one row per `version` of a customer's city, with order totals for its validity period.

    The stored city has no start date, and an incoming city that differs starts a new version on the
    day it is received. `valid_to` is exclusive, and null for the current version. Orders and city
    records are unioned and sorted by date. Hot customer keys are pre-aggregated by day.
    """
    cities = union_all(
        [customers.select("customer_id", "city"), _latest_daily_cities(incoming)]
    )
    purchases = materialize(
        filter_dated_purchases(orders).select(
            "customer_id", "order_date", "order_amount"
        )
    )
    sales = purchases.toDF("customer_id", "day", "revenue").withColumn(
        "order_count", lit(1)
    )
    events = union_all(
        [cities.select("customer_id", "day", struct("city").alias("home")), sales]
    )
    home = col("home")
    window = Window.partitionBy("customer_id").orderBy(
        asc_nulls_first("day"), home.isNull()
    )
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    has_moved = home.isNotNull() & ~home.eqNullSafe(
        last(home, ignorenulls=True).over(preceding)
    )
    version_start = F.min(when(col("has_moved"), struct("day", "home.city")))
    versions = (
        combine_hot_keys(events, ["customer_id"], _aggregate_by_day)
        .withColumn("has_moved", has_moved)
        .withColumn("version", count_if("has_moved").over(window).cast("int"))
        .filter(col("version") > 0)
        .groupBy("customer_id", "version")
        .agg(
            version_start.city.alias("city"),
            version_start.day.alias("valid_from"),
            or_zero(F.sum("order_count")).alias("order_count"),
            or_zero(total("revenue")).alias("revenue"),
        )
    )
    valid_to = lead("valid_from").over(
        Window.partitionBy("customer_id").orderBy("version")
    )
    return versions.select(
        *versions.columns[:4], valid_to.alias("valid_to"), *versions.columns[4:]
    )
