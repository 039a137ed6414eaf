"""Win-back analysis: identify at-risk customers, build campaign lists and backtest the rule."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    current_date,
    date_add,
    datediff,
    desc,
    explode,
    greatest,
    last_day,
    lead,
    least,
    lit,
    regexp_replace,
    row_number,
    sequence,
    sha2,
    struct,
    substring,
)

from tillscope.functions.dates import from_month_index, to_month_index
from tillscope.functions.draws import SEED, uniform_integer, uniform
from tillscope.functions.money import floor_mean, or_zero, percent, total
from tillscope.operators.ordering import with_running_totals
from tillscope.operators.products import main_categories
from tillscope.operators.relational import join_null_safe, global_aggregates, union_all
from tillscope.operators.rollups import (
    as_rollup,
    rollup_measures,
    prepare_purchases,
    roll_up,
)
from tillscope.operators.skew import LookupTable
from tillscope.sources.scratch import materialize

IDLE_DAYS = 60


def _filter_at_risk(buyers: DataFrame, as_of: date | None, idle_days: int) -> DataFrame:
    """Return buyers inactive for more than `idle_days` with revenue above the overall mean."""
    global_stats = global_aggregates(
        buyers, mean=floor_mean(F.sum("revenue"), count("revenue"))
    )
    reference_date = current_date() if as_of is None else lit(as_of)
    return (
        buyers.withColumn(
            "days_since_last_order", datediff(reference_date, "last_order_date")
        )
        .filter(col("days_since_last_order") > idle_days)
        .filter(col("revenue") > global_stats.mean)
        .withColumnRenamed("revenue", "lifetime_revenue")
        .drop("last_order_date")
    )


def _buyers(orders: DataFrame) -> DataFrame:
    return roll_up(orders, "customer_id").select(
        "customer_id", "revenue", "last_order_date"
    )


def _join_customers(at_risk: DataFrame, customers: DataFrame) -> DataFrame:
    # With a plain equi-join, Spark would infer a not-null filter and push it down to the orders
    # scan, which could then no longer be reused to compute the mean.
    return join_null_safe(at_risk, customers, ["customer_id"], "inner")


def at_risk_customers(
    orders: DataFrame, as_of: date | None = None, idle_days: int = IDLE_DAYS
) -> DataFrame:
    """Return above-average spenders inactive for more than `idle_days`, highest revenue first.

    `as_of` overrides the current date and does not filter the orders.
    """
    return _filter_at_risk(_buyers(orders), as_of, idle_days).orderBy(
        desc("lifetime_revenue"), asc_nulls_last("customer_id")
    )


def win_back_list(
    customers: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    as_of: date | None = None,
    max_per_city: int = 100,
    idle_days: int = IDLE_DAYS,
) -> DataFrame:
    """Return each city's top at-risk customers, with their last order and its main category."""
    last_order = F.max(struct("order_date", "order_id"))
    buyers = (
        as_rollup(orders)
        .groupBy("customer_id")
        .agg(*rollup_measures(), last_order.order_id.alias("order_id"))
        .select("customer_id", "revenue", "last_order_date", "order_id")
    )
    # Spark applies the per-city top-N limit in each map task, before the shuffle.
    city_window = Window.partitionBy("city").orderBy(
        desc("lifetime_revenue"), "customer_id"
    )
    top_customers = LookupTable(
        _join_customers(
            _filter_at_risk(buyers, as_of, idle_days), customers.drop("signup_date")
        )
        .withColumn("city_position", row_number().over(city_window))
        .filter(col("city_position") <= max_per_city)
    )
    last_order_items = top_customers.join(
        items, ["order_id"], "order_item_id", "left_semi"
    )
    return top_customers.table.join(
        main_categories(last_order_items), "order_id", "left"
    ).select(
        "customer_id",
        "customer_name",
        "city",
        "city_position",
        "lifetime_revenue",
        "days_since_last_order",
        col("order_id").alias("last_order_id"),
        col("main_category").alias("last_category"),
    )


def city_folder(city: Column) -> Column:
    """Build a filesystem-safe directory name that is unique to each spelling of a city."""
    slug = substring(regexp_replace(city, "[^A-Za-z0-9]+", "-"), 1, 30)
    hash_suffix = substring(sha2(city, 256), 1, 16)
    return coalesce(concat(slug, lit("-"), hash_suffix), lit("no-city"))


def win_back_holdout(
    customers: DataFrame,
    orders: DataFrame,
    as_of: date | None = None,
    sampling_interval: int = 10,
    seed: int = SEED,
    idle_days: int = IDLE_DAYS,
) -> DataFrame:
    """Assign one in every `sampling_interval` at-risk customers per city to a control group.

    Uses systematic sampling over a random ordering with a random offset, so every customer has
    the same selection probability, even in a city with fewer customers than the interval.
    """
    audience = _join_customers(
        _filter_at_risk(_buyers(orders), as_of, idle_days), customers
    ).select(
        "customer_id",
        "city",
        uniform(seed, "holdout_order", "customer_id").alias("lot"),
        lit(1).alias("customers"),
    )
    ranked = with_running_totals(
        audience, ["city"], ["lot", "customer_id"], ["customers"]
    )
    offset = uniform_integer(
        uniform(seed, "holdout_start", "city"), 0, sampling_interval - 1
    )
    return ranked.select(
        "customer_id",
        "city",
        col("total_customers").alias("city_size"),
        (col("running_customers") % sampling_interval == offset).alias("is_control"),
    )


def win_back_send_list(candidates: DataFrame, holdout: DataFrame) -> DataFrame:
    """Filter a `win_back_list` to the treatment group of a `win_back_holdout`."""
    return candidates.join(
        holdout.filter(~col("is_control")), "customer_id", "left_semi"
    )


def _customer_stats_at_cutoffs(
    purchases: DataFrame, first: Column, last: Column
) -> DataFrame:
    """Return cumulative customer count and mean revenue for month indexes `first` to `last`."""
    cutoffs = purchases.sparkSession.tvf.explode(sequence(first, last)).toDF("cutoff")
    new_customers = roll_up(purchases, "customer_id").select(
        to_month_index("first_order_date").alias("cutoff"), lit(1).alias("customers")
    )
    sales = purchases.select(
        to_month_index("order_date").alias("cutoff"), "order_amount"
    )
    customer_count = F.sum("customers").over(Window.orderBy("cutoff"))
    cumulative_revenue = F.sum("revenue").over(Window.orderBy("cutoff"))
    return (
        union_all([cutoffs, new_customers, sales])
        .filter(col("cutoff") <= last)
        .groupBy(greatest("cutoff", first).alias("cutoff"))
        .agg(
            count("customers").alias("customers"),
            total("order_amount").alias("revenue"),
        )
        .select(
            "cutoff",
            last_day(from_month_index(col("cutoff"))).alias("cutoff_date"),
            customer_count.alias("customer_count"),
            floor_mean(cumulative_revenue, customer_count).alias("mean_revenue"),
        )
    )


def at_risk_backtest(
    orders: DataFrame,
    first_cutoff: date,
    last_cutoff: date,
    idle_days: int = IDLE_DAYS,
    return_days: int = 90,
) -> DataFrame:
    """Backtest the at-risk rule at past month ends, counting flagged customers who reordered.

    A customer's state only changes when they order, so each active month is exploded only to the
    cutoffs at which it is their latest active month and the inactivity threshold is exceeded.
    """
    purchases = prepare_purchases(orders)
    first = to_month_index(lit(first_cutoff))
    last = to_month_index(lit(last_cutoff))
    cutoffs = materialize(_customer_stats_at_cutoffs(purchases, first, last))

    customer_window = Window.partitionBy("customer_id").orderBy("month")
    next_order = lead("first_order_date").over(customer_window)
    first_idle_month = to_month_index(date_add("last_order_date", idle_days + 1))
    idle_spans = roll_up(purchases, "customer_id", "month").select(
        F.sum("revenue").over(customer_window).alias("known_revenue"),
        next_order.alias("next_order_date"),
        greatest(first_idle_month, first).alias("idle_from"),
        least(to_month_index(next_order) - 1, last).alias("idle_to"),
    )
    is_reactivated = datediff("next_order_date", "cutoff_date") <= return_days
    # `cutoffs` has one row per month end, so it is small enough to broadcast.
    flagged = (
        idle_spans.filter(col("idle_from") <= col("idle_to"))
        .withColumn("cutoff", explode(sequence("idle_from", "idle_to")))
        .join(broadcast(cutoffs), "cutoff")
        .filter(col("known_revenue") > col("mean_revenue"))
        .groupBy("cutoff")
        .agg(
            count("*").alias("flagged_customers"),
            total("known_revenue").alias("flagged_revenue"),
            count_if(is_reactivated).alias("came_back"),
        )
    )
    metric_columns = ["flagged_customers", "flagged_revenue", "came_back"]
    return cutoffs.join(flagged, "cutoff", "left").select(
        "cutoff_date",
        "customer_count",
        *(or_zero(name).alias(name) for name in metric_columns),
        percent(col("came_back"), col("flagged_customers")).alias("came_back_percent"),
    )
