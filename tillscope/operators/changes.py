"""Apply the orders change log (CDC). The highest `change_id` determines each order's state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tillscope.functions.dates import month_start
from tillscope.functions.money import MONEY_TYPE, or_zero, total
from tillscope.operators.portions import (
    not_named_by,
    reduce_by_key,
    estimate_task_count,
)
from tillscope.operators.relational import (
    filter_not_null,
    max_row_per_key,
    join_null_safe,
)
from tillscope.operators.rollups import roll_up
from tillscope.sources.schemas import ORDERS

_VALUE_COLUMNS = ORDERS.columns[1:]
_CUSTOMER_MONTH_KEYS = ["customer_id", "month"]


def newest_states(states: DataFrame) -> DataFrame:
    """Deduplicate order states, keeping the highest `last_change_id` per order."""
    return max_row_per_key(states, ["order_id"], "last_change_id")


def get_latest_order_states(changes: DataFrame, num_tasks: int = 1) -> DataFrame:
    """Return each order's latest state. Deleted orders remain as tombstones with null values."""
    is_deleted = col("change_type") == "delete"
    states = changes.select(
        "order_id",
        col("change_id").alias("last_change_id"),
        col("changed_at").alias("last_changed_at"),
        is_deleted.alias("deleted"),
        *(when(~is_deleted, col(name)).alias(name) for name in _VALUE_COLUMNS),
    )
    return reduce_by_key(states, ["order_id"], newest_states, num_tasks)


def get_changed_order_ids(changes: DataFrame) -> DataFrame:
    return changes.select("order_id").distinct()


def merge_order_changes(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the change log's inserts, updates and deletes to `orders`. The merge is idempotent."""
    unchanged = not_named_by(orders, changes, "order_id")
    upserts = get_latest_order_states(changes, estimate_task_count(changes)).filter(
        ~col("deleted")
    )
    return unchanged.unionByName(upserts.select(*ORDERS.columns))


def compute_transitions(
    orders: DataFrame, applied: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the latest unapplied order states, with their previous values in a `before` struct.

    `applied` holds one state per previously changed order and takes precedence over `orders`.
    Changes no newer than the applied state are dropped, so replayed or stale ones have no effect.
    """
    values = struct(*_VALUE_COLUMNS)
    original = orders.join(
        get_changed_order_ids(changes), "order_id", "left_semi"
    ).select("order_id", values.alias("original"))
    previous_states = applied.select(
        "order_id",
        col("last_change_id").alias("applied_id"),
        when(~col("deleted"), values).alias("earlier"),
    )
    states = get_latest_order_states(changes)
    is_first_change = col("applied_id").isNull()
    before = when(is_first_change, col("original")).otherwise(col("earlier"))
    return (
        states.join(previous_states, "order_id", "left")
        .filter(is_first_change | (col("last_change_id") > col("applied_id")))
        .join(original, "order_id", "left")
        .select(*states.columns, before.alias("before"))
    )


def compute_net_deltas(transitions: DataFrame, *keys: str) -> DataFrame:
    """Compute the net change in `order_count`, `priced_orders` and `revenue` per key."""
    retractions = filter_not_null(transitions, "before").select(
        "before.*", lit(-1).alias("sign")
    )
    additions = transitions.filter(~col("deleted")).select(
        *_VALUE_COLUMNS, lit(1).alias("sign")
    )
    sign = col("sign")
    amount = col("order_amount")
    return (
        retractions.unionByName(additions)
        .withColumn("month", month_start("order_date"))
        .groupBy(*keys)
        .agg(
            F.sum(sign).alias("order_count"),
            or_zero(F.sum(when(amount.isNotNull(), sign))).alias("priced_orders"),
            or_zero(total(amount * sign)).alias("revenue"),
        )
    )


def build_initial_rollup(orders: DataFrame) -> DataFrame:
    """Aggregate order count and revenue per customer-month, as `compute_restatements` expects."""
    monthly = roll_up(orders, *_CUSTOMER_MONTH_KEYS)
    return monthly.select(
        *_CUSTOMER_MONTH_KEYS, "order_count", or_zero("revenue").alias("revenue")
    )


def compute_restatements(rollup: DataFrame, transitions: DataFrame) -> DataFrame:
    """Return old and new totals for the customer-months whose order count or revenue changed."""
    deltas = (
        compute_net_deltas(transitions, *_CUSTOMER_MONTH_KEYS)
        .filter((col("order_count") != 0) | (col("revenue") != 0))
        .withColumnsRenamed({"order_count": "more_orders", "revenue": "more_revenue"})
    )
    old_orders = or_zero("order_count")
    old_revenue = or_zero("revenue")
    return join_null_safe(deltas, rollup, _CUSTOMER_MONTH_KEYS, "left").select(
        *_CUSTOMER_MONTH_KEYS,
        old_orders.alias("old_orders"),
        (old_orders + col("more_orders")).alias("new_orders"),
        old_revenue.alias("old_revenue"),
        (old_revenue + col("more_revenue")).cast(MONEY_TYPE).alias("new_revenue"),
    )


def apply_restatements(rollup: DataFrame, restatements: DataFrame) -> DataFrame:
    """Upsert `restatements` into the rollup and remove customer-months with no orders left."""
    unchanged = join_null_safe(rollup, restatements, _CUSTOMER_MONTH_KEYS, "left_anti")
    upserts = restatements.filter(col("new_orders") > 0).select(
        *_CUSTOMER_MONTH_KEYS,
        col("new_orders").alias("order_count"),
        col("new_revenue").alias("revenue"),
    )
    return unchanged.unionByName(upserts)
