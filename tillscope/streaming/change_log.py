"""Incremental views over the change log of the orders table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, when, window
from pyspark.sql.streaming import StreamingQuery

from tillscope.functions.money import mean, total
from tillscope.operators.changes import (
    compute_net_deltas,
    newest_states,
    get_latest_order_states,
    compute_transitions,
)
from tillscope.operators.rollups import roll_up
from tillscope.session import default_setting
from tillscope.sources.warehouse import Snapshot, Transaction, Warehouse
from tillscope.streaming.live import IncrementalTable, IncrementalView

_VALUES_SCHEMA = "customer_id bigint, order_date date, order_amount decimal(10,2), payment_method string"
_STATE_SCHEMA = (
    "order_id bigint, last_change_id bigint, last_changed_at timestamp_ntz, deleted boolean, "
    + _VALUES_SCHEMA
)
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def record_changes(
    transaction: Transaction, journal_name: str, orders: DataFrame, changes: DataFrame
) -> DataFrame:
    """Append new transitions from `compute_transitions` to the journal table and return them.

    The journal is an overlay on `orders`, the immutable snapshot from before the first change.
    """
    journal = IncrementalTable(
        journal_name,
        f"{_STATE_SCHEMA}, before struct<{_VALUES_SCHEMA}>",
        newest_states,
        "order_id",
    )
    previous_states = journal.read(transaction, only=changes)
    return journal.add(
        transaction, compute_transitions(orders, previous_states, changes)
    )


class OrderMirror(IncrementalView):
    """The current state of every changed order.

    Deleted orders are kept as tombstones, so a late-arriving older change cannot restore them.
    """

    name = "order_mirror"
    _mirror = IncrementalTable(name, _STATE_SCHEMA, newest_states)

    def update(self, batch: DataFrame, transaction: Transaction) -> None:
        self._mirror.add(transaction, get_latest_order_states(batch))

    def read(self, warehouse: Snapshot) -> DataFrame:
        return self._mirror.read(warehouse)


def _aggregate_by_month(rows: DataFrame) -> DataFrame:
    priced_orders = F.sum("priced_orders")
    revenue = total("monthly_revenue")
    monthly_totals = rows.groupBy("month").agg(
        F.sum("order_count").alias("order_count"),
        priced_orders.alias("priced_orders"),
        when(priced_orders > 0, revenue).alias("monthly_revenue"),
        mean(revenue, priced_orders).alias("avg_order_value"),
    )
    return monthly_totals.filter(col("order_count") > 0)


class MonthlyRevenue(IncrementalView):
    """Monthly order count, revenue and average order value over `orders` and the change log.

    Each change subtracts the order's old values from the old month and adds its new values to the
    new month. Original values come from a key-sorted copy of `orders`, created on the first start.
    """

    name = "live_monthly_revenue"
    _months = IncrementalTable(
        name,
        "month date, order_count bigint, priced_orders bigint, monthly_revenue decimal(20,2), "
        "avg_order_value decimal(20,2)",
        _aggregate_by_month,
    )
    _originals = IncrementalTable(
        f"{name}_originals", f"order_id bigint, {_VALUES_SCHEMA}", key="order_id"
    )

    def __init__(self, orders: DataFrame):
        self._orders = orders

    def start(
        self, stream: DataFrame, warehouse: Warehouse, interval: str | None = None
    ) -> StreamingQuery:
        if self.name not in warehouse:
            with warehouse.transaction() as transaction:
                original_orders = self._originals.add(transaction, self._orders)
                self._add(roll_up(original_orders, "month"), transaction)
        return super().start(stream, warehouse, interval)

    def update(self, batch: DataFrame, transaction: Transaction) -> None:
        original_orders = self._originals.near(transaction, batch)
        transitions = record_changes(
            transaction, f"{self.name}_changes", original_orders, batch
        )
        self._add(compute_net_deltas(transitions, "month"), transaction)

    def read(self, warehouse: Snapshot) -> DataFrame:
        return self._months.read(warehouse).drop("priced_orders")

    def _add(self, monthly_deltas: DataFrame, transaction: Transaction) -> None:
        self._months.rewrite(
            transaction, monthly_deltas.withColumnRenamed("revenue", "monthly_revenue")
        )


def _aggregate_by_window(rows: DataFrame) -> DataFrame:
    return rows.groupBy("window_start", "payment_method").agg(
        F.sum("order_count").alias("order_count"), total("revenue").alias("revenue")
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first batch that contains it. Requires update mode.

    `dropDuplicates` would shuffle all duplicates to one task; an aggregation combines them first.
    """
    return (
        stream.withColumn("_batch_time", current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


class HourlySales(IncrementalView):
    """New orders per payment method in one-hour windows that slide every 15 minutes."""

    name = "hourly_sales"
    output_mode = "update"
    _windows = IncrementalTable(
        name,
        "window_start timestamp_ntz, payment_method string, order_count bigint, "
        "revenue decimal(20,2)",
        _aggregate_by_window,
    )

    def start(
        self, stream: DataFrame, warehouse: Warehouse, interval: str | None = None
    ) -> StreamingQuery:
        inserts = stream.filter(col("change_type") == "insert").select(
            "change_id", "changed_at", "payment_method", "order_amount"
        )
        # Deduplication state retains every insert ever seen, so use a disk-backed state store.
        with default_setting(
            stream.sparkSession, _STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER
        ):
            return super().start(deduplicate_stream(inserts), warehouse, interval)

    def update(self, batch: DataFrame, transaction: Transaction) -> None:
        windowed_orders = batch.select(
            window("changed_at", "1 hour", "15 minutes").start.alias("window_start"),
            "payment_method",
            lit(1).alias("order_count"),
            col("order_amount").alias("revenue"),
        )
        self._windows.add(transaction, _aggregate_by_window(windowed_orders))

    def read(self, warehouse: Snapshot) -> DataFrame:
        return self._windows.read(warehouse)
