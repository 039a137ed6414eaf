"""Stream-stream join of order items to their orders."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, sequence

from tillscope.functions.dates import ntz_epoch_micros
from tillscope.operators.relational import filter_not_null, union_all
from tillscope.operators.skew import salted_join
from tillscope.session import run_concurrently
from tillscope.sources.warehouse import Snapshot, Transaction
from tillscope.streaming.live import IncrementalTable, IncrementalView

_MICROSECOND = timedelta(microseconds=1)


def _drop_superseded_unmatched_rows(rows: DataFrame) -> DataFrame:
    """Drop the unmatched row of each item that matched an order in a later batch."""
    matched = filter_not_null(rows, "order_arrival_id")
    unmatched = rows.filter(col("order_arrival_id").isNull())
    matched_ids = matched.select("item_arrival_id").distinct()
    return matched.unionByName(
        unmatched.join(matched_ids, "item_arrival_id", "left_anti")
    )


def union_order_and_item_streams(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Union the order and item streams into the single input that `OrderItemMatch` expects."""
    received_micros = ntz_epoch_micros(col("received_at"))
    arrival_id = col("arrival_id")
    orders = orders.select(
        "order_id",
        arrival_id.alias("order_arrival_id"),
        received_micros.alias("order_at"),
        "customer_id",
    )
    items = items.select(
        "order_id",
        arrival_id.alias("item_arrival_id"),
        received_micros.alias("item_at"),
        "product_category",
    )
    return union_all([orders, items])


class OrderItemMatch(IncrementalView):
    """Left join each item to every record of its order received within the time bounds.

    Spark's stream-stream outer join evicts an item once the watermark passes. This view emits an
    unmatched row immediately and replaces it if a matching order arrives in a later batch.
    """

    name = "order_item_match"
    _orders = IncrementalTable(
        f"{name}_orders",
        "order_id bigint, order_arrival_id bigint, order_at bigint, customer_id bigint",
        key="order_id",
    )
    _lines = IncrementalTable(
        f"{name}_lines",
        "order_id bigint, item_arrival_id bigint, item_at bigint, product_category string",
        key="order_id",
    )
    _matches = IncrementalTable(
        name,
        "item_arrival_id bigint, order_id bigint, product_category string, "
        "order_arrival_id bigint, customer_id bigint, delay_micros bigint",
        _drop_superseded_unmatched_rows,
    )

    def __init__(
        self,
        min_delay: timedelta = timedelta(hours=-1),
        max_delay: timedelta = timedelta(hours=24),
    ):
        self._earliest = min_delay // _MICROSECOND
        self._latest = max_delay // _MICROSECOND

    def update(self, batch: DataFrame, transaction: Transaction) -> None:
        orders = filter_not_null(batch, "order_arrival_id", "order_id").select(
            "order_id", "order_arrival_id", "order_at", "customer_id"
        )
        items = filter_not_null(batch, "item_arrival_id").select(
            "order_id", "item_arrival_id", "item_at", "product_category"
        )
        if self._matches.name in transaction:
            referenced_order_ids = items.select("order_id").distinct()
            candidate_orders = self._orders.near(transaction, items)
            stored_orders = salted_join(
                candidate_orders,
                referenced_order_ids,
                ["order_id"],
                "order_arrival_id",
                "left_semi",
            )
            new_item_matches = self._match(
                items, orders.unionByName(stored_orders), "left"
            )
            stored_item_matches = self._match(
                self._lines.near(transaction, orders), orders, "inner"
            )
            matches = new_item_matches.unionByName(stored_item_matches)
        else:
            matches = self._match(items, orders, "left")

        writes = {self._orders: orders, self._lines: items, self._matches: matches}
        run_concurrently(
            transaction.spark,
            lambda table: table.add(transaction, writes[table]),
            writes,
        )

    def read(self, warehouse: Snapshot) -> DataFrame:
        return self._matches.read(warehouse)

    def _match(self, items: DataFrame, orders: DataFrame, how: str) -> DataFrame:
        """Join on order ID and a time bucket, so duplicates sent days apart are never compared."""
        bucket_width = self._latest - self._earliest + 1
        first_bucket = expr(f"(order_at + {self._earliest}) div {bucket_width}")
        last_bucket = expr(f"(order_at + {self._latest}) div {bucket_width}")
        delay = col("item_at") - col("order_at")
        return salted_join(
            items.withColumn("slot", expr(f"item_at div {bucket_width}")),
            orders.withColumn("slot", explode(sequence(first_bucket, last_bucket))),
            ["order_id", "slot"],
            "item_arrival_id",
            how,
            also=delay.between(self._earliest, self._latest),
        ).select(
            "item_arrival_id",
            "order_id",
            "product_category",
            "order_arrival_id",
            "customer_id",
            delay.alias("delay_micros"),
        )
