"""Streaming ingestion of raw orders."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bitwise_not, col, greatest, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tillscope.operators.admission import DUPLICATE, split_valid_and_rejected
from tillscope.operators.integrity import flag_orphans
from tillscope.operators.portions import estimate_task_count
from tillscope.operators.relational import max_row_per_key, union_all
from tillscope.sources.schemas import ORDERS
from tillscope.sources.warehouse import Snapshot, Transaction, Warehouse
from tillscope.streaming.live import IncrementalTable, IncrementalView

_RAW_ORDER_SCHEMA = (
    "arrival_id bigint, batch_id bigint, received_at timestamp_ntz, order_id bigint, "
    "customer_id bigint, order_date string, order_amount string, payment_method string"
)

ACCEPTED_TABLE = IncrementalTable(
    "ingested_orders",
    "order_id bigint, customer_id bigint, order_date date, order_amount decimal(10,2), "
    f"payment_method string, arrival_id bigint, as_sent struct<{_RAW_ORDER_SCHEMA}>",
    lambda rows: max_row_per_key(rows, ["order_id"], bitwise_not("arrival_id")),
    key="order_id",
)
QUARANTINE_TABLE = IncrementalTable(
    "ingest_quarantine", f"{_RAW_ORDER_SCHEMA}, status string"
)


class ValidatedIngest(IncrementalView):
    """Accept the earliest valid row of each new order and quarantine every other row exactly once.

    Rows are ranked by `arrival_id`, not processing time. Each accepted order therefore retains its
    raw record, so it can be quarantined if a row with a lower `arrival_id` supersedes it.
    Sorted copies of the static tables' keys are made at startup and rebuilt if their files changed.
    """

    name = "checked_ingest"
    _order_ids = IncrementalTable(
        f"{name}_order_ids", "order_id bigint", key="order_id"
    )
    _customer_ids = IncrementalTable(
        f"{name}_customer_ids", "customer_id bigint", key="customer_id"
    )

    def __init__(
        self, orders: DataFrame, customers: DataFrame, incoming_customers: DataFrame
    ):
        self._orders = orders.select("order_id")
        self._buyers = union_all(
            df.select("customer_id") for df in (customers, incoming_customers)
        )

    def start(
        self, stream: DataFrame, warehouse: Warehouse, interval: str | None = None
    ) -> StreamingQuery:
        self._order_ids.mirror(warehouse, self._orders)
        self._customer_ids.mirror(warehouse, self._buyers.distinct())
        return super().start(stream, warehouse, interval)

    def update(self, batch: DataFrame, transaction: Transaction) -> None:
        known_customer_ids = self._customer_ids.read(transaction, only=batch)
        existing_order_ids = self._order_ids.read(transaction, only=batch)
        num_tasks = estimate_task_count(batch)
        flagged = flag_orphans(
            batch, ORDERS, [known_customer_ids], "arrival_id", num_tasks
        )
        valid, rejected = split_valid_and_rejected(
            flagged, ORDERS, existing_order_ids, num_tasks
        )
        raw_records = batch.select(
            "arrival_id", struct(*batch.columns).alias("as_sent")
        )
        valid_with_raw = valid.join(raw_records, "arrival_id").select(
            *valid.columns, "as_sent"
        )
        previously_accepted = ACCEPTED_TABLE.read(transaction, only=valid)
        appended = ACCEPTED_TABLE.add(transaction, valid_with_raw)

        duplicates = (
            appended.join(
                previously_accepted.select("order_id", col("as_sent").alias("held")),
                "order_id",
            )
            .select(greatest("as_sent", "held").alias("later"))
            .select("later.*", lit(DUPLICATE).alias("status"))
        )
        QUARANTINE_TABLE.add(transaction, rejected.unionByName(duplicates))

    def read(self, warehouse: Snapshot) -> DataFrame:
        return ACCEPTED_TABLE.read(warehouse).select(
            "order_id", "arrival_id", *ORDERS.columns[1:]
        )
