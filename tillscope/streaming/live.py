"""Shared streaming infrastructure: exactly-once commits and incrementally updated tables."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillscope.operators.relational import union_all
from tillscope.sources.files import Location
from tillscope.sources.scratch import scratch_block
from tillscope.sources.shop import fingerprint
from tillscope.sources.warehouse import (
    Snapshot,
    Transaction,
    Warehouse,
    empty_dataframe,
)
from tillscope.streaming.pruning import (
    SMALL_PAGE_WRITE_OPTIONS,
    build_key_range_filter,
    range_partition_by_key,
)

MAX_FOLDERS = 8

# A running stream retains replaced files for this many batches, so slow readers can finish.
KEPT_VERSIONS = 100


@dataclass(frozen=True)
class IncrementalTable:
    """A merge-on-read warehouse table to which each micro-batch appends only its own rows.

    `merge` combines rows written for the same key by different batches. It is applied on read and
    during compaction, so a batch never has to rewrite a large table. Tables used for lookups are
    sorted by `key`, which lets each batch skip most of the data.
    """

    name: str
    columns: str
    merge: Callable[[DataFrame], DataFrame] = lambda rows: rows
    key: str | None = None

    def unmerged(self, snapshot: Snapshot) -> DataFrame:
        if self.name in snapshot:
            return snapshot.read(self.name)
        return empty_dataframe(snapshot.spark, StructType.fromDDL(self.columns))

    def near(self, snapshot: Snapshot, batch: DataFrame) -> DataFrame:
        """Return the unmerged rows in the batch's key ranges, which may include other keys."""
        rows = self.unmerged(snapshot)
        return (
            rows.filter(build_key_range_filter(batch, self.key))
            if self.name in snapshot
            else rows
        )

    def read(self, snapshot: Snapshot, only: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally restricted to the keys present in `only`."""
        rows = self.unmerged(snapshot)
        if self.name not in snapshot:
            return rows
        if only is not None:
            lookup_keys = only.select(self.key).distinct()
            rows = (
                self.near(snapshot, only)
                .join(lookup_keys, self.key, "left_semi")
                .select(*rows.columns)
            )
        return self.merge(rows) if len(snapshot.folders(self.name)) > 1 else rows

    def add(self, transaction: Transaction, rows: DataFrame) -> DataFrame:
        """Append rows and return them as stored. The input must not need merging on its own."""
        appended = self._append(transaction, rows)
        if len(transaction.folders(self.name)) > MAX_FOLDERS:
            self._compact(transaction)
        return appended

    def rewrite(self, transaction: Transaction, rows: DataFrame) -> None:
        """Merge rows in by rewriting the table. Suits aggregates that don't grow with order volume."""
        transaction.replace(
            self.name, self.merge(union_all([self.unmerged(transaction), rows]))
        )

    def mirror(self, warehouse: Warehouse, rows: DataFrame) -> None:
        """Overwrite the table with a static DataFrame, unless its source files are unchanged."""
        files = [unquote(file) for file in rows.inputFiles()]
        source_fingerprint = fingerprint(warehouse.spark, files) if files else None
        if (
            source_fingerprint is None
            or warehouse.mark(f"{self.name}:edition") != source_fingerprint
        ):
            with warehouse.transaction() as transaction:
                transaction.create(self.name, rows.schema)
                self._append(transaction, rows)
                transaction.set_mark(f"{self.name}:edition", source_fingerprint)

    def _append(self, transaction: Transaction, rows: DataFrame) -> DataFrame:
        if self.key is None:
            return transaction.append(self.name, rows)
        return transaction.append(
            self.name,
            range_partition_by_key(rows, self.key),
            **SMALL_PAGE_WRITE_OPTIONS,
        )

    def _compact(self, transaction: Transaction) -> None:
        """Compact the folders, skipping old ones that are larger than all newer ones combined."""
        folders = transaction.folders(self.name)
        sizes = [Location(transaction.spark, folder).size() for folder in folders]
        while len(sizes) > 2 and sizes[0] > sum(sizes[1:]):
            sizes.pop(0)
        merged = self.merge(transaction.read(self.name, newest=len(sizes)))
        transaction.retire_newest(self.name, len(sizes))
        self._append(transaction, merged)


class IncrementalView(ABC):
    """A materialized view in a warehouse, maintained incrementally by a streaming query.

    Each micro-batch is committed in one transaction that also records its batch ID. A batch that
    Spark replays after a restart is therefore either applied in full or skipped.
    """

    name: str
    output_mode = "append"

    @abstractmethod
    def update(self, batch: DataFrame, transaction: Transaction) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def read(self, warehouse: Snapshot) -> DataFrame:
        """Return the result over all data processed so far."""

    def start(
        self, stream: DataFrame, warehouse: Warehouse, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every `interval` (e.g. "1 minute") or using `availableNow`."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            stream.writeStream.outputMode(self.output_mode)
            .foreachBatch(
                lambda batch, batch_id: self._commit(batch, batch_id, warehouse)
            )
            .option("checkpointLocation", f"{warehouse.root}/_checkpoints/{self.name}")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame, warehouse: Warehouse) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(stream, warehouse).awaitTermination()
        return self.read(warehouse)

    def _commit(self, batch: DataFrame, batch_id: int, warehouse: Warehouse) -> None:
        # Batch IDs are scoped to a single checkpoint, which is identified by the query ID.
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        expected_batch_id = warehouse.mark(f"{self.name}:next_batch") or 0
        if expected_batch_id and warehouse.mark(f"{self.name}:query") != query_id:
            raise RuntimeError(
                f"{self.name}: the tables were built from another checkpoint"
            )
        if batch_id == expected_batch_id:
            with scratch_block(warehouse.spark), warehouse.transaction() as transaction:
                self.update(batch, transaction)
                transaction.set_mark(f"{self.name}:query", query_id)
                transaction.set_mark(f"{self.name}:next_batch", batch_id + 1)
            warehouse.remove_own_leftovers(KEPT_VERSIONS)
        elif batch_id == expected_batch_id - 1:
            # Stateful operators only commit their state when the batch is evaluated.
            batch.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"{self.name}: the checkpoint is at batch {batch_id}, the warehouse at {expected_batch_id}"
            )
