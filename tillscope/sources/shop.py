"""Batch and streaming readers for a shop's data directory, using explicit schemas."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tillscope.sources.files import Location
from tillscope.sources.schemas import (
    CAMPAIGN_CONTACTS,
    CAMPAIGN_MEMBERS,
    CUSTOMERS,
    ORDER_CHANGES,
    ORDER_ITEMS,
    ORDERS,
    TABLES,
    SchemaMismatch,
    Table,
)
from tillscope.sources.warehouse import Warehouse

# Maximum micro-batch size, so that a large backlog is processed incrementally.
BATCH_BYTES = 256 * 2**30

_TRAILER_BYTES = 8
_COMPATIBLE_TYPES = {IntegerType(): LongType(), TimestampType(): TimestampNTZType()}


class ParquetSource:
    """A Parquet file or directory with an expected schema."""

    def __init__(self, spark: SparkSession, folder: str, name: str, schema: StructType):
        self.spark = spark
        self.name = name
        self.schema = schema
        self.path = f"{folder}/{name}.parquet"
        # The file stream source rejects a plain path to a single file, but accepts a glob.
        self._glob = f"{folder}/{{{name}.parquet}}"

    def read(self) -> DataFrame:
        self._check()
        return self.spark.read.schema(self.schema).parquet(self.path)

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Return a streaming DataFrame over existing and newly arriving files."""
        self._check()
        reader = self.spark.readStream.schema(self.schema)
        if files_per_batch:
            return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
                self._glob
            )
        return reader.option("maxBytesPerTrigger", BATCH_BYTES).parquet(self._glob)

    def _check(self) -> None:
        """Validate the path and schema so Spark does not silently return no rows or null columns.

        Only the first and last files by name are sampled to detect schema drift. Partition
        columns may appear in the path instead of the file.
        """
        for file in Location(self.spark, self.path).outer_files():
            file_schema = _read_footer_schema(file)
            path = str(file)
            for field in self.schema:
                if f"/{field.name}=" in path:
                    continue
                if field.name not in file_schema.names:
                    raise SchemaMismatch(f"{file}: {field.simpleString()} is missing")
                actual = from_arrow_type(
                    file_schema.field(field.name).type, prefer_timestamp_ntz=True
                )
                if field.dataType not in (actual, _COMPATIBLE_TYPES.get(actual)):
                    raise SchemaMismatch(
                        f"{file}: {field.simpleString()} is {actual.typeName()}"
                    )


def _read_footer_schema(file: Location) -> pa.Schema:
    """Read the schema from the Parquet footer, avoiding a Spark schema inference job."""
    footer_end = file.size() - _TRAILER_BYTES
    length = int.from_bytes(file.read_bytes(footer_end, 4), "little")
    return pq.read_schema(
        pa.BufferReader(file.read_bytes(footer_end - length, length + _TRAILER_BYTES))
    )


class Shop:
    """A data directory containing the base tables, raw incoming data and the CDC log.

    If the directory is a warehouse, tables are read from the snapshot taken when it was opened.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._folder = str(data_dir).rstrip("/")
        self._warehouse = Warehouse(spark, self._folder)

    def stored(self, table: Table) -> ParquetSource:
        return ParquetSource(
            self.spark, self._folder, f"shop_{table.name}", table.schema
        )

    def incoming(self, table: Table) -> ParquetSource:
        return ParquetSource(
            self.spark, self._folder, f"incoming_{table.name}", table.incoming_schema
        )

    def change_log(self) -> ParquetSource:
        return ParquetSource(self.spark, self._folder, "order_changes", ORDER_CHANGES)

    def read(self, table: Table) -> DataFrame:
        if table.name in self._warehouse:
            return self._warehouse.read(table.name)
        return self.stored(table).read()

    def customers(self) -> DataFrame:
        return self.read(CUSTOMERS)

    def orders(self) -> DataFrame:
        return self.read(ORDERS)

    def order_items(self) -> DataFrame:
        return self.read(ORDER_ITEMS)

    def order_feed(self) -> DataFrame:
        """Read orders as a stream. Warehouses are not supported because they rewrite files."""
        if ORDERS.name in self._warehouse:
            raise ValueError(
                f"{self._folder} is a warehouse; streams read a data folder"
            )
        return self.stored(ORDERS).stream()

    def campaign_members(self) -> DataFrame:
        return ParquetSource(
            self.spark, self._folder, "campaign_members", CAMPAIGN_MEMBERS
        ).read()

    def campaign_contacts(self) -> DataFrame:
        return ParquetSource(
            self.spark, self._folder, "campaign_contacts", CAMPAIGN_CONTACTS
        ).read()

    def followup_orders(self) -> DataFrame:
        return ParquetSource(
            self.spark, self._folder, "followup_orders", ORDERS.schema
        ).read()

    def fingerprint(self) -> str:
        """Return a hash of the current file metadata for the three base tables."""
        paths = []
        for table in TABLES:
            in_warehouse = table.name in self._warehouse
            paths += (
                self._warehouse.folders(table.name)
                if in_warehouse
                else [self.stored(table).path]
            )
        return fingerprint(self.spark, paths)

    def create_views(self) -> None:
        """Register `customers`, `orders` and `order_items` as temporary views for `spark.sql`."""
        for table in TABLES:
            self.read(table).createOrReplaceTempView(table.name)


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Hash file paths, sizes and modification times to detect whether the input has changed."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    digest = files_df.agg(
        bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()[0]
    return f"{(digest or 0) % 2**64:016x}"
