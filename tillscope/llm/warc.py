"""Indexed WARC archives that support random access to records through byte-range reads.

An archive directory contains `records/*.warc.gz` and a Parquet `index` with the file, offset,
length, URL and digest of every record. Filter or join the index, then pass it to `read_records`.

Each task attempt writes its own files, and Spark commits the index rows of only one attempt. The
index therefore references each record exactly once, even if lost executors leave orphaned files.
"""

import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    floor,
    lag,
    lit,
    min_by,
    sha2,
    sort_array,
    struct,
    when,
)

from tillscope.llm.batches import (
    arrow_schema,
    rows_to_batch,
    split_batches,
    limit_arrow_batch_size,
)
from tillscope.llm.warc_format import WarcRecord, serialize_record, deserialize_record
from tillscope.operators.skew import LookupTable, salted_join
from tillscope.session import shuffle_partitions
from tillscope.sources.files import Location
from tillscope.sources.scratch import materialize

_CAPTURE_SCHEMA = (
    "page_id long, url string, record_type string, payload_bytes long, payload_digest string, "
    "refers_to long"
)
INDEX_SCHEMA = f"{_CAPTURE_SCHEMA}, file string, offset long, length long"
RECORD_SCHEMA = f"{_CAPTURE_SCHEMA}, refers_to_url string, payload binary"

_INDEX_BATCH_ROWS = 4096
_RECORD_BATCH_BYTES = 2**22


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))


def _build_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build one `WarcRecord` row per page. Find duplicates by digest to avoid shuffling payloads."""
    payload = coalesce("html", lit("")).cast("binary")
    captures = pages.select(
        col("page_id").cast("long"),
        "url",
        F.length(payload).cast("long").alias("payload_bytes"),
        sha2(payload, 256).alias("payload_digest"),
        payload.alias("payload"),
    )
    digests = materialize(captures.drop("payload"))
    digests = digests.filter(col("payload_bytes") >= min_revisit_bytes)
    originals = (
        digests.groupBy("payload_digest")
        .agg(
            F.min("page_id").alias("refers_to"),
            min_by("url", "page_id").alias("refers_to_url"),
            F.max("page_id").alias("last_id"),
        )
        .filter(col("last_id") > col("refers_to"))
    )
    duplicates = LookupTable(originals.drop("last_id")).join(
        digests, ["payload_digest"], "page_id"
    )
    revisits = materialize(duplicates.filter(col("page_id") > col("refers_to")))
    responses = captures.join(revisits, ["page_id", "payload_digest"], "left_anti")
    records = responses.unionByName(revisits, allowMissingColumns=True)
    record_type = when(col("refers_to").isNull(), "response").otherwise("revisit")
    return records.withColumn("record_type", record_type).select(*WarcRecord._fields)


def write_archives(
    pages: DataFrame,
    archive_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    file_bytes: int = 10**9,
    compression_level: int = 3,
) -> DataFrame:
    """Write a record for each row of `pages` (page_id, url, html) and return the index.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest
    ID becomes a response record and the rest become revisit records. Files roll over once they
    reach `file_bytes`. `archive_dir` must not already contain an index, and must be on a filesystem
    that PyArrow supports.

    Null html is written as an empty payload, and a null URL is read back as null. A page with a
    null ID is always a response. Duplicate rows each get a record. Other columns are ignored, and
    empty input produces an empty index.
    """
    spark = pages.sparkSession
    limit_arrow_batch_size(spark)
    uri = str(Location(spark, f"{archive_dir}/records"))
    captured_at_utc = (captured_at or datetime.now()).astimezone(timezone.utc)
    warc_date = captured_at_utc.strftime("%Y-%m-%dT%H:%M:%SZ")
    schema = arrow_schema(pages, INDEX_SCHEMA)

    def write_file(records: Iterator[WarcRecord]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_filesystem(uri)
        fs.create_dir(path)
        filename = f"{uuid.uuid4().hex}.warc.gz"
        offset = 0
        index_rows = []
        with fs.open_output_stream(
            f"{path}/{filename}.open", None, buffer_size=2**20
        ) as file:
            for record in records:
                length = file.write(
                    serialize_record(record, warc_date, compression_level)
                )
                index_rows.append((*record[:-2], filename, offset, length))
                offset += length
                if offset >= file_bytes:
                    break
                if len(index_rows) == _INDEX_BATCH_ROWS:
                    yield rows_to_batch(index_rows, schema)
                    index_rows = []
        fs.move(f"{path}/{filename}.open", f"{path}/{filename}")
        yield rows_to_batch(index_rows, schema)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for chunk in split_batches(batches, "payload")
            for row in chunk.to_pylist()
        )
        records = (WarcRecord(**row) for row in rows)
        for first_record in records:
            yield from write_file(chain([first_record], records))

    index = _build_records(pages, min_revisit_bytes).mapInArrow(
        write_partition, INDEX_SCHEMA
    )
    index.write.parquet(f"{archive_dir}/index")
    return read_index(spark, archive_dir)


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{archive_dir}/index")


def plan_reads(
    index_rows: DataFrame, max_gap: int = 2**16, block_bytes: int = 2**22
) -> DataFrame:
    """Coalesce index rows into byte ranges: file, start, stop and the gzip `members` they contain.

    Records at most `max_gap` bytes apart are fetched together if they start in the same block of
    their file. Blocks bound the size of a read, and spread a large file over many tasks.
    """
    members = index_rows.select("file", "offset", "length", "payload_digest")
    members = members.withColumn("block", floor(col("offset") / block_bytes))
    # Set the partition count explicitly: each row represents far more work than its size suggests.
    members = members.repartition(
        shuffle_partitions(index_rows.sparkSession), "file", "block"
    )
    block_window = Window.partitionBy("file", "block").orderBy("offset")
    stop = col("offset") + col("length")
    with_gaps = members.withColumn("gap", col("offset") - lag(stop).over(block_window))
    with_read_ids = with_gaps.withColumn(
        "read", count_if(col("gap") > max_gap).over(block_window)
    )
    member = struct("offset", "length", "payload_digest")
    return (
        with_read_ids.groupBy("file", "block", "read")
        .agg(
            F.min("offset").alias("start"),
            F.max(stop).alias("stop"),
            sort_array(collect_list(member)).alias("members"),
        )
        .drop("block", "read")
        .sortWithinPartitions("file", "start")
    )


def read_records(
    index_rows: DataFrame, archive_dir: str, max_gap: int = 2**16
) -> DataFrame:
    """Read the archived record for each index row into a DataFrame with `RECORD_SCHEMA`.

    Revisit records have a null payload but carry the size and digest of the original. A digest
    mismatch fails the job.
    """
    uri = str(Location(index_rows.sparkSession, f"{archive_dir}/records"))
    schema = arrow_schema(index_rows, RECORD_SCHEMA)

    def fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[WarcRecord]:
        fs, path = _resolve_filesystem(uri)
        for byte_range in (
            row
            for chunk in split_batches(batches, "members")
            for row in chunk.to_pylist()
        ):
            with fs.open_input_file(f"{path}/{byte_range['file']}") as file:
                data = file.read_at(
                    byte_range["stop"] - byte_range["start"], byte_range["start"]
                )
            for member in byte_range["members"]:
                start = member["offset"] - byte_range["start"]
                yield deserialize_record(
                    data[start : start + member["length"]], member["payload_digest"]
                )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, batch_bytes = [], 0
        for record in fetch_records(batches):
            records.append(record)
            batch_bytes += record.payload_bytes
            if batch_bytes >= _RECORD_BATCH_BYTES or len(records) == _INDEX_BATCH_ROWS:
                yield rows_to_batch(records, schema)
                records, batch_bytes = [], 0
        yield rows_to_batch(records, schema)

    return plan_reads(index_rows, max_gap).mapInArrow(read_partition, RECORD_SCHEMA)


def read_selected_pages(index_rows: DataFrame, archive_dir: str) -> DataFrame:
    """Reconstruct the original pages (page_id, url, html) for the given index rows.

    Each payload is read once from its response record, even if several selected revisits share it.
    """
    response_key = struct(
        coalesce("refers_to", "page_id").alias("id"), "payload_digest"
    )
    response_key = response_key.alias("holder")
    requested_pages = materialize(index_rows.select("page_id", "url", response_key))
    responses = read_index(index_rows.sparkSession, archive_dir).filter(
        col("refers_to").isNull()
    )
    required_responses = responses.select("*", response_key).join(
        requested_pages.select("holder").distinct(), "holder"
    )
    records = read_records(required_responses.dropDuplicates(["holder"]), archive_dir)
    payloads = records.select(response_key, col("payload").cast("string").alias("html"))
    return salted_join(requested_pages, payloads, ["holder"], "page_id").drop("holder")
