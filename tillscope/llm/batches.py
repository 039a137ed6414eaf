"""Helpers for running vectorized Python over DataFrame rows with bounded memory."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Intermediate arrays are on the order of 100x the input text size and should fit in the CPU cache.
_CHUNK_BYTES = 2**19
_BYTES_PER_ROW = 64

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_BYTES = 2**22


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to a few megabytes, unless a limit is already configured.

    Each batch is buffered several times in off-heap memory that Spark does not track.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, _MAX_BATCH_BYTES)


def named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    return "x" * (1 + max(map(len, df.columns)))


def arrow_schema(df: DataFrame, schema: StructType | str) -> pa.Schema:
    """Convert `schema` to the Arrow schema expected by the DataFrame's session."""
    large_types = (
        df.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return to_arrow_schema(schema, prefers_large_types=large_types)


def rows_to_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = [
        pa.array([row[i] for row in rows], field.type) for i, field in enumerate(schema)
    ]
    return pa.record_batch(columns, schema=schema)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to UTF-8 bytes, treating nulls as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def strings_of(texts: pa.Array) -> list[str]:
    """Decode texts to strings, treating nulls as empty and replacing invalid bytes with U+FFFD."""
    return [text.decode(errors="replace") for text in to_utf8_bytes(texts)]


def split_batches(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of similar size, measured on a string, binary or list column."""
    # After freeing a block this large, glibc reuses memory for intermediate arrays instead of
    # calling mmap for each one.
    np.empty(32 * _CHUNK_BYTES, np.uint8)
    for batch in batches:
        values = batch[column]
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        sizes = (
            length_fn(values).fill_null(0).to_numpy().astype(np.int64) + _BYTES_PER_ROW
        )
        chunk_starts = np.unique(np.cumsum(sizes) // _CHUNK_BYTES, return_index=True)[1]
        for start, stop in pairwise([*chunk_starts, len(sizes)]):
            yield batch.slice(start, stop - start)


def add_arrow_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    compute: Callable[..., Sequence],
    added_ddl: str,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add the columns declared in `added_ddl`, without a shuffle.

    `compute` takes one Arrow array per column in `input_cols` and returns one sequence per added
    column. List the largest input column first, as it determines the chunking. The result starts
    with the columns in `keep` (all by default). An added column replaces one of the same name.
    """
    limit_arrow_batch_size(df.sparkSession)
    added_schema = StructType.fromDDL(added_ddl)
    replaced_cols = {name.lower() for name in added_schema.names}
    requested_cols = df.columns if keep is None else keep
    keep_cols = [name for name in requested_cols if name.lower() not in replaced_cols]
    # Alias columns by position, since mapInArrow does not support arbitrary column names.
    aliases = {
        name: f"_{index}" for index, name in enumerate([*keep_cols, *input_cols])
    }
    aliased_df = df.select(
        *(named(name).alias(alias) for name, alias in aliases.items())
    )
    schema = StructType(
        [*(aliased_df.schema[aliases[name]] for name in keep_cols), *added_schema]
    )
    types = arrow_schema(df, added_schema).types
    names = schema.names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, aliases[input_cols[0]]):
            results = compute(*(chunk[aliases[name]] for name in input_cols))
            columns = [
                pa.array(values, dtype)
                for values, dtype in zip(results, types, strict=True)
            ]
            yield pa.record_batch(
                [*(chunk[aliases[name]] for name in keep_cols), *columns], names=names
            )

    return aliased_df.mapInArrow(process_batches, schema).toDF(
        *keep_cols, *added_schema.names
    )
