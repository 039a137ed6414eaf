"""Validate incoming rows to decide which can be loaded, without altering their contents."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    bool_or,
    coalesce,
    col,
    count,
    lit,
    struct,
    when,
)

from tillscope.operators.conform import bad_columns, conform, cast_to_schema
from tillscope.operators.integrity import flag_orphans, find_existing_keys
from tillscope.operators.portions import not_named_by, reduce_by_key
from tillscope.operators.relational import filter_not_null, max_row_per_key, union_all
from tillscope.operators.skew import LookupTable
from tillscope.sources.schemas import Table
from tillscope.sources.scratch import materialize

LOADED = "loaded"
DUPLICATE = "duplicate"


class ValidationResult(NamedTuple):
    """Accepted rows (`loaded`), typed and with their `arrival_id`, and raw rejected rows
    (`refused`), with a `status` of `null_key`, `bad_value`, `orphan` or `duplicate`."""

    loaded: DataFrame
    refused: DataFrame


def _rejection_reason(table: Table, invalid_columns: Column) -> Column:
    return when(col(table.key).isNull(), "null_key").when(
        invalid_columns != "", "bad_value"
    )


def row_validation_error(df: DataFrame, table: Table) -> Column:
    """Return the row-level validation error: `null_key`, `bad_value`, or null if there is none."""
    return _rejection_reason(table, bad_columns(df, table))


def _find_conflicting_keys(df: DataFrame, existing: DataFrame, key: str) -> LookupTable:
    """Find incoming keys that repeat or already exist, with `is_stored` and `first_arrival`."""
    return LookupTable(
        union_all(
            [
                filter_not_null(df, key).select(key, "arrival_id"),
                find_existing_keys(df, existing, key),
            ]
        )
        .groupBy(key)
        .agg(
            count("*").alias("claims"),
            bool_or(col("arrival_id").isNull()).alias("is_stored"),
            F.min("arrival_id").alias("first_arrival"),
        )
        .filter(col("claims") > 1)
        .drop("claims")
    )


def split_valid_and_rejected(
    flagged: DataFrame,
    table: Table,
    existing_keys: DataFrame,
    num_tasks: int | None = None,
) -> ValidationResult:
    """Split `flag_orphans` output, accepting the earliest valid row per key not in `existing_keys`.

    Only valid rows are deduplicated, so a rejected row never blocks its corrected copy. Values are
    parsed once, and hot keys are deduplicated before the shuffle.
    """
    key, status = table.key, col("status")
    raw_record = struct(*flagged.drop("is_orphan").columns)
    reason = _rejection_reason(table, col("bad_columns")).when(
        col("is_orphan"), "orphan"
    )
    parsed = conform(flagged.withColumn("as_sent", raw_record), table)
    checked = materialize(
        parsed.select(*table.columns, "arrival_id", "as_sent", reason.alias("status"))
    )
    valid = checked.filter(status.isNull()).drop("as_sent", "status")
    # Existing keys have a null arrival_id and take precedence over all incoming rows.
    candidates = union_all([valid, existing_keys])
    precedence = struct(col("arrival_id").isNull(), bitwise_not("arrival_id"))
    deduplicated = reduce_by_key(
        candidates, [key], lambda df: max_row_per_key(df, [key], precedence), num_tasks
    )
    loaded = materialize(filter_not_null(deduplicated, "arrival_id"))
    remaining = not_named_by(checked, loaded, "arrival_id")
    rejected = remaining.select(
        "as_sent.*", coalesce(status, lit(DUPLICATE)).alias("status")
    )
    return ValidationResult(loaded, rejected)


def flag_bad_rows(
    incoming: DataFrame, table: Table, existing: DataFrame, parents: Sequence[DataFrame]
) -> DataFrame:
    """Return each row's `arrival_id`, `batch_id` and `is_bad` flag. A bad row fails its batch.

    Duplicate detection considers every row, including those in rejected batches.
    """
    flagged = flag_orphans(incoming, table, parents, "arrival_id")
    conflicting_keys = _find_conflicting_keys(incoming, existing, table.key)
    is_duplicate = col("is_stored") | (col("arrival_id") > col("first_arrival"))
    is_bad = (
        row_validation_error(incoming, table).isNotNull()
        | col("is_orphan")
        | is_duplicate
    )
    return conflicting_keys.join(flagged, [table.key], "arrival_id", "left").select(
        "arrival_id", "batch_id", coalesce(is_bad, lit(False)).alias("is_bad")
    )


def compute_upserts(valid: DataFrame, table: Table, existing: DataFrame) -> DataFrame:
    """Return the latest valid row per key, typed, if its `outcome` is `inserted` or `updated`."""
    valid = cast_to_schema(valid, table, "arrival_id")
    values = struct(*table.columns[1:])
    before = col("before")
    outcome = when(before.isNull(), "inserted").when(before != values, "updated")
    return (
        max_row_per_key(valid, [table.key], "arrival_id")
        .join(existing.select(table.key, values.alias("before")), table.key, "left")
        .select(*table.columns, "arrival_id", outcome.alias("outcome"))
        .filter(col("outcome").isNotNull())
    )
