"""Load the shop tables into a warehouse, enforcing schema and key constraints.

Incremental loads are idempotent: each load mode logs the `arrival_id`s it has processed and skips
them later. Files can be touched, copied or appended to without loading or rejecting a row twice.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, min_by, when

from tillscope.operators import admission, integrity
from tillscope.operators.conform import conform, cast_to_schema
from tillscope.operators.portions import named_by, not_named_by, estimate_task_count
from tillscope.operators.relational import filter_not_null, union_all
from tillscope.operators.skew import LookupTable
from tillscope.session import run_concurrently
from tillscope.sources.schemas import TABLES, Table
from tillscope.sources.scratch import materialize, scratch_block
from tillscope.sources.warehouse import Snapshot, Transaction, Warehouse

_ROW_LOG = "row_arrivals"
_BATCH_LOG = "batch_arrivals"
_UPSERT_LOG = "upsert_arrivals"


class KeyViolation(ValueError):
    """Raised when rows violate a primary or foreign key constraint."""


class AuditResult(NamedTuple):
    input_rows: int
    bad_keys: int
    orphans: int
    misfits: int
    bad_rows: int


def quarantine_table_name(table: Table) -> str:
    """Return the name of the table that holds raw rejected rows and their `status`."""
    return f"{table.name}_quarantine"


def create_missing_tables(transaction: Transaction) -> None:
    """Create an empty table for each shop table missing from the warehouse."""
    for table in TABLES:
        if table.name not in transaction:
            transaction.create(table.name, table.schema)


def audit_tables(
    spark: SparkSession, inputs: Mapping[Table, DataFrame]
) -> dict[Table, AuditResult]:
    """Count violations in each conformed table, checking foreign keys against its parent in `inputs`."""

    def audit_table(table: Table) -> AuditResult:
        parent_dfs = [inputs[table.parent]] if table.parent else []
        return AuditResult(
            *integrity.audit_rows(inputs[table], table, parent_dfs).first()
        )

    return dict(zip(inputs, run_concurrently(spark, audit_table, inputs)))


def overwrite_tables(warehouse: Warehouse, inputs: Mapping[Table, DataFrame]) -> None:
    """Overwrite the given tables in a single transaction, without validation."""
    with warehouse.transaction() as transaction:
        run_concurrently(
            warehouse.spark,
            lambda table: transaction.replace(table.name, inputs[table]),
            inputs,
        )


def overwrite_if_valid(
    warehouse: Warehouse, inputs: Mapping[Table, DataFrame]
) -> dict[Table, AuditResult]:
    """Overwrite the tables only if all conformed inputs are valid, and return the audit results."""
    audits = audit_tables(warehouse.spark, inputs)
    if not any(audit.bad_rows for audit in audits.values()):
        overwrite_tables(
            warehouse, {table: df.drop("bad_columns") for table, df in inputs.items()}
        )
    return audits


def _get_parent_keys(
    transaction: Transaction, table: Table, incoming_df: DataFrame
) -> list[DataFrame]:
    if table.parent is None:
        return []
    parent_df = transaction.read(table.parent.name)
    return [
        materialize(
            integrity.find_existing_keys(incoming_df, parent_df, table.parent.key)
        )
    ]


def append_rows(warehouse: Warehouse, table: Table, df: DataFrame) -> DataFrame:
    """Validate and atomically append a DataFrame with the table's columns, then return the table."""
    with scratch_block(warehouse.spark), warehouse.transaction() as transaction:
        create_missing_tables(transaction)
        typed_df = materialize(
            cast_to_schema(conform(df, table, strict=True), table, "bad_columns")
        )
        parent_keys = _get_parent_keys(transaction, table, typed_df)
        bad_row_count = (
            integrity.audit_rows(typed_df, table, parent_keys).first().bad_rows
        )
        conflict_count = integrity.find_existing_keys(
            typed_df, transaction.read(table.name), table.key
        ).count()
        if bad_row_count or conflict_count:
            raise KeyViolation(
                f"{table.name}: {bad_row_count} rows have a null or repeated key or an unknown parent, "
                f"and {conflict_count} keys are stored already"
            )
        transaction.append(table.name, typed_df.drop("bad_columns"))
    return warehouse.read(table.name)


def _table_name_column(table: Table) -> Column:
    return lit(table.name).alias("table_name")


def _read_log_entries(snapshot: Snapshot, log_name: str, table: Table) -> DataFrame:
    return snapshot.read(log_name).filter(col("table_name") == table.name)


def _filter_unprocessed(
    snapshot: Snapshot, log_name: str, table: Table, source_df: DataFrame
) -> DataFrame:
    if log_name not in snapshot:
        return source_df
    return not_named_by(
        source_df, _read_log_entries(snapshot, log_name, table), "arrival_id"
    )


def _deduplicate_arrivals(df: DataFrame) -> DataFrame:
    """Deduplicate on `arrival_id`, since a copied file repeats the ids of the original."""
    return df.dropDuplicates(["arrival_id"])


def _log_arrivals(
    transaction: Transaction,
    log_name: str,
    log_entries: Sequence[DataFrame],
    inputs: Mapping[Table, DataFrame],
) -> DataFrame:
    """Append to the log and return the entries for all input rows, including those logged earlier."""
    is_first_load = log_name not in transaction
    new_entries = transaction.append(log_name, union_all(log_entries))
    if is_first_load:
        return new_entries
    arrival_ids = union_all(
        df.select(_table_name_column(table), "arrival_id")
        for table, df in inputs.items()
    )
    return transaction.read(log_name).join(
        arrival_ids, ["table_name", "arrival_id"], "left_semi"
    )


def _quarantine_rows(
    transaction: Transaction, table: Table, rejected_df: DataFrame
) -> DataFrame:
    """Quarantine rows not already quarantined by another load mode, and return all rejected rows."""
    quarantine_name = quarantine_table_name(table)
    if quarantine_name not in transaction:
        return transaction.append(quarantine_name, rejected_df)
    transaction.append(
        quarantine_name,
        rejected_df.join(transaction.read(quarantine_name), "arrival_id", "left_anti"),
    )
    return rejected_df


def _find_referenced_keys(
    snapshot: Snapshot, inputs: Mapping[Table, DataFrame]
) -> dict[Table, DataFrame]:
    """Return each table's existing keys that match any primary or foreign key value in `inputs`.

    The warehouse tables are scanned once, and are not shuffled if the inputs are small.
    """
    references = [
        (df, table) for t, df in inputs.items() for table in (t, t.parent) if table
    ]
    input_ids = union_all(df.select(table.key).toDF("id") for df, table in references)
    tables = dict.fromkeys(table for _, table in references)
    keys = union_all(
        snapshot.read(t.name).select(_table_name_column(t), col(t.key).alias("id"))
        for t in tables
    )
    matched_keys = materialize(named_by(keys, input_ids, "id"))
    return {
        t: matched_keys.filter(matched_keys.table_name == t.name)
        .select("id")
        .toDF(t.key)
        for t in tables
    }


def load_valid_batches(
    transaction: Transaction, inputs: Mapping[Table, DataFrame]
) -> DataFrame:
    """Append each table's batches that have no invalid rows, and return every batch's load result."""
    log_entries = []
    for table, source_df in inputs.items():
        incoming_df = materialize(
            _deduplicate_arrivals(
                _filter_unprocessed(transaction, _BATCH_LOG, table, source_df)
            )
        )
        existing_df = transaction.read(table.name)
        parent_keys = _get_parent_keys(transaction, table, incoming_df)
        flagged_df = materialize(
            admission.flag_bad_rows(incoming_df, table, existing_df, parent_keys)
        )
        rejected_batches = LookupTable(
            flagged_df.filter("is_bad").select("batch_id").distinct()
        )
        accepted_df = rejected_batches.join(
            incoming_df, ["batch_id"], "arrival_id", "left_anti"
        )
        transaction.append(table.name, cast_to_schema(accepted_df, table))
        log_entries.append(
            flagged_df.select(
                _table_name_column(table), "*", lit(transaction.version).alias("load")
            )
        )

    count_exprs = count("*").alias("row_count"), count_if("is_bad").alias("bad_rows")
    log_df = _log_arrivals(transaction, _BATCH_LOG, log_entries, inputs)
    batch_stats = (
        log_df.groupBy("table_name", "batch_id", "load").agg(*count_exprs).drop("load")
    )
    is_accepted = col("bad_rows") == 0
    stored_rows = when(is_accepted, col("row_count")).otherwise(0)
    return batch_stats.withColumns(
        {"accepted": is_accepted, "stored_rows": stored_rows}
    )


def load_valid_rows(
    transaction: Transaction, inputs: Mapping[Table, DataFrame]
) -> DataFrame:
    """Append new, valid rows to each table and quarantine the rejected rows.

    Returns the `table_name`, `arrival_id`, `row_key` and `status` of every input row.
    """
    existing_keys = _find_referenced_keys(transaction, inputs)
    splits = {}
    num_tasks = estimate_task_count(*inputs.values())
    for table, source_df in inputs.items():
        parent_dfs = [existing_keys[table.parent]] if table.parent else []
        if table.parent in splits:
            parent_dfs.append(splits[table.parent].loaded)
        flagged_df = integrity.flag_orphans(
            source_df, table, parent_dfs, "arrival_id", num_tasks
        )
        incoming_df = _filter_unprocessed(transaction, _ROW_LOG, table, flagged_df)
        splits[table] = admission.split_valid_and_rejected(
            incoming_df, table, existing_keys[table], num_tasks
        )

    def write_table(table: Table) -> DataFrame:
        valid_df, rejected_df = splits[table]
        transaction.append(table.name, valid_df.drop("arrival_id"))
        rejected_df = _quarantine_rows(
            transaction, table, _deduplicate_arrivals(rejected_df)
        )
        status_df = union_all(
            [valid_df.withColumn("status", lit(admission.LOADED)), rejected_df]
        )
        return status_df.select(
            _table_name_column(table),
            "arrival_id",
            col(table.key).alias("row_key"),
            "status",
        )

    log_entries = run_concurrently(transaction.spark, write_table, inputs)
    return _log_arrivals(transaction, _ROW_LOG, log_entries, inputs)


def upsert_rows(
    transaction: Transaction, table: Table, source_df: DataFrame
) -> DataFrame:
    """Upsert the latest valid row per key and quarantine invalid rows. Foreign keys are not checked.

    Returns each affected key with its `outcome`, either `inserted` or `updated`.
    """
    incoming_df = _deduplicate_arrivals(
        _filter_unprocessed(transaction, _UPSERT_LOG, table, source_df)
    )
    key = table.key
    flagged_df = materialize(
        incoming_df.withColumn(
            "status", admission.row_validation_error(incoming_df, table)
        )
    )
    _quarantine_rows(transaction, table, filter_not_null(flagged_df, "status"))
    existing_df = transaction.read(table.name)
    upserts_df = admission.compute_upserts(
        flagged_df.filter(col("status").isNull()), table, existing_df
    )
    if _UPSERT_LOG in transaction:
        prior_entries = _read_log_entries(transaction, _UPSERT_LOG, table).filter(
            col("status").isNull()
        )
        latest_arrivals = prior_entries.groupBy(col("row_key").alias(key)).agg(
            F.max("arrival_id").alias("last")
        )
        is_newer = col("last").isNull() | (col("arrival_id") > col("last"))
        upserts_df = upserts_df.join(latest_arrivals, key, "left").filter(is_newer)
    upserts_df = materialize(upserts_df)
    unchanged_df = existing_df.join(upserts_df, key, "left_anti")
    transaction.replace(
        table.name, unchanged_df.unionByName(upserts_df.select(*table.columns))
    )

    outcomes = flagged_df.join(
        upserts_df.select("arrival_id", "outcome"), "arrival_id", "left"
    ).select(
        _table_name_column(table),
        "arrival_id",
        col(key).alias("row_key"),
        "status",
        "outcome",
    )
    log_df = filter_not_null(
        _log_arrivals(transaction, _UPSERT_LOG, [outcomes], {table: source_df}),
        "outcome",
    )
    first_outcome = min_by("outcome", "arrival_id").alias("outcome")
    return log_df.groupBy(col("row_key").alias(key)).agg(first_outcome)
