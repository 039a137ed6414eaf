"""Primary and foreign key checks over whole tables.

Violations are first detected on distinct keys, which reduces a hot key to a single row. Only the
violating keys, which are normally few, are joined back to the rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when, xxhash64

from tillscope.functions.money import or_zero
from tillscope.operators.portions import named_by, reduce_by_key
from tillscope.operators.relational import filter_not_null, union_all
from tillscope.operators.skew import LookupTable
from tillscope.sources.schemas import Table
from tillscope.sources.scratch import materialize


def _sum_by_key(counts: DataFrame, key: str) -> DataFrame:
    """Group by `key` and sum all other columns."""
    sum_exprs = [F.sum(name).alias(name) for name in counts.columns if name != key]
    return reduce_by_key(counts, [key], lambda df: df.groupBy(key).agg(*sum_exprs))


def primary_key_violations(
    existing_df: DataFrame, incoming_df: DataFrame, key: str
) -> DataFrame:
    """Return the keys that would be null or duplicated after appending the incoming rows."""
    row_count = lit(1).alias("row_count")
    keys = union_all(
        df.select(
            col(key).alias("row_key"),
            row_count,
            lit(is_incoming).alias("incoming_rows"),
        )
        for df, is_incoming in ((existing_df, 0), (incoming_df, 1))
    )
    return _sum_by_key(keys, "row_key").filter(
        col("row_key").isNull() | (col("row_count") > 1)
    )


def find_existing_keys(df: DataFrame, existing_df: DataFrame, key: str) -> DataFrame:
    """Return the primary keys in `existing_df` that also appear in `df`.

    If `df` is small, `existing_df` is scanned without a shuffle.
    """
    return named_by(existing_df.select(key), df, key)


def _find_missing_parent_keys(
    child_df: DataFrame,
    parent_dfs: Sequence[DataFrame],
    key: str,
    num_tasks: int | None = None,
) -> LookupTable:
    """Return the non-null foreign keys in `child_df` that have no match in any parent table.

    Avoids an anti join, which Spark may push below the aggregation that mitigates key skew.
    """

    def merge_orphan_flags(keys: DataFrame) -> DataFrame:
        return (
            filter_not_null(keys, key)
            .groupBy(key)
            .agg(F.min("is_orphan").alias("is_orphan"))
        )

    child_keys = child_df.select(key, lit(True).alias("is_orphan"))
    parent_keys = [
        parent_df.select(key, lit(False).alias("is_orphan")) for parent_df in parent_dfs
    ]
    keys = reduce_by_key(
        union_all([child_keys, *parent_keys]), [key], merge_orphan_flags, num_tasks
    )
    return LookupTable(keys.filter("is_orphan"))


def foreign_key_violations(
    child_df: DataFrame, parent_dfs: Sequence[DataFrame], key: str, row_id: str
) -> DataFrame:
    """Return the child rows whose non-null `key` has no match in any parent table."""
    missing_keys = _find_missing_parent_keys(child_df, parent_dfs, key)
    return missing_keys.join(child_df, [key], row_id, "left_semi")


def flag_orphans(
    df: DataFrame,
    table: Table,
    parent_dfs: Sequence[DataFrame],
    row_id: str,
    num_tasks: int | None = None,
) -> DataFrame:
    """Add `is_orphan`, true when a row's non-null foreign key has no match in any parent table."""
    if table.parent is None:
        return df.withColumn("is_orphan", lit(False))
    key = table.parent.key
    missing_keys = _find_missing_parent_keys(df, parent_dfs, key, num_tasks)
    return missing_keys.join(df, [key], row_id, "left").fillna({"is_orphan": False})


def audit_rows(
    df: DataFrame, table: Table, parent_dfs: Sequence[DataFrame]
) -> DataFrame:
    """Return a single row of validation counts for the output of `conform`.

    The counts are `input_rows`, `bad_keys`, `orphans`, `misfits` (schema violations) and `bad_rows`
    (rows with any of these violations). Every row with a duplicated key counts as invalid.
    """
    hashed_df = df.withColumn("row_hash", xxhash64(*table.columns))
    flags = flag_orphans(hashed_df, table, parent_dfs, "row_hash").select(
        table.key,
        col("is_orphan").cast("int").alias("orphans"),
        (col("bad_columns") != "").cast("int").alias("misfits"),
    )
    row_count = col("copies")
    has_violation = greatest("orphans", "misfits") > 0
    keys = df.select(table.key, lit(1).alias("copies"))
    counts_by_key = _sum_by_key(
        union_all([keys, materialize(flags.filter(has_violation))]), table.key
    )
    is_bad_key = col(table.key).isNull() | (row_count > 1)
    count_exprs = {
        "input_rows": row_count,
        "bad_keys": when(is_bad_key, row_count),
        "orphans": col("orphans"),
        "misfits": col("misfits"),
        "bad_rows": when(is_bad_key | has_violation, row_count),
    }
    return counts_by_key.agg(
        *(or_zero(F.sum(expr)).alias(name) for name, expr in count_exprs.items())
    )
