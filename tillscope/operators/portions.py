"""Aggregations and joins on high-cardinality keys, with a bounded number of rows per task.

Spark sizes tasks by compressed bytes, up to the session's partition count. Ids compress so well
that a single task may hash or sort many millions of them, and map-side aggregation doubles memory
use while barely reducing the shuffle. These helpers count the rows and repartition by key before
aggregating. Inputs are read more than once, so `materialize` expensive ones first.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from tillscope.operators.relational import filter_not_null, union_all
from tillscope.operators.skew import fits_broadcast, hot_key_filter

ROWS_PER_TASK = 1_000_000

# An aggregation by the keys, and optionally other columns, that can be reapplied to its own output.
Merge = Callable[[DataFrame], DataFrame]


def estimate_task_count(*tables: DataFrame) -> int:
    """Estimate the task count from the total row count: either 1, or at least one task per core."""
    num_tasks = math.ceil(
        union_all(df.select() for df in tables).count() / ROWS_PER_TASK
    )
    return (
        max(num_tasks, tables[0].sparkSession.sparkContext.defaultParallelism)
        if num_tasks > 1
        else 1
    )


def repartition_by_key(
    rows: DataFrame, keys: Sequence[str], num_tasks: int
) -> DataFrame:
    """Repartition by `keys`, or leave partitioning to Spark if the rows fit in a single task."""
    return rows.repartition(num_tasks, *keys) if num_tasks > 1 else rows


def combine_hot_keys(
    rows: DataFrame, keys: Sequence[str], merge_fn: Merge, num_tasks: int | None = None
) -> DataFrame:
    """Pre-aggregate and partition by `keys` for a step that accepts both raw and aggregated rows.

    For large inputs, only hot keys are pre-aggregated, so that their rows do not overload one task.
    """
    num_tasks = num_tasks or estimate_task_count(rows)
    if num_tasks == 1:
        return merge_fn(rows)
    is_hot = hot_key_filter(rows, keys, num_tasks)
    if is_hot is not None:
        rows = union_all([rows.filter(~is_hot), merge_fn(rows.filter(is_hot))])
    return repartition_by_key(rows, keys, num_tasks)


def reduce_by_key(
    rows: DataFrame, keys: Sequence[str], merge_fn: Merge, num_tasks: int | None = None
) -> DataFrame:
    """Compute `merge_fn(rows)` in `num_tasks` tasks, estimated from the row count by default."""
    num_tasks = num_tasks or estimate_task_count(rows)
    return merge_fn(
        combine_hot_keys(rows, keys, merge_fn, num_tasks) if num_tasks > 1 else rows
    )


def _match(rows: DataFrame, others: DataFrame, key: str, is_named: bool) -> DataFrame:
    keys_df = others.select(key)
    if fits_broadcast(keys_df):
        return rows.join(
            broadcast(keys_df), key, "left_semi" if is_named else "left_anti"
        )
    num_tasks = estimate_task_count(rows, keys_df)
    keys_df = reduce_by_key(
        filter_not_null(keys_df, key), [key], lambda df: df.distinct(), num_tasks
    )
    # Use a left join: Spark would push a semi or anti join below the repartition that bounds task size.
    flagged_keys = keys_df.withColumn("_mark", lit(True)).hint("shuffle_hash")
    joined_df = repartition_by_key(rows, [key], num_tasks).join(
        flagged_keys, key, "left"
    )
    return joined_df.filter(col("_mark").isNotNull() == is_named).drop("_mark")


def named_by(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """Left semi join `rows` to `others` on the id column `key`.

    If `others` is small, its keys are broadcast so that `rows` is not shuffled.
    """
    return _match(rows, others, key, is_named=True)


def not_named_by(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """Left anti join `rows` to `others`: the complement of `named_by`, including null-key rows."""
    return _match(rows, others, key, is_named=False)
