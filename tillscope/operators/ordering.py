"""Exact quantiles and running totals over groups of any size.

A window processes each group in a single task, which does not scale to global windows or skewed
groups. These helpers split the sorted rows into evenly sized range partitions, apply windows within
each range, and exchange only subtotals between ranges.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    spark_partition_id,
    when,
)

from tillscope.functions.money import or_zero
from tillscope.operators.relational import join_null_safe
from tillscope.session import shuffle_partitions
from tillscope.sources.scratch import materialize

RANGE_ID = "_slice"


def assign_range_ids(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition the rows and add a partition id that increases with the sort order.

    The result is materialized because Spark re-estimates range boundaries on every evaluation.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(RANGE_ID, spark_partition_id())
    )


def repartition_by_range_id(df: DataFrame) -> DataFrame:
    """Repartition by range id for per-range windows. Hashing would put several ranges in some tasks."""
    return df.repartitionById(shuffle_partitions(df.sparkSession), col(RANGE_ID))


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Sequence[str],
) -> DataFrame:
    """Add `running_<measure>`, up to and including each row, and the group's `total_<measure>`.

    `order_by` must uniquely order the rows within a group, and the measures must not be null.
    """
    partitioned_df = assign_range_ids(df, [*group_by, *order_by])
    subtotals = partitioned_df.groupBy(RANGE_ID, *group_by).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    group_window = Window.partitionBy(*group_by)
    preceding_window = group_window.orderBy(RANGE_ID).rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Only a range's first and last groups can span other ranges, so this has at most two rows per range.
    boundary_totals = subtotals.select(
        RANGE_ID,
        *group_by,
        count("*").over(group_window).alias("_slices"),
        *(
            F.sum(name).over(preceding_window).alias(f"_before_{name}")
            for name in measures
        ),
        *(F.sum(name).over(group_window).alias(f"_all_{name}") for name in measures),
    ).filter(col("_slices") > 1)

    local_window = Window.partitionBy(RANGE_ID, *group_by).orderBy(*order_by)
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    unbounded_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_cols = []
    for name in measures:
        running_total = or_zero(f"_before_{name}") + F.sum(name).over(running_window)
        group_total = coalesce(f"_all_{name}", F.sum(name).over(unbounded_window))
        total_cols += [
            running_total.alias(f"running_{name}"),
            group_total.alias(f"total_{name}"),
        ]
    joined_df = join_null_safe(
        repartition_by_range_id(partitioned_df),
        broadcast(boundary_totals),
        [RANGE_ID, *group_by],
        "left",
    )
    return joined_df.select(*df.columns, *total_cols)


def compute_quantile_bounds(
    df: DataFrame, group_by: Sequence[str], value_col: str, num_buckets: int
) -> DataFrame:
    """Compute the exact quantile `bounds` that split each group into `num_buckets` equal buckets.

    Only the distinct values and their counts are sorted, not the input rows.
    """
    value_counts = df.groupBy(*group_by, value_col).agg(count("*").alias("rows"))
    bounds = [
        F.min(
            when(
                col("running_rows") * num_buckets >= col("total_rows") * k,
                col(value_col),
            )
        )
        for k in range(1, num_buckets)
    ]
    cumulative_df = with_running_totals(value_counts, group_by, [value_col], ["rows"])
    return cumulative_df.groupBy(*group_by).agg(array(*bounds).alias("bounds"))


def quantile_bucket(value: Column, bounds: Iterable) -> Column:
    """Return the 1-based bucket of `value`, given `bounds` from `compute_quantile_bounds`.

    Equal values fall into the same bucket.
    """
    return sum(((value > bound).cast("int") for bound in bounds), lit(1))
