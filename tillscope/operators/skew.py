"""Hot key detection and skew-resistant joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tillscope.operators.relational import join_on
from tillscope.session import broadcast_threshold, shuffle_partitions
from tillscope.sources.files import Location
from tillscope.sources.scratch import materialize, scratch_path

# The count error is below 2.5 * total rows / tracked items. Spark tracks at most a million items.
_MIN_TRACKED_ITEMS = 10_000
MIN_SHARE = 1e-5

_MERGE_GROUPS = 64
_SALTS_PER_PARTITION = 4

# Maximum expected ratio of in-memory size to on-disk size, assuming eight bytes per field in memory.
_MAX_COMPRESSION_RATIO = 32
_FIELD_BYTES = 8


def sketch_merge_key() -> Column:
    """Return a grouping key for merging partial sketches in parallel before the final merge."""
    return (spark_partition_id() % _MERGE_GROUPS).alias("_merge_group")


def find_frequent_values(df: DataFrame, value: Column, share: float) -> DataFrame:
    """Return (value, approx_rows, total_rows) for values in roughly `share` of the rows or more.

    Uses a frequent-items sketch in a single pass, so neither memory use nor shuffle size grows with
    cardinality. `value` must not be null.
    """
    if not MIN_SHARE <= share <= 1:
        raise ValueError(f"share must lie between {MIN_SHARE} and 1")
    max_items_tracked = lit(max(_MIN_TRACKED_ITEMS, round(5 / share)))
    partial_sketches = df.groupBy(sketch_merge_key()).agg(
        call_function("approx_top_k_accumulate", value, max_items_tracked).alias(
            "sketch"
        ),
        count("*").alias("rows"),
    )
    # Without a grouping key, empty tasks would emit empty sketches, which Spark cannot serialize.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
        F.sum("rows").alias("total_rows"),
    )
    top_k = call_function("approx_top_k_estimate", col("sketch"), lit(int(2 / share)))
    return merged_sketch.select(
        inline(top_k).alias("value", "approx_rows"), "total_rows"
    ).filter(col("approx_rows") >= col("total_rows") * share)


def hot_key_filter(
    df: DataFrame, keys: Sequence[str], num_tasks: int | None = None
) -> Column | None:
    """Return a predicate for keys filling at least a quarter of a partition, or None if none do."""
    share = 1 / (
        _SALTS_PER_PARTITION * (num_tasks or shuffle_partitions(df.sparkSession))
    )
    key_hash = xxhash64(*keys)
    hot_keys = find_frequent_values(df, key_hash, max(share, MIN_SHARE)).collect()
    return key_hash.isin([row.value for row in hot_keys]) if hot_keys else None


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    also: Column | None = None,
) -> DataFrame:
    """Run `join_on`, salting the hot keys of `left` to distribute them across all partitions.

    An initial scan finds the hot keys, at most a few per partition. Their rows are salted by a hash
    of the `salt_by` column, and only the matching rows in `right` are replicated for every salt.
    """
    num_salts = _SALTS_PER_PARTITION * shuffle_partitions(left.sparkSession)
    is_hot = hot_key_filter(left, keys)
    if is_hot is None:
        return join_on(left, right, keys, how, also)
    salt = when(is_hot, pmod(F.hash(salt_by), lit(num_salts))).otherwise(0)
    exploded_salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    salted = left.withColumn("_salt", salt)
    replicated = right.withColumn("_salt", exploded_salts)
    return join_on(salted, replicated, [*keys, "_salt"], how, also).drop("_salt")


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the size estimated from the row count is within the broadcast threshold."""
    threshold = broadcast_threshold(df.sparkSession)
    return threshold >= 0 and df.count() * _FIELD_BYTES * len(df.columns) <= threshold


class LookupTable:
    """A derived table, usually small, that is joined back to a large DataFrame.

    The table is materialized and sized by bytes and row count. If it fits the session's broadcast
    threshold, it is broadcast to avoid shuffling the large side; otherwise the join is salted.
    """

    def __init__(self, table: DataFrame):
        spark = table.sparkSession
        path = scratch_path(spark, "lookup")
        self.table = materialize(table, path)
        size_bytes = Location(spark, path).size()
        threshold = broadcast_threshold(spark)
        self._is_small = size_bytes * _MAX_COMPRESSION_RATIO <= threshold or (
            size_bytes <= threshold and fits_broadcast(self.table)
        )

    def join(
        self,
        left: DataFrame,
        keys: Sequence[str],
        salt_by: str,
        how: str = "inner",
        columns: Sequence[str] | None = None,
    ) -> DataFrame:
        """Join `left` to the lookup table, optionally renaming the lookup columns to `columns`."""
        lookup = self.table.toDF(*columns) if columns else self.table
        if self._is_small:
            return join_on(left, broadcast(lookup), keys, how)
        return salted_join(left, lookup, keys, salt_by, how)
