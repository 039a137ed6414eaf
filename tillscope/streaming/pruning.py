"""Key-range pruning, so a micro-batch reads only the parts of a large table that contain its keys.

Tables are written sorted by key with small pages, and a batch's keys become a range predicate.
Spark pushes the predicate down and uses Parquet statistics to skip the other row groups and pages.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, xxhash64

SMALL_PAGE_WRITE_OPTIONS = {
    "parquet.page.row.count.limit": 500,
    "parquet.block.size": 2**25,
}

_MAX_LISTED_KEYS = 10_000
_MAX_KEY_RANGES = 256


def range_partition_by_key(df: DataFrame, key: str) -> DataFrame:
    """Range-partition and sort by `key`, using a row hash to spread hot keys across partitions."""
    return df.repartitionByRange(key, xxhash64(*df.columns)).sortWithinPartitions(key)


def _build_balanced_or(conditions: Sequence[str]) -> str:
    """Build an OR expression as a balanced tree, since Spark and Parquet traverse it recursively."""
    if len(conditions) < 2:
        return conditions[0] if conditions else "false"
    mid = len(conditions) // 2
    return f"({_build_balanced_or(conditions[:mid])} OR {_build_balanced_or(conditions[mid:])})"


def build_key_range_filter(batch: DataFrame, key: str) -> Column:
    """Build a predicate that matches every integer key in the batch, with few false positives.

    Up to `_MAX_LISTED_KEYS` keys are collected and split into ranges at the largest gaps. Above
    that limit, a single min/max range is used, since the keys would touch most of its pages anyway.
    """
    distinct_keys = batch.select(key).dropna().distinct()
    sorted_keys = sorted(
        distinct_keys.limit(_MAX_LISTED_KEYS + 1).toArrow()[0].to_pylist()
    )
    if len(sorted_keys) > _MAX_LISTED_KEYS:
        return col(key).between(*batch.agg(F.min(key), F.max(key)).first())
    largest_gaps = sorted(pairwise(sorted_keys), key=lambda gap: gap[0] - gap[1])[
        : _MAX_KEY_RANGES - 1
    ]
    bounds = [
        *sorted_keys[:1],
        *(bound for gap in sorted(largest_gaps) for bound in gap),
        *sorted_keys[-1:],
    ]
    ranges = [
        f"{key} >= {low}L AND {key} <= {high}L"
        for low, high in zip(bounds[::2], bounds[1::2])
    ]
    return expr(_build_balanced_or(ranges))
