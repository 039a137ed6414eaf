"""Relational helpers that the DataFrame API does not provide."""

import operator
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all `columns` are non-null. Unlike `dropna`, this allows predicate pushdown."""
    return df.filter(reduce(operator.and_, (col(name).isNotNull() for name in columns)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    also: Column | None = None,
    equal: Callable[[Column, Column], Column] = operator.eq,
) -> DataFrame:
    """Run an inner, left, semi or anti join on shared keys and the optional condition `also`."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        equal(col(key), col(right_key)) for key, right_key in key_aliases.items()
    ]
    if also is not None:
        conditions.append(also)
    joined = left.join(
        right.withColumnsRenamed(key_aliases), reduce(operator.and_, conditions), how
    )
    return joined.drop(*key_aliases.values())


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run `join_on` with null-safe equality, so null keys match each other."""
    return join_on(left, right, keys, how, equal=lambda a, b: a.eqNullSafe(b))


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the row with the greatest `order_by` value for each key.

    Unlike a ranking window, this partially aggregates hot keys before the shuffle.
    """
    values = struct(*(column for column in df.columns if column not in keys))
    max_rows = df.groupBy(*keys).agg(max_by(values, order_by).alias("_row"))
    return max_rows.select(*keys, "_row.*").select(*df.columns)


def global_aggregates(df: DataFrame, **aggregates: Column) -> Column:
    """Return aggregates over all of `df` as a struct-valued scalar subquery.

    The subquery references every column of `df`. If the outer query does too, both plans
    share the same upstream shuffle, and Spark reuses the exchange.
    """
    requested_aggs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    exchange_reuse_aggs = [F.max(column).alias(f"_{column}") for column in df.columns]
    return df.agg(struct(*requested_aggs, *exchange_reuse_aggs)).scalar()
