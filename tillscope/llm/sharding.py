"""Training shards stratified by source.

Rows are shuffled with a seed and ranked within their source. Sorting all rows by that relative rank
interleaves the sources proportionally, so any contiguous range, such as a shard or a shard prefix,
preserves the source distribution of the corpus.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from tillscope.llm.batches import named
from tillscope.operators.ordering import with_running_totals
from tillscope.sources.scratch import materialize

_PHASES = 2**20


def _int_div(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)


def assign_shards(
    df: DataFrame,
    num_shards: int,
    source_column: str = "source",
    key_column: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Add a zero-based `shard` and a consecutive, zero-based `slot` within that shard to each row.

    Shard sizes differ by at most one row. Both rankings are range-partitioned, so they scale to
    sources of any size. All columns go through both sorts, so pass a narrow DataFrame and join the
    text back afterwards.

    Null sources form their own group. Duplicate rows and rows with null or duplicate keys each get
    a slot. Existing `shard` and `slot` columns are replaced. Empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    columns = [named(name) for name in df.drop("shard", "slot").columns]
    hashed = df.select(
        struct(*columns).alias("row"),
        named(source_column).alias("source"),
        xxhash64(lit(seed), named(key_column)).alias("lot"),
        xxhash64(struct(*columns).cast("string")).alias("content"),
        spark_partition_id().alias("origin"),
        lit(1).alias("rows"),
    )
    ranked_by_source = with_running_totals(
        materialize(hashed), ["source"], ["lot", "content", "origin"], ["rows"]
    )

    # Without a per-source phase offset, every single-row source would land in the middle shard.
    phase = (pmod(xxhash64(lit(seed), "source"), lit(_PHASES)) + 0.5) / _PHASES
    relative_rank = (col("running_rows") - phase) / col("total_rows")
    with_relative_rank = materialize(
        ranked_by_source.select(
            "row", "source", "rows", relative_rank.alias("fraction")
        )
    )
    ranked_globally = with_running_totals(
        with_relative_rank.withColumn("corpus", lit(0)),
        ["corpus"],
        ["fraction", "source"],
        ["rows"],
    )

    position = col("running_rows") - 1
    total_rows = col("total_rows")
    shard = _int_div(position * num_shards, total_rows)
    slot = position - _int_div(shard * total_rows + num_shards - 1, lit(num_shards))
    return ranked_globally.select(
        "row.*", shard.cast("int").alias("shard"), slot.alias("slot")
    )


def write_shards(df: DataFrame, output_dir: str) -> None:
    """Write Parquet partitioned by shard to a new directory.

    Reading a shard's files in filename order yields its rows in slot order.
    """
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)
