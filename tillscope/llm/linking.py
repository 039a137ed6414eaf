"""Link similar members within groups of any size, without enumerating all pairs.

Each group is split into blocks of bounded weight, and a few pivots are replicated to every block.
A breadth-first search of each block compares a member only with unvisited members. In a large group
of near-duplicates, almost all members connect to the same pivot and are resolved in this one linear
pass. Only the rest are compared across blocks. No member or candidate match is ever dropped.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    bit_xor,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillscope.llm.batches import arrow_schema, rows_to_batch, split_batches
from tillscope.operators.skew import salted_join
from tillscope.session import shuffle_partitions
from tillscope.sources.scratch import materialize

# Takes a block's payloads and returns a matcher that flags the members similar to a given member.
MatcherFactory = Callable[[Sequence[bytes]], Callable[[int, np.ndarray], np.ndarray]]

_NUM_PIVOTS = 4
_MIN_BLOCK_FRACTION = 1 / 16
_BATCH_ROWS = 512
_SEARCH_RESULT_SCHEMA = "group long, id long, label long, root long, pivots array<long>, weight long, payload binary"


class _Member(NamedTuple):
    """A group member assigned to a block. Members with the same label are already connected.
    `is_open` marks a member that may still need to be compared across blocks."""

    group: int
    block: int
    id: int
    label: int
    is_pivot: bool
    is_open: bool
    weight: int
    payload: bytes


def _find_component_roots(
    labels: np.ndarray, is_similar: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the smallest label in each member's component. Equal labels start out connected."""
    roots = labels.copy()
    unvisited = np.argsort(labels)
    while len(unvisited):
        root = labels[unvisited[0]]
        queue = list(unvisited[labels[unvisited] == root])
        unvisited = unvisited[labels[unvisited] != root]
        for member in queue:
            roots[member] = root
            if len(unvisited) and (matches := is_similar(member, unvisited)).any():
                is_connected = (
                    matches
                    if matches.all()
                    else np.isin(labels[unvisited], labels[unvisited[matches]])
                )
                queue.extend(unvisited[is_connected])
                unvisited = unvisited[~is_connected]
    return roots


def _search_block(
    members: Sequence[_Member], matcher_factory: MatcherFactory
) -> Iterator[tuple]:
    is_similar = matcher_factory([member.payload for member in members])
    roots = _find_component_roots(
        np.array([member.label for member in members]), is_similar
    ).tolist()
    pivot_roots = {
        member.id: root for member, root in zip(members, roots) if member.is_pivot
    }
    for member, root in zip(members, roots):
        base_fields = member.group, member.id, member.label, root
        if member.is_open:
            connected_pivots = [
                pivot for pivot, pivot_root in pivot_roots.items() if pivot_root == root
            ]
            yield *base_fields, connected_pivots, member.weight, member.payload
        elif root != member.label:
            yield *base_fields, None, None, None


def _search_blocks(blocks: DataFrame, matcher_factory: MatcherFactory) -> DataFrame:
    """Find each member's component `root` within its block.

    Open members keep their weight and payload, and list the `pivots` they are connected to. Other
    members are returned only if their root differs from their label.
    """
    schema = arrow_schema(blocks, _SEARCH_RESULT_SCHEMA)

    def iter_result_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        columns = (
            chunk.to_pydict().values() for chunk in split_batches(batches, "payload")
        )
        members = (_Member(*row) for values in columns for row in zip(*values))
        for _, block in groupby(members, lambda member: (member.group, member.block)):
            yield from _search_block(list(dict.fromkeys(block)), matcher_factory)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = iter_result_rows(batches)
        while batch_rows := list(islice(rows, _BATCH_ROWS)):
            yield rows_to_batch(batch_rows, schema)

    partitioned = blocks.select(*_Member._fields)
    partitioned = partitioned.repartition(
        shuffle_partitions(blocks.sparkSession), "group", "block"
    )
    return partitioned.sortWithinPartitions("group", "block").mapInArrow(
        search_partition, _SEARCH_RESULT_SCHEMA
    )


def _build_initial_blocks(
    members: DataFrame, payloads: DataFrame, capacity: int
) -> DataFrame:
    """Assign members to first-pass blocks, deduplicating groups with identical members.

    The block size is reduced if `capacity` exceeds the average weight per shuffle partition.
    """
    total_weight = members.agg(F.sum("weight")).first()[0] or 0
    partition_weight = total_weight / shuffle_partitions(members.sparkSession)
    capacity = min(capacity, max(partition_weight, capacity * _MIN_BLOCK_FRACTION))
    pivots = (min_by("id", xxhash64(lit(seed), "id")) for seed in range(_NUM_PIVOTS))
    groups = members.groupBy("group").agg(
        bit_xor(xxhash64("id")).alias("signature"),
        ceil(F.sum("weight") / capacity).alias("blocks"),
        array_distinct(array(*pivots)).alias("pivots"),
    )
    groups = groups.groupBy("signature", "blocks", "pivots").agg(
        F.min("group").alias("group")
    )
    is_pivot = array_contains("pivots", col("id"))
    hash_block = pmod(xxhash64("id"), col("blocks"))
    target_blocks = when(is_pivot, sequence(lit(0), col("blocks") - 1)).otherwise(
        array(hash_block)
    )
    assignments = salted_join(members, groups, ["group"], "id").select(
        *members.columns,
        col("id").alias("label"),
        is_pivot.alias("is_pivot"),
        (~is_pivot & (col("blocks") > 1)).alias("is_open"),
        target_blocks.alias("visited"),
    )
    with_payloads = assignments.hint("shuffle_hash").join(payloads, "id")
    return with_payloads.withColumn("block", explode("visited"))


def _build_remaining_blocks(open_members: DataFrame, capacity: int) -> DataFrame:
    """Build second-pass blocks that pair each group's outer members with all other open members.

    Inner members are those connected to the main pivot (the one with the most connected weight)
    and need no comparison with each other. The rest are outer members.
    """
    # Append a null pivot to get the group's total weight from the same aggregation.
    member_pivots = open_members.withColumn(
        "pivot", explode(array_append("pivots", None))
    )
    pivot_weights = member_pivots.groupBy("group", "pivot").agg(
        F.sum("weight").alias("weight")
    )
    main_pivot = F.max(when(col("pivot").isNotNull(), struct("weight", "pivot")))
    inner_weight = coalesce(main_pivot["weight"], lit(0))
    layout = pivot_weights.groupBy("group").agg(
        main_pivot["pivot"].alias("main_pivot"),
        ceil((F.max("weight") - inner_weight) / capacity).alias("outer_parts"),
        ceil(inner_weight / capacity).alias("inner_parts"),
    )

    outer_parts = col("outer_parts")
    inner_parts = col("inner_parts")
    is_inner = array_contains("pivots", col("main_pivot"))
    id_hash = xxhash64("id")
    part = when(is_inner, outer_parts + pmod(id_hash, inner_parts)).otherwise(
        pmod(id_hash, outer_parts)
    )
    partner_parts = sequence(
        lit(0), when(is_inner, outer_parts).otherwise(outer_parts + inner_parts) - 1
    )
    members = salted_join(open_members, layout.filter(outer_parts > 0), ["group"], "id")
    return members.withColumn("partner", explode(partner_parts)).withColumns(
        {
            "block": least(part, "partner") * (outer_parts + inner_parts)
            + greatest(part, "partner"),
            "label": col("root"),
            "is_pivot": lit(False),
            "is_open": lit(False),
        }
    )


def link_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    matcher_factory: MatcherFactory,
    capacity: int,
) -> DataFrame:
    """Return links (a, b) giving the same connected components as all-pairs matching per group.

    `members` has group, id and weight, and is read several times. `payloads` has id and payload.
    A block weighs about `capacity`, or twice that in the second pass. The cost grows with a
    group's size times the number of members outside its largest cluster.
    """
    first_pass = materialize(
        _search_blocks(
            _build_initial_blocks(members, payloads, capacity), matcher_factory
        )
    )
    second_pass = _search_blocks(
        _build_remaining_blocks(
            first_pass.filter(col("payload").isNotNull()), capacity
        ),
        matcher_factory,
    )
    links = first_pass.union(second_pass).filter(col("label") != col("root"))
    return links.select(col("root").alias("a"), col("label").alias("b"))
