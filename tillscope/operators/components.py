"""Connected components by randomised contraction (Boegeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    stack,
    xxhash64,
)

from tillscope.operators.skew import LookupTable
from tillscope.sources.scratch import materialize

# Number of consecutive steps that use the same node ordering. Two collapse a star of any size.
_STEPS_PER_ORDER = 3


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = edges.columns
    ordered = edges.select(
        least(*endpoints).alias("a"), greatest(*endpoints).alias("b")
    )
    return materialize(ordered.filter(col("a") != col("b")).distinct())


def _choose_merge_targets(edges: DataFrame, step: int) -> LookupTable:
    """Map each node to the minimum of itself and its neighbours under this step's ordering.

    The first steps order by id, which resolves shallow graphs. Later steps use a pseudorandom hash
    order, which roughly halves chains.
    """
    candidates = stack(lit(4), "a", "a", "a", "b", "b", "a", "b", "b").alias(
        "node", "host"
    )
    seed = step // _STEPS_PER_ORDER
    sort_key = xxhash64(lit(seed), "host") if seed else col("host")
    return LookupTable(
        edges.select(candidates)
        .groupBy("node")
        .agg(min_by("host", sort_key).alias("host"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in a two-column edge list with the smallest node in its `component`.

    Each step merges nodes into their neighbours, which shrinks the graph by a constant factor on
    average, so even a long chain takes a logarithmic number of steps. Nodes with only self-loops
    are omitted.
    """
    edges = _deduplicate_edges(edges)
    contractions = []
    while not edges.isEmpty():
        merge_targets = _choose_merge_targets(edges, len(contractions))
        contractions.append(merge_targets)
        remapped = merge_targets.join(edges, ["a"], "b", columns=["a", "host_a"])
        remapped = merge_targets.join(remapped, ["b"], "a", columns=["b", "host_b"])
        edges = _deduplicate_edges(remapped.select("host_a", "host_b"))
    if not contractions:
        return edges.toDF("node", "component")

    labels = contractions[-1]
    for contraction in reversed(contractions[:-1]):
        resolved = labels.join(
            contraction.table, ["host"], "node", "left", ["host", "last_host"]
        )
        labels = LookupTable(
            resolved.select("node", coalesce("last_host", "host").alias("host"))
        )
    if len(contractions) <= _STEPS_PER_ORDER:
        return labels.table.toDF("node", "component")
    min_nodes = LookupTable(
        labels.table.groupBy("host").agg(F.min("node").alias("component"))
    )
    return min_nodes.join(labels.table, ["host"], "node").select("node", "component")
