"""Detect near-duplicates with HyperMinHash and verify them against the full shingle sets.

1. Sketch each document and keep one representative per distinct shingle set.
2. Assign the representatives to LSH buckets by banding their compressed registers.
3. Within each bucket, use the corrected Jaccard estimate to link likely matches.
4. Shuffle and compare the full shingle sets only within the resulting candidate groups.

The probability that a pair shares no band is about 3e-6 at a similarity of 0.8 and 2e-9 at 0.85.
Texts are shuffled once, and no step enumerates all pairs in a bucket or group.
"""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    length,
    lit,
    row_number,
    substring,
    xxhash64,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tillscope.llm.arrays import combine_hashes, lengths_to_row_indices, mix64
from tillscope.llm.batches import to_utf8_bytes, add_arrow_columns, unique_column_name
from tillscope.llm.hyperminhash import NUM_BUCKETS, Sketches, build_sketches
from tillscope.llm.linking import link_within_groups
from tillscope.operators.components import connected_components
from tillscope.operators.skew import LookupTable, salted_join
from tillscope.sources.scratch import materialize, scratch_block, scratch_path

_MAX_FALSE_NEGATIVE_RATE = 1e-5

# Bytes counted towards the block size per sketch, and per shingle set on top of its hashes.
_SKETCH_WEIGHT = 1024
_SET_OVERHEAD = 512


def _hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the distinct 64-bit shingle hashes in ascending order.

    The text is processed as bytes, so only A-Z are lowercased and only ASCII whitespace splits words.
    """
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    if not len(word_hashes):
        return word_hashes
    num_shingles = max(len(word_hashes) - shingle_words + 1, 1)
    hashes = mix64(
        combine_hashes(
            *(
                word_hashes[i : i + num_shingles]
                for i in range(min(shingle_words, len(word_hashes)))
            )
        )
    )
    hashes.sort()
    return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]


def _sketch_matcher(percent: int, sketches: Sequence[bytes]) -> Callable:
    return partial(Sketches(sketches).may_reach, similarity=percent / 100)


def _exact_matcher(percent: int, packed: Sequence[bytes]) -> Callable:
    """Build an exact Jaccard matcher using bitsets of the shingles found in more than one set."""
    shingle_sets = [np.frombuffer(shingles, np.uint64) for shingles in packed]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    shingle_ids = (
        pa.array(np.concatenate(shingle_sets)).dictionary_encode().indices.to_numpy()
    )
    is_shared = np.bincount(shingle_ids) > 1
    set_indices = lengths_to_row_indices(sizes)[is_shared[shingle_ids]]
    bit_positions = is_shared.cumsum(dtype=np.uint64)[
        shingle_ids[is_shared[shingle_ids]]
    ]
    bitsets = np.zeros((len(shingle_sets), is_shared.sum() // 64 + 1), np.uint64)
    np.add.at(bitsets, (set_indices, bit_positions // 64), 1 << bit_positions % 64)
    can_match = 100 * np.bincount(
        set_indices, minlength=len(shingle_sets)
    ) >= np.maximum(percent * sizes, 1)

    def is_similar(query: int, candidates: np.ndarray) -> np.ndarray:
        if not can_match[query]:
            return np.zeros(len(candidates), bool)
        nonzero_cols = bitsets[query].nonzero()[0]
        overlap = np.bitwise_count(
            bitsets[np.ix_(candidates, nonzero_cols)] & bitsets[query, nonzero_cols]
        ).sum(1, np.int64)
        return 100 * overlap >= percent * (sizes[query] + sizes[candidates] - overlap)

    return is_similar


def band_width(similarity: float) -> int:
    """Return the most registers per band within the false negative limit at this similarity, or 1."""

    def false_negative_rate(width: int) -> float:
        return (1 - similarity**width) ** (NUM_BUCKETS // width)

    return max(
        (
            w
            for w in range(1, NUM_BUCKETS + 1)
            if false_negative_rate(w) <= _MAX_FALSE_NEGATIVE_RATE
        ),
        default=1,
    )


def sketch_documents(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Return each row's doc_id, `n_shingles`, and the `digest` and `sketch` of its shingle set."""

    def sketch_batch(texts: pa.Array) -> tuple:
        shingle_sets = [
            _hash_shingles(text, shingle_words) for text in to_utf8_bytes(texts)
        ]
        digests = [xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets]
        return (
            [len(shingles) for shingles in shingle_sets],
            digests,
            build_sketches(shingle_sets),
        )

    added_schema = "n_shingles long, digest binary, sketch binary"
    return add_arrow_columns(
        documents, ["text"], sketch_batch, added_schema, keep=["doc_id"]
    )


def _exact_duplicate_links(sketches: DataFrame) -> DataFrame:
    """Link each duplicate to the smallest id with the same shingle set."""
    id_ranges = sketches.groupBy("digest").agg(
        F.min("id").alias("a"), F.max("id").alias("last")
    )
    duplicate_digests = LookupTable(
        id_ranges.filter(col("a") < col("last")).drop("last")
    )
    links = duplicate_digests.join(sketches.select("digest", "id"), ["digest"], "id")
    return links.filter(col("a") < col("id"))


def _shared_buckets(sketches: DataFrame, registers_per_band: int) -> DataFrame:
    """Return the members of all LSH buckets that have more than one member."""
    band_bytes = 2 * registers_per_band
    bucket_keys = [
        xxhash64(lit(band), substring("payload", band * band_bytes + 1, band_bytes))
        for band in range(NUM_BUCKETS // registers_per_band)
    ]
    banded = sketches.select(explode(array(*bucket_keys)).alias("group"), "id")
    shared_buckets = materialize(
        banded.groupBy("group").count().filter(col("count") > 1)
    )
    members = salted_join(
        banded, shared_buckets.hint("shuffle_hash"), ["group"], "id", "left_semi"
    )
    return members.withColumn("weight", lit(_SKETCH_WEIGHT).cast("long"))


def _candidate_groups(sketches: DataFrame, percent: int, block_bytes: int) -> DataFrame:
    """Return the `id` and candidate `group` of each sketch with an estimated match in a bucket."""
    buckets = materialize(
        _shared_buckets(sketches, band_width(percent / 100)).distinct()
    )
    candidate_links = link_within_groups(
        buckets, sketches, partial(_sketch_matcher, percent), block_bytes
    )
    return connected_components(candidate_links).toDF("id", "group")


def _verify_candidates(
    documents: DataFrame,
    candidates: DataFrame,
    shingle_words: int,
    percent: int,
    block_bytes: int,
) -> DataFrame:
    def build_shingle_sets(texts: pa.Array) -> tuple:
        return (
            [
                _hash_shingles(text, shingle_words).tobytes()
                for text in to_utf8_bytes(texts)
            ],
        )

    texts = candidates.hint("shuffle_hash").join(documents.toDF("id", "text"), "id")
    shingle_sets = add_arrow_columns(
        texts, ["text"], build_shingle_sets, "payload binary", keep=["group", "id"]
    )
    shingle_sets = materialize(
        shingle_sets.withColumn(
            "weight", length("payload").cast("long") + _SET_OVERHEAD
        )
    )
    members = shingle_sets.drop("payload").distinct()
    payloads = shingle_sets.select("id", "payload")
    return link_within_groups(
        members, payloads, partial(_exact_matcher, percent), block_bytes
    )


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    block_bytes: int = 2**20,
) -> DataFrame:
    """Return `n_shingles`, `component_id` (its component's smallest id) and `kept` per doc_id.

    Documents are linked if their sets of `shingle_words`-word shingles have a Jaccard similarity
    of at least `percent`%. A shorter text forms a single shingle. A null or blank text has no
    shingles and is never linked. A task compares about twice `block_bytes` of sets at a time.

    Rows sharing a doc_id count as one document, with `n_shingles` taken from the largest set. Rows
    with a null doc_id are dropped. Other columns are ignored, and empty input gives empty output.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingle_words must be positive, and percent between 1 and 100"
        )
    spark = documents.sparkSession
    documents = documents.select(col("doc_id").cast("long"), "text").filter(
        "doc_id IS NOT NULL"
    )
    counts_path, duplicates_path, candidates_path = (
        scratch_path(spark, "rows") for _ in range(3)
    )
    with scratch_block(spark):
        sketches = sketch_documents(documents, shingle_words)
        sketches = materialize(
            sketches.withColumnsRenamed({"doc_id": "id", "sketch": "payload"})
        )
        shingle_counts = sketches.groupBy("id").agg(
            F.max("n_shingles").alias("n_shingles")
        )
        shingle_counts = materialize(shingle_counts, counts_path)
        sketches = sketches.filter(col("n_shingles") > 0)
        exact_duplicates = materialize(
            _exact_duplicate_links(sketches), duplicates_path
        )
        representatives = sketches.join(
            exact_duplicates, ["id", "digest"], "left_anti"
        ).select("id", "payload")
        candidates = _candidate_groups(
            materialize(representatives), percent, block_bytes
        )
        candidates = materialize(candidates, candidates_path)

    links = _verify_candidates(
        documents, candidates, shingle_words, percent, block_bytes
    )
    links = links.union(exact_duplicates.select("a", "id"))
    components = connected_components(links).toDF("id", "component_id")
    component_id = coalesce("component_id", "id")
    return shingle_counts.join(components, "id", "left").select(
        col("id").alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest doc_id in each `find_near_duplicates` group, unchanged.

    Ties on doc_id are broken by text order. Rows with a null doc_id are all kept.
    """
    components = find_near_duplicates(documents, shingle_words, percent)
    duplicate_ids = materialize(components.filter(~col("kept")).select("doc_id"))
    remaining = documents.filter("doc_id IS NOT NULL").join(
        duplicate_ids, "doc_id", "left_anti"
    )
    row_number_col = unique_column_name(documents)
    window = Window.partitionBy("doc_id").orderBy(asc_nulls_last("text"))
    deduplicated = remaining.withColumn(
        row_number_col, row_number().over(window)
    ).filter(col(row_number_col) == 1)
    return documents.filter("doc_id IS NULL").unionByName(
        deduplicated.drop(row_number_col)
    )
