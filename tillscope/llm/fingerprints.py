"""Merkle trees of documents: equal roots mean equal texts, and differing branches locate edits.

The root hashes the sections, a section its paragraphs, and a paragraph its sentences. A paragraph
is a line plus its trailing line feeds. A section ends before a heading, after a blank line, and
after roughly every eighth paragraph based on its hash (content-defined chunking), so an insertion
does not shift other boundaries.

These are column functions. They need no shuffle and do not affect other columns.
"""

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from hashlib import blake2b
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from tillscope.llm.batches import strings_of, limit_arrow_batch_size

_DIGEST_BYTES = 16
_PARAGRAPHS_PER_SECTION = 8
_BATCH_ROWS = 64
_SENTENCE_RE = re.compile(r"(?=.)[^.!?。\n]*[.!?。]* *\n*", re.DOTALL)
_HEADING_RE = re.compile(r"#{1,6} ")

# A level holds its nodes' concatenated digests and each node's end offset in code points.
_LEVEL_TYPE = pa.struct({"digests": pa.binary(), "stops": pa.list_(pa.int32())})
_TREE_TYPE = pa.struct({"root": pa.string(), "levels": pa.list_(_LEVEL_TYPE)})
_RANGES_TYPE = pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()}))
_COMPARISON_TYPE = pa.struct(
    {"likeness": pa.float64(), "removed": _RANGES_TYPE, "added": _RANGES_TYPE}
)

Level = tuple[bytes, list[int]]


def _hash_leaf(sentence: str) -> bytes:
    return blake2b(b"\0" + sentence.encode()).digest()[:_DIGEST_BYTES]


def _hash_branch(children: Iterable[bytes]) -> bytes:
    return blake2b(b"\1" + b"".join(children)).digest()[:_DIGEST_BYTES]


def _build_parent_level(
    digests: list[bytes], stops: list[int], boundaries: list[bool]
) -> tuple[list, list]:
    """Build parent nodes, ending one at each child flagged in `boundaries` and at the last child."""
    ends = [
        i
        for i, is_boundary in enumerate(boundaries, 1)
        if is_boundary or i == len(boundaries)
    ]
    parent_digests = [
        _hash_branch(digests[start:end]) for start, end in zip([0, *ends], ends)
    ]
    return parent_digests, [stops[end - 1] for end in ends]


def _build_tree(text: str) -> tuple[str, list[Level]]:
    sentences = _SENTENCE_RE.findall(text)
    sentence_level = list(map(_hash_leaf, sentences)), list(
        accumulate(map(len, sentences))
    )
    paragraph_level = _build_parent_level(
        *sentence_level, [sentence[-1] == "\n" for sentence in sentences]
    )
    boundaries = [
        digest[0] % _PARAGRAPHS_PER_SECTION == 0
        or text.endswith(("\n\n", "\n\r\n"), 0, stop)
        or _HEADING_RE.match(text, stop) is not None
        for digest, stop in zip(*paragraph_level)
    ]
    section_level = _build_parent_level(*paragraph_level, boundaries)
    levels = [
        (b"".join(digests), stops)
        for digests, stops in (section_level, paragraph_level, sentence_level)
    ]
    return _hash_branch(section_level[0]).hex(), levels


def _nodes_in_ranges(
    level: Level, ranges: Sequence[tuple[int, int]]
) -> list[tuple[bytes, int, int]]:
    digests, stops = level
    starts = [0, *stops]
    return [
        (digests[i * _DIGEST_BYTES : (i + 1) * _DIGEST_BYTES], starts[i], stops[i])
        for start, stop in ranges
        for i in range(bisect_right(stops, start), bisect_right(stops, stop))
    ]


def _unmatched_ranges(
    nodes: list[tuple], other_nodes: list[tuple]
) -> list[tuple[int, int]]:
    """Return the ranges of nodes with no match in `other_nodes`, merging adjacent ranges."""
    remaining_counts = Counter([digest for digest, _, _ in other_nodes])
    ranges = []
    for digest, start, stop in nodes:
        if remaining_counts.get(digest):
            remaining_counts[digest] -= 1
        elif ranges and ranges[-1][1] == start:
            ranges[-1] = (ranges[-1][0], stop)
        else:
            ranges.append((start, stop))
    return ranges


def _diff_trees(old: list[Level], new: list[Level]) -> tuple[float, list, list]:
    """Diff two trees level by level, descending only into unmatched branches."""
    old_length, new_length = (max(levels[0][1], default=0) for levels in (old, new))
    removed, added = [(0, old_length)], [(0, new_length)]
    for old_level, new_level in zip(old, new):
        old_nodes = _nodes_in_ranges(old_level, removed)
        new_nodes = _nodes_in_ranges(new_level, added)
        removed, added = _unmatched_ranges(old_nodes, new_nodes), _unmatched_ranges(
            new_nodes, old_nodes
        )
    changed_chars = sum(stop - start for start, stop in removed + added)
    return 1 - changed_chars / max(old_length + new_length, 1), removed, added


def _iter_tree_levels(trees: pa.StructArray) -> Iterator[list[Level] | None]:
    levels = trees.flatten()[1]
    digests, stops = levels.flatten().flatten()
    flat_levels = zip(
        digests.to_pylist(),
        (row.tolist() for row in stops.to_numpy(zero_copy_only=False)),
    )
    for depth in levels.value_lengths().to_pylist():
        yield [next(flat_levels) for _ in range(depth)] if depth else None


def _split_array(values: pa.Array) -> list[pa.Array]:
    return [
        values.slice(i, _BATCH_ROWS) for i in range(0, max(len(values), 1), _BATCH_ROWS)
    ]


def merkle_tree(text: Column | str) -> Column:
    """Build a text's Merkle tree: its hexadecimal `root` and the three `levels` below it.

    The text is not normalised, so changing any character changes the root. A null text is treated
    as empty, and has a root but no nodes. Trees can be stored and compared later without the texts.
    """

    def build(texts: pa.Array) -> pa.Array:
        tree_batches = (
            list(map(_build_tree, strings_of(batch))) for batch in _split_array(texts)
        )
        return pa.concat_arrays([pa.array(batch, _TREE_TYPE) for batch in tree_batches])

    limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(build, from_arrow_type(_TREE_TYPE))(text)


def compare_trees(old: Column | str, new: Column | str) -> Column:
    """Return the diff of two trees, or null if either is null.

    `removed` and `added` are the code point ranges found only in the old and new text respectively.
    `likeness` is the fraction of both texts outside those ranges: 1 for equal texts, including
    empty ones, and 0 for texts with no sentence in common. Moving text changes only the root.
    """

    def compare(old_trees: pa.Array, new_trees: pa.Array) -> pa.Array:
        results = []
        for old_batch, new_batch in zip(
            _split_array(old_trees), _split_array(new_trees)
        ):
            pairs = zip(_iter_tree_levels(old_batch), _iter_tree_levels(new_batch))
            diffs = [_diff_trees(*pair) if all(pair) else None for pair in pairs]
            results.append(pa.array(diffs, _COMPARISON_TYPE))
        return pa.concat_arrays(results)

    return arrow_udf(compare, from_arrow_type(_COMPARISON_TYPE))(old, new)
