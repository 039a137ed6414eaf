"""Detect exact and edited copies of benchmark items in documents.

Texts are compared word by word, ignoring case and punctuation. An item has leaked if some passage
is within a given word edit distance of it. Items are grouped by size, and every document window of
that size is embedded with CGK walks and looked up by its LSH keys. Walks are added until even a
group's shortest items reach the target recall at the maximum number of edits, for each edit type
and distribution. Longer items also use the walks of shorter ones. Each candidate match is verified
against the whole item.

The documents are never shuffled. The benchmark is sent to the executors in blocks of bounded size.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import chain, product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    flatten,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from tillscope.llm.arrays import (
    combine_hashes,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
)
from tillscope.llm.batches import add_arrow_columns, strings_of
from tillscope.llm.cgk import MAX_WINDOW_WIDTH, RandomWalk, SlidingWindows, sample_walk
from tillscope.llm.words import TokenizedTexts
from tillscope.operators.relational import union_all
from tillscope.sources.scratch import materialize

_LEAKS_SCHEMA = (
    "leaks array<struct<item_id: long, distance: int, start: int, stop: int>>"
)
_NUM_TRIALS = 1000
_MAX_WALKS = 500

# Keys of narrower windows cover too few words and would give many false positives for long items.
_MIN_SHARED_WIDTH = 8

# Edit types, encoded as the number of words that replace the original word.
_DELETE, _REPLACE, _INSERT = _ANY_EDIT = (0, 1, 2)
_EDIT_MIXES = (_ANY_EDIT, (_DELETE,), (_REPLACE,), (_INSERT,))


def find_closest_passage(item: np.ndarray, region: np.ndarray) -> tuple[int, int, int]:
    """Return the (edit distance, start, stop) of the passage in `region` closest to `item`.

    Each cell is encoded as `distance * unit + start`, so a single minimum finds both values.
    """
    unit = len(region) + 1
    row = np.arange(unit)
    insertion_costs = row * unit
    for word in item:
        diagonal = row[:-1] + unit * (region != word)
        row = row + unit
        np.minimum(row[1:], diagonal, out=row[1:])
        row = np.minimum.accumulate(row - insertion_costs) + insertion_costs
    stop = int(np.argmin(row // unit))
    return *divmod(int(row[stop]), unit), stop


class _KeyTable:
    """Maps one walk's LSH keys to items. A boolean prefilter rejects most windows before lookup."""

    def __init__(self, walk: RandomWalk, keys: np.ndarray, items: np.ndarray):
        entries = np.unique(keys.astype(np.int64) << 31 | items)
        self.walk = walk
        self._keys = (entries >> 31).astype(np.uint32)
        self._items = np.int32(entries % 2**31)
        self._shift = 32 - min(max(len(entries).bit_length() + 6, 16), 21)
        self._may_hold = np.zeros(2 ** (32 - self._shift), bool)
        self._may_hold[self._keys >> self._shift] = True

    def hits(self, windows: SlidingWindows) -> tuple[np.ndarray, np.ndarray]:
        """Return the item index and window start for each item and window that share a key."""
        keys = windows.keys(self.walk)
        starts = np.flatnonzero(self._may_hold.take(keys >> self._shift))
        offsets = self._keys.searchsorted(keys[starts])
        counts = self._keys.searchsorted(keys[starts], side="right") - offsets
        return self._items[concat_ranges(offsets, counts)].astype(np.int64), np.repeat(
            starts, counts
        )


class BenchmarkIndex:
    """An LSH index over a block of benchmark items. An item's window width is the length of its
    shortest allowed copy, rounded down to a power of two. Windows of that width, and of narrower
    widths shared with other items, are indexed at every position where they fit."""

    def __init__(
        self, texts: Sequence[str], edit_percent: int, recall: float, seed: int = 0
    ):
        words = TokenizedTexts(texts)
        self._hashes = words.hashes
        self._firsts = words.firsts
        self._lengths = np.diff(words.firsts)
        self._edits = self._lengths * edit_percent // 100
        min_lengths = np.clip(self._lengths - self._edits, 1, MAX_WINDOW_WIDTH)
        self._widths = 2 ** np.log2(min_lengths).astype(int) * (self._lengths > 0)
        bigrams = self._pairs(words.hashes, np.arange(len(words)), words.text)
        self._word_pairs = pd.Index(bigrams).unique()

        rng = np.random.default_rng(seed)
        windows = SlidingWindows(words.hashes)
        self.tables: list[_KeyTable] = []
        for width in np.unique(self._widths[self._widths > 0]).tolist():
            new_tables = self._tables_for(width, windows, rng)
            for items, edit_types, evenly_spaced in self._trial_cases(width):
                source_items = rng.choice(items, _NUM_TRIALS)
                edited_copies = [
                    self._edited(item, edit_types, evenly_spaced, rng)
                    for item in source_items
                ]
                self._reach(recall, source_items, edited_copies, new_tables)

    @staticmethod
    def _pairs(
        hashes: np.ndarray, positions: np.ndarray, items: np.ndarray
    ) -> np.ndarray:
        word, next_word = (
            hashes.take(positions + step, mode="clip") for step in (0, 1)
        )
        return combine_hashes(word, next_word, items.astype(np.uint64))

    def _hits(
        self, table: _KeyTable, windows: SlidingWindows, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the table's filtered hits. A window narrower than the item's own often matches by
        chance, so it must also share bigrams with the item. Used by recall trials and searches.
        """
        (items, starts), width = table.hits(windows), table.walk.width
        bigrams = (
            self._pairs(hashes, starts + step, items) for step in range(width - 1)
        )
        num_shared = sum(
            self._word_pairs.get_indexer(bigram) >= 0 for bigram in bigrams
        )
        is_candidate = (self._widths[items] == width) | (3 * num_shared >= width)
        return items[is_candidate], starts[is_candidate]

    def _item(self, item: int) -> np.ndarray:
        return self._hashes[self._firsts[item] : self._firsts[item + 1]]

    def _trial_cases(
        self, width: int
    ) -> Iterator[tuple[np.ndarray, tuple[int, ...], bool]]:
        """Yield (items, edit_types, evenly_spaced) for each recall trial.

        The shortest items have the fewest windows, and the shortest items that allow more edits
        can be even harder to find. Averaging over all items of this width would hide both cases.
        """
        items = np.flatnonzero(self._widths == width)
        yield items, _ANY_EDIT, False
        for num_edits in np.setdiff1d(self._edits[items], [0])[:2]:
            group = items[self._edits[items] == num_edits]
            shortest_items = group[self._lengths[group] == self._lengths[group].min()]
            yield from product([shortest_items], _EDIT_MIXES, (False, True))

    def _edited(
        self,
        item: int,
        edit_types: tuple[int, ...],
        evenly_spaced: bool,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Return a copy of the item with the maximum allowed number of random word edits."""
        length = self._lengths[item]
        num_edits = self._edits[item]
        if evenly_spaced:
            positions = (
                np.arange(num_edits) * length + rng.integers(length)
            ) // num_edits
        else:
            positions = rng.choice(length, num_edits, replace=False)
        counts = np.ones(length, int)
        counts[positions] = rng.choice(edit_types, num_edits)
        copy = np.repeat(self._item(item), counts)
        new_positions = counts.cumsum()[positions[counts[positions] > 0]] - 1
        copy[new_positions] = rng.integers(
            2**64, size=len(new_positions), dtype=np.uint64
        )
        return copy

    def _tables_for(
        self, width: int, windows: SlidingWindows, rng: np.random.Generator
    ) -> Iterator[_KeyTable]:
        """Yield a table per new walk, over items of this width and longer items that share it."""
        shares_walks = (self._widths > width) & (width >= _MIN_SHARED_WIDTH)
        items = np.flatnonzero((self._widths == width) | shares_walks)
        counts = self._lengths[items] - width + 1
        starts = concat_ranges(self._firsts[items], counts)
        window_items = np.repeat(items, counts)
        for _ in range(_MAX_WALKS):
            walk = sample_walk(width, rng)
            yield _KeyTable(walk, windows.keys(walk)[starts], window_items)

    def _reach(
        self,
        recall: float,
        source_items: np.ndarray,
        edited_copies: Sequence[np.ndarray],
        new_tables: Iterator[_KeyTable],
    ) -> None:
        """Add tables until recall on the edited copies reaches `recall` plus two standard errors."""
        # Padding prevents a window from matching its item in the next copy.
        padding = np.zeros(MAX_WINDOW_WIDTH, np.uint64)
        parts = [part for copy in edited_copies for part in (copy, padding)]
        trial_windows = SlidingWindows(hashes := np.concatenate(parts))
        trial_indices, is_padding = np.divmod(
            lengths_to_row_indices(list(map(len, parts))), 2
        )
        expected_items = np.where(is_padding, -1, source_items[trial_indices])
        found = np.zeros(_NUM_TRIALS, bool)
        for table_index, table in enumerate(chain(tuple(self.tables), new_tables)):
            if table_index == len(self.tables):
                self.tables.append(table)
            items, starts = self._hits(table, trial_windows, hashes)
            found[trial_indices[starts[expected_items[starts] == items]]] = True
            if found.mean() >= min(
                1, recall + 2 * math.sqrt(recall * (1 - recall) / _NUM_TRIALS)
            ):
                return
        raise ValueError(f"a recall of {recall} is out of reach with so many edits")

    def _regions(self, words: TokenizedTexts) -> tuple[np.ndarray, ...]:
        """Return the item, start and stop of candidate regions around hits, merging overlaps."""
        windows = SlidingWindows(words.hashes)
        hits = np.zeros(0, np.int64)
        for table in self.tables:
            items, starts = self._hits(table, windows, words.hashes)
            hits = np.union1d(hits, items << 32 | starts) if len(items) else hits
        items, starts = hits >> 32, hits % 2**32
        text_indices = words.text[starts]
        max_lengths = (self._lengths + self._edits)[items]
        region_starts = np.maximum(starts + 1 - max_lengths, words.firsts[text_indices])
        region_stops = np.minimum(starts + max_lengths, words.firsts[text_indices + 1])
        is_new_region = np.ones(len(hits), bool)
        is_new_region[1:] = (items[1:] != items[:-1]) | (
            region_starts[1:] >= region_stops[:-1]
        )
        return (
            items[is_new_region],
            region_starts[is_new_region],
            region_stops[np.roll(is_new_region, -1)],
        )

    def search(self, texts: Sequence[str]) -> list[dict[int, tuple[int, int, int]]]:
        """For each text, map item indices to the closest passage's distance and code point range."""
        words = TokenizedTexts(texts)
        leaks = [{} for _ in texts]
        items, region_starts, region_stops = self._regions(words)
        if not len(items):
            return leaks
        # An edit changes at most two bigrams, so a region sharing too few cannot contain the item.
        sizes = region_stops - region_starts
        bigrams = self._pairs(
            words.hashes, concat_ranges(region_starts, sizes), np.repeat(items, sizes)
        )
        num_shared = np.add.reduceat(
            self._word_pairs.get_indexer(bigrams) >= 0, lengths_to_offsets(sizes)[:-1]
        )
        is_candidate = num_shared >= (self._lengths - 1 - 2 * self._edits)[items]
        for item, low, high in zip(
            items[is_candidate].tolist(),
            region_starts[is_candidate],
            region_stops[is_candidate],
        ):
            distance, start, stop = find_closest_passage(
                self._item(item), words.hashes[low:high]
            )
            if distance <= self._edits[item]:
                text_index = words.text[low]
                span = words.starts[low + start], words.stops[low + stop - 1]
                leak = (
                    distance,
                    *(int(offset - words.origins[text_index]) for offset in span),
                )
                leaks[text_index][item] = min(leak, leaks[text_index].get(item, leak))
        return leaks


def _scan_for_leaks(
    documents: DataFrame, items: pa.Table, edit_percent: int, recall: float
) -> DataFrame:
    items = items.sort_by([("item_id", "ascending"), ("text", "ascending")])
    index = BenchmarkIndex(strings_of(items["text"]), edit_percent, recall)
    item_ids = items["item_id"].to_pylist()

    def search(texts: pa.Array) -> tuple:
        matches = index.search(strings_of(texts))
        return (
            [
                [(item_ids[item], *leak) for item, leak in row.items()]
                for row in matches
            ],
        )

    return add_arrow_columns(
        documents, ["text"], search, _LEAKS_SCHEMA, keep=["doc_id", "text_hash"]
    )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    edit_percent: int = 20,
    recall: float = 0.99,
    block_bytes: int = 2**22,
) -> DataFrame:
    """Return doc_id, `text_hash`, `contaminated` and `leaks` for each document.

    A leak holds the item_id of a `benchmark` row (item_id, text), and the word edit `distance`,
    `start` and `stop` of the closest passage, with ties going to the first. The distance is at most
    `edit_percent` of the item's word count. Unedited items are always found, and items with the
    maximum number of edits are found with probability `recall`. The documents are scanned once per
    `block_bytes` of benchmark data.

    Null texts and texts without words never match, on either side. Null ids are treated like any
    other id. Duplicate rows count once, other columns are ignored, and an empty benchmark marks no
    document as contaminated.
    """
    if not (0 <= edit_percent < 50 and 0 < recall < 1):
        raise ValueError("edit_percent must be below 50, and recall between 0 and 1")
    hashed_df = documents.select("doc_id", "text", xxhash64("text").alias("text_hash"))
    items_df = (
        benchmark.select(col("item_id").cast("long"), "text")
        .where("text != ''")
        .distinct()
    )
    total_bytes = items_df.agg(F.sum(octet_length("text") + 8)).first()[0] or 1
    num_blocks = math.ceil(total_bytes / block_bytes)
    block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    scan_dfs = [
        materialize(
            _scan_for_leaks(
                hashed_df, items_df.where(block_id == i).toArrow(), edit_percent, recall
            )
        )
        for i in range(num_blocks)
    ]
    leaks = sort_array(flatten(collect_set("leaks")))
    by_document = union_all(scan_dfs).groupBy("doc_id", "text_hash")
    return by_document.agg(
        (size(leaks) > 0).alias("contaminated"), leaks.alias("leaks")
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop the rows that `find_leaks` flags with these options, leaving the rest unchanged."""
    contaminated_df = find_leaks(documents, benchmark, **options).where("contaminated")
    contaminated_keys_df = materialize(contaminated_df.select("doc_id", "text_hash"))
    same_id = documents["doc_id"].eqNullSafe(contaminated_keys_df["doc_id"])
    same_text = xxhash64(documents["text"]) == contaminated_keys_df["text_hash"]
    return documents.join(contaminated_keys_df, same_id & same_text, "left_anti")
