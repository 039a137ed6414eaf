import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import DOCUMENTS_SCHEMA, SCHEMAS, random_prose, random_words
from tests.support import make_df, in_order, collect_rows
from tillscope.llm.cgk import SlidingWindows, sample_walk
from tillscope.llm.decontamination import (
    BenchmarkIndex,
    find_closest_passage,
    drop_contaminated,
    find_leaks,
)

BENCHMARK_SCHEMA = SCHEMAS["benchmark"]


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, a in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(target):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


@pytest.mark.parametrize("width", [1, 2, 8, 32])
def test_keys_match_iff_reference_cgk_embeddings_match(width):
    rng = np.random.default_rng(width)
    hashes = rng.choice(rng.integers(2**64, size=3, dtype=np.uint64), 600)
    walk = sample_walk(width, rng)

    def sample_embedding(window):
        embedding, position = [], 0
        for bit_index in walk.coins:
            embedding.append(window[position] if position < width else 0)
            position += embedding[-1] >> bit_index & 1
        return tuple(embedding[step] for step in walk.samples)

    reference = [
        sample_embedding(hashes[start : start + width].tolist())
        for start in range(601 - width)
    ]
    keys = SlidingWindows(hashes).keys(walk)[: len(reference)]
    assert len(set(reference)) == len(set(keys)) == len(set(zip(reference, keys)))


def test_closest_passage_minimizes_edit_distance():
    rng = np.random.default_rng(1)
    for _ in range(100):
        item, region = rng.integers(3, size=6), rng.integers(3, size=9)
        distance, start, stop = find_closest_passage(item, region)
        passages = (region[a:b] for b in range(10) for a in range(b + 1))
        assert distance == min(edit_distance(item, passage) for passage in passages)
        assert distance == edit_distance(item, region[start:stop])


@pytest.mark.parametrize("length", [3, 6, 12, 20, 40, 300])
def test_meets_target_recall_at_max_edit_distance(length):
    rng = random.Random(length)
    items = [random_words(rng, length) for _ in range(100)]
    index = BenchmarkIndex(
        [" ".join(item) for item in items], edit_percent=20, recall=0.99
    )

    def make_contaminated_text(item, num_edits):
        words = list(item)
        for position in sorted(rng.sample(range(length), num_edits), reverse=True):
            words[position : position + 1] = rng.choice(
                [[], ["other"], ["extra", words[position]]]
            )
        return " ".join(
            [*random_words(rng, 30), *words, *random_words(rng, rng.choice([0, 30]))]
        )

    exact_matches = index.search([make_contaminated_text(item, 0) for item in items])
    assert [(list(leaks), leaks[i][0]) for i, leaks in enumerate(exact_matches)] == [
        ([i], 0) for i in range(100)
    ]
    fuzzy_matches = index.search(
        [make_contaminated_text(item, length // 5) for item in items * 10]
    )
    assert np.mean([i % 100 in leaks for i, leaks in enumerate(fuzzy_matches)]) >= 0.99
    assert not any(index.search([" ".join(item[: length * 2 // 3]) for item in items]))


@pytest.mark.parametrize("shortest, length", [(15, 20), (15, 40), (19, 20), (39, 40)])
def test_shortest_items_per_window_width_meet_target_recall_for_all_edit_types(
    shortest, length
):
    rng = random.Random(length)
    items = [
        random_words(rng, size)
        for size in [length] * 10 + list(range(shortest, 60)) * 4
    ]
    index = BenchmarkIndex(
        [" ".join(item) for item in items], edit_percent=20, recall=0.99
    )

    # The leaked items are synthetic and deliberately corrupted.
    def make_contaminated_text(item, edit_type, evenly_spaced):
        words = list(item)
        every_fifth = range(rng.randrange(5), length, 5)
        positions = (
            every_fifth if evenly_spaced else rng.sample(range(length), length // 5)
        )
        for position in sorted(positions, reverse=True):
            edits = {
                "delete": [],
                "replace": ["other"],
                "insert": ["extra", words[position]],
            }
            words[position : position + 1] = edits[edit_type]
        return " ".join(
            [*random_words(rng, rng.choice([0, 10])), *words, *random_words(rng, 10)]
        )

    for case in product(["delete", "replace", "insert"], [True, False]):
        matches = index.search(
            [make_contaminated_text(item, *case) for item in items[:10] * 100]
        )
        assert (
            np.mean([i % 10 in leaks for i, leaks in enumerate(matches)]) >= 0.99
        ), case


def test_locates_leaks_in_edge_case_rows_regardless_of_block_size(spark):
    question = "Which river runs through the old town of Tarnow, and where?"
    items = [
        (1, question),
        (1, question),
        (None, "one two three four five"),
        (3, None),
        (4, "?!"),
    ]
    edited = "😀 WHICH stream runs through the old\ntown of Tarnow and where! More."
    long_text = random_prose(random.Random(3), 20_000) + " "
    clean = [
        (1, None),
        (2, ""),
        (None, "Which river runs"),
        (5, "through the old town of Tarnow"),
    ]
    contaminated = [(6, edited), (6, edited), (None, "One, two, three, four, five.")]
    contaminated += [(7, long_text + question)]
    docs_df = make_df(spark, DOCUMENTS_SCHEMA, clean + contaminated).withColumn(
        "text_hash", lit("mine")
    )
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, items)
    for block_bytes in (2**20, 40):
        results = find_leaks(docs_df, benchmark_df, block_bytes=block_bytes).collect()
        assert len(results) == 7
        assert {
            row.doc_id: list(map(tuple, row.leaks))
            for row in results
            if row.contaminated
        } == {
            6: [(1, 1, 2, 60)],
            None: [(None, 0, 0, 27)],
            7: [(1, 0, len(long_text), len(long_text + question) - 1)],
        }
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert in_order(collect_rows(clean_df.select("doc_id", "text"))) == in_order(clean)


def test_handles_empty_tables(spark):
    docs_df = make_df(spark, DOCUMENTS_SCHEMA, [(1, "a")])
    assert drop_contaminated(docs_df, make_df(spark, BENCHMARK_SCHEMA, [])).count() == 1
    assert not find_leaks(
        make_df(spark, DOCUMENTS_SCHEMA, []),
        make_df(spark, BENCHMARK_SCHEMA, [(1, "a")]),
    ).count()
