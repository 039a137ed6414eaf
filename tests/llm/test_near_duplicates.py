import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    fetch_sql_rows,
    random_words,
    write_corpus,
)
from tests.support import make_df, in_order, collect_rows
from tillscope.llm import jobs
from tillscope.llm.definitions import NEAR_DUPLICATE_GROUPS_SQL
from tillscope.llm.hyperminhash import (
    NUM_BUCKETS,
    SKETCH_DTYPE,
    Sketches,
    build_sketches,
)
from tillscope.llm.linking import link_within_groups
from tillscope.llm.near_duplicates import (
    band_width,
    drop_near_duplicates,
    find_near_duplicates,
)


def sketch_pairs(num_pairs, union_size, intersection_size):
    rng = np.random.default_rng(union_size)
    hash_sets = []
    for _ in range(num_pairs):
        hashes = rng.integers(2**64, size=union_size, dtype=np.uint64)
        exclusive_size = (union_size - intersection_size) // 2
        hash_sets += [
            np.sort(hashes[: exclusive_size + intersection_size]),
            np.sort(hashes[exclusive_size:]),
        ]
    return build_sketches(hash_sets)


@pytest.mark.parametrize("union", [5, 40, 300, 5000])
def test_pairs_at_threshold_share_lsh_band_and_pass_jaccard_filter(union):
    packed = sketch_pairs(500, union, union * 4 // 5)
    sketches = Sketches(packed)
    width = band_width(0.8)
    pairs = [(i, np.array([i + 1])) for i in range(0, len(packed), 2)]
    assert np.mean([sketches.estimate(*pair)[0] for pair in pairs]) == pytest.approx(
        0.8, abs=0.005
    )
    assert all(sketches.may_reach(*pair, 0.8) for pair in pairs)
    registers = np.frombuffer(b"".join(packed), SKETCH_DTYPE)["registers"][
        :, : NUM_BUCKETS // width * width
    ]
    assert (
        (registers[::2] == registers[1::2]).reshape(500, -1, width).all(2).any(1).all()
    )


def test_estimate_corrects_for_random_register_collisions():
    packed = sketch_pairs(150, 20_000, 0)
    sketches = Sketches(packed)
    registers = np.frombuffer(b"".join(packed), SKETCH_DTYPE)["registers"]
    candidates = np.arange(150, 300)
    raw = np.mean([registers[candidates] == registers[i] for i in range(150)])
    corrected = np.mean([sketches.estimate(i, candidates)[0] for i in range(150)])
    assert raw > 1e-4 and abs(corrected) < raw / 8
    assert not sketches.may_reach(0, candidates, 0.8).any()


def apply_random_edits(rng, words, num_edits):
    edited = list(words)
    for position in rng.sample(range(len(edited)), num_edits):
        edited[position] = random_words(rng, 1)[0]
    return edited


def test_groups_match_brute_force_pairwise_comparison(spark, tmp_path, as_if_large):
    rng = random.Random(1)
    base_words = random_words(rng, 90)
    edit_chain = [random_words(rng, 60)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    variants = [
        apply_random_edits(rng, base_words, rng.randint(0, 7)) for _ in range(250)
    ]
    texts = [
        " ".join(words)
        for words in (
            *edit_chain,
            *variants,
            *(random_words(rng, 40) for _ in range(50)),
        )
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        "One",
        "one\t",
        "É x",
        "é x",
        "a\u00a0b",
        "a\x0bb",
        "A\r\nB",
    ]
    texts += [
        "a b c d e",
        "a b c d e f",
        "p q r s",
        "p q r s t",
        *["the same again"] * 100,
    ]
    rng.shuffle(texts)
    corpus_dir = write_corpus(tmp_path, documents=list(enumerate(texts)))
    docs_df = jobs.read_table(spark, corpus_dir, "documents")
    groups_df = find_near_duplicates(docs_df, shingle_words=2, block_bytes=20_000)
    assert sorted(collect_rows(groups_df)) == sorted(
        fetch_sql_rows(corpus_dir, NEAR_DUPLICATE_GROUPS_SQL)
    )


def test_job_matches_reference_sql_on_sample_data(spark, medium_shop):
    groups = collect_rows(jobs.near_duplicate_groups(spark, medium_shop))
    assert sorted(groups) == sorted(
        fetch_sql_rows(medium_shop, NEAR_DUPLICATE_GROUPS_SQL)
    )


def test_large_duplicate_group_uses_linear_comparisons_and_bounded_blocks(spark):
    comparisons, oversized_blocks = (
        spark.sparkContext.accumulator(0) for _ in range(2)
    )

    def make_matcher(payloads):
        oversized_blocks.add(len(payloads) > 400)
        values = np.array(payloads)

        def is_match(index, candidates):
            comparisons.add(len(candidates))
            return values[candidates] == values[index]

        return is_match

    members_df = spark.range(20_000).selectExpr("0L AS group", "id", "1L AS weight")
    payloads_df = members_df.selectExpr(
        "id", "binary(if(id % 7000 = 5, 'odd', 'usual')) AS payload"
    )
    edges = collect_rows(
        link_within_groups(members_df, payloads_df, make_matcher, capacity=200)
    )
    assert {edge for edge in edges if edge[1] % 7000 == 5} == {(5, 7005), (5, 14005)}
    assert {node for edge in edges for node in edge} == set(range(20_000))
    assert (
        len(edges) < 22_000
        and comparisons.value < 6 * 20_000
        and oversized_blocks.value == 0
    )


def test_overlapping_groups_in_small_blocks_preserve_connected_components(spark):
    rng = random.Random(3)
    points = dict(
        enumerate(rng.sample(range(1500), 400) + rng.choices(range(5), k=200))
    )
    members = [
        (group, i, 1) for i in points for group in range(4) if rng.random() < 0.5**group
    ]

    def make_matcher(payloads):
        values = np.array([int(payload) for payload in payloads])
        return lambda index, candidates: abs(values[candidates] - values[index]) <= 3

    def find_components(edges):
        components = {i: frozenset([i]) for i in points}
        for a, b in edges:
            if b not in components[a]:
                components |= dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
        return set(components.values())

    payloads_df = make_df(
        spark, "id long, payload binary", [(i, b"%d" % x) for i, x in points.items()]
    )
    members_df = make_df(spark, "group long, id long, weight long", members)
    edges = collect_rows(
        link_within_groups(members_df, payloads_df, make_matcher, capacity=25)
    )
    expected_edges = [
        (a, b) for a in points for b in range(a) if abs(points[a] - points[b]) <= 3
    ]
    assert find_components(edges) == find_components(expected_edges)


def test_keeps_one_row_per_group_despite_nulls_and_column_name_collisions(spark):
    rng = random.Random(2)
    long_doc = random_words(rng, 100_000)
    rows = [
        (5, " ".join(long_doc)),
        (1, None),
        (2, None),
        (3, ""),
        (None, "x"),
        (None, "x"),
        (7, "y"),
    ]
    duplicates = [
        (6, " ".join(apply_random_edits(rng, long_doc, 500))),
        (7, "y"),
        (8, "Y"),
        (8, "Y"),
    ]
    colliding_cols = {"kept": lit(False), "id": lit("mine"), "component_id": lit(0)}
    docs_df = make_df(spark, DOCUMENTS_SCHEMA, duplicates + rows).withColumns(
        colliding_cols
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert in_order(collect_rows(deduplicated_df.select("doc_id", "text"))) == in_order(
        rows
    )


def test_empty_input_yields_no_groups(spark):
    assert find_near_duplicates(make_df(spark, DOCUMENTS_SCHEMA, [])).count() == 0
