import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from tests.llm.support import random_prose, random_words
from tests.support import make_df
from tillscope.llm.fingerprints import compare_trees, merkle_tree

PAIRS_SCHEMA = "old string, new string"


def compare_text_pairs(spark, pairs):
    trees_df = make_df(spark, PAIRS_SCHEMA, pairs).select(
        *(merkle_tree(c).alias(c) for c in ("old", "new"))
    )
    roots_match = (col("old.root") == col("new.root")).alias("same")
    results_df = trees_df.select(
        roots_match, compare_trees("old", "new").alias("result")
    )
    return results_df.select("same", "result.*").collect()


def test_root_hashes_match_iff_texts_are_equal(spark):
    texts = [
        None,
        "",
        " ",
        "\n",
        "\n\n",
        "a",
        "A",
        "a\n",
        "a\nb\n",
        "b\na\n",
        "a. b",
        "a.  b",
    ]
    texts += ["😀", "é", "e\u0301"]
    pairs = [(old, new) for old in texts for new in texts]
    for (old, new), result in zip(pairs, compare_text_pairs(spark, pairs)):
        assert result.same == ((old or "") == (new or ""))
        assert 0 <= result.likeness <= 1 and (result.likeness == 1 or not result.same)


def test_diff_spans_use_code_point_offsets(spark):
    old = "# One\n😀 stays. This goes.\n\n# Two\nAll of this stays."
    new = "# One\n😀 stays. Here is new text.\n\n# Two\nAll of this stays."
    (result,) = compare_text_pairs(spark, [(old, new)])
    assert [old[start:stop] for start, stop in result.removed] == ["This goes.\n\n"]
    assert [new[start:stop] for start, stop in result.added] == [
        "Here is new text.\n\n"
    ]
    assert result.likeness == pytest.approx(1 - (12 + 19) / (len(old) + len(new)))


def test_similarity_matches_brute_force_sentence_comparison(spark):
    rng = random.Random(3)
    sentences = [
        " ".join(random_words(rng, 4)) + rng.choice([". ", ".\n", ".\n\n"])
        for _ in range(30)
    ]
    old_docs = [rng.choices(sentences, k=rng.randint(1, 80)) for _ in range(100)]
    new_docs = [
        [rng.choice(sentences) if rng.random() < 0.1 else s for s in old[1:]]
        for old in old_docs
    ]
    results = compare_text_pairs(
        spark, [("".join(old), "".join(new)) for old, new in zip(old_docs, new_docs)]
    )
    for old, new, result in zip(old_docs, new_docs, results):
        shared_chars = sum(map(len, (Counter(old) & Counter(new)).elements()))
        assert result.likeness == pytest.approx(
            2 * shared_chars / sum(map(len, old + new))
        )


def test_insertion_into_long_text_changes_at_most_two_sections(spark):
    old = random_prose(random.Random(4), 30_000)
    offset = old.index("\n", 5000) + 1
    new = old[:offset] + "A new paragraph.\n" + old[offset:]
    result, no_delimiter_result = compare_text_pairs(
        spark, [(old, new), ("x" * 2_000_000, "x" * 2_000_001)]
    )
    assert (result.removed, [tuple(span) for span in result.added]) == (
        [],
        [(offset, offset + 17)],
    )
    assert no_delimiter_result.likeness == 0

    trees = (
        make_df(spark, PAIRS_SCHEMA, [(old, new)])
        .select(merkle_tree("old"), merkle_tree("new"))
        .first()
    )
    digests = [bytes(tree.levels[0].digests) for tree in trees]
    before, after = (
        {packed[i : i + 16] for i in range(0, len(packed), 16)} for packed in digests
    )
    assert len(before) > 500 and len(after - before) <= 2


def test_compares_stored_trees_and_propagates_nulls(spark, tmp_path):
    pairs_df = make_df(spark, PAIRS_SCHEMA, [("a.\nb.\n", "a.\nc.\n"), ("a", None)])
    new_tree = when(col("new").isNotNull(), merkle_tree("new"))
    pairs_df.select(
        merkle_tree("old").alias("old"), new_tree.alias("new")
    ).write.parquet(f"{tmp_path}/t")
    similarity_df = spark.read.parquet(f"{tmp_path}/t").select(
        compare_trees("old", "new").likeness
    )
    assert {row[0] for row in similarity_df.collect()} == {0.5, None}


def test_empty_input_yields_no_trees(spark):
    assert compare_text_pairs(spark, []) == []
