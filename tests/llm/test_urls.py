"""Tests for URL word segmentation and classification. All hostnames are synthetic."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.llm.support import SCHEMAS, write_corpus
from tests.support import make_df, collect_rows
from tillscope.llm import jobs, urls

WORD_COUNTS_SCHEMA = "word string, count long"


def test_segmentation_maximizes_likelihood(spark):
    rng = random.Random(1)
    counts = Counter({"a": 9000, "ab": 70_000, "ba": 500, "bab": 30_000, "cab": 3})
    texts = {"".join(rng.choices("aabbc", k=rng.randint(1, 9))) for _ in range(80)}

    def log_likelihood(words):
        return sum(
            math.log((counts[w] or 26.0 ** -len(w)) / counts.total()) for w in words
        )

    def list_segmentations(text):
        prefixes = (text[:size] for size in range(1, len(text) + 1))
        return [
            [prefix, *rest]
            for prefix in prefixes
            for rest in list_segmentations(text[len(prefix) :])
        ] or [[]]

    df = make_df(spark, "run string", [(text,) for text in texts])
    result = dict(
        collect_rows(
            urls.segment(df, make_df(spark, WORD_COUNTS_SCHEMA, counts.items()))
        )
    )
    assert set(result) == texts
    for text, words in result.items():
        assert "".join(words) == text and log_likelihood(words) == pytest.approx(
            max(map(log_likelihood, list_segmentations(text)))
        )


def test_rules_take_precedence_over_word_classifier(spark, tmp_path, as_if_large):
    cases = {
        "HTTP://Www.EXAMPLE.org/es/1?x#y": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "https://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "https://casino.com/fr/": ("casino.com", "/fr/", "com/fr/", "allow"),
        "https://garden.com/de/": ("garden.com", "/de/", "com/de/", "block"),
        "https://garden.com/DE/": ("garden.com", "/DE/", None, "allow"),
        "https://É.garden.org?q=a://b/": ("É.garden.org", "", None, "allow"),
        "https://me@garden.org:80/\nx": ("me@garden.org:80", "/\nx", None, "allow"),
        "https://bestcasinobonus.net/": ("bestcasinobonus.net", "/", None, "block"),
        "https://crossroads.net/": ("crossroads.net", "/", None, "allow"),
        "https://garden.net/"
        + "ab" * 20_000: ("garden.net", "/" + "ab" * 20_000, None, "allow"),
        "garden.org/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    html = '<p class="x">The best garden bonus: roads cross.</p>'
    pages = [(i, url, html if i else None) for i, url in enumerate(cases)]
    classified_rows = sorted(
        collect_rows(jobs.url_verdicts(spark, write_corpus(tmp_path, pages=pages)))
    )
    assert [row[1:5] for row in classified_rows] == list(cases.values())


def test_naive_bayes_matches_manual_calculation_with_duplicates_and_conflicting_columns(
    spark,
):
    labelled_urls = [
        ("x://cheappills", True),
        ("x://cheaprooms", False),
        ("x://searooms", False),
    ]
    examples_df = make_df(
        spark, "url string, blocked boolean", [*labelled_urls, (None, None)]
    )
    counts_df = make_df(
        spark,
        WORD_COUNTS_SCHEMA,
        [(word, 50_000) for word in ("cheap", "pills", "rooms", "sea")],
    )
    rows = [(None, "x://pillspills/new")] * 2 + [(1, "x://seacheap")]
    pages_df = make_df(spark, SCHEMAS["pages"], rows)
    pages_df = pages_df.withColumns({"host": lit(1), "word": lit("mine")})
    classified_rows = (
        urls.classify_urls(pages_df, counts_df, examples=examples_df)
        .orderBy("page_id")
        .collect()
    )
    odds = [2 / 3 * (4 / 1) ** 2] * 2 + [2 / 3 * (1 / 2.5) * (4 / 2.5)]
    probabilities = [value / (1 + value) for value in odds]
    assert [row.block_probability for row in classified_rows] == pytest.approx(
        probabilities, abs=1e-4
    )
    assert [(row.verdict, row.word) for row in classified_rows[1:]] == [
        ("block", "mine"),
        ("allow", "mine"),
    ]


def test_empty_input_returns_no_verdicts(spark, tmp_path):
    assert jobs.url_verdicts(spark, write_corpus(tmp_path), rules=()).count() == 0
