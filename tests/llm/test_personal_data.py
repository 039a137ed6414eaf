"""Tests for PII detection and masking. All names, addresses, numbers and secrets are synthetic."""

import hashlib
import random
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.support import DOCUMENTS_SCHEMA, random_prose, write_corpus
from tests.support import make_df, collect_rows
from tillscope.llm import crf, jobs
from tillscope.llm.patterns import find_pattern_spans
from tillscope.llm.personal_data import (
    Tagger,
    find_personal_data,
    mask_personal_data,
    train_tagger,
)
from tillscope.llm.surrogates import UNKNOWN, inject_surrogates

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"@@..+- (_aé٣",
    "a@b.c",
    "1",
    "0255",
    "256",
    "1.2.3",
    "4111111111111111",
    "+49 301234",
]


def is_valid(kind, text):
    digits = [int(digit) for digit in re.findall("[0-9]", text)]
    luhn_sum = sum(
        d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))
    )
    if kind == "ip":
        return max(map(int, text.split("."))) <= 255
    checks = {
        "card": 12 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": 9 <= len(digits) <= 15,
    }
    return checks.get(kind, True)


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
@settings(deadline=None, database=None, max_examples=1000)
def test_pattern_spans_match_reference_regexes(text):
    expected = [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]
    assert find_pattern_spans(text) == sorted(expected, key=lambda span: span[1])


@pytest.mark.parametrize("skips, error", [([[], []], 1e-9), ([[0, 1], [3, 4]], 0.01)])
def test_marginals_and_gradients_match_brute_force_enumeration(skips, error):
    rng = np.random.default_rng(1)
    token, chain, skip = (
        rng.normal(size=shape) / 2 for shape in ((7, 3), (3, 3), (2, 3, 3))
    )
    weights = crf.Weights(token, chain, (skip + skip.mT) / 2)
    skip_types = np.arange(len(skips[0]))
    graph = crf.Graph(
        np.arange(7)[None], np.array([0, 5]), np.array(skips, int), skip_types
    )
    chain_edges = [0, 1, 2, 3, 5], [1, 2, 3, 4, 6]
    marginals = np.zeros((3, 7))
    pair_marginals = np.zeros((3, 3))
    for labels in map(np.array, product(range(3), repeat=7)):
        chain_labels, skip_labels = (
            tuple(labels[nodes] for nodes in edges)
            for edges in (chain_edges, graph.skips)
        )
        score = token[range(7), labels].sum() + chain[chain_labels].sum()
        score += weights.skip[(skip_types, *skip_labels)].sum()
        marginals[labels, range(7)] += np.exp(score)
        np.add.at(pair_marginals, chain_labels, np.exp(score))
    normalizer = marginals[:, 0].sum()
    unconstrained = np.full(7, -1)
    beliefs = crf.Beliefs(weights, graph, unconstrained)
    assert beliefs.marginals() == pytest.approx(marginals / normalizer, abs=error)
    gradients = crf.gradient(weights, graph, unconstrained, np.zeros(7, int))
    assert gradients.chain == pytest.approx(
        np.diag([5, 0, 0]) - pair_marginals / normalizer, abs=5 * error
    )


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(2)
    return train_tagger(
        make_df(
            spark, DOCUMENTS_SCHEMA, [(i, random_prose(rng, 15)) for i in range(1200)]
        )
    )


def extract_entities(tagger, text):
    return [(kind, text[start:stop]) for kind, start, stop in tagger.tag([text])[1][0]]


def test_detects_held_out_entities_with_no_false_positives_on_clean_text(tagger):
    rng = random.Random(3)
    examples = [
        inject_surrogates(random_prose(rng, 25), rng, entities=3) for _ in range(300)
    ]
    tagged = tagger.tag([example.text for example in examples])[1]
    predicted = {(i, span) for i, spans in enumerate(tagged) for span in spans}
    expected = {
        (i, s)
        for i, (_, spans) in enumerate(examples)
        for s in spans
        if s.kind != UNKNOWN
    }
    assert len(predicted & expected) > 0.95 * len(predicted) and len(
        predicted & expected
    ) > 0.9 * len(expected)
    assert not any(tagger.tag([random_prose(rng, 40) for _ in range(300)])[1])


def test_skip_edges_propagate_name_label_to_distant_and_similar_mentions(tagger):
    text_without_cue = (
        random_prose(random.Random(4), 300)
        + " ba Okonkwo ke do OKONKWO mi lo Okonkwos tu Lisbon na."
    )
    text_with_cue = "Ta bo Dr. Okonkwo ri mu. " + text_without_cue
    names = ["Okonkwo", "Okonkwo", "OKONKWO", "Okonkwos"]
    assert extract_entities(tagger, text_with_cue) == [("name", name) for name in names]
    assert extract_entities(tagger, text_without_cue) == []
    assert tagger.tag(["Ta bo Dr. Okonkwo ri mu.", text_without_cue])[1][1] == []
    linear_chain_tagger = Tagger(
        tagger.features, tagger.weights._replace(skip=tagger.weights.skip * 0)
    )
    assert extract_entities(linear_chain_tagger, text_with_cue) == [("name", "Okonkwo")]


def test_labels_are_consistent_across_repeated_mentions(tagger):
    mentions = "we saw Brandt there and then " * 200
    assert len(extract_entities(tagger, "Dear Ilse Brandt,\n" + mentions)) == 201
    assert extract_entities(tagger, mentions) == []


# The names and the secret key are synthetic test data.
@pytest.mark.parametrize(
    "cue, kind, value",
    [
        ("Author: {}", "name", "Okonkwo"),
        ("Name: {}", "name", "Okonkwo"),
        ("my name is {}", "name", "Okonkwo"),
        ("signed by {}", "name", "Okonkwo"),
        ("Regards,\n{}", "name", "Okonkwo"),
        ('token = "{}"', "secret", "0f3a9c1e5b7d2468ace013579bdf2468"),
        ("password: {}", "secret", "0f3a9c1e5b7d2468ace013579bdf2468"),
    ],
)
def test_context_cue_propagates_to_all_mentions(tagger, cue, kind, value):
    mention = f"we saw {value} there and then "
    for num_before, num_after in [(0, 200), (100, 100), (200, 0), (0, 5000)]:
        text = mention * num_before + cue.format(value) + "\n" + mention * num_after
        assert extract_entities(tagger, text) == [(kind, value)] * (
            num_before + 1 + num_after
        )
    assert extract_entities(tagger, mention * 200) == []


def test_context_cue_propagates_past_email_and_adjacent_mentions(tagger):
    # The name and the email address are synthetic test data.
    text = "ba Okonkwo@mail.example ke\nAuthor: Okonkwo\nba Okonkwo Okonkwo ke "
    entities = extract_entities(tagger, text + "we saw Okonkwo there and then " * 200)
    names = ["Okonkwo", "Okonkwo Okonkwo", *["Okonkwo"] * 200]
    assert entities == [
        ("email", "Okonkwo@mail.example"),
        *(("name", name) for name in names),
    ]


def test_masks_pii_in_edge_case_rows_and_preserves_other_data(spark, tagger):
    long_text = random_prose(random.Random(5), 8000)
    cases = [
        (None, None),
        ("", ""),
        (" \n…", " \n…"),
        *[("😀 ba jo.9@mail.example ke 10.0.0.255 do", "😀 ba [EMAIL] ke [IP] do")] * 2,
        ("ba +378282246310005 ke", "ba [PHONE] ke"),
        (
            'ba token = "0f3a9c1e5b7d2468ace013579bdf2468" ke',
            'ba token = "[SECRET]" ke',
        ),
        (long_text + " a@b.example", long_text + " [EMAIL]"),
        ("a" * 10**6 + "@", "a" * 10**6 + "@"),
    ]
    docs_df = make_df(spark, DOCUMENTS_SCHEMA, [(None, text) for text, _ in cases])
    docs_df = docs_df.withColumn("spans", lit("mine"))
    masked_df = mask_personal_data(docs_df, tagger)
    assert masked_df.columns == docs_df.columns
    assert collect_rows(masked_df.select("text", "spans")) == [
        (text, "mine") for _, text in cases
    ]
    spans = [row.spans for row in find_personal_data(docs_df, tagger).collect()]
    assert spans[0] == [] and [tuple(s) for s in spans[5]] == [
        ("phone", 3, 19),
        ("card", 4, 19),
    ]
    assert mask_personal_data(make_df(spark, DOCUMENTS_SCHEMA, []), tagger).count() == 0


def test_job_lists_and_counts_spans_without_training_data(spark, tmp_path):
    text = "é 1.2.3.4@x.example " + "ba " * 1000
    corpus_dir = write_corpus(tmp_path, documents=[(1, text), (2, None)])
    expected_spans = ["email:2:19,ip:2:9", ""]
    digests = [hashlib.sha256(spans.encode()).hexdigest() for spans in expected_spans]
    assert sorted(collect_rows(jobs.personal_data_spans(spark, corpus_dir))) == [
        (1, 1, 1, 0, 0, digests[0], expected_spans[0]),
        (2, 0, 0, 0, 0, digests[1], expected_spans[1]),
    ]
