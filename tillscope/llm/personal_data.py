"""Detect and mask PII with regex patterns and a skip-chain conditional random field (CRF).

Pattern matches are treated as certain and always kept. The CRF labels the remaining words to catch
what the patterns miss: names, secrets, national phone numbers, mistyped card numbers and spelled-out
email addresses. Skip edges connect repeated and similar words at any distance, so a name introduced
once is also detected where it appears without context cues.
"""

import random
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length, xxhash64

from tillscope.llm.arrays import combine_hashes
from tillscope.llm.batches import add_arrow_columns, named, strings_of
from tillscope.llm.crf import Graph, Weights, predict_marginals, train
from tillscope.llm.patterns import Span, find_pattern_spans
from tillscope.llm.sampling import bounded_sample
from tillscope.llm.surrogates import (
    GIVEN_NAMES,
    TITLES,
    UNKNOWN,
    Example,
    inject_surrogates,
)
from tillscope.llm.words import DIGIT, UPPER, TokenizedTexts

PATTERN_KINDS = ("email", "ip", "card", "phone")
LABELS = ("none", *PATTERN_KINDS, "name", "secret")

_MIN_MENTION_LENGTH = 3
_MAX_SHAPE_LENGTH = 21
_TEXTS_PER_BATCH = 16
_MIN_DOC_FREQUENCY = 16
_MAX_INNER_GAP = 3

# Gazetteer ids are 1 for titles and 2 for given names. Unlisted words get index -1, which maps to 0.
_GAZETTEERS = [
    np.unique(TokenizedTexts(entries).hashes) for entries in (TITLES, GIVEN_NAMES)
]
_GAZETTEER_INDEX = pd.Index(np.concatenate(_GAZETTEERS))
_GAZETTEER_IDS = np.repeat(np.array([1, 2, 0], np.uint64), [*map(len, _GAZETTEERS), 1])


def _hash_features(words: TokenizedTexts) -> list[np.ndarray]:
    """Return per-word hashes for each feature template, covering the word, its shape and context."""
    word = words.hashes
    case = words.shapes().astype(np.uint64)
    gap_after = words.gaps()
    length = np.minimum(words.stops - words.starts, _MAX_SHAPE_LENGTH).astype(np.uint64)
    shape = case | np.where(case & DIGIT, length << 8, 0)
    gap_before = words.previous(gap_after)
    prev_word = words.previous(word)
    prev_shape = words.previous(shape)
    prev2_word = words.previous(prev_word)
    gazetteer_id = _GAZETTEER_IDS[_GAZETTEER_INDEX.get_indexer(word)]
    prev_gazetteer_id = words.previous(gazetteer_id)
    templates = [
        (prev_gazetteer_id, gazetteer_id, case),
        (words.previous(prev_gazetteer_id), prev_gazetteer_id, gap_before, case),
        (shape,),
        (word, case),
        (gap_before, shape, gap_after),
        (prev_word, gap_before, case),
        (words.following(word), gap_after, case),
        (prev2_word, prev_word, case),
        (prev2_word, prev_shape, case),
        (words.following(words.following(word)), case),
        (prev_shape, gap_before, shape),
        (shape, gap_after, words.following(shape)),
    ]
    return [
        combine_hashes(*parts, np.uint64(template_id))
        for template_id, parts in enumerate(templates)
    ]


def _build_skip_edges(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Link matching words that contain a capital or digit, ignoring case and a trailing "s".

    The first mention in a text is linked to each later one, so there are fewer edges than words.
    An edge is of kind 1 if any mention of its word directly follows a title or a given name.
    """
    has_upper_or_digit = words.shapes() & (UPPER | DIGIT) != 0
    mentions = np.flatnonzero(
        has_upper_or_digit & (words.stops - words.starts >= _MIN_MENTION_LENGTH)
    )
    keys = combine_hashes(words.stems(mentions), words.text[mentions].astype(np.uint64))
    group_ids = pd.factorize(keys)[0]
    first_mentions = mentions[np.unique(group_ids, return_index=True)[1]][group_ids]
    is_repeat = mentions != first_mentions

    follows_name_cue = words.previous(
        has_upper_or_digit & (_GAZETTEER_INDEX.get_indexer(words.hashes) >= 0)
    )
    has_name_context = follows_name_cue | words.previous(
        follows_name_cue & has_upper_or_digit
    )
    edge_kinds = (
        np.bincount(group_ids, has_name_context[mentions])[group_ids[is_repeat]] > 0
    )
    return np.array([first_mentions[is_repeat], mentions[is_repeat]]), edge_kinds


def _graph(words: TokenizedTexts, features: pd.Index) -> Graph:
    feature_ids = np.array(
        [features.get_indexer(keys) + 1 for keys in _hash_features(words)], np.int32
    )
    return Graph(
        feature_ids,
        np.unique(words.firsts[words.firsts < len(words)]),
        *_build_skip_edges(words),
    )


def _spans_to_labels(
    words: TokenizedTexts, spans_by_text: Sequence[Sequence[Span]], default_label: int
) -> np.ndarray:
    """Return the label of the span that each word overlaps, or `default_label` if there is none."""
    labels = np.full(len(words), default_label)
    for text_offset, spans in zip(words.origins, spans_by_text):
        for kind, start, stop in spans:
            start_word = words.stops.searchsorted(text_offset + start, side="right")
            stop_word = words.starts.searchsorted(text_offset + stop)
            labels[start_word:stop_word] = -1 if kind == UNKNOWN else LABELS.index(kind)
    return labels


@dataclass(frozen=True)
class Tagger:
    """A trained CRF that tags a word when a PII label has a probability of at least `threshold`."""

    features: pd.Index
    weights: Weights
    threshold: float = 0.9

    def tag(self, texts: Sequence[str]) -> tuple[list[list[Span]], list[list[Span]]]:
        """Return the pattern spans per text and all spans per text, sorted by start offset."""
        pattern_spans = [find_pattern_spans(text) for text in texts]
        words = TokenizedTexts(texts)
        pattern_labels = _spans_to_labels(words, pattern_spans, -1)
        marginals = predict_marginals(
            self.weights, _graph(words, self.features), pattern_labels, self.threshold
        )[1:]
        tagged_words = np.flatnonzero(
            (marginals.max(axis=0) >= self.threshold) & (pattern_labels < 0)
        )

        crf_spans, prev_word = [[] for _ in texts], None
        for word, label in zip(
            tagged_words.tolist(), marginals[:, tagged_words].argmax(axis=0) + 1
        ):
            text_offset = words.origins[words.text[word]]
            spans = crf_spans[words.text[word]]
            start = int(words.starts[word] - text_offset)
            stop = int(words.stops[word] - text_offset)
            continues_span = (
                spans and prev_word == word - 1 and spans[-1].kind == LABELS[label]
            )
            if continues_span and start - spans[-1].stop <= _MAX_INNER_GAP:
                start = spans.pop().start
            spans.append(Span(LABELS[label], start, stop))
            prev_word = word
        return pattern_spans, [
            sorted(a + b, key=lambda span: span.start)
            for a, b in zip(pattern_spans, crf_spans)
        ]


def _select_frequent_features(example_batches: Sequence[Sequence[Example]]) -> pd.Index:
    """Select features by minimum document frequency. Rare ones would let the CRF memorise names."""
    batch_features = []
    for batch in example_batches:
        words = TokenizedTexts([example.text for example in batch])
        text_ids = words.text.astype(np.uint64)
        batch_features.append(
            [
                k[~pd.Index(combine_hashes(k, text_ids)).duplicated()]
                for k in _hash_features(words)
            ]
        )
    feature_counts = (
        np.unique(np.concatenate(template), return_counts=True)
        for template in zip(*batch_features)
    )
    frequent_features = [
        keys[doc_counts >= _MIN_DOC_FREQUENCY] for keys, doc_counts in feature_counts
    ]
    return pd.Index(np.unique(np.concatenate(frequent_features)))


def fit_tagger(examples: Sequence[Example], epochs: int = 8, seed: int = 0) -> Tagger:
    """Train a tagger on annotated texts. Each span's kind must be in `LABELS` or be `UNKNOWN`."""
    example_batches = [
        examples[i : i + _TEXTS_PER_BATCH]
        for i in range(0, len(examples), _TEXTS_PER_BATCH)
    ]
    features = _select_frequent_features(example_batches)
    training_batches = []
    for batch in example_batches:
        words = TokenizedTexts([example.text for example in batch])
        pattern_labels = _spans_to_labels(
            words, [find_pattern_spans(example.text) for example in batch], -1
        )
        true_labels = _spans_to_labels(words, [example.spans for example in batch], 0)
        training_batches.append(
            (
                _graph(words, features),
                pattern_labels,
                np.where(pattern_labels < 0, true_labels, pattern_labels),
            )
        )
    return Tagger(
        features, train(training_batches, len(features) + 1, len(LABELS), epochs, seed)
    )


def train_tagger(
    documents: DataFrame,
    num_examples: int = 1000,
    max_text_bytes: int = 2500,
    seed: int = 0,
) -> Tagger:
    """Train a tagger on synthetic PII injected into a sample of `documents` (doc_id, text).

    The sample has at most `num_examples` texts of up to `max_text_bytes` bytes each. A smaller
    corpus is repeated, and with an empty corpus the tagger trains on the synthetic PII alone.
    """
    keyed = documents.select(xxhash64("doc_id", "text").alias("key"), "text")
    eligible = keyed.where(octet_length("text") <= max_text_bytes)
    sample_texts = sorted(
        row.text for row in bounded_sample(eligible, num_examples, "key").collect()
    )
    rng = random.Random(seed)
    examples = [
        inject_surrogates(text, rng)
        for text in islice(cycle(sample_texts or [""]), num_examples)
    ]
    rng.shuffle(examples)
    return fit_tagger(examples, seed=seed)


def find_personal_data(
    documents: DataFrame, tagger: Tagger, keep: Sequence[str] | None = None
) -> DataFrame:
    """Tag each full `text`, adding `pattern_spans` and all `spans` as (kind, start, stop) arrays.

    Offsets are in code points. Spans are sorted by start, then by kind in `LABELS` order, and only
    pattern spans can overlap. A null or empty text has no spans. Rows are processed independently.
    `keep` lists the columns to pass through (default: all). Added columns replace any of the same name.
    """
    spans_type = "array<struct<kind: string, start: int, stop: int>>"
    added_schema = f"pattern_spans {spans_type}, spans {spans_type}"
    return add_arrow_columns(
        documents,
        ["text"],
        lambda texts: tagger.tag(strings_of(texts)),
        added_schema,
        keep,
    )


def _mask_spans(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, stop in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, stop)
    return "".join([*parts, text[cursor:]])


def mask_personal_data(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each PII span in `text` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans share one placeholder, null text stays null, and other columns are unchanged.
    """

    def mask_batch(column: pa.Array) -> tuple:
        texts = strings_of(column)
        masked = map(_mask_spans, texts, tagger.tag(texts)[1])
        return (pc.if_else(column.is_valid(), pa.array(masked, column.type), None),)

    return add_arrow_columns(documents, ["text"], mask_batch, "text string").select(
        *map(named, documents.columns)
    )
