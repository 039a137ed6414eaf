"""Semi-supervised document quality classifier based on co-training (Blum and Mitchell, 1998).

One classifier uses the content view: words and the separators between them. The other uses the
metadata view: source, language, size and layout, with no word features. In each iteration, both
score all unlabelled documents, and each pseudo-labels documents for the other where only it is
confident. Each view is calibrated on held-out labels, then their log odds are summed and
recalibrated.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, greatest, when, xxhash64
from xxhash import xxh3_64_intdigest

from tillscope.llm import logistic
from tillscope.llm.arrays import combine_hashes, mix64
from tillscope.llm.batches import add_arrow_columns, strings_of, unique_column_name
from tillscope.llm.logistic import (
    NUM_FEATURES,
    INTERCEPT_INDEX,
    SparseRows,
    hash_to_feature_index,
    pack_rows,
    sigmoid,
)
from tillscope.llm.sampling import bounded_sample
from tillscope.llm.words import (
    DIGIT,
    NEWLINE,
    PUNCTUATION,
    SYMBOL,
    UPPER,
    TokenizedTexts,
)
from tillscope.sources.scratch import materialize, scratch_block

MIN_SCORE = 0.5

_INPUT_COLUMNS = ["text", "source", "lang"]
_VIEW_COLUMNS = ["content", "metadata"]
_KEY_COLUMNS = ["doc_id", "text_hash"]
_SCORES_SCHEMA = "content_score double, metadata_score double, score double"
_L2_PENALTY = 0.05
_HOLDOUT_INTERVAL = 4
_NUM_BINS = 12
_REPEATED_WORD_HASH = np.uint64(0)


def _extract_content_features(tokens: TokenizedTexts) -> list[bytes]:
    """Return square-root relative frequencies of words, separators and consecutive word repeats."""
    word_hashes = np.where(
        tokens.hashes == tokens.previous(tokens.hashes),
        _REPEATED_WORD_HASH,
        tokens.hashes,
    )
    flat_indices = [
        tokens.text * NUM_FEATURES + hash_to_feature_index(hashes)
        for hashes in (word_hashes, tokens.gaps())
    ]
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    doc_indices = flat_indices // NUM_FEATURES
    doc_lengths = np.diff(tokens.firsts)
    offsets = np.searchsorted(doc_indices, np.arange(len(doc_lengths) + 1))
    return pack_rows(
        flat_indices - doc_indices * NUM_FEATURES,
        np.sqrt(counts / doc_lengths[doc_indices]),
        offsets,
    )


def _extract_metadata_features(
    tokens: TokenizedTexts, *categories: list[str]
) -> list[bytes]:
    """Return categorical features plus size and layout metrics, both continuous and binned."""
    char_classes = tokens.kinds.tobytes()
    spans = list(pairwise(tokens.origins.tolist()))
    char_counts = np.diff(tokens.origins)
    word_counts = np.diff(tokens.firsts)
    char_ratios = [
        np.array(
            [char_classes.count(char_class, start, stop - 1) for start, stop in spans]
        )
        / char_counts
        for char_class in (UPPER, DIGIT, PUNCTUATION, SYMBOL, NEWLINE)
    ]
    sorted_keys = np.sort(tokens.text << 32 | (tokens.hashes >> 32).astype(np.int64))
    distinct_counts = np.bincount(
        tokens.text[np.diff(sorted_keys, prepend=-1) != 0], minlength=len(char_counts)
    )
    lexical_diversity = np.log(distinct_counts + 2) / np.log(word_counts + 2)
    metrics = np.sqrt(
        np.column_stack(
            [
                *char_ratios,
                word_counts / char_counts,
                1 - lexical_diversity,
                np.log(char_counts) / 16,
            ]
        )
    )

    category_hashes = [
        [xxh3_64_intdigest(category.encode()) for category in column]
        for column in categories
    ]
    bins = (metrics * _NUM_BINS).astype(np.uint64) + 1
    keys = np.hstack(
        [np.zeros_like(bins), bins, np.array(category_hashes, np.uint64).T]
    )
    values = np.hstack(
        [metrics * 3, np.full_like(keys[:, metrics.shape[1] :], 0.2, float)]
    )
    field_ids = np.arange(1, keys.shape[1] + 1, dtype=np.uint64)
    feature_indices = hash_to_feature_index(mix64(combine_hashes(field_ids, keys)))
    return pack_rows(
        feature_indices.ravel(),
        values.ravel(),
        np.arange(len(char_counts) + 1) * len(field_ids),
    )


def _extract_views(
    texts: pa.Array, *categories: pa.Array
) -> tuple[list[bytes], list[bytes]]:
    tokens = TokenizedTexts(strings_of(texts))
    return _extract_content_features(tokens), _extract_metadata_features(
        tokens, *map(strings_of, categories)
    )


@dataclass(frozen=True)
class TrainingConfig:
    """Co-training hyperparameters.

    Training uses a random sample of at most `max_labelled` labelled documents. Each of the `passes`
    iterations adds at most `per_pass` pseudo-labelled documents, selected from the full corpus. A
    view is confident when it assigns either class a probability of at least `confidence`.
    """

    max_labelled: int = 5000
    passes: int = 3
    per_pass: int = 500
    confidence: float = 0.98


@dataclass(frozen=True)
class QualityModel:
    """A fitted two-view quality classifier.

    `weights` holds the calibrated weights of each view, and `line` holds the Platt scaling slope
    and intercept for their summed log odds. `pseudo_labels` counts the pseudo-labels each view
    received in each iteration.
    """

    weights: tuple[np.ndarray, ...]
    line: tuple[float, float] = (1.0, 0.0)
    pseudo_labels: tuple[tuple[int, ...], ...] = ()

    def log_odds(self, *views: Sequence[bytes]) -> list[np.ndarray]:
        """Return the content, metadata and joint log odds of good quality."""
        view_logits = [
            SparseRows(view).times(weights)
            for view, weights in zip(views, self.weights)
        ]
        return [*view_logits, self.line[0] * sum(view_logits) + self.line[1]]

    def scores(self, *views: Sequence[bytes]) -> list[np.ndarray]:
        return [sigmoid(logits) for logits in self.log_odds(*views)]


class _ViewLearner:
    """Training state for one view. Held-out rows are used only for calibration."""

    def __init__(self, view: str, labelled: pa.Table):
        holdout_mask = (
            np.arange(len(labelled)) % _HOLDOUT_INTERVAL == _HOLDOUT_INTERVAL - 1
        )
        self.view = view
        self.held_out = labelled.filter(holdout_mask).select([view, "good"])
        self._training = (
            labelled.filter(~holdout_mask).select([view, "good"]).to_pydict()
        )
        self._weights = np.zeros(NUM_FEATURES)

    def accept(self, candidates: pa.Table) -> int:
        view_candidates = candidates.filter(pc.equal(candidates["learner"], self.view))
        for name, values in self._training.items():
            values += view_candidates[name].to_pylist()
        return len(view_candidates)

    def calibrated_weights(self) -> np.ndarray:
        features = SparseRows(self._training[self.view])
        labels = np.array(self._training["good"])
        self._weights = logistic.fit(features, labels, _L2_PENALTY, self._weights)
        margins = SparseRows(self.held_out[self.view].to_pylist()).times(self._weights)
        slope, intercept = logistic.fit_platt_scaling(
            margins, self.held_out["good"].to_numpy()
        )
        return slope * self._weights + intercept * (
            np.arange(NUM_FEATURES) == INTERCEPT_INDEX
        )


def _score_views(views: DataFrame, model: QualityModel) -> DataFrame:
    def score_batch(*columns: pa.Array) -> list[np.ndarray]:
        return model.scores(*(column.to_pylist() for column in columns))

    return add_arrow_columns(
        views, _VIEW_COLUMNS, score_batch, _SCORES_SCHEMA, _KEY_COLUMNS
    )


def _pseudo_label_candidates(
    views: DataFrame, model: QualityModel, min_confidence: float
) -> DataFrame:
    """Select documents where exactly one view and the joint score are confident.

    The `learner` column names the less confident view, which receives the pseudo-label.
    """
    content_confident, metadata_confident, joint_confident = (
        greatest(name, 1 - col(name)) >= min_confidence
        for name in ("content_score", "metadata_score", "score")
    )
    return (
        _score_views(views, model)
        .filter((content_confident != metadata_confident) & joint_confident)
        .select(
            *_KEY_COLUMNS,
            when(content_confident, "metadata").otherwise("content").alias("learner"),
            (col("score") > 0.5).cast("int").alias("good"),
        )
    )


def _collect_sample_views(sample: DataFrame, views: DataFrame) -> pa.Table:
    table = (
        views.join(broadcast(sample), _KEY_COLUMNS)
        .dropDuplicates(_KEY_COLUMNS)
        .toArrow()
    )
    return table.sort_by(
        [(name, "ascending") for name in ("good", "text_hash", "doc_id")]
    )


def _materialize_views(documents: DataFrame) -> DataFrame:
    keyed = documents.select(
        "doc_id", xxhash64("text").alias("text_hash"), *_INPUT_COLUMNS
    )
    return materialize(
        add_arrow_columns(
            keyed,
            _INPUT_COLUMNS,
            _extract_views,
            "content binary, metadata binary",
            _KEY_COLUMNS,
        )
    )


def _co_train(
    views: DataFrame, labels: DataFrame, config: TrainingConfig
) -> QualityModel:
    mean_labels = labels.groupBy("doc_id").agg(avg("quality").alias("good"))
    valid_labels = mean_labels.filter(col("good").isin(0, 1)).withColumn(
        "good", col("good").cast("int")
    )
    valid_labels = materialize(valid_labels.join(views.select(*_KEY_COLUMNS), "doc_id"))
    labelled = _collect_sample_views(
        bounded_sample(valid_labels, config.max_labelled, "doc_id"), views
    )
    if len(labelled["good"].unique()) < 2:
        return QualityModel((np.zeros(NUM_FEATURES),) * len(_VIEW_COLUMNS))

    learners = [_ViewLearner(view, labelled) for view in _VIEW_COLUMNS]
    pseudo_label_counts = []
    model = QualityModel(tuple(learner.calibrated_weights() for learner in learners))
    for seed in range(1, config.passes + 1):
        candidates = _pseudo_label_candidates(views, model, config.confidence).join(
            valid_labels, "doc_id", "left_anti"
        )
        sample = bounded_sample(
            materialize(candidates), config.per_pass, "doc_id", seed
        )
        if not len(sample := _collect_sample_views(sample, views)):
            break
        pseudo_label_counts.append(
            tuple(learner.accept(sample) for learner in learners)
        )
        model = QualityModel(
            tuple(learner.calibrated_weights() for learner in learners)
        )

    joint_logits = model.log_odds(
        *(learner.held_out[0].to_pylist() for learner in learners)
    )[-1]
    calibration = logistic.fit_platt_scaling(
        joint_logits, learners[0].held_out["good"].to_numpy()
    )
    return QualityModel(model.weights, tuple(calibration), tuple(pseudo_label_counts))


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Co-train on `documents` (doc_id, text, source, lang) and `labels` (doc_id, quality 0 or 1).

    Null labels, conflicting labels and labels with no matching document are ignored. Unless both
    classes are present, training is skipped and the model scores every document 0.5.
    """
    with scratch_block(documents.sparkSession):
        return _co_train(_materialize_views(documents), labels, config)


def fit_and_score(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Fit a model and return each row's doc_id and scores.

    Combines `fit_quality_model` and `score_quality` in a single scan of `documents`.
    """
    views = _materialize_views(documents)
    return _score_views(views, _co_train(views, labels, config)).drop("text_hash")


def score_quality(
    documents: DataFrame, model: QualityModel, keep_columns: Sequence[str] | None = None
) -> DataFrame:
    """Add the probability of good quality: `content_score`, `metadata_score` and joint `score`.

    A null text, source or language is treated as an empty string. Rows are scored independently.
    `keep_columns` lists the input columns to retain (default: all). Existing columns with the same
    name as a score column are replaced.
    """

    def score_batch(*columns: pa.Array) -> list[np.ndarray]:
        return model.scores(*_extract_views(*columns))

    return add_arrow_columns(
        documents, _INPUT_COLUMNS, score_batch, _SCORES_SCHEMA, keep_columns
    )


def drop_low_quality(
    documents: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows whose `score_quality` score is at least `min_score`, unchanged."""

    def meets_threshold(*columns: pa.Array) -> list[np.ndarray]:
        return [model.scores(*_extract_views(*columns))[-1] >= min_score]

    flag_column = unique_column_name(documents)
    return (
        add_arrow_columns(
            documents, _INPUT_COLUMNS, meets_threshold, f"{flag_column} boolean"
        )
        .filter(flag_column)
        .drop(flag_column)
    )
