import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import DOCUMENTS_SCHEMA, SCHEMAS, random_prose, random_words
from tests.support import make_df, in_order, collect_rows
from tillscope.llm import logistic
from tillscope.llm.jobs import read_table
from tillscope.llm.quality import (
    TrainingConfig,
    drop_low_quality,
    fit_and_score,
    fit_quality_model,
    score_quality,
)

LABELS_SCHEMA = SCHEMAS["labels"]


@pytest.fixture(scope="module")
def sample(spark, medium_shop):
    documents_df, labels_df = (
        read_table(spark, medium_shop, name) for name in ("documents", "labels")
    )
    model = fit_quality_model(documents_df, labels_df.where("doc_id % 2 = 0"))
    return documents_df, labels_df.where("doc_id % 2 = 1"), model


def test_holdout_scores_are_accurate_and_calibrated(sample):
    documents_df, holdout_df, model = sample
    scored_pdf = (
        score_quality(documents_df, model).join(holdout_df, "doc_id").toPandas()
    )
    assert ((scored_pdf.score >= 0.5) == scored_pdf.quality).mean() >= 0.98
    for score_col in ("content_score", "metadata_score", "score"):
        assert ((scored_pdf[score_col] - scored_pdf.quality) ** 2).mean() < 0.02


def test_fit_and_score_matches_separate_steps_after_repartitioning(
    spark, medium_shop, sample
):
    documents_df, _, model = sample
    labels_df = read_table(spark, medium_shop, "labels").where("doc_id % 2 = 0")
    scored_df = fit_and_score(documents_df.repartition(5), labels_df)
    assert sorted(collect_rows(scored_df)) == sorted(
        collect_rows(score_quality(documents_df, model, ["doc_id"]))
    )


def test_content_view_learns_unlabelled_topics_from_pseudo_labels(spark):
    # Synthetic spam on two topics. Only the first is labelled, but both come from the same source.
    rng = random.Random(1)
    topics = {"pills": 0, "lottery": 0, "harvest": 1, "sailing": 1}

    def make_document(doc_id, topic, source):
        text = " ".join(f"{topic[:5]}{rng.choice('abcdefgh')}" for _ in range(30))
        return doc_id, text, "en", source

    rows = [
        make_document(
            4 * i + topic_index, topic, "press" if is_high_quality else "farm"
        )
        for i in range(150)
        for topic_index, (topic, is_high_quality) in enumerate(topics.items())
    ]
    documents_df = make_df(spark, DOCUMENTS_SCHEMA, rows)
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(doc_id, doc_id % 4 // 2) for doc_id in range(0, 600, 2)]
    )
    unseen_df = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [make_document(0, "lottery", "new"), make_document(1, "sailing", "new")],
    )

    baseline_model = fit_quality_model(
        documents_df, labels_df, TrainingConfig(passes=0)
    )
    baseline_rows = score_quality(unseen_df, baseline_model).collect()
    model = fit_quality_model(documents_df, labels_df, TrainingConfig(confidence=0.9))
    lottery, sailing = score_quality(unseen_df, model).collect()
    assert all(0.2 < row.content_score < 0.8 for row in baseline_rows)
    assert (
        model.pseudo_labels[0][0] > 200 and lottery.score < 0.1 and sailing.score > 0.9
    )


def test_scores_edge_cases_and_leaves_retained_rows_unchanged(spark, sample):
    clean_row = (3, random_prose(random.Random(2), 20), None, None, None)
    rows = [
        (1, None),
        (None, ""),
        clean_row,
        clean_row,
        (4, random_prose(random.Random(3), 20_000), "xx", "?", 0),
    ]
    documents_df = make_df(spark, DOCUMENTS_SCHEMA, rows).withColumn(
        "score", lit("mine")
    )
    scores = [row.score for row in score_quality(documents_df, sample[2]).collect()]
    assert scores[0] == scores[1] and scores[2] == scores[3] and min(scores[2:]) > 0.5
    expected = [
        row for row, score in zip(collect_rows(documents_df), scores) if score >= 0.5
    ]
    assert in_order(
        collect_rows(drop_low_quality(documents_df, sample[2]))
    ) == in_order(expected)


@pytest.mark.parametrize(
    "rows", [[], [(1, "a"), (1, "a"), (2, None), (3, "c"), (None, "d")]]
)
def test_keeps_all_rows_when_a_class_has_no_valid_labels(spark, rows):
    documents_df = make_df(spark, DOCUMENTS_SCHEMA, rows)
    labels_df = make_df(
        spark, LABELS_SCHEMA, [(1, 0), (2, None), (3, 0), (3, 1), (9, 1), (None, 1)]
    )
    assert drop_low_quality(
        documents_df, fit_quality_model(documents_df, labels_df)
    ).count() == len(rows)


def test_fits_with_one_label_per_class(spark):
    rng = random.Random(5)
    rows = [
        (i, random_prose(rng, 9) if i % 2 else " | ".join(random_words(rng, 80)))
        for i in range(6)
    ]
    scored_df = fit_and_score(
        make_df(spark, DOCUMENTS_SCHEMA, rows),
        make_df(spark, LABELS_SCHEMA, [(0, 0), (1, 1)]),
    )
    assert [row.score > 0.5 for row in sorted(scored_df.collect())] == [False, True] * 3


def test_platt_scaling_inverts_known_affine_transform():
    rng = np.random.default_rng(4)
    log_odds = rng.normal(size=50_000) * 2
    labels = rng.random(50_000) < logistic.sigmoid(log_odds)
    assert logistic.fit_platt_scaling(4 * log_odds + 2, labels) == pytest.approx(
        [0.25, -0.5], abs=0.04
    )
