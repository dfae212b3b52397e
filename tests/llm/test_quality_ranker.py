import zlib

import numpy as np
import pytest

from ebbtide.llm.logistic import fit_logistic, sigmoid
from ebbtide.llm.quality_ranker import (
    fit_ranker,
    extract_quality_features,
    preferences_from_labels,
)
from ebbtide.llm.queries import quality_scores
from ebbtide.sources.tables import read_table, create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_colliding_columns,
)
from tests.support import collect_rows


def generate_noisy_prose(seed, n_noisy_words):
    """Generate 100 words of synthetic text with symbols appended to the first ``n_noisy_words``."""
    return generate_prose(seed, 100).replace(" ", "$$$ ", n_noisy_words)


def make_preferences_df(spark, pairs):
    return create_small_dataframe(spark, pairs, "winner long, loser long")


def test_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(1)
    true_weights = np.array([2.0, -1.0, 0.0])
    feature_diffs = rng.normal(size=(20_000, 3))
    first_wins = rng.random(20_000) < sigmoid(feature_diffs @ true_weights)
    fitted_weights = fit_logistic(
        feature_diffs * np.where(first_wins, 1, -1)[:, None], np.ones(20_000), 1.0
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.08)


def test_learns_full_ranking_from_adjacent_grade_preferences(spark):
    features = extract_quality_features(
        documents(spark, [generate_noisy_prose(n, 25 * (n % 4)) for n in range(200)])
    )
    pairs = [(n, n + 1) for n in range(100) if n % 4 < 3] + [(0, 999), (None, 1)]
    ranker = fit_ranker(features, make_preferences_df(spark, pairs))
    ranking = (
        ranker.score(features, drop_share=0.25, pass_score=0.7)
        .orderBy("strength")
        .collect()
    )
    assert [row.doc_id % 4 for row in ranking] == sorted(
        [0, 1, 2, 3] * 50, reverse=True
    )
    assert [row.kept for row in ranking] == [False] * 50 + [True] * 150
    assert all(row.kept == (row.score >= 0.7) for row in ranking)
    assert [
        ranker.score(features, drop_share).where("kept").count()
        for drop_share in (0, 1)
    ] == [200, 0]

    edge_case_docs = documents(
        spark, [*EDGE_CASE_TEXTS, generate_prose(1, 250_000), (None, "a"), (None, "a")]
    )
    scores = ranker.score(
        extract_quality_features(with_colliding_columns(edge_case_docs)), 0.5
    ).collect()
    assert len(scores) == len(EDGE_CASE_TEXTS) + 3 and all(
        0 <= row.score <= 1 for row in scores
    )


def test_builds_balanced_preference_pairs_from_labels(spark):
    rows = [(n, int(n >= 10)) for n in range(60)] * 2 + [(None, 0), (99, None)]
    labels = create_small_dataframe(spark, rows, "doc_id long, quality int")
    winners, losers = zip(*set(collect_rows(preferences_from_labels(labels, rivals=2))))
    assert sorted(winners) == sorted([*range(10, 60)] * 2)
    assert sorted(losers) == sorted([*range(10)] * 10)
    assert preferences_from_labels(labels.where("quality = 1")).isEmpty()


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS])
def test_keeps_all_documents_with_equal_scores_without_preferences(spark, texts):
    features = extract_quality_features(documents(spark, texts))
    scores = fit_ranker(features, make_preferences_df(spark, [])).score(
        features, 0.3, 0.7
    )
    assert collect_rows(scores.select("score", "kept")) == [
        (pytest.approx(0.7), True)
    ] * len(texts)


def test_quality_scores_held_out_accuracy(spark, large_dir):
    scores = quality_scores(spark, large_dir).join(
        read_table(spark, large_dir, "labels"), "doc_id"
    )
    rows = scores.collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    for label in (0, 1):
        predictions = [
            row.predicted for row in rows if row.held_out and row.quality == label
        ]
        assert predictions.count(label) > 0.95 * len(predictions)
