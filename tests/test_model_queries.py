"""Test the model queries on held-out users from a log with thousands of users."""

from math import ceil
from statistics import fmean

import numpy as np
import pytest

from ebbtide.queries import exports, modelling
from ebbtide.queries.features import (
    FEATURES_AT_CUTOFF_SQL,
    USER_FEATURES_SQL,
    USER_SPLIT_SQL,
)
from tests.support import assert_same_rows, majority_f1, fetch_sql_rows, weighted_f1


def fetch_labels(data_dir, condition):
    return fetch_sql_rows(
        data_dir, f"SELECT user_id, label FROM ({USER_SPLIT_SQL}) WHERE {condition}"
    )


def compute_baseline_f1(data_dir, condition):
    return majority_f1([label for _, label in fetch_labels(data_dir, condition)])


def assert_beats_majority_baseline(rows):
    assert all(0 <= row.probability <= 1 for row in rows)
    assert all(row.prediction == (row.probability > 0.5) for row in rows)
    f1 = weighted_f1([(row.label, row.prediction) for row in rows])
    assert f1 > majority_f1([row.label for row in rows])


@pytest.mark.parametrize(
    "query",
    [
        modelling.train_logistic,
        modelling.train_random_forest,
        modelling.train_boosted_trees,
    ],
)
def test_classifiers_beat_baseline_on_test_split(spark, large_dir, query):
    rows = query(spark, large_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows], fetch_labels(large_dir, "split = 'test'")
    )
    assert_beats_majority_baseline(rows)


def test_naive_bayes_scores_every_test_user_in_edge_case_data(spark, awkward_dir):
    rows = modelling.train_naive_bayes(spark, awkward_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows], fetch_labels(awkward_dir, "split = 'test'")
    )
    assert all(0 <= row.probability <= 1 for row in rows)


def test_downgrade_model(spark, large_dir):
    rows = modelling.train_downgrade_model(spark, large_dir).collect()
    downgraded = fetch_sql_rows(
        large_dir, "SELECT user_id FROM activity_log WHERE page = 'Downgrade'"
    )
    assert all(row.label == ((row.user_id,) in downgraded) for row in rows)
    assert_beats_majority_baseline(rows)


def test_cross_validation_holds_out_every_training_user(spark, large_dir):
    rows = modelling.cross_validate_forest(spark, large_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows], fetch_labels(large_dir, "split = 'train'")
    )
    for fold in range(3):
        assert_beats_majority_baseline([row for row in rows if row.fold == fold])


def test_grid_search(spark, large_dir):
    rows = modelling.grid_search(spark, large_dir).collect()
    assert [row[:3] for row in rows] == [
        ("logistic", "l2_penalty", 0.0),
        ("logistic", "l2_penalty", 0.1),
        ("random_forest", "max_bins", 16.0),
        ("random_forest", "max_bins", 32.0),
    ]
    best_scores = [row.cv_f1 for row in rows if row.is_best]
    assert best_scores == [
        max(row.cv_f1 for row in pair) for pair in (rows[:2], rows[2:])
    ]
    assert min(best_scores) > compute_baseline_f1(large_dir, "split = 'train'")


def test_compare_models(spark, large_dir):
    rows = modelling.compare_models(spark, large_dir).orderBy("model_rank").collect()
    best, *others = rows
    assert [row.test_f1 for row in rows] == sorted(
        (row.test_f1 for row in rows), reverse=True
    )
    assert rows[-1].test_f1 > compute_baseline_f1(large_dir, "bucket >= 80")
    assert best.validation_f1 > compute_baseline_f1(
        large_dir, "bucket BETWEEN 60 AND 79"
    )
    assert best.n_train == len(fetch_labels(large_dir, "bucket < 60"))
    assert [row.validation_f1 for row in others] == [None, None]


def test_gender_has_lower_importance_than_days_active(spark, large_dir):
    rows = modelling.feature_importances(spark, large_dir).collect()
    ranks = {row.feature: row.importance_rank for row in rows}
    assert sorted(ranks.values()) == [1, 2, 3, 4, 5, 6]
    assert ranks["days_active"] < ranks["gender_dum"]


def test_forecast_ranks_future_churn_higher(spark, large_dir):
    rows = modelling.forecast_churn(spark, large_dir).collect()
    expected_sql = f"""SELECT user_id, f.label FROM ({FEATURES_AT_CUTOFF_SQL}) f
                   JOIN ({USER_SPLIT_SQL}) USING (user_id) WHERE split = 'test'"""
    assert_same_rows([row[:2] for row in rows], fetch_sql_rows(large_dir, expected_sql))
    rows.sort(key=lambda row: (-row.probability, row.user_id))
    assert [row.risk_rank for row in rows] == list(range(1, len(rows) + 1))
    retained, churned = (
        fmean(r.probability for r in rows if r.label == label) for label in (0, 1)
    )
    assert churned > retained


def test_segment_clustering_converges(spark, large_dir):
    rows = sorted(modelling.segment_users(spark, large_dir).collect())
    users = sorted(fetch_sql_rows(large_dir, USER_FEATURES_SQL))
    assert [row[:2] for row in rows] == [user[:2] for user in users]
    points = np.array([user[2:] for user in users], float)
    points = (points - points.min(0)) / np.ptp(points, axis=0)
    segments = np.array([row.segment for row in rows])
    centroids = np.array([points[segments == n].mean(0) for n in range(4)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert [row.distance for row in rows] == pytest.approx(
        distances[range(len(rows)), segments]
    )
    assert (distances.argmin(1) != segments).sum() <= ceil(0.01 * len(rows))
    assert list(np.bincount(segments)) == sorted(np.bincount(segments), reverse=True)


@pytest.mark.parametrize(
    "query, n_rows",
    [
        (modelling.train_logistic, 0),
        (modelling.cross_validate_forest, 0),
        (modelling.grid_search, 4),
        (modelling.compare_models, 3),
        (modelling.forecast_churn, 0),
        (modelling.feature_importances, 6),
        (modelling.logistic_coefficients, 0),
        (modelling.segment_users, 0),
        (exports.churn_study, 3),
        (exports.churn_forest_run, 2),
    ],
)
def test_row_counts_on_empty_tables(spark, empty_dir, query, n_rows):
    assert len(query(spark, empty_dir).collect()) == n_rows
