"""Test models on small synthetic tables: known signals, exact formulas, leakage and edge cases."""

import logging

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from ebbtide.models import classifiers
from ebbtide.models.explanation import feature_importances, logistic_coefficients
from ebbtide.models.fitting import (
    assemble_features,
    fit_model,
    fit_scaler,
    predict,
    prepare_splits,
    with_scaled_features,
)
from ebbtide.models.segments import segment_users
from ebbtide.models.training import compare_models, train_all, train_and_test
from ebbtide.models.validation import Grid, cross_validate, grid_search
from ebbtide.operators.sampling import with_fold, with_split
from ebbtide.schema import FEATURES
from ebbtide.sources.tables import create_small_dataframe
from tests.samples import make_separable_users
from tests.support import assert_same_rows, collect_rows, settings, weighted_f1


@pytest.fixture(scope="module")
def planted(spark):
    return prepare_splits(make_separable_users(spark))


@pytest.fixture(scope="module")
def noisy_users(spark):
    """Return the separable users with 20% of labels flipped so probabilities do not saturate."""
    return flip_labels(make_separable_users(spark), col("user_id").cast("int") % 5 == 0)


def flip_labels(users, condition):
    label = col("label")
    return users.withColumn("label", when(condition, 1 - label).otherwise(label))


def as_arrays(users):
    rows = users.orderBy("user_id").select("label", *FEATURES).collect()
    return np.array([row[1:] for row in rows], float), np.array(
        [row.label for row in rows]
    )


def test_scaler_neither_clips_nor_divides_by_zero(spark):
    train = create_small_dataframe(spark, [(10, 5), (20, 5)], "a int, b int")
    test = create_small_dataframe(
        spark, [(5, 5), (15, 5), (30, 9), (0, 0)], "a int, b int"
    )
    scaled = with_scaled_features(
        test, fit_scaler(train, ["a", "b"]), ["a", "b"]
    ).collect()
    expected = [(-0.5, 0.5), (0.5, 0.5), (2.0, 0.5), (-1.0, 0.5)]
    assert_same_rows([(row.scaled_a, row.scaled_b) for row in scaled], expected)
    assert_same_rows(
        [tuple(row.features.toArray().tolist()) for row in scaled], expected
    )


def test_features_are_assembled_in_order(spark):
    user = (
        assemble_features(make_separable_users(spark)).where("user_id = '29'").first()
    )
    assert user.raw_features.toArray().tolist() == [user[name] for name in FEATURES]


def test_every_classifier_learns_separable_data(spark, planted):
    candidates = {
        **classifiers.study_classifiers(),
        "naive_bayes": classifiers.naive_bayes(),
    }
    trained = train_all(*planted, candidates, folds=None)
    assert all(result.metrics.weighted_f1 >= 0.95 for result in trained.values())
    ranking = feature_importances(spark, trained["random_forest"].model).collect()
    assert (ranking[0].feature, ranking[0].importance_rank) == ("days_active", 1)
    assert sum(row.importance for row in ranking) == pytest.approx(1)
    trees = trained["random_forest"].model.stages[-1].trees
    assert len(trees) == 50 and max(tree.depth for tree in trees) <= 5


def test_forest_is_invariant_to_test_labels_row_order_and_partitioning(
    spark, noisy_users
):
    def fit_and_score(users):
        train, test = prepare_splits(users)
        scored = predict(fit_model(train, classifiers.random_forest()), test)
        return sorted(collect_rows(scored.select("user_id", "probability")))

    expected = fit_and_score(noisy_users)
    flipped = flip_labels(with_split(noisy_users), col("split") == "test").drop(
        "bucket", "split"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            fit_and_score(flipped.repartition(5).sortWithinPartitions("n_sessions"))
            == expected
        )


def test_forest_recovers_rates_when_positives_are_a_minority_in_every_group(spark):
    users = spark.range(4000).selectExpr(
        "string(id) AS user_id",
        "id % 2 AS exposed",
        "int(id DIV 2 % 50 < if(id % 2 = 1, 10, 1)) AS label",
    )
    scored = predict(fit_model(users, classifiers.random_forest(), ["exposed"]), users)
    risks = dict(collect_rows(scored.select("exposed", "probability").distinct()))
    assert risks == pytest.approx({0: 0.02, 1: 0.2}, abs=0.01)


def test_naive_bayes_matches_gaussian_posterior(noisy_users):
    train, test = prepare_splits(noisy_users.withColumn("gender_dum", lit(1.0)))
    test = test.withColumn("days_active", col("days_active") - 8)
    (x, y), (x_test, _) = as_arrays(train), as_arrays(test)
    has_variance = x.std(axis=0) > 0
    x, x_test = x[:, has_variance], x_test[:, has_variance]
    density = [
        (y == label).mean()
        * np.prod(
            np.exp(
                -((x_test - x[y == label].mean(0)) ** 2) / (2 * x[y == label].var(0))
            )
            / x[y == label].std(0),
            axis=1,
        )
        for label in (0, 1)
    ]
    scored = (
        predict(fit_model(train, classifiers.naive_bayes()), test)
        .orderBy("user_id")
        .collect()
    )
    assert [row.probability for row in scored] == pytest.approx(
        density[1] / sum(density), abs=1e-5
    )


def test_logistic_log_odds_are_linear_in_the_features(noisy_users):
    train, test = prepare_splits(noisy_users)
    scored = (
        predict(fit_model(train, classifiers.logistic()), test)
        .orderBy("user_id")
        .collect()
    )
    log_odds = np.array(
        [np.log(row.probability / (1 - row.probability)) for row in scored]
    )
    x = np.column_stack([np.ones(len(scored)), as_arrays(test)[0]])
    assert x @ np.linalg.lstsq(x, log_odds)[0] == pytest.approx(log_odds, abs=1e-9)


def test_loss_gradient_is_zero_at_fitted_coefficients(noisy_users):
    users = noisy_users.withColumn("n_errors", lit(0.1))
    terms = logistic_coefficients(users).collect()
    assert [row.term for row in terms] == ["intercept", *FEATURES]
    assert terms[-1].coefficient == 0
    x, y = as_arrays(users)
    x = x[:, :-1]
    x = np.column_stack([np.ones(len(y)), (x - x.mean(0)) / x.std(0, ddof=1)])
    weights = np.array([row.coefficient for row in terms[:-1]])
    gradient = (
        x.T @ (1 / (1 + np.exp(-x @ weights)) - y) / len(y)
        + 0.1 * np.r_[0, weights[1:]]
    )
    assert np.abs(gradient).max() < 1e-7
    assert [row.odds_ratio for row in terms[:-1]] == pytest.approx(np.exp(weights))


def test_single_class_input_returns_no_coefficients(noisy_users):
    assert logistic_coefficients(noisy_users.where("label = 1")).isEmpty()


@pytest.mark.parametrize(
    "kept, chance", [("label = 0", 0.0), ("label = 1", 1.0), ("false", 0.0)]
)
def test_single_class_or_empty_training_set_predicts_a_constant(
    spark, planted, kept, chance
):
    train, test = planted
    model = fit_model(train.where(kept), classifiers.boosted_trees())
    predictions = predict(model, test).select("probability", "prediction").distinct()
    assert collect_rows(predictions) == [(chance, int(chance))]
    ranking = feature_importances(spark, model).select("feature", "importance")
    assert collect_rows(ranking) == [(name, 0.0) for name in FEATURES]


def test_classifiers_fit_two_users_differing_in_one_feature(spark):
    users = make_separable_users(spark, 12)
    constant_features = {name: lit(0.0) for name in FEATURES if name != "days_active"}
    train = (
        users.where("user_id IN ('0', '1')").withColumns(constant_features).coalesce(1)
    )
    candidates = {name: build() for name, build in classifiers.CLASSIFIERS.items()}
    for trained in train_all(train, users, candidates, folds=None).values():
        assert trained.predictions.where("probability BETWEEN 0 AND 1").count() == 12


def test_constant_features_predict_base_churn_rate(spark):
    users = make_separable_users(spark, 8).withColumns(
        {name: lit(1.0) for name in FEATURES}
    )
    scored = predict(fit_model(users, classifiers.naive_bayes()), users)
    assert collect_rows(scored.select("probability").distinct()) == [(0.25,)]


def test_cross_validation_does_not_leak_held_out_labels(noisy_users):
    def score_first_fold(users):
        validation = cross_validate(users, classifiers.naive_bayes())
        rows = validation.report().where("fold = 0").collect()
        f1 = weighted_f1([(row.label, row.prediction) for row in rows])
        assert {row.fold_f1 for row in rows} == {validation.fold_f1[0]}
        assert validation.fold_f1[0] == pytest.approx(f1)
        return [(row.user_id, row.probability) for row in rows]

    flipped = flip_labels(with_fold(noisy_users, 3), col("fold") == 0).drop("fold")
    assert_same_rows(score_first_fold(flipped), score_first_fold(noisy_users))


def test_mean_cv_f1_excludes_empty_folds(spark, caplog):
    one_user = make_separable_users(spark, 2).where("user_id = '1'")
    with caplog.at_level(logging.INFO, "ebbtide"):
        trained = train_and_test(
            one_user, one_user.limit(0), classifiers.random_forest()
        )
    assert (trained.cv_f1, trained.metrics.weighted_f1) == (1.0, None)
    assert "'tp': 0" in caplog.text


def test_grid_search_selects_best_f1_and_breaks_ties_by_smaller_value(planted):
    train, test = planted
    grid = Grid("logistic", classifiers.logistic, {"l2_penalty": (1000.0, 0.01, 0.0)})
    tuning = grid_search(train, [grid], folds=2)
    report = {row.setting: row for row in tuning.report.collect()}
    assert report[0.0].cv_f1 == report[0.01].cv_f1 > report[1000.0].cv_f1
    assert [setting for setting, row in report.items() if row.is_best] == [0.0]
    assert (
        predict(tuning.best_models["logistic"], test)
        .where("prediction != label")
        .isEmpty()
    )


def test_validation_labels_do_not_affect_model_selection(spark):
    users = with_split(make_separable_users(spark))
    users = flip_labels(users, col("bucket").between(60, 79)).drop("bucket", "split")
    candidates = {
        "blunt": classifiers.logistic(1000.0),
        "sharp": classifiers.naive_bayes(),
    }
    report = compare_models(users, candidates).collect()
    assert [(row.model, row.model_rank, row.validation_f1) for row in report] == [
        ("sharp", 1, 0.0),
        ("blunt", 2, None),
    ]
    assert report[0].n_train + report[0].n_validation + report[0].n_test == 400


@pytest.mark.parametrize("n_points", [1, 3, 4])
def test_up_to_k_distinct_points_get_separate_segments(spark, n_points):
    user_id = col("user_id").cast("int")
    users = make_separable_users(spark).withColumns(
        {name: lit(0.0) for name in FEATURES}
    )
    users = users.withColumn(
        "n_sessions", when(user_id < n_points, 1000**user_id).otherwise(1)
    )
    result = segment_users(users).select(user_id, "segment", "distance")
    assert_same_rows(result, [(n, n if n < n_points else 0, 0.0) for n in range(400)])
