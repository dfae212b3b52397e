"""Queries that train, validate and explain churn models on the user feature table."""

from datetime import date

from pyspark.ml.classification import Classifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json

from ebbtide.models import classifiers, explanation, segments, training, validation
from ebbtide.models.backtest import backtest_weekly
from ebbtide.models.fitting import fit_model, predict, prepare_splits
from ebbtide.plans.scoring import tune_scorer
from ebbtide.plans.study import assess_classifier
from ebbtide.queries.features import features_at_cutoff, user_features
from ebbtide.schema import FEATURES, PAGES
from ebbtide.sources.storage import new_work_folder
from ebbtide.sources.tables import read_log


def _predict_test_users(
    spark: SparkSession, data_dir: str, classifier: Classifier, **options
) -> DataFrame:
    log = read_log(spark, data_dir)
    output_dir = new_work_folder(spark, "assessment")
    return assess_classifier(log, classifier, output_dir, **options).read("predictions")


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and validate a logistic regression, returning test-set predictions."""
    return _predict_test_users(spark, data_dir, classifiers.logistic())


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and validate a random forest, returning test-set predictions."""
    return _predict_test_users(spark, data_dir, classifiers.random_forest())


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and validate gradient-boosted trees, returning test-set predictions."""
    return _predict_test_users(spark, data_dir, classifiers.boosted_trees())


def train_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and validate a cheap Gaussian naive Bayes baseline, returning test-set predictions."""
    return _predict_test_users(spark, data_dir, classifiers.naive_bayes())


def train_downgrade_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest with downgrade as the label, returning test-set predictions."""
    forest = classifiers.random_forest()
    return _predict_test_users(
        spark, data_dir, forest, label_page=PAGES.downgrade, folds=None
    )


def cross_validate_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold random forest predictions for the training set."""
    train, _ = prepare_splits(user_features(spark, data_dir))
    return validation.cross_validate(train, classifiers.random_forest()).report()


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cross-validated F1 per logistic regression penalty and random forest bin count."""
    train, _ = prepare_splits(user_features(spark, data_dir))
    return validation.grid_search(train).report


def tune_and_save_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate six candidate models, then save, reload and test the best one."""
    run = tune_scorer(read_log(spark, data_dir), new_work_folder(spark, "model"))
    candidates = run.read("candidates")
    hyperparams = from_json(
        "settings", "l2_penalty double, max_bins int, max_depth int"
    )
    return candidates.withColumn("settings", hyperparams).select(
        "model", "settings.*", *candidates.drop("model", "settings").columns
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank three classifiers on the test set and evaluate the best on the validation set."""
    return training.compare_models(
        user_features(spark, data_dir), classifiers.study_classifiers()
    )


def forecast_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank test users by predicted churn risk in the four weeks after the cutoff."""
    train, test = prepare_splits(features_at_cutoff(spark, data_dir))
    predictions = predict(fit_model(train, classifiers.random_forest()), test)
    return training.rank_by_risk(predictions.select("user_id", "label", "probability"))


def backtest_weekly_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest seven weekly forecasts of next-week churn, each trained only on prior data."""
    return backtest_weekly(
        read_log(spark, data_dir), date(2024, 1, 8), date(2024, 2, 19)
    )


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by random forest feature importance."""
    train, _ = prepare_splits(user_features(spark, data_dir))
    return explanation.feature_importances(
        spark, fit_model(train, classifiers.random_forest())
    )


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of a logistic regression fitted to convergence on all users."""
    return explanation.logistic_coefficients(user_features(spark, data_dir))


def segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to one of four behavioural segments."""
    return segments.segment_users(user_features(spark, data_dir)).drop(*FEATURES)
