"""Jobs that save and evaluate models, score users, explain predictions and monitor drift."""

import json
from collections.abc import Sequence

from pyspark.ml.classification import Classifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, desc_nulls_last

from ebbtide.models.calibration import calibrate, calibration_report, fit_calibration
from ebbtide.models.classifiers import random_forest
from ebbtide.models.explanation import explain_risk
from ebbtide.models.fitting import fit_model, predict, prepare_splits
from ebbtide.models.scorer import ChurnScorer
from ebbtide.models.validation import WIDE_GRIDS, Grid, evaluate_grids
from ebbtide.operators import evaluation
from ebbtide.operators.drift import feature_drift, quantile_cuts
from ebbtide.operators.encoding import CategoryIndex
from ebbtide.operators.features import features_and_genders, fill_undefined
from ebbtide.operators.ordering import first_per_group
from ebbtide.operators.sampling import split_users
from ebbtide.operators.users import churn_labels
from ebbtide.plans.preparation import store_export
from ebbtide.schema import PAGES, Pages
from ebbtide.sources.storage import Output, Run, materialize_as_parquet
from ebbtide.sources.tables import create_small_dataframe

_CANDIDATES_SCHEMA = (
    "model string, settings string, n_train bigint, n_test bigint, cv_f1 double, is_best boolean, "
    "tn bigint, fp bigint, fn bigint, tp bigint, test_f1 double"
)


def train_scorer(
    log: DataFrame,
    output: str,
    classifier: Classifier | None = None,
    pages: Pages = PAGES,
) -> Run:
    """Fit a classifier (a random forest by default) and save it with its scoring artifacts."""
    scorer = ChurnScorer.train(log, classifier or random_forest(), pages)
    with Output(log.sparkSession, output).new_run() as run:
        scorer.save(run)
    return run


def tune_scorer(
    log: DataFrame,
    output: str,
    grids: Sequence[Grid] = WIDE_GRIDS,
    pages: Pages = PAGES,
) -> Run:
    """Run a cross-validated grid search, and save the best model as ``train_scorer`` does.

    Also writes ``candidates``, with their ``settings`` as JSON. The best candidate's row includes
    test metrics, computed with the model reloaded from storage.
    """
    users, gender_index = features_and_genders(log, pages)
    train, test = prepare_splits(fill_undefined(users))
    best_trial, *other_trials = evaluate_grids(train, grids)
    with Output(log.sparkSession, output).new_run() as run:
        ChurnScorer(fit_model(train, best_trial.classifier), gender_index).save(run)
        predictions = predict(ChurnScorer.load(run).model, test)
        metrics = evaluation.classification_metrics(predictions).first()
        split_sizes = (train.count(), metrics.n_cases)
        results = [
            (True, metrics.tn, metrics.fp, metrics.fn, metrics.tp, metrics.weighted_f1)
        ]
        results += [(False, None, None, None, None, None)] * len(other_trials)
        rows = [
            (
                trial.model,
                json.dumps(trial.settings),
                *split_sizes,
                trial.cv_f1,
                *result,
            )
            for trial, result in zip([best_trial, *other_trials], results)
        ]
        run.write(
            "candidates", create_small_dataframe(run.spark, rows, _CANDIDATES_SCHEMA)
        )
    return run


def evaluate_on_export(
    spark: SparkSession,
    model_path: str,
    source: str,
    output: str,
    metrics: Sequence[str] = evaluation.METRICS,
    pages: Pages = PAGES,
) -> Run:
    """Evaluate a saved model, without refitting, on all users in the JSON lines at ``source``.

    Writes ``predictions``, the requested ``metrics`` and the loaded log.
    """
    evaluation.require_known_metrics(metrics)
    scorer = ChurnScorer.load(Output(spark, model_path).current())
    with Output(spark, output).new_run() as run:
        predictions = run.write(
            "predictions", scorer.score(store_export(run, source), pages)
        )
        run.write("metrics", evaluation.named_metrics(predictions, metrics))
    return run


def score_remaining_users(
    log: DataFrame, model_path: str, output: str, pages: Pages = PAGES
) -> Run:
    """Score retained users with the latest model that ``train_scorer`` saved to ``model_path``.

    Writes ``scores``: the features, probability and prediction of each user who has not cancelled.
    """
    scorer = ChurnScorer.load(Output(log.sparkSession, model_path).current())
    with Output(log.sparkSession, output).new_run() as run:
        run.write(
            "scores", scorer.score(log, pages).where(col("label") == 0).drop("label")
        )
    return run


def explain_remaining_users(
    training_log: DataFrame, log: DataFrame, model_path: str, pages: Pages = PAGES
) -> DataFrame:
    """Explain the churn risk of each retained user in ``log`` relative to the training medians."""
    scorer = ChurnScorer.load(Output(log.sparkSession, model_path).current())
    train, _ = _prepare_training_users(training_log, pages)
    medians = {
        name: cuts[0] if cuts else 0.0 for name, cuts in quantile_cuts(train, 2).items()
    }
    return explain_risk(
        scorer.model, _prepare_retained_users(log, scorer.genders, pages), medians
    )


def measure_drift(
    training_log: DataFrame, log: DataFrame, pages: Pages = PAGES
) -> DataFrame:
    """Measure feature drift between the training users and the retained users in ``log``."""
    train, gender_index = _prepare_training_users(training_log, pages)
    return feature_drift(train, _prepare_retained_users(log, gender_index, pages))


def calibrate_models(
    scores: DataFrame, log: DataFrame, output: str, pages: Pages = PAGES
) -> Run:
    """Fit each model's score calibration on the training users and evaluate it on the test users.

    Writes the ``mapping`` used by ``calibrated_scores``, and the ``report``.
    """
    labelled_scores = evaluation.labelled_cases(scores, churn_labels(log, pages))
    labelled_scores = materialize_as_parquet(
        labelled_scores.select("model_name", "user_id", "probability", "label")
    )
    train, _ = split_users(labelled_scores)
    with Output(log.sparkSession, output).new_run() as run:
        run.write(
            "report",
            calibration_report(
                labelled_scores, run.write("mapping", fit_calibration(train))
            ),
        )
    return run


def calibrated_scores(scores: DataFrame, calibration_path: str) -> DataFrame:
    """Add a ``calibrated`` column to new scores using the latest ``calibrate_models`` mapping."""
    return calibrate(
        scores, Output(scores.sparkSession, calibration_path).current().read("mapping")
    )


def upsert_scores(scores: DataFrame, output: str) -> Run:
    """Upsert a batch into the ``scores`` table, keeping the latest valid score per model and user.

    Rows are ranked by latest ``scored_ms``, with ties broken by largest ``score_id``. The result
    thus depends only on the scores, so batches may overlap, repeat or arrive out of order.
    """
    target = Output(scores.sparkSession, output)
    merge_keys = ["model_name", "user_id"]
    valid = evaluation.valid_scores(scores)
    candidates = valid.select(*merge_keys, "score_id", "scored_ms", "probability")
    if previous_run := target.latest():
        candidates = candidates.unionByName(previous_run.read("scores"))
    latest_first = [desc_nulls_last("scored_ms"), desc("score_id")]
    with target.new_run() as run:
        run.write(
            "scores",
            first_per_group(candidates, merge_keys, latest_first, 1).drop("position"),
        )
    return run


def _prepare_training_users(
    log: DataFrame, pages: Pages
) -> tuple[DataFrame, CategoryIndex]:
    users, gender_index = features_and_genders(log, pages)
    train, _ = split_users(fill_undefined(users))
    return materialize_as_parquet(train), gender_index


def _prepare_retained_users(
    log: DataFrame, gender_index: CategoryIndex, pages: Pages
) -> DataFrame:
    users, _ = features_and_genders(log, pages, gender_index)
    return fill_undefined(users).where(col("label") == 0)
