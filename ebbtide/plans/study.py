"""End-to-end churn study: train and evaluate models on an event log and write the reports."""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.ml.classification import Classifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from ebbtide.concurrency import run_concurrently
from ebbtide.models.classifiers import random_forest, study_classifiers
from ebbtide.models.explanation import feature_importances
from ebbtide.models.fitting import prepare_splits
from ebbtide.models.training import TrainedModel, train_all, train_and_test
from ebbtide.models.validation import FOLDS
from ebbtide.operators.cleaning import drop_anonymous
from ebbtide.operators.cohorts import cohort_means
from ebbtide.operators.features import fill_undefined, user_features
from ebbtide.operators.profiling import audit, missing_value_counts, numeric_summary
from ebbtide.plans.preparation import store_export
from ebbtide.schema import PAGES, Pages
from ebbtide.sources.storage import Output, Run
from ebbtide.sources.tables import create_small_dataframe

_RESULTS_SCHEMA = (
    "n_test bigint, n_test_churned bigint, cv_f1 double, "
    "tn bigint, fp bigint, fn bigint, tp bigint, test_f1 double"
)


def run_study(
    spark: SparkSession, source: str, output: str, pages: Pages = PAGES
) -> Run:
    """Profile and clean an export, compare its cohorts, and select the best of three classifiers.

    The main output is ``models``. Also writes the loaded log, ``users`` (before imputation),
    ``audit``, ``numeric_summary``, ``missing_values``, ``cohort_means`` and ``importances``.
    """
    with Output(spark, output).new_run() as run:
        log = store_export(run, source)
        users = run.write("users", user_features(log, pages, fill=False))

        def select_best_model() -> None:
            train, test = prepare_splits(fill_undefined(users))
            ranked_models = train_all(train, test, study_classifiers())
            run.write("models", _build_model_report(train, ranked_models))
            run.write(
                "importances",
                feature_importances(spark, ranked_models["random_forest"].model),
            )

        reports = {
            "audit": audit(log, "raw").unionByName(audit(drop_anonymous(log), "clean")),
            "numeric_summary": numeric_summary(log),
            "missing_values": missing_value_counts(log),
            "cohort_means": cohort_means(users),
        }
        write_tasks = [
            partial(run.write, name, report) for name, report in reports.items()
        ]
        run_concurrently(spark, [select_best_model, *write_tasks])
    return run


def run_forest(
    spark: SparkSession, source: str, output: str, pages: Pages = PAGES
) -> Run:
    """Cross-validate and test only the random forest, a cheaper option for a full-size export.

    The main output is ``confusion``. Also writes the loaded log and ``missing_values``.
    """
    with Output(spark, output).new_run() as run:
        log = store_export(run, source)

        def evaluate_forest() -> None:
            train, test = prepare_splits(user_features(log, pages))
            forest = train_and_test(train, test, random_forest())
            run.write("confusion", _build_confusion_report(train, forest))

        write_missing_values = partial(
            run.write, "missing_values", missing_value_counts(log)
        )
        run_concurrently(spark, [evaluate_forest, write_missing_values])
    return run


def assess_classifier(
    log: DataFrame,
    classifier: Classifier,
    output: str,
    label_page: str | None = None,
    folds: int | None = FOLDS,
    pages: Pages = PAGES,
) -> Run:
    """Cross-validate, fit and test one classifier on a typed log.

    Label 1 means a visit to ``label_page``, by default the cancellation page. Writes the test set
    ``predictions``, and ``metrics``: the cross-validated F1, the test F1 and the confusion matrix.
    """
    users = user_features(log, replace(pages, cancel=label_page or pages.cancel))
    trained = train_and_test(*prepare_splits(users), classifier, folds)
    with Output(log.sparkSession, output).new_run() as run:
        run.write("predictions", trained.predictions)
        run.write(
            "metrics",
            create_small_dataframe(
                run.spark, [_build_result_row(trained)], _RESULTS_SCHEMA
            ),
        )
    return run


def _build_result_row(trained: TrainedModel) -> tuple:
    metrics = trained.metrics
    confusion_counts = (metrics.tn, metrics.fp, metrics.fn, metrics.tp)
    return (
        metrics.n_cases,
        metrics.tp + metrics.fn,
        trained.cv_f1,
        *confusion_counts,
        metrics.weighted_f1,
    )


def _build_model_report(
    train: DataFrame, ranked_models: Mapping[str, TrainedModel]
) -> DataFrame:
    n_train = train.count()
    best_name = next(iter(ranked_models))
    return create_small_dataframe(
        train.sparkSession,
        [
            (name, n_train, *_build_result_row(trained), name == best_name)
            for name, trained in ranked_models.items()
        ],
        f"model string, n_train bigint, {_RESULTS_SCHEMA}, is_best boolean",
    )


def _build_confusion_report(train: DataFrame, trained: TrainedModel) -> DataFrame:
    n_train = train.agg(*(count_if(col("label") == label) for label in (0, 1))).first()
    metrics = trained.metrics
    confusion_matrix = [(metrics.tn, metrics.fp), (metrics.fn, metrics.tp)]
    return create_small_dataframe(
        train.sparkSession,
        [
            (label, n_train[label], sum(counts), *counts, metrics.weighted_f1)
            for label, counts in enumerate(confusion_matrix)
        ],
        "label int, n_train bigint, n_test bigint, pred_0 bigint, pred_1 bigint, test_f1 double",
    )
