"""Classifier training, evaluation on held-out users, and model selection."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.classification import Classifier
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import desc

from ebbtide.concurrency import run_concurrently
from ebbtide.models.fitting import fit_model, predict, prepare_splits
from ebbtide.models.validation import FOLDS, cross_validate
from ebbtide.operators.evaluation import classification_metrics
from ebbtide.operators.ordering import number_rows
from ebbtide.operators.sampling import TRAIN_VALIDATION_TEST
from ebbtide.schema import FEATURES
from ebbtide.sources.tables import create_small_dataframe

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainedModel:
    """A fitted model with its cross-validated F1, test predictions and test metrics."""

    model: PipelineModel
    cv_f1: float | None
    predictions: DataFrame
    metrics: Row


def train_and_test(
    train: DataFrame,
    test: DataFrame,
    classifier: Classifier,
    folds: int | None = FOLDS,
    features: Sequence[str] = FEATURES,
) -> TrainedModel:
    """Cross-validate and fit a classifier on ``train``, then evaluate it on ``test``.

    Both sets should come from ``prepare_splits``. Cross-validation is skipped if ``folds`` is None.
    The F1 scores and the confusion matrix are also logged.
    """

    def compute_cv_f1() -> float | None:
        return (
            cross_validate(train, classifier, folds, features).mean_f1
            if folds
            else None
        )

    refit = partial(fit_model, train, classifier, features)
    cv_f1, model = run_concurrently(train.sparkSession, [compute_cv_f1, refit])
    predictions = predict(model, test).select(
        "user_id", "label", "probability", "prediction"
    )
    metrics = classification_metrics(predictions).first()
    logger.info(
        "%s: cross-validated F1 %s; test %s", classifier, cv_f1, metrics.asDict()
    )
    return TrainedModel(model, cv_f1, predictions, metrics)


def train_all(
    train: DataFrame,
    test: DataFrame,
    classifiers: Mapping[str, Classifier],
    folds: int | None = FOLDS,
    features: Sequence[str] = FEATURES,
) -> dict[str, TrainedModel]:
    """Train and test all classifiers concurrently; sort by descending test F1, then by name."""
    jobs = [
        partial(train_and_test, train, test, c, folds, features)
        for c in classifiers.values()
    ]
    trained = dict(zip(classifiers, run_concurrently(train.sparkSession, jobs)))
    ranking = sorted(
        trained, key=lambda name: (-(trained[name].metrics.weighted_f1 or 0.0), name)
    )
    return {name: trained[name] for name in ranking}


def compare_models(
    users: DataFrame,
    classifiers: Mapping[str, Classifier],
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Rank classifiers by test F1 and evaluate the best one on a separate validation set.

    Selection bias inflates the best model's test score, but not its validation score.
    """
    train, validation, test = prepare_splits(users, TRAIN_VALIDATION_TEST)
    ranked = train_all(train, test, classifiers, None, features)
    best = next(iter(ranked.values()))
    val_metrics = classification_metrics(predict(best.model, validation)).first()
    sizes = (train.count(), val_metrics.n_cases, best.metrics.n_cases)
    rows = [
        (
            name,
            *sizes,
            t.metrics.weighted_f1,
            rank,
            val_metrics.weighted_f1 if rank == 1 else None,
        )
        for rank, (name, t) in enumerate(ranked.items(), start=1)
    ]
    return create_small_dataframe(
        users.sparkSession,
        rows,
        "model string, n_train bigint, n_validation bigint, n_test bigint, test_f1 double, "
        "model_rank int, validation_f1 double",
    )


def rank_by_risk(scored: DataFrame) -> DataFrame:
    """Add a 1-based ``risk_rank`` by descending probability, breaking ties by user id."""
    return number_rows(scored, [], [desc("probability"), "user_id"], "risk_rank")
