"""Cross-validation and hyperparameter tuning on weighted F1.

Unlike Spark's ``CrossValidator``, this fits the folds concurrently, keeps every user's out-of-fold
prediction, and supports empty and single-class folds.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import product
from statistics import fmean

from pyspark.ml import PipelineModel
from pyspark.ml.classification import Classifier
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit

from ebbtide.concurrency import run_concurrently
from ebbtide.models.classifiers import logistic, random_forest
from ebbtide.models.fitting import fit_model, predict
from ebbtide.operators.evaluation import classification_metrics
from ebbtide.operators.sampling import with_fold
from ebbtide.schema import FEATURES
from ebbtide.sources.tables import create_small_dataframe

FOLDS = 3


@dataclass(frozen=True)
class CrossValidationResult:
    """Out-of-fold predictions for all training users, and each fold's F1 (None if empty)."""

    held_out: DataFrame
    fold_f1: list[float | None]

    @property
    def mean_f1(self) -> float | None:
        """The mean F1 over non-empty folds."""
        scores = [score for score in self.fold_f1 if score is not None]
        return fmean(scores) if scores else None

    def report(self) -> DataFrame:
        """Return the out-of-fold predictions, each with the F1 of its fold."""
        fold_f1 = get(lit(self.fold_f1).cast("array<double>"), "fold").alias("fold_f1")
        columns = ("user_id", "label", "fold", "probability", "prediction")
        return self.held_out.select(*columns, fold_f1)


def cross_validate(
    train: DataFrame,
    classifier: Classifier,
    folds: int = FOLDS,
    features: Sequence[str] = FEATURES,
) -> CrossValidationResult:
    """Score each fold with a pipeline, including scaling, fitted on the remaining folds."""
    users = with_fold(train, folds)

    def predict_fold(fold: int) -> DataFrame:
        model = fit_model(users.where(col("fold") != fold), classifier, features)
        return predict(model, users.where(col("fold") == fold))

    predictions = run_concurrently(
        train.sparkSession, [partial(predict_fold, n) for n in range(folds)]
    )
    held_out = reduce(DataFrame.unionByName, predictions)
    metrics = classification_metrics(held_out, ["fold"]).collect()
    f1_by_fold = {row.fold: row.weighted_f1 for row in metrics}
    return CrossValidationResult(
        held_out, [f1_by_fold.get(fold) for fold in range(folds)]
    )


@dataclass(frozen=True)
class Grid:
    """Candidate hyperparameter values for a model, passed to ``build`` as keyword arguments."""

    model: str
    build: Callable[..., Classifier]
    values: Mapping[str, Sequence]

    def combinations(self) -> list[dict]:
        """Return the Cartesian product of the parameter values, in ascending order."""
        combos = product(*map(sorted, self.values.values()))
        return [dict(zip(self.values, combo)) for combo in combos]


@dataclass(frozen=True)
class Trial:
    """One hyperparameter combination and its cross-validated F1."""

    model: str
    settings: dict
    classifier: Classifier
    cv_f1: float | None


_LOGISTIC_GRID = Grid("logistic", logistic, {"l2_penalty": (0.0, 0.1)})
NARROW_GRIDS = (
    _LOGISTIC_GRID,
    Grid("random_forest", random_forest, {"max_bins": (16, 32)}),
)
WIDE_GRIDS = (
    _LOGISTIC_GRID,
    Grid("random_forest", random_forest, {"max_bins": (16, 32), "max_depth": (5, 8)}),
)


def evaluate_grids(
    train: DataFrame,
    grids: Sequence[Grid],
    folds: int = FOLDS,
    features: Sequence[str] = FEATURES,
) -> list[Trial]:
    """Cross-validate all parameter combinations on the same folds.

    Trials are sorted by descending F1, then by model name, then by parameter values.
    """

    def run_trial(grid: Grid, params: dict) -> Trial:
        classifier = grid.build(**params)
        cv_f1 = cross_validate(train, classifier, folds, features).mean_f1
        return Trial(grid.model, params, classifier, cv_f1)

    jobs = [
        partial(run_trial, grid, params)
        for grid in grids
        for params in grid.combinations()
    ]
    trials = run_concurrently(train.sparkSession, jobs)
    return sorted(trials, key=lambda trial: (-(trial.cv_f1 or 0.0), trial.model))


@dataclass(frozen=True)
class GridSearchResult:
    """A report with one row per trial and parameter, and each model's refitted best candidate."""

    report: DataFrame
    best_models: dict[str, PipelineModel]


def grid_search(
    train: DataFrame,
    grids: Sequence[Grid] = NARROW_GRIDS,
    folds: int = FOLDS,
    features: Sequence[str] = FEATURES,
) -> GridSearchResult:
    """Find each model's best numeric hyperparameters and refit on the full training set."""
    spark, n_train = train.sparkSession, train.count()
    trials = evaluate_grids(train, grids, folds, features)
    best = {trial.model: trial for trial in reversed(trials)}
    refit_jobs = [
        partial(fit_model, train, trial.classifier, features) for trial in best.values()
    ]
    rows = [
        (
            trial.model,
            name,
            float(value),
            n_train,
            trial.cv_f1,
            trial is best[trial.model],
        )
        for trial in trials
        for name, value in trial.settings.items()
    ]
    report = create_small_dataframe(
        spark,
        sorted(rows, key=lambda row: row[:3]),
        "model string, parameter string, setting double, n_train bigint, cv_f1 double, "
        "is_best boolean",
    )
    return GridSearchResult(
        report, dict(zip(best, run_concurrently(spark, refit_jobs)))
    )
