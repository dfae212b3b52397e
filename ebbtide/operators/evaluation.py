"""Evaluation of churn scores against observed labels.

A predictions table has ``label``, ``probability`` and ``prediction`` columns. ``by`` lists the
grouping columns, such as model name or fold; each group is evaluated separately. Rankings are
exact: scores are never binned, and a model's predictions are never shuffled to a single partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    lit,
    log,
    max_by,
    struct,
    try_divide,
    when,
)

from ebbtide.functions.conditions import flag, has_user, is_probability
from ebbtide.operators.ordering import OrderedGroups
from ebbtide.operators.skew import find_hot_keys, join_lookup
from ebbtide.sources.storage import materialize
from ebbtide.sources.tables import create_small_dataframe

THRESHOLD = 0.5
METRICS = (
    "accuracy",
    "weighted_precision",
    "weighted_recall",
    "weighted_f1",
    "churn_precision",
    "churn_recall",
    "churn_f1",
    "auc",
    "log_loss",
)
# Log loss clips the probability of the true label to this lower bound.
_MIN_PROBABILITY = 1e-15


def with_prediction(scored: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Add ``prediction``: 1 where ``probability`` exceeds the threshold, else 0."""
    return scored.withColumn("prediction", flag(col("probability") > threshold))


def valid_scores(scores: DataFrame) -> DataFrame:
    """Return the scores that have a user id and a probability in [0, 1]."""
    return scores.where(has_user() & is_probability(col("probability")))


def labelled_cases(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Join valid scores to ``labels`` and add ``prediction``. Duplicate scores are kept."""
    valid = valid_scores(scores)
    is_hot = find_hot_keys(valid, "user_id")
    if is_hot is not None:
        labels = materialize(labels)
    return with_prediction(join_lookup(valid, labels, "user_id", is_hot))


def confusion_matrix(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count predictions per true label in the non-null columns ``pred_0`` and ``pred_1``."""
    cells = (count_if(col("prediction") == c).alias(f"pred_{c}") for c in (0, 1))
    return predictions.groupBy(*by, "label").agg(*cells)


def classification_metrics(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the confusion matrix (``tn``, ``fp``, ``fn``, ``tp``) and its derived metrics.

    Weighted metrics average both classes by support and are null for empty input. Most users are
    retained, so these overstate performance; ``churn_f1`` covers the churn class only.
    """
    label = col("label")
    prediction = col("prediction")
    cells = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
    counts = predictions.groupBy(*by).agg(
        count("*").alias("n_cases"),
        *(
            count_if((label == a) & (prediction == b)).alias(n)
            for n, (a, b) in cells.items()
        ),
    )
    tn, fp, fn, tp = map(col, cells)

    def weighted_avg(retained_score: Column, churned_score: Column) -> Column:
        return try_divide(
            retained_score * (tn + fp) + churned_score * (tp + fn), "n_cases"
        )

    accuracy = try_divide(tn + tp, "n_cases")
    return counts.withColumns(
        {
            "accuracy": accuracy,
            "weighted_precision": weighted_avg(
                _safe_divide(tn, tn + fn), _safe_divide(tp, tp + fp)
            ),
            "weighted_recall": accuracy,
            "weighted_f1": weighted_avg(_f1(tn, fp + fn), _f1(tp, fp + fn)),
            "churn_f1": _f1(tp, fp + fn),
        }
    )


def roc_auc(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ROC AUC: the probability that a positive outranks a negative, ties counting half.

    Uses a cumulative count of negatives by score to avoid generating all pairs.
    """
    positives = col("positives")
    negatives = col("negatives")
    ascending = OrderedGroups.slice_all(
        _label_counts_by_score(predictions, by), by, ["probability"]
    )
    ranked = ascending.running_totals({"negatives_so_far": negatives}).rows()
    twice_u_stat = positives.cast("decimal(18,0)") * (
        2 * col("negatives_so_far") - negatives
    )
    twice_n_pairs = 2.0 * F.sum(positives) * F.sum(negatives)
    return ranked.groupBy(*by).agg(
        F.sum(positives).alias("n_positive"),
        F.sum(negatives).alias("n_negative"),
        try_divide(F.sum(twice_u_stat).cast("double"), twice_n_pairs).alias("auc"),
    )


def require_known_metrics(metrics: Sequence[str]) -> None:
    """Raise ``ValueError`` for names not in ``METRICS``. Jobs call this early to fail fast."""
    if unknown := [name for name in metrics if name not in METRICS]:
        raise ValueError(f"unknown metrics {unknown}; choose from {', '.join(METRICS)}")


def named_metrics(predictions: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Return a row per metric with its ``score`` (null for empty input) and confusion matrix."""
    require_known_metrics(metrics)
    scores = classification_metrics(predictions).first().asDict()
    n_cases, tn, fp, fn, tp = (
        scores[name] for name in ("n_cases", "tn", "fp", "fn", "tp")
    )
    scores |= {
        "churn_precision": tp / max(tp + fp, 1),
        "churn_recall": tp / max(tp + fn, 1),
    }
    if "auc" in metrics:
        scores["auc"] = roc_auc(predictions).first().auc
    if "log_loss" in metrics:
        churn_prob = col("probability")
        true_label_prob = when(col("label") == 1, churn_prob).otherwise(1 - churn_prob)
        loss = -log(greatest(true_label_prob, lit(_MIN_PROBABILITY)))
        (scores["log_loss"],) = predictions.agg(avg(loss)).first()
    counts = (n_cases, tp + fn, tn, fp, fn, tp)
    return create_small_dataframe(
        predictions.sparkSession,
        [
            (name, scores[name] if n_cases else None, *counts)
            for name in dict.fromkeys(metrics)
        ],
        "metric string, score double, n_users bigint, n_churned bigint, "
        "tn bigint, fp bigint, fn bigint, tp bigint",
    )


def threshold_sweep(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision, recall and F1 using each distinct score as an inclusive threshold.

    ``is_best`` marks the highest F1, breaking ties by the highest threshold.
    """
    scores = _label_counts_by_score(predictions, by).withColumnRenamed(
        "probability", "threshold"
    )
    cumulative = OrderedGroups.slice_all(
        scores, by, [desc("threshold")]
    ).running_totals(
        {"tp": col("positives"), "fp": col("negatives")}, with_group_totals=True
    )
    tp = col("tp")
    fp = col("fp")
    fn = col("total_tp") - col("tp")
    metrics = materialize(
        cumulative.rows().select(
            *by,
            "threshold",
            tp,
            fp,
            fn.alias("fn"),
            _safe_divide(tp, tp + fp).alias("churn_precision"),
            _safe_divide(tp, tp + fn).alias("churn_recall"),
            _f1(tp, fp + fn).alias("churn_f1"),
        )
    )
    key = struct(*by, "threshold")
    best = metrics.groupBy(*by).agg(
        max_by(key, struct("churn_f1", "threshold")).alias("best")
    )
    joined = metrics.join(best.select("best"), key == col("best"), "left")
    return joined.select(*metrics.columns, col("best").isNotNull().alias("is_best"))


def lift_by_decile(
    predictions: DataFrame, by: Sequence[str] = (), tie_breaker: str = "user_id"
) -> DataFrame:
    """Compute predicted churn, actual churn and lift per decile; decile 1 has the highest risk."""
    by_risk_desc = OrderedGroups.slice_all(
        predictions.select(*by, "probability", tie_breaker, "label"),
        by,
        [desc("probability"), tie_breaker],
    )
    ranked = by_risk_desc.running_totals(
        {"cases": lit(1)}, with_group_totals=True
    ).rows()
    decile = expr("CAST(10 * (cases - 1) DIV total_cases + 1 AS INT)")
    deciles = ranked.groupBy(*by, decile.alias("decile")).agg(
        count("*").alias("n_cases"),
        F.sum("label").alias("n_churned"),
        avg("probability").alias("mean_probability"),
        avg("label").alias("churn_rate"),
    )
    group_window = Window.partitionBy(*by)
    total_churned = F.sum("n_churned").over(group_window)
    base_rate = total_churned / F.sum("n_cases").over(group_window)
    cumulative_churned = F.sum("n_churned").over(group_window.orderBy("decile"))
    return deciles.withColumns(
        {
            "lift": try_divide("churn_rate", base_rate),
            "captured_share": try_divide(cumulative_churned, total_churned),
        }
    )


def _label_counts_by_score(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    return predictions.groupBy(*by, "probability").agg(
        count_if(col("label") == 1).alias("positives"),
        count_if(col("label") == 0).alias("negatives"),
    )


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def _f1(n_correct: Column, n_misclassified: Column) -> Column:
    return _safe_divide(2 * n_correct, 2 * n_correct + n_misclassified)
