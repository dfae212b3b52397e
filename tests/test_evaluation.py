import random

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import col, expr

from ebbtide.operators import evaluation
from ebbtide.sources.tables import create_small_dataframe
from tests.support import assert_same_rows, collect_rows


def cases(spark, rows):
    return evaluation.with_prediction(
        create_small_dataframe(spark, rows, "label int, probability double")
    )


def test_weighted_f1_differs_from_churn_f1(spark):
    predictions_df = cases(
        spark, [(0, 0.1)] * 6 + [(0, 0.9)] + [(1, 0.1)] * 2 + [(1, 0.9)]
    )
    metrics = evaluation.classification_metrics(predictions_df).first()
    assert (metrics.n_cases, metrics.tn, metrics.fp, metrics.fn, metrics.tp) == (
        10,
        6,
        1,
        2,
        1,
    )
    assert metrics.accuracy == metrics.weighted_recall == pytest.approx(0.7)
    assert metrics.weighted_precision == pytest.approx(0.675)
    assert (metrics.weighted_f1, metrics.churn_f1) == pytest.approx((0.68, 0.4))


def test_metrics_match_spark_ml(spark):
    rng = random.Random(2)
    rows = [(int(rng.random() < 0.3), rng.random()) for _ in range(200)]
    predictions_df = cases(spark, [*rows, (1, 0.0)])
    spark_ml_df = predictions_df.select(
        "label",
        col("prediction").cast("double"),
        array_to_vector(expr("array(1 - probability, probability)")).alias(
            "probability"
        ),
    )
    metric_names = {
        "weighted_f1": "f1",
        "weighted_precision": "weightedPrecision",
        "churn_precision": "precisionByLabel",
        "churn_recall": "recallByLabel",
        "log_loss": "logLoss",
    }
    expected = [
        (
            metric,
            MulticlassClassificationEvaluator(
                metricName=spark_ml_name, metricLabel=1
            ).evaluate(spark_ml_df),
        )
        for metric, spark_ml_name in metric_names.items()
    ]
    assert_same_rows(
        evaluation.named_metrics(predictions_df, list(metric_names))["metric", "score"],
        expected,
    )
    with pytest.raises(ValueError, match="unknown metrics .'f2'."):
        evaluation.named_metrics(predictions_df, ["auc", "f2"])


def test_metrics_are_null_for_empty_input(spark):
    metrics = evaluation.classification_metrics(cases(spark, [])).first()
    assert (metrics.n_cases, metrics.weighted_f1) == (0, None)
    named_metrics_df = evaluation.named_metrics(cases(spark, []), evaluation.METRICS)
    assert collect_rows(named_metrics_df.select("score", "n_users").distinct()) == [
        (None, 0)
    ]


def test_confusion_matrix_includes_never_predicted_class(spark):
    matrix = evaluation.confusion_matrix(cases(spark, [(0, 0.5), (1, 0.5), (1, 0.0)]))
    assert_same_rows(matrix, [(0, 1, 0), (1, 2, 0)])


def test_auc_equals_fraction_of_concordant_pairs(spark, as_if_large):
    rng = random.Random(5)
    rows = [(rng.randrange(2), rng.randrange(30) / 30) for _ in range(300)]
    pair_scores = [
        (p > q) + (p == q) / 2 for a, p in rows if a == 1 for b, q in rows if b == 0
    ]
    auc = evaluation.roc_auc(cases(spark, rows)).first().auc
    assert auc == pytest.approx(sum(pair_scores) / len(pair_scores))


def test_auc_with_tied_scores_or_single_class(spark):
    assert collect_rows(evaluation.roc_auc(cases(spark, [(0, 0.0), (1, -0.0)]))) == [
        (1, 1, 0.5)
    ]
    assert collect_rows(evaluation.roc_auc(cases(spark, [(1, 0.2), (1, 0.3)]))) == [
        (2, 0, None)
    ]


def test_threshold_sweep_breaks_ties_by_highest_threshold(spark, as_if_large):
    sweep = evaluation.threshold_sweep(
        cases(spark, [(1, 0.9), (0, 0.8), (0, 0.7), (1, 0.6)])
    )
    assert_same_rows(
        sweep.select("threshold", "churn_f1", "is_best"),
        [(0.9, 2 / 3, True), (0.8, 0.5, False), (0.7, 0.4, False), (0.6, 2 / 3, False)],
    )
