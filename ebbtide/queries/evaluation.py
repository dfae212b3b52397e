"""Queries that evaluate stored model scores against churn labels from the activity log."""

from pyspark.sql import DataFrame, SparkSession

from ebbtide.operators import evaluation
from ebbtide.operators.users import churn_labels
from ebbtide.plans.scoring import calibrate_models
from ebbtide.queries.features import CHURN_LABELS_SQL
from ebbtide.sources.storage import new_work_folder
from ebbtide.sources.tables import RISK_SCORES, read_log, read_table

_PER_MODEL = ["model_name"]


def _load_labelled_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = churn_labels(read_log(spark, data_dir))
    return evaluation.labelled_cases(read_table(spark, data_dir, RISK_SCORES), labels)


CASES_SQL = f"""
SELECT model_name, score_id, probability, label, if(probability > 0.5, 1, 0) AS prediction
FROM risk_scores JOIN ({CHURN_LABELS_SQL}) USING (user_id)
WHERE probability BETWEEN 0 AND 1 AND NOT isnan(probability)
"""


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy, weighted precision, recall and F1, and churn-class F1."""
    metrics = evaluation.classification_metrics(
        _load_labelled_cases(spark, data_dir), _PER_MODEL
    )
    return metrics.drop("tn", "fp", "fn", "tp")


CLASSIFICATION_METRICS_SQL = f"""
WITH classes AS (
    SELECT model_name, class, count(*) FILTER (label = class) AS n,
           count(*) FILTER (label = class AND prediction = class) AS hits,
           coalesce(hits / nullif(count(*) FILTER (prediction = class), 0), 0) AS p,
           coalesce(hits / nullif(n, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1
    FROM (SELECT *, unnest([0, 1]) AS class FROM ({CASES_SQL})) GROUP BY model_name, class)
SELECT model_name, sum(n)::BIGINT AS n_cases, sum(hits) / sum(n) AS accuracy,
       sum(p * n) / sum(n) AS weighted_precision, sum(r * n) / sum(n) AS weighted_recall,
       sum(f1 * n) / sum(n) AS weighted_f1, max(f1) FILTER (class = 1) AS churn_f1
FROM classes GROUP BY model_name
"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's predictions by true label and predicted class."""
    return evaluation.confusion_matrix(
        _load_labelled_cases(spark, data_dir), _PER_MODEL
    )


CONFUSION_MATRIX_SQL = f"""
SELECT model_name, label, count(*) FILTER (prediction = 0) AS pred_0,
       count(*) FILTER (prediction = 1) AS pred_1
FROM ({CASES_SQL}) GROUP BY model_name, label
"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve for each model."""
    return evaluation.roc_auc(_load_labelled_cases(spark, data_dir), _PER_MODEL)


ROC_AUC_SQL = f"""
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name ORDER BY probability)
              + (count(*) OVER (PARTITION BY model_name, probability) - 1) / 2 AS mid_rank
    FROM ({CASES_SQL}))
SELECT model_name, count(*) FILTER (label = 1) AS n_positive,
       count(*) FILTER (label = 0) AS n_negative,
       (sum(mid_rank * label) - n_positive * (n_positive + 1) / 2)
           / nullif(n_positive * n_negative, 0) AS auc
FROM ranked GROUP BY model_name
"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall and F1 at every distinct score threshold."""
    return evaluation.threshold_sweep(_load_labelled_cases(spark, data_dir), _PER_MODEL)


THRESHOLD_SWEEP_SQL = f"""
WITH cuts AS (
    SELECT DISTINCT model_name, probability AS threshold,
           count(*) FILTER (label = 1) OVER flagged AS tp,
           count(*) FILTER (label = 0) OVER flagged AS fp,
           count(*) FILTER (label = 1) OVER (PARTITION BY model_name) - tp AS fn
    FROM ({CASES_SQL}) WINDOW flagged AS (PARTITION BY model_name ORDER BY probability DESC))
SELECT *, tp / (tp + fp) AS churn_precision, coalesce(tp / nullif(tp + fn, 0), 0) AS churn_recall,
       2 * tp / (2 * tp + fp + fn) AS churn_f1,
       row_number() OVER (PARTITION BY model_name ORDER BY churn_f1 DESC, threshold DESC) = 1
           AS is_best
FROM cuts
"""


def lift_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute predicted churn, observed churn and lift by score decile for each model."""
    return evaluation.lift_by_decile(
        _load_labelled_cases(spark, data_dir), _PER_MODEL, "score_id"
    )


LIFT_BY_DECILE_SQL = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (model ORDER BY probability DESC, score_id) - 1 AS i,
           count(*) OVER model AS n, nullif(sum(label) OVER model, 0) AS churned
    FROM ({CASES_SQL}) WINDOW model AS (PARTITION BY model_name))
SELECT model_name, (10 * i // n + 1)::INT AS decile, count(*) AS n_cases,
       sum(label)::BIGINT AS n_churned, avg(probability) AS mean_probability,
       avg(label) AS churn_rate, avg(label) / (churned / n) AS lift,
       sum(sum(label)) OVER (PARTITION BY model_name ORDER BY min(i)) / churned AS captured_share
FROM ranked GROUP BY model_name, decile, n, churned
"""


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each model's scores to churn probabilities and report test-set improvement."""
    scores = read_table(spark, data_dir, RISK_SCORES)
    log = read_log(spark, data_dir)
    return calibrate_models(scores, log, new_work_folder(spark, "calibration")).read(
        "report"
    )
