"""Test tuning, saving, evaluating, backtesting, explaining and calibrating on synthetic users."""

import json
import random
from collections import defaultdict
from datetime import date
from itertools import permutations

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, first

from ebbtide import cli
from ebbtide.functions.clock import HOUR_MS, midnight_ms
from ebbtide.models.backtest import backtest_weekly
from ebbtide.models.calibration import calibrate, fit_calibration
from ebbtide.models.explanation import explain_risk
from ebbtide.models.scorer import ChurnScorer
from ebbtide.operators.sampling import split_users
from ebbtide.queries import evaluation, exports, modelling, updates
from ebbtide.queries.features import (
    USER_FEATURES_SQL,
    USER_SPLIT_SQL,
    WEEKLY_USER_SNAPSHOTS_SQL,
)
from ebbtide.schema import FEATURES
from ebbtide.sources.storage import Output
from ebbtide.sources.tables import read_log, create_small_dataframe, table_path
from tests.samples import CANCEL, ERROR, PLAY, write_tables
from tests.support import (
    assert_same_rows,
    majority_f1,
    collect_rows,
    fetch_sql_rows,
    weighted_f1,
)


@pytest.fixture(scope="module")
def rare_churn_dir(tmp_path_factory):
    """Write a log with 25% churn for users with an error (odd IDs), else 1%; no other signal."""
    rng, log = random.Random(1), []
    for user in range(6000):
        churned = rng.random() < (0.25 if user % 2 else 0.01)
        noise_fields = {
            "ts_ms": rng.randrange(24) * HOUR_MS,
            "gender": rng.choice("FM"),
        }
        for page in [PLAY] + [ERROR] * (user % 2) + [CANCEL] * churned:
            log.append(
                {
                    "event_id": len(log),
                    "user_id": str(user),
                    "page": page,
                    **noise_fields,
                }
            )
    return write_tables(tmp_path_factory.mktemp("rare"), {"activity_log": log})


def test_rare_churn_predictor_has_highest_importance(spark, rare_churn_dir):
    importances = modelling.feature_importances(spark, rare_churn_dir)
    top_row = importances.where("importance_rank = 1").first()
    assert top_row.feature == "n_errors" and top_row.importance > 0.8


@pytest.mark.parametrize("query", [modelling.train_random_forest, updates.score_users])
def test_forest_recovers_group_rates_when_churn_is_rare(spark, rare_churn_dir, query):
    risks = (
        query(spark, rare_churn_dir)
        .groupBy(expr("int(user_id) % 2"))
        .avg("probability")
    )
    assert dict(collect_rows(risks)) == pytest.approx({0: 0.01, 1: 0.25}, abs=0.05)


def test_saved_best_model_reproduces_reported_test_metrics(spark, medium_dir, tmp_path):
    grids = json.dumps({"random_forest": {"max_bins": [8, 2], "max_depth": [0, 3]}})
    cli.main(
        [
            "tune",
            table_path(medium_dir, "activity_log"),
            str(tmp_path),
            "--grids",
            grids,
        ]
    )
    run = Output(spark, str(tmp_path)).current()
    best, *others = run.read("candidates").orderBy(desc("is_best")).collect()
    assert (
        len({row.settings for row in others}) == 3 and '"max_depth": 3' in best.settings
    )
    assert all(
        row.cv_f1 <= best.cv_f1 and not row.is_best and row.tp is None for row in others
    )
    _, test = split_users(ChurnScorer.load(run).score(read_log(spark, medium_dir)))
    pairs = collect_rows(test.select("label", "prediction"))
    assert (best.n_test, best.tp) == (len(pairs), pairs.count((1, 1)))
    assert best.test_f1 == pytest.approx(weighted_f1(pairs))


def test_tuning_selects_first_candidate_on_empty_input(spark, empty_dir):
    candidates = modelling.tune_and_save_model(spark, empty_dir)
    forests = [
        ("random_forest", None, bins, depth, False)
        for bins in (16, 32)
        for depth in (5, 8)
    ]
    assert_same_rows(
        candidates.select(*candidates.columns[:4], "is_best"),
        [
            ("logistic", 0.0, None, None, True),
            ("logistic", 0.1, None, None, False),
            *forests,
        ],
    )


def test_saved_model_generalizes_to_another_site(spark, large_dir):
    rows = {
        row.metric: row
        for row in exports.evaluate_saved_model(spark, large_dir).collect()
    }
    users = fetch_sql_rows(
        large_dir, f"SELECT label FROM ({exports.EXPORT_USER_TABLE_SQL})"
    )
    labels = [label for (label,) in users]
    assert len(rows) == 7 and rows["auc"][2:4] == (len(labels), sum(labels))
    assert rows["weighted_f1"].score > majority_f1(labels) and rows["auc"].score > 0.7


def test_weekly_forecasts_beat_chance_without_temporal_leakage(spark, large_dir):
    forecasts = modelling.backtest_weekly_churn(spark, large_dir).collect()
    expected_sql = f"""
        SELECT user_id, week_start, cancels_next_week, rank() OVER (ORDER BY week_start) - 1
        FROM ({WEEKLY_USER_SNAPSHOTS_SQL}) s
        WHERE NOT EXISTS (FROM activity_log c WHERE c.user_id = s.user_id AND page = '{CANCEL}'
                          AND epoch_ms(ts_ms) < week_start + 7)
        QUALIFY week_start BETWEEN '2024-01-08' AND '2024-02-19'"""
    assert_same_rows(
        [row[:4] for row in forecasts], fetch_sql_rows(large_dir, expected_sql)
    )
    assert (
        np.mean(list({row.week_start: row.week_auc for row in forecasts}.values()))
        > 0.6
    )

    week = date(2024, 1, 22)
    truncated = read_log(spark, large_dir).where(
        col("ts_ms") < midnight_ms(date(2024, 1, 29))
    )
    assert_same_rows(
        backtest_weekly(truncated, week, week).select("user_id", "probability"),
        [(row.user_id, row.probability) for row in forecasts if row.week_start == week],
    )


def test_contributions_match_exact_shapley_values(spark):
    def score(a, b, c, d):
        return (a * b * c + a) / 100

    formula = "SELECT *, (a * b * c + a) / 100 AS probability FROM __THIS__"
    baseline = dict(a=1.0, b=2.0, c=1.0, d=0.0)
    instance = dict(a=3.0, b=1.0, c=5.0, d=9.0)
    expected = defaultdict(float)
    for order in permutations(instance):
        inputs = dict(baseline)
        for name in order:
            previous_score = score(**inputs)
            inputs[name] = instance[name]
            expected[name] += (score(**inputs) - previous_score) / 24
    users = spark.createDataFrame(
        [{"user_id": "u", **instance}, {"user_id": "median", **baseline}]
    )
    reasons = explain_risk(
        PipelineModel([SQLTransformer(statement=formula)]), users, baseline
    )
    assert_same_rows(
        reasons.select("user_id", "feature", "contribution", "reason_rank"),
        [("u", name, expected[name], rank) for rank, name in enumerate("cadb", 1)]
        + [("median", name, 0.0, rank) for rank, name in enumerate("abcd", 1)],
    )


def test_contributions_and_baseline_sum_to_stored_scores(spark, medium_dir):
    reasons = updates.explain_user_risk(spark, medium_dir).cache()
    total = F.sum("contribution") + first("baseline_probability")
    scores = updates.score_users(spark, medium_dir).select(
        "user_id", "probability", "probability"
    )
    assert_same_rows(
        reasons.groupBy("user_id").agg(first("probability"), total), scores
    )
    medians = ", ".join(f"quantile_disc({name}::DOUBLE, 0.5)" for name in FEATURES)
    train = (
        f"({USER_FEATURES_SQL}) NATURAL JOIN ({USER_SPLIT_SQL}) WHERE split = 'train'"
    )
    expected = list(
        zip(FEATURES, *fetch_sql_rows(medium_dir, f"SELECT {medians} FROM {train}"))
    )
    assert_same_rows(reasons.select("feature", "baseline_value").distinct(), expected)
    reasons.unpersist()


def reference_isotonic_regression(samples):
    """Return the distinct scores and their isotonic fit, computed with the max-min formula."""
    scores, indices = np.unique([score for score, _ in samples], return_inverse=True)
    counts = np.cumsum([0, *np.bincount(indices)])
    sums = np.cumsum([0, *np.bincount(indices, [label for _, label in samples])])
    means = (sums[1:] - sums[:-1, None]) / np.maximum(counts[1:] - counts[:-1, None], 1)
    return scores, [means[: n + 1, n:].min(axis=1).max() for n in range(len(scores))]


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir", "empty_dir"])
def test_calibration_matches_reference_isotonic_regression(
    spark, request, as_if_large, tables
):
    data_dir = request.getfixturevalue(tables)
    by_model = defaultdict(lambda: defaultdict(list))
    samples_sql = f"""SELECT model_name, split, probability, label
        FROM risk_scores JOIN ({USER_SPLIT_SQL}) USING (user_id)
        WHERE probability BETWEEN 0 AND 1 AND NOT isnan(probability)"""
    for model, split, *sample in fetch_sql_rows(data_dir, samples_sql):
        by_model[model][split].append(sample)
    expected = []
    for model, splits in by_model.items():
        train, test = (
            [score for score, _ in splits[split]] for split in ("train", "test")
        )
        fit = reference_isotonic_regression(splits["train"]) if train else None
        calibrated = {
            score: fit and float(np.interp(score, *fit)) for score in train + test
        }
        brier_before = (
            np.mean([(s - y) ** 2 for s, y in splits["test"]]) if test else None
        )
        brier_after = (
            np.mean([(calibrated[s] - y) ** 2 for s, y in splits["test"]])
            if test and fit
            else None
        )
        for s in calibrated:
            expected.append(
                (
                    model,
                    s,
                    train.count(s),
                    test.count(s),
                    calibrated[s],
                    brier_before,
                    brier_after,
                )
            )
    assert_same_rows(evaluation.calibrate_scores(spark, data_dir), expected)


def test_new_scores_are_calibrated_without_labels(spark):
    schema = "model_name string, probability double"
    samples = [("m", 0.2, 1), ("m", 0.4, 0), ("m", 0.8, 1)]
    mapping = fit_calibration(
        create_small_dataframe(spark, samples, f"{schema}, label int")
    )
    calibrated = {
        0.0: 0.5,
        0.3: 0.5,
        0.7: 0.875,
        1.0: 1.0,
        1.5: None,
        -1.0: None,
        None: None,
    }
    expected = [*(("m", *pair) for pair in calibrated.items()), ("unknown", 0.5, None)]
    assert_same_rows(
        calibrate(create_small_dataframe(spark, expected, schema), mapping), expected
    )


@pytest.mark.parametrize(
    "query", [modelling.backtest_weekly_churn, updates.explain_user_risk]
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
