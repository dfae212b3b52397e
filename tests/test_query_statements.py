"""Check that every query expressible in SQL matches its reference SQL statement."""

import pytest

from ebbtide.queries import (
    cleaning,
    cohorts,
    evaluation,
    exports,
    features,
    journeys,
    profiling,
    streams,
    trends,
    updates,
)
from tests.support import assert_same_rows, physical_plan, run_sql

STATEMENTS = [
    (exports.load_json_log, exports.EXPORT_EVENTS_SQL),
    (exports.json_to_user_table, exports.EXPORT_USER_TABLE_SQL),
    (exports.stream_json_ingest, exports.EXPORT_DAILY_VOLUME_SQL),
    (profiling.preview_log, profiling.PREVIEW_LOG_SQL),
    (profiling.numeric_summary, profiling.NUMERIC_SUMMARY_SQL),
    (profiling.distinct_values, profiling.DISTINCT_VALUES_SQL),
    (profiling.missing_value_counts, profiling.MISSING_VALUE_COUNTS_SQL),
    (profiling.anonymous_pages, profiling.ANONYMOUS_PAGES_SQL),
    (profiling.numeric_totals, profiling.NUMERIC_TOTALS_SQL),
    (profiling.category_cube, profiling.CATEGORY_CUBE_SQL),
    (cleaning.audit_and_clean_log, cleaning.LOG_AUDIT_SQL),
    (cleaning.recover_missing_user_ids, cleaning.RECOVERED_USER_IDS_SQL),
    (cleaning.validate_log, cleaning.INVALID_EVENTS_SQL),
    (cleaning.anonymous_events, cleaning.ANONYMOUS_EVENTS_SQL),
    (cleaning.drop_incomplete, cleaning.COMPLETE_EVENTS_SQL),
    (cleaning.flag_churn_events, cleaning.CHURN_FLAGS_SQL),
    (cleaning.flag_downgrade_events, cleaning.DOWNGRADE_FLAGS_SQL),
    (cleaning.flag_with_custom_rule, cleaning.RULE_FLAGS_SQL),
    (cleaning.flagged_events, cleaning.LOSS_SIGNALS_SQL),
    (features.user_features, features.USER_FEATURES_SQL),
    (features.user_churn_labels, features.CHURN_LABEL_REPORT_SQL),
    (features.user_activity_span, features.ACTIVITY_SPAN_SQL),
    (features.session_summary, features.SESSION_SUMMARY_SQL),
    (features.user_page_counts, features.USER_PAGE_COUNTS_SQL),
    (features.features_at_cutoff, features.FEATURES_AT_CUTOFF_SQL),
    (features.weekly_user_snapshots, features.WEEKLY_USER_SNAPSHOTS_SQL),
    (features.index_categories, features.CATEGORY_INDEX_SQL),
    (features.one_hot_gender, features.GENDER_INDICATORS_SQL),
    (features.split_users, features.USER_SPLIT_SQL),
    (features.scale_features, features.SCALED_FEATURES_SQL),
    (journeys.user_timelines, journeys.USER_TIMELINES_SQL),
    (journeys.look_up_accounts, journeys.ACCOUNT_HISTORIES_SQL),
    (journeys.cancellation_periods, journeys.CANCELLATION_PERIODS_SQL),
    (journeys.avg_plays_per_period, journeys.AVG_PLAYS_PER_PERIOD_SQL),
    (journeys.periods_on_other_log, journeys.VIEWS_BETWEEN_PURCHASES_SQL),
    (journeys.events_before_cancellation, journeys.EVENTS_BEFORE_CANCELLATION_SQL),
    (journeys.level_history, journeys.LEVEL_HISTORY_SQL),
    (journeys.page_transitions, journeys.PAGE_TRANSITIONS_SQL),
    (cohorts.cohort_means, cohorts.COHORT_MEANS_SQL),
    (cohorts.feature_correlations, cohorts.FEATURE_CORRELATIONS_SQL),
    (cohorts.action_rates_by_cohort, cohorts.ACTION_RATES_SQL),
    (cohorts.downgrade_vs_churn, cohorts.DOWNGRADE_VS_CHURN_SQL),
    (cohorts.churn_by_attribute, cohorts.CHURN_BY_ATTRIBUTE_SQL),
    (cohorts.top_artists_by_cohort, cohorts.TOP_ARTISTS_SQL),
    (trends.plays_by_hour, trends.PLAYS_BY_HOUR_SQL),
    (trends.daily_activity, trends.DAILY_ACTIVITY_SQL),
    (trends.weekly_retention, trends.WEEKLY_RETENTION_SQL),
    (trends.survival_curve, trends.SURVIVAL_CURVE_SQL),
    (evaluation.classification_metrics, evaluation.CLASSIFICATION_METRICS_SQL),
    (evaluation.confusion_matrix, evaluation.CONFUSION_MATRIX_SQL),
    (evaluation.roc_auc, evaluation.ROC_AUC_SQL),
    (evaluation.threshold_sweep, evaluation.THRESHOLD_SWEEP_SQL),
    (evaluation.lift_by_decile, evaluation.LIFT_BY_DECILE_SQL),
    (updates.merge_batches_into_log, updates.MERGED_LOG_SQL),
    (updates.upsert_user_features, updates.UPDATED_USER_TABLE_SQL),
    (updates.feature_drift, updates.FEATURE_DRIFT_SQL),
    (updates.upsert_latest_scores, updates.LATEST_SCORES_SQL),
    (streams.stream_user_features, streams.USER_FEATURES_WITH_GENDER_SQL),
    (streams.stream_hourly_activity, streams.HOURLY_ACTIVITY_SQL),
    (streams.stream_errors_before_cancel, streams.ERROR_LINKS_SQL),
]

pytestmark = pytest.mark.parametrize(
    "query, statement", STATEMENTS, ids=[query.__name__ for query, _ in STATEMENTS]
)


def assert_query_matches_sql(spark, data_dir, query, statement):
    expected_columns, expected_rows = run_sql(data_dir, statement)
    result = query(spark, data_dir)
    assert result.columns == expected_columns
    assert_same_rows(result, expected_rows)
    plan = physical_plan(result)
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_matches_sql_on_typical_tables(spark, medium_dir, query, statement):
    assert_query_matches_sql(spark, medium_dir, query, statement)


def test_matches_sql_on_edge_cases_with_hot_keys(
    spark, awkward_dir, as_if_large, query, statement
):
    assert_query_matches_sql(spark, awkward_dir, query, statement)


def test_matches_sql_on_empty_tables(spark, empty_dir, query, statement):
    assert_query_matches_sql(spark, empty_dir, query, statement)
