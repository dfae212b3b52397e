from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ebbtide.functions.clock import midnight_ms
from ebbtide.operators import features, users
from ebbtide.operators.cohorts import cohort_means, correlations
from ebbtide.operators.encoding import MAX_INLINE_VALUES, CategoryIndex
from ebbtide.queries import features as feature_queries
from ebbtide.schema import FEATURES, Pages
from ebbtide.sources.tables import read_log
from tests import samples
from tests.samples import CANCEL, ERROR, PLAY, at, make_log_df
from tests.support import assert_same_rows, physical_plan, collect_rows, fetch_sql_rows

GOLDEN_USERS = [
    ("1", 1, 47 / 3, 1.0, 1, 2, 1.5, 1),
    ("2", 0, 9.0, 0.0, 4, 3, 0.5, None),
    ("3", 0, None, 0.0, 0, 1, None, None),
    ("4", 1, 6.0, 0.0, 2, 2, 1.5, None),
]


def test_user_features_on_golden_log(golden):
    assert_same_rows(features.user_features(golden, fill=False), GOLDEN_USERS)
    filled = features.user_features(golden).where("user_id = '3'")
    assert collect_rows(filled) == [("3", 0, 0.0, 0.0, 0, 1, 0.0, 0)]


def test_cohort_means_ignore_null_features(golden):
    means = cohort_means(features.user_features(golden, fill=False))
    assert_same_rows(
        means.select("label", "mean_n_errors", "mean_avg_play_hour"),
        [(0, None, 9.0), (1, 1.0, 65 / 6)],
    )


def test_single_pass_matches_individually_joined_features(spark, awkward_dir):
    log = read_log(spark, awkward_dir)
    builders = (
        users.churn_labels,
        users.avg_play_hour,
        users.gender_numbers,
        users.activity_span,
        users.session_counts,
        users.avg_session_songs,
        users.error_counts,
    )
    joined = features.attach_features(
        users.get_distinct_users(log), *(build(log) for build in builders)
    )
    assert_same_rows(
        features.user_features(log.repartition(7), fill=False),
        joined.select("user_id", "label", *FEATURES),
    )


def test_user_features_use_one_pruned_scan_and_two_hash_aggregates(spark, small_dir):
    plan = physical_plan(features.user_features(read_log(spark, small_dir)))
    assert plan.count("FileScan") == 1 and plan.count("Exchange") == 2
    assert "PushedFilters: [IsNotNull(user_id)" in plan
    for forbidden in ("Join", "Python", "SortAggregate", "artist"):
        assert forbidden not in plan


def test_user_ids_are_opaque_strings(spark):
    user_ids = ["7", "007", "7 ", "abc", "ABC", " "]
    log = make_log_df(spark, [{"user_id": user, "page": CANCEL} for user in user_ids])
    assert_same_rows(users.get_churned_users(log), [(user,) for user in user_ids])


def test_gender_encoding_handles_ties_nulls_and_conflicting_values(spark):
    genders = [("a", "M"), ("a", "F"), ("b", "M"), ("c", "F"), ("d", None)]
    log = make_log_df(
        spark, [{"user_id": user, "gender": gender} for user, gender in genders]
    )
    assert_same_rows(
        features.user_features(log).select("user_id", "gender_dum"),
        [("a", 0.0), ("b", 1.0), ("c", 0.0), ("d", 2.0)],
    )


def test_gender_encoding_handles_all_null_column(spark):
    log = make_log_df(spark, [{"user_id": "a"}])
    assert features.user_features(log).first().gender_dum == 0.0
    assert collect_rows(users.one_hot_encode_gender(log)) == [("a", None, [])]


def test_high_cardinality_gender_encoding_falls_back_to_join(
    spark, tmp_path, as_if_large
):
    rows = [
        {
            "event_id": n,
            "user_id": str(n % 250),
            "gender": f"g{n * n % 211}" if n % 5 else None,
        }
        for n in range(700)
    ]
    data_dir = samples.write_tables(tmp_path, {"activity_log": rows})
    index = CategoryIndex.fit(read_log(spark, data_dir), "gender")
    assert index.size > MAX_INLINE_VALUES and index.values is None
    assert_same_rows(
        feature_queries.user_features(spark, data_dir),
        fetch_sql_rows(data_dir, feature_queries.USER_FEATURES_SQL),
    )
    assert_same_rows(
        feature_queries.one_hot_gender(spark, data_dir),
        fetch_sql_rows(data_dir, feature_queries.GENDER_INDICATORS_SQL),
    )


def test_user_features_support_custom_page_names(golden):
    renamed = golden.replace(
        {PLAY: "watch", CANCEL: "quit", ERROR: "oops"}, subset="page"
    )
    pages = Pages(play="watch", cancel="quit", error="oops")
    assert_same_rows(features.user_features(renamed, pages, fill=False), GOLDEN_USERS)


def test_events_at_or_after_cutoff_affect_only_the_label(spark, small_dir):
    log = read_log(spark, small_dir)
    cutoff = date(2024, 2, 5)
    full = features.features_at_cutoff(log, cutoff)
    truncated = features.features_at_cutoff(
        log.where(col("ts_ms") < midnight_ms(cutoff)), cutoff
    )
    assert_same_rows(full.withColumn("label", lit(0)), truncated)
    assert not full.where("label = 1").isEmpty()


def test_multi_week_session_counts_once_per_window(spark):
    days = ["2024-01-01", "2024-01-08", "2024-01-09", "2024-01-22"]
    log = make_log_df(
        spark, [{"user_id": "a", "ts_ms": at(day), "page": PLAY} for day in days]
    )
    snapshots = features.weekly_user_snapshots(log, weeks=2)
    assert_same_rows(
        snapshots.select(F.day("week_start"), "n_plays", "n_sessions", "n_active_days"),
        [(1, 1, 1, 1), (8, 3, 1, 3), (22, 1, 1, 1)],
    )
    with pytest.raises(ValueError, match="weeks"):
        features.weekly_user_snapshots(log, weeks=0)


def test_snapshots_with_13_week_window(spark):
    timestamps = [at("2024-01-01") + day * 86_400_000 for day in range(140)]
    log = make_log_df(
        spark, [{"user_id": "a", "ts_ms": ts_ms, "page": PLAY} for ts_ms in timestamps]
    )
    snapshots = features.weekly_user_snapshots(log, weeks=13)
    expected = [(7 * min(week, 13),) * 2 for week in range(1, 21)]
    assert_same_rows(snapshots.select("n_plays", "n_active_days"), expected)


def test_label_report_is_sorted_in_code_point_order(spark, awkward_dir, as_if_large):
    report = users.build_churn_label_report(read_log(spark, awkward_dir)).collect()
    assert [row.user_id for row in report] == sorted(row.user_id for row in report)
    assert [row.position for row in report] == list(range(1, len(report) + 1))


def test_correlation_with_constant_column_is_null(spark):
    df = spark.range(7).selectExpr("id * 0.1D AS a", "-3.3D * id AS b", "0.1D AS c")
    assert_same_rows(
        correlations(df, ["a", "b", "c"]),
        [("a", "b", 7, -1.0), ("a", "c", 7, None), ("b", "c", 7, None)],
    )
