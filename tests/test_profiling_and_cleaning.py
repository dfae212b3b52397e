import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import coalesce, col, desc, lit

from ebbtide.operators import cleaning, events, profiling
from ebbtide.operators.trends import plays_by_hour
from ebbtide.sources.tables import read_log, create_small_dataframe
from tests.samples import CANCEL, ERROR, NAN, at
from tests.support import assert_same_rows, physical_plan, collect_rows


def test_null_user_id_is_excluded_from_anonymous_and_clean_events(golden):
    clean_df = cleaning.drop_anonymous(golden)
    assert cleaning.anonymous_events(golden).count() == 2
    assert collect_rows(profiling.row_count(clean_df)) == [(13,)]
    assert collect_rows(profiling.distinct_user_count(golden)) == [(6,)]
    assert collect_rows(profiling.distinct_user_count(clean_df)) == [(4,)]


def test_plays_by_hour_is_sorted_by_hour(golden):
    expected = [(1, 1), (5, 1), (6, 1), (7, 1), (8, 1), (10, 1), (23, 2)]
    assert collect_rows(plays_by_hour(golden)) == expected


def test_category_cube_with_single_column(golden):
    cube = profiling.category_cube(golden, ["gender"])
    assert_same_rows(cube, [("F", 0, 8), ("M", 0, 5), (None, 0, 3), (None, 1, 16)])


def test_profiling_handles_special_column_names_and_mixed_types(spark):
    df = create_small_dataframe(
        spark,
        [("NaN", NAN, [1]), ("", None, None), (" ", 1.0, [])],
        "`a.b` string, `c d` double, e array<bigint>",
    )
    assert collect_rows(profiling.missing_value_counts(df)) == [
        ("a.b", 3, 0, 0, 1),
        ("c d", 3, 1, 1, 0),
        ("e", 3, 0, 1, 0),
    ]
    assert collect_rows(cleaning.drop_incomplete(df)) == [(" ", 1.0, [])]
    assert cleaning.drop_incomplete(df, ["a.b", "e"]).count() == 2
    assert profiling.distinct_values(df, ["a.b", "c d"]).count() == 6


def test_totals_and_means_avoid_64_bit_overflow(spark):
    max_ts_ms = at("9999-12-31")
    timestamps = spark.range(100_000).select((max_ts_ms - col("id")).alias("ts_ms"))
    total = sum(range(max_ts_ms - 99_999, max_ts_ms + 1))
    assert (
        total > 2**63
        and profiling.numeric_totals(timestamps).first().sum_ts_ms == total
    )
    summary = profiling.numeric_summary(
        timestamps, ["ts_ms"], {"all": lit(True)}
    ).first()
    assert summary.mean_value == pytest.approx(total / 100_000, rel=1e-12)


@pytest.mark.parametrize(
    "profile",
    [
        profiling.numeric_summary,
        profiling.missing_value_counts,
        profiling.category_cube,
    ],
)
def test_profile_scans_log_once(spark, small_dir, profile):
    assert physical_plan(profile(read_log(spark, small_dir))).count("FileScan") == 1


def test_preview_with_and_without_ordering(golden):
    assert profiling.preview(golden, 3).count() == 3
    latest = profiling.preview(golden, 2, [desc("ts_ms")])
    assert collect_rows(latest.select("position", "event_id")) == [(1, 8), (2, 9)]


def test_filters_events_by_flag_and_page(golden):
    churn = events.filter_flagged(events.flag_churn_events(golden))
    downgrades = events.filter_flagged(
        events.flag_downgrade_events(golden), "downgrade"
    )
    assert_same_rows(churn.select("event_id"), [(5,), (12,)])
    assert_same_rows(downgrades.select("event_id"), [(8,)])
    page_events = events.filter_by_pages(golden, [ERROR, CANCEL], ["event_id"])
    assert_same_rows(page_events, [(4,), (5,), (12,)])


def test_custom_rule_receives_null_pages(spark, awkward_dir):
    log = read_log(spark, awkward_dir)
    flagged = events.flag_with_rule(
        log, lambda page: page is None or page.startswith("Cancel")
    )
    expected = coalesce(col("page").startswith("Cancel"), lit(True)).cast("int")
    assert_same_rows(
        flagged, cleaning.drop_anonymous(log).withColumn("churn", expected)
    )


def test_custom_rule_must_return_0_or_1(golden):
    with pytest.raises(PythonException, match="not 0 or 1"):
        events.flag_with_rule(golden.coalesce(1), lambda page: None).collect()
