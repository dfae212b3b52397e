from collections import Counter

import pytest

from ebbtide.operators import journeys, periods, reach
from ebbtide.queries.journeys import PAGE_TRANSITIONS_SQL, cancellation_reach
from ebbtide.sources.tables import read_log, create_small_dataframe
from tests.samples import CANCEL, PLAY, make_log_df
from tests.support import assert_same_rows, physical_plan, collect_rows, fetch_sql_rows


def test_periods_on_golden_log(golden):
    periods_df = periods.with_periods(golden, keep=["event_id"]).select(
        "event_id", "period"
    )
    closed_ids = [1, 2, 3, 5, 10, 11, 12]
    open_ids = [6, 7, 13, 16]
    assert_same_rows(
        periods_df, [(n, 1) for n in closed_ids] + [(n, 0) for n in open_ids]
    )
    assert collect_rows(periods.mean_period_size(golden)) == [(5, 9, 1.8)]


def test_periods_with_tied_and_null_timestamps(spark):
    history = [
        (None, PLAY, 4),
        (None, CANCEL, 4),
        (1, PLAY, 3),
        (2, CANCEL, 3),
        (2, CANCEL, 3),
        (2, PLAY, 3),
        (3, PLAY, 1),
        (4, CANCEL, 1),
        (5, PLAY, 0),
    ]
    log = make_log_df(
        spark, [{"ts_ms": ts_ms, "page": page} for ts_ms, page, _ in history]
    )
    assert_same_rows(
        periods.with_periods(log).select("ts_ms", "page", "period"), history
    )


def test_skewed_periods_rescan_log_once_without_materializing_plays(
    spark, tmp_path, as_if_large
):
    plays = spark.range(3000, numPartitions=4).selectExpr(
        "'a'", "bigint(7)", f"'{PLAY}'"
    )
    cancellations = spark.range(6, 9).selectExpr("'a'", "id", f"'{CANCEL}'")
    plays.union(cancellations).toDF("user_id", "ts_ms", "page").write.parquet(
        f"{tmp_path}/log"
    )
    log = spark.read.parquet(f"{tmp_path}/log")
    periods_df = periods.with_periods(log)
    assert physical_plan(periods_df).count("ts_ms:bigint,page:string>") == 1
    assert (
        spark.read.parquet(
            *set(periods_df.inputFiles()) - set(log.inputFiles())
        ).count()
        == 4
    )
    assert_same_rows(periods_df.groupBy("period").count(), [(1, 1), (2, 3001), (3, 1)])
    assert collect_rows(periods.period_sizes(log)) == [("a", 2, 3000)]


def test_single_user_timeline(golden):
    timeline = journeys.user_timeline(golden, "4", n=3)
    assert collect_rows(timeline.select("event_id", "churn")) == [
        (10, 0),
        (11, 0),
        (12, 1),
    ]


def test_timeline_limit_is_applied_before_shuffle(spark, small_dir):
    assert "10, Partial" in physical_plan(
        journeys.user_timelines(read_log(spark, small_dir))
    )


def test_level_history_without_skew_uses_one_shuffle(spark, small_dir):
    plan = physical_plan(journeys.level_history(read_log(spark, small_dir)))
    assert plan.count("FileScan") == 1 and plan.count("Exchange") == 1


def reference_reach_probabilities(transitions, target):
    page_counts, direct_counts = Counter(), Counter()
    for page, next_page, n in transitions:
        page_counts[page] += n
        direct_counts[page] += n * (next_page == target)
    p_reach = {target: 1.0}
    for _ in range(5000):
        totals = Counter()
        for page, next_page, n in transitions:
            totals[page] += n * p_reach.get(next_page, 0.0)
        p_reach = {
            **{page: totals[page] / page_counts[page] for page in page_counts},
            target: 1.0,
        }
    return [
        (page, n, direct_counts[page] / n, p_reach[page])
        for page, n in page_counts.items()
    ]


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir", "empty_dir"])
def test_cancellation_reach_matches_fixed_point_iteration(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = reference_reach_probabilities(
        fetch_sql_rows(data_dir, PAGE_TRANSITIONS_SQL), CANCEL
    )
    assert_same_rows(cancellation_reach(spark, data_dir), expected)


@pytest.mark.parametrize("moves_per_block", [1, 10], ids=["many blocks", "one block"])
def test_reach_probabilities_with_cycles_and_dead_ends(spark, moves_per_block):
    transitions = [
        ("a", "a", 900),
        ("a", "b", 2),
        ("a", "dead end", 48),
        ("a", None, 50),
        ("b", "a", 1),
        ("b", "goal", 99),
        ("goal", "a", 99),
        ("dead end", "dead end", 500),
        ("dead end", None, 48),
    ]
    df = create_small_dataframe(
        spark, transitions, "page string, next_page string, n_moves bigint"
    )
    result = reach.reach_probabilities(df, "goal", moves_per_block).collect()
    assert_same_rows(result, reference_reach_probabilities(transitions, "goal"))
    assert [row.p_reach for row in result if row.page == "dead end"] == [0.0]


def test_reach_probabilities_with_long_funnel_and_rarely_exited_cycle(spark):
    funnel = [
        (f"p{n}", to, k)
        for n in range(1, 1501)
        for to, k in ((f"p{n - 1}", 999), (None, 1))
    ]
    cycle = [("a", "b", 10**6), ("b", "a", 10**6 - 4), ("b", "p0", 1), ("b", None, 3)]
    df = create_small_dataframe(
        spark, funnel + cycle, "page string, next_page string, n_moves bigint"
    )
    expected = [(f"p{n}", 0.999**n) for n in range(1, 1501)] + [
        ("a", 0.25),
        ("b", 0.25),
    ]
    assert_same_rows(
        reach.reach_probabilities(df, "p0").select("page", "p_reach"), expected
    )
