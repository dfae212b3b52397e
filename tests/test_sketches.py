"""Check that approximate queries stay within their stated error bounds."""

from collections import Counter, defaultdict

import pytest

from ebbtide.queries import cohorts, profiling, trends
from ebbtide.queries.features import USER_FEATURES_SQL
from tests.support import run_sql, fetch_sql_rows


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_counts_and_estimates(actual, exact):
    """Assert that rows match, allowing an error of 5% or 2 in the last column (distinct count)."""
    actual, exact = (
        {tuple(row[:-1]): row[-1] for row in rows} for rows in (actual, exact)
    )
    assert actual == pytest.approx(exact, rel=0.05, abs=2)


def test_active_users(spark, data_dir):
    exact_sql = " UNION ALL ".join(
        f"SELECT '{grain}', date_trunc('{grain}', day)::DATE, count(*), count(DISTINCT user_id) "
        f"FROM ({trends.DATED_EVENTS_SQL}) GROUP BY ALL"
        for grain in ("day", "week", "month")
    )
    estimates = trends.approx_active_users(spark, data_dir).collect()
    assert_counts_and_estimates(estimates, fetch_sql_rows(data_dir, exact_sql))


def test_column_cardinality(spark, data_dir):
    columns, _ = run_sql(data_dir, "SELECT * FROM activity_log LIMIT 0")
    exact_sql = " UNION ALL ".join(
        f"SELECT '{name}', count({name}), count(DISTINCT {name}) FROM activity_log"
        for name in columns
    )
    estimates = profiling.approx_column_cardinality(spark, data_dir).collect()
    assert_counts_and_estimates(estimates, fetch_sql_rows(data_dir, exact_sql))


def test_frequent_values(spark, data_dir):
    result = profiling.approx_frequent_values(spark, data_dir).collect()
    for name in ("user_id", "song", "artist"):
        exact_sql = f"SELECT {name}, count(*) FROM activity_log WHERE {name} IS NOT NULL GROUP BY 1"
        exact = Counter(dict(fetch_sql_rows(data_dir, exact_sql)))
        n_values = exact.total()
        estimates = {row.value: row for row in result if row.column_name == name}
        assert {value for value, n in exact.items() if n >= 0.005 * n_values} <= set(
            estimates
        )
        for value, row in estimates.items():
            assert row.n_values == n_values and exact[value] >= 0.004 * n_values
            assert abs(row.approx_count - exact[value]) <= 0.001 * n_values


def test_feature_quantiles(spark, data_dir):
    columns, users = run_sql(data_dir, USER_FEATURES_SQL)
    values = defaultdict(list)
    for user in users:
        for name, value in zip(columns, user):
            values[user[1], name].append(value)
    result = (
        cohorts.approx_feature_quantiles(spark, data_dir).orderBy("percent").collect()
    )
    assert len(result) == len({user[1] for user in users}) * 5 * 6
    previous_quantiles = {}
    for row in result:
        cohort = values[row.label, row.feature]
        rank = len(cohort) * row.percent / 100
        tolerance = 0.005 * len(cohort) + 1
        assert row.n_users == len(cohort) and row.approx_value in cohort
        assert sum(value < row.approx_value for value in cohort) <= rank + tolerance
        assert sum(value <= row.approx_value for value in cohort) >= rank - tolerance
        assert row.approx_value >= previous_quantiles.get((row.label, row.feature), 0)
        previous_quantiles[row.label, row.feature] = row.approx_value
