"""Cohort queries comparing churned and retained users."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from ebbtide.operators import cohorts, sketches
from ebbtide.operators.features import user_features
from ebbtide.queries.features import (
    CHURN_LABELS_SQL,
    UNFILLED_USER_TABLE_SQL,
    USER_FEATURES_SQL,
)
from ebbtide.schema import FEATURES
from ebbtide.sources.tables import read_log


def cohort_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each feature per cohort, ignoring nulls."""
    return cohorts.cohort_means(user_features(read_log(spark, data_dir), fill=False))


COHORT_MEANS_SQL = f"""
SELECT label, count(*) AS n_users, {", ".join(f"avg({name}) AS mean_{name}" for name in FEATURES)}
FROM ({UNFILLED_USER_TABLE_SQL.format(log="activity_log")}) GROUP BY label
"""


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate feature percentiles per cohort as a summary that is robust to outliers."""
    return sketches.compute_feature_quantiles(user_features(read_log(spark, data_dir)))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the features and the churn label."""
    return cohorts.correlations(user_features(read_log(spark, data_dir)))


FEATURE_CORRELATIONS_SQL = f"WITH u AS ({USER_FEATURES_SQL}) " + " UNION ALL ".join(f"""
    SELECT '{a}' AS variable_a, '{b}' AS variable_b, count(*) AS n_users,
           if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS correlation
    FROM u
    """ for a, b in combinations(["label", *FEATURES], 2))


def action_rates_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort's action rates per active day and per 100 plays."""
    return cohorts.action_rates(read_log(spark, data_dir))


ACTION_RATES_SQL = f"""
WITH e AS (SELECT * FROM activity_log JOIN ({CHURN_LABELS_SQL}) USING (user_id)),
totals AS (
    SELECT label, count(*) FILTER (page = 'NextSong') AS plays,
           count(DISTINCT (user_id, epoch_ms(ts_ms)::DATE)) FILTER (ts_ms IS NOT NULL) AS days
    FROM e GROUP BY label)
SELECT label, page, count(*) AS n_events, count(DISTINCT user_id) AS n_users,
       count(*) / nullif(days, 0) AS per_active_day,
       100 * count(*) / nullif(plays, 0) AS per_100_plays
FROM e JOIN totals USING (label) GROUP BY label, page, days, plays
"""


def downgrade_vs_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn rate by downgrade status and mean time from downgrade to cancellation."""
    return cohorts.downgrade_vs_churn(read_log(spark, data_dir))


DOWNGRADE_VS_CHURN_SQL = """
WITH u AS (
    SELECT max(if(page = 'Downgrade', 1, 0)) AS downgraded,
           max(if(page = 'Cancellation Confirmation', 1, 0)) AS label,
           min(ts_ms) FILTER (page = 'Downgrade') AS downgrade_ms,
           min(ts_ms) FILTER (page = 'Cancellation Confirmation') AS cancel_ms
    FROM activity_log WHERE user_id <> '' GROUP BY user_id)
SELECT downgraded, count(*) AS n_users, sum(label)::BIGINT AS n_churned, avg(label) AS churn_rate,
       count(*) FILTER (downgrade_ms <= cancel_ms) AS n_warned,
       avg((cancel_ms - downgrade_ms) / 86400000) FILTER (downgrade_ms <= cancel_ms)
           AS mean_warning_days
FROM u GROUP BY downgraded
"""


def churn_by_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn rate by users' latest gender, subscription level and location."""
    return cohorts.churn_by_attribute(read_log(spark, data_dir))


CHURN_BY_ATTRIBUTE_SQL = " UNION ALL ".join(f"""
    SELECT '{column}' AS attribute, value, count(*) AS n_users, sum(label)::BIGINT AS n_churned,
           avg(label) AS churn_rate
    FROM ({CHURN_LABELS_SQL}) LEFT JOIN (
        SELECT DISTINCT ON (user_id) user_id, {column} AS value FROM activity_log
        WHERE {column} IS NOT NULL ORDER BY user_id, ts_ms DESC NULLS LAST, event_id DESC
    ) USING (user_id) GROUP BY value
    """ for column in ["gender", "level", "location"])


def top_artists_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort's top ten artists by distinct listener count."""
    return cohorts.top_artists(read_log(spark, data_dir))


TOP_ARTISTS_SQL = f"""
SELECT label,
       (row_number() OVER (PARTITION BY label
                           ORDER BY count(DISTINCT user_id) DESC, count(*) DESC, artist))::INT
           AS position,
       artist, count(DISTINCT user_id) AS n_listeners, count(*) AS n_plays
FROM activity_log JOIN ({CHURN_LABELS_SQL}) USING (user_id)
WHERE page = 'NextSong' AND artist <> '' GROUP BY label, artist QUALIFY position <= 10
"""
