"""Trend queries: hourly and daily activity, weekly cohort retention and survival analysis."""

from pyspark.sql import DataFrame, SparkSession

from ebbtide.operators import sketches, trends
from ebbtide.plans.preparation import write_daily_sketches
from ebbtide.sources.storage import new_work_folder
from ebbtide.sources.tables import read_log

DATED_EVENTS_SQL = """
SELECT *, epoch_ms(ts_ms)::DATE AS day, date_trunc('week', epoch_ms(ts_ms))::DATE AS week
FROM activity_log WHERE user_id <> '' AND ts_ms IS NOT NULL
"""


def plays_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays by hour of day."""
    return trends.plays_by_hour(read_log(spark, data_dir))


PLAYS_BY_HOUR_SQL = f"""
SELECT hour(epoch_ms(ts_ms))::INT AS hour, count(*) AS n_plays
FROM ({DATED_EVENTS_SQL}) WHERE page = 'NextSong' GROUP BY ALL
"""


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily plays, errors and active users, plus rolling seven-day active users."""
    return trends.daily_activity(read_log(spark, data_dir))


DAILY_ACTIVITY_SQL = f"""
WITH e AS ({DATED_EVENTS_SQL})
SELECT day AS event_date, count(*) AS n_events, count(*) FILTER (page = 'NextSong') AS n_plays,
       count(*) FILTER (page = 'Error') AS n_errors, count(DISTINCT user_id) AS n_users,
       count(DISTINCT user_id) FILTER (page = 'Cancellation Confirmation') AS n_cancelling_users,
       (SELECT count(DISTINCT user_id) FROM e recent WHERE recent.day BETWEEN e.day - 6 AND e.day)
           AS n_users_7d
FROM e GROUP BY day
"""


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active users from stored daily sketches."""
    run = write_daily_sketches(
        read_log(spark, data_dir), new_work_folder(spark, "daily-sketches")
    )
    return sketches.estimate_active_users(run.read("days"))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for cohorts defined by each user's first active week."""
    return trends.weekly_retention(read_log(spark, data_dir))


WEEKLY_RETENTION_SQL = f"""
WITH e AS ({DATED_EVENTS_SQL}),
u AS (SELECT user_id, min(week) AS cohort_week,
             min(week) FILTER (page = 'Cancellation Confirmation') AS cancel_week
      FROM e GROUP BY user_id),
cells AS (SELECT cohort_week, week, count(DISTINCT user_id) AS n_active
          FROM e JOIN u USING (user_id) GROUP BY cohort_week, week)
SELECT cohort_week, ((week - cohort_week) / 7)::INT AS week_offset, count(*) AS cohort_size,
       n_active, n_active / count(*) AS retention,
       count(*) FILTER (cancel_week <= week) AS n_cancelled
FROM cells JOIN u USING (cohort_week) GROUP BY cohort_week, week, n_active
"""


def survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Kaplan-Meier survival curve for days until cancellation."""
    return trends.survival_curve(read_log(spark, data_dir))


SURVIVAL_CURVE_SQL = f"""
WITH u AS (
    SELECT min(day) FILTER (page = 'Cancellation Confirmation') AS cancel_day,
           (coalesce(cancel_day, max(day)) - min(day))::INT AS duration_days
    FROM ({DATED_EVENTS_SQL}) GROUP BY user_id),
steps AS (
    SELECT duration_days,
           (SELECT count(*) FROM u other WHERE other.duration_days >= u.duration_days) AS n_at_risk,
           count(cancel_day) AS n_cancelled, count(*) - count(cancel_day) AS n_censored
    FROM u GROUP BY duration_days)
SELECT *, product(1 - n_cancelled / n_at_risk) OVER (ORDER BY duration_days) AS survival FROM steps
"""
