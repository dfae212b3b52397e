"""User journey queries: timelines, periods, subscription history and paths to cancellation."""

from pyspark.sql import DataFrame, SparkSession

from ebbtide.operators import journeys, periods, reach
from ebbtide.sources.tables import read_log, read_table

VIEWS_BETWEEN_PURCHASES = periods.PeriodSpec(
    time="ts", action="event_type", counted="view", closing="purchase"
)


def user_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten events for each user."""
    return journeys.user_timelines(read_log(spark, data_dir))


USER_TIMELINES_SQL = """
SELECT user_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY ts_ms NULLS FIRST, event_id))::INT
           AS position,
       event_id, ts_ms, session_id, item_in_session, page, artist, length, level,
       if(page = 'Cancellation Confirmation', 1, 0) AS churn,
       if(page = 'Downgrade', 1, 0) AS downgrade
FROM activity_log WHERE user_id <> '' QUALIFY position <= 10
"""


def look_up_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full event histories of accounts 18 and 95."""
    return journeys.account_histories(read_log(spark, data_dir), ["18", "95"])


ACCOUNT_HISTORIES_SQL = """
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY ts_ms NULLS FIRST, event_id) AS position,
       event_id, ts_ms, session_id, item_in_session, page, artist, length, level,
       if(page = 'Cancellation Confirmation', 1, 0) AS churn,
       if(page = 'Downgrade', 1, 0) AS downgrade
FROM activity_log WHERE user_id IN ('18', '95')
"""


def cancellation_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign play and cancellation events to periods delimited by each user's cancellations."""
    period_events = periods.with_periods(read_log(spark, data_dir), keep=["event_id"])
    return period_events.withColumnRenamed("is_closing", "cancelvisit")


CANCELLATION_PERIODS_SQL = """
SELECT event_id, user_id, page, ts_ms, if(page = 'NextSong', 0, 1) AS cancelvisit,
       (sum(if(page = 'NextSong', 0, 1)) OVER (
           PARTITION BY user_id ORDER BY ts_ms DESC NULLS LAST
           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS period
FROM activity_log WHERE page IN ('NextSong', 'Cancellation Confirmation')
"""


def avg_plays_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean number of plays per period between cancellations."""
    return periods.mean_period_size(read_log(spark, data_dir)).withColumnsRenamed(
        {"n_counted": "n_plays", "mean_counted": "avg_plays"}
    )


AVG_PLAYS_PER_PERIOD_SQL = f"""
SELECT count(*) AS n_periods, coalesce(sum(n), 0)::BIGINT AS n_plays, avg(n) AS avg_plays
FROM (SELECT count(*) AS n FROM ({CANCELLATION_PERIODS_SQL})
      WHERE page = 'NextSong' GROUP BY user_id, period)
"""


def periods_on_other_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per period between purchases in an e-commerce ``events`` table."""
    view_counts = periods.period_sizes(
        read_table(spark, data_dir, "events"), VIEWS_BETWEEN_PURCHASES
    )
    return view_counts.withColumnRenamed("n_counted", "n_views")


VIEWS_BETWEEN_PURCHASES_SQL = """
SELECT user_id, period, count(*) AS n_views
FROM (SELECT *, count(*) FILTER (event_type = 'purchase') OVER (
                    PARTITION BY user_id ORDER BY ts DESC NULLS LAST) AS period FROM events)
WHERE event_type = 'view' GROUP BY user_id, period
"""


def events_before_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last ten events before each churned user's first cancellation."""
    return journeys.events_before_cancellation(read_log(spark, data_dir))


EVENTS_BEFORE_CANCELLATION_SQL = """
WITH e AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts_ms, event_id) AS n
    FROM (SELECT DISTINCT user_id, event_id, ts_ms, page FROM activity_log
          WHERE user_id <> '' AND ts_ms IS NOT NULL)),
c AS (SELECT user_id, min(n) AS n, min(ts_ms) AS ts_ms FROM e
      WHERE page = 'Cancellation Confirmation' GROUP BY user_id)
SELECT user_id, (c.n - e.n)::INT AS steps_before, event_id, page, c.ts_ms - e.ts_ms AS ms_before
FROM e JOIN c USING (user_id) WHERE c.n - e.n BETWEEN 1 AND 10
"""


def level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's free and paid subscription intervals."""
    return journeys.level_history(read_log(spark, data_dir))


LEVEL_HISTORY_SQL = """
WITH e AS (
    SELECT *, level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY ts_ms, event_id)
                  AS starts
    FROM (SELECT DISTINCT user_id, event_id, ts_ms, level FROM activity_log
          WHERE user_id <> '' AND level <> '' AND ts_ms IS NOT NULL)),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY user_id ORDER BY ts_ms, event_id)
                  AS spell_no FROM e)
SELECT user_id, spell_no, level, min(ts_ms) AS from_ts_ms,
       lead(min(ts_ms)) OVER (PARTITION BY user_id ORDER BY spell_no) AS to_ts_ms,
       count(*) AS n_events
FROM numbered GROUP BY user_id, spell_no, level
"""


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page-to-page transitions within sessions, including session exits."""
    return journeys.page_transitions(read_log(spark, data_dir))


PAGE_TRANSITIONS_SQL = """
SELECT page, next_page, count(*) AS n_moves
FROM (SELECT page, lead(page) OVER (PARTITION BY user_id, session_id ORDER BY ts_ms, event_id)
                       AS next_page
      FROM (SELECT DISTINCT user_id, session_id, event_id, ts_ms, page FROM activity_log
            WHERE user_id <> '' AND session_id IS NOT NULL AND ts_ms IS NOT NULL
              AND page IS NOT NULL))
GROUP BY page, next_page
"""


def cancellation_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that a session reaches a cancellation from each page."""
    return reach.cancellation_reach(read_log(spark, data_dir))
