"""Queries for user features, their underlying aggregates and model input preprocessing."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ebbtide.models.fitting import fit_scaler, with_scaled_features
from ebbtide.operators import encoding, features, users
from ebbtide.operators.cleaning import drop_anonymous
from ebbtide.operators.sampling import with_split
from ebbtide.plans.preparation import sample_log
from ebbtide.schema import FEATURES
from ebbtide.sources.storage import materialize, new_work_folder
from ebbtide.sources.tables import read_log

FORECAST_CUTOFF = date(2024, 2, 5)


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn label and behavioural features for each user."""
    return features.user_features(read_log(spark, data_dir))


# The next two SQL templates take the event table or subquery as {log}.
UNFILLED_USER_TABLE_SQL = """
WITH clean AS (SELECT * FROM {log} WHERE user_id <> ''),
genders AS (
    SELECT gender, row_number() OVER (ORDER BY count(*) DESC, gender) - 1 AS number
    FROM clean WHERE gender IS NOT NULL GROUP BY gender),
songs AS (
    SELECT user_id, avg(n) AS avg_sess_songs
    FROM (SELECT user_id, count(song) AS n FROM clean WHERE page = 'NextSong'
          GROUP BY user_id, session_id)
    GROUP BY user_id),
users AS (
    SELECT user_id, max(if(page = 'Cancellation Confirmation', 1, 0)) AS label,
           avg(hour(epoch_ms(ts_ms))) FILTER (page = 'NextSong') AS avg_play_hour,
           min(gender) AS gender,
           (epoch_ms(max(ts_ms))::DATE - epoch_ms(min(ts_ms))::DATE)::INT AS days_active,
           count(DISTINCT [session_id]) AS n_sessions,
           nullif(count(*) FILTER (page = 'Error'), 0) AS n_errors
    FROM clean GROUP BY user_id)
SELECT user_id, label, avg_play_hour,
       coalesce(number, (SELECT count(*) FROM genders))::DOUBLE AS gender_dum,
       days_active, n_sessions, avg_sess_songs, n_errors
FROM users LEFT JOIN genders USING (gender) LEFT JOIN songs USING (user_id)
"""
USER_TABLE_SQL = f"""
SELECT user_id, label, coalesce(avg_play_hour, 0) AS avg_play_hour, gender_dum,
       coalesce(days_active, 0) AS days_active, n_sessions,
       coalesce(avg_sess_songs, 0) AS avg_sess_songs, coalesce(n_errors, 0) AS n_errors
FROM ({UNFILLED_USER_TABLE_SQL})
"""
USER_FEATURES_SQL = USER_TABLE_SQL.format(log="activity_log")


def user_churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all users, sorted and numbered, labelled by whether they ever cancelled."""
    return users.build_churn_label_report(read_log(spark, data_dir))


CHURN_LABELS_SQL = """
SELECT user_id, max(if(page = 'Cancellation Confirmation', 1, 0)) AS label
FROM activity_log WHERE user_id <> '' GROUP BY user_id
"""
CHURN_LABEL_REPORT_SQL = f"""
SELECT *, row_number() OVER (ORDER BY user_id) AS position,
       if(label = 1, row_number() OVER (PARTITION BY label ORDER BY user_id), NULL)
           AS churned_position
FROM ({CHURN_LABELS_SQL})
"""


def user_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first and last event timestamps and the days between them."""
    return users.activity_span(read_log(spark, data_dir))


ACTIVITY_SPAN_SQL = """
SELECT user_id, min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms,
       (epoch_ms(max(ts_ms))::DATE - epoch_ms(min(ts_ms))::DATE)::INT AS days_active
FROM activity_log WHERE user_id <> '' GROUP BY user_id
"""


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events to one row per user session, excluding anonymous users."""
    return features.session_summary(read_log(spark, data_dir))


SESSION_SUMMARY_SQL = """
SELECT user_id, session_id, min(ts_ms) AS start_ts_ms, max(ts_ms) AS end_ts_ms,
       count(*) AS n_events, count(*) FILTER (page = 'NextSong') AS n_plays,
       count(song) FILTER (page = 'NextSong') AS n_songs,
       count(*) FILTER (page = 'Error') AS n_errors,
       max(if(page = 'Cancellation Confirmation', 1, 0)) AS cancelled
FROM activity_log WHERE user_id <> '' GROUP BY user_id, session_id
"""


def user_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by user and page for use as candidate features."""
    return features.user_page_counts(read_log(spark, data_dir))


USER_PAGE_COUNTS_SQL = """
SELECT user_id, page, count(*) AS n_events, count(DISTINCT [session_id]) AS n_sessions,
       count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS share
FROM activity_log WHERE user_id <> '' GROUP BY user_id, page
"""


def features_at_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features before ``FORECAST_CUTOFF`` and churn labels from the next four weeks."""
    return features.features_at_cutoff(read_log(spark, data_dir), FORECAST_CUTOFF)


_HISTORY = "(SELECT * FROM activity_log WHERE epoch_ms(ts_ms) < '2024-02-05')"
FEATURES_AT_CUTOFF_SQL = f"""
SELECT u.* REPLACE (EXISTS (
    SELECT 1 FROM activity_log e
    WHERE e.user_id = u.user_id AND page = 'Cancellation Confirmation'
      AND epoch_ms(ts_ms) >= '2024-02-05' AND epoch_ms(ts_ms) < '2024-03-04')::INT AS label)
FROM ({USER_TABLE_SQL.format(log=_HISTORY)}) u WHERE u.label = 0
"""


def weekly_user_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build weekly user snapshots with rolling four-week features and a next-week churn label."""
    return features.weekly_user_snapshots(read_log(spark, data_dir))


WEEKLY_USER_SNAPSHOTS_SQL = """
WITH e AS (
    SELECT *, epoch_ms(ts_ms)::DATE AS day, date_trunc('week', epoch_ms(ts_ms))::DATE AS week
    FROM activity_log WHERE user_id <> '' AND ts_ms IS NOT NULL),
weeks AS (SELECT DISTINCT user_id, week AS week_start FROM e)
SELECT w.user_id, week_start, count(*) FILTER (page = 'NextSong') AS n_plays,
       count(*) FILTER (page = 'Error') AS n_errors,
       count(DISTINCT [session_id]) AS n_sessions, count(DISTINCT day) AS n_active_days,
       EXISTS (SELECT 1 FROM e n WHERE n.user_id = w.user_id AND n.week = w.week_start + 7
               AND n.page = 'Cancellation Confirmation')::INT AS cancels_next_week
FROM weeks w JOIN e ON e.user_id = w.user_id AND e.week BETWEEN week_start - 21 AND week_start
GROUP BY w.user_id, w.week_start
"""


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the values of gender, level and location by descending frequency."""
    clean_log = drop_anonymous(read_log(spark, data_dir))
    return encoding.index_categories(clean_log, ["gender", "level", "location"])


CATEGORY_INDEX_SQL = " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name, {column} AS value, count(*) AS n_events,
           (row_number() OVER (ORDER BY {column} IS NULL, count(*) DESC, {column}) - 1)::DOUBLE
               AS category_index
    FROM activity_log WHERE user_id <> '' GROUP BY {column}
    """ for column in ["gender", "level", "location"])


def one_hot_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each user's gender as an indicator array."""
    return users.one_hot_encode_gender(read_log(spark, data_dir))


GENDER_INDICATORS_SQL = f"""
WITH known AS (
    SELECT coalesce(list(value ORDER BY category_index), []) AS genders
    FROM ({CATEGORY_INDEX_SQL}) WHERE column_name = 'gender' AND value IS NOT NULL),
users AS (
    SELECT user_id, min(gender) AS gender, (SELECT genders FROM known) AS genders
    FROM activity_log WHERE user_id <> '' GROUP BY user_id)
SELECT user_id, gender, [if(g = gender, 1, 0) FOR g IN genders] AS indicator FROM users
"""


def split_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign users to an 80/20 train/test split."""
    return with_split(users.churn_labels(read_log(spark, data_dir)))


USER_SPLIT_SQL = f"""
SELECT *, (('0x' || left(md5('42:' || user_id), 8))::BIGINT % 100)::INT AS bucket,
       if(bucket < 80, 'train', 'test') AS split
FROM ({CHURN_LABELS_SQL})
"""


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale all users' features with a scaler fitted on the training set."""
    user_table = materialize(with_split(user_features(spark, data_dir)))
    scaled = with_scaled_features(
        user_table, fit_scaler(user_table.where(col("split") == "train"))
    )
    return scaled.select(
        "user_id", "label", "split", *(f"scaled_{name}" for name in FEATURES)
    )


_SCALED_COLUMNS = ", ".join(
    f"""coalesce(({name} - min({name}) FILTER (split = 'train') OVER ())
        / nullif(max({name}) FILTER (split = 'train') OVER ()
                 - min({name}) FILTER (split = 'train') OVER (), 0), 0.5) AS scaled_{name}"""
    for name in FEATURES
)
SCALED_FEATURES_SQL = f"""
SELECT user_id, label, split, {_SCALED_COLUMNS}
FROM ({USER_FEATURES_SQL}) JOIN ({USER_SPLIT_SQL}) USING (user_id, label)
"""


def sample_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all events for a 10% sample of users and return their event counts."""
    run = sample_log(read_log(spark, data_dir), new_work_folder(spark, "sample"))
    return users.count_events_per_user(run.read("log"))
