"""Queries that run streaming jobs over stored tables until all available input is processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ebbtide.plans.scoring import train_scorer
from ebbtide.queries.features import USER_FEATURES_SQL
from ebbtide.schema import DELIVERY_SCHEMA, LOG_SCHEMA
from ebbtide.session import default_settings
from ebbtide.sources.storage import new_work_folder
from ebbtide.sources.tables import (
    ACTIVITY_LOG,
    DELIVERIES,
    read_log,
    stream_parquet,
    table_path,
)
from ebbtide.streaming import monitoring, users


def _stream_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_parquet(spark, table_path(data_dir, ACTIVITY_LOG), LOG_SCHEMA)


def _run_stream_to_completion(
    spark: SparkSession, start_query: Callable[..., StreamingQuery], *inputs
) -> str:
    """Run a streaming query to completion and return its new output directory.

    Each shuffle partition needs its own state store, so default to one partition per core unless
    the partition count is already configured.
    """
    output_dir = new_work_folder(spark, "stream")
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    with default_settings(spark, shuffle_conf):
        query = start_query(*inputs, output_dir)
    query.awaitTermination()
    return output_dir


def stream_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest label and features published by the stream for each user."""
    output_dir = _run_stream_to_completion(
        spark, users.start_user_features, _stream_log(spark, data_dir)
    )
    return users.get_live_users_table(spark, output_dir).current()


USER_FEATURES_WITH_GENDER_SQL = f"""
SELECT user_id, label, avg_play_hour, gender, days_active, n_sessions, avg_sess_songs, n_errors
FROM ({USER_FEATURES_SQL})
JOIN (SELECT user_id, min(gender) AS gender FROM activity_log GROUP BY user_id) USING (user_id)
"""


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deduplicated plays, errors, downgrades and cancellations per clock hour."""
    output_dir = _run_stream_to_completion(
        spark, monitoring.start_hourly_activity, _stream_log(spark, data_dir)
    )
    return monitoring.get_hourly_activity_table(spark, output_dir).current()


HOURLY_ACTIVITY_SQL = """
SELECT epoch_ms(date_trunc('hour', epoch_ms(ts_ms))) AS hour_start_ms, count(*) AS n_events,
       count(*) FILTER (page = 'NextSong') AS n_plays, count(*) FILTER (page = 'Error') AS n_errors,
       count(*) FILTER (page = 'Downgrade') AS n_downgrades,
       count(*) FILTER (page = 'Cancellation Confirmation') AS n_cancellations,
       n_errors / n_events AS error_rate
FROM (SELECT DISTINCT event_id, ts_ms, page FROM activity_log WHERE ts_ms IS NOT NULL)
GROUP BY hour_start_ms
"""


def stream_errors_before_cancel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each cancellation to the same user's errors in the preceding 24 hours."""
    output_dir = _run_stream_to_completion(
        spark, monitoring.start_error_links, _stream_log(spark, data_dir)
    )
    return monitoring.read_error_links(spark, output_dir)


ERROR_LINKS_SQL = """
SELECT DISTINCT user_id, c.event_id AS cancel_event_id, e.event_id AS error_event_id,
       c.ts_ms AS cancel_ts_ms, c.ts_ms - e.ts_ms AS ms_before, e.status
FROM activity_log c JOIN activity_log e USING (user_id)
WHERE user_id <> '' AND c.page = 'Cancellation Confirmation' AND e.page = 'Error'
  AND c.ts_ms - e.ts_ms BETWEEN 0 AND 86400000
"""


def stream_score_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest churn score for each user in the deliveries stream.

    Scores come from a random forest trained on the activity log.
    """
    history = read_log(spark, data_dir)
    model_dir = new_work_folder(spark, "model")
    train_scorer(history, model_dir)
    deliveries = stream_parquet(
        spark, table_path(data_dir, DELIVERIES), DELIVERY_SCHEMA
    )
    output_dir = _run_stream_to_completion(
        spark, users.start_user_scores, history, deliveries, model_dir
    )
    return users.get_live_users_table(spark, output_dir).current()
