"""Mergeable aggregates (sums, minimums and maximums) used to build the user table.

Aggregates of any two sets of events merge into the aggregate of their union. The batch job, the
daily update and the streaming jobs therefore share one feature definition, and differ only in where
they store the aggregates. Only distinct session counts are not additive, so incremental jobs
persist *session markers* and count each marker the first time it appears.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    explode,
    get,
    lit,
    nullif,
    try_divide,
    when,
)

from ebbtide.functions.clock import days_between, hour_of_day
from ebbtide.functions.conditions import flag, has_time
from ebbtide.operators.encoding import string_array
from ebbtide.operators.skew import prefilter_by_key_hash
from ebbtide.schema import PAGES, Pages

_MERGE_FUNCTIONS = {
    "label": F.max,
    "gender": F.min,
    "first_ts_ms": F.min,
    "last_ts_ms": F.max,
    "last_batch_date": F.max,
    "n_events": F.sum,
    "n_plays": F.sum,
    "n_songs": F.sum,
    "n_timed_plays": F.sum,
    "play_hour_sum": F.sum,
    "n_errors": F.sum,
    "n_sessions": F.sum,
    "n_play_sessions": F.sum,
}


def build_event_aggregates(events: DataFrame, pages: Pages = PAGES) -> DataFrame:
    """Map each event to its contribution to the user and session aggregates."""
    is_timed_play = pages.is_play & has_time()
    batch_date = col("batch_date") if "batch_date" in events.columns else lit(None)
    return events.select(
        "user_id",
        "session_id",
        "gender",
        flag(pages.is_cancel).alias("label"),
        col("ts_ms").alias("first_ts_ms"),
        col("ts_ms").alias("last_ts_ms"),
        batch_date.cast("date").alias("last_batch_date"),
        lit(1).alias("n_events"),
        flag(pages.is_play).alias("n_plays"),
        flag(pages.is_play & col("song").isNotNull()).alias("n_songs"),
        flag(is_timed_play).alias("n_timed_plays"),
        when(is_timed_play, hour_of_day()).otherwise(0).alias("play_hour_sum"),
        flag(pages.is_error).alias("n_errors"),
    )


def merge_aggregates(aggregates: DataFrame, *keys: str) -> DataFrame:
    """Merge partial aggregates into one row per grouping key."""
    agg_columns = (
        name
        for name in aggregates.columns
        if name in _MERGE_FUNCTIONS and name not in keys
    )
    return aggregates.groupBy(*keys).agg(
        *(_MERGE_FUNCTIONS[name](name).alias(name) for name in agg_columns)
    )


def aggregate_by_session(events: DataFrame, pages: Pages = PAGES) -> DataFrame:
    """Aggregate by user and session id. A user's events with a null session id form one session."""
    return merge_aggregates(
        build_event_aggregates(events, pages), "user_id", "session_id"
    )


def aggregate_by_user(
    events: DataFrame, pages: Pages = PAGES, all_genders: list[str] | None = None
) -> DataFrame:
    """Aggregate events by user, with one scan and two shuffles of partially aggregated rows.

    Taking the minimum of a string column forces a sort aggregation. If ``all_genders`` lists the
    genders in these events, they are encoded as integer ranks so Spark can use hash aggregation.
    """
    if all_genders:
        sorted_genders = string_array(sorted(all_genders))
        encoded = events.withColumn(
            "gender", array_position(sorted_genders, col("gender")).cast("int")
        )
        return aggregate_by_user(encoded, pages).withColumn(
            "gender", get(sorted_genders, col("gender") - 1)
        )
    sessions = aggregate_by_session(events, pages).withColumns(
        {"n_sessions": lit(1), "n_play_sessions": flag(col("n_plays") > 0)}
    )
    return merge_aggregates(sessions, "user_id")


def extract_session_markers(aggregates: DataFrame) -> DataFrame:
    """Emit a session marker per aggregate row, plus an ``of_play`` marker if it has any plays."""
    markers = when(col("n_plays") > 0, lit([False, True])).otherwise(lit([False]))
    return aggregates.select("user_id", "session_id", explode(markers).alias("of_play"))


def find_new_session_markers(sessions: DataFrame, seen_markers: DataFrame) -> DataFrame:
    """Return the distinct markers of stored session aggregates that are not in ``seen_markers``.

    Filtering on the session id range lets Parquet skip old markers, and a key hash prefilter keeps
    the markers of other sessions out of the shuffle.
    """
    markers = extract_session_markers(sessions).distinct()
    session_id = col("session_id")
    min_id, max_id = sessions.agg(F.min(session_id), F.max(session_id)).first()
    candidates = seen_markers.where(
        session_id.between(lit(min_id), lit(max_id)) | session_id.isNull()
    )
    return markers.subtract(
        prefilter_by_key_hash(candidates, sessions, "user_id", "session_id")
    )


def accumulate_user_aggregates(
    new_markers: DataFrame, *aggregates: DataFrame
) -> DataFrame:
    """Merge batch or streaming aggregates by user and add the counts of new sessions.

    ``new_markers`` must hold the deduplicated session markers not yet counted in the aggregates.
    """
    combined = new_markers.select(
        "user_id",
        flag(~col("of_play")).alias("n_sessions"),
        flag(col("of_play")).alias("n_play_sessions"),
    )
    for aggregate in aggregates:
        combined = combined.unionByName(aggregate, allowMissingColumns=True)
    return merge_aggregates(combined, "user_id")


def with_behaviour_features(aggregates: DataFrame) -> DataFrame:
    """Add the features derived solely from a user's aggregates; undefined features are null."""
    return aggregates.withColumns(
        {
            "avg_play_hour": try_divide("play_hour_sum", "n_timed_plays"),
            "days_active": days_between("first_ts_ms", "last_ts_ms"),
            "avg_sess_songs": try_divide("n_songs", "n_play_sessions"),
            "n_errors": nullif("n_errors", lit(0)),
        }
    )
