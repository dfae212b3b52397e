"""The user feature table for model training, and related aggregates.

Functions that take the raw log ignore rows without a user id.
"""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    explode,
    lag,
    lit,
    sequence,
    when,
    zeroifnull,
)

from ebbtide.functions.clock import midnight_ms, week_start_day, weekday
from ebbtide.functions.conditions import any_flag
from ebbtide.operators.cleaning import drop_anonymous, timed_events
from ebbtide.operators.encoding import CategoryIndex
from ebbtide.operators.skew import find_hot_keys, join_lookup
from ebbtide.operators.tallies import (
    aggregate_by_session,
    aggregate_by_user,
    with_behaviour_features,
)
from ebbtide.operators.users import get_churned_users
from ebbtide.schema import FEATURES, PAGES, Pages
from ebbtide.sources.storage import materialize_as_parquet


def user_features(log: DataFrame, pages: Pages = PAGES, fill: bool = True) -> DataFrame:
    """Build one row per user with ``label`` (1 if they ever cancelled) and six features.

    ``avg_play_hour``   arithmetic mean of the UTC hour of their plays
    ``gender_dum``      their minimum gender string, indexed by descending event count
    ``days_active``     difference in UTC calendar days between their first and last event
    ``n_sessions``      number of distinct session ids, counting null as one
    ``avg_sess_songs``  mean plays with a title per session, over sessions with at least one play
    ``n_errors``        number of error page events

    A feature with no underlying events is 0, or null if ``fill`` is False. Features cover the full
    history, which cancellation truncates, so they leak the label and only describe past churn.
    Use ``features_at_cutoff`` for forecasting.
    """
    users, _ = features_and_genders(log, pages)
    return fill_undefined(users) if fill else users


def features_and_genders(
    log: DataFrame, pages: Pages = PAGES, gender_index: CategoryIndex | None = None
) -> tuple[DataFrame, CategoryIndex]:
    """Return the unfilled user table and its gender index, fitted on ``log`` if not provided."""
    events = drop_anonymous(log)
    fitted_index = CategoryIndex.fit(events, "gender")
    gender_index = gender_index or fitted_index
    users = with_features(
        aggregate_by_user(events, pages, fitted_index.values), gender_index
    )
    return users.select("user_id", "label", *FEATURES), gender_index


def with_features(user_aggregates: DataFrame, gender_index: CategoryIndex) -> DataFrame:
    """Add all six features to per-user aggregates, leaving undefined features null."""
    return gender_index.encode(
        with_behaviour_features(user_aggregates), "gender", "gender_dum"
    )


def fill_undefined(users: DataFrame) -> DataFrame:
    """Fill null and NaN with 0 in all numeric columns, as the models require."""
    return users.fillna(0)


def attach_features(users: DataFrame, *tables: DataFrame) -> DataFrame:
    """Left join additional feature tables, each with one row per user, on ``user_id``."""
    return reduce(
        lambda joined, table: joined.join(table, "user_id", "left"), tables, users
    )


def features_at_cutoff(
    log: DataFrame, cutoff: date, horizon_days: int = 28, pages: Pages = PAGES
) -> DataFrame:
    """Build the point-in-time user table as of 00:00 UTC on ``cutoff``.

    Includes only users who had not cancelled by then; ``label`` is 1 for those who cancel within
    ``horizon_days``. Features use only events before the cutoff, to prevent leakage.
    """
    ts_ms = col("ts_ms")
    start = midnight_ms(cutoff)
    end = midnight_ms(cutoff + timedelta(days=horizon_days))
    active = user_features(log.where(ts_ms < start), pages).where(col("label") == 0)
    churned = get_churned_users(log.where((ts_ms >= start) & (ts_ms < end)), pages)
    labelled = attach_features(
        active.drop("label"), churned.withColumn("label", lit(1))
    )
    return fill_undefined(labelled).select("user_id", "label", *FEATURES)


def session_summary(log: DataFrame, pages: Pages = PAGES) -> DataFrame:
    """Return the time range, event counts and cancellation flag per user and session id."""
    return aggregate_by_session(drop_anonymous(log), pages).select(
        "user_id",
        "session_id",
        col("first_ts_ms").alias("start_ts_ms"),
        col("last_ts_ms").alias("end_ts_ms"),
        "n_events",
        "n_plays",
        "n_songs",
        "n_errors",
        col("label").alias("cancelled"),
    )


def user_page_counts(log: DataFrame) -> DataFrame:
    """Count events and sessions per user and page, with the page's share of the user's events."""
    per_session = drop_anonymous(log).groupBy("user_id", "page", "session_id").count()
    per_page = materialize_as_parquet(
        per_session.groupBy("user_id", "page").agg(
            F.sum("count").alias("n_events"), count("*").alias("n_sessions")
        )
    )
    totals = per_page.groupBy("user_id").agg(F.sum("n_events").alias("n_all"))
    with_totals = join_lookup(
        per_page, totals, "user_id", find_hot_keys(per_page, "user_id")
    )
    return with_totals.withColumn("share", col("n_events") / col("n_all")).drop("n_all")


def weekly_user_snapshots(
    log: DataFrame, weeks: int = 4, pages: Pages = PAGES
) -> DataFrame:
    """Aggregate the trailing ``weeks`` per user and active week, with a next-week churn label.

    Events are pre-aggregated to one row per session and week. Each row is then exploded into every
    window that covers it, and only a session's first row in a window counts towards ``n_sessions``.
    """
    if weeks < 1:
        raise ValueError(f"weeks must be at least 1, not {weeks}")
    session_window = Window.partitionBy("user_id", "session_id").orderBy("week")
    session_weeks = (
        timed_events(log)
        .groupBy("user_id", "session_id", week_start_day().alias("week"))
        .agg(
            count_if(pages.is_play).alias("n_plays"),
            count_if(pages.is_error).alias("n_errors"),
            any_flag(pages.is_cancel).alias("cancelled"),
            bit_or(call_function("shiftleft", lit(1), weekday())).alias("weekdays"),
        )
        .withColumn("previous_week", lag("week").over(session_window))
    )
    # Age is the number of weeks before the snapshot; -1 is the week after it.
    age = col("age")
    exploded = session_weeks.withColumn(
        "age", explode(sequence(lit(-1), lit(weeks - 1)))
    )
    snapshot = col("week") + 7 * age
    in_window = age >= 0
    first_in_window = coalesce(col("previous_week") <= snapshot - 7 * weeks, lit(True))
    # Track active days as bitmasks; each bigint holds nine weeks (63 bits).
    day_mask = call_function("shiftleft", col("weekdays").cast("bigint"), 7 * (age % 9))
    active_days = sum(
        zeroifnull(bit_count(bit_or(when(age.between(min_age, min_age + 8), day_mask))))
        for min_age in range(0, weeks, 9)
    )
    return (
        exploded.groupBy("user_id", date_from_unix_date(snapshot).alias("week_start"))
        .agg(
            F.sum(when(in_window, col("n_plays"))).alias("n_plays"),
            F.sum(when(in_window, col("n_errors"))).alias("n_errors"),
            count_if(in_window & first_in_window).alias("n_sessions"),
            active_days.cast("long").alias("n_active_days"),
            any_flag(~in_window & (col("cancelled") == 1)).alias("cancels_next_week"),
            bool_or(age == 0).alias("is_active"),
        )
        .where("is_active")
        .drop("is_active")
    )
