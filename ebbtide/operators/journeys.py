"""User journey analyses. Events are ordered by timestamp, with ties broken by event id."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, struct, when

from ebbtide.functions.conditions import flag
from ebbtide.operators.cleaning import timed_events
from ebbtide.operators.events import flag_churn_events, flag_downgrade_events
from ebbtide.operators.ordering import OrderedGroups, first_per_group, number_rows
from ebbtide.operators.skew import find_hot_keys, join_lookup
from ebbtide.schema import PAGES, Pages
from ebbtide.sources.storage import materialize

EVENT_ORDER = ("ts_ms", "event_id")
_TIMELINE_COLUMNS = (
    "event_id",
    "ts_ms",
    "session_id",
    "item_in_session",
    "page",
    "artist",
    "length",
    "level",
    "churn",
    "downgrade",
)


def user_timelines(log: DataFrame, n: int = 10, pages: Pages = PAGES) -> DataFrame:
    """Return each user's first ``n`` rows, null timestamps first, with churn/downgrade flags."""
    first_events = first_per_group(
        _timeline_rows(log, pages), ["user_id"], EVENT_ORDER, n
    )
    return first_events.select("user_id", "position", *_TIMELINE_COLUMNS)


def user_timeline(
    log: DataFrame, user_id: str, n: int = 10, pages: Pages = PAGES
) -> DataFrame:
    """Return one user's first ``n`` rows in event order."""
    return user_timelines(log.where(col("user_id") == user_id), n, pages).orderBy(
        "position"
    )


def account_histories(
    log: DataFrame, user_ids: Sequence[str], pages: Pages = PAGES
) -> DataFrame:
    """Return the given users' full, ordered timelines. The id filter is pushed down to the scan."""
    events = _timeline_rows(log.where(col("user_id").isin(list(user_ids))), pages)
    numbered = number_rows(events, ["user_id"], EVENT_ORDER, "position")
    return numbered.select("user_id", "position", *_TIMELINE_COLUMNS).orderBy(
        "user_id", "position"
    )


def events_before_cancellation(
    log: DataFrame, n: int = 10, pages: Pages = PAGES
) -> DataFrame:
    """Return the ``n`` distinct events preceding each user's first cancellation, latest first."""
    events = timed_events(log).select("user_id", "event_id", "ts_ms", "page")
    sort_key = struct(*EVENT_ORDER)
    first_cancellations = materialize(
        events.where(pages.is_cancel)
        .groupBy("user_id")
        .agg(F.min(sort_key).alias("cancellation"))
    )
    prior_events = (
        join_lookup(
            events, first_cancellations, "user_id", find_hot_keys(events, "user_id")
        )
        .where(sort_key < col("cancellation"))
        .withColumn("ms_before", col("cancellation.ts_ms") - col("ts_ms"))
        .select("user_id", "event_id", "page", "ms_before")
        .distinct()
    )
    latest_first = ["ms_before", desc("event_id")]
    latest_events = first_per_group(
        prior_events, ["user_id"], latest_first, n, "steps_before"
    )
    return latest_events.select(
        "user_id", "steps_before", "event_id", "page", "ms_before"
    )


def level_history(log: DataFrame) -> DataFrame:
    """Build each user's subscription level history (SCD Type 2) from deduplicated events.

    Each row is a period of consecutive events at the same level. A period runs from its first event
    to the first event of the next period; the last one is open-ended.
    """
    events = (
        timed_events(log)
        .where(col("level") != "")
        .select("user_id", "level", *EVENT_ORDER)
    )
    ends_period = flag(col("next.level") != col("level"))
    ordered = _with_next_event(events, ["user_id"], ["level", "ts_ms"]).running_totals(
        {"n_ended": ends_period}
    )
    return (
        ordered.rows()
        .groupBy(
            "user_id", (col("n_ended") - ends_period + 1).alias("spell_no"), "level"
        )
        .agg(
            F.min("ts_ms").alias("from_ts_ms"),
            F.max(when(ends_period == 1, col("next.ts_ms"))).alias("to_ts_ms"),
            count("*").alias("n_events"),
        )
    )


def page_transitions(log: DataFrame) -> DataFrame:
    """Count page transitions within sessions; a null ``next_page`` marks the end of a session."""
    session_keys = ["user_id", "session_id"]
    events = timed_events(log).select(*session_keys, "page", *EVENT_ORDER)
    valid_events = events.where(col("session_id").isNotNull() & col("page").isNotNull())
    return (
        _with_next_event(valid_events, session_keys, ["page"])
        .rows()
        .groupBy("page", col("next.page").alias("next_page"))
        .agg(count("*").alias("n_moves"))
    )


def _timeline_rows(log: DataFrame, pages: Pages) -> DataFrame:
    flagged = flag_downgrade_events(flag_churn_events(log, pages), pages)
    return flagged.select("user_id", *_TIMELINE_COLUMNS)


def _with_next_event(
    events: DataFrame, keys: list[str], next_columns: list[str]
) -> OrderedGroups:
    """Deduplicate events and add a ``next`` struct holding the following event in each group.

    Duplicates are adjacent in the sort order, so keeping only the last copy removes redelivered
    events without an extra shuffle.
    """
    groups = OrderedGroups.slice_hot(
        events, keys, EVENT_ORDER, find_hot_keys(events, *keys)
    )
    is_last_copy = ~col("event_id").eqNullSafe(col("next.event_id"))
    return groups.with_next("next", ["event_id", *next_columns]).where(is_last_copy)
