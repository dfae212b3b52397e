"""Split each user's history into periods that end in a closing action, such as a cancellation."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc_nulls_last,
    floor,
    lit,
    spark_partition_id,
    when,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from ebbtide.functions.clock import DAY_MS
from ebbtide.functions.conditions import flag
from ebbtide.operators.skew import (
    explode_salts,
    find_hot_keys,
    salt_column,
    prefilter_by_key_hash,
)
from ebbtide.schema import PAGES
from ebbtide.sources.storage import materialize_as_parquet


@dataclass(frozen=True)
class PeriodSpec:
    """Column names and action values that define the periods in a log.

    The ``time`` column can be a date, a timestamp, or a number with ``day_length`` units per day.
    """

    user: str = "user_id"
    time: str = "ts_ms"
    action: str = "page"
    counted: str = PAGES.play
    closing: str = PAGES.cancel
    day_length: float = DAY_MS


PLAYS_BETWEEN_CANCELLATIONS = PeriodSpec()


def with_periods(
    log: DataFrame,
    spec: PeriodSpec = PLAYS_BETWEEN_CANCELLATIONS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the counted and closing events with ``is_closing`` and ``period`` columns.

    ``period`` is the number of the user's closing events at or after the row's timestamp. Period 0
    is therefore the open period, and an event that ties with a closing event belongs to the period
    being closed. Null timestamps sort first. Null and empty user ids are each treated as one user.
    ``keep`` lists extra columns to pass through. The log is scanned twice and shuffled once.
    """
    events = _select_events(log, spec, keep)
    timestamp_counts = _count_by_timestamp(events, spec)
    return _assign_periods(
        events, timestamp_counts, _count_by_day(timestamp_counts, spec), spec
    ).drop("_day")


def period_sizes(
    log: DataFrame, spec: PeriodSpec = PLAYS_BETWEEN_CANCELLATIONS
) -> DataFrame:
    """Return ``n_counted`` per user and period, omitting periods with no counted events.

    A user-day with no closing event falls within a single period, so its daily count is enough.
    Only events from the remaining days are shuffled and sorted.
    """
    events = _select_events(log, spec)
    day_keys = (spec.user, "_day")
    timestamp_counts = _count_by_timestamp(events, spec)
    daily_counts = _count_by_day(timestamp_counts, spec)
    closings = timestamp_counts.where("n_closing > 0")
    single_period_days = prefilter_by_key_hash(
        daily_counts, closings, *day_keys, how="left_anti"
    )
    period_events = _assign_periods(
        prefilter_by_key_hash(events, closings, *day_keys),
        timestamp_counts,
        prefilter_by_key_hash(daily_counts, closings, *day_keys),
        spec,
    )
    return (
        single_period_days.select(spec.user, col("n_later").alias("period"), "n_events")
        .union(
            period_events.where("is_closing = 0").select(spec.user, "period", lit(1))
        )
        .groupBy(spec.user, "period")
        .agg(F.sum("n_events").alias("n_counted"))
    )


def mean_period_size(
    log: DataFrame, spec: PeriodSpec = PLAYS_BETWEEN_CANCELLATIONS
) -> DataFrame:
    """Return the number and mean size of periods with counted events, including open periods."""
    return period_sizes(log, spec).agg(
        count("*").alias("n_periods"),
        coalesce(F.sum("n_counted"), lit(0)).alias("n_counted"),
        avg("n_counted").alias("mean_counted"),
    )


def _select_events(
    log: DataFrame, spec: PeriodSpec, keep: Sequence[str] = ()
) -> DataFrame:
    time = col(spec.time)
    action = col(spec.action)
    is_numeric = isinstance(log.schema[spec.time].dataType, NumericType)
    day = floor(time / spec.day_length) if is_numeric else time.cast("date")
    is_closing = flag(action == spec.closing).alias("is_closing")
    events = log.where(action.isin(spec.counted, spec.closing))
    return events.select(*keep, spec.user, action, time, is_closing, day.alias("_day"))


def _count_by_timestamp(events: DataFrame, spec: PeriodSpec) -> DataFrame:
    """Count each user's closing events per timestamp and all other events per day."""
    closing_time = when(col("is_closing") == 1, col(spec.time)).alias(spec.time)
    return materialize_as_parquet(
        events.groupBy(spec.user, "_day", closing_time).agg(
            count("*").alias("n_events"), F.sum("is_closing").alias("n_closing")
        )
    )


def _count_by_day(timestamp_counts: DataFrame, spec: PeriodSpec) -> DataFrame:
    """Count events per user and day, along with the user's closing events on later days."""
    window = Window.partitionBy(spec.user).orderBy(desc_nulls_last("_day"))
    n_later = F.sum("n_closing").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        timestamp_counts.groupBy(spec.user, "_day")
        .agg(F.sum("n_events").alias("n_events"), F.sum("n_closing").alias("n_closing"))
        .select(spec.user, "_day", "n_events", zeroifnull(n_later).alias("n_later"))
    )


def _assign_periods(
    events: DataFrame,
    timestamp_counts: DataFrame,
    daily_counts: DataFrame,
    spec: PeriodSpec,
) -> DataFrame:
    """Add ``period`` using a reverse-chronological running total within each user-day.

    Only marker rows contribute to the total: one for all later days, and one per closing
    timestamp, sorted before the events at that timestamp. Events with a hot key can therefore be
    salted arbitrarily, even if they all tie, as long as the markers are replicated to every salt.
    """
    day_keys = (spec.user, "_day")
    is_hot = find_hot_keys(timestamp_counts, *day_keys, weight="n_events")
    markers = timestamp_counts.where("n_closing > 0").unionByName(
        daily_counts.where("n_later > 0"), allowMissingColumns=True
    )
    markers = markers.drop("n_events").withColumn(
        "_salt", explode_salts(events, is_hot)
    )
    salt = salt_column(events, is_hot, col(spec.time), spark_partition_id())
    reverse_window = Window.partitionBy(*day_keys, "_salt").orderBy(
        *map(desc_nulls_last, ("n_later", spec.time, "n_closing"))
    )
    weight = coalesce("n_later", "n_closing", lit(0))
    period = F.sum(weight).over(
        reverse_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        events.withColumn("_salt", salt)
        .unionByName(markers, allowMissingColumns=True)
        .withColumn("period", period)
        .where(weight == 0)
        .select(*events.columns, "period")
    )
