"""Streaming jobs that monitor hourly activity and the errors that precede cancellations.

Late events must not be dropped, so both jobs retain every event they use as state. The state
tables are partitioned by date, and each micro-batch reads only the partitions it needs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, bool_or, col, count, count_if, explode, lit
from pyspark.sql.streaming import StreamingQuery

from ebbtide.functions.clock import DAY_MS, HOUR_MS, epoch_day, floor_to
from ebbtide.functions.conditions import has_time
from ebbtide.operators.cleaning import timed_events
from ebbtide.operators.skew import explode_salts, find_hot_keys, salt_column
from ebbtide.schema import PAGES, Pages
from ebbtide.sources.ledger import Ledger
from ebbtide.sources.storage import Run, materialize_as_parquet
from ebbtide.streaming.change_table import ChangeTable
from ebbtide.streaming.runtime import publish_with_state


def start_hourly_activity(
    log: DataFrame, output: str, interval: str | None = None, pages: Pages = PAGES
) -> StreamingQuery:
    """Count deduplicated events per UTC hour, updating an hour when late events arrive."""

    def update_hourly_counts(
        batch_df: DataFrame, previous_run: Run | None, run: Run
    ) -> DataFrame:
        events_by_hour = _update_event_state(batch_df, previous_run, run).groupBy(
            col("ts_ms").alias("hour_start_ms")
        )
        counts_df = events_by_hour.agg(
            count("*").alias("n_events"),
            count_if(pages.is_play).alias("n_plays"),
            count_if(pages.is_error).alias("n_errors"),
            count_if(pages.is_downgrade).alias("n_downgrades"),
            count_if(pages.is_cancel).alias("n_cancellations"),
            bool_or("is_new").alias("changed"),
        )
        error_rate = col("n_errors") / col("n_events")
        return (
            counts_df.where("changed")
            .drop("changed")
            .withColumn("error_rate", error_rate)
        )

    hour_start = floor_to("ts_ms", HOUR_MS).alias("ts_ms")
    events_df = log.where(has_time()).select("event_id", hour_start, "page")
    return publish_with_state(
        events_df,
        get_hourly_activity_table(log.sparkSession, output),
        interval,
        update_hourly_counts,
    )


def get_hourly_activity_table(spark: SparkSession, output: str) -> ChangeTable:
    """Return the change table written by ``start_hourly_activity``."""
    return ChangeTable(spark, output, ["hour_start_ms"])


def start_error_links(
    log: DataFrame,
    output: str,
    interval: str | None = None,
    within_ms: int = DAY_MS,
    pages: Pages = PAGES,
) -> StreamingQuery:
    """Link each cancellation to the same user's errors up to ``within_ms`` before it.

    Each link is written once, by the micro-batch in which the second of its two events arrives.
    """

    def link_errors(
        batch_df: DataFrame, previous_run: Run | None, run: Run
    ) -> DataFrame:
        candidates_df = _update_event_state(
            batch_df, previous_run, run, days_around=-(-within_ms // DAY_MS)
        )
        return _find_new_links(candidates_df, within_ms, pages)

    events_df = timed_events(log).where(pages.is_error | pages.is_cancel)
    events_df = events_df.select("event_id", "ts_ms", "user_id", "page", "status")
    return publish_with_state(
        events_df, _get_links_table(log.sparkSession, output), interval, link_errors
    )


def read_error_links(spark: SparkSession, output: str) -> DataFrame:
    """Read the error-to-cancellation links found so far."""
    return _get_links_table(spark, output).current()


def _get_links_table(spark: SparkSession, output: str) -> ChangeTable:
    return ChangeTable(spark, output, ["cancel_event_id", "error_event_id"])


def _update_event_state(
    batch_df: DataFrame, previous_run: Run | None, run: Run, days_around: int = 0
) -> DataFrame:
    """Store new events and return them with existing events within ``days_around`` of the batch.

    ``is_new`` flags the new events. Duplicates share a timestamp, so reading only these date
    partitions is enough to deduplicate.
    """
    incoming_df = materialize_as_parquet(
        batch_df.distinct().withColumn("day", epoch_day())
    )
    # Safe to collect: the number of distinct calendar days is bounded.
    batch_days = [day for (day,) in incoming_df.select("day").distinct().collect()]
    days_to_read = {
        day + offset
        for day in batch_days
        for offset in range(-days_around, days_around + 1)
    }
    ledger = Ledger.after(previous_run, "events", ["event_id"], partition_by=["day"])
    existing_df = ledger.read(like=incoming_df).where(
        col("day").isin(sorted(days_to_read))
    )
    new_df = incoming_df.join(existing_df, "event_id", "left_anti")
    ledger.add(run, new_df)
    return new_df.withColumn("is_new", lit(True)).unionByName(
        existing_df.withColumn("is_new", lit(False))
    )


def _find_new_links(events_df: DataFrame, within_ms: int, pages: Pages) -> DataFrame:
    """Range-join cancellations to preceding errors, keeping pairs with at least one new event.

    Events are assigned to time buckets of ``within_ms``, and each cancellation joins its own bucket
    and the previous one. Hot (user, bucket) keys are salted to spread their errors across all
    shuffle partitions.
    """
    time_bucket = floor_to("ts_ms", within_ms)
    errors_df = events_df.where(pages.is_error).withColumn("period", time_bucket)
    is_hot_key = find_hot_keys(errors_df, "user_id", "period")
    errors_df = errors_df.withColumn(
        "salt", salt_column(errors_df, is_hot_key, col("event_id"))
    )
    cancellations_df = (
        events_df.where(pages.is_cancel)
        .withColumn("period", explode(array(time_bucket - within_ms, time_bucket)))
        .withColumn("salt", explode_salts(events_df, is_hot_key))
    )
    ms_before = col("cancel.ts_ms") - col("error.ts_ms")
    return (
        cancellations_df.alias("cancel")
        .join(errors_df.alias("error"), ["user_id", "period", "salt"])
        .where(
            ms_before.between(0, within_ms)
            & (col("cancel.is_new") | col("error.is_new"))
        )
        .select(
            "user_id",
            col("cancel.event_id").alias("cancel_event_id"),
            col("error.event_id").alias("error_event_id"),
            col("cancel.ts_ms").alias("cancel_ts_ms"),
            ms_before.alias("ms_before"),
            "error.status",
        )
    )
