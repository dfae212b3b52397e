"""Activity and retention trends in UTC, computed from events with a user id and a timestamp.

Window functions here run over rows already aggregated by day or week, so window size is bounded by
the date range regardless of the number of events or users.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    desc,
    explode,
    first,
    lead,
    least,
    lit,
    product,
    sequence,
    when,
)

from ebbtide.functions.clock import days_between, epoch_day, hour_of_day, week_start_day
from ebbtide.functions.conditions import any_flag
from ebbtide.operators.cleaning import timed_events
from ebbtide.schema import PAGES, Pages


def plays_by_hour(log: DataFrame, pages: Pages = PAGES) -> DataFrame:
    """Count plays by hour of day across all dates. Hours with no plays are omitted."""
    plays = timed_events(log).where(pages.is_play)
    counts = plays.groupBy(hour_of_day().alias("hour")).agg(count("*").alias("n_plays"))
    return counts.orderBy("hour")


def daily_activity(
    log: DataFrame, trailing_days: int = 7, pages: Pages = PAGES
) -> DataFrame:
    """Count events and users per active date, plus exact distinct users over ``trailing_days``.

    Each active day keeps a user in the rolling count until their next active day, or until it
    leaves the window. Each user is thus counted once per date without a second distinct count.
    """
    day = col("day")
    counted_on = col("counted_on")
    next_active_day = lead(day).over(Window.partitionBy("user_id").orderBy(day))
    user_days = (
        timed_events(log)
        .groupBy("user_id", epoch_day().alias("day"))
        .agg(
            count("*").alias("n_events"),
            count_if(pages.is_play).alias("n_plays"),
            count_if(pages.is_error).alias("n_errors"),
            lit(1).alias("n_users"),
            any_flag(pages.is_cancel).alias("n_cancelling_users"),
        )
        .withColumn("last_day", least(next_active_day, day + trailing_days) - 1)
        .withColumn("counted_on", explode(sequence(day, "last_day")))
    )
    daily_metrics = ("n_events", "n_plays", "n_errors", "n_users", "n_cancelling_users")
    return (
        user_days.groupBy(date_from_unix_date(counted_on).alias("event_date"))
        .agg(
            *(
                F.sum(when(counted_on == day, col(name))).alias(name)
                for name in daily_metrics
            ),
            count("*").alias(f"n_users_{trailing_days}d"),
        )
        .where(col("n_events").isNotNull())
    )


def weekly_retention(log: DataFrame, pages: Pages = PAGES) -> DataFrame:
    """Compute weekly retention and cumulative cancellations for cohorts by first active week."""
    week = col("week")
    user_window = Window.partitionBy("user_id")
    user_weeks = (
        timed_events(log)
        .groupBy("user_id", week_start_day().alias("week"))
        .agg(bool_or(pages.is_cancel).alias("cancels"))
        .select(
            week,
            F.min(week).over(user_window).alias("cohort"),
            F.min(when(col("cancels"), week))
            .over(user_window)
            .alias("first_cancel_week"),
        )
    )
    cohort_weeks = user_weeks.groupBy("cohort", week).agg(
        count("*").alias("n_active"),
        count_if(week == col("first_cancel_week")).alias("n_first_cancellations"),
    )
    cumulative_window = Window.partitionBy("cohort").orderBy(week)
    cohort_size = first("n_active").over(cumulative_window)
    return cohort_weeks.select(
        date_from_unix_date("cohort").alias("cohort_week"),
        ((week - col("cohort")) / 7).cast("int").alias("week_offset"),
        cohort_size.alias("cohort_size"),
        "n_active",
        (col("n_active") / cohort_size).alias("retention"),
        F.sum("n_first_cancellations").over(cumulative_window).alias("n_cancelled"),
    )


def survival_curve(log: DataFrame, pages: Pages = PAGES) -> DataFrame:
    """Estimate the Kaplan-Meier curve for ``duration_days`` from first event to cancellation.

    Users who never cancel are right-censored on the date of their own last event.
    """
    first_cancellation = F.min(when(pages.is_cancel, col("ts_ms")))
    users = (
        timed_events(log)
        .groupBy("user_id")
        .agg(
            F.min("ts_ms").alias("start_ts_ms"),
            coalesce(first_cancellation, F.max("ts_ms")).alias("end_ts_ms"),
            first_cancellation.isNotNull().alias("cancelled"),
        )
    )
    durations = users.groupBy(
        days_between("start_ts_ms", "end_ts_ms").alias("duration_days")
    ).agg(
        count_if("cancelled").alias("n_cancelled"),
        count_if(~col("cancelled")).alias("n_censored"),
    )
    n_cancelled = col("n_cancelled")
    at_risk = F.sum(n_cancelled + col("n_censored")).over(
        Window.orderBy(desc("duration_days"))
    )
    survival = product(1 - n_cancelled / col("n_at_risk")).over(
        Window.orderBy("duration_days")
    )
    return durations.withColumn("n_at_risk", at_risk).select(
        "duration_days",
        "n_at_risk",
        "n_cancelled",
        "n_censored",
        survival.alias("survival"),
    )
