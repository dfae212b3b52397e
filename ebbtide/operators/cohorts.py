"""Cohort analyses comparing churned and retained users.

``users`` is the user table; ``log`` is the raw log. Log rows without a user id are ignored.
"""

from collections.abc import Sequence
from decimal import Decimal
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    desc,
    lit,
    max_by,
    signum,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from ebbtide.functions.clock import DAY_MS, epoch_day
from ebbtide.functions.conditions import any_flag
from ebbtide.operators.cleaning import drop_anonymous
from ebbtide.operators.ordering import first_per_group
from ebbtide.operators.reshaping import aggregate_rows
from ebbtide.operators.skew import find_hot_keys, join_lookup
from ebbtide.operators.users import count_events_per_user
from ebbtide.schema import FEATURES, PAGES, Pages
from ebbtide.sources.storage import materialize, materialize_as_parquet


def cohort_means(
    users: DataFrame, by: str = "label", columns: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute each cohort's size and column means. The means ignore nulls."""
    means = (avg(name).alias(f"mean_{name}") for name in columns)
    return users.groupBy(by).agg(count("*").alias("n_users"), *means)


def correlations(
    users: DataFrame, columns: Sequence[str] = ("label", *FEATURES)
) -> DataFrame:
    """Compute pairwise Pearson correlations, or null where either column is constant.

    Missing values must already be filled.
    """
    stddevs = {
        name: when(F.min(name) < F.max(name), stddev_pop(name)) for name in columns
    }

    def correlate(col_a: str, col_b: str) -> Column:
        corr = try_divide(covar_pop(col_a, col_b), stddevs[col_a] * stddevs[col_b])
        return struct(
            lit(col_a).alias("variable_a"),
            lit(col_b).alias("variable_b"),
            count("*").alias("n_users"),
            corr.alias("correlation"),
        )

    pairs = aggregate_rows(
        users, [correlate(*names) for names in combinations(columns, 2)]
    )
    corr = col("correlation")
    clamped = when(F.abs(corr) > 1, signum(corr)).otherwise(corr)
    return pairs.withColumn("correlation", clamped)


def action_rates(log: DataFrame, pages: Pages = PAGES) -> DataFrame:
    """Count visits by cohort and page: in total, per active day and per 100 plays."""
    events = drop_anonymous(log)
    user_days = events.groupBy("user_id", epoch_day().alias("day")).agg(
        any_flag(pages.is_cancel).alias("label"),
        count_if(pages.is_play).alias("n_plays"),
    )
    users = materialize(
        user_days.groupBy("user_id").agg(
            F.max("label").alias("label"),
            count("day").alias("n_days"),
            F.sum("n_plays").alias("n_plays"),
        )
    )
    cohort_totals = users.groupBy("label").agg(
        F.sum("n_days").alias("n_days"), F.sum("n_plays").alias("n_plays")
    )
    user_pages = materialize_as_parquet(events.groupBy("user_id", "page").count())
    visits = (
        join_lookup(user_pages, users, "user_id", find_hot_keys(user_pages, "user_id"))
        .groupBy("label", "page")
        .agg(F.sum("count").alias("n_events"), count("*").alias("n_users"))
    )
    return visits.join(broadcast(cohort_totals), "label").select(
        *visits.columns,
        try_divide("n_events", "n_days").alias("per_active_day"),
        try_divide(100 * col("n_events"), "n_plays").alias("per_100_plays"),
    )


def downgrade_vs_churn(log: DataFrame, pages: Pages = PAGES) -> DataFrame:
    """Compute churn by downgrade status, and the mean lead time from downgrade to cancellation."""
    first_downgrade = F.min(when(pages.is_downgrade, col("ts_ms")))
    first_cancellation = F.min(when(pages.is_cancel, col("ts_ms")))
    users = (
        drop_anonymous(log)
        .groupBy("user_id")
        .agg(
            any_flag(pages.is_downgrade).alias("downgraded"),
            any_flag(pages.is_cancel).alias("label"),
            (first_cancellation - first_downgrade).alias("lead_ms"),
        )
    )
    lead_days = when(col("lead_ms") >= 0, col("lead_ms") / DAY_MS)
    return users.groupBy("downgraded").agg(
        *_churn_aggregates(),
        count(lead_days).alias("n_warned"),
        avg(lead_days).alias("mean_warning_days"),
    )


def churn_by_attribute(
    log: DataFrame,
    attributes: Sequence[str] = ("gender", "level", "location"),
    pages: Pages = PAGES,
) -> DataFrame:
    """Compute the churn rate per attribute value, using each user's latest non-null value."""
    states = (
        drop_anonymous(log)
        .groupBy("user_id", *attributes)
        .agg(
            any_flag(pages.is_cancel).alias("label"),
            F.max(_event_sort_key()).alias("last_seen"),
        )
    )

    def get_latest(name: str) -> Column:
        sort_key = when(col(name).isNotNull(), col("last_seen"))
        return max_by(name, sort_key).cast("string").alias(name)

    users = states.groupBy("user_id").agg(
        F.max("label").alias("label"), *map(get_latest, attributes)
    )
    return (
        users.unpivot("label", list(attributes), "attribute", "value")
        .groupBy("attribute", "value")
        .agg(*_churn_aggregates())
    )


def top_artists(log: DataFrame, n: int = 10, pages: Pages = PAGES) -> DataFrame:
    """Return each cohort's top ``n`` artists by listeners, breaking ties by plays, then name."""
    plays = drop_anonymous(log).where(pages.is_play & (col("artist") != ""))
    listeners = plays.groupBy("user_id", "artist").count()
    users = materialize(count_events_per_user(log, pages))
    is_hot = find_hot_keys(users, "user_id", weight="n_events")
    artists = (
        join_lookup(listeners, users.select("user_id", "label"), "user_id", is_hot)
        .groupBy("label", "artist")
        .agg(count("*").alias("n_listeners"), F.sum("count").alias("n_plays"))
    )
    order = [desc("n_listeners"), desc("n_plays"), "artist"]
    top = first_per_group(artists, ["label"], order, n)
    return top.select("label", "position", "artist", "n_listeners", "n_plays")


def _event_sort_key() -> Column:
    """Pack the timestamp (nulls first) and event id into a single decimal sort key.

    Unlike a struct, a decimal does not require a sort-based aggregation.
    """
    null_sentinel_ms = -(2**50)
    ts_ms = coalesce("ts_ms", lit(null_sentinel_ms)).cast("decimal(16,0)")
    return ts_ms * lit(Decimal(2**64)) + col("event_id")


def _churn_aggregates() -> list[Column]:
    return [
        count("*").alias("n_users"),
        F.sum("label").alias("n_churned"),
        avg("label").alias("churn_rate"),
    ]
