"""Approximate aggregations using mergeable sketches, where exact results need a large shuffle.

Each input partition produces a sketch of a few kilobytes, and a large log can have a million
partitions. Sketches are therefore merged in two stages, first within ``MERGE_GROUPS`` groups.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    struct,
    trunc,
    when,
    xxhash64,
)

from ebbtide.functions.clock import utc_date
from ebbtide.functions.conditions import column_named
from ebbtide.operators.cleaning import timed_events
from ebbtide.operators.reshaping import aggregate_rows, unpivot_as_strings

MERGE_GROUPS = 256
# HyperLogLog with 2**14 registers: at most 16 kB, and a standard error of 0.8%.
HLL_BITS = 14
# Maximum rank error of a quantile, as a fraction of the row count.
QUANTILE_ERROR = 0.001

QUANTILE_FEATURE_COLUMNS = (
    "avg_play_hour",
    "days_active",
    "n_sessions",
    "avg_sess_songs",
    "n_errors",
)
PERCENTILES = (5, 25, 50, 75, 95, 99)


def build_daily_user_sketches(log: DataFrame) -> DataFrame:
    """Return the event count and a HyperLogLog sketch of distinct ``users`` per UTC date."""
    partial_sketches = (
        _with_merge_group(
            timed_events(log).select("user_id", utc_date().alias("event_date"))
        )
        .groupBy("event_date", "_merge_group")
        .agg(
            count("*").alias("n_events"),
            hll_sketch_agg("user_id", HLL_BITS).alias("users"),
        )
    )
    return partial_sketches.groupBy("event_date").agg(
        F.sum("n_events").alias("n_events"), hll_union_agg("users").alias("users")
    )


def estimate_active_users(daily_sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into event counts and estimated users per day, week and month."""
    day = col("event_date")
    periods = daily_sketches.withColumns(
        {"day": day, "week": trunc(day, "week"), "month": trunc(day, "month")}
    ).unpivot(["n_events", "users"], ["day", "week", "month"], "grain", "period_start")
    return periods.groupBy("grain", "period_start").agg(
        F.sum("n_events").alias("n_events"),
        _estimate_distinct_count("users").alias("approx_users"),
    )


def estimate_column_cardinality(df: DataFrame) -> DataFrame:
    """Return the non-null count and approximate distinct count of each column."""
    # Hash the values first, because HLL sketches do not support doubles or empty strings.
    values = map(column_named, df.columns)
    hashes = df.select(*(when(value.isNotNull(), xxhash64(value)) for value in values))
    hashes = hashes.toDF(*(f"column_{index}" for index in range(len(df.columns))))
    partial_sketches = (
        _with_merge_group(hashes)
        .groupBy("_merge_group")
        .agg(
            *(count(column).alias(f"{column}_count") for column in hashes.columns),
            *(
                hll_sketch_agg(column, HLL_BITS).alias(column)
                for column in hashes.columns
            ),
        )
    )
    agg_structs = [
        struct(
            lit(name).alias("column_name"),
            coalesce(F.sum(f"{column}_count"), lit(0)).alias("n_values"),
            _estimate_distinct_count(column).alias("approx_distinct"),
        )
        for name, column in zip(df.columns, hashes.columns)
    ]
    return aggregate_rows(partial_sketches, agg_structs)


def find_frequent_values(
    df: DataFrame,
    columns: Sequence[str],
    min_share: float = 0.005,
    error: float = 0.001,
) -> DataFrame:
    """Find values that make up at least ``min_share`` of a column's non-null rows, in one pass.

    There are no false negatives, and no value with a share below ``min_share - error`` is returned.
    Each count is accurate to within ``error`` times the column's row count.
    """
    if not 0 < error < min_share:
        raise ValueError("error must be positive and smaller than min_share")
    # A sketch that tracks k items is off by at most 3.5 / k of the rows; size it for error / 2.
    max_items_tracked = ceil(7 / error)
    threshold = min_share - error / 2
    values = unpivot_as_strings(df, columns).where(col("value").isNotNull())
    partial_sketches = (
        _with_merge_group(values)
        .groupBy("column_name", "_merge_group")
        .agg(
            count("*").alias("n_values"),
            expr(f"approx_top_k_accumulate(value, {max_items_tracked})").alias(
                "sketch"
            ),
        )
    )
    merged_sketches = partial_sketches.groupBy("column_name").agg(
        F.sum("n_values").alias("n_values"),
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
    )
    items = inline(expr(f"approx_top_k_estimate(sketch, {max_items_tracked})"))
    return (
        merged_sketches.select(
            "column_name", "n_values", items.alias("value", "approx_count")
        )
        .where(col("approx_count") >= threshold * col("n_values"))
        .select("column_name", "value", "n_values", "approx_count")
    )


def compute_feature_quantiles(
    users: DataFrame,
    columns: Sequence[str] = QUANTILE_FEATURE_COLUMNS,
    percentiles: Sequence[int] = PERCENTILES,
    cohort_col: str = "label",
) -> DataFrame:
    """Compute approximate percentiles of each column per cohort, without interpolation."""
    fractions = [percentile / 100 for percentile in percentiles]
    accuracy = ceil(1 / QUANTILE_ERROR)
    cohort_stats = users.groupBy(cohort_col).agg(
        count("*").alias("n_users"),
        *(
            percentile_approx(col(name).cast("double"), fractions, accuracy).alias(name)
            for name in columns
        ),
    )
    percentile_pairs = explode(map_from_arrays(lit(list(percentiles)), "values"))
    return (
        cohort_stats.unpivot(
            [cohort_col, "n_users"], list(columns), "feature", "values"
        )
        .select(
            cohort_col,
            "feature",
            "n_users",
            percentile_pairs.alias("percent", "approx_value"),
        )
        .select(cohort_col, "feature", "percent", "n_users", "approx_value")
    )


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn("_merge_group", spark_partition_id() % MERGE_GROUPS)


def _estimate_distinct_count(sketch_col: str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch_col))
