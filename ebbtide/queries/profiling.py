"""Profiling queries for the raw log: summary statistics, distinct values and missing data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from ebbtide.functions.conditions import has_time
from ebbtide.operators import profiling, sketches
from ebbtide.operators.cleaning import drop_anonymous
from ebbtide.operators.events import flag_churn_events
from ebbtide.operators.journeys import EVENT_ORDER
from ebbtide.schema import EVENT_FIELDS
from ebbtide.sources.tables import read_log


def preview_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five earliest events, breaking ties deterministically."""
    return profiling.preview(
        read_log(spark, data_dir).where(has_time()), 5, EVENT_ORDER
    )


PREVIEW_LOG_SQL = """
SELECT (row_number() OVER (ORDER BY ts_ms, event_id))::INT AS position, *
FROM activity_log WHERE ts_ms IS NOT NULL
QUALIFY position <= 5
"""


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for song length and event time, before and after cleaning."""
    return profiling.numeric_summary(read_log(spark, data_dir))


NUMERIC_SUMMARY_SQL = " UNION ALL ".join(
    f"""
    SELECT '{stage}' AS stage, '{column}' AS column_name, count(x) AS n_values,
           avg(x) AS mean_value, stddev_samp(x) AS stddev_value,
           min(x) AS min_value, max(x) AS max_value
    FROM (SELECT {column}::DOUBLE AS x FROM activity_log WHERE {predicate}) WHERE isfinite(x)
    """
    for stage, predicate in [("raw", "true"), ("clean", "user_id <> ''")]
    for column in ["length", "ts_ms"]
)


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted distinct values of each categorical column."""
    return profiling.distinct_values(read_log(spark, data_dir))


DISTINCT_VALUES_SQL = " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name, x::VARCHAR AS value,
           row_number() OVER (ORDER BY x NULLS FIRST) AS position
    FROM (SELECT DISTINCT {column} AS x FROM activity_log)
    """ for column in ["page", "gender", "auth", "level", "method", "status"])


def missing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count NaNs, nulls and empty strings in each column."""
    return profiling.missing_value_counts(read_log(spark, data_dir))


MISSING_VALUE_COUNTS_SQL = " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name, count(*) AS n_rows,
           count(*) FILTER (typeof({column}) = 'DOUBLE' AND {column}::VARCHAR LIKE '%nan') AS n_nan,
           count(*) FILTER ({column} IS NULL) AS n_null,
           count(*) FILTER ({column}::VARCHAR = '') AS n_empty
    FROM activity_log
    """ for column in ["event_id", *EVENT_FIELDS])


def anonymous_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events from signed-out visitors by page."""
    return profiling.anonymous_pages(read_log(spark, data_dir))


ANONYMOUS_PAGES_SQL = """
SELECT page, count(*) AS n_events FROM activity_log WHERE user_id = '' GROUP BY page
"""


def numeric_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals for the cleaned log; ``sum_churn`` counts cancellation events."""
    totals = profiling.numeric_totals(flag_churn_events(read_log(spark, data_dir)))
    sum_cols = [name for name in totals.columns if name != "sum_churn"]
    return totals.select(
        *sum_cols, coalesce("sum_churn", lit(0)).cast("bigint").alias("sum_churn")
    )


NUMERIC_TOTALS_SQL = """
SELECT sum(event_id)::DECIMAL(38, 0) AS sum_event_id,
       sum(session_id)::DECIMAL(38, 0) AS sum_session_id,
       sum(item_in_session)::DECIMAL(38, 0) AS sum_item_in_session,
       sum(ts_ms)::DECIMAL(38, 0) AS sum_ts_ms,
       sum(status)::DECIMAL(38, 0) AS sum_status,
       sum(length) FILTER (isfinite(length)) AS sum_length,
       count(*) FILTER (page = 'Cancellation Confirmation') AS sum_churn
FROM activity_log WHERE user_id <> ''
"""


def category_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events in the cleaned log by gender and subscription level, with all subtotals."""
    return profiling.category_cube(drop_anonymous(read_log(spark, data_dir)))


CATEGORY_CUBE_SQL = """
SELECT gender, level, grouping(gender, level)::INT AS grouping_id, count(*) AS n_events
FROM activity_log WHERE user_id <> ''
GROUP BY CUBE (gender, level) HAVING count(*) > 0
"""


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each column."""
    return sketches.estimate_column_cardinality(read_log(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user IDs, songs and artists with a frequency of at least 0.5% in their column."""
    return sketches.find_frequent_values(
        read_log(spark, data_dir), ["user_id", "song", "artist"]
    )
