"""Exact data profiling for logs. Each profile scans its input once, regardless of column count."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count_if,
    grouping_id,
    inline,
    isnan,
    lit,
    row_number,
    stddev_samp,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from ebbtide.functions.clock import utc_date
from ebbtide.functions.conditions import column_named, finite_or_null, has_user
from ebbtide.operators.cleaning import anonymous_events
from ebbtide.operators.ordering import Order, number_rows
from ebbtide.operators.reshaping import aggregate_rows, unpivot_as_strings
from ebbtide.schema import PAGES, Pages

MEASURED_COLUMNS = ("length", "ts_ms")
CATEGORICAL_COLUMNS = ("page", "gender", "auth", "level", "method", "status")

_PROFILE_CELL_SCHEMA = """struct<column_name: string, is_nested: boolean, is_null: boolean,
    whole: bigint, real: double, text: string>"""


def row_count(df: DataFrame) -> DataFrame:
    """Return a single row with ``n_rows``."""
    return df.agg(F.count("*").alias("n_rows"))


def distinct_user_count(log: DataFrame) -> DataFrame:
    """Return a single row with the exact ``n_user_ids``; null and empty ids each count as one."""
    return log.select("user_id").distinct().agg(F.count("*").alias("n_user_ids"))


def audit(log: DataFrame, stage: str) -> DataFrame:
    """Summarize a log's size, missing ids and time range in one row labeled with ``stage``."""
    user_stats = log.groupBy("user_id").agg(
        F.count("*").alias("n_rows"),
        count_if(col("session_id").isNull()).alias("n_null_session"),
        F.min("ts_ms").alias("first_ts_ms"),
        F.max("ts_ms").alias("last_ts_ms"),
    )

    def sum_or_zero(count: Column) -> Column:
        return coalesce(F.sum(count), lit(0))

    user_id = col("user_id")
    n_rows = col("n_rows")
    return user_stats.agg(
        lit(stage).alias("stage"),
        sum_or_zero(n_rows).alias("n_rows"),
        F.count("*").alias("n_user_ids"),
        sum_or_zero(when(user_id == "", n_rows)).alias("n_empty_user"),
        sum_or_zero(when(user_id.isNull(), n_rows)).alias("n_null_user"),
        sum_or_zero(col("n_null_session")).alias("n_null_session"),
        F.min("first_ts_ms").alias("first_ts_ms"),
        F.max("last_ts_ms").alias("last_ts_ms"),
    )


def daily_volume(log: DataFrame, pages: Pages = PAGES) -> DataFrame:
    """Compute daily counts for load reconciliation. Rows without a timestamp get a null date."""
    user_days = log.groupBy(utc_date().alias("event_date"), "user_id").agg(
        F.count("*").alias("n_events"),
        lit(1).alias("n_users"),
        count_if(pages.is_play).alias("n_plays"),
        count_if(pages.is_cancel).alias("n_cancellations"),
    )
    count_cols = ("n_events", "n_users", "n_plays", "n_cancellations")
    return user_days.groupBy("event_date").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )


def numeric_summary(
    df: DataFrame,
    columns: Sequence[str] = MEASURED_COLUMNS,
    stages: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute count, mean, sample stddev, min and max of the finite values per stage and column.

    ``stages`` maps stage names to row predicates. It defaults to the raw log and the clean log.
    """
    if stages is None:
        stages = {"raw": lit(True), "clean": has_user()}

    def summarize_column(stage: str, name: str) -> Column:
        value = when(stages[stage], finite_or_null(column_named(name)))
        return struct(
            lit(stage).alias("stage"),
            lit(name).alias("column_name"),
            F.count(value).alias("n_values"),
            avg(value).alias("mean_value"),
            stddev_samp(value).alias("stddev_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )

    return aggregate_rows(
        df, [summarize_column(stage, name) for stage in stages for name in columns]
    )


def missing_value_counts(df: DataFrame) -> DataFrame:
    """Count the NaNs, nulls and empty strings in each column."""
    zero = lit(0).cast("bigint")
    counts = []
    for field in df.schema:
        value = column_named(field.name)
        is_float = isinstance(field.dataType, (FloatType, DoubleType))
        is_string = isinstance(field.dataType, StringType)
        counts.append(
            struct(
                lit(field.name).alias("column_name"),
                F.count("*").alias("n_rows"),
                (count_if(isnan(value)) if is_float else zero).alias("n_nan"),
                count_if(value.isNull()).alias("n_null"),
                (count_if(value == "") if is_string else zero).alias("n_empty"),
            )
        )
    return aggregate_rows(df, counts)


def numeric_totals(df: DataFrame) -> DataFrame:
    """Return a single row of control totals, with ``sum_<column>`` for each numeric column.

    Integers are summed as decimals, because a few million epoch timestamps overflow 64 bits. NaN
    and infinite values are excluded from the other sums.
    """
    numeric_fields = [
        field for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    integral_cols = [
        field.name
        for field in numeric_fields
        if isinstance(field.dataType, IntegralType)
    ]
    fractional_cols = [
        field.name for field in numeric_fields if field.name not in integral_cols
    ]
    return df.agg(
        *(
            F.sum(column_named(name).cast("decimal(38,0)")).alias(f"sum_{name}")
            for name in integral_cols
        ),
        *(
            F.sum(finite_or_null(column_named(name))).alias(f"sum_{name}")
            for name in fractional_cols
        ),
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n_events`` per ``column_name`` and ``value`` (cast to string), including nulls."""
    values = unpivot_as_strings(df, columns)
    return values.groupBy("column_name", "value").agg(F.count("*").alias("n_events"))


def distinct_values(
    df: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Return each column's distinct values with their sort ``position``.

    Nulls sort first. Numeric columns sort numerically and all others lexicographically.
    """
    numeric_cols = [
        name for name in columns if isinstance(df.schema[name].dataType, NumericType)
    ]
    numeric_value = when(col("column_name").isin(numeric_cols), col("value"))
    # Large integers can compare equal as doubles, so break ties on the bigint value.
    order_by = [numeric_value.cast("double"), numeric_value.try_cast("bigint"), "value"]
    values = value_counts(df, columns).drop("n_events")
    return number_rows(values, ["column_name"], order_by, "position")


def column_profiles(df: DataFrame) -> DataFrame:
    """Profile each column: missing values, exact distinct count, and numeric min, max and mean.

    Nested columns get only a null count. The table is scanned once regardless of column count,
    and values are partially aggregated before the shuffle.
    """
    cells = [_profile_cell(field) for field in df.schema]
    cells = array(*cells).cast(f"array<{_PROFILE_CELL_SCHEMA}>")
    values = df.select(inline(cells))
    count = col("count")
    fractional_value = col("real")
    numeric_value = coalesce(
        col("whole").cast("double"), finite_or_null(fractional_value)
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, count).otherwise(0))

    n_numeric = count_rows_where(numeric_value.isNotNull())
    scale = 2.0**-64
    # If the sum overflows, fall back to averaging scaled-down values and rescaling the result.
    mean = coalesce(
        finite_or_null(try_divide(F.sum(numeric_value * count), n_numeric)),
        try_divide(F.sum(numeric_value * scale * count), n_numeric) / scale,
    )
    return (
        values.groupBy(values.columns)
        .count()
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("n_rows"),
            count_rows_where(col("is_null")).alias("n_null"),
            count_rows_where(isnan(fractional_value)).alias("n_nan"),
            count_rows_where(col("text") == "").alias("n_empty"),
            when(~bool_or("is_nested"), count_if(~col("is_null"))).alias("n_distinct"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
            mean.alias("mean_value"),
        )
    )


def _profile_cell(field: StructField) -> Column:
    value = column_named(field.name)
    data_type = field.dataType
    is_nested = isinstance(data_type, (ArrayType, MapType, StructType))
    target_types = (
        ("bigint", isinstance(data_type, IntegralType)),
        ("double", isinstance(data_type, FractionalType)),
        ("string", not is_nested and not isinstance(data_type, NumericType)),
    )
    typed_values = (
        (value if matches else lit(None)).cast(dtype) for dtype, matches in target_types
    )
    cell = struct(lit(field.name), lit(is_nested), value.isNull(), *typed_values)
    return cell.cast(_PROFILE_CELL_SCHEMA)


def anonymous_pages(log: DataFrame) -> DataFrame:
    """Count events from signed-out visitors per page."""
    return anonymous_events(log).groupBy("page").agg(F.count("*").alias("n_events"))


def category_cube(
    df: DataFrame, columns: Sequence[str] = ("gender", "level")
) -> DataFrame:
    """Count events by each subset of ``columns``; ``grouping_id`` tells subtotals from nulls."""
    # Pre-aggregate so that the cube expands grouped counts rather than individual events.
    counts = df.groupBy(*columns).agg(F.count("*").alias("n_events"))
    return counts.cube(*columns).agg(
        grouping_id().cast("int").alias("grouping_id"),
        F.sum("n_events").alias("n_events"),
    )


def preview(df: DataFrame, n: int = 5, order_by: Order = ()) -> DataFrame:
    """Return the first ``n`` rows with their ``position``, or any ``n`` if no order is given."""
    if not order_by:
        return df.limit(n)
    position = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(position.alias("position"), "*")
