"""Event log filtering and data quality validation."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat_ws,
    count_if,
    isnan,
    lit,
    nullif,
    split,
    when,
)

from ebbtide.functions.conditions import (
    column_named,
    finite_or_null,
    has_time,
    has_user,
)
from ebbtide.schema import PAGES, Pages


def drop_anonymous(log: DataFrame) -> DataFrame:
    """Drop rows with a null or empty user id."""
    return log.where(has_user())


def timed_events(log: DataFrame) -> DataFrame:
    """Return the events that have both a user id and a valid timestamp."""
    return log.where(has_user() & has_time())


def anonymous_events(log: DataFrame) -> DataFrame:
    """Return signed-out events (empty user id). Null ids are data errors and are excluded."""
    return log.where(col("user_id") == "")


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns`` (default: all). Empty strings are kept."""
    dtypes = dict(df.dtypes)
    conditions = [lit(True)]
    for name in df.columns if columns is None else columns:
        conditions.append(column_named(name).isNotNull())
        if dtypes[name] in ("float", "double"):
            conditions.append(~isnan(column_named(name)))
    return df.where(reduce(and_, conditions))


def validation_rules(pages: Pages = PAGES) -> dict[str, Column]:
    """Return each rule's failure condition, keyed by rule name, in reporting order."""
    return {
        "no_user": coalesce("user_id", lit("")) == "",
        "no_session": col("session_id").isNull(),
        "no_time": col("ts_ms").isNull(),
        "no_page": coalesce("page", lit("")) == "",
        "bad_length": pages.is_play
        & (coalesce(finite_or_null(col("length")), lit(0.0)) <= 0),
    }


def with_failure_reasons(log: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Add ``reasons``: the comma-separated names of the rules a row fails, or null if none."""
    failed_rules = concat_ws(
        ",", *(when(condition, name) for name, condition in rules.items())
    )
    return log.withColumn("reasons", nullif(failed_rules, lit("")))


def rule_counts(validated: DataFrame, rules: Sequence[str]) -> DataFrame:
    """Count the failing rows per rule from ``reasons``, including rules with no failures."""
    reasons = split("reasons", ",")
    counts = validated.agg(
        *(count_if(array_contains(reasons, r)).alias(r) for r in rules)
    )
    return counts.unpivot([], None, "rule", "n_rows")
