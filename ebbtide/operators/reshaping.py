"""Reshape columns into rows so that a single table scan can report on many columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline_outer

from ebbtide.functions.conditions import column_named


def unpivot_as_strings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` into rows of ``column_name`` and string ``value``, keeping nulls."""
    string_df = df.select(
        *(column_named(name).cast("string").alias(name) for name in columns)
    )
    return string_df.unpivot([], None, "column_name", "value")


def aggregate_rows(df: DataFrame, agg_structs: Sequence[Column]) -> DataFrame:
    """Compute structs of aggregates over the whole table and return one row per struct."""
    return df.agg(array(*agg_structs).alias("rows")).select(inline_outer("rows"))
