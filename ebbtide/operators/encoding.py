"""Categorical feature encoding.

Spark's ``StringIndexer`` collects all of a column's distinct values in one process. This module
collects them only for low-cardinality columns; otherwise it indexes and joins them as a table.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_repeat,
    coalesce,
    col,
    concat,
    desc,
    lit,
    when,
)

from ebbtide.operators.ordering import number_rows
from ebbtide.operators.profiling import value_counts
from ebbtide.operators.skew import find_hot_keys, join_lookup
from ebbtide.sources.storage import materialize
from ebbtide.sources.tables import create_small_dataframe

MAX_INLINE_VALUES = 64


def index_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Index each column's values from 0 by descending frequency, then by value, with null last."""
    return _index_by_frequency(value_counts(df, columns), ["column_name"])


def string_array(values: Sequence[str]) -> Column:
    """Return a string array literal, which may be empty."""
    return lit(list(values)).cast("array<string>")


@dataclass(frozen=True)
class CategoryIndex:
    """A 0-based index of one column's values, by descending frequency and then ascending value.

    ``counts`` holds ``n_events`` per non-null ``value`` and is the only state that needs saving.
    ``values`` lists the categories in index order, or is None above ``MAX_INLINE_VALUES`` of them.
    """

    counts: DataFrame
    size: int
    values: list[str] | None

    @classmethod
    def fit(cls, df: DataFrame, column: str) -> "CategoryIndex":
        """Fit the index on the non-null values of ``column``."""
        non_null = df.select(col(column).alias("value")).dropna()
        return cls.from_counts(non_null.withColumn("n_events", lit(1)))

    @classmethod
    def from_counts(cls, counts: DataFrame) -> "CategoryIndex":
        """Rebuild the index from saved counts, summing the counts of duplicate values."""
        counts = counts.groupBy("value").agg(F.sum("n_events").alias("n_events"))
        top_rows = counts.orderBy(desc("n_events"), "value").take(MAX_INLINE_VALUES + 1)
        if len(top_rows) > MAX_INLINE_VALUES:
            counts = materialize(counts)
            return cls(counts, counts.count(), None)
        counts = create_small_dataframe(
            counts.sparkSession, top_rows, "value string, n_events bigint"
        )
        return cls(counts, len(top_rows), [row.value for row in top_rows])

    def encode(self, df: DataFrame, column: str, output: str) -> DataFrame:
        """Add the index of ``column`` as a double; null and unseen values map to ``size``."""
        if self.values is None:
            lookup = _index_by_frequency(self.counts, []).select(
                col("value").alias(column), col("category_index").alias(output)
            )
            df = materialize(df)
            encoded = join_lookup(df, lookup, column, find_hot_keys(df, column), "left")
        else:
            position = array_position(string_array(self.values), col(column))
            encoded = df.withColumn(output, when(position > 0, position - 1))
        index = coalesce(output, lit(self.size)).cast("double")
        return encoded.select(*df.columns, index.alias(output))

    def one_hot(self, df: DataFrame, column: str, output: str) -> DataFrame:
        """Add a one-hot encoded array, which is all zeros for null and unseen values."""
        index = col(output).cast("int")
        zero = lit(0)
        indicator = concat(
            array_repeat(zero, index), lit([1]), array_repeat(zero, self.size - index)
        )
        return self.encode(df, column, output).withColumn(
            output, F.slice(indicator, 1, self.size)
        )


def _index_by_frequency(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    order = [col("value").isNull(), desc("n_events"), "value"]
    ranked = number_rows(counts, keys, order, "category_index")
    return ranked.withColumn(
        "category_index", (col("category_index") - 1).cast("double")
    )
