"""Row predicates and related column helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def has_user() -> Column:
    """Check that the user id is neither null nor empty. Ids are opaque strings, never trimmed."""
    return col("user_id") != ""


def has_time() -> Column:
    """Check that the event timestamp is not null."""
    return col("ts_ms").isNotNull()


def is_probability(value: Column) -> Column:
    """Check that the value is in [0, 1]; null and NaN do not pass."""
    return value.between(0.0, 1.0)


def finite_or_null(value: Column) -> Column:
    """Cast the value to double, replacing NaN and infinities with null."""
    number = value.cast("double")
    return when(F.abs(number) < float("inf"), number)


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def any_flag(condition: Column) -> Column:
    """Aggregate to 1 if the condition is true for any row in the group, otherwise 0."""
    return F.max(flag(condition))


def column_named(name: str) -> Column:
    """Return the top-level column with this exact name, even if it contains dots or spaces."""
    return col("`" + name.replace("`", "``") + "`")
