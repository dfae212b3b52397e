"""Schema inference and parsing for JSON exports without a declared schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_set,
    explode_outer,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from ebbtide.sources.json_lines import with_outcome
from ebbtide.sources.json_tokens import (
    TOKEN_MARKER,
    TOKEN_CONVERTERS,
    as_text,
    infer_token_type,
    get_last_token,
    tokenize_object,
)

MAX_COLUMNS = 10_000


def infer_schema(lines_df: DataFrame) -> DataFrame:
    """Return one row per top-level key with its inferred type, ignoring non-object lines.

    All lines are scanned, so even a key or type that occurs once is detected. A mix of integers
    and other numbers widens to ``double``; other mixes and all-null keys become ``string``. Keys
    are processed as rows rather than columns, so an export may have any number of them.
    """
    observed_types = col("kinds")
    data_type = (
        when(size(observed_types) == 1, observed_types[0])
        .when(observed_types == lit(["bigint", "double"]), "double")
        .otherwise("string")
    )
    return (
        lines_df.select(tokenize_object(col("line")).alias("tokens"))
        .select(explode_outer("tokens").alias("key", "token"))
        .where(col("key").isNotNull())
        .select("key", infer_token_type(col("token")).alias("kind"))
        .distinct()
        .groupBy("key")
        .agg(sort_array(collect_set("kind")).alias("kinds"))
        .select(
            as_text(col("key")).alias("column_name"),
            data_type.alias("data_type"),
            lit(True).alias("nullable"),
        )
    )


def discover_fields(lines_df: DataFrame) -> dict[str, str]:
    """Collect ``infer_schema`` as a key-to-type mapping, raising if it exceeds ``MAX_COLUMNS``."""
    schema_rows = infer_schema(lines_df).orderBy("column_name").take(MAX_COLUMNS + 1)
    if len(schema_rows) > MAX_COLUMNS:
        raise ValueError(
            f"the export has over {MAX_COLUMNS} keys; name the ones to load"
        )
    return {row.column_name: row.data_type for row in schema_rows}


def resolve_column_names(fields: Mapping[str, str]) -> dict[str, str]:
    """Map each key to a unique column name, appending underscores to resolve collisions.

    Keys may differ only in case, be empty, or be ``line`` or ``outcome``; column names may not.
    """
    used_names = {"", "line", "outcome"}
    column_names = {}
    for key in fields:
        column_names[key] = key
        while column_names[key].upper().lower() in used_names:
            column_names[key] += "_"
        used_names.add(column_names[key].upper().lower())
    return column_names


def parse_objects(lines_df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Parse arbitrary keys into columns, with ``line`` and ``outcome`` as in ``parse_lines``.

    ``fields`` maps each key to a type from ``infer_schema``. A ``struct`` is loaded as a map of
    strings and an ``array`` as an array of strings, preserving nested values of any shape. Lines
    with a type mismatch are quarantined; fields inferred from the same data never mismatch.
    """
    if unknown_types := set(fields.values()) - set(TOKEN_CONVERTERS):
        raise ValueError(
            f"unknown types {sorted(unknown_types)}; choose from {list(TOKEN_CONVERTERS)}"
        )
    marked_keys = lit([TOKEN_MARKER + key for key in fields]).cast("array<string>")
    tokens = transform(marked_keys, lambda key: get_last_token(col("members"), key))
    values = []
    error_conditions = [col("members").isNull()]
    for index, (key, column_name) in enumerate(resolve_column_names(fields).items()):
        token = col("tokens")[index]
        value = TOKEN_CONVERTERS[fields[key]](token)
        values.append(value.alias(column_name))
        if fields[key] != "string":
            error_conditions.append(token.isNotNull() & value.isNull())
    event = when(~array_contains(array(*error_conditions), True), struct(*values))
    parsed_df = lines_df.select("line", tokenize_object(col("line")).alias("members"))
    return with_outcome(
        parsed_df.withColumn("tokens", tokens).select("line", event.alias("event"))
    )
