"""Strict parsing of JSON Lines exports against the declared schema.

``from_json`` alone is too permissive for a load that must account for every line: it ignores text
after the first object, accepts the string ``"NaN"`` as a number, reformats numbers in string
fields, and cannot allow a bare ``NaN`` without allowing ``Infinity``. Nearly all lines take a fast
path and are parsed once. The rest fall back to tokenization (see ``json_tokens``).
"""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    from_json,
    lit,
    octet_length,
    struct,
    substring_index,
    when,
)

from ebbtide.schema import EVENT_FIELDS, EVENT_SCHEMA
from ebbtide.sources.json_tokens import (
    TOKEN_MARKER,
    TOKEN_CONVERTERS,
    STRICT_JSON_OPTIONS,
    CORRUPT_RECORD_COLUMN,
    tokenize_object,
)
from ebbtide.sources.tables import FILES_PER_BATCH, create_file_stream_reader

GOOD = "good"
QUARANTINED = "quarantined"
BLANK = "blank"
PARSED_SCHEMA = f"{EVENT_SCHEMA}, line string, outcome string"

# Column name to source JSON key, where the two differ.
_EXPORT_KEYS = {
    "user_id": "userId",
    "session_id": "sessionId",
    "item_in_session": "itemInSession",
    "ts_ms": "ts",
    "first_name": "firstName",
    "last_name": "lastName",
}
_KEYS = {column: _EXPORT_KEYS.get(column, column) for column in EVENT_FIELDS}

# Matches the start of a newline-prefixed string value that Spark may have reformatted: an array,
# a quoted "Infinity", a decimal number, or a 0 that may have been normalized from -0.
_MAYBE_REFORMATTED_PATTERN = r'\n(?:[\["]|-?\d+\.|0$)'


def read_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read plain or compressed text files from a path, glob or URI into a ``line`` column."""
    return spark.read.text(source, recursiveFileLookup=True).toDF("line")


def stream_lines(
    spark: SparkSession, source: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream existing and new text files from a directory into a ``line`` column."""
    return (
        create_file_stream_reader(spark, files_per_batch)
        .text(source, recursiveFileLookup=True)
        .toDF("line")
    )


def write_lines(lines_df: DataFrame, output_dir: str) -> None:
    """Write an export archived as a table of lines back to text files in a new directory."""
    lines_df.select("line").write.text(output_dir)


def read_json_log(
    spark: SparkSession,
    source: str,
    cache: bool = False,
    further_keys: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read an export's valid lines as typed events, for exploration without ingesting it.

    ``further_keys`` maps additional JSON keys to types from ``infer_schema``. Each becomes a
    column that is null where the key is missing or its value does not match the type.
    """
    further_keys = further_keys or {}
    if conflicting_names := {key.lower() for key in further_keys} & {
        *EVENT_FIELDS,
        "line",
        "outcome",
    }:
        raise ValueError(f"the columns {sorted(conflicting_names)} exist already")
    parsed_df = parse_lines(read_lines(spark, source), further_keys)
    events_df = parsed_df.where(col("outcome") == GOOD).drop("line", "outcome")
    return events_df.persist() if cache else events_df


def select_parsed_events(parsed_df: DataFrame) -> DataFrame:
    """Return the typed events from successfully parsed lines."""
    return parsed_df.where(col("outcome") == GOOD).select(*EVENT_FIELDS)


def select_quarantined_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the raw text of lines that failed to parse."""
    return parsed_df.where(col("outcome") == QUARANTINED).select("line")


def parse_lines(
    lines_df: DataFrame, further_keys: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse each ``line`` into one row with an ``outcome``: good, quarantined or blank.

    A line is good if it is exactly one JSON object whose numeric fields are absent, null or
    unquoted numbers of the declared type; a bare ``NaN`` is a number. Good lines populate the event
    columns, and quarantined lines keep their raw text in ``line``. In string fields, an unquoted
    value becomes compact JSON with its number formatting preserved. Keys are case-sensitive, and
    duplicate keys resolve to the last value. Values may have any length and depth, but Spark's
    parser rejects keys longer than 50,000 characters, so such lines are quarantined.
    """
    line, further_keys = col("line"), further_keys or {}
    marked_keys = (
        TOKEN_MARKER + key.replace("`", "``")
        for key in {*_KEYS.values(), *further_keys}
    )
    token_fields = ", ".join(f"`{key}`: string" for key in sorted(marked_keys))
    unparsed_line = when(col("event").isNull(), line)
    fast_path_event = lit(None) if further_keys else _event_from_struct(col("direct"))
    event = coalesce("event", _event_from_tokens(col("tokens"), further_keys))
    return with_outcome(
        lines_df.select("line", _parse_with_schema(line).alias("direct"))
        .select("line", fast_path_event.alias("event"))
        .withColumn(
            "tokens",
            tokenize_object(unparsed_line, f"struct<{token_fields}, end: string>"),
        )
        .select("line", event.alias("event"))
    )


def with_outcome(parsed_df: DataFrame) -> DataFrame:
    """Flatten the ``event`` struct, which is null unless the line is valid, and add ``outcome``."""
    line = col("line")
    outcome = (
        when(col("event").isNotNull(), GOOD)
        .when(line.rlike(r"(?U)\S"), QUARANTINED)
        .otherwise(BLANK)
    )
    return (
        # The explode blocks predicate pushdown, so downstream filters never re-evaluate the parser.
        parsed_df.select("line", explode(array("event")).alias("event"))
        .withColumn("outcome", outcome)
        .select(
            "event.*",
            when(col("outcome") == QUARANTINED, line).alias("line"),
            "outcome",
        )
    )


def _parse_with_schema(line: Column) -> Column:
    """Parse a line with the declared schema, only if it ends at its first closing brace."""
    schema_ddl = ", ".join(
        f"{_KEYS[column]} {data_type}" for column, data_type in EVENT_FIELDS.items()
    )
    ends_at_first_brace = (
        octet_length(substring_index(line, "}", 1)) == octet_length(line) - 1
    )
    return from_json(
        when(ends_at_first_brace, line),
        f"{schema_ddl}, {CORRUPT_RECORD_COLUMN} string",
        STRICT_JSON_OPTIONS,
    )


def _event_from_struct(parsed: Column) -> Column:
    event = struct(*(parsed[key].alias(column) for column, key in _KEYS.items()))
    string_values = (
        parsed[key] for column, key in _KEYS.items() if EVENT_FIELDS[column] == "string"
    )
    is_verbatim = ~concat_ws("\n", lit(""), *string_values).rlike(
        f"(?m){_MAYBE_REFORMATTED_PATTERN}"
    )
    return when(
        parsed.isNotNull() & parsed[CORRUPT_RECORD_COLUMN].isNull() & is_verbatim, event
    )


def _event_from_tokens(tokens: Column, further_keys: Mapping[str, str]) -> Column:
    values, validity_checks = [], [tokens.isNotNull()]
    for column, data_type in EVENT_FIELDS.items():
        token = tokens[TOKEN_MARKER + _KEYS[column]]
        value = TOKEN_CONVERTERS[data_type](token)
        values.append(value.alias(column))
        if data_type != "string":
            validity_checks.append(token.isNull() | value.isNotNull())
    values += [
        TOKEN_CONVERTERS[data_type](tokens[TOKEN_MARKER + key]).alias(key)
        for key, data_type in further_keys.items()
    ]
    return when(reduce(and_, validity_checks), struct(*values))
