"""Parse JSON lines into *tokens* that preserve each value's exact text and JSON type.

Before parsing, each string is prefixed with a marker, and each number (including a bare ``NaN``)
is suffixed with one and quoted. Spark then reads every value as a string. This distinguishes
``"18"`` from ``18``, avoids lossy conversion through a double, and lets us cast explicitly.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_position,
    coalesce,
    concat,
    from_json,
    get,
    get_json_object,
    least,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

TOKEN_MARKER = "~"
CORRUPT_RECORD_COLUMN = "_unreadable"
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    "maxNestingDepth": str(2**31 - 1),
}

# Spark validates values at any nesting depth, but only serializes them to strings up to this one.
_MAX_COPIED_DEPTH = 1000

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"NaN|-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_SCALAR = rf'(?s)(?<!\\)"({_STRING_BODY})"|({_NUMBER})(?!\s*:)'
_MARKED_SCALAR = rf'(?s)("){TOKEN_MARKER}({_STRING_BODY}")|"([^"]+){TOKEN_MARKER}"'


def tokenize_object(line: Column, object_type: str = "map<string, string>") -> Column:
    """Return a line's marked keys and values, or null unless it is exactly one JSON object."""
    marked_json = regexp_replace(line, _SCALAR, f'"$2{TOKEN_MARKER}$1"')
    maybe_deep_json = when(octet_length(line) > 2 * _MAX_COPIED_DEPTH, marked_json)
    is_deep = _parse_single_object(maybe_deep_json, "struct<end: string>").isNotNull()
    return coalesce(
        _parse_single_object(marked_json, object_type),
        when(
            is_deep,
            _parse_single_object(_quote_nested_values(marked_json), object_type),
        ),
    )


def get_last_token(tokens: Column, key: Column | str) -> Column:
    """Return the token for a marked key, using the last occurrence if the key is duplicated."""
    position_from_end = array_position(reverse(map_keys(tokens)), key)
    return get(map_values(tokens), (size(tokens) - position_from_end).cast("int"))


def infer_token_type(token: Column) -> Column:
    """Infer a token's data type, returning null for a null token.

    The type is ``string``, ``struct``, ``array``, ``boolean``, ``bigint`` or ``double``.
    """
    return (
        when(token.startswith(TOKEN_MARKER), "string")
        .when(token.startswith("{"), "struct")
        .when(token.startswith("["), "array")
        .when(token.isin("true", "false"), "boolean")
        .when(as_integer(token).isNotNull(), "bigint")
        .when(token.isNotNull(), "double")
    )


def as_text(token: Column) -> Column:
    """Return strings unescaped and other values as compact JSON, preserving number formatting."""
    return (
        when(token.startswith(TOKEN_MARKER), substr(token, lit(len(TOKEN_MARKER) + 1)))
        .when(token.endswith(TOKEN_MARKER), _extract_numeric_literal(token))
        .otherwise(
            _unescape_surrogates(regexp_replace(token, _MARKED_SCALAR, "$1$2$3"))
        )
    )


def as_integer(token: Column) -> Column:
    """Cast an integer token that fits in 64 bits to bigint; return null for any other value."""
    # A failed cast incurs an internal exception, so exclude decimals, the common case, first.
    return when(~token.contains("."), _extract_numeric_literal(token)).try_cast(
        "bigint"
    )


def as_number(token: Column) -> Column:
    """Cast a numeric token to double; return null for any other value."""
    return _extract_numeric_literal(token).try_cast("double")


def as_boolean(token: Column) -> Column:
    """Convert a ``true`` or ``false`` token to boolean; return null for any other value."""
    return when(token.isin("true", "false"), token == "true")


def as_array(token: Column) -> Column:
    """Parse an array token, applying ``as_text`` to its elements; return null for non-arrays."""
    elements = from_json(
        when(token.startswith("["), token), "array<string>", STRICT_JSON_OPTIONS
    )
    return transform(elements, as_text)


def as_map(token: Column) -> Column:
    """Parse an object token into a map of ``as_text`` values; return null for non-objects."""

    def decode_entries(entries: Column) -> Column:
        keys = array_distinct(map_keys(entries))
        values = transform(keys, lambda key: get_last_token(entries, key))
        return map_from_arrays(transform(keys, as_text), transform(values, as_text))

    entries = from_json(
        when(token.startswith("{"), token), "map<string, string>", STRICT_JSON_OPTIONS
    )
    return transform(array(entries), decode_entries)[0]


TOKEN_CONVERTERS = {
    "string": as_text,
    "bigint": as_integer,
    "double": as_number,
    "boolean": as_boolean,
    "array": as_array,
    "struct": as_map,
}


def _parse_single_object(marked_json: Column, object_type: str) -> Column:
    """Parse a marked line as the first element of an array, followed by a sentinel object.

    The line is exactly one object if the second element is the sentinel, whose unmarked key
    ``end`` cannot occur in a marked line.
    """
    document = concat(lit('{"objects":['), marked_json, lit(',{"end":"end"}]}'))
    parsed = from_json(
        document,
        f"objects array<{object_type}>, {CORRUPT_RECORD_COLUMN} string",
        STRICT_JSON_OPTIONS,
    )

    def extract_valid_object(result: Column) -> Column:
        is_single_object = (
            result[CORRUPT_RECORD_COLUMN].isNull()
            & get(result["objects"], 1)["end"].isNotNull()
        )
        return when(is_single_object, get(result["objects"], 0))

    return transform(array(parsed), extract_valid_object)[0]


def _quote_nested_values(marked_json: Column) -> Column:
    """Replace each nested value in a valid, marked object with a string of its compact JSON."""

    def append_fragment(acc: Column, fragment: Column) -> Column:
        depth_before = acc["depth"]
        depth_after = (
            depth_before
            + fragment.isin("{", "[").cast("int")
            - fragment.isin("}", "]").cast("int")
        )
        encoded_fragment = (
            when(
                least(depth_before, depth_after) > 1,
                regexp_replace(fragment, r'["\\]', r"\\$0"),
            )
            .when(depth_after > 1, concat(lit('"'), fragment))
            .when(depth_before > 1, concat(fragment, lit('"')))
            .otherwise(fragment)
        )
        return struct(
            depth_after.alias("depth"),
            concat(acc["text"], encoded_fragment).alias("text"),
        )

    fragments = regexp_extract_all(marked_json, lit(rf'"{_STRING_BODY}"|\S'), 0)
    initial_state = struct(lit(0), lit("")).cast("struct<depth: int, text: string>")
    return aggregate(fragments, initial_state, append_fragment)["text"]


def _extract_numeric_literal(token: Column) -> Column:
    is_number = token.endswith(TOKEN_MARKER) & ~token.startswith(TOKEN_MARKER)
    return when(is_number, substring_index(token, TOKEN_MARKER, 1))


def _unescape_surrogates(nested_json: Column) -> Column:
    """Decode the surrogate escapes Spark writes in nested values for characters such as emoji.

    Everything else is escaped a second time, then the result is parsed as a single JSON string.
    """
    escaped = regexp_replace(nested_json, r"\\\\|\\(?!uD[89A-F])", "$0$0")
    quoted = concat(lit('["'), replace(escaped, lit('"'), lit('\\"')), lit('"]'))
    return coalesce(get_json_object(quoted, "$[0]"), nested_json)
