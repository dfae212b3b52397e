"""Test JSON parsing and schema inference against a reference built on Python's json module.

All input lines, including the malformed ones, are synthetic.
"""

import gzip
import json
import re
from collections import defaultdict

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from ebbtide.plans import preparation
from ebbtide.queries.exports import infer_json_schema
from ebbtide.schema import EVENT_FIELDS
from ebbtide.sources import json_lines
from ebbtide.sources.json_discovery import infer_schema
from ebbtide.sources.tables import create_small_dataframe
from tests.samples import to_export_key
from tests.support import assert_same_rows, physical_plan, collect_rows, fetch_sql_rows

EDGE_CASE_LINES = [
    '{"userId":"1","ts":5,"length":2.5,"song":"a"}',
    ' { "ts" : 5 , "userId" : 18 } ',
    "{}",
    "",
    " \t ",
    "null",
    "null }",
    '""',
    '""}',
    "17",
    "[]",
    "[] }",
    '[{"ts":1}]',
    '{"ts":1} trailing',
    '{"ts":1}}',
    '{"ts":1}{"ts":2}',
    '{"ts":1},{"ts":2}',
    '{"ts":1},{"end":"end"}',
    '{"ts":1},{"end":"end"}]}',
    '{"ts":1}],"objects":[{"ts":2}',
    '{"ts":1,}',
    "{'ts':1}",
    "{ts:1}",
    "{NaN:1}",
    '{"ts":1/*c*/}',
    '{"ts":01}',
    '{"ts":+1}',
    '{"ts":-0}',
    '{"ts":1.0}',
    '{"ts":1e3}',
    '{"ts":"1"}',
    '{"ts":""}',
    '{"ts":true}',
    '{"ts":NaN}',
    '{"ts":[1]}',
    '{"status":9223372036854775807,"sessionId":-9223372036854775808}',
    '{"status":9223372036854775808}',
    '{"ts":"x","ts":5}',
    '{"ts":5,"ts":"x"}',
    '{"ts":5,"ts":null,"page":"a","page":"b"}',
    '{"TS":"x","userid":"1","Page":"a"}',
    '{"\\u0074s":7}',
    '{"length":3}',
    '{"length":123456789012345678901234567890}',
    '{"length":0.1234567890123456789,"x":{}}',
    '{"length":1e999}',
    '{"length":-1e999,"x":{}}',
    '{"length":NaN}',
    '{"length":-NaN}',
    '{"length":"NaN"}',
    '{"length":"NaN~"}',
    '{"length":"2.5"}',
    '{"length":""}',
    '{"length":Infinity}',
    '{"other":-Infinity}',
    '{"song":NaN,"artist":"NaN","page":"~","auth":"NaN~"}',
    '{"song":{"b" : [1, 2.5, "x y", NaN, "~", ""], "a": null},"page":true,"level":1.5}',
    '{"song":["a", "\\"", "\\\\"]}',
    '{"song":["é 🎷"]}',
    '{"song":"a}b","artist":"\\"}\\\\"}',
    '{"song":"\\ud83c\\udfb7 \\u00e9 \\n 🎷"}',
    '{"song":"bad \\x escape","page":"a"}',
    '{"other":"bad \\x,"page":"a"}',
    '{"song":"raw\ttab"}',
    '{"song":"cut off NaN',
    '{"player":{"on":1}',
    '{"player":{"on":1,"on":2},"_unreadable":"x","end":1}',
    '{"_unreadable":"x"}',
    "{1:2}",
    '{"song":"cut 12}',
    '{"ts":1 2}',
    '{"ts":1.}',
    '{"ts":--1}',
    '{"ts":1,"huge":' + "9" * 1200 + "}",
    '{"ts":1,"deep":' + "[" * 998 + "]" * 998 + "}",
    '{"ts":1,"deeper":' + '{"a":' * 1200 + "1" + "}" * 1201,
    json.dumps({"song": '\\"x' * 50_000, "player": {}}),
    json.dumps({"song": '\\"x' * 50_000})[:-5],
]


def read_object(line, **hooks):
    def parse_constant(name):
        if name != "NaN":
            raise ValueError(name)
        return float(name)

    try:
        is_object = isinstance(json.loads(line, parse_constant=parse_constant), dict)
    except ValueError:
        return None
    return json.loads(line, **hooks) if is_object else None


def is_bigint(value):
    return type(value) is int and -(2**63) <= value < 2**63


class NumericLiteral(str):
    """The original source text of a JSON number."""


def compact_json(value):
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(":".join(map(compact_json, item)) for item in value.items())
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(compact_json, value)) + "]"
    return (
        str(value)
        if isinstance(value, NumericLiteral)
        else json.dumps(value, ensure_ascii=False)
    )


def expected_row(line):
    null_values = (None,) * len(EVENT_FIELDS)
    if not line.strip():
        return (*null_values, None, "blank")
    fields, values = read_object(line), []
    for column, dtype in EVENT_FIELDS.items() if fields is not None else ():
        value = fields.get(to_export_key(column))
        if value is None or (dtype == "string" and isinstance(value, str)):
            values.append(value)
        elif dtype == "string":
            raw_fields = read_object(
                line, parse_int=NumericLiteral, parse_float=NumericLiteral
            )
            values.append(compact_json(raw_fields[to_export_key(column)]))
        elif dtype == "double" and type(value) in (int, float):
            values.append(float(value))
        elif dtype == "bigint" and is_bigint(value):
            values.append(value)
    is_valid = len(values) == len(EVENT_FIELDS)
    return (*values, None, "good") if is_valid else (*null_values, line, "quarantined")


def expected_schema(lines):
    type_names = {str: "string", bool: "boolean", tuple: "struct", list: "array"}
    types_by_key = defaultdict(set)
    for line in lines:
        for key, value in read_object(line, object_pairs_hook=tuple) or ():
            dtype = type_names.get(
                type(value), "bigint" if is_bigint(value) else "double"
            )
            types_by_key[key] |= set() if value is None else {dtype}
    promotions = {frozenset(["bigint", "double"]): "double"}
    return [
        (
            key,
            (
                min(types)
                if len(types) == 1
                else promotions.get(frozenset(types), "string")
            ),
            True,
        )
        for key, types in types_by_key.items()
    ]


def make_lines_df(spark, lines):
    return create_small_dataframe(
        spark, [(line,) for line in lines], "line string"
    ).repartition(2)


def test_parses_edge_case_lines(spark):
    parsed = json_lines.parse_lines(make_lines_df(spark, EDGE_CASE_LINES))
    assert_same_rows(parsed, list(map(expected_row, EDGE_CASE_LINES)))


def test_unquoted_values_in_string_fields_are_preserved_verbatim(spark):
    values = [
        "12345678.5",
        "1234567890123456789.1",
        "1234567890123456789.2",
        "1e999",
        "-1E+2",
    ]
    values.append("[" * 1200 + '"a \\" b",{"c":1.0}' + "]" * 1200)
    values += ["-0", "1.50", "9" * 1200, '["🎷",1.10]', '{"\\\\uD83C 🎷\\"":1e3}']
    lines = [
        f'{{"userId":{value}{suffix}}}'
        for value in values
        for suffix in ("", ',"x":{}')
    ]
    parsed = json_lines.parse_lines(make_lines_df(spark, lines))
    assert_same_rows(parsed.select("user_id"), [(value,) for value in values] * 2)


def test_extra_keys_become_columns(spark, tmp_path):
    lines = [
        '{"userId":1,"tz":2,"tags":["a",1.0],"ok":true}',
        '{"tz":"x"}',
        '{"ts":"x","tz":1}',
    ]
    (tmp_path / "a.json").write_text("\n".join(lines))
    extra_keys = {"tz": "bigint", "tags": "array", "ok": "boolean"}
    events = json_lines.read_json_log(spark, str(tmp_path), further_keys=extra_keys)
    assert events.columns == [*EVENT_FIELDS, *extra_keys]
    expected = [("1", 2, ["a", "1.0"], True), (None, None, None, None)]
    assert_same_rows(events.select("user_id", *extra_keys), expected)


def test_infers_schema_of_edge_case_lines(spark):
    schema = infer_schema(make_lines_df(spark, EDGE_CASE_LINES))
    assert_same_rows(schema, expected_schema(EDGE_CASE_LINES))


_text = st.text('aN~"\\{}[],: é🎷\n', max_size=6)
_scalars = st.one_of(st.none(), st.booleans(), st.integers(), _text, st.floats())
_values = st.one_of(
    _scalars, st.lists(_scalars, max_size=2), st.dictionaries(_text, _scalars)
)
_keys = st.sampled_from(["userId", "ts", "length", "song", "status", "extra", "Song"])
_objects = st.builds(
    json.dumps, st.dictionaries(_keys, _values, max_size=3), ensure_ascii=st.booleans()
)


@st.composite
def _corrupted_lines(draw):
    line = draw(_objects)
    start = draw(st.integers(0, len(line)))
    end = draw(st.sampled_from([start, start + 1, len(line)]))
    return (
        line[:start]
        + draw(st.sampled_from(["", '"', "}", "]", ",", " ", "NaN"]))
        + line[end:]
    )


def _is_valid_unicode(line):
    return not re.search(
        "[\ud800-\udfff]", json.dumps(read_object(line), ensure_ascii=False)
    )


@settings(max_examples=12, deadline=None, derandomize=True, phases=[Phase.generate])
@given(
    st.lists(
        st.one_of(_objects, _corrupted_lines().filter(_is_valid_unicode)), min_size=40
    )
)
def test_generated_and_corrupted_lines_match_reference(spark, lines):
    lines_df = make_lines_df(spark, lines)
    assert_same_rows(json_lines.parse_lines(lines_df), list(map(expected_row, lines)))
    assert_same_rows(infer_schema(lines_df), expected_schema(lines))


def test_infers_schema_of_boundary_values(spark):
    values = [
        '"a"',
        '"\\u00e9\\n"',
        '"\\x"',
        '"\t"',
        "0",
        "-7",
        "01",
        "1.",
        "1.50",
        "1e3",
        "1.5e3",
    ]
    values += [
        "9" * 18,
        "9" * 19,
        str(2**63 - 1),
        "null",
        "null5",
        "true",
        "",
        '"a""b"',
        "5 5",
    ]
    lines = [
        f'{{"n{n}":null,"k{n}":{value}, "z{n}": 1}}' for n, value in enumerate(values)
    ]
    assert_same_rows(infer_schema(make_lines_df(spark, lines)), expected_schema(lines))


def test_single_line_can_add_key_or_widen_type(spark):
    lines = ['{"a":1,"b":1,"c":null,"d":"2024-01-01"}'] * 50 + [
        '{"a":1.5,"b":[],"A":true}'
    ]
    assert_same_rows(
        infer_schema(make_lines_df(spark, lines)).drop("nullable"),
        [
            ("a", "double"),
            ("b", "string"),
            ("c", "string"),
            ("d", "string"),
            ("A", "boolean"),
        ],
    )


def test_infers_schema_of_full_export(spark, medium_dir):
    lines = [
        line
        for (line,) in fetch_sql_rows(medium_dir, "SELECT line FROM activity_lines")
    ]
    assert_same_rows(infer_json_schema(spark, medium_dir), expected_schema(lines))


def test_reads_nested_and_compressed_files_from_a_uri(spark, tmp_path):
    (tmp_path / "day=1").mkdir()
    (tmp_path / "a.json").write_bytes(b'{"userId":"a"}\r\n\r\nbroken\n')
    (tmp_path / "day=1" / "b.json.gz").write_bytes(gzip.compress(b'{"userId":"b"}'))
    events = json_lines.read_json_log(spark, tmp_path.as_uri(), cache=True)
    assert events.is_cached and events.dtypes == list(EVENT_FIELDS.items())
    assert sorted(collect_rows(events.select("user_id"))) == [("a",), ("b",)]
    events.unpersist()


def test_filters_do_not_duplicate_json_parsing(spark, tmp_path):
    (tmp_path / "a.json").write_text("{}")
    events = json_lines.read_json_log(spark, str(tmp_path))
    filtered = events.where("user_id != '' AND ts_ms > 0")
    # One parser for plain lines, one for tokens, and two for values nested beyond Spark's limit.
    assert physical_plan(filtered).count("from_json(") == 4


def load_and_profile(spark, base_dir, lines, fields=None):
    (base_dir / "export.json").write_text("\n".join(lines), encoding="utf-8")
    source = str(base_dir / "export.json")
    output = str(base_dir / "output")
    return preparation.load_and_profile(spark, source, output, fields)


def test_export_is_loaded_and_profiled_with_inferred_schema(spark, tmp_path):
    lines = [
        '{"n":9007199254740993,"x":NaN,"s":"","S":true,"":1,"line":[1.50,"a",null,{"b":"🎷"}]}',
        '{"n":9007199254740992,"x":-0.0,"s":1.0,"a.`b`":{"k":1,"k":[2],"K":null}}',
        '{"x":0,"s":"old","s":"1.0","none":null}',
        '{"x":1e999,"s":{"a" : 1}}',
        '{"x":3,"s":"{\\"a\\":1}"}',
        "broken",
        " ",
    ]
    run = load_and_profile(spark, tmp_path, lines)
    assert_same_rows(
        run.read("profile").drop("stored_as", "n_rows"),
        [
            ("", "bigint", 4, 0, 0, 1, 1.0, 1.0, 1.0),
            ("S", "boolean", 4, 0, 0, 1, None, None, None),
            ("a.`b`", "struct", 4, 0, 0, None, None, None, None),
            ("line", "array", 4, 0, 0, None, None, None, None),
            ("n", "bigint", 3, 0, 0, 2, 2.0**53, 2.0**53, 2.0**53),
            ("none", "string", 5, 0, 0, 0, None, None, None),
            ("s", "string", 0, 0, 1, 3, None, None, None),
            ("x", "double", 0, 1, 0, 4, 0.0, 3.0, 1.0),
        ],
    )
    stored = run.read("lines").collect()
    assert [row.line_ for row in stored if row.line_] == [
        ["1.50", "a", None, '{"b":"🎷"}']
    ]
    assert [row["a.`b`"] for row in stored if row["a.`b`"]] == [{"k": "[2]", "K": None}]
    assert [row.line for row in stored if row.outcome == "quarantined"] == ["broken"]


def test_explicit_schema_quarantines_lines_with_type_mismatches(spark, tmp_path):
    lines = ['{"ts":1e308,"other":1}', '{"ts":1.5e308}', '{"ts":"x"}']
    run = load_and_profile(spark, tmp_path, lines, {"ts": "double"})
    profile = run.read("profile").select("column_name", "n_rows", "mean_value")
    assert_same_rows(profile, [("ts", 2, 1.25e308)])
    assert collect_rows(json_lines.select_quarantined_lines(run.read("lines"))) == [
        (lines[2],)
    ]


@pytest.mark.parametrize("lines", [[], ["{}", "broken"]])
def test_export_without_keys_has_empty_profile(spark, tmp_path, lines):
    assert load_and_profile(spark, tmp_path, lines).read("profile").isEmpty()
