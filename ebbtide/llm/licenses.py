"""Detect license statements in text using only built-in Spark functions, without a shuffle.

A hash lookup per word finds the keywords in a text, and only the rules for those keywords are
evaluated. Each word is prefixed with its index (`` 0:all 1:rights``) before matching, so every
match includes its own position.
"""

import json
import re
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    concat,
    flatten,
    from_json,
    get,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from ebbtide.llm.license_rules import BASE_RULES, RULES, Rule

# Word characters in lowercased text: digits, a-z and any non-ASCII character.
_WORD = r"[0-9a-z\x{80}-\x{10FFFF}]+"
_RULE_SCHEMA = (
    "struct<label: string, regex: string, confidence: double, rank: int, base: boolean>"
)


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    base_rules: Sequence[Rule] = BASE_RULES,
) -> DataFrame:
    """Scan each document's full text for license statements, returning one row per input row.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` summarize all base rule matches,
    using the zero-based index of each match's first word. ``detections`` lists the matches left
    after resolving overlaps: nested matches are dropped, and partially overlapping or identical
    spans are resolved by highest confidence, then by rule order. ``labels`` combines the detection
    and base labels, and ``score`` is the highest confidence of any match.

    Null or empty text gives zero words, empty label lists, null positions and a score of 0. Results
    depend only on the text, so duplicate rows and rows with null ids are scanned as usual. Other
    columns are ignored.
    """
    by_keyword = _build_rule_index(rules, base_rules)
    rule_index = from_json(
        lit(json.dumps(by_keyword)), f"map<string, array<{_RULE_SCHEMA}>>"
    )
    keywords = array_distinct(
        F.filter("words", lambda word: word.isin(list(by_keyword)))
    )
    numbered_words = transform(
        "words", lambda word, i: concat(lit(" "), i, lit(":"), word)
    )
    candidate_rules = flatten(
        transform("keywords", lambda keyword: rule_index[keyword])
    )
    # Reference ``numbered`` a second time so Spark does not inline and recompute it for every rule.
    candidate_rules = when(col("numbered").isNotNull(), candidate_rules).otherwise(
        array()
    )

    base_starts = col("base.start")
    labels = concat(col("base.label"), col("detections.label"))
    return (
        docs.select("doc_id", lower(coalesce("text", lit(""))).alias("text"))
        .select("doc_id", regexp_extract_all("text", lit(_WORD), 0).alias("words"))
        .withColumn("keywords", keywords)
        .withColumn(
            "numbered", when(size("keywords") > 0, array_join(numbered_words, ""))
        )
        .withColumn("matches", flatten(transform(candidate_rules, _find_rule_matches)))
        .withColumn("base", F.filter("matches", lambda match: match["base"]))
        .transform(_resolve_overlaps)
        .select(
            "doc_id",
            size("words").cast("long").alias("n_words"),
            size("base").cast("long").alias("n_base"),
            array_min(base_starts).alias("first_word"),
            array_max(base_starts).alias("last_word"),
            _label_list(col("base.label")).alias("base_labels"),
            _label_list(labels).alias("labels"),
            coalesce(array_max("matches.confidence"), lit(0.0)).alias("score"),
            transform("detections", lambda d: d.dropFields("rank", "base")).alias(
                "detections"
            ),
        )
    )


def _build_rule_index(
    rules: Sequence[Rule], base_rules: Sequence[Rule]
) -> dict[str, list[dict]]:
    """Compile the rules and group them by keyword. A lower ``rank`` means higher priority."""
    index = defaultdict(list)
    for rank, rule in enumerate(
        sorted([*rules, *base_rules], key=lambda rule: -rule.confidence)
    ):
        index[rule.keyword].append(
            {
                "label": rule.label,
                "regex": _to_numbered_word_regex(rule.pattern),
                "confidence": rule.confidence,
                "rank": rank,
                "base": rule in base_rules,
            }
        )
    return index


def _to_numbered_word_regex(pattern: str) -> str:
    pattern = f" (?:{pattern})".replace("V", "(version |ver |v |v)?")
    pattern = re.sub(
        r"[ _]", lambda match: r"(?: \d+:)" if match[0] == " " else "[^ :]+", pattern
    )
    return pattern + "(?![^ ])"


def _find_rule_matches(rule: Column) -> Column:
    def parse_match(match: Column) -> Column:
        start = substring_index(match, ":", 1).cast("long")
        end = start + size(split(match, ":")) - 1
        rule_fields = (
            rule[name].alias(name) for name in ("label", "confidence", "rank", "base")
        )
        return struct(start.alias("start"), end.alias("end"), *rule_fields)

    return transform(regexp_extract_all("numbered", rule["regex"], 0), parse_match)


def _resolve_overlaps(scanned: DataFrame) -> DataFrame:
    """Resolve overlapping ``matches`` and add the result as ``detections``.

    Keeps the longest match at each start position, breaking ties by rank, then drops matches that
    are nested in another or overlap a higher-priority one.

    A sweep with ``aggregate`` would copy its accumulator at every step, taking minutes on a text
    with thousands of notices. Instead, each match is compared only with those starting in its span.
    """

    def to_sort_key(match: Column) -> Column:
        return struct(
            match["start"], -match["end"], match["rank"], match.alias("match")
        )

    def is_first_at_position(match: Column, i: Column) -> Column:
        return ~match["start"].eqNullSafe(get("ordered", i - 1)["start"])

    def pick_nested(earlier: Column, later: Column) -> Column:
        return when(later["end"] <= earlier["end"], later)

    def pick_lower_priority(earlier: Column, later: Column) -> Column:
        lower_priority = when(earlier["rank"] < later["rank"], later).otherwise(earlier)
        return when(later["start"] < earlier["end"], lower_priority)

    return (
        scanned.withColumn(
            "ordered", sort_array(transform("matches", to_sort_key))["match"]
        )
        .withColumn("leading", F.filter("ordered", is_first_at_position))
        .withColumn("outermost", _filter_dominated_matches("leading", pick_nested))
        .withColumn(
            "detections", _filter_dominated_matches("outermost", pick_lower_priority)
        )
    )


def _filter_dominated_matches(
    column: str, pick_dominated: Callable[[Column, Column], Column]
) -> Column:
    """Drop matches dominated by a neighbor. ``pick_dominated`` returns the one to drop, or null.

    Start positions must be strictly increasing, so a k-word match overlaps fewer than k later ones.
    """

    def get_span(i: Column) -> Column:
        fields = (get(column, i)[name].alias(name) for name in ("start", "end", "rank"))
        return struct(*fields, i.alias("n"))

    def find_dominated(match: Column, i: Column) -> Column:
        next_indices = sequence(i + 1, i + (match["end"] - match["start"]).cast("int"))
        return transform(
            next_indices, lambda j: pick_dominated(get_span(i), get_span(j))["n"]
        )

    all_indices = transform(column, lambda _, i: i)
    remaining_indices = array_except(
        all_indices, flatten(transform(column, find_dominated))
    )
    return transform(remaining_indices, lambda i: get(column, i))


def _label_list(labels: Column) -> Column:
    return array_join(array_sort(array_distinct(labels)), ",")
