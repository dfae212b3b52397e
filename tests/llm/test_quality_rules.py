import base64
import random
from collections import Counter

import zstandard

from ebbtide.llm.quality_rules import QualityRules, drop_low_quality, evaluate_quality
from ebbtide.llm.queries import quality_verdicts
from ebbtide.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    word_ngrams,
    split_words,
    with_colliding_columns,
)
from tests.support import assert_same_rows, physical_plan, collect_rows, fetch_sql_rows

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = word_ngrams(words, 3)
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map((text or "").count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def generate_encoded_noise(n_words):
    """Generate ``n_words`` words of Base85-encoded random bytes."""
    rng = random.Random(1)
    return " ".join(
        base64.b85encode(rng.randbytes(32)).decode() for _ in range(n_words)
    )


def test_counts_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c a b c d",
        "a b c",
        "<a|b> #1 $%&*",
        generate_prose(1, 300_000),
        "a a a a",
    ]
    expected = [(doc_id, *reference_counts(text)) for doc_id, text in enumerate(texts)]
    assert_same_rows(
        evaluate_quality(documents(spark, texts, 1)).select("doc_id", *COUNT_COLUMNS),
        expected,
    )


def test_each_rule_reports_its_rejection_reason(spark):
    repetitive_text = " ".join(f"{'abcdefghij' * 4}{n}" for n in range(100))
    cases = {
        generate_prose(1, 50): None,
        generate_prose(2, 20_000): None,
        generate_prose(1, 49): "too_short",
        None: "too_short",
        f"{generate_prose(3, 30)} " * 3: "repeated_words",
        repetitive_text: "repetitive",
        generate_encoded_noise(200): "incompressible",
        f"{repetitive_text} {generate_encoded_noise(100)}": "odd_chunks",
    }
    results = evaluate_quality(documents(spark, cases)).orderBy("doc_id").collect()
    assert [(row.reason, row.kept) for row in results] == [
        (reason, not reason) for reason in cases.values()
    ]
    assert results[3].ratio is None
    assert results[5].ratio == len(
        zstandard.compress(repetitive_text.encode(), 3)
    ) / len(repetitive_text)


def test_compression_ratio_bounds_depend_on_length():
    rules = QualityRules(bands=((10, 0.5, 0.9), (100, 0.2, 0.6)))
    assert [rules.band(length) for length in (0, 99, 100)] == [
        (0.5, 0.9),
        (0.5, 0.9),
        (0.2, 0.6),
    ]


def test_filter_returns_passing_rows_unchanged(spark):
    valid_text = generate_prose(1, 80)
    docs = with_colliding_columns(
        documents(
            spark, [(1, valid_text), (1, valid_text), (None, valid_text), (2, None)]
        )
    )
    assert_same_rows(drop_low_quality(docs), docs.where("text IS NOT NULL"))
    assert (
        drop_low_quality(docs.limit(0)).isEmpty()
        and evaluate_quality(docs.limit(0)).isEmpty()
    )


def test_quality_verdicts_matches_reference(spark, medium_dir):
    results = quality_verdicts(spark, medium_dir)
    assert "Exchange" not in physical_plan(results)
    texts = fetch_sql_rows(medium_dir, "SELECT doc_id, text FROM documents")
    assert_same_rows(
        results.select("doc_id", *COUNT_COLUMNS),
        [(doc_id, *reference_counts(text)) for doc_id, text in texts],
    )
    positive_labels = read_table(spark, medium_dir, "labels").where("quality = 1")
    passed_base = results.join(positive_labels, "doc_id").where("NOT base_failed")
    assert collect_rows(passed_base.select("kept").distinct()) == [(True,)]
