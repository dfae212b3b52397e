import random
import time
from collections import defaultdict
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from ebbtide.llm.compact_windows import (
    compact_windows,
    joint_windows,
    find_overlaps,
    sliding_jaccard,
)
from ebbtide.llm.queries import repeated_passages
from ebbtide.llm.repeated_passages import (
    _claims_among_variants,
    _shared_bounds,
    remove_repeated_passages,
    find_repeated_passages,
)
from ebbtide.llm.words import Words, odd_multipliers
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, replace_words, generate_prose
from tests.support import assert_same_rows, collect_rows, fetch_sql_rows

SPAN_COLUMNS = ["doc_id", "start_word", "end_word", "source_doc_id"]


def repeated_words(texts, ngram_size):
    """Map each document ID to the word positions in n-grams shared with a lower-ID document."""
    seen, repeated = set(), defaultdict(set)
    for doc_id, text in sorted(texts):
        hashes = list(
            map(
                hash,
                corpus.word_ngrams(
                    corpus.split_words(corpus.ascii_lower(text)), ngram_size
                ),
            )
        )
        for start in (
            start for start, ngram_hash in enumerate(hashes) if ngram_hash in seen
        ):
            repeated[doc_id].update(range(start, start + ngram_size))
        seen.update(hashes)
    return repeated


def assert_complete_and_sound(spans_df, texts):
    actual = defaultdict(set)
    shingle_matches = repeated_words(texts, 5)
    for doc_id, start, end, source_id in collect_rows(spans_df.select(SPAN_COLUMNS)):
        actual[doc_id].update(range(start, end))
        assert source_id < doc_id and {start, end - 1} <= shingle_matches[doc_id]
        assert len(shingle_matches[doc_id].intersection(range(start, end))) >= 0.9 * (
            end - start
        )
    exact_matches = repeated_words(texts, 50)
    assert exact_matches and all(
        positions <= actual[doc_id] for doc_id, positions in exact_matches.items()
    )


@pytest.mark.parametrize("n_values", [1, 5, 10_000])
def test_compact_windows_cover_each_passage_minhash_exactly_once(n_values):
    rng = np.random.default_rng(1)
    shingles = rng.choice(rng.integers(0, 2**64, n_values, np.uint64), 400)
    offsets = np.array([0, 0, 9, 19, 250, 400])
    windows = compact_windows(shingles, offsets, offsets[1:], span=10, n_hashes=2)
    actual = [
        (t, s, key) for key, t, _, *bounds, _ in zip(*windows) for s in range(*bounds)
    ]
    expected = [
        (
            text_idx,
            start,
            (shingles[start : start + 10] * multiplier).min().view(np.int64),
        )
        for multiplier in odd_multipliers(2)
        for text_idx in range(5)
        for start in range(offsets[text_idx], offsets[text_idx + 1] - 9)
    ]
    assert sorted(actual) == sorted(expected) and len(windows.key) < len(expected) / 3


def test_joint_windows_cover_all_combinations_with_differing_votes():
    rng = np.random.default_rng(2)
    offsets = np.array([0, 120, 125, 300])
    windows = compact_windows(
        rng.integers(0, 2**64, 300, np.uint64), offsets, offsets[1:], 10, 4
    )
    windows = windows.where(rng.random(len(windows.key)) < 0.8)
    votes = rng.integers(0, 2, (len(windows.key), 1))
    boundaries = np.arange(0, 300, 32)
    joint = joint_windows(windows, 3, votes, boundaries)
    expected = [
        (start, members)
        for start in range(300)
        for covering in [
            np.flatnonzero((windows.first <= start) & (start < windows.stop))
        ]
        for members in combinations(covering, 3)
        if len(set(votes[members, 0])) > 1
    ]
    actual = [
        (start, centre)
        for _, _, centre, *bounds, _ in zip(*joint)
        for start in range(*bounds)
    ]
    assert sorted(actual) == sorted(
        (start, windows.centre[indices[0]]) for start, indices in expected
    )
    assert len(set(joint.key)) == len({members for _, members in expected})
    assert (joint.first // 32 == (joint.stop - 1) // 32).all()


@pytest.mark.parametrize("n_values", [1, 7, 1000])
def test_sliding_jaccard_matches_set_based_reference(n_values):
    rng = np.random.default_rng(3)
    left, noise = rng.choice(rng.integers(0, 2**32, n_values, np.uint32), (2, 200))
    right = np.where(rng.random(200) < 0.3, noise, np.roll(left, 2))
    sets = ((set(left[i : i + 12]), set(right[i : i + 12])) for i in range(200))
    assert sliding_jaccard(left, right, 12).tolist() == [
        len(a & b) / len(a | b) for a, b in sets
    ]


def test_overlapping_ranges_are_trimmed_independently():
    candidate, source = np.array(
        [[9, 1, 2, 3, 4, 5, 9], [0, 1, 2, 3, 8, 5, 6]], np.uint32
    )
    first, last = _shared_bounds(candidate, source, np.array([0, 2]), np.array([5, 7]))
    assert (first.tolist(), last.tolist()) == ([1, 2], [3, 5])


def test_overlaps_count_within_a_group_only():
    first, stop, group = np.array([[0, 3, 6, 0, 20], [5, 8, 9, 9, 30], [1, 1, 1, 2, 1]])
    members, starts, ends = find_overlaps(first, stop, 2, group)
    assert list(zip(group[members], starts, ends)) == [(1, 3, 5), (1, 6, 8)]


def test_finds_exact_bounds_of_verbatim_and_edited_passages(spark):
    source = generate_prose(1, 2000).split()

    def build_text_with_quote(start, n, *edits):
        passage = replace_words(" ".join(source[start : start + n]), *edits)
        return f"{generate_prose(start, 30)} before {passage.title()} after {generate_prose(start + 1, 30)}"

    texts = [
        " ".join(source),
        build_text_with_quote(10, 50),
        build_text_with_quote(100, 49),
        build_text_with_quote(200, 700),
    ]
    texts += [
        build_text_with_quote(1000, 81, 40),
        build_text_with_quote(1100, 90, *range(0, 90, 12)),
        build_text_with_quote(1940, 60),
    ]
    texts += [f"{generate_prose(2, 60)} {generate_prose(2, 60)}", *EDGE_CASE_TEXTS]
    assert_same_rows(
        find_repeated_passages(documents(spark, texts)).select(SPAN_COLUMNS),
        [(1, 31, 81, 0), (3, 31, 731, 0), (4, 31, 112, 0), (6, 31, 91, 0)],
    )


def test_finds_hot_passages_and_passages_composed_of_earlier_shingles(
    spark, as_if_huge
):
    composite = generate_prose(1, 60)
    hot_passage = generate_prose(2, 55)
    shingles = map(" ".join, corpus.word_ngrams(composite.split(), 5))
    texts = [
        f"{shingle} {generate_prose(n, 60)}" for n, shingle in enumerate(shingles, 10)
    ]
    random.Random(1).shuffle(texts)
    texts += [
        composite,
        f"again {composite}",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[generate_prose(3, 220_000)] * 2,
    ]
    texts += [
        f"{generate_prose(n, n % 7)} {hot_passage} {generate_prose(n + 1000, 20)}"
        for n in range(100, 400)
    ]
    assert_complete_and_sound(
        find_repeated_passages(documents(spark, texts)), list(enumerate(texts))
    )


def test_removing_passages_preserves_other_text_rows_and_columns(spark):
    a = generate_prose(1, 60)
    b = generate_prose(2, 60)
    rows = [(1, f"{a} {b}"), (1, f"{a} {b}"), (None, a), (3, None), (4, "")]
    duplicates = [(2, f"\n Intro:\t{b}\nand  {a} The end.\n"), (5, a), (5, a)]
    docs_df = corpus.with_colliding_columns(documents(spark, rows + duplicates))
    deduplicated_df = remove_repeated_passages(docs_df)
    assert sorted(deduplicated_df.columns) == sorted(docs_df.columns)
    expected = [*rows, (2, "\n Intro:\tand  The end.\n"), (5, ""), (5, "")]
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)
    assert remove_repeated_passages(docs_df.limit(0)).isEmpty()


def test_query_is_complete_and_sound_on_documents_table(spark, medium_dir):
    texts = fetch_sql_rows(medium_dir, "SELECT doc_id, text FROM documents")
    assert_complete_and_sound(repeated_passages(spark, medium_dir), texts)


def test_recall_of_passages_without_full_length_exact_match(spark):
    rng = random.Random(1)
    sources = [generate_prose(n, 200) for n in range(300)]
    quotes = [
        replace_words(" ".join(text.split()[50:110]), rng.randrange(11, 49))
        for text in sources
    ]
    pairs = collect_rows(
        find_repeated_passages(documents(spark, sources + quotes))[
            "doc_id", "source_doc_id"
        ]
    )
    assert set(pairs) <= {(300 + n, n) for n in range(300)} and len(pairs) >= 0.98 * 300


@pytest.mark.parametrize("phrase_words", [5, 20])
def test_recall_of_edited_passages_composed_of_earlier_phrases(
    spark, as_if_huge, phrase_words
):
    rng = random.Random(2)
    passages = [generate_prose(n, 60) for n in range(100)]
    phrases = [
        ngram
        for text in passages
        for ngram in corpus.word_ngrams(text.split(), phrase_words)
    ]
    distractors = [
        f"{generate_prose(n, 45)} {' '.join(ngram)} ."
        for n, ngram in enumerate(phrases, 1000)
    ]
    # Variable-length prefixes shift the passages across page boundaries.
    sources = [
        f"{generate_prose(100 + n, 200 + n)} {text}" for n, text in enumerate(passages)
    ]
    quotes = [
        f"{generate_prose(200 + n, 300 - n)} {replace_words(text, rng.randrange(11, 49))}"
        for n, text in enumerate(passages)
    ]
    spans_df = find_repeated_passages(documents(spark, distractors + sources + quotes))
    pairs = collect_rows(spans_df["doc_id", "source_doc_id"])
    assert set(pairs) <= {
        (n + 100, n) for n in range(len(distractors), len(distractors) + 100)
    }
    assert len(pairs) >= 95


def find_near_duplicate_passage_docs(texts, votes=0):
    """Return the IDs of documents with a near-duplicate of a passage in an earlier document.

    A match requires Jaccard similarity >= 0.8 and at least `votes` shared MinHash values.
    """
    seen, duplicate_ids = [], set()
    for doc_id, text in enumerate(texts):
        shingles = Words.split(pa.array([text])).shingles(5)[:-4]
        passages = [
            (set(window), set(np.outer(window, odd_multipliers(6)).min(axis=0)))
            for window in corpus.word_ngrams(shingles, 46)
        ]
        matches = (
            x & y
            for a, x in passages
            for b, y in seen
            if len(a & b) / len(a | b) >= 0.8
        )
        if any(len(shared_hashes) >= votes for shared_hashes in matches):
            duplicate_ids.add(doc_id)
        seen += passages
    return duplicate_ids


@pytest.mark.parametrize("route", ["spark", "as_if_huge"])
def test_template_variants_match_when_first_occurrence_is_dissimilar(
    spark, request, route
):
    request.getfixturevalue(route)
    rng, texts, similar_ids, candidate_ids = random.Random(3), [], set(), set()
    for n in range(90):
        # Synthetic variants of a two-field template. The first is dissimilar to all later ones.
        fields = ["yz", *(rng.choices("abcd", k=2) for _ in range(6))]
        variants = [
            replace_words(replace_words(generate_prose(n, 60), 20, mark=a), 38, mark=b)
            for a, b in fields
        ]
        if n % 3 == 1:
            variants[:2] = [
                f"{variants[0]} {generate_prose(1000 + n, 170)} {variants[1]}"
            ]
        if n % 3 == 2:
            variants[0] = (
                f"{variants[0].split(maxsplit=12)[-1]} {generate_prose(1000 + n, 20)}"
            )
        similar_ids |= {
            len(texts) + doc_id for doc_id in find_near_duplicate_passage_docs(variants)
        }
        candidate_ids |= {
            len(texts) + doc_id
            for doc_id in find_near_duplicate_passage_docs(variants, votes=3)
        }
        texts += variants
    pairs = collect_rows(
        find_repeated_passages(documents(spark, texts))["doc_id", "source_doc_id"]
    )
    duplicate_ids = {doc_id for doc_id, _ in pairs}
    assert len(duplicate_ids) >= len(candidate_ids) >= 0.98 * len(similar_ids)
    assert candidate_ids <= duplicate_ids <= similar_ids
    assert all(
        a < b and find_near_duplicate_passage_docs([texts[a], texts[b]])
        for b, a in pairs
    )


def test_many_variants_match_across_tiles_with_few_candidate_pairs(spark, monkeypatch):
    candidate_dfs = []

    def capture_candidates(*args):
        candidate_dfs.append(_claims_among_variants(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr(
        "ebbtide.llm.repeated_passages._claims_among_variants", capture_candidates
    )
    # Each synthetic variant has two unique words, keeping pairwise similarity just below the threshold.
    template = generate_prose(1, 50)
    fields = [(a, b) for a, b in combinations(range(4, 46), 2) if b - a < 5]
    variants = [
        replace_words(template, *positions, mark=f"own{n}x")
        for n, positions in enumerate(fields * 4)
    ]
    near_duplicates = [
        replace_words(text, 25, mark=f"again{n}")
        for n, text in enumerate(variants[::20])
    ]
    texts = [template, *variants, *near_duplicates]
    pairs = collect_rows(
        find_repeated_passages(documents(spark, texts))["doc_id", "source_doc_id"]
    )
    assert set(pairs) <= {
        (1 + len(variants) + n, 1 + 20 * n) for n in range(len(near_duplicates))
    }
    candidate_ids = find_near_duplicate_passage_docs(texts, votes=3)
    assert {doc_id for doc_id, _ in pairs} >= candidate_ids and len(
        candidate_ids
    ) >= 0.9 * len(near_duplicates)
    assert candidate_dfs[0].count() < len(texts)


def test_materialized_steps_leave_no_shuffle_files(spark):
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    spans_df = find_repeated_passages(documents(spark, [generate_prose(1, 60)] * 2))
    deadline = time.monotonic() + 5
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - files_before
    assert_same_rows(spans_df.select(SPAN_COLUMNS), [(1, 0, 60, 0)])
