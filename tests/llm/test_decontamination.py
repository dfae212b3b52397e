import random
import re
from collections import Counter
from math import log1p

import pytest

from ebbtide.llm.decontamination import (
    MAX_WINDOW,
    LeakSearchConfig,
    drop_leaks,
    find_leaks,
    with_simhash,
)
from ebbtide.llm.queries import benchmark_leaks
from ebbtide.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_prose,
    word_ngrams,
    with_colliding_columns,
)
from tests.support import assert_same_rows, physical_plan, collect_rows, fetch_sql_rows


def make_benchmark_df(spark, rows):
    return create_small_dataframe(spark, list(rows), "item_id long, text string")


def test_simhash_matches_bitwise_majority(spark):
    rng = random.Random(1)
    word_hashes = [rng.getrandbits(64) - 2**63 for _ in range(40)]
    rows = [(word_hashes, 3, width) for width in range(1, MAX_WINDOW + 1)]
    windows = create_small_dataframe(
        spark, rows, "words array<long>, start int, width int"
    )
    for width, fingerprint in collect_rows(
        with_simhash(windows).select("width", "fingerprint")
    ):
        bit_counts = (
            sum(word_hash >> bit & 1 for word_hash in word_hashes[3 : 3 + width])
            for bit in range(64)
        )
        assert fingerprint % 2**64 == sum(
            (2 * count > width) << bit for bit, count in enumerate(bit_counts)
        )


@pytest.mark.parametrize(
    "search", [LeakSearchConfig(), LeakSearchConfig(radius=5, blocks=3)]
)
def test_fingerprints_within_hamming_radius_share_block_key(spark, search):
    rng = random.Random(1)
    flip_masks = [
        0,
        *(
            sum(1 << bit for bit in rng.sample(range(63), search.radius))
            for _ in range(500)
        ),
    ]
    fingerprints = create_small_dataframe(
        spark, [(-7 ^ mask, 12) for mask in flip_masks], "fingerprint long, width int"
    )
    original_keys, *neighbour_keys = (
        keys for (keys,) in fingerprints.select(search.block_keys()).collect()
    )
    indexed_keys = {
        key ^ error for key in original_keys for error in search.block_errors()
    }
    assert all(indexed_keys.intersection(keys) for keys in neighbour_keys)


def test_finds_verbatim_items_at_any_length_and_offset(spark):
    items = {n: generate_prose(n, n) for n in [*range(5, 45), 61, 62, 63, 400]}
    texts = {
        (
            n,
            offset,
        ): f"{generate_prose(1000 + n, offset)} {item.upper().replace(' ', ', ')}"
        for n, item in items.items()
        for offset in range(12)
    }
    docs = documents(
        spark, [*texts.values(), *EDGE_CASE_TEXTS, generate_prose(2000, 500)]
    )
    expected = [(doc_id, n, 1.0, offset) for doc_id, (n, offset) in enumerate(texts)]
    assert_same_rows(
        find_leaks(docs, make_benchmark_df(spark, items.items())), expected
    )


@pytest.mark.parametrize("route", ["spark", "as_if_huge"])
def test_similarity_uses_idf_weighted_shingles(spark, request, route):
    request.getfixturevalue(route)
    template = generate_prose(1, 40)
    long_item = generate_prose(2, 90)
    items = [long_item, *(f"{template} {generate_prose(n, 6)}" for n in range(10, 30))]
    texts = [
        f"{generate_prose(3, 30_000)} {replace_words(long_item, 45)}",
        replace_words(long_item, *range(40, 90, 8)),
        f"{template} {generate_prose(99, 30)}",
        f"{replace_words(items[1], 0)} and again {replace_words(items[1], 0)}",
    ]
    item_frequency = Counter(
        shingle for item in items for shingle in set(word_ngrams(item.split(), 5))
    )

    def reference_similarity(item, text):
        weights = {
            shingle: log1p(len(items) / item_frequency[shingle])
            for shingle in word_ngrams(item.split(), 5)
        }
        shared_shingles = weights.keys() & word_ngrams(text.split(), 5)
        return sum(map(weights.get, shared_shingles)) / sum(weights.values())

    assert_same_rows(
        find_leaks(documents(spark, texts), make_benchmark_df(spark, enumerate(items))),
        [
            (0, 0, reference_similarity(items[0], texts[0]), 30_000),
            (3, 1, reference_similarity(items[1], texts[3]), 1),
        ],
    )


def test_drop_leaks_handles_edge_cases_and_empty_input(spark):
    item = generate_prose(1, 20)
    null_id_item = generate_prose(2, 20)
    items = [
        (1, item),
        (1, item),
        (2, None),
        (3, ""),
        (4, "a b c"),
        (None, null_id_item),
    ]
    benchmark = with_colliding_columns(make_benchmark_df(spark, items))
    rows = [
        (1, item),
        (1, item),
        (None, item),
        (2, null_id_item),
        (2, null_id_item),
        (3, None),
        (4, "a b c"),
    ]
    docs = with_colliding_columns(documents(spark, rows))
    assert_same_rows(
        drop_leaks(docs, benchmark), docs.where("doc_id IS DISTINCT FROM 1")
    )
    assert_same_rows(drop_leaks(docs, benchmark.limit(0)), docs)
    assert drop_leaks(docs.limit(0), benchmark).isEmpty()


def test_benchmark_leaks_matches_substring_search(spark, medium_dir):
    def read_normalized_texts(table):
        rows = fetch_sql_rows(medium_dir, f"SELECT #1, text FROM {table}")
        return [
            (key, " ".join(["", *re.findall(r"[^\W_]+", text.lower()), ""]))
            for key, text in rows
        ]

    items = read_normalized_texts("benchmark")
    expected = [
        (doc_id, item_id)
        for doc_id, text in read_normalized_texts("documents")
        for item_id, item in items
        if item in text
    ]
    leaks = benchmark_leaks(spark, medium_dir)
    assert expected and not re.search("Python|Arrow|Pandas", physical_plan(leaks))
    assert_same_rows(
        leaks.where("similarity = 1").select("doc_id", "item_id"), expected
    )


def test_near_duplicate_recall_against_brute_force(spark):
    rng, texts, expected = random.Random(1), [], set()
    items = [generate_prose(n, 14 + n % 60).split() for n in range(120)]
    for doc_id in range(2400):
        item_id = doc_id % 120
        words = list(items[doc_id % 120])
        for position in rng.sample(range(len(words)), rng.randint(1, 2)):
            words[position : position + rng.randint(0, 1)] = ["edit"] * rng.randint(
                0, 1
            )
        texts.append(
            f"{generate_prose(1000 + doc_id, doc_id % 50)} {' '.join(words)} {generate_prose(999, 20)}"
        )
        shingles = set(word_ngrams(items[item_id], 5))
        if 0.8 <= len(shingles.intersection(word_ngrams(words, 5))) / len(shingles) < 1:
            expected.add((doc_id, item_id))
    benchmark = make_benchmark_df(spark, enumerate(map(" ".join, items)))
    actual = collect_rows(
        find_leaks(documents(spark, texts), benchmark).select("doc_id", "item_id")
    )
    assert len(expected.intersection(actual)) / len(expected) >= 0.95


@pytest.mark.parametrize("route", ["spark", "as_if_huge"])
def test_finds_all_near_duplicates_of_shortest_items(spark, request, route):
    request.getfixturevalue(route)
    rng, texts, expected = random.Random(2), [], []
    items = [generate_prose(n, 30 + n % 3).split() for n in range(60)]
    for doc_id in range(1200):
        # Apply one synthetic edit: substitute, delete or insert a word.
        item_id = doc_id % 60
        words = list(items[doc_id % 60])
        position = rng.randrange(30)
        n_deleted, n_inserted = rng.choice([(1, 1), (1, 0), (0, 1)])
        words[position : position + n_deleted] = ["edit"] * n_inserted
        texts.append(
            f"{generate_prose(1000 + doc_id, doc_id % 49)} {' '.join(words)} {generate_prose(999, 20)}"
        )
        shingles = set(word_ngrams(items[item_id], 5))
        containment = len(
            shingles.intersection(word_ngrams(texts[-1].split(), 5))
        ) / len(shingles)
        expected += [(doc_id, item_id, containment)] * (containment >= 0.8)
    benchmark = make_benchmark_df(spark, enumerate(map(" ".join, items)))
    actual = find_leaks(documents(spark, texts), benchmark).drop("first_word").collect()
    assert len(actual) == len(expected)
    assert_same_rows(actual, expected)
