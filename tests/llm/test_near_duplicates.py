import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from ebbtide.llm.components import connected_components
from ebbtide.llm.minhash import SignatureScheme, shingle_sets
from ebbtide.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from ebbtide.llm.queries import near_duplicate_groups
from ebbtide.sources.tables import create_small_dataframe
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, replace_words, generate_prose
from tests.support import assert_same_rows, collect_rows, fetch_sql_rows


def find_component_roots(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def reference_clusters(texts, shingle_size):
    shingles_by_doc = {}
    inverted_index = defaultdict(list)
    edges = []
    for doc_id, text in texts:
        words = corpus.split_words(corpus.ascii_lower(text))
        shingles = shingles_by_doc[doc_id] = (
            set(corpus.word_ngrams(words, min(shingle_size, len(words))))
            if words
            else set()
        )
        for other_id, n_shared in Counter(
            other_id for shingle in shingles for other_id in inverted_index[shingle]
        ).items():
            if 100 * n_shared >= 80 * (
                len(shingles) + len(shingles_by_doc[other_id]) - n_shared
            ):
                edges.append((doc_id, other_id))
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    roots = find_component_roots(shingles_by_doc, edges)
    return [
        (node, len(shingles_by_doc[node]), roots[node], node == roots[node])
        for node in shingles_by_doc
    ]


def test_handles_edge_case_texts_and_threshold_boundary(spark):
    base_words = generate_prose(1, 103).split()
    at_threshold = " ".join(base_words[:83])
    below_threshold = " ".join(base_words[21:])
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two WORDS",
        "ÜNÏ",
        "ünï",
        " ".join(base_words),
        at_threshold,
    ]
    texts += [
        below_threshold,
        generate_prose(2, 250_000),
        replace_words(generate_prose(2, 250_000), 7, 70_000),
    ]
    expected = reference_clusters(enumerate(texts), 4)
    assert [is_kept for *_, is_kept in expected[-5:]] == [
        True,
        False,
        True,
        True,
        False,
    ]
    assert_same_rows(
        find_near_duplicates(documents(spark, texts), NearDuplicateConfig(4)), expected
    )


def test_buckets_larger_than_tile_size_preserve_connectivity(spark, as_if_huge):
    rng = random.Random(1)
    base_text = generate_prose(1, 120)
    boilerplate = generate_prose(2, 100)
    texts = [
        replace_words(base_text, *rng.sample(range(120), n % 5), mark=f"e{n}")
        for n in range(150)
    ]
    # These documents form a chain, so missing any edge would split the component.
    texts += [
        replace_words(base_text, *range(0, 6 * n_edits, 6))
        for n_edits in range(2, 21, 2)
    ]
    texts += [
        f"{boilerplate} {generate_prose(n, 5 + n % 40)}" for n in range(100, 160)
    ] + [base_text] * 100
    rng.shuffle(texts)
    actual = find_near_duplicates(
        documents(spark, texts), NearDuplicateConfig(tile_documents=8)
    )
    assert_same_rows(actual, reference_clusters(enumerate(texts), 5))


def test_near_duplicate_groups_matches_reference(spark, large_dir):
    expected = reference_clusters(
        fetch_sql_rows(large_dir, "SELECT doc_id, text FROM documents"), 4
    )
    assert_same_rows(near_duplicate_groups(spark, large_dir), expected)


def test_keeps_one_unchanged_row_per_cluster(spark):
    text_a = generate_prose(1, 200)
    text_b = generate_prose(2, 200)
    rows = [
        (1, text_a),
        (1, text_a),
        (2, replace_words(text_a, 9)),
        (2, replace_words(text_a, 9)),
        (3, text_b),
        (None, text_b),
        (4, None),
    ]
    docs = corpus.with_colliding_columns(documents(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(deduplicated, docs.where("doc_id IS DISTINCT FROM 2").distinct())


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("errors", [0, 1, 2])
def test_signatures_within_hamming_radius_share_bucket_key(spark, errors):
    scheme = SignatureScheme(chunks=4, chunk_errors=errors)
    perturbed_chunks = [
        sum(1 << scheme.symbol_bits * n for n in range(k)) for k in (errors, errors + 1)
    ]
    rows = [
        (0, [0] * 4),
        (1, [perturbed_chunks[1]] * 3 + [perturbed_chunks[0]]),
        (2, [perturbed_chunks[1]] * 4),
    ]
    assert np.count_nonzero(scheme.symbols(np.array(rows[1][1]))) == scheme.radius
    keys = collect_rows(
        scheme.keys(
            create_small_dataframe(spark, rows, "doc_id long, signature array<long>")
        )
    )
    first_doc_keys = {key for key, doc_id in keys if doc_id == 0}
    assert {doc_id for key, doc_id in keys if key in first_doc_keys} == {0, 1}


def test_signature_distances_follow_binomial_distribution():
    texts = [
        text
        for n in range(400)
        for text in (
            generate_prose(n, 104),
            " ".join(generate_prose(n, 104).split()[:84]),
        )
    ]
    scheme = SignatureScheme()
    symbols = scheme.symbols(scheme.sign(shingle_sets(pa.array(texts), 5)).ravel())
    distances = (symbols[::2] != symbols[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(0.2 * scheme.length, rel=0.03)
    assert distances.var() == pytest.approx(0.16 * scheme.length, rel=0.2)
    assert scheme.miss_chance(0.8) < 2e-5 and scheme.miss_chance(0.85) < 1e-9
    with pytest.raises(ValueError, match="shorter chunks"):
        NearDuplicateConfig(min_percent=60)


def test_connected_components_on_path_and_star_graphs(spark):
    path_nodes = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((200, leaf) for leaf in range(100, 150)),
    ]
    edges_df = create_small_dataframe(
        spark, [sorted(edge)[::-1] for edge in edges], "doc_id long, label long"
    )
    expected = find_component_roots({node for edge in edges for node in edge}, edges)
    assert_same_rows(
        connected_components(edges_df),
        [(node, root) for node, root in expected.items() if node != root],
    )
