"""Tests for toxicity scoring. The toxic terms are made-up nonsense words."""

import zlib

import numpy as np
import pytest

from ebbtide.llm.block_max import BlockMaxIndex
from ebbtide.llm.queries import toxicity_scores
from ebbtide.llm.toxicity import KnnConfig, fit_toxicity
from ebbtide.sources.tables import read_table, create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_colliding_columns,
)
from tests.support import collect_rows

EXAMPLES = [
    generate_prose(n, 60) + (" Zorkface, you grumbat!" if n % 4 == 0 else "")
    for n in range(120)
]


def make_labels_df(spark, rows):
    return create_small_dataframe(spark, list(rows), "doc_id long, toxic int")


@pytest.mark.parametrize("k", [1, 10, 1000])
def test_index_returns_exact_nearest_neighbours(k):
    rng = np.random.default_rng(1)
    # Weights are multiples of 1/8, so sums are exact in floating point and produce many ties.
    vectors = rng.integers(1, 9, (760, 30)) * (rng.random((760, 30)) < 0.1) / 8
    matrix, queries = vectors[:700], vectors[700:]
    rows, terms = matrix.nonzero()
    index = BlockMaxIndex.build(rows, terms, matrix[rows, terms], 30, block_size=8)
    for query in queries:
        dot_products = matrix @ query
        expected = [
            row
            for row in np.argsort(-dot_products, kind="stable")[:k]
            if dot_products[row]
        ]
        nearest, scores = index.nearest(query.nonzero()[0], query[query > 0], k)
        assert (
            nearest.tolist() == expected
            and scores.tolist() == dot_products[expected].tolist()
        )


def test_index_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    rows = np.arange(1000)
    scored_blocks = []
    original_score_blocks = BlockMaxIndex._score_blocks
    index = BlockMaxIndex.build(rows, rows * 0, rows + 1.0, 1, block_size=10)

    def capture_blocks(self, terms, weights, blocks):
        scored_blocks.extend(blocks)
        return original_score_blocks(self, terms, weights, blocks)

    monkeypatch.setattr(BlockMaxIndex, "_score_blocks", capture_blocks)
    assert index.nearest(np.array([0]), np.array([1.0]), 3)[0].tolist() == [
        999,
        998,
        997,
    ]
    assert scored_blocks == [99, 98]


def test_scores_include_supporting_evidence(spark):
    rows = [(n, int(n % 4 == 0)) for n in range(120)]
    labels = make_labels_df(spark, [*rows, *rows, (None, 1), (1, None), (999, 1)])
    model = fit_toxicity(with_colliding_columns(documents(spark, EXAMPLES * 2)), labels)
    toxic_text = f"{generate_prose(500, 50)} ZORKFACES and grumbats"
    docs = documents(
        spark,
        [
            (-1, toxic_text),
            (None, toxic_text),
            *EDGE_CASE_TEXTS,
            generate_prose(501, 250_000),
        ],
    )
    scores = model.score(with_colliding_columns(docs)).orderBy("doc_id").collect()
    assert (
        scores[0][1:] == scores[1][1:]
        and scores[0].score > 0.8
        and "zork*" in scores[0].terms
    )
    assert [
        (neighbour.example % 4, neighbour.toxic) for neighbour in scores[0].evidence
    ] == [(0, 1)] * 10
    assert all(0 < row.score < 0.05 for row in scores[2:])
    assert not any(neighbour.toxic for row in scores[2:] for neighbour in row.evidence)


def test_fit_respects_example_and_term_limits(spark):
    labels = make_labels_df(spark, ((n, int(n % 4 == 0)) for n in range(120)))
    model = fit_toxicity(
        documents(spark, EXAMPLES), labels, KnnConfig(3, 60, max_terms=2)
    )
    assert len(model.example_ids) == 60 and len(model.vocabulary.terms) == 2


def test_document_frequencies_include_unlabelled_rows(spark):
    labels = make_labels_df(spark, ((n, int(n % 4 == 0)) for n in range(120)))
    docs = documents(
        spark, [*EXAMPLES, *["Grumbat, grumbat"] * 80, None, "", (None, "zorkface")]
    )
    vocabulary = fit_toxicity(docs, labels, KnnConfig(max_examples=60)).vocabulary
    idf = dict(zip(vocabulary.terms.to_pylist(), vocabulary.idf))
    assert [idf["zorkface"], idf["grumbat"]] == pytest.approx(
        1 + np.log([202 / 32, 202 / 111])
    )


@pytest.mark.parametrize(
    "label, low, high", [(None, 0.5, 0.5), (0, 0, 0.1), (1, 0.9, 1)]
)
def test_null_or_single_class_labels_give_constant_score(spark, label, low, high):
    docs = documents(spark, [*EDGE_CASE_TEXTS, *EXAMPLES])
    model = fit_toxicity(docs, make_labels_df(spark, ((n, label) for n in range(50))))
    ((score,),) = collect_rows(model.score(docs).select("score").distinct())
    assert low <= score <= high and model.score(docs.limit(0)).isEmpty()


def test_held_out_accuracy_on_large_dataset(spark, large_dir):
    labels = read_table(spark, large_dir, "labels")
    rows = toxicity_scores(spark, large_dir).join(labels, "doc_id").collect()
    held_out_ids = {
        row.doc_id for row in rows if zlib.crc32(str(row.doc_id).encode()) % 5 == 0
    }
    assert held_out_ids == {row.doc_id for row in rows if row.held_out}
    assert held_out_ids.isdisjoint(
        neighbour.example for row in rows for neighbour in row.evidence
    )
    outcomes = [(row.toxic, row.predicted) for row in rows if row.held_out]
    true_positives = outcomes.count((1, 1))
    assert true_positives > 9 * outcomes.count(
        (1, 0)
    ) and true_positives > 19 * outcomes.count((0, 1))
    assert (
        np.mean([(row.score - row.toxic) ** 2 for row in rows if row.held_out]) < 0.02
    )


def test_retains_rarest_of_thousands_of_discriminative_terms(spark):
    common_terms = " ".join(f"z{n:03x}" for n in range(2100))
    suffixes = [common_terms] * 30 + ["grumbat"] * 15 + [""] * 100
    docs = documents(
        spark,
        [f"{generate_prose(n, 40)} {suffix}" for n, suffix in enumerate(suffixes)],
    )
    model = fit_toxicity(
        docs, make_labels_df(spark, ((n, int(n < 45)) for n in range(145)))
    )
    (toxic_row,) = model.score(
        documents(spark, [f"{generate_prose(500, 40)} grumbat"])
    ).collect()
    assert toxic_row.score > 0.8 and "grumbat" in toxic_row.terms
    assert set(common_terms.split()) <= set(model.vocabulary.terms.to_pylist())


def test_index_size_scales_with_nonzero_entries():
    rows = np.arange(5000)
    index = BlockMaxIndex.build(rows, rows, rows + 1.0, 5001)
    assert index.maxima.size == 5000
    assert index.nearest(np.array([7, 4999, 5000]), np.ones(3), 3)[0].tolist() == [
        4999,
        7,
    ]
