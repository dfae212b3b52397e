"""Score toxicity with a k-nearest-neighbours classifier over labelled examples.

Abusive words are a small part of a text, so with a full vocabulary the nearest neighbours would
just share its topic. The vocabulary is therefore limited to discriminative terms, and all other
words are pooled into one extra term, which separates a long text with one insult from a text full
of them. Texts are encoded as TF-IDF vectors, neighbours are found by exact cosine similarity, and
their similarity-weighted votes are calibrated to a probability using leave-one-out predictions.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, make_valid_utf8, when

from ebbtide.llm.block_max import BlockMaxIndex
from ebbtide.llm.grouping import sample_at_most
from ebbtide.llm.logistic import fit_logistic, sigmoid
from ebbtide.llm.words import ALPHANUMERIC, Words, map_texts, lengths_to_offsets
from ebbtide.sources.storage import materialize_as_parquet

# Word prefixes of these lengths are also terms, so that inflected forms are counted together.
STEM_LENGTHS = (4, 5)
# A repeated stem that occurs at least once per this many words is an additional term. Harmless
# words can share a stem with insults, but rarely repeat that often.
RECURRENCE_WORDS = 200
_STEM, _RECURRING_STEM = "*", "*+"
# Pseudo-count added to each label's votes, so that distant neighbours cannot decide the result.
PRIOR_VOTE = 0.25
# The pooled term is weighted as if each word in the text were a separate term with this weight.
POOLED_WORD_WEIGHT = 0.5

_SCORES_SCHEMA = """doc_id long, score double, terms array<string>,
    evidence array<struct<example: long, similarity: double, toxic: int>>"""


@dataclass(frozen=True)
class KnnConfig:
    """Number of neighbours and size limits for the model, which is sent to every task.

    Training uses at most ``max_examples`` labelled rows, sampled by a hash of their ids. A term
    needs an odds ratio of at least ``min_odds_ratio`` between the labels. All significant terms
    are kept, unless ``max_terms`` limits them to the most discriminative.
    """

    neighbours: int = 10
    max_examples: int = 30_000
    max_terms: int | None = None
    min_odds_ratio: float = 8.0


@dataclass(frozen=True)
class Vocabulary:
    """Terms and their inverse document frequencies in the corpus."""

    terms: pa.Array
    idf: np.ndarray

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return L2-normalised TF-IDF vectors as sorted COO arrays of row, term and weight.

        The pooled term has the last index. A text without words has no entries.
        """
        words = Words.split(texts, ALPHANUMERIC)
        word_rows = words.owners()
        n_terms = len(self.terms) + 1
        flat_indices = []
        for forms in _term_forms(words):
            terms = pc.index_in(forms, self.terms).fill_null(-1).to_numpy()[words.ids]
            flat_indices.append(word_rows[terms >= 0] * n_terms + terms[terms >= 0])
        pooled = np.flatnonzero(words.counts()) * n_terms + len(self.terms)
        flat_indices, counts = np.unique(
            np.concatenate([*flat_indices, pooled]), return_counts=True
        )
        rows, terms = np.divmod(flat_indices, n_terms)
        present = _is_present(self.terms, terms, counts, words.counts()[rows])
        rows = rows[present]
        terms = terms[present]
        counts = counts[present]
        is_pooled = terms == len(self.terms)
        tf = np.where(is_pooled, np.sqrt(words.counts()[rows]), 1 + np.log(counts))
        weights = tf * np.append(self.idf, POOLED_WORD_WEIGHT)[terms]
        return rows, terms, weights / np.sqrt(np.bincount(rows, weights**2))[rows]


@dataclass(frozen=True)
class ToxicityModel:
    """Indexed examples and the ``calibration`` coefficients that map features to log odds.

    The features are the log vote ratio, whether the text has a vocabulary term, and a constant 1.
    """

    vocabulary: Vocabulary
    index: BlockMaxIndex
    example_ids: np.ndarray
    example_labels: np.ndarray
    neighbours: int
    calibration: tuple[float, ...] = (1.0, 0.0, 0.0)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, a ``score`` from 0 to 1 and its explanation for each input row.

        ``terms`` lists the matched vocabulary terms and ``evidence`` the nearest examples. The
        score depends only on the text. Texts with no matched term, including null and empty ones,
        get the toxic rate among examples with no matched term. Duplicate rows and null ids are
        scored as usual, other columns are ignored, and no shuffle is needed.
        """
        return map_texts(_select_texts(docs), self._score, _SCORES_SCHEMA)

    def _score(self, batch: pa.RecordBatch) -> dict:
        margins = np.full(len(batch), np.nan)
        matched = [[]] * len(batch)
        evidence = [[]] * len(batch)
        for row, terms, nearest, similarities in self._search(
            batch["text"], self.neighbours
        ):
            margins[row] = self._margin(nearest, similarities)
            matched[row] = self.vocabulary.terms.take(terms[:-1]).to_pylist()
            ids = self.example_ids[nearest]
            labels = self.example_labels[nearest]
            evidence[row] = list(
                zip(ids.tolist(), similarities.tolist(), labels.tolist())
            )
        scores = sigmoid(_calibration_features(margins) @ self.calibration)
        return {
            "doc_id": batch["doc_id"],
            "score": scores,
            "terms": matched,
            "evidence": evidence,
        }

    def _left_out_margins(self, examples: pa.RecordBatch) -> dict:
        margins = np.full(len(examples), np.nan)
        doc_ids = examples["doc_id"].to_numpy()
        for row, _, nearest, similarities in self._search(
            examples["text"], self.neighbours + 1
        ):
            others = np.flatnonzero(self.example_ids[nearest] != doc_ids[row])[
                : self.neighbours
            ]
            margins[row] = self._margin(nearest[others], similarities[others])
        return {"margin": margins, "toxic": examples["toxic"]}

    def _search(self, texts: pa.Array, k: int) -> Iterator[tuple]:
        """Yield neighbours per text. Texts with no matched term share one vector, so skip them."""
        rows, terms, weights = self.vocabulary.vectors(texts)
        offsets = lengths_to_offsets(np.bincount(rows))
        for row in np.flatnonzero(np.diff(offsets) > 1):
            span = slice(offsets[row], offsets[row + 1])
            yield row, terms[span], *self.index.nearest(terms[span], weights[span], k)

    def _margin(self, nearest: np.ndarray, similarities: np.ndarray) -> float:
        clean, toxic = (
            np.bincount(self.example_labels[nearest], similarities**2, 2) + PRIOR_VOTE
        )
        return log(toxic / clean)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: KnnConfig = KnnConfig()
) -> ToxicityModel:
    """Fit a model on the documents whose ``toxic`` label is 0 or 1, ignoring other labels.

    Identical texts are deduplicated into one example, which is toxic if any copy is. With a single
    class, all texts get the same score close to that label; with no examples, they get 0.5.
    Document frequencies need no labels, so they are computed over every row that has a word.
    """
    doc_labels = labels.where(col("toxic").isin(0, 1)).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max("toxic").cast("int").alias("toxic"))
    sampled_labels = sample_at_most(doc_labels, config.max_examples, "doc_id")
    examples = materialize_as_parquet(
        _select_texts(docs)
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
    )
    n_clean, n_toxic = examples.agg(
        *(count_if(col("toxic") == y) for y in (0, 1))
    ).first()
    vocabulary = _fit_idf(
        docs, _select_significant_terms(examples, n_clean, n_toxic, config)
    )
    model = _index_examples(examples, vocabulary, config)

    held_out = map_texts(
        examples, model._left_out_margins, "margin double, toxic int"
    ).toArrow()
    margins, toxic = held_out.sort_by(
        [("margin", "ascending"), ("toxic", "ascending")]
    ).columns
    # Platt scaling smooths the targets away from 0 and 1, so separable data gives a finite slope.
    targets = np.where(
        toxic.to_numpy(), (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2)
    )
    calibration = fit_logistic(
        _calibration_features(margins.to_numpy()), targets, penalty=0.01
    )
    return replace(model, calibration=tuple(calibration))


def _calibration_features(margins: np.ndarray) -> np.ndarray:
    """Build the calibration feature matrix. A NaN margin marks a text with no matched term."""
    return np.column_stack(
        [np.nan_to_num(margins), ~np.isnan(margins), np.ones(len(margins))]
    )


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )


def _term_forms(words: Words) -> list[pa.Array]:
    """Return each distinct word's lowercase form, then its stem terms (null if it is too short)."""
    forms = [lowered := pc.utf8_lower(words.vocabulary.cast(pa.string()))]
    for length in STEM_LENGTHS:
        is_longer = pc.greater(pc.utf8_length(lowered), length)
        stems = pc.if_else(is_longer, pc.utf8_slice_codeunits(lowered, 0, length), None)
        forms += [
            pc.binary_join_element_wise(stems, suffix, "")
            for suffix in (_STEM, _RECURRING_STEM)
        ]
    return forms


def _is_present(
    term_strings: pa.Array, terms: np.ndarray, counts: np.ndarray, n_words: np.ndarray
) -> np.ndarray:
    """Return a mask of the terms that count as present. Only recurring stems have a threshold."""
    must_recur = pc.ends_with(term_strings, _RECURRING_STEM).to_numpy(
        zero_copy_only=False
    )
    is_recurring = (counts > 1) & (counts * RECURRENCE_WORDS >= n_words)
    return is_recurring | ~np.append(must_recur, False)[terms]


def _count_terms(examples: pa.RecordBatch) -> dict:
    """Count the clean and toxic examples in a batch that contain each term."""
    words = Words.split(examples["text"], ALPHANUMERIC)
    labels = examples["toxic"].to_numpy()
    form_arrays = _term_forms(words)
    forms = pa.concat_arrays(form_arrays).dictionary_encode()
    codes = forms.indices.fill_null(-1).to_numpy().astype(np.int64)
    codes = codes.reshape(len(form_arrays), len(words.vocabulary))[:, words.ids]
    flat_indices, tf = np.unique(
        (codes * len(labels) + words.owners())[codes >= 0], return_counts=True
    )
    terms, rows = np.divmod(flat_indices, len(labels))
    present = _is_present(forms.dictionary, terms, tf, words.counts()[rows])
    terms, rows = terms[present], rows[present]
    counts = np.bincount(2 * terms + labels[rows], minlength=2 * len(forms.dictionary))
    return {"term": forms.dictionary, "clean": counts[::2], "toxic": counts[1::2]}


def _select_significant_terms(
    examples: DataFrame, n_clean: int, n_toxic: int, config: KnnConfig
) -> pa.Array:
    """Select the terms that pass a likelihood-ratio test, corrected for multiple testing.

    As in false discovery rate control, each term that passes the strict threshold relaxes it.
    """
    counts = materialize_as_parquet(
        map_texts(examples, _count_terms, "term string, clean long, toxic long")
        .groupBy("term")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where("clean + toxic >= 3")
    )
    clean, toxic = col("clean"), col("toxic")
    clean_without = n_clean - clean
    toxic_without = n_toxic - toxic

    def log_likelihood(*observed: Column) -> Column:
        return sum(
            when(n > 0, n * F.log(n / sum(observed))).otherwise(0.0) for n in observed
        )

    gain = log_likelihood(clean, toxic) + log_likelihood(clean_without, toxic_without)
    gain -= log_likelihood(clean + clean_without, toxic + toxic_without)
    odds_ratio = (
        (toxic + 0.5) * (clean_without + 0.5) / (clean + 0.5) / (toxic_without + 0.5)
    )
    candidates = counts.where(F.abs(F.log(odds_ratio)) >= log(config.min_odds_ratio))
    threshold = log(counts.count() + 1)
    threshold -= log(max(candidates.where(gain > threshold).count(), 1))
    selected = (
        candidates.where(gain > threshold).orderBy(gain.desc(), "term").select("term")
    )
    if config.max_terms is not None:
        selected = selected.limit(config.max_terms)
    return pa.array([row.term for row in selected.collect()], pa.string())


def _document_frequencies(terms: pa.Array, batch: pa.RecordBatch) -> dict:
    _, term_ids, _ = Vocabulary(terms, np.ones(len(terms))).vectors(batch["text"])
    return dict(zip(["term", "n_holders"], np.unique(term_ids, return_counts=True)))


def _fit_idf(docs: DataFrame, terms: pa.Array) -> Vocabulary:
    """Fit IDF weights. The pooled term is in all texts with words, so it gives the corpus size."""
    batch_counts = map_texts(
        _select_texts(docs),
        partial(_document_frequencies, terms),
        "term int, n_holders long",
    )
    doc_freqs = np.zeros(len(terms) + 1)
    for term, n_docs in batch_counts.groupBy("term").sum("n_holders").collect():
        doc_freqs[term] = n_docs
    return Vocabulary(terms, 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1])))


def _index_entries(vocabulary: Vocabulary, examples: pa.RecordBatch) -> dict:
    rows, terms, weights = vocabulary.vectors(examples["text"])
    example_columns = {name: examples[name].take(rows) for name in ("doc_id", "toxic")}
    return {**example_columns, "term": terms, "weight": weights}


def _index_examples(
    examples: DataFrame, vocabulary: Vocabulary, config: KnnConfig
) -> ToxicityModel:
    """Index the examples, sorted by their highest-weighted term to tighten the block-max bounds."""
    schema = "doc_id long, toxic int, term int, weight double"
    entries = map_texts(examples, partial(_index_entries, vocabulary), schema).toArrow()
    entries = entries.sort_by([("weight", "descending"), ("term", "ascending")])
    ids, labels, terms, weights = (column.to_numpy() for column in entries.columns)
    ids, top_entry, inverse = np.unique(ids, return_index=True, return_inverse=True)
    order = np.lexsort((-weights[top_entry], terms[top_entry]))
    rows = np.argsort(order)[inverse]
    n_terms = len(vocabulary.terms) + 1
    index = BlockMaxIndex.build(rows, terms, weights, n_terms)
    return ToxicityModel(
        vocabulary, index, ids[order], labels[top_entry][order], config.neighbours
    )
