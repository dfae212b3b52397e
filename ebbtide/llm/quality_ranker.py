"""Rank documents by quality with a Bradley-Terry model trained on pairwise preferences.

A document's *strength* is a weighted sum of its text features, and the probability that one
document is preferred to another is the logistic function of their difference in strength. The
weights are fitted by logistic loss on the feature differences of preferred and rejected documents.
Strengths have no natural zero, so the filtering threshold is a quantile of the corpus.
"""

from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    explode,
    greatest,
    least,
    lit,
    tanh,
    when,
    xxhash64,
)

from ebbtide.llm.grouping import sample_at_most, with_exclusive_cumsum
from ebbtide.llm.logistic import fit_logistic
from ebbtide.llm.quality_rules import as_bytes, text_counts
from ebbtide.llm.words import Words, byte_class, map_texts
from ebbtide.operators.ordering import number_rows
from ebbtide.sources.storage import materialize_as_parquet

_CHARACTER_CLASSES = {
    "capitals": byte_class(range(ord("A"), ord("Z") + 1)),
    "digits": byte_class(b"0123456789"),
    "full_stops": byte_class(b"."),
    "commas": byte_class(b",;:"),
    "exclamations": byte_class(b"!?"),
    "brackets": byte_class(b"()[]{}/\\=_@"),
}
QUALITY_FEATURES = (
    *_CHARACTER_CLASSES,
    "symbols",
    "line_breaks",
    "repeated_lines",
    "repeated_words",
    "length",
    "word_length",
    "compressed_share",
)
# Features are standardised and clipped to this z-score so that no single feature dominates.
_MAX_Z_SCORE = 6.0


@dataclass(frozen=True)
class QualityRanker:
    """The fitted mean, standard deviation and weight of each of the ``QUALITY_FEATURES``."""

    means: np.ndarray
    spreads: np.ndarray
    weights: np.ndarray

    def strength(self) -> Column:
        """Return the Bradley-Terry strength of a row from ``extract_quality_features``."""
        limit, total = lit(_MAX_Z_SCORE), lit(0.0)
        for feature, mean, std, weight in zip(
            QUALITY_FEATURES, self.means, self.spreads, self.weights
        ):
            z_score = (col(feature) - float(mean)) / float(std)
            total += float(weight) * greatest(least(z_score, limit), -limit)
        return total

    def score(
        self, features: DataFrame, drop_share: float, pass_score: float = 0.5
    ) -> DataFrame:
        """Return ``doc_id``, ``strength``, ``score`` and ``kept`` for each row of ``features``.

        The threshold is the exact ``drop_share`` quantile of all strengths, and ties at the
        threshold are kept. ``score`` is the probability of being preferred to a document at the
        threshold, with the odds scaled so that the threshold itself scores ``pass_score``. Rows
        scoring at least ``pass_score`` are kept.
        """
        if not (0 <= drop_share <= 1 and 0 < pass_score < 1):
            raise ValueError("drop_share and pass_score must lie between 0 and 1")
        strengths = features.select("doc_id", self.strength().alias("strength"))
        margin = col("strength") - _score_threshold(
            strengths.select("strength"), drop_share
        )
        score = 0.5 + 0.5 * tanh((margin + log(pass_score / (1 - pass_score))) / 2)
        score = when(margin >= 0, greatest(score, lit(pass_score))).otherwise(score)
        return strengths.withColumn("score", score).withColumn(
            "kept", col("score") >= pass_score
        )


def extract_quality_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``QUALITY_FEATURES`` computed over each row's full text.

    The result is materialized for reuse in fitting and scoring. A null text counts as empty, with
    all features 0. Duplicate rows and null ids get no special handling, and other columns are
    ignored.
    """
    schema = ", ".join(
        ["doc_id long", *(f"{feature} float" for feature in QUALITY_FEATURES)]
    )
    texts = docs.select(col("doc_id").cast("long"), "text")
    return materialize_as_parquet(map_texts(texts, _extract_batch_features, schema))


def preferences_from_labels(labels: DataFrame, rivals: int = 4) -> DataFrame:
    """Build ``(winner, loser)`` pairs of each positive document with up to ``rivals`` negatives.

    Positives have ``quality`` 1 and negatives 0. Both classes are indexed in hash order, and
    negatives are assigned round-robin so that they are used evenly. Null labels and ids are
    excluded. If only one class is present, there are no pairs.
    """
    valid_labels = (
        labels.where(col("quality").isin(0, 1)).select("doc_id", "quality").dropna()
    )
    valid_labels = valid_labels.distinct().withColumns(
        {"draw": xxhash64("doc_id"), "one": lit(1)}
    )
    indexed = materialize_as_parquet(
        with_exclusive_cumsum(
            valid_labels, "quality", ["draw", "doc_id"], "one", "seat"
        )
    )
    losers = indexed.where("quality = 0").select(col("doc_id").alias("loser"), "seat")
    n_losers = max(losers.count(), 1)
    loser_indices = array(
        *((col("seat") * rivals + offset) % n_losers for offset in range(rivals))
    )
    winners = indexed.where("quality = 1").select(
        col("doc_id").alias("winner"),
        explode(array_distinct(loser_indices)).alias("seat"),
    )
    return winners.join(losers, "seat").select("winner", "loser")


def fit_ranker(
    features: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 100_000,
    penalty: float = 1.0,
) -> QualityRanker:
    """Fit the weights on at most ``max_pairs`` preference pairs, sampled by a hash of their ids.

    Pairs are deduplicated, and those that reference an unknown document are ignored. Without pairs,
    all strengths are 0.
    """
    pairs = preferences.select("winner", "loser").distinct()
    pairs = sample_at_most(pairs, max_pairs, "winner", "loser")
    for side in ("winner", "loser"):
        side_features = features.select(
            col("doc_id").alias(side), array(*QUALITY_FEATURES).alias(f"of_{side}")
        )
        pairs = side_features.join(broadcast(pairs), side).dropDuplicates(
            ["winner", "loser"]
        )
    table = pairs.toArrow().sort_by([("winner", "ascending"), ("loser", "ascending")])
    if not len(table):
        return QualityRanker(
            np.zeros(len(QUALITY_FEATURES)),
            np.ones(len(QUALITY_FEATURES)),
            np.zeros(len(QUALITY_FEATURES)),
        )

    pair_features = [
        pc.list_flatten(table[name]).to_numpy() for name in ("of_winner", "of_loser")
    ]
    pair_features = np.array(pair_features, np.float64).reshape(
        2, len(table), len(QUALITY_FEATURES)
    )
    means = pair_features.mean(axis=(0, 1))
    stds = np.maximum(pair_features.std(axis=(0, 1)), 0.05)
    winners, losers = np.clip(
        (pair_features - means) / stds, -_MAX_Z_SCORE, _MAX_Z_SCORE
    )
    weights = fit_logistic(winners - losers, np.ones(len(table)), penalty)
    return QualityRanker(means, stds, weights)


def _score_threshold(strengths: DataFrame, drop_share: float) -> float:
    """Return the midpoint between the highest strength to drop and the lowest to keep."""
    n_dropped = round(drop_share * strengths.count())
    ranked = number_rows(strengths, [], ["strength"], "place").select(
        "place", "strength"
    )
    boundary_values = dict(
        ranked.where(col("place").isin(n_dropped, n_dropped + 1)).collect()
    )
    if n_dropped + 1 not in boundary_values:
        return boundary_values.get(n_dropped, 0.0) + 1
    return sum(boundary_values.values()) / len(boundary_values)


def _extract_batch_features(batch: pa.RecordBatch) -> dict:
    words = Words.split(batch["text"])
    texts = as_bytes(batch["text"])
    histograms = words.byte_histograms()
    counts = text_counts(words, histograms, texts)
    n_words = counts["n_words"]
    n_chars = counts["word_chars"]
    n_breaks = histograms[:, ord("\n")]
    compressor = zstandard.ZstdCompressor(level=1)
    compressed_sizes = np.array(
        [min(len(compressor.compress(text)), len(text)) for text in texts]
    )

    def sqrt_ratio(count: np.ndarray, total: np.ndarray) -> np.ndarray:
        # The square root spreads out small ratios, which is where prose and low-quality text differ.
        return np.sqrt(count / np.maximum(total, 1))

    features = {
        **{
            name: sqrt_ratio(histograms[:, mask].sum(axis=1), n_chars)
            for name, mask in _CHARACTER_CLASSES.items()
        },
        "symbols": sqrt_ratio(counts["n_symbols"], n_chars),
        "line_breaks": sqrt_ratio(n_breaks, n_words + n_breaks),
        "repeated_lines": sqrt_ratio(counts["n_dup_lines"], n_breaks + 1),
        "repeated_words": sqrt_ratio(counts["n_repeat_words"], n_words),
        "length": np.log1p(n_words),
        "word_length": np.log1p(n_chars / np.maximum(n_words, 1)),
        "compressed_share": sqrt_ratio(compressed_sizes, histograms.sum(axis=1)),
    }
    return {
        "doc_id": batch["doc_id"],
        **{k: v.astype(np.float32) for k, v in features.items()},
    }
