"""Filter out low-quality documents by compression ratio.

Prose of a given length has a fairly stable compression ratio. Text that compresses much better is
repetitive, and text that barely compresses is encoded data or noise. The ratio is computed over
both the whole document and fixed-size chunks, because a repetitive half and a noisy half can
average out to a normal ratio.
"""

from bisect import bisect_right
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame

from ebbtide.llm.words import NOT_SPACE, Words, byte_class, text_udf

SYMBOLS = byte_class(b"#*$%&|<>")
_UTF8_START_BYTES = ~byte_class(range(0x80, 0xC0))

# Each band is (min bytes, min ratio, max ratio), where ratio is compressed size / original size.
# The bands allow for two-byte alphabets, which compress better than Latin text, and ideographs,
# which compress worse.
PROSE_BANDS = (
    (0, 0.45, float("inf")),
    (128, 0.38, 1.10),
    (256, 0.32, 0.95),
    (512, 0.27, 0.82),
    (1024, 0.24, 0.74),
    (2048, 0.21, 0.70),
    (8192, 0.18, 0.66),
    (32768, 0.14, 0.62),
)

_VERDICT_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, ratio double, n_chunks long, n_odd_chunks long,
    reason string"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the two word-level base rules and the compression checks that follow them."""

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: tuple[tuple[int, float, float], ...] = PROSE_BANDS
    chunk_bytes: int = 2048
    max_odd_chunk_share: float = 0.3
    level: int = 3

    def band(self, n_bytes: int) -> tuple[float, float]:
        """Return the minimum and maximum compression ratio allowed for a text of ``n_bytes``."""
        return self.bands[
            max(bisect_right(self.bands, n_bytes, key=lambda b: b[0]) - 1, 0)
        ][1:]


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, the ``text_counts``, compression metrics and a verdict for each input row.

    ``reason`` is the first rule that failed, in this order: ``too_short`` and ``repeated_words``
    (which set ``base_failed``), ``repetitive``, ``incompressible`` and ``odd_chunks``. It is null
    if the row is ``kept``. A null text counts as empty: it is too short and has a null ratio. Only
    the text is evaluated, so duplicate rows and null ids get no special handling, and other columns
    are ignored. Ratio bounds are inclusive. No shuffle is required.
    """
    return docs.select("doc_id", _verdict(rules).alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, unchanged."""
    return docs.where(_verdict(rules)["kept"])


def text_counts(
    words: Words, histograms: np.ndarray, texts: list[bytes]
) -> dict[str, np.ndarray]:
    """Count each text's words, code points in words, symbols, duplicate lines and repeated words.

    A line is a duplicate if it is not blank and equals an earlier line. A word is repeated if it is
    part of a word trigram that occurs more than once in the text.
    """
    return {
        "n_words": words.counts(),
        "word_chars": histograms[:, NOT_SPACE & _UTF8_START_BYTES].sum(axis=1),
        "n_symbols": histograms[:, SYMBOLS].sum(axis=1),
        "n_dup_lines": np.array([_count_repeated_lines(text) for text in texts]),
        "n_repeat_words": _count_repeated_words(words),
    }


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Encode each text as UTF-8, treating null as empty."""
    return texts.fill_null("").cast(pa.large_binary()).to_pylist()


def _verdict(rules: QualityRules) -> Column:
    return text_udf(partial(_evaluate_batch, rules), _VERDICT_SCHEMA)("text")


def _evaluate_batch(rules: QualityRules, texts: pa.Array) -> dict:
    words = Words.split(texts)
    encoded = as_bytes(texts)
    counts = text_counts(words, words.byte_histograms(), encoded)
    compressor = zstandard.ZstdCompressor(level=rules.level)
    ratio = np.array([_compression_ratio(compressor, text) for text in encoded])
    min_ratio, max_ratio = np.array([rules.band(len(text)) for text in encoded]).T
    n_chunks, n_outliers = np.array(
        [_count_chunks(rules, compressor, text) for text in encoded]
    ).T
    n_words = counts["n_words"]
    violations = {
        "too_short": n_words < rules.min_words,
        "repeated_words": 100 * counts["n_repeat_words"]
        > rules.max_repeat_percent * n_words,
        "repetitive": ratio < min_ratio,
        "incompressible": ratio > max_ratio,
        "odd_chunks": n_outliers > rules.max_odd_chunk_share * n_chunks,
    }
    reason = np.select(list(violations.values()), list(violations), "")
    return {
        **counts,
        "base_failed": violations["too_short"] | violations["repeated_words"],
        "kept": reason == "",
        "ratio": pa.array(ratio, mask=np.isnan(ratio)),
        "n_chunks": n_chunks,
        "n_odd_chunks": n_outliers,
        "reason": pa.array(reason, mask=reason == ""),
    }


def _compression_ratio(compressor: zstandard.ZstdCompressor, text: bytes) -> float:
    return len(compressor.compress(text)) / len(text) if text else np.nan


def _count_chunks(
    rules: QualityRules, compressor: zstandard.ZstdCompressor, text: bytes
) -> tuple[int, int]:
    """Return the total number of chunks and the number with an out-of-range compression ratio.

    The last chunk may overlap the previous one so that it is full-sized.
    """
    size = rules.chunk_bytes
    if len(text) <= size:
        return 0, 0
    min_ratio, max_ratio = rules.band(size)
    starts = [*range(0, len(text) - size, size), len(text) - size]
    ratios = (
        _compression_ratio(compressor, text[start : start + size]) for start in starts
    )
    return len(starts), sum(not min_ratio <= ratio <= max_ratio for ratio in ratios)


def _count_repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words, ngram_size: int = 3) -> np.ndarray:
    doc_indices = words.owners()
    starts = np.flatnonzero(words.remaining() >= ngram_size)
    prefix_ids = doc_indices[starts]
    # Extend the n-gram prefixes one word at a time, pruning those that are already unique.
    for offset in range(ngram_size):
        extended_prefixes = pa.array(
            prefix_ids * len(words.vocabulary) + words.ids[starts + offset]
        )
        prefix_ids = (
            extended_prefixes.dictionary_encode().indices.to_numpy().astype(np.int64)
        )
        is_repeated = np.bincount(prefix_ids)[prefix_ids] > 1
        starts = starts[is_repeated]
        prefix_ids = prefix_ids[is_repeated]
    in_repeated_ngram = np.zeros(len(doc_indices), bool)
    in_repeated_ngram[starts[:, None] + np.arange(ngram_size)] = True
    return np.bincount(doc_indices[in_repeated_ngram], minlength=len(words.offsets) - 1)
