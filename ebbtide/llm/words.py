"""Tokenise and shingle Arrow batches of texts into flat NumPy arrays."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Approximate text size per kernel call, which bounds its arrays and keeps them in the CPU cache.
SLICE_BYTES = 1 << 20


def byte_class(members: Iterable[int]) -> np.ndarray:
    """Build a boolean lookup table over all byte values that is true for ``members``."""
    return np.isin(np.arange(256), list(members))


NOT_SPACE = ~byte_class(b" \t\n\v\f\r")
ALPHANUMERIC = byte_class(
    byte for byte in range(256) if byte > 127 or chr(byte).isalnum()
)


@dataclass(frozen=True)
class Words:
    """A batch of tokenised texts, stored as flat arrays with offsets.

    Text ``t`` has the bytes ``data[text_starts[t]:text_starts[t + 1]]``, the last of which is an
    appended space, and the words ``offsets[t]`` up to ``offsets[t + 1]``. Word ``w`` occupies the
    byte range ``bounds[w]`` and has the value ``vocabulary[ids[w]]``.
    """

    data: np.ndarray
    text_starts: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray
    ids: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def split(cls, texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE) -> "Words":
        """Tokenise texts into maximal runs of ``word_bytes``. A null text has no words."""
        padded = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        text_starts = lengths_to_offsets(pc.binary_length(padded).to_numpy())
        data = np.frombuffer(padded.buffers()[2], np.uint8, text_starts[-1])
        is_word_byte = word_bytes.take(data)
        bounds = np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2)
        buffers = (lengths_to_offsets(bounds[:, 1] - bounds[:, 0]), data[is_word_byte])
        words = pa.Array.from_buffers(
            pa.large_binary(), len(bounds), [None, *map(pa.py_buffer, buffers)]
        ).dictionary_encode()
        offsets = np.searchsorted(bounds[:, 0], text_starts)
        return cls(
            data,
            text_starts,
            offsets,
            bounds,
            words.indices.to_numpy(),
            words.dictionary,
        )

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return offsets_to_parent_indices(self.offsets)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.counts()) - np.arange(len(self.ids))

    def shingles(self, width: int) -> np.ndarray:
        """Hash the ``width``-word shingle at each word to 64 bits, truncating at its text's end."""
        tokens = self.vocabulary.to_numpy(zero_copy_only=False)
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens)
        )
        hashes = vocab_hashes[self.ids]
        remaining = self.remaining()
        shingles = np.zeros_like(hashes)
        for shift in range(width):
            shingles += np.roll(hashes, -shift) * (remaining > shift)
            shingles *= np.uint64(0x9E3779B97F4A7C15)
            shingles ^= shingles >> np.uint64(32)
        return shingles

    def byte_histograms(self) -> np.ndarray:
        """Return one row per text with the count of each of the 256 byte values."""
        n_texts = len(self.offsets) - 1
        flat_indices = offsets_to_parent_indices(self.text_starts) * 256 + self.data
        histograms = np.bincount(flat_indices, minlength=256 * n_texts).reshape(
            n_texts, 256
        )
        histograms[:, ord(" ")] -= 1
        return histograms


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the indices of the given half-open ranges."""
    offsets = lengths_to_offsets(ends - starts)
    return np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])


def odd_multipliers(count: int) -> np.ndarray:
    """Return fixed pseudo-random odd multipliers; each permutes hashes of any bit width."""
    return np.array(
        [xxhash.xxh3_64_intdigest(b"", seed) | 1 for seed in range(count)], np.uint64
    )


def map_texts(
    rows: DataFrame, kernel: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply ``kernel`` to Arrow batches sliced by ``text`` size and return its output columns."""
    out_schema = arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _iter_slices(batch["text"]):
                yield pa.RecordBatch.from_pydict(kernel(batch[chunk]), out_schema)

    return rows.mapInArrow(apply, schema)


def text_udf(kernel: Callable[[pa.Array], dict], schema: str) -> Callable[..., Column]:
    """Wrap ``kernel`` in an Arrow UDF that maps a text column to a struct of its outputs."""
    out_schema = arrow_schema(schema)

    def apply(texts: pa.Array) -> pa.Array:
        batches = (
            pa.RecordBatch.from_pydict(kernel(texts[chunk]), out_schema)
            for chunk in _iter_slices(texts)
        )
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    return arrow_udf(apply, StructType.fromDDL(schema))


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def _iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of about ``SLICE_BYTES`` each, without splitting any text."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    boundaries = np.flatnonzero(np.diff(starts // SLICE_BYTES, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*boundaries.tolist(), len(texts)])
    )
