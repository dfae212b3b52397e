"""b-bit MinHash signatures and locality-sensitive hashing (LSH) keys for matching similar ones."""

from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, posexplode, xxhash64

from ebbtide.llm.words import Words, odd_multipliers, lengths_to_offsets


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text after ASCII lowercasing.

    A text with fewer than ``width`` words yields one shingle; a text with no words yields none.
    """
    words = Words.split(pc.ascii_lower(texts))
    shingles, counts = words.shingles(width), words.counts()
    counts = np.maximum(counts - width + 1, counts > 0)
    doc_hashes = (
        np.sort(shingles[start : start + n]) for start, n in zip(words.offsets, counts)
    )
    return [
        np.concatenate([arr[:1], arr[1:][arr[1:] != arr[:-1]]]) for arr in doc_hashes
    ]


@dataclass(frozen=True)
class SignatureScheme:
    """A scheme of ``chunks * chunk_symbols`` MinHash symbols, each ``symbol_bits`` bits wide.

    By the pigeonhole principle, two signatures that differ in at most ``radius`` symbols have a
    chunk with at most ``chunk_errors`` mismatches. Masking every combination of that many symbols
    in every chunk therefore guarantees that they share a bucket key.
    """

    chunks: int = 32
    chunk_symbols: int = 6
    chunk_errors: int = 1
    symbol_bits: int = 10

    def __post_init__(self) -> None:
        if self.symbol_bits > 16 or self.chunk_symbols * self.symbol_bits > 63:
            raise ValueError("a symbol must fit 16 bits and a chunk 63")

    @property
    def length(self) -> int:
        return self.chunks * self.chunk_symbols

    @property
    def radius(self) -> int:
        return self.chunks * (self.chunk_errors + 1) - 1

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that a pair with this Jaccard similarity is outside the radius."""
        mismatch_prob = (1 - similarity) * (1 - 2.0**-self.symbol_bits)
        return sum(
            comb(self.length, n)
            * mismatch_prob**n
            * (1 - mismatch_prob) ** (self.length - n)
            for n in range(self.radius + 1, self.length + 1)
        )

    def sign(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute each set's signature as a row of packed chunks. Empty sets get all zeros."""
        sizes = np.array([len(hashes) for hashes in sets])
        values = np.concatenate(sets).astype(np.uint32)
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        permuted = np.empty_like(values)
        min_hashes = np.zeros((self.length, len(sets)), np.uint32)
        for row, multiplier in zip(
            min_hashes, odd_multipliers(self.length).astype(np.uint32)
        ):
            row[sizes > 0] = np.minimum.reduceat(
                np.multiply(values, multiplier, permuted), starts
            )
        # The high bits of a minimum are mostly zero, so rehash it before truncating.
        symbols = (min_hashes.T * np.uint32(0x9E3779B1)) >> np.uint32(
            32 - self.symbol_bits
        )
        by_chunk = symbols.astype(np.int64).reshape(
            len(sets), self.chunks, self.chunk_symbols
        )
        return (by_chunk << self._shifts()).sum(axis=2)

    def symbols(self, chunks: np.ndarray) -> np.ndarray:
        """Unpack a flat array of chunks into one row of symbols per signature."""
        unpacked = (chunks[:, None] >> self._shifts()) & ((1 << self.symbol_bits) - 1)
        return unpacked.astype(np.uint16).reshape(-1, self.length)

    def keys(self, signatures: DataFrame) -> DataFrame:
        """Return ``(key, doc_id)`` for each ``signature`` chunk and each allowed error mask."""
        symbol_mask = (1 << self.symbol_bits) - 1
        masks = [
            lit(~sum(symbol_mask << shift for shift in masked_shifts)).cast("long")
            for masked_shifts in combinations(
                self._shifts().tolist(), self.chunk_errors
            )
        ]
        chunks = signatures.select(
            "doc_id", posexplode("signature").alias("number", "chunk")
        )
        key = xxhash64("number", "mask", col("chunk").bitwiseAND(col("mask")))
        return chunks.withColumn("mask", explode(array(*masks))).select(
            key.alias("key"), "doc_id"
        )

    def _shifts(self) -> np.ndarray:
        return np.arange(self.chunk_symbols) * self.symbol_bits
