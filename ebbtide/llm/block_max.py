"""Exact top-k search over sparse, non-negative vectors using a block-max inverted index."""

from dataclasses import dataclass

import numpy as np

from ebbtide.llm.words import lengths_to_offsets, concat_ranges


@dataclass(frozen=True)
class BlockMaxIndex:
    """Posting lists split into blocks at shared row boundaries, with each block's maximum weight.

    The maxima give an upper bound on the score of any row in a block. A search scans blocks in
    descending bound order and stops once none can beat the k-th result, so pruning is exact.
    Only ``cells``, or (term, block) pairs, that have postings are stored.
    """

    block_size: int
    n_blocks: int
    term_starts: np.ndarray
    cells: np.ndarray
    maxima: np.ndarray
    starts: np.ndarray
    rows: np.ndarray
    weights: np.ndarray

    @classmethod
    def build(
        cls,
        rows: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        n_terms: int,
        block_size=128,
    ) -> "BlockMaxIndex":
        """Index the non-zero entries of a matrix. Similar rows should have nearby indices."""
        n_blocks = int(rows.max(initial=0)) // block_size + 1
        cells = terms.astype(np.int64) * n_blocks + rows // block_size
        order = np.argsort(cells, kind="stable")
        cells, counts = np.unique(cells, return_counts=True)
        starts = lengths_to_offsets(counts)
        weights = weights[order]
        maxima = np.maximum.reduceat(weights, starts[:-1])
        term_starts = np.searchsorted(cells, np.arange(n_terms + 1) * n_blocks)
        row_offsets = (rows[order] % block_size).astype(np.int32)
        return cls(
            block_size,
            n_blocks,
            term_starts,
            cells,
            maxima,
            starts,
            row_offsets,
            weights,
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows by positive dot product, and their scores.

        Ties are broken by lowest row index.
        """
        starts = self.term_starts[terms]
        stops = self.term_starts[terms + 1]
        cell_idx = concat_ranges(starts, stops)
        cell_bounds = self.maxima[cell_idx] * np.repeat(weights, stops - starts)
        # Bounds and scores sum the same terms in the same order, so floating-point rounding
        # cannot push a score above its bound.
        bounds = np.bincount(self.cells[cell_idx] % self.n_blocks, cell_bounds)
        pending = np.argsort(-bounds, kind="stable")[: np.count_nonzero(bounds)]
        rows = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = 2
        while len(pending):
            blocks = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 2 * batch_size
            batch_rows, batch_scores = self._score_blocks(terms, weights, blocks)
            rows = np.append(rows, batch_rows)
            scores = np.append(scores, batch_scores)
            top_k = np.lexsort((rows, -scores))[:k]
            rows, scores = rows[top_k], scores[top_k]
            if len(rows) == k:
                wins_ties = (bounds[pending] == scores[-1]) & (
                    pending * self.block_size < rows[-1]
                )
                pending = pending[(bounds[pending] > scores[-1]) | wins_ties]
        return rows, scores

    def _score_blocks(
        self, terms: np.ndarray, weights: np.ndarray, blocks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        cells = (terms[:, None] * self.n_blocks + blocks).ravel()
        starts, ends = self.starts[np.searchsorted(self.cells, [cells, cells + 1])]
        postings = concat_ranges(starts, ends)
        term, block = np.divmod(
            np.repeat(np.arange(len(cells)), ends - starts), len(blocks)
        )
        slots = block * self.block_size + self.rows[postings]
        scores = np.bincount(slots, self.weights[postings] * weights[term])
        hit = np.flatnonzero(scores)
        return (
            blocks[hit // self.block_size] * self.block_size + hit % self.block_size,
            scores[hit],
        )
