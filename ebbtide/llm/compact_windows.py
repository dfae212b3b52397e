"""Compact windows: encode the passages of a text that share a min-hash as three positions.

In the Cartesian tree of a text's shingle hashes, the root of each subtree is the minimum hash in
its range. Every passage that lies within a node's range and contains the node has that min-hash.
Ranges shorter than a passage are pruned, so a text of n shingles has only about
``2 n / span`` windows per hash function (Peng, Wang and Deng, SIGMOD 2023).
"""

from itertools import combinations
from typing import NamedTuple

import numpy as np

from ebbtide.llm.words import odd_multipliers, concat_ranges

_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 1 << 32)


class Windows(NamedTuple):
    """Columnar windows: passages starting in ``[first, stop)`` have their min-hash at ``centre``.

    ``key`` identifies the hash function and the shingle. For each hash function, a text's windows
    cover each of its passages exactly once.
    """

    key: np.ndarray
    text: np.ndarray
    centre: np.ndarray
    first: np.ndarray
    stop: np.ndarray
    function: np.ndarray

    def where(self, selector: np.ndarray) -> "Windows":
        return Windows(*(column[selector] for column in self))


def compact_windows(
    shingles: np.ndarray,
    offsets: np.ndarray,
    ends: np.ndarray,
    span: int,
    n_hashes: int,
) -> Windows:
    """Compute the compact windows for all passages of ``span`` shingles.

    Text ``t`` consists of ``shingles[offsets[t]:ends[t]]``. The Cartesian trees of all texts are
    traversed together, one level at a time.
    """
    positions = np.arange(len(shingles)) - np.repeat(offsets[:-1], np.diff(offsets))
    # A rank's low 32 bits encode its position, scrambled to keep trees shallow for repetitive text.
    tie_breaks = (positions.astype(np.uint32) * np.uint32(_HASH_MULTIPLIER)).astype(
        np.uint64
    )
    ranks = np.zeros(len(shingles) + 1, np.uint64)
    levels = [[np.empty(0, np.int64)] * len(Windows._fields)]
    for function_id, multiplier in enumerate(odd_multipliers(n_hashes)):
        hashes = shingles * multiplier
        ranks[:-1] = hashes & np.uint64(0xFFFFFFFF00000000) | tie_breaks
        text_ids = np.arange(len(ends))
        low = offsets[:-1]
        high = ends
        while (fits_span := high - low >= span).any():
            text_ids = text_ids[fits_span]
            low = low[fits_span]
            high = high[fits_span]
            minima = np.minimum.reduceat(ranks[: high[-1] + 1], _interleave(low, high))[
                ::2
            ]
            centre = offsets[text_ids] + minima.astype(np.uint32) * np.uint32(
                _HASH_MULTIPLIER_INVERSE
            )
            start = np.maximum(low, centre - span + 1)
            stop = np.minimum(centre, high - span) + 1
            key = hashes[centre].view(np.int64)
            levels.append(
                [key, text_ids, centre, start, stop, np.full(len(key), function_id)]
            )
            text_ids = text_ids.repeat(2)
            low = _interleave(low, centre + 1)
            high = _interleave(centre, high)
    return Windows(*map(np.concatenate, zip(*levels)))


def joint_windows(
    windows: Windows, size: int, votes: np.ndarray, splits: np.ndarray
) -> Windows:
    """Return intersections of ``size`` windows whose votes are not all equal, sorted by position.

    ``votes`` has one row per window. A joint window's key hashes its members' min-hashes and
    relative offsets, and its centre is the first member's. No joint window crosses a position in
    ``splits``.
    """
    bounds = np.unique(np.concatenate([windows.first, windows.stop, splits]))
    begins = np.searchsorted(bounds, windows.first)
    ends = np.searchsorted(bounds, windows.stop)
    window_ids = np.repeat(np.arange(len(begins)), ends - begins)
    # For each hash function and boundary, the window covering the segment starting there, or -1.
    covering = np.full((windows.function.max(initial=-1) + 1, len(bounds)), -1)
    covering[windows.function[window_ids], concat_ranges(begins, ends)] = window_ids
    is_split = np.isin(bounds, splits)

    parts = [[np.empty(0, np.int64)] * len(Windows._fields)]
    for function_id, members in enumerate(map(np.array, combinations(covering, size))):
        changes = np.flatnonzero(is_split | np.diff(members, prepend=-1).any(axis=0))
        members = members[:, changes[:-1]]
        mask = (members >= 0).all(axis=0) & (votes[members] != votes[members[0]]).any(
            axis=(0, 2)
        )
        start = bounds[changes[:-1][mask]]
        stop = bounds[changes[1:][mask]]
        joined = windows.where(members[:, mask])
        offset_keys = (joined.key + joined.centre - joined.centre[0]).astype(np.uint64)
        key = (odd_multipliers(size) @ offset_keys).view(np.int64)
        function_ids = np.full(len(key), function_id)
        parts.append([key, joined.text[0], joined.centre[0], start, stop, function_ids])
    joint = Windows(*map(np.concatenate, zip(*parts)))
    return joint.where(np.argsort(joint.first, kind="stable"))


def find_overlaps(
    starts: np.ndarray, stops: np.ndarray, min_count: int, *groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the maximal ranges covered by at least ``min_count`` intervals from the same group.

    For each range, returns the index of an interval in its group, its start and its exclusive end.
    """
    positions = np.append(starts, stops)
    deltas = np.repeat([1, -1], len(starts))
    order = np.lexsort((positions, *(np.tile(group, 2) for group in groups)))
    crossings = order[
        np.flatnonzero(np.diff(np.cumsum(deltas[order]) >= min_count, prepend=False))
    ]
    start_idx = crossings[::2]
    stop_idx = crossings[1::2]
    non_empty = positions[start_idx] < positions[stop_idx]
    return (
        start_idx[non_empty],
        positions[start_idx[non_empty]],
        positions[stop_idx[non_empty]],
    )


def find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return one ``[start, stop)`` row for each run of consecutive true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)


def sliding_jaccard(left: np.ndarray, right: np.ndarray, span: int) -> np.ndarray:
    """Compute the exact Jaccard similarity of the 32-bit values in each ``[i, i + span)`` range."""
    union = sliding_distinct(span, left, right)
    return (
        sliding_distinct(span, left) + sliding_distinct(span, right) - union
    ) / union


def sliding_distinct(span: int, *sequences: np.ndarray) -> np.ndarray:
    """Count the distinct 32-bit values across all sequences in each ``[i, i + span)`` range.

    A value is counted in the passages that contain it but not its previous occurrence. A single
    sort finds those occurrences, so the cost is independent of ``span``.
    """
    starts = np.arange(len(sequences[0]))
    packed = np.sort(
        np.concatenate([seq.astype(np.int64) << 32 | starts for seq in sequences])
    )
    values = packed >> 32
    positions = packed & 0xFFFFFFFF
    previous = np.append(-1, np.where(values[1:] == values[:-1], positions[:-1], -1))
    increments = np.bincount(
        np.maximum(previous, positions - span) + 1, minlength=len(starts)
    )
    return np.cumsum(increments[: len(starts)]) - len(sequences) * starts


def _interleave(even: np.ndarray, odd: np.ndarray) -> np.ndarray:
    return np.column_stack([even, odd]).ravel()
