"""Probability of reaching a page before the session ends, modeling sessions as a Markov chain."""

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64, zeroifnull

from ebbtide.operators.journeys import page_transitions
from ebbtide.operators.skew import find_hot_keys, join_lookup
from ebbtide.schema import PAGES, Pages
from ebbtide.sources.storage import materialize_as_parquet

TRANSITIONS_PER_BLOCK = 4_000_000
TOLERANCE = 1e-14
_STEPS_PER_CYCLE = 30


def cancellation_reach(log: DataFrame, pages: Pages = PAGES) -> DataFrame:
    """Compute each page's probability of leading to a cancellation, next or eventually."""
    return reach_probabilities(page_transitions(log), pages.cancel)


def reach_probabilities(
    transitions: DataFrame,
    target: str,
    transitions_per_block: int = TRANSITIONS_PER_BLOCK,
) -> DataFrame:
    """Return each page's ``n_events`` and its probabilities of reaching ``target``.

    ``p_next`` is the one-step probability. ``p_reach`` solves ``p = p_next + Q p``, where Q is the
    transition matrix of the non-target pages. Every session ends, so the solution is unique.

    Pages are hash-partitioned into blocks of about ``transitions_per_block`` distinct transitions
    and solved by block Jacobi iteration: a task fully solves each block, using the previous
    iteration's values for pages outside it. The iteration count thus depends on how often a session
    crosses blocks, not on its length. Pages with no path to the target stay at exactly 0.
    """
    transitions = materialize_as_parquet(transitions)
    page = col("page")
    next_page = col("next_page")
    n_blocks = max(ceil(transitions.count() / transitions_per_block), 1)
    moves = transitions.where(page != target).withColumn(
        "block", pmod(xxhash64(page), lit(n_blocks))
    )
    is_hot = find_hot_keys(moves, "next_page")

    def solve_blocks(df: DataFrame) -> DataFrame:
        next_page_reach = when(next_page == target, 1.0).otherwise(
            zeroifnull("p_reach")
        )
        blocks = df.withColumn("ahead", next_page_reach).groupBy("block")
        return materialize_as_parquet(
            blocks.applyInArrow(_solve_block, "page string, p_reach double")
        )

    solution = solve_blocks(moves.withColumn("p_reach", lit(0.0)))
    converged = n_blocks == 1
    while not converged:
        previous = solution.where("p_reach > 0").toDF("next_page", "p_reach")
        solution = solve_blocks(
            join_lookup(moves, previous, "next_page", is_hot, "left")
        )
        comparison = solution.join(previous.toDF("page", "before"), "page", "left")
        converged = comparison.where(
            col("p_reach") - zeroifnull("before") > TOLERANCE
        ).isEmpty()

    n_direct = F.sum(when(next_page == target, col("n_moves")).otherwise(0))
    page_stats = transitions.groupBy("page").agg(
        F.sum("n_moves").alias("n_events"),
        (n_direct / F.sum("n_moves")).alias("p_next"),
    )
    p_reach = when(page == target, 1.0).otherwise(col("p_reach"))
    return page_stats.join(solution, "page", "left").withColumn("p_reach", p_reach)


def _solve_block(moves: pa.Table) -> pa.Table:
    """Solve ``p_reach`` for one block, excluding self-loops since they do not affect the result."""
    pages = pc.unique(moves["page"])
    src = pc.index_in(moves["page"], pages).to_numpy()
    dst = pc.index_in(moves["next_page"], pages).fill_null(-1).to_numpy()
    outgoing_counts = moves["n_moves"].to_numpy() * (src != dst)
    probs = outgoing_counts / np.maximum(np.bincount(src, outgoing_counts), 1)[src]
    external_reach = np.bincount(src, probs * moves["ahead"].to_numpy() * (dst < 0))
    src, probs, dst = (column[dst >= 0] for column in (src, probs, dst))

    def matvec(x: np.ndarray) -> np.ndarray:
        return np.bincount(src, probs * x[dst], len(pages))

    return pa.table(
        {
            "page": pages,
            "p_reach": _solve_fixed_point(matvec, external_reach).clip(0, 1),
        }
    )


def _solve_fixed_point(
    matvec: Callable[[np.ndarray], np.ndarray], constant: np.ndarray
) -> np.ndarray:
    """Solve ``x = constant + matvec(x)`` by fixed-point iteration with GMRES acceleration.

    Fixed-point iteration always converges, but needs many steps for long sessions. A GMRES
    correction is accepted only if it reduces the residual.
    """

    def residual(x: np.ndarray) -> np.ndarray:
        return constant + matvec(x) - x

    def residual_norm(x: np.ndarray) -> float:
        return np.abs(residual(x)).max()

    x = constant
    while residual_norm(x) > TOLERANCE:
        x = min(x, x + _gmres_cycle(matvec, residual(x)), key=residual_norm)
        for _ in range(_STEPS_PER_CYCLE):
            x = constant + matvec(x)
    return x


def _gmres_cycle(
    matvec: Callable[[np.ndarray], np.ndarray], residual: np.ndarray
) -> np.ndarray:
    """Run one GMRES cycle and return the least-squares correction in the Krylov subspace."""
    basis = []
    images = []
    direction = residual / np.linalg.norm(residual)
    while len(basis) < _STEPS_PER_CYCLE and (norm := np.linalg.norm(direction)) > 1e-10:
        basis.append(direction / norm)
        direction = matvec(basis[-1])
        images.append(basis[-1] - direction)
        for basis_vector in basis:
            direction = direction - (direction @ basis_vector) * basis_vector
    return np.linalg.lstsq(np.transpose(images), residual, rcond=None)[0] @ basis
