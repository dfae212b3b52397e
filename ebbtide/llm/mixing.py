"""Mix sources under weights that change during training, with built-in Spark functions only.

A *schedule* defines a source's weights at evenly spaced knots from the start of training (0) to
its end (1), with linear interpolation between them. The area under the curve determines the
source's share of the word budget, and the cumulative area determines how much of that share is
consumed by a given position. Each source's documents are shuffled with a seed and repeated in that
order every epoch; each is placed at the position where the schedule reaches its midpoint word.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    element_at,
    greatest,
    least,
    lit,
    posexplode,
    regexp_count,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from ebbtide.llm.grouping import unpack_rows, with_exclusive_cumsum
from ebbtide.operators.ordering import number_rows
from ebbtide.sources.storage import materialize_as_parquet


@dataclass(frozen=True)
class MixBudget:
    """A budget of ``share`` times the corpus word count, capped at ``max_epochs`` per document."""

    share: float = 1.5
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if self.share < 0 or self.max_epochs < 1:
            raise ValueError(
                "the share must not be negative, and at least one epoch is needed"
            )


def word_count(text: str = "text") -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return zeroifnull(regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))).cast("long")


def ramp_schedules(docs: DataFrame, mean_weights: Sequence[float]) -> DataFrame:
    """Build linear schedules that all start at the same weight and average to ``mean_weights``.

    Weights are assigned round-robin to the sources in code point order, nulls last.
    """
    initial_weight = float(
        min(sum(mean_weights) / len(mean_weights), 2 * min(mean_weights))
    )
    ramps = array(
        *(lit([initial_weight, 2.0 * mean - initial_weight]) for mean in mean_weights)
    )
    sources = number_rows(
        docs.select("source").distinct(), [], [asc_nulls_last("source")], "n"
    )
    return sources.select(
        "source", ramps[(col("n") - 1) % len(mean_weights)].alias("weights")
    )


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    budget: MixBudget = MixBudget(),
    size: Column | None = None,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``positions`` columns to every input row.

    ``schedules`` has a ``source`` and an array of ``weights``; a single weight is constant, and
    negative or null weights count as 0. ``size`` defaults to the word count. The budget is split
    into targets by mean weight. Each target is capped at ``max_epochs`` times the source size, and
    the excess is redistributed. ``positions`` holds one training position from 0 to 1 for each time
    the row is sampled. Documents are never split, so a source misses its target by at most half a
    document.

    A null source is treated as its own source. Rows without words and sources without a schedule
    are not sampled. Duplicate rows and rows with a null id each count as a document. Existing
    columns with the added names are overwritten. The result does not depend on partitioning.
    """
    plan = _build_plan(docs, schedules, budget, size)
    return unpack_rows(plan, ["size", "source_size", "target", "positions"])


def mix_sources(
    docs: DataFrame,
    schedules: DataFrame,
    budget: MixBudget = MixBudget(),
    size: Column | None = None,
    with_positions: bool = True,
) -> DataFrame:
    """Return the training sequence for ``plan_mix``, with one row each time a document is sampled.

    Rows are range-partitioned and sorted by position, then source, so output files are in training
    order. ``with_positions`` adds each sample's ``epoch`` and ``position``.
    """
    samples = _build_plan(docs, schedules, budget, size).select(
        "row", "source", posexplode("positions").alias("epoch", "position")
    )
    extra_columns = ["epoch", "position"] if with_positions else []
    return unpack_rows(samples.orderBy("position", "source"), extra_columns)


def _build_plan(
    docs: DataFrame, schedules: DataFrame, budget: MixBudget, size: Column | None
) -> DataFrame:
    fallback_key = when(col("doc_id").isNull(), struct("*").cast("string"))
    # Wrap the source in a struct to make it a null-safe join key.
    rows = docs.select(
        struct("*").alias("row"),
        struct("source").alias("source"),
        zeroifnull(word_count() if size is None else size).cast("long").alias("size"),
        xxhash64("doc_id", fallback_key, lit(budget.seed)).alias("draw"),
    )
    sources = _source_targets(rows, schedules, budget)
    with_offsets = with_exclusive_cumsum(
        rows, "source", ["draw", "size"], "size", "before", sources
    )

    def midpoint_offset(epoch: Column) -> Column:
        return epoch * col("source_size") + col("before") + col("size") / 2

    midpoints = transform(sequence(lit(0), lit(budget.max_epochs - 1)), midpoint_offset)
    within_target = F.filter(
        midpoints, lambda offset: (col("size") > 0) & (offset < col("target"))
    )
    return with_offsets.withColumn(
        "positions",
        transform(
            within_target, lambda offset: _schedule_position(offset / col("target"))
        ),
    )


def _source_targets(
    rows: DataFrame, schedules: DataFrame, budget: MixBudget
) -> DataFrame:
    """Compute each source's size, ``weights``, cumulative ``areas`` at each knot, and target."""
    clean_weights = transform(
        "weights", lambda weight: greatest(weight.cast("double"), lit(0.0))
    )
    clean_weights = when(
        F.size(clean_weights) == 1, concat(clean_weights, clean_weights)
    ).when(F.size(clean_weights) > 1, clean_weights)
    by_source = schedules.groupBy(struct("source").alias("source"))
    source_weights = by_source.agg(F.max(clean_weights).alias("weights"))
    weights = col("weights")
    n_segments = F.size("weights") - 1

    def cumulative_area(weight: Column, knot: Column) -> Column:
        total = aggregate(
            F.slice(weights, 1, knot + 1), lit(0.0), lambda acc, x: acc + x
        )
        return (total - (weights[0] + weight) / 2) / n_segments

    sources = materialize_as_parquet(
        rows.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "source", "left")
        .withColumn("weights", coalesce(weights, lit([0.0, 0.0])))
        .withColumn("areas", transform(weights, cumulative_area))
    )
    mean_weight = element_at("areas", -1)
    capacity = col("source_size") * float(budget.max_epochs)

    # Water-filling: raise the rate (words per unit of weight) until no more sources reach capacity.
    rate = 0.0
    while True:
        is_capped = capacity < rate * mean_weight
        remaining_budget = budget.share * F.sum("source_size") - F.sum(
            when(is_capped, capacity).otherwise(0)
        )
        (next_rate,) = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, mean_weight)))
        ).first()
        if next_rate is None or next_rate <= rate:
            return sources.withColumn("target", least(capacity, rate * mean_weight))
        rate = next_rate


def _schedule_position(fraction: Column) -> Column:
    """Invert the schedule's CDF at ``fraction`` by solving a quadratic in the matching segment."""
    weights = col("weights")
    areas = col("areas")
    n_segments = F.size("weights") - 1
    target_area = fraction * element_at(areas, -1)
    segment = (
        least(F.size(F.filter(areas, lambda area: area <= target_area)), n_segments) - 1
    )
    remaining_area = (target_area - areas[segment]) * n_segments
    start_weight = weights[segment]
    slope = weights[segment + 1] - weights[segment]
    sqrt_discriminant = sqrt(
        greatest(start_weight * start_weight + 2 * slope * remaining_area, lit(0.0))
    )
    return (
        segment
        + zeroifnull(try_divide(2 * remaining_area, start_weight + sqrt_discriminant))
    ) / n_segments
