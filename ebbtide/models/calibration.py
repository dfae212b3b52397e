"""Calibrate model scores to churn probabilities with isotonic regression.

Spark's ``IsotonicRegression`` fits one model at a time and collects its pools in one process. Here
all models are fitted at once, with exact integer arithmetic, and the mapping stays a DataFrame.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    nvl,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from ebbtide.operators.sampling import with_split
from ebbtide.operators.skew import find_hot_keys, join_lookup
from ebbtide.sources.storage import materialize_as_parquet

_POOLS_SCHEMA = (
    "model_name string, low double, high double, n_cases bigint, n_churned bigint"
)
# Number of bins over [0, 1] for the range join between scores and mapping segments.
_CELLS = 1024


def fit_calibration(predictions: DataFrame) -> DataFrame:
    """Fit score ranges (``low`` to ``high``) with an increasing ``value`` per ``model_name``.

    Adjacent violators are pooled within each range partition first, then across partitions. A
    partition's pool values are distinct fractions, so n rows yield at most about n^(2/3) pools.
    """
    scores = predictions.groupBy("model_name", col("probability").alias("low")).agg(
        F.max("probability").alias("high"),
        count("*").alias("n_cases"),
        F.sum("label").alias("n_churned"),
    )
    partitioned = scores.repartitionByRange("model_name", "low")
    sliced = materialize_as_parquet(
        partitioned.withColumn("slice", spark_partition_id())
    )
    pools = sliced.groupBy("model_name", "slice").applyInArrow(
        _pool_adjacent_violators, _POOLS_SCHEMA
    )
    pools = pools.groupBy("model_name").applyInArrow(
        _pool_adjacent_violators, _POOLS_SCHEMA
    )
    return pools.withColumn("value", col("n_churned") / col("n_cases"))


def calibrate(scores: DataFrame, mapping: DataFrame) -> DataFrame:
    """Add ``calibrated``, interpolating linearly between score ranges and clamping at both ends.

    The result is null if the model has no mapping or ``probability`` is null or outside [0, 1].
    """
    window = Window.partitionBy("model_name").orderBy("low")
    value = col("value")
    next_low, next_value = (lead(name).over(window) for name in ("low", "value"))
    start = when(row_number().over(window) > 1, col("low")).otherwise(0.0)
    segments = array(
        _piece(start, col("high"), value, value),
        _piece(col("high"), nvl(next_low, lit(2.0)), value, nvl(next_value, value)),
    )
    segments = (
        mapping.select("model_name", segments.alias("pieces"))
        .select("model_name", explode("pieces").alias("_piece"))
        .select("*", explode(sequence(_cell("_piece.start"), _cell("_piece.end"))))
        .toDF("_model", "_piece", "_cell")
    )
    score = col("probability")
    segment = col("_piece")
    same_bin = (col("model_name") == col("_model")) & (
        _cell("probability") == col("_cell")
    )
    in_range = (score >= segment["start"]) & (score < segment["end"]) & (score <= 1)
    fraction = (score - segment["start"]) / (segment["end"] - segment["start"])
    return (
        scores.join(segments, same_bin & in_range, "left")
        .withColumn(
            "calibrated", segment["from"] + fraction * (segment["to"] - segment["from"])
        )
        .drop(*segments.columns)
    )


def calibration_report(predictions: DataFrame, mapping: DataFrame) -> DataFrame:
    """Report counts and calibrated values by model and score, with per-model test Brier scores."""
    is_test = col("split") == "test"
    scores = (
        with_split(predictions)
        .groupBy("model_name", "probability")
        .agg(
            count_if(~is_test).alias("n_train"),
            count_if(is_test).alias("n_test"),
            count_if(is_test & (col("label") == 1)).alias("n_churned"),
        )
    )
    scores = materialize_as_parquet(calibrate(scores, mapping))

    def brier_score(probability: Column) -> Column:
        n_churned = col("n_churned")
        n_retained = col("n_test") - col("n_churned")
        squared_errors = (
            n_churned * (1 - probability) ** 2 + n_retained * probability**2
        )
        return try_divide(F.sum(squared_errors), F.sum("n_test"))

    brier_scores = scores.groupBy("model_name").agg(
        brier_score(col("probability")).alias("brier_before"),
        brier_score(col("calibrated")).alias("brier_after"),
    )
    is_hot = find_hot_keys(scores, "model_name")
    return join_lookup(scores.drop("n_churned"), brier_scores, "model_name", is_hot)


def _piece(*fields: Column) -> Column:
    names = ("start", "end", "from", "to")
    return struct(*(field.alias(name) for field, name in zip(fields, names)))


def _cell(score_col: str) -> Column:
    return floor(least(greatest(score_col, lit(0.0)), lit(1.0)) * _CELLS)


def _pool_adjacent_violators(rows: pa.Table) -> pa.Table:
    names = ["low", "high", "n_cases", "n_churned"]
    pools = []
    for low, high, n, n_churned in zip(
        *rows.sort_by("low").select(names).to_pydict().values()
    ):
        while pools and pools[-1][3] * n >= n_churned * pools[-1][2]:
            low, _, prev_n, prev_n_churned = pools.pop()
            n = n + prev_n
            n_churned = n_churned + prev_n_churned
        pools.append((low, high, n, n_churned))
    return pa.table(
        [rows["model_name"][: len(pools)], *zip(*pools)], ["model_name", *names]
    )
