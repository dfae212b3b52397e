"""Exact feature quantiles and feature drift between two user populations."""

from collections.abc import Sequence
from math import log

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ebbtide.functions.conditions import flag
from ebbtide.operators.ordering import OrderedGroups
from ebbtide.schema import FEATURES
from ebbtide.sources.tables import create_small_dataframe


def quantile_cuts(
    users: DataFrame, bins: int, features: Sequence[str] = FEATURES
) -> dict[str, list[float]]:
    """Return each feature's distinct values at ranks ``ceil(k * n / bins)``, for 0 < k < bins.

    Two bins give the lower median. Empty input gives no cut points.
    """
    values = users.select(*(col(name).cast("double") for name in features))
    grouped = values.unpivot([], list(features), "feature", "value").groupBy(
        "feature", "value"
    )
    ranked = OrderedGroups.slice_all(
        grouped.count(), ["feature"], ["value"]
    ).running_totals({"up_to": col("count")}, with_group_totals=True)
    # Count the quantile boundaries up to a rank; a value is a cut point if it increases that count.
    n_cuts_sql = f"least({{}} * {bins} DIV total_up_to, {bins - 1})".format
    cuts = (
        ranked.rows()
        .where(f"{n_cuts_sql('up_to')} > {n_cuts_sql('(up_to - count)')}")
        .collect()
    )
    return {
        name: sorted(row.value for row in cuts if row.feature == name)
        for name in features
    }


def feature_drift(
    train: DataFrame,
    current: DataFrame,
    bins: int = 10,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Compute each feature's population stability index (``psi``) and user counts per bin.

    Bins are quantiles of the training set. Counts are smoothed by adding 0.5 so that the PSI stays
    finite when a bin is empty. As a rule of thumb, retrain the model when the PSI exceeds 0.25.
    Returns no rows if either input is empty.
    """
    cuts = quantile_cuts(train, bins, features)
    rows = []
    expected, actual = (_bin_counts(users, cuts) for users in (train, current))
    for name in features:
        if sum(expected[name]) and sum(actual[name]):
            shares = zip(
                _smoothed_proportions(expected[name]),
                _smoothed_proportions(actual[name]),
            )
            psi = sum((new - old) * log(new / old) for old, new in shares)
            bin_stats = zip([*cuts[name], None], expected[name], actual[name])
            rows += [
                (name, bin_index, *stats, psi)
                for bin_index, stats in enumerate(bin_stats)
            ]
    return create_small_dataframe(
        train.sparkSession,
        rows,
        "feature string, bin int, upper_cut double, n_train bigint, n_current bigint, psi double",
    )


def _bin_counts(users: DataFrame, cuts: dict[str, list[float]]) -> dict[str, list[int]]:
    bin_indices = (
        sum((flag(col(n) > cut) for cut in cuts[n]), lit(0)).alias(n) for n in cuts
    )
    binned = users.select(*bin_indices).unpivot([], list(cuts), "feature", "bin")
    counts = {name: [0] * (len(cuts[name]) + 1) for name in cuts}
    for name, bin_index, n_users in binned.groupBy("feature", "bin").count().collect():
        counts[name][bin_index] = n_users
    return counts


def _smoothed_proportions(counts: list[int]) -> list[float]:
    return [(n + 0.5) / (sum(counts) + 0.5 * len(counts)) for n in counts]
