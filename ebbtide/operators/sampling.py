"""Split and sample users by hashing their ids, for reproducibility across runs and clusters."""

from collections.abc import Mapping
from itertools import accumulate
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from ebbtide.functions.hashing import md5_bucket, uniform_hash
from ebbtide.operators.cleaning import drop_anonymous
from ebbtide.sources.storage import materialize

SEED = 42
TRAIN_TEST = {"train": 80, "test": 20}
TRAIN_VALIDATION_TEST = {"train": 60, "validation": 20, "test": 20}


def with_split(
    users: DataFrame, percentages: Mapping[str, int] = TRAIN_TEST, seed: int = SEED
) -> DataFrame:
    """Add each user's hash ``bucket`` (0 to 99) and the name of the corresponding ``split``.

    Splits take consecutive buckets in the given order. They are approximate in size and not
    stratified by label, but a user's split never changes when other users are added or removed.
    """
    if sum(percentages.values()) != 100 or min(percentages.values()) < 0:
        raise ValueError(
            f"split percentages must add up to 100, not {dict(percentages)}"
        )
    upper_bounds = zip(percentages, accumulate(percentages.values()))
    split = coalesce(
        *(when(col("bucket") < bound, name) for name, bound in upper_bounds)
    )
    bucketed = users.withColumn("bucket", md5_bucket("user_id", seed, 100))
    return bucketed.withColumn("split", split)


def split_users(
    users: DataFrame,
    percentages: Mapping[str, int] = TRAIN_TEST,
    seed: int = SEED,
    method: Literal["hash", "random"] = "hash",
) -> list[DataFrame]:
    """Return the splits from ``with_split`` as separate DataFrames, in the given order.

    ``method="random"`` assigns rows randomly instead, for tables without ids. Its result depends
    on the input partitioning.
    """
    if method == "random":
        return materialize(users).randomSplit(
            [float(p) for p in percentages.values()], seed
        )
    if method != "hash":
        raise ValueError(f"method must be 'hash' or 'random', not {method!r}")
    assigned = with_split(users, percentages, seed)
    return [
        assigned.where(col("split") == name).select(*users.columns)
        for name in percentages
    ]


def with_fold(users: DataFrame, n_folds: int, seed: int = SEED) -> DataFrame:
    """Add each user's 0-based cross-validation ``fold``, assigned independently of their split."""
    if n_folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, not {n_folds}")
    return users.withColumn("fold", md5_bucket("user_id", f"fold:{seed}", n_folds))


def sample_histories(
    log: DataFrame, fraction: float = 0.1, seed: int = SEED
) -> DataFrame:
    """Return all events for about ``fraction`` of the users, without a shuffle.

    Sampling complete histories keeps per-user features accurate.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie from 0 to 1, not {fraction}")
    return drop_anonymous(log).where(uniform_hash("user_id", seed) < fraction)
