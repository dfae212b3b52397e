"""Hot key detection, salting and skew-aware joins.

A shared account or signed-out traffic can make up a third of a log. Aggregations tolerate this
skew because they partially aggregate before the shuffle; joins and windows do not.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

HOT_KEY_ROWS_SETTING = "spark.ebbtide.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000
TASK_ROWS_SETTING = "spark.ebbtide.taskRows"
DEFAULT_TASK_ROWS = 400_000
MAX_HOT_KEYS = 4096
PREFILTER_BUCKETS = 1 << 22

# Expected number of sampled rows for a key that is exactly at the hot key threshold.
_HOT_KEY_SAMPLE_ROWS = 400


def find_hot_keys(
    df: DataFrame, *keys: str, weight: str | None = None
) -> Column | None:
    """Return a predicate for keys with more than ``spark.ebbtide.hotKeyRows`` rows, or None.

    Scans the key columns once and shuffles only a small sample, so keys within about 10% of the
    threshold may be misclassified. If ``df`` is pre-aggregated, ``weight`` names its count column.
    Only the largest ``MAX_HOT_KEYS`` keys are selected, so any key beyond that cap holds less than
    ``1 / MAX_HOT_KEYS`` of the rows.

    Keys are compared by hash, which handles nulls and bounds the data collected to the driver. The
    predicate affects only how rows are routed, never the result, so collisions and missed keys
    are harmless.
    """
    threshold = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    if weight is None and threshold > _HOT_KEY_SAMPLE_ROWS:
        df = df.select(*keys).sample(_HOT_KEY_SAMPLE_ROWS / threshold, seed=0)
        threshold = _HOT_KEY_SAMPLE_ROWS
    key_hash = xxhash64(*keys)
    hot_keys = (
        df.groupBy(key_hash.alias("key_hash"))
        .agg(F.sum(weight or lit(1)).alias("n_rows"))
        .where(col("n_rows") > threshold)
        .orderBy(desc("n_rows"))
        .take(MAX_HOT_KEYS)
    )
    return key_hash.isin([row.key_hash for row in hot_keys]) if hot_keys else None


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    is_hot: Column | None,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join ``df`` to ``lookup_df``, which must have at most one row per key.

    Rows with hot keys avoid the shuffle through a broadcast join with at most ``MAX_HOT_KEYS``
    lookup rows. Adaptive query execution cannot do this for us: it does not split a skewed join
    whose other side is an aggregate on the same key, as every per-user table is. With hot keys,
    both inputs are read twice, so materialize ``lookup_df`` if it is expensive to compute.
    """
    if is_hot is None:
        return df.join(lookup_df, join_key, how)
    non_hot_df = df.where(~is_hot).join(lookup_df, join_key, how)
    hot_df = df.where(is_hot).join(broadcast(lookup_df.where(is_hot)), join_key, how)
    return non_hot_df.unionByName(hot_df)


def salt_column(df: DataFrame, is_hot: Column | None, *hash_cols: Column) -> Column:
    """Return a salt that spreads hot keys across all shuffle partitions; other keys get 0."""
    if is_hot is None:
        return lit(0)
    return when(is_hot, pmod(F.hash(*hash_cols), lit(_get_num_salts(df)))).otherwise(0)


def explode_salts(df: DataFrame, is_hot: Column | None) -> Column:
    """Replicate rows with hot keys once per salt value. The counterpart of ``salt_column``."""
    if is_hot is None:
        return lit(0)
    return explode(sequence(lit(0), when(is_hot, _get_num_salts(df) - 1).otherwise(0)))


def prefilter_by_key_hash(
    df: DataFrame, keys_df: DataFrame, *keys: str, how: str = "left_semi"
) -> DataFrame:
    """Keep rows whose key is in ``keys_df``, plus a few false positives, without shuffling ``df``.

    Keys are hashed into ``PREFILTER_BUCKETS`` buckets and only the occupied bucket ids are
    broadcast, which bounds the broadcast size. ``how="left_anti"`` returns the exact complement.
    """
    bucket = pmod(xxhash64(*keys), lit(PREFILTER_BUCKETS))
    occupied_buckets = broadcast(keys_df.select(bucket.alias("_slot")).distinct())
    return df.join(occupied_buckets, bucket == col("_slot"), how)


def repartition_by_row_count(
    df: DataFrame, n_rows: int, *keys: Column | str, by_range: bool = False
) -> DataFrame:
    """Shuffle some ``n_rows`` by key, at most about ``spark.ebbtide.taskRows`` to a task.

    Before it shuffles for an aggregate, Spark combines the rows of each input split. Where nearly
    every key is unique that saves nothing, and holds or spills the whole split. Dealt rows need no
    further shuffle, and the number of tasks grows with them instead of the size of each task.
    """
    max_task_rows = int(
        df.sparkSession.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS))
    )
    repartition = df.repartitionByRange if by_range else df.repartition
    if n_rows <= max_task_rows:
        return repartition(*keys)
    return repartition(max(-(-n_rows // max_task_rows), _get_num_salts(df)), *keys)


def _get_num_salts(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
