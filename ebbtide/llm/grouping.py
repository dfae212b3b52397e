"""Skew-resistant joins, bucketing and cumulative sums."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    min_by,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from ebbtide.operators.ordering import OrderedGroups
from ebbtide.operators.skew import find_hot_keys, join_lookup
from ebbtide.sources.storage import materialize_as_parquet

BROADCAST_ROWS_SETTING = "spark.ebbtide.broadcastRows"
DEFAULT_BROADCAST_ROWS = 2_000_000

# Sample 1 in N documents to detect hot keys. This only affects partitioning; no rows are dropped.
_HOT_KEY_PROBE = 64
# An id table needs at most 1/N as many tasks as the corresponding document table.
_PARTITION_REDUCTION_FACTOR = 32


def materialize_ids(df: DataFrame) -> DataFrame:
    """Materialize a narrow per-document table in fewer Parquet files, but at least one per core."""
    spark = df.sparkSession
    partitions = (
        int(spark.conf.get("spark.sql.shuffle.partitions"))
        // _PARTITION_REDUCTION_FACTOR
    )
    return materialize_as_parquet(
        df.coalesce(max(partitions, spark.sparkContext.defaultParallelism))
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a narrow, materialized table is within ``spark.ebbtide.broadcastRows``."""
    max_rows = df.sparkSession.conf.get(
        BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS)
    )
    return df.count() <= int(max_rows)


def filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Filter documents with a ``semi`` or ``anti`` join to a materialized table on ``doc_id``.

    The ids are broadcast when small enough, to avoid shuffling the document text.
    """
    ids = ids.select("doc_id")
    ids = broadcast(ids) if fits_broadcast(ids) else ids
    return docs.alias("doc").join(
        ids.alias("id"), col("doc.doc_id") == col("id.doc_id"), how
    )


def sample_at_most(df: DataFrame, limit: int, *key_cols: str) -> DataFrame:
    """Return up to ``limit`` rows with the lowest key hashes. Keys are assumed to be unique.

    Pre-filters to roughly twice the limit to bound the input to the final task.
    """
    key_hash = shiftrightunsigned(xxhash64(*key_cols), 1)
    fraction = (2 * limit + 100) / max(df.count(), 1)
    return (
        df.where(key_hash <= fraction * 2.0**63)
        .orderBy(key_hash, *key_cols)
        .limit(limit)
    )


def non_null_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping rows where either is null."""
    return docs.select(col("doc_id").cast("long"), "text").dropna()


def find_shared_buckets(
    df: DataFrame,
    build_entries: Callable[[DataFrame], DataFrame],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return entries whose ``key`` is shared by multiple documents, with the first such document.

    ``build_entries`` maps ``df`` to ``(key, doc_id, ...)`` entries. The result adds
    ``first_doc_id``, the bucket's minimum id, and ``first_<name>``, that document's value for each
    column in ``carry``. Most keys are unique, so the entries are shuffled only once. Hot keys are
    salted for that shuffle, then their first documents (at most ``MAX_HOT_KEYS``) are broadcast.
    """
    sample = build_entries(df.where(xxhash64("doc_id") % _HOT_KEY_PROBE == 0))
    is_hot = find_hot_keys(
        sample.withColumn("n", lit(_HOT_KEY_PROBE)), "key", weight="n"
    )
    first_aggs = {"first_doc_id": F.min("doc_id")}
    first_aggs |= {f"first_{name}": min_by(name, "doc_id") for name in carry}

    salt = [] if is_hot is None else [when(is_hot, col("doc_id"))]
    window = Window.partitionBy("key", *salt)
    entries = build_entries(df).withColumns(
        {
            name: agg.over(window)
            for name, agg in {**first_aggs, "last": F.max("doc_id")}.items()
        }
    )
    is_shared = col("first_doc_id") < col("last")
    if is_hot is None:
        return entries.where(is_shared).drop("last")

    entries = materialize_as_parquet(entries.where(is_shared | is_hot))
    hot_entries = entries.where(is_hot).drop(*first_aggs, "last")
    hot_key_lookup = hot_entries.groupBy("key").agg(
        *(agg.alias(name) for name, agg in first_aggs.items()),
        F.max("doc_id").alias("last"),
    )
    hot_entries = hot_entries.join(broadcast(hot_key_lookup), "key")
    return entries.where(~is_hot).unionByName(hot_entries).where(is_shared).drop("last")


def with_exclusive_cumsum(
    df: DataFrame,
    group_col: str,
    order_cols: Sequence[str],
    value_col: str,
    output_col: str,
    group_attrs: DataFrame | None = None,
) -> DataFrame:
    """Add the sum of ``value_col`` over the preceding rows in each group. Null keys form a group.

    ``order_cols`` must start with a uniformly distributed 64-bit hash. Its high bits split each
    group into ranges that are summed independently, so no task processes an entire group and no
    boundaries need sampling. A range is split further only when skewed by a single hash value, such
    as a heavily duplicated row. ``group_attrs`` has one row per group, and its columns are joined
    to the output through the same ranges.
    """
    bits = (
        2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ).bit_length()
    range_id = shiftright(order_cols[0], 64 - bits)
    df = df.withColumn(
        "_range", struct(col(group_col).alias("of"), range_id.alias("number"))
    )

    group_window = Window.partitionBy("_range.of")
    preceding = group_window.orderBy("_range.number").rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected_rows = F.sum("n_rows").over(group_window) / (1 << bits)
    ranges = materialize_as_parquet(
        df.groupBy("_range")
        .agg(F.sum(value_col).alias("total"), count("*").alias("n_rows"))
        .select(
            "_range",
            zeroifnull(F.sum("total").over(preceding)).alias("_carried"),
            (col("n_rows") - 2 * expected_rows).alias("excess"),
        )
    )
    # Parquet makes the key's fields nullable. Cast now, as a cast in the join would add a shuffle.
    df = df.withColumn("_range", col("_range").cast(ranges.schema["_range"].dataType))
    is_skewed = find_hot_keys(ranges, "_range", weight="excess")
    offsets = ranges.drop("excess")
    if group_attrs is not None:
        offsets = offsets.join(
            group_attrs, col("_range.of").eqNullSafe(col(group_col))
        ).drop(group_col)
    df = join_lookup(df, offsets, "_range", is_skewed)
    return (
        OrderedGroups.slice_hot(df, ["_range"], order_cols, is_skewed)
        .running_totals({output_col: col(value_col)})
        .rows()
        .withColumn(output_col, col("_carried") + col(output_col) - col(value_col))
        .drop("_range", "_carried")
    )


def unpack_rows(df: DataFrame, added_cols: Sequence[str]) -> DataFrame:
    """Expand the ``row`` struct and append ``added_cols``, which replace fields of the same name.

    Operators pack the input columns into a struct to avoid name collisions with internal columns.
    """
    row_cols = (
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_cols
    )
    return df.select(*(col("row")[name].alias(name) for name in row_cols), *added_cols)
