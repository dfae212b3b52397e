"""Partition a corpus into shards of equal byte size using a k-d tree over its metadata.

Each tree node represents a range of shard ids. It is split along the dimension in which its
documents have the widest spread, at the byte-weighted median (or, for an odd number of shards, the
nearest quantile that gives whole shards). A shard thus holds similar documents, and a reader that
filters on language, source or length can skip most shards.

All nodes of a level are split by the same few aggregations over a narrow table. Only one row per
node is collected, and the texts are shuffled once, when their slots are assigned.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    from_json,
    get,
    lit,
    log,
    min_by,
    octet_length,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from ebbtide.llm.grouping import unpack_rows, with_exclusive_cumsum
from ebbtide.operators.ordering import number_rows
from ebbtide.operators.skew import prefilter_by_key_hash
from ebbtide.sources.storage import materialize_as_parquet

# Size of the length header stored with every text.
HEADER_BYTES = 8
# Duplicate texts stay in one shard unless they would fill more than this fraction of it.
MAX_GROUP_SHARE = 0.1

# A sort key is a coordinate followed by tie-breaker bits. Medians are found by radix selection.
_COORDINATE_BITS = 16
_TIE_BITS = 32
_DIGIT_BITS = 16


@dataclass(frozen=True)
class _Node:
    """A k-d tree node covering shards ``[first, end)``, with the total bytes in earlier shards."""

    first: int
    end: int
    bytes_before: int

    @property
    def middle(self) -> int:
        return (self.first + self.end) // 2


def stored_size() -> Column:
    """Return a document's stored size in bytes, including its header."""
    return zeroifnull(octet_length("text")).cast("long") + HEADER_BYTES


def assign_shards(
    docs: DataFrame,
    shards: int | None = None,
    target_bytes: int = 1 << 30,
    dimensions: Sequence[Column | str] | None = None,
) -> DataFrame:
    """Add each row's ``size``, zero-based ``shard`` and consecutive zero-based ``slot`` within it.

    If ``shards`` is omitted, enough are created to keep their mean size within ``target_bytes``.
    ``dimensions`` default to source, language and log size. Numeric values are min-max scaled,
    with null, NaN and infinity treated as 0. Values of other types, including nulls, are hashed.

    Duplicate texts go to the same shard regardless of metadata, unless their total size exceeds
    both the largest document and ``MAX_GROUP_SHARE`` of a shard. No shard deviates from the mean
    size by more than the larger of those two. Duplicate rows are treated like other duplicate
    texts, and each gets its own slot. Slots are ordered by a hash of id and text, so rows with a
    null id are also spread across tasks. A null text counts only its header, small inputs may
    leave shards empty, and input columns with the same names as the added ones are replaced.
    """
    if target_bytes < 1 or (shards is not None and shards < 1):
        raise ValueError("shards and target_bytes must be positive")
    dimensions = dimensions or ("source", "lang", log(stored_size()))
    rows = docs.select(
        struct("*").alias("row"),
        stored_size().alias("size"),
        xxhash64("text").alias("digest"),
        xxhash64("doc_id", xxhash64("text")).alias("draw"),
        array(*(_dimension_value(docs, dimension) for dimension in dimensions)).alias(
            "point"
        ),
    )
    points = materialize_as_parquet(rows.drop("row"))
    axes = [col("point")[axis] for axis in range(len(dimensions))]
    total_bytes, max_doc_bytes, *extents = points.agg(
        zeroifnull(F.sum("size")),
        zeroifnull(F.max("size")),
        *(array(zeroifnull(F.min(axis)), zeroifnull(F.max(axis))) for axis in axes),
    ).first()
    shards = shards or max(-(-total_bytes // target_bytes), 1)

    groups = _duplicate_groups_to_place(
        points, max(max_doc_bytes, MAX_GROUP_SHARE * total_bytes / shards)
    )
    if (duplicate_hashes := _duplicate_hashes_to_split(points, groups)) is not None:
        rows = _rehash_duplicates(rows, duplicate_hashes)
        points = rows.drop("row")
    points, rows = (_with_sort_keys(df, groups, extents) for df in (points, rows))
    nodes = [_Node(0, shards, 0)]
    while nodes := [node for node in nodes if node.end - node.first > 1]:
        points = materialize_as_parquet(points.select("keys", "size", "shard"))
        child_shard, nodes = _split_nodes(
            points, nodes, len(dimensions), total_bytes / shards
        )
        points, rows = points.withColumn("shard", child_shard), rows.withColumn(
            "shard", child_shard
        )

    rows = rows.withColumn("one", lit(1))
    rows_with_slots = with_exclusive_cumsum(
        rows, "shard", ["draw", "digest"], "one", "slot"
    )
    return unpack_rows(rows_with_slots, ["size", "shard", "slot"])


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output to new ``shard=N`` Parquet partitions, sorted by slot."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _dimension_value(docs: DataFrame, dimension: Column | str) -> Column:
    value = col(dimension) if isinstance(dimension, str) else dimension
    if not isinstance(docs.select(value).schema[0].dataType, NumericType):
        return xxhash64(value).cast("double")
    value = value.cast("double")
    return when(F.abs(value) < float("inf"), value).otherwise(0.0)


def _duplicate_groups_to_place(points: DataFrame, max_bytes: float) -> DataFrame | None:
    """Find duplicate groups that need a common point (``home``) or are oversized (``heavy``)."""
    groups = materialize_as_parquet(
        points.groupBy("digest")
        .agg(
            F.min("point").alias("home"),
            (F.min("point") != F.max("point")).alias("scattered"),
            (F.sum("size") > max_bytes).alias("heavy"),
        )
        .where("scattered OR heavy")
    )
    return None if groups.isEmpty() else groups


def _duplicate_hashes_to_split(
    points: DataFrame, groups: DataFrame | None
) -> DataFrame | None:
    """Find row hashes (``draw``) shared by multiple rows of an oversized group.

    Such rows would have identical sort keys, so no split point could separate them.
    """
    if groups is None or groups.where("heavy").isEmpty():
        return None
    oversized_group_points = prefilter_by_key_hash(
        points, groups.where("heavy"), "digest"
    )
    duplicate_hashes = materialize_as_parquet(
        oversized_group_points.groupBy("draw").count().where("count > 1")
    )
    return None if duplicate_hashes.isEmpty() else duplicate_hashes


def _rehash_duplicates(rows: DataFrame, duplicate_hashes: DataFrame) -> DataFrame:
    """Number the rows of each duplicate hash by content, and salt the hash of all but the first."""
    content_hash = xxhash64(col("row").cast("string"))
    duplicates = number_rows(
        prefilter_by_key_hash(rows, duplicate_hashes, "draw"),
        ["draw"],
        [content_hash],
        "copy",
    )
    salted_hash = when(col("copy") > 1, xxhash64("draw", "copy")).otherwise(col("draw"))
    unchanged_rows = prefilter_by_key_hash(
        rows, duplicate_hashes, "draw", how="left_anti"
    )
    return unchanged_rows.unionByName(
        duplicates.withColumn("draw", salted_hash).drop("copy")
    )


def _with_sort_keys(
    rows: DataFrame, groups: DataFrame | None, extents: list[list[float]]
) -> DataFrame:
    """Add one sort key per dimension, and assign every row to the root node."""
    point = col("point")
    tie_breaker = col("digest")
    if groups is not None:
        rows = rows.join(groups, "digest", "left")
        point = coalesce("home", point)
        tie_breaker = when(col("heavy"), col("draw")).otherwise(tie_breaker)
    keys = []
    for axis, (low, high) in enumerate(extents):
        scaled = (point[axis] / 2 - low / 2) / (high / 2 - low / 2 or 1.0)
        quantized = floor(scaled * ((1 << _COORDINATE_BITS) - 1))
        keys.append(
            shiftleft(quantized, _TIE_BITS)
            + shiftrightunsigned(tie_breaker, 64 - _TIE_BITS)
        )
    return rows.withColumns({"keys": array(*keys), "shard": lit(0)})


def _split_nodes(
    points: DataFrame, nodes: list[_Node], n_axes: int, shard_bytes: float
) -> tuple[Column, list[_Node]]:
    """Split the nodes of one tree level, returning the new ``shard`` expression and child nodes.

    A row's ``shard`` is the first shard of its node.
    """
    coords = [shiftright(col("keys")[axis], _TIE_BITS) for axis in range(n_axes)]
    widths = array(*(F.max(coord) - F.min(coord) for coord in coords))
    node_stats = points.groupBy("shard").agg(widths, F.sum("size")).collect()
    node_stats = {
        first: (widths.index(max(widths)), n_bytes)
        for first, widths, n_bytes in node_stats
    }
    nodes = [node for node in nodes if node.first in node_stats]
    key = get(
        "keys",
        _lookup_by_node(
            {node.first: node_stats[node.first][0] for node in nodes}, "int"
        ),
    )
    target_left_bytes = {
        node.first: min(
            round(node.middle * shard_bytes) - node.bytes_before,
            node_stats[node.first][1],
        )
        for node in nodes
    }
    split_keys, left_bytes = _weighted_split_points(
        points.select("shard", "size", key.alias("key")), target_left_bytes
    )
    middle = _lookup_by_node({node.first: node.middle for node in nodes}, "int")
    children = [
        child
        for node in nodes
        for child in (
            _Node(node.first, node.middle, node.bytes_before),
            _Node(node.middle, node.end, node.bytes_before + left_bytes[node.first]),
        )
    ]
    return (
        when(key >= _lookup_by_node(split_keys), middle).otherwise(col("shard")),
        children,
    )


def _weighted_split_points(
    points: DataFrame, target_left_bytes: dict[int, int]
) -> tuple[dict[int, int], dict[int, int]]:
    """Return each node's split key and the bytes below it, as close to the target as possible.

    Uses radix selection: each pass sums the bytes by one more digit of the key, among keys that
    match the prefix found so far. The result is exact, and a node has at most one row per digit
    value.
    """
    prefix, bytes_below, bucket_bytes = (
        dict.fromkeys(target_left_bytes, 0) for _ in range(3)
    )
    cumulative_window = Window.partitionBy("shard").orderBy("prefix")
    for shift in reversed(range(0, _COORDINATE_BITS + _TIE_BITS, _DIGIT_BITS)):
        split_buckets = (
            points.where(
                shiftright("key", shift + _DIGIT_BITS) == _lookup_by_node(prefix)
            )
            .groupBy("shard", shiftright("key", shift).alias("prefix"))
            .agg(F.sum("size").alias("size"))
            .withColumn(
                "reached",
                _lookup_by_node(bytes_below) + F.sum("size").over(cumulative_window),
            )
            .where(col("reached") >= _lookup_by_node(target_left_bytes))
            .groupBy("shard")
            .agg(F.min("prefix"), F.min("reached"), min_by("size", "prefix"))
        )
        for node, digits, cumulative_bytes, size in split_buckets.collect():
            prefix[node], bytes_below[node], bucket_bytes[node] = (
                digits,
                cumulative_bytes - size,
                size,
            )
    goes_left = {
        node: bytes_below[node] + bucket_bytes[node] / 2 <= target_left_bytes[node]
        for node in target_left_bytes
    }
    return (
        {node: prefix[node] + goes_left[node] for node in target_left_bytes},
        {
            node: bytes_below[node] + bucket_bytes[node] * goes_left[node]
            for node in target_left_bytes
        },
    )


def _lookup_by_node(values: dict[int, int], data_type: str = "long") -> Column:
    """Look up the value for the row's node, or null if it has none.

    The lookup table is a single literal, regardless of the number of nodes.
    """
    table = [values.get(node) for node in range(max(values, default=0) + 1)]
    return get(from_json(lit(json.dumps(table)), f"array<{data_type}>"), col("shard"))
