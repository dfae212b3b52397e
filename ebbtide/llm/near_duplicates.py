"""Cluster near-duplicates with a multi-index Hamming join on MinHash signatures.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Representatives whose signatures may be within the Hamming radius share a key (see ``minhash``).
   Overlapping buckets are merged into *candidate groups* (the ``hood`` column), so that a cluster
   of near-duplicates is compared once rather than once per key.
3. Candidate groups are partitioned into tiles that fit in one task. Within a tile, pairs inside
   the radius are verified on their full shingle sets, and only a spanning forest of the matches is
   emitted.
4. A group that spans several tiles is a *large group*. Step 3 merges most of it into one component;
   the remaining documents are then compared with the whole group, so no match is missed.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from ebbtide.llm.components import connected_components
from ebbtide.llm.grouping import (
    filter_by_ids,
    non_null_texts,
    find_shared_buckets,
    materialize_ids,
)
from ebbtide.llm.minhash import SignatureScheme, shingle_sets
from ebbtide.llm.words import map_texts, lengths_to_offsets, concat_ranges
from ebbtide.sources.storage import materialize_as_parquet


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity settings and per-task size limits for near-duplicate detection.

    With the default scheme, a pair at exactly 80% similarity falls outside the signature radius
    with a probability of about 1 in 100,000, and a pair at 85% with less than 1 in a billion.
    """

    shingle_words: int = 5
    min_percent: int = 80
    scheme: SignatureScheme = SignatureScheme()
    tile_documents: int = 1024
    tile_shingles: int = 1 << 20

    def __post_init__(self) -> None:
        if self.scheme.miss_chance(self.min_percent / 100) > 1e-3:
            raise ValueError(
                "this similarity needs shorter chunks or more errors per chunk"
            )


def find_near_duplicates(
    docs: DataFrame, likeness: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Two documents match if the Jaccard similarity of their shingle sets is at least ``min_percent``.
    ``component_id`` is the smallest id in the connected component, and that document is ``kept``.
    Shingles are compared by 64-bit hashes. Null or blank texts never match, nor do rows with a null
    id, whose component is null; both are kept. Duplicate rows get the same result, other columns
    are ignored, and empty input gives empty output.
    """
    sketches = materialize_as_parquet(
        map_texts(
            docs.select(col("doc_id").cast("long"), "text"),
            partial(_compute_sketches, likeness),
            "doc_id long, n_shingles long, digest binary, signature array<long>",
        )
    )
    is_matchable = (col("n_shingles") > 0) & col("doc_id").isNotNull()
    representatives = materialize_as_parquet(
        sketches.where(is_matchable)
        .groupBy("digest", "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"), first("signature").alias("signature"))
    )
    labelled = _with_labels(
        representatives,
        _find_components(non_null_texts(docs), representatives, likeness),
    )
    labels = materialize_ids(labelled.select("digest", "label"))
    component = when(is_matchable, col("label")).otherwise(col("doc_id"))
    return sketches.join(labels, "digest", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return the row with the smallest id from each near-duplicate cluster, unchanged.

    Exact duplicate rows are also deduplicated. All rows with a null id are kept.
    """
    duplicate_ids = materialize_ids(
        find_near_duplicates(docs, likeness)
        .dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(F.max("kept").alias("kept"), count("*").alias("n_rows"))
        .where(~col("kept") | (col("n_rows") > 1))
    )
    unique_docs = filter_by_ids(docs, duplicate_ids, "anti")
    repeated_ids = duplicate_ids.where("kept")
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_by_ids(docs, repeated_ids, "semi").dropDuplicates(["doc_id"])
    )


def _find_components(
    texts: DataFrame, representatives: DataFrame, likeness: NearDuplicateConfig
) -> DataFrame:
    """Return ``(doc_id, label)`` for every representative except each component's smallest id."""
    members = _candidate_groups(representatives, likeness.scheme)
    doc_shingles = map_texts(
        filter_by_ids(texts, members, "semi"),
        partial(_compute_shingle_sets, likeness),
        "doc_id long, shingles binary",
    )
    features = materialize_as_parquet(
        doc_shingles.dropDuplicates(["doc_id"]).join(
            representatives.select("doc_id", "signature"), "doc_id"
        )
    )
    large_groups = materialize_ids(
        members.groupBy("hood")
        .agg(_group_tile_count(likeness).alias("parts"))
        .where("parts > 1")
    )
    # Partition each large group twice with different salts, so that matches connect across tiles.
    tile_ids = array(
        _hash_partition("parts", 0), col("parts") + _hash_partition("parts", 1)
    )
    tiles = members.join(large_groups, "hood", "left").select(
        "hood",
        explode(array_distinct(tile_ids)).alias("tile"),
        "doc_id",
        col("doc_id").alias("label"),
        lit(True).alias("probes"),
    )
    components = connected_components(_compare_tiles(tiles, features, likeness))
    if large_groups.isEmpty():
        return components
    large_group_docs = _with_labels(
        members.join(large_groups, "hood", "semi"), components
    )
    tiles = _cross_component_tiles(
        _prune_unmatchable_docs(large_group_docs, features, likeness), likeness
    )
    new_edges = _compare_tiles(tiles, features, likeness)
    return (
        components
        if new_edges.isEmpty()
        else connected_components(components.unionByName(new_edges))
    )


def _candidate_groups(representatives: DataFrame, scheme: SignatureScheme) -> DataFrame:
    """Return ``(hood, doc_id, n_shingles)`` such that documents sharing a key share a group.

    Each whole bucket is assigned to the smallest id that shares any key with its first document.
    This is a single hop rather than a transitive closure, so accidental overlaps cannot chain into
    one giant group.
    """
    bucket_members = materialize_ids(
        find_shared_buckets(representatives, scheme.keys)
        .select("first_doc_id", "doc_id")
        .distinct()
    )
    group_ids = materialize_ids(
        bucket_members.groupBy("doc_id").agg(F.min("first_doc_id").alias("hood"))
    )
    members = bucket_members.join(
        group_ids.toDF("first_doc_id", "hood"), "first_doc_id"
    )
    with_sizes = members.join(representatives.select("doc_id", "n_shingles"), "doc_id")
    return materialize_ids(with_sizes.select("hood", "doc_id", "n_shingles").distinct())


def _prune_unmatchable_docs(
    members: DataFrame, features: DataFrame, likeness: NearDuplicateConfig
) -> DataFrame:
    """Drop large-group members with too many unique shingles to reach the similarity threshold.

    The filter is exact, and eliminates a group that only shares boilerplate in linear time.
    """
    members = materialize_ids(members)
    shingles = features.join(members, "doc_id", "semi").select("doc_id", "shingles")
    unique_counts = (
        shingles.mapInArrow(_explode_shingles, "doc_id long, shingle long")
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("n_holders"))
        .where("n_holders = 1")
        .groupBy("doc_id")
        .agg(count("*").alias("n_own"))
    )
    n_shared = col("n_shingles") - zeroifnull("n_own")
    is_matchable = 100 * n_shared >= likeness.min_percent * col("n_shingles")
    return materialize_ids(
        members.join(unique_counts, "doc_id", "left").where(is_matchable).drop("n_own")
    )


def _cross_component_tiles(
    members: DataFrame, likeness: NearDuplicateConfig
) -> DataFrame:
    """Build tiles that compare members outside a group's largest component with the whole group."""
    components = members.groupBy("hood", "label").agg(
        count("*").alias("n"), F.sum("n_shingles").alias("n_shingles")
    )
    largest = F.max(struct("n", "n_shingles", "label"))
    n_documents = F.sum("n")
    n_shingles = F.sum("n_shingles")
    n_probe_partitions = _tile_count(
        n_documents - largest["n"], n_shingles - largest["n_shingles"], likeness
    )
    grids = components.groupBy("hood").agg(
        largest["label"].alias("main"),
        n_probe_partitions.alias("height"),
        _tile_count(n_documents, n_shingles, likeness).alias("width"),
    )
    with_grid = members.join(materialize_ids(grids.where("height > 0")), "hood")

    def explode_partitions(count_column: str) -> Column:
        return explode(sequence(lit(0), col(count_column) - 1))

    probes = with_grid.where("label != main").select(
        "*",
        _hash_partition("height", 0).alias("y"),
        explode_partitions("width").alias("x"),
        lit(True).alias("probes"),
    )
    candidates = with_grid.select(
        "*",
        explode_partitions("height").alias("y"),
        _hash_partition("width", 0).alias("x"),
        lit(False).alias("probes"),
    )
    tile = (col("y") * col("width") + col("x")).alias("tile")
    return probes.unionByName(candidates).select(
        "hood", tile, "doc_id", "label", "probes"
    )


def _with_labels(docs: DataFrame, components: DataFrame) -> DataFrame:
    return docs.join(components, "doc_id", "left").withColumn(
        "label", coalesce("label", "doc_id")
    )


def _group_tile_count(likeness: NearDuplicateConfig) -> Column:
    return _tile_count(count("*"), F.sum("n_shingles"), likeness)


def _tile_count(
    n_documents: Column, n_shingles: Column, likeness: NearDuplicateConfig
) -> Column:
    load = greatest(
        n_documents / likeness.tile_documents, n_shingles / likeness.tile_shingles
    )
    return least(ceil(load), n_documents)


def _hash_partition(count_column: str, salt: int) -> Column:
    return pmod(xxhash64("doc_id", lit(salt)), col(count_column))


def _compare_tiles(
    tiles: DataFrame, features: DataFrame, likeness: NearDuplicateConfig
) -> DataFrame:
    def link_tile(tile: pa.Table) -> pa.Table:
        return _link_tile(likeness, tile)

    by_tile = tiles.join(features, "doc_id").groupBy("hood", "tile")
    return materialize_as_parquet(
        by_tile.applyInArrow(link_tile, "doc_id long, label long")
    )


def _compute_sketches(likeness: NearDuplicateConfig, batch: pa.RecordBatch) -> dict:
    doc_shingles = shingle_sets(batch["text"], likeness.shingle_words)
    return {
        "doc_id": batch["doc_id"],
        "n_shingles": [len(shingles) for shingles in doc_shingles],
        "digest": [
            xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in doc_shingles
        ],
        "signature": list(likeness.scheme.sign(doc_shingles)),
    }


def _compute_shingle_sets(likeness: NearDuplicateConfig, batch: pa.RecordBatch) -> dict:
    doc_shingles = shingle_sets(batch["text"], likeness.shingle_words)
    return {
        "doc_id": batch["doc_id"],
        "shingles": [shingles.tobytes() for shingles in doc_shingles],
    }


def _unpack_sets(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingles of all sets and the size of each set."""
    buffers = column.to_pylist()
    return np.frombuffer(b"".join(buffers), np.int64), np.array(
        [len(buffer) // 8 for buffer in buffers]
    )


def _explode_shingles(batches):
    for batch in batches:
        shingles, sizes = _unpack_sets(batch["shingles"])
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), sizes)
        yield pa.record_batch({"doc_id": doc_ids, "shingle": shingles})


def _link_tile(likeness: NearDuplicateConfig, tile: pa.Table) -> pa.Table:
    """Compare each probe row with the other rows and return a mapping from old to merged labels.

    Already connected pairs are skipped, so a tile of true duplicates takes linear time.
    """
    tile = tile.sort_by([("probes", "descending")])
    symbols = likeness.scheme.symbols(
        tile["signature"].combine_chunks().flatten().to_numpy()
    )
    shingles, sizes = _unpack_sets(tile["shingles"])
    codes = pa.array(shingles).dictionary_encode().indices.to_numpy()
    offsets = lengths_to_offsets(sizes)
    in_probe = np.zeros(len(codes), bool)
    initial_labels = tile["label"].to_numpy()
    labels = initial_labels.copy()
    for probe in np.flatnonzero(tile["probes"].to_numpy()):
        candidates = probe + np.flatnonzero(labels[probe:] != labels[probe])
        distances = (symbols[candidates] != symbols[probe]).sum(axis=1, dtype=np.uint16)
        candidates = candidates[distances <= likeness.scheme.radius]
        if not len(candidates):
            continue
        probe_codes = codes[offsets[probe] : offsets[probe + 1]]
        in_probe[probe_codes] = True
        hits = in_probe[
            codes[concat_ranges(offsets[candidates], offsets[candidates + 1])]
        ]
        in_probe[probe_codes] = False
        n_shared = np.add.reduceat(
            hits, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        is_match = 100 * n_shared >= likeness.min_percent * (
            sizes[probe] + sizes[candidates] - n_shared
        )
        labels_to_merge = np.append(labels[candidates[is_match]], labels[probe])
        labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    old_labels, first_indices = np.unique(initial_labels, return_index=True)
    changed = labels[first_indices] != old_labels
    return pa.table(
        {"doc_id": old_labels[changed], "label": labels[first_indices][changed]}
    )
