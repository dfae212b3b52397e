"""Find and remove passages that are near-duplicates of a passage in an earlier document.

1. Reduce each document to its compact windows under a few hash functions. One shuffle determines
   whether each min-hash appears in other documents, and where it first occurs.
2. Join each document's windows on their intervals. Where enough hash functions point to the same
   position in the same earlier document, emit a *candidate* match for that source position.
3. In a large corpus, a min-hash often occurs first in an unrelated document. Where enough shared
   min-hashes point to different sources, each such set forms a *signature*. A second, smaller
   shuffle finds the first document containing the whole signature, which adds another candidate.
4. Join candidates to the *pages* of shingles they reference, and verify each passage by exact
   Jaccard similarity. Candidates and pages are bounded in size, regardless of how long a document
   is or how often it is copied.
5. Match passages by full hash if all their min-hashes are shared but they have no exact match
   yet. This finds every exact duplicate without enumerating pairs.
6. All later documents with a signature point to the same source position. Passages that differ
   from the source are its *variants*, and a passage that fails verification is also compared with
   the earlier variants. Prefix filtering on their newest shingles prunes most pairs with no false
   negatives. A page's variants are processed in *tiles* of bounded size, so that the data they
   share is shuffled once.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ebbtide.llm.compact_windows import (
    Windows,
    compact_windows,
    joint_windows,
    find_overlaps,
    find_true_runs,
    sliding_distinct,
    sliding_jaccard,
)
from ebbtide.llm.grouping import (
    fits_broadcast,
    non_null_texts,
    find_shared_buckets,
    unpack_rows,
)
from ebbtide.llm.words import (
    Words,
    arrow_schema,
    map_texts,
    odd_multipliers,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from ebbtide.operators.skew import prefilter_by_key_hash
from ebbtide.session import default_settings
from ebbtide.sources.storage import materialize_as_parquet

# A page contains the passages that start within a block of this many words.
PAGE_WORDS = 256
_SHINGLE_DTYPE = np.dtype(np.uint32)
# Candidates verified per batch, small enough to keep their arrays in the CPU cache.
_CANDIDATE_BATCH_SIZE = 256
# Target number of variants in each of a page's tiles.
_VARIANTS_PER_TILE = 256
_PAGE_KEYS = ["source_id", "page"]
# A materialized step no longer needs its shuffle files. By default, Spark keeps them until GC.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# A candidate row references a source page and an offset within it. A page row has a null
# ``doc_id`` and lists the signatures of its passages.
_PIECES_SCHEMA = """doc_id long, start int, source_id long, page int, offset int, shingles binary,
    signatures array<struct<key: long, centre: int, first: int, stop: int>>"""
# A row is a confirmed word range, the full hashes of the passages from ``start`` onwards, or a
# variant of a source position. A variant has its shingles and the minimum ``size`` (distinct
# shingle count) of its passages.
_FINDINGS_SCHEMA = """doc_id long, start int, end int, source_id long, similarity double, keys array<long>,
    page int, offset int, shingles binary, size int, failed boolean"""
_SHINGLE_DOCS_SCHEMA = (
    "tile long, source_id long, page int, shingle long, doc_id long, last long"
)
_PREFIXES_SCHEMA = """key long, tail long, tail_size int, size int, doc_id long, variant long,
    asks boolean"""


@dataclass(frozen=True)
class PassageSearchConfig:
    """Thresholds for repeated passages, and MinHash settings for candidate generation.

    With three votes out of six hashes, candidate recall at the minimum similarity is 98%.
    """

    min_words: int = 50
    shingle_words: int = 5
    min_similarity: float = 0.8
    hashes: int = 6
    min_votes: int = 3

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words < self.min_words
            and 1 <= self.min_votes <= self.hashes
        ):
            raise ValueError(
                "a passage must exceed a shingle, and the votes not the hashes"
            )
        if not 0 < self.min_similarity <= 1:
            raise ValueError("min_similarity must be above 0 and at most 1")

    @property
    def span(self) -> int:
        """Number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1


def find_repeated_passages(
    docs: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return one row per span of at least ``min_words`` that repeats a document with a smaller id.

    Each row has ``doc_id``, the half-open range ``start_word`` to ``end_word``, the earliest
    matched ``source_doc_id``, and the highest ``similarity`` of the span's passages.
    Overlapping passages are merged. Words are split on ASCII whitespace, and only A to Z are
    lowercased. First occurrences and repeats within one document are not reported.

    Rows with a null id or text are skipped, duplicate rows count once, and other columns are
    ignored. Empty input produces empty output.
    """
    with default_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return _find_repeated_spans(non_null_texts(docs), search)


def _find_repeated_spans(texts: DataFrame, search: PassageSearchConfig) -> DataFrame:
    list_min_hashes = partial(
        map_texts,
        kernel=partial(_list_windows, search),
        schema="key long, doc_id long, centre int",
    )
    first_occurrences = (
        find_shared_buckets(texts, list_min_hashes, carry=["centre"])
        .groupBy("doc_id")
        .agg(
            collect_set(struct("key", "first_doc_id", "first_centre")).alias("holders")
        )
        .where(F.size("holders") >= search.min_votes)
    )
    candidate_docs = texts.join(materialize_as_parquet(first_occurrences), "doc_id")
    segments = materialize_as_parquet(
        map_texts(
            candidate_docs, partial(_candidates_and_pages, search), _PIECES_SCHEMA
        )
    )
    pages = segments.where("doc_id IS NULL")
    candidates = segments.where("doc_id IS NOT NULL")
    source_pages = pages.selectExpr("source_id", "page", "shingles AS original")
    candidates = (
        candidates.drop("signatures")
        .unionByName(_candidates_by_signature(pages, search))
        .join(source_pages, ["source_id", "page"], "left")
    )
    findings = materialize_as_parquet(
        _map_candidates(
            candidates, partial(_classify_candidates, search), _FINDINGS_SCHEMA
        )
    )
    variant_matches = _claims_among_variants(findings, search)
    variant_matches = _map_candidates(
        variant_matches, partial(_verify_candidates, search), _FINDINGS_SCHEMA
    )
    exact_matches = _find_exact_matches(findings.where("keys IS NOT NULL"), search)
    confirmed = findings.unionByName(variant_matches).where("similarity IS NOT NULL")
    spans = _merge_spans(
        confirmed.select(exact_matches.columns).unionByName(exact_matches)
    )
    return spans.where(col("end_word") - col("start_word") >= search.min_words)


def remove_repeated_passages(
    docs: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return all rows with the spans found by ``find_repeated_passages`` removed from ``text``.

    Each span is removed along with its trailing whitespace. Other texts, including nulls, are
    unchanged. ``text`` becomes the last column.
    """
    spans = (
        find_repeated_passages(docs, search)
        .groupBy("doc_id")
        .agg(sort_array(collect_list(struct("start_word", "end_word"))).alias("spans"))
    )
    rows = docs.select(struct("*").alias("row"), "doc_id", "text").join(
        spans, "doc_id", "left"
    )
    words = when(col("spans").isNotNull(), split("text", r"(?<=\s)(?=\S)"))
    word_offset = col("text").rlike(r"\A\s").cast("int")
    starts = array_prepend(
        transform("spans.end_word", lambda end: end + word_offset), 0
    )
    ends = transform("spans.start_word", lambda start: start + word_offset)
    ends = array_append(ends, F.size("words").cast("long"))
    retained_slices = zip_with(
        starts, ends, lambda start, end: F.slice("words", start + 1, end - start)
    )
    deduplicated_text = coalesce(array_join(flatten(retained_slices), ""), "text")
    return unpack_rows(
        rows.withColumn("words", words).withColumn("text", deduplicated_text), ["text"]
    )


def _candidates_by_signature(
    pages: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Pair each page with its signatures' first occurrences, once per source and alignment."""

    def explode_signatures(df: DataFrame) -> DataFrame:
        return df.select("doc_id", "origin", inline("signatures"))

    origin, shift = col("origin"), col("shift")
    signature_pages = pages.where(F.size("signatures") > 0).select(
        col("source_id").alias("doc_id"),
        (col("page") * PAGE_WORDS).alias("origin"),
        "shingles",
        "signatures",
    )
    candidate_ranges = (
        find_shared_buckets(signature_pages, explode_signatures, carry=["centre"])
        .where("first_doc_id < doc_id OR first_centre != centre")
        .withColumn("shift", col("first_centre") - col("centre"))
        .groupBy("doc_id", "origin", col("first_doc_id").alias("source_id"), "shift")
        .agg(F.min("first").alias("first"), F.max("stop").alias("stop"))
    )
    page_bounds = (
        floor((bound + shift) / PAGE_WORDS) for bound in (col("first"), col("stop") - 1)
    )
    page_start = col("page") * PAGE_WORDS - shift
    first = greatest("first", page_start)
    stop = least("stop", page_start + PAGE_WORDS)
    n_skipped = first - origin
    n_shingles = stop - first + search.span - 1
    shingles = substr(
        "shingles",
        n_skipped * _SHINGLE_DTYPE.itemsize + 1,
        n_shingles * _SHINGLE_DTYPE.itemsize,
    )
    return (
        candidate_ranges.join(signature_pages, ["doc_id", "origin"])
        .withColumn("page", explode(sequence(*page_bounds).cast("array<int>")))
        .select(
            "doc_id",
            first.alias("start"),
            "source_id",
            "page",
            (first - page_start).alias("offset"),
            shingles.alias("shingles"),
        )
    )


def _claims_among_variants(
    findings: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Pair each unresolved variant with earlier variants of its source position that could match.

    The overlap of two passages depends only on their suffixes (``tail``) from the newest shared
    shingle. The earliest passage with a given suffix therefore represents all of them, so copies
    of a template do not cause a join explosion. The overlap also cannot exceed the shorter suffix,
    which prunes most pairs by size alone.
    """
    tiles = materialize_as_parquet(_build_tiles(findings, search))
    enriched_tiles = tiles.join(_first_doc_per_shingle(tiles), "tile")
    prefixes = materialize_as_parquet(
        _map_candidates(
            enriched_tiles, partial(_prefixes, search), _PREFIXES_SCHEMA, "variants"
        )
    )
    earliest = (
        prefixes.where("tail IS NOT NULL")
        .groupBy("key", "tail")
        .agg(F.min(struct("doc_id", "variant", "tail_size", "size")).alias("earliest"))
    )
    max_overlap = least("tail_size", "earliest.tail_size")
    max_similarity = max_overlap / (col("size") + col("earliest.size") - max_overlap)
    pairs = materialize_as_parquet(
        prefixes.where("asks")
        .join(earliest, "key")
        .where(
            expr("earliest.doc_id < doc_id") & (max_similarity >= search.min_similarity)
        )
        .selectExpr("variant", "earliest.variant AS other")
        .distinct()
    )
    variants = tiles.select(inline("variants"))
    probe_variants = variants.select("variant", "doc_id", "start", "offset", "shingles")
    source_variants = variants.selectExpr(
        "variant AS other",
        "doc_id AS source_id",
        "offset AS origin",
        "shingles AS original",
    )
    return (
        pairs.join(prefilter_by_key_hash(probe_variants, pairs, "variant"), "variant")
        .join(prefilter_by_key_hash(source_variants, pairs, "other"), "other")
        .withColumn("offset", col("offset") - col("origin"))
    )


def _build_tiles(findings: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Bucket each page's ``variants``, up to the last unresolved one, into one row per ``tile``.

    A variant is unresolved (``unsettled``) if it failed verification and no confirmed range
    contains it, so a match could still add words to the result.
    """

    def broadcast_if_small(df: DataFrame) -> DataFrame:
        return broadcast(df) if fits_broadcast(df) else df

    columns = ["doc_id", "start", *_PAGE_KEYS, "offset", "shingles", "failed"]
    variants = findings.where("shingles IS NOT NULL")
    variants = variants.select(*columns, "size", xxhash64(*columns).alias("variant"))

    confirmed = findings.where("similarity IS NOT NULL")
    confirmed = confirmed.selectExpr("doc_id AS owner", "start AS low", "end AS high")
    end = (
        col("start")
        + length("shingles") / _SHINGLE_DTYPE.itemsize
        + search.shingle_words
        - 1
    )
    unresolved = materialize_as_parquet(
        variants.where("failed")
        .groupBy("variant", "doc_id", "start", *_PAGE_KEYS)
        .agg(F.max(end).alias("end"))
        .join(
            confirmed, expr("owner = doc_id AND low <= start AND end <= high"), "anti"
        )
    )
    page_stats = variants.groupBy(_PAGE_KEYS).agg(
        ceil(count("*") / _VARIANTS_PER_TILE).alias("n_tiles"),
        F.min("size").alias("least_size"),
    )
    pages = (
        unresolved.groupBy(_PAGE_KEYS)
        .agg(F.max("doc_id").alias("last_unsettled"))
        .join(page_stats, _PAGE_KEYS)
    )
    unresolved_flags = unresolved.selectExpr("variant", "true AS unsettled")
    variant_struct = struct(
        "variant", "doc_id", "start", "offset", "shingles", "size", "unsettled"
    )
    return (
        variants.join(broadcast_if_small(materialize_as_parquet(pages)), _PAGE_KEYS)
        .where("doc_id <= last_unsettled")
        .join(broadcast_if_small(unresolved_flags), "variant", "left")
        .fillna({"unsettled": False})
        .withColumn("tile", xxhash64(*_PAGE_KEYS, pmod("variant", "n_tiles")))
        .groupBy("tile", *_PAGE_KEYS, "n_tiles", "least_size")
        .agg(collect_set(variant_struct).alias("variants"))
    )


def _first_doc_per_shingle(tiles: DataFrame) -> DataFrame:
    """List each tile's shared shingles with the first document that contains each one.

    A shingle is shared if it appears in multiple documents among the page's variants.
    """
    shingle_window = Window.partitionBy(*_PAGE_KEYS, "shingle")
    return (
        _map_candidates(tiles, _shingle_docs_in_tiles, _SHINGLE_DOCS_SCHEMA, "variants")
        .withColumns(
            {
                "doc_id": F.min("doc_id").over(shingle_window),
                "last": F.max("last").over(shingle_window),
            }
        )
        .where("doc_id < last")
        .groupBy("tile")
        .agg(collect_list(struct("shingle", "doc_id")).alias("holders"))
    )


def _shingle_docs_in_tiles(tiles: pa.RecordBatch) -> Iterator[dict]:
    """Yield the min and max document id per tile for each potentially shared shingle."""
    variants, tile_idx = _flatten_variants(tiles)
    shingles, offsets = _unpack_shingles(variants["shingles"])
    variant_idx = offsets_to_parent_indices(offsets)
    shingle_docs = pa.table(
        {
            "key": tile_idx[variant_idx] << 32 | shingles,
            "doc_id": variants["doc_id"].take(variant_idx),
        }
    )
    shingle_docs = shingle_docs.group_by("key", False).aggregate(
        [("doc_id", "min"), ("doc_id", "max")]
    )
    key, first_doc, last_doc = _to_numpy_arrays(
        shingle_docs, "key", "doc_id_min", "doc_id_max"
    )
    may_be_shared = (first_doc < last_doc) | (
        tiles["n_tiles"].to_numpy()[key >> 32] > 1
    )
    yield {
        **{
            name: tiles[name].take(key[may_be_shared] >> 32)
            for name in ("tile", *_PAGE_KEYS)
        },
        "shingle": key[may_be_shared] & 0xFFFFFFFF,
        "doc_id": first_doc[may_be_shared],
        "last": last_doc[may_be_shared],
    }


def _prefixes(search: PassageSearchConfig, tiles: pa.RecordBatch) -> Iterator[dict]:
    """Yield each passage's prefix: the shingles that could be the newest one shared with a match.

    A shingle is newer, and usually rarer, the later its first document is. ``key`` hashes the
    shingle and the source position; ``tail`` hashes the passage's suffix of older shingles and its
    size. An unresolved variant probes (``asks``) for shingles found in an earlier document. Only
    the earliest passage with a given suffix emits ``tail``, and only if the key is probed in this
    batch or may be probed in another tile.
    """
    (variants, tile_idx), span = _flatten_variants(tiles), search.span
    shingles, offsets = _unpack_shingles(variants["shingles"])
    doc_id, offset, size, is_unresolved = _to_numpy_arrays(
        variants, "doc_id", "offset", "size", "unsettled"
    )
    source_id, page, n_tiles, min_size = (
        column[tile_idx]
        for column in _to_numpy_arrays(tiles, *_PAGE_KEYS, "n_tiles", "least_size")
    )

    def can_match(
        overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        return (
            overlap / (size + np.maximum(other_size - overlap, 0))
            >= search.min_similarity
        )

    shared_shingles, first_docs = (
        column.to_numpy() for column in tiles["holders"].flatten().flatten()
    )
    lookup_keys = pa.array(_parent_indices(tiles["holders"]) << 32 | shared_shingles)
    lookup_idx = (
        pc.index_in(
            tile_idx[offsets_to_parent_indices(offsets)] << 32 | shingles, lookup_keys
        )
        .fill_null(-1)
        .to_numpy()
    )
    first_docs, doc_ranks = np.unique(first_docs, return_inverse=True)
    # The upper 32 bits of a rank hold the shingle's age, or 0 if it cannot be shared.
    ranks = np.append(len(first_docs) - doc_ranks, 0)[lookup_idx] << 32 | shingles

    starts = concat_ranges(offsets[:-1], offsets[1:] - span + 1)
    shared_cumsum = lengths_to_offsets(lookup_idx >= 0)
    variant_idx = offsets_to_parent_indices(offsets)[starts]
    is_eligible = can_match(
        shared_cumsum[starts + span] - shared_cumsum[starts],
        size[variant_idx],
        min_size[variant_idx],
    )
    starts = starts[is_eligible]
    variant_idx = variant_idx[is_eligible]
    sorted_ranks = np.sort(sliding_window_view(ranks, span)[starts])
    is_distinct = np.insert(
        sorted_ranks[:, 1:] != sorted_ranks[:, :-1], 0, True, axis=1
    )
    suffix_sizes = np.cumsum(is_distinct[:, ::-1], axis=1)[:, ::-1]
    suffix_hashes = np.cumsum(
        (_hash64(sorted_ranks.astype(_SHINGLE_DTYPE)) * is_distinct)[:, ::-1], axis=1
    )[:, ::-1]
    in_prefix = (
        is_distinct
        & (sorted_ranks >= 1 << 32)
        & can_match(suffix_sizes, suffix_sizes[:, :1], min_size[variant_idx, None])
    )

    passage_idx = np.nonzero(in_prefix)[0]
    variant_idx, prefix_rank, size = (
        variant_idx[passage_idx],
        sorted_ranks[in_prefix],
        suffix_sizes[passage_idx, 0],
    )
    source_pos = (
        starts[passage_idx] + (page * PAGE_WORDS + offset - offsets[:-1])[variant_idx]
    )
    key = _hash64(
        _hash64(source_id[variant_idx]) + source_pos.astype(np.uint64)
    ) + prefix_rank.astype(_SHINGLE_DTYPE)
    key = key.view(np.int64)
    suffix_key = suffix_hashes[in_prefix].view(np.int64) + size
    is_probe = is_unresolved[variant_idx] & (
        first_docs[-(prefix_rank >> 32)] < doc_id[variant_idx]
    )
    is_indexed = np.zeros(len(key), bool)
    first_idx = np.unique(_hash64(key).view(np.int64) + suffix_key, return_index=True)[
        1
    ]
    is_indexed[first_idx] = (n_tiles[variant_idx[first_idx]] > 1) | np.isin(
        key[first_idx], key[is_probe]
    )
    output_mask = is_probe | is_indexed
    yield {
        "key": key[output_mask],
        "tail": pa.array(suffix_key[output_mask], mask=~is_indexed[output_mask]),
        "tail_size": suffix_sizes[in_prefix][output_mask],
        "size": size[output_mask],
        "doc_id": doc_id[variant_idx[output_mask]],
        "variant": variants["variant"].take(variant_idx[output_mask]),
        "asks": is_probe[output_mask],
    }


def _flatten_variants(tiles: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the variants of all tiles sorted by document id, and each one's tile row index."""
    variants = pa.RecordBatch.from_struct_array(tiles["variants"].flatten())
    order = np.lexsort(_to_numpy_arrays(variants, "variant", "doc_id"))
    return variants.take(order), _parent_indices(tiles["variants"])[order]


def _parent_indices(lists: pa.Array) -> np.ndarray:
    """Return the parent row index of each element in a list column."""
    return offsets_to_parent_indices(
        lengths_to_offsets(lists.value_lengths().to_numpy())
    )


def _to_numpy_arrays(table: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    return [table[name].to_numpy(zero_copy_only=False) for name in names]


def _hash64(values: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each value, suitable for summing into a set fingerprint."""
    values = values.astype(np.uint64)
    for multiplier in odd_multipliers(2):
        values *= multiplier
        values ^= values >> np.uint64(32)
    return values


def _find_exact_matches(unmatched: DataFrame, search: PassageSearchConfig) -> DataFrame:
    def explode_passages(runs: DataFrame) -> DataFrame:
        exploded = runs.select(
            "doc_id", "start", posexplode("keys").alias("step", "key")
        )
        return exploded.select(
            "key", "doc_id", (col("start") + col("step")).alias("start")
        )

    return (
        find_shared_buckets(unmatched, explode_passages)
        .where("first_doc_id < doc_id")
        .select(
            "doc_id",
            "start",
            (col("start") + search.min_words).alias("end"),
            col("first_doc_id").alias("source_id"),
            lit(1.0).alias("similarity"),
        )
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", col("start") > prev_max_end)
        .withColumn("stretch", count_if("opens").over(doc_window))
        .groupBy("doc_id", "stretch")
        .agg(
            F.min("start").cast("long").alias("start_word"),
            F.max("end").cast("long").alias("end_word"),
            F.min("source_id").alias("source_doc_id"),
            F.max("similarity").alias("similarity"),
        )
        .drop("stretch")
    )


def _compute_windows(
    search: PassageSearchConfig, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, Windows]:
    words = Words.split(pc.ascii_lower(texts))
    shingles = words.shingles(search.shingle_words)
    ends = words.offsets[1:] - search.shingle_words
    windows = compact_windows(
        shingles, words.offsets, ends + 1, search.span, search.hashes
    )
    return shingles, words.offsets, windows


def _list_windows(search: PassageSearchConfig, batch: pa.RecordBatch) -> dict:
    """Return each document's distinct min-hashes with the position where each first occurs."""
    _, offsets, windows = _compute_windows(search, batch["text"])
    columns = {
        "key": windows.key,
        "doc_id": batch["doc_id"].take(windows.text),
        "centre": (windows.centre - offsets[windows.text]).astype(np.int32),
    }
    deduplicated = (
        pa.table(columns)
        .group_by(["key", "doc_id"], False)
        .aggregate([("centre", "min")])
    )
    return {
        name: column.combine_chunks()
        for name, column in zip(columns, deduplicated.columns)
    }


def _candidates_and_pages(search: PassageSearchConfig, batch: pa.RecordBatch) -> dict:
    """Build candidate and page rows with an interval join of the shared windows.

    Intermediate positions are relative to the whole batch of texts.
    """
    batch = batch.take(np.unique(batch["doc_id"].to_numpy(), return_index=True)[1])
    shingles, offsets, windows = _compute_windows(search, batch["text"])
    shingles, doc_ids = shingles.astype(_SHINGLE_DTYPE), batch["doc_id"].to_numpy()
    keys, source_ids, centres = batch["holders"].flatten().flatten()
    lookup_idx = pc.index_in(windows.key, keys).fill_null(-1).to_numpy()
    windows = windows.where(lookup_idx >= 0)
    lookup_idx = lookup_idx[lookup_idx >= 0]
    source_ids = source_ids.to_numpy()[lookup_idx]
    shifts = centres.to_numpy()[lookup_idx] - windows.centre
    is_later = source_ids < doc_ids[windows.text]
    votes = np.column_stack([source_ids, shifts])

    def pack_shingles(first: int, stop: int) -> bytes:
        return shingles[first : stop + search.span - 1].tobytes()

    rows = []
    is_unmatched = np.zeros(len(shingles), bool)
    is_unmatched[
        concat_ranges(*find_overlaps(windows.first, windows.stop, search.hashes)[1:])
    ] = True

    # Include candidates whose source is in the same document, so their variants are recorded too.
    is_repeat = is_later | (shifts != -offsets[windows.text])
    repeats = windows.where(is_repeat)
    source_ids = source_ids[is_repeat]
    shifts = shifts[is_repeat]
    for window_idx, *run in zip(
        *find_overlaps(
            repeats.first, repeats.stop, search.min_votes, shifts, source_ids
        )
    ):
        doc_idx = repeats.text[window_idx]
        for first, stop, page, offset in _split_by_page(*run, shifts[window_idx]):
            source = (source_ids[window_idx], page, offset)
            rows.append(
                (
                    doc_ids[doc_idx],
                    first - offsets[doc_idx],
                    *source,
                    pack_shingles(first, stop),
                )
            )
            is_unmatched[first:stop] &= source_ids[window_idx] == doc_ids[doc_idx]

    for run in find_true_runs(is_unmatched):
        doc_idx = np.searchsorted(offsets, run[0], "right") - 1
        for first, stop, page, _ in _split_by_page(*run, -offsets[doc_idx]):
            # Negative page numbers match no page, and spread out the join keys to avoid skew.
            source = (doc_ids[doc_idx], -1 - page, None)
            rows.append(
                (
                    doc_ids[doc_idx],
                    first - offsets[doc_idx],
                    *source,
                    pack_shingles(first, stop),
                )
            )

    page_starts = np.concatenate(
        [np.arange(*bounds, PAGE_WORDS) for bounds in pairwise(offsets)]
    )
    signatures = joint_windows(windows, search.min_votes, votes, page_starts)
    signature_starts = [0] * len(rows)
    for first in _required_page_starts(
        search, windows.where(~is_later), signatures, offsets
    ):
        doc_idx = np.searchsorted(offsets, first, "right") - 1
        stop = min(first + PAGE_WORDS, offsets[doc_idx + 1] - search.min_words + 1)
        if first < stop:
            page = (first - offsets[doc_idx]) // PAGE_WORDS
            rows.append(
                (None, None, doc_ids[doc_idx], page, None, pack_shingles(first, stop))
            )
            signature_starts.append(np.searchsorted(signatures.first, first))
    columns = _rows_to_columns(
        rows, ["doc_id", "start", "source_id", "page", "offset", "shingles"]
    )
    return {
        **columns,
        "signatures": _signature_lists(signatures, signature_starts, offsets),
    }


def _signature_lists(
    signatures: Windows, starts: list[int], offsets: np.ndarray
) -> pa.Array:
    """Split the signatures into lists at ``starts``, with document-relative positions."""
    positions = {
        name: (getattr(signatures, name) - offsets[signatures.text]).astype(np.int32)
        for name in ("centre", "first", "stop")
    }
    entries = pa.record_batch({"key": signatures.key, **positions}).to_struct_array()
    return pa.ListArray.from_arrays([*starts, len(entries)], entries)


def _split_by_page(
    first: int, stop: int, shift: int
) -> Iterator[tuple[int, int, int, int]]:
    """Split a range at the page boundaries it crosses when shifted, including negative pages."""
    while first < stop:
        page, offset = divmod(first + shift, PAGE_WORDS)
        yield first, min(first + PAGE_WORDS - offset, stop), page, offset
        first += PAGE_WORDS - offset


def _required_page_starts(
    search: PassageSearchConfig,
    first_occurrences: Windows,
    signatures: Windows,
    offsets: np.ndarray,
) -> np.ndarray:
    """Return the starts of pages where a passage has a signature or enough first occurrences."""

    def get_covering_ranges(windows: Windows) -> tuple[np.ndarray, np.ndarray]:
        first = np.maximum(windows.centre - search.span + 1, offsets[windows.text])
        return first, windows.centre + 1

    _, *source_ranges = find_overlaps(
        *get_covering_ranges(first_occurrences),
        search.min_votes,
        first_occurrences.text
    )
    _, *signature_ranges = find_overlaps(*get_covering_ranges(signatures), 1)
    positions = np.append(
        concat_ranges(*source_ranges), concat_ranges(*signature_ranges)
    )
    doc_positions = (
        positions - offsets[np.searchsorted(offsets, positions, "right") - 1]
    )
    return np.unique(positions - doc_positions % PAGE_WORDS)


def _map_candidates(
    claims: DataFrame,
    kernel: Callable[[pa.RecordBatch], Iterator[dict]],
    schema: str,
    list_column: str | None = None,
) -> DataFrame:
    """Apply ``kernel`` to small batches of candidates, filling omitted output columns with nulls.

    Each input row is one candidate, or holds a list of candidates in ``list_column``.
    """
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_idx = (
                _parent_indices(batch[list_column])
                if list_column
                else np.arange(len(batch))
            )
            for first, stop in pairwise(
                [*np.unique(row_idx[::_CANDIDATE_BATCH_SIZE]), len(batch)]
            ):
                for result in kernel(batch[first:stop]):
                    n_rows = len(result["doc_id"])
                    null_columns = {
                        field.name: pa.nulls(n_rows, field.type)
                        for field in output_schema
                    }
                    yield pa.RecordBatch.from_pydict(
                        null_columns | result, output_schema
                    )

    return claims.mapInArrow(process_batches, schema)


def _verify_candidates(
    search: PassageSearchConfig, claims: pa.RecordBatch
) -> Iterator[dict]:
    """Verify candidates and yield only the confirmed ranges."""
    yield next(_classify_candidates(search, claims))


def _classify_candidates(
    search: PassageSearchConfig, claims: pa.RecordBatch
) -> Iterator[dict]:
    """Yield confirmed ranges, then the full hashes and variants of passages with no exact match.

    The candidates' shingles are concatenated and aligned element-wise with their source shingles.
    """
    (shingles, offsets), (page_shingles, page_offsets) = _unpack_shingles(
        claims["shingles"]
    ), _unpack_shingles(claims["original"])
    span = search.span
    positions = np.arange(len(shingles))
    candidate_idx = offsets_to_parent_indices(offsets)
    doc_positions = (
        positions + (claims["start"].to_numpy() - offsets[:-1])[candidate_idx]
    )
    page_positions = (
        positions
        + (claims["offset"].fill_null(0).to_numpy() - offsets[:-1])[candidate_idx]
    )
    source_idx = page_positions + page_offsets[candidate_idx]
    source_shingles = np.pad(page_shingles, (0, 1)).take(source_idx, mode="clip")
    is_passage = positions + span <= offsets[candidate_idx + 1]
    is_later = (claims["source_id"].to_numpy() < claims["doc_id"].to_numpy())[
        candidate_idx
    ]
    has_offset = (
        claims["offset"].is_valid().to_numpy(zero_copy_only=False)[candidate_idx]
    )
    has_source = (
        is_passage
        & (page_positions >= 0)
        & (source_idx + span <= page_offsets[candidate_idx + 1])
    )

    similarity = np.where(
        has_source & is_later, sliding_jaccard(shingles, source_shingles, span), 0
    )
    first, stop = find_true_runs(similarity >= search.min_similarity).T
    first_shared, last_shared = _shared_bounds(
        shingles, source_shingles, first, stop + span - 1
    )
    yield {
        "doc_id": claims["doc_id"].take(candidate_idx[first]),
        "start": doc_positions[first_shared],
        "end": doc_positions[last_shared] + search.shingle_words,
        "source_id": claims["source_id"].take(candidate_idx[first]),
        "similarity": np.maximum.reduceat(similarity, first),
    }

    mismatch_cumsum = lengths_to_offsets(shingles != source_shingles)
    is_exact_match = has_source & (
        mismatch_cumsum.take(positions + span, mode="clip") == mismatch_cumsum[:-1]
    )
    is_mismatch = is_passage & ~is_exact_match
    first, stop = find_true_runs(is_mismatch & (is_later | ~has_offset)).T
    keys = sliding_window_view(shingles, span)[
        concat_ranges(first, stop)
    ] @ odd_multipliers(span)
    yield {
        "doc_id": claims["doc_id"].take(candidate_idx[first]),
        "start": doc_positions[first],
        "keys": pa.ListArray.from_arrays(
            lengths_to_offsets(stop - first), keys.view(np.int64)
        ),
    }

    failed = is_later & (similarity < search.min_similarity)
    distinct_counts = sliding_distinct(span, shingles)
    for outcome_mask in (failed, ~failed):
        is_variant = is_mismatch & has_offset & outcome_mask
        first, stop = find_true_runs(is_variant).T
        yield {
            **{
                name: claims[name].take(candidate_idx[first])
                for name in ("doc_id", "source_id", "page")
            },
            "start": doc_positions[first],
            "offset": page_positions[first],
            "shingles": [
                shingles[a : b + span - 1].tobytes() for a, b in zip(first, stop)
            ],
            "size": np.minimum.reduceat(
                np.where(is_variant, distinct_counts, span), first
            ),
            "failed": failed[first],
        }


def _unpack_shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column into a flat shingle array and row offsets, treating nulls as empty."""
    buffers = column.fill_null(b"").to_pylist()
    lengths = [len(buffer) // _SHINGLE_DTYPE.itemsize for buffer in buffers]
    return np.frombuffer(b"".join(buffers), _SHINGLE_DTYPE), lengths_to_offsets(lengths)


def _shared_bounds(
    shingles: np.ndarray,
    source_shingles: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Trim each range to the positions of its first and last shingle shared with the source."""
    positions = concat_ranges(starts, ends)
    range_idx = offsets_to_parent_indices(lengths_to_offsets(ends - starts))
    is_shared = pc.is_in(
        range_idx << 32 | shingles[positions],
        pa.array(range_idx << 32 | source_shingles[positions]),
    )
    is_shared = is_shared.to_numpy(zero_copy_only=False)
    positions = positions[is_shared]
    bounds = lengths_to_offsets(np.bincount(range_idx[is_shared]))
    return positions[bounds[:-1]], positions[bounds[1:] - 1]


def _rows_to_columns(rows: list[tuple], names: list[str]) -> dict[str, list]:
    return {name: [row[index] for row in rows] for index, name in enumerate(names)}
