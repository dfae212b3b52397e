"""Detect benchmark contamination in documents using only built-in Spark functions.

1. Group benchmark items into size classes. Each class uses a window slightly shorter than its
   shortest item, and a stride small enough that any copy of an item spans a full document window.
2. Compute a 64-bit SimHash over the words of each document window and every item window.
3. Split fingerprints into blocks. Two fingerprints within the Hamming radius have a block that
   differs in at most ``radius // blocks`` bits. Items are indexed under all such variants, so an
   equi-join finds every pair within the radius.
4. Edits can push a fingerprint outside the radius, so also join every document shingle against
   the items' *anchors*: enough of an item's highest-weight shingles that a passage cannot reach
   the similarity threshold without containing at least one.
5. Use each candidate match to estimate the item's start position, then compute the exact
   similarity of the item-sized passage at that position.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_position,
    bit_count,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    log1p,
    lower,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from ebbtide.llm.grouping import filter_by_ids, fits_broadcast, non_null_texts
from ebbtide.sources.storage import materialize_as_parquet

# Number of inputs to the majority circuit in ``with_simhash``; must be a power of two minus one.
# The next size up would make the generated method too large for the JVM to compile.
MAX_WINDOW = 31

_WORD = r"[\p{L}\p{M}\p{N}]+"
# Floating-point tolerance for weight fractions that were summed in different orders.
_EPSILON = 1e-9


@dataclass(frozen=True)
class LeakSearchConfig:
    """Fingerprint distance and passage similarity settings for leak detection.

    For benchmarks with many thousands of items, ``blocks=3, radius=5`` produces far fewer
    false-positive candidates.
    """

    radius: int = 7
    blocks: int = 4
    shingle_words: int = 5
    min_similarity: float = 0.8

    def __post_init__(self) -> None:
        if not 2 <= self.blocks <= 64:
            raise ValueError("a fingerprint is cut into 2 to 64 blocks")

    @property
    def block_bits(self) -> int:
        return 64 // self.blocks

    def block_keys(self) -> Column:
        """Return a join key per ``fingerprint`` block, tagged with its index and ``width``."""
        keys = []
        for block in range(self.blocks):
            bits = shiftrightunsigned("fingerprint", block * self.block_bits)
            tag = shiftleft(
                col("width").cast("long") * self.blocks + block, self.block_bits
            )
            keys.append(tag.bitwiseOR(bits.bitwiseAND((1 << self.block_bits) - 1)))
        return array(*keys)

    def block_errors(self) -> list[int]:
        """Return all XOR masks that flip at most ``radius // blocks`` bits of a block."""
        return [
            sum(1 << bit for bit in flipped_bits)
            for n in range(self.radius // self.blocks + 1)
            for flipped_bits in combinations(range(self.block_bits), n)
        ]


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``similarity`` and ``first_word`` per document-item match.

    Words are lowercased runs of letters and digits, indexed from 0. ``similarity`` is the fraction
    of the item's shingle weight found in the best passage (the earliest on ties), and
    ``first_word`` is the position of the first matching shingle. Shingles are weighted by inverse
    frequency across items, so common question templates contribute little. All verbatim or edited
    copies that meet the threshold are found, unless inserted words shift parts of the copy by more
    than 10% of the item's length.

    Items shorter than one shingle never match, nor do rows in either input with a null id or text.
    Duplicate rows count once, extra columns are ignored, and an empty input gives an empty result.
    If the index is small enough to broadcast, only candidate passages are shuffled.
    """
    items = materialize_as_parquet(
        benchmark.select("item_id", _word_hashes().alias("words"))
        .where(col("item_id").isNotNull() & (F.size("words") >= config.shingle_words))
        .distinct()
        .withColumns({"item": xxhash64("item_id", "words"), "length": F.size("words")})
    )
    classes = _size_classes(items, config)
    index = materialize_as_parquet(_build_simhash_index(items, classes, config))
    weights = materialize_as_parquet(_shingle_weights(items, config))
    anchors = _anchors(items, weights, config)

    texts = non_null_texts(docs).select("doc_id", _word_hashes().alias("words"))
    probes = with_simhash(_windows(texts, classes)).withColumn(
        "probe", explode(config.block_keys())
    )
    hamming_distance = bit_count(col("fingerprint").bitwiseXOR(col("item_fingerprint")))
    join_condition = (col("probe") == col("key")) & (hamming_distance <= config.radius)
    columns = [
        "doc_id",
        "item",
        "length",
        (col("start") - col("offset")).alias("place"),
    ]
    shingles = _explode_shingles(texts, config)
    if fits_broadcast(index):
        # The index has dozens of rows per item shingle, so if it fits, these two tables fit too.
        weights = broadcast(weights)
        anchors = broadcast(anchors)
        candidates = probes.join(broadcast(index), join_condition).select(
            *columns, "words"
        )
        candidates = candidates.union(
            shingles.join(anchors, "hash").select(*columns, "words")
        )
    else:
        candidates = probes.join(index, join_condition).select(*columns)
        candidates = candidates.union(shingles.join(anchors, "hash").select(*columns))
        candidates = candidates.distinct().join(texts, "doc_id")
    return _verify_candidates(candidates, weights, config)


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop the documents flagged by ``find_leaks`` and return the other rows unchanged."""
    return filter_by_ids(
        docs, materialize_as_parquet(find_leaks(docs, benchmark, config)), "anti"
    )


def with_simhash(windows: DataFrame) -> DataFrame:
    """Add ``fingerprint``, the bitwise majority of ``width`` hashes in ``words`` from ``start``.

    A bit-sliced circuit of full adders computes all 64 majorities at once, and Spark compiles it to
    straight-line code. Unused inputs are padded with alternating zeros and ones; ties resolve to 0.
    """
    input_cols = windows.columns
    votes = {
        f"vote_{i}": coalesce(get("window", i), lit(-(i % 2)).cast("long"))
        for i in range(MAX_WINDOW)
    }
    windows = windows.withColumn(
        "window", F.slice("words", col("start") + 1, col("width"))
    )
    windows = windows.withColumns(votes)
    bit_planes = list(votes)
    while len(bit_planes) > 1:
        # Each adder overwrites its second input with the carry, which has twice the input weight.
        sum_col = bit_planes[0]
        carry_cols = bit_planes[1::2]
        for b_col, c_col in zip(carry_cols, bit_planes[2::2]):
            a = col(sum_col)
            b = col(b_col)
            c = col(c_col)
            carry = a.bitwiseAND(b).bitwiseOR(a.bitwiseOR(b).bitwiseAND(c))
            windows = windows.withColumns(
                {sum_col: a.bitwiseXOR(b).bitwiseXOR(c), b_col: carry}
            )
        bit_planes = carry_cols
    return windows.select(*input_cols, col(bit_planes[0]).alias("fingerprint"))


@dataclass(frozen=True)
class _SizeClass:
    """Sliding window parameters for items with at least ``shortest`` words.

    With a window starting every ``stride`` words, any such item spans a full window of ``width``.
    """

    shortest: int

    @property
    def stride(self) -> int:
        return max((self.shortest + 1) // 4, 1)

    @property
    def width(self) -> int:
        return min(self.shortest - self.stride + 1, MAX_WINDOW)


def _size_classes(items: DataFrame, config: LeakSearchConfig) -> list[_SizeClass]:
    """Build one size class per doubling of item length, up to the maximum window width."""
    lengths = items.select(least("length", lit(2 * MAX_WINDOW))).distinct().collect()
    classes: list[_SizeClass] = []
    for (length,) in sorted(lengths):
        if not classes or (
            length >= 2 * classes[-1].shortest and classes[-1].width < MAX_WINDOW
        ):
            classes.append(_SizeClass(length))
    return classes or [_SizeClass(config.shingle_words)]


def _word_hashes() -> Column:
    words = regexp_extract_all(lower("text"), lit(_WORD), 0)
    return transform(words, lambda word: xxhash64(word))


def _shingles(column: str, config: LeakSearchConfig) -> Column:
    starts = sequence(
        lit(1), greatest(F.size(column) - config.shingle_words + 1, lit(1))
    )
    return transform(
        starts, lambda pos: xxhash64(F.slice(column, pos, config.shingle_words))
    )


def _explode_shingles(texts: DataFrame, config: LeakSearchConfig) -> DataFrame:
    """Explode ``words`` into one row per shingle, adding ``start`` and ``hash``."""
    last_start = F.size("words") - config.shingle_words
    starts = explode(when(last_start >= 0, sequence(lit(0), last_start)))
    shingle = F.slice("words", col("start") + 1, config.shingle_words)
    return texts.withColumn("start", starts).withColumn("hash", xxhash64(shingle))


def _windows(texts: DataFrame, classes: list[_SizeClass]) -> DataFrame:
    specs = (
        struct(lit(size.width).alias("width"), lit(size.stride).alias("stride"))
        for size in classes
    )
    last_start = F.size("words") - col("width")
    starts = when(last_start >= 0, sequence(lit(0), last_start, "stride"))
    return texts.select("*", inline(array(*specs))).withColumn("start", explode(starts))


def _build_simhash_index(
    items: DataFrame, classes: list[_SizeClass], config: LeakSearchConfig
) -> DataFrame:
    """Index every item window by its fingerprint blocks and their allowed bit-flip variants."""
    width = coalesce(
        *(
            when(col("length") >= size.shortest, size.width)
            for size in reversed(classes)
        )
    )
    windows = items.withColumn("width", width).withColumn(
        "start", explode(sequence(lit(0), col("length") - col("width")))
    )
    return (
        with_simhash(windows)
        .withColumn("block", explode(config.block_keys()))
        .withColumn("error", explode(lit(config.block_errors())))
        .select(
            col("block").bitwiseXOR(col("error")).alias("key"),
            col("fingerprint").alias("item_fingerprint"),
            col("start").alias("offset"),
            "item",
            "length",
        )
    )


def _shingle_weights(items: DataFrame, config: LeakSearchConfig) -> DataFrame:
    """Return each item's distinct shingles, weighted by inverse frequency (IDF) across items."""
    distinct_shingles = array_distinct(_shingles("words", config))
    shingles = items.select("item", "item_id", explode(distinct_shingles).alias("hash"))
    idf = log1p(items.count() / count("*"))
    weights = materialize_as_parquet(shingles.groupBy("hash").agg(idf.alias("weight")))
    return (
        shingles.join(weights, "hash")
        .groupBy("item", "item_id")
        .agg(sort_array(collect_list(struct("hash", "weight"))).alias("shingles"))
    )


def _anchors(
    items: DataFrame, weights: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Return every ``offset`` of each item's highest-weight shingles, for prefix filtering.

    Enough shingles are selected that the remaining ones cannot reach ``min_similarity`` alone.
    """
    item_window = Window.partitionBy("item")
    cumulative_weight = F.sum("weight").over(item_window.orderBy("weight", "hash"))
    anchor_shingles = (
        weights.select("item", inline("shingles"))
        .withColumn("share", cumulative_weight / F.sum("weight").over(item_window))
        .where(col("share") >= config.min_similarity - _EPSILON)
    )
    return (
        _explode_shingles(items, config)
        .join(anchor_shingles, ["item", "hash"], "semi")
        .select("hash", col("start").alias("offset"), "item", "length")
    )


def _verify_candidates(
    candidates: DataFrame, weights: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Score and filter candidate passages, padded by 10% on each side to allow for insertions."""
    padding = ceil(col("length") / 10).cast("int")
    start = greatest(col("place") - padding, lit(0))
    passage = F.slice(
        "words", start + 1, col("place") + col("length") + padding - start
    )
    passages = candidates.select(
        "doc_id", "item", start.alias("begin"), passage.alias("passage")
    )

    def sum_weights(shingles: Column | str) -> Column:
        return aggregate(
            shingles, lit(0.0), lambda acc, shingle: acc + shingle["weight"]
        )

    matched = F.filter(
        "shingles", lambda shingle: array_contains("held", shingle["hash"])
    )
    matched_hashes = array_intersect("held", "shingles.hash")
    first_word = col("begin") + array_position("held", get(matched_hashes, 0)) - 1
    best = F.min(
        struct((-col("similarity")).alias("lack"), first_word.alias("first_word"))
    )
    return (
        passages.distinct()
        .withColumn("held", _shingles("passage", config))
        .join(weights, "item")
        .withColumn("similarity", sum_weights(matched) / sum_weights("shingles"))
        .groupBy("doc_id", "item_id")
        .agg(
            F.max("similarity").alias("similarity"),
            best["first_word"].alias("first_word"),
        )
        .where(col("similarity") >= config.min_similarity)
    )
