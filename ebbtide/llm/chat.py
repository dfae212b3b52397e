"""Format chat logs as training text, keeping only the final state of each conversation.

A service that logs every request stores a growing snapshot of the conversation on each exchange.
Every turn gets a rolling hash of the conversation up to that turn. A conversation whose final hash
matches a non-final hash of another is a prefix of it, and is dropped with an anti-join.

The rolling hash is a sum over (position, role, text), so it can be computed in slices, and a very
long conversation is spread across many tasks like any other hot key.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    floor,
    lit,
    md5,
    replace,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from ebbtide.operators.ordering import OrderedGroups
from ebbtide.operators.skew import find_hot_keys, prefilter_by_key_hash
from ebbtide.sources.storage import materialize_as_parquet

_HASH_COLUMNS = ("hash_a", "hash_b")
_TURN_ORDER = ("rank", "header", "content")
_PART_KEYS = ["conv_id", "part"]


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format (ChatML by default) and the role to train on.

    Every ``marker`` in a logged role or text is escaped by replacing it with ``defused``, so a
    message cannot inject turn delimiters.
    """

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    marker: str = "<|"
    defused: str = "< |"
    trained_role: str = "assistant"
    unknown_role: str = "unknown"

    def header(self) -> Column:
        role = self._defuse(coalesce("role", lit(self.unknown_role)))
        return concat(lit(self.before_role), role, lit(self.after_role))

    def body(self) -> Column:
        return concat(self._defuse(coalesce("text", lit(""))), lit(self.after_text))

    def _defuse(self, raw_text: Column) -> Column:
        return replace(raw_text, lit(self.marker), lit(self.defused))


def format_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), part_chars: int = 1 << 20
) -> DataFrame:
    """Render ``(conv_id, turn, role, text)`` rows as conversations, dropping prefixes of others.

    Returns ``conv_id``, ``part``, ``n_turns``, ``n_copies``, ``text`` and ``trained_spans``, the
    half-open code point ranges included in the loss. Identical conversations are deduplicated to
    the smallest id and counted in ``n_copies``. Each conversation is one row (part 0) unless it
    exceeds ``part_chars``, in which case it is split into parts at turn boundaries.

    Duplicate rows count once. Turns are sorted by number (nulls last), then by role and a hash of
    the text; only their relative order matters. Null text is treated as empty and a null role as
    ``unknown_role``. Rows with a null ``conv_id`` and extra columns are ignored. Text is shuffled
    once, or twice for multi-part conversations.
    """
    rendered = turns.dropna(subset="conv_id").select(
        "conv_id",
        # Wrap in a struct so null turn numbers sort last and still compare equal.
        struct(col("turn").isNull().alias("unnumbered"), "turn").alias("rank"),
        col("role").eqNullSafe(template.trained_role).alias("trained"),
        template.header().alias("header"),
        template.body().alias("body"),
    )
    content_hash = md5(concat(F.length("header"), lit(" "), "header", "body"))
    rendered = rendered.withColumn("content", unhex(content_hash))
    turn_meta = _rolling_hashes(rendered).withColumn(
        "part", floor(col("start") / part_chars)
    )
    parts = materialize_as_parquet(
        _part_metadata(turn_meta.join(_maximal_conversations(turn_meta), "conv_id"))
    )

    ordered = sort_array(collect_set(struct(*_TURN_ORDER, "body")))
    text = array_join(
        transform(ordered, lambda turn: concat(turn.header, turn.body)), ""
    )
    # Use an inner join: Spark would push a semi-join below the union and shuffle the text again.
    return (
        _with_part(rendered, turn_meta)
        .join(parts.select(_PART_KEYS), _PART_KEYS)
        .groupBy(_PART_KEYS)
        .agg(text.alias("text"))
        .join(parts, _PART_KEYS)
        .select(*_PART_KEYS, "n_turns", "n_copies", "text", "trained_spans")
    )


def _rolling_hashes(rendered: DataFrame) -> DataFrame:
    """Return each distinct turn's position, character offsets and rolling hash, without text."""
    length = (F.length("header") + F.length("body")).cast("long")
    turn_meta = materialize_as_parquet(
        rendered.groupBy("conv_id", *_TURN_ORDER).agg(
            F.max(length).alias("length"), F.max("trained").alias("trained")
        )
    )
    conversations = OrderedGroups.slice_hot(
        turn_meta, ["conv_id"], _TURN_ORDER, find_hot_keys(turn_meta, "conv_id")
    )
    hash_exprs = {
        name: xxhash64(lit(name), "place", "content").cast("decimal(20, 0)")
        for name in _HASH_COLUMNS
    }
    numbered = conversations.running_totals(
        {"place": lit(1), "end": col("length")}, True
    )
    hashed = materialize_as_parquet(numbered.running_totals(hash_exprs).rows())
    return hashed.withColumn("start", col("end") - col("length"))


def _maximal_conversations(turn_meta: DataFrame) -> DataFrame:
    is_last = col("place") == col("total_place")
    return materialize_as_parquet(
        turn_meta.where(is_last)
        .groupBy(*_HASH_COLUMNS)
        .agg(F.min("conv_id").alias("conv_id"), count("*").alias("n_copies"))
        .join(
            turn_meta.where(~is_last).select(*_HASH_COLUMNS).distinct(),
            list(_HASH_COLUMNS),
            "anti",
        )
        .select("conv_id", "n_copies")
    )


def _part_metadata(turn_meta: DataFrame) -> DataFrame:
    """Aggregate the turn count, start offset and trained spans of each part."""
    body_span = struct((col("start") + F.length("header")).alias("start"), "end")
    parts = turn_meta.groupBy(*_PART_KEYS, "n_copies").agg(
        count("*").alias("n_turns"),
        F.min("start").alias("origin"),
        sort_array(collect_list(when(col("trained"), body_span))).alias(
            "trained_spans"
        ),
    )

    def to_relative_span(span: Column) -> Column:
        return struct(
            *((span[name] - col("origin")).alias(name) for name in ("start", "end"))
        )

    return parts.withColumn(
        "trained_spans", transform("trained_spans", to_relative_span)
    )


def _with_part(rendered: DataFrame, turn_meta: DataFrame) -> DataFrame:
    """Add the ``part`` column, looking it up only for conversations that may be multi-part."""
    overflow_turns = turn_meta.where("part > 0")
    join_keys = ["conv_id", "rank", "content"]
    single_part = prefilter_by_key_hash(
        rendered, overflow_turns, "conv_id", how="left_anti"
    ).withColumn("part", lit(0))
    return single_part.unionByName(
        prefilter_by_key_hash(rendered, overflow_turns, "conv_id").join(
            turn_meta.select(*join_keys, "part"), join_keys
        )
    )
