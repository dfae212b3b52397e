"""Recover missing user ids from other events in the same session."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, inline, least, lit, struct, when

from ebbtide.functions.clock import floor_to
from ebbtide.functions.conditions import column_named, has_user
from ebbtide.operators.cleaning import drop_anonymous
from ebbtide.operators.skew import repartition_by_row_count, prefilter_by_key_hash
from ebbtide.sources.storage import materialize_as_parquet

MAX_GAP_MS = 30 * 60_000

_SESSION_TIME_KEYS = ["session_id", "ts_ms"]
_PLAIN_TYPES = ("int", "bigint", "string")


def match_unattributed_events(
    log: DataFrame, max_gap_ms: int = MAX_GAP_MS
) -> DataFrame:
    """Deduplicate events with a null or empty user id and match each to a user where possible.

    Candidates are attributed events with the same session id within ``max_gap_ms`` on either side.
    ``outcome`` is ``recovered`` if they all share one user, given as ``recovered_user_id``;
    otherwise it is ``ambiguous`` or ``unmatched``. ``gap_ms`` is the time to the nearest candidate.
    """
    if max_gap_ms < 0:
        raise ValueError(f"the allowed gap must not be negative, not {max_gap_ms}")
    unattributed = materialize_as_parquet(
        _deduplicate_events(log.where(~has_user().eqNullSafe(True)))
    )
    lookup_keys = unattributed.select(_SESSION_TIME_KEYS).dropna()
    attributed = prefilter_by_key_hash(
        drop_anonymous(log).dropna(subset=_SESSION_TIME_KEYS), lookup_keys, "session_id"
    )
    candidates = materialize_as_parquet(
        _find_candidate_users(lookup_keys, attributed, max_gap_ms)
    )
    is_unique = col("least_user") == col("greatest_user")
    outcome = (
        when(is_unique, "recovered")
        .when(~is_unique, "ambiguous")
        .otherwise("unmatched")
    )
    return unattributed.join(candidates, _SESSION_TIME_KEYS, "left").select(
        *log.columns,
        outcome.alias("outcome"),
        when(is_unique, col("least_user")).alias("recovered_user_id"),
        "gap_ms",
    )


def repaired_log(log: DataFrame, matches: DataFrame) -> DataFrame:
    """Union deduplicated attributed events with those ``match_unattributed_events`` recovered."""
    recovered = drop_anonymous(matches.withColumn("user_id", col("recovered_user_id")))
    attributed = _deduplicate_events(drop_anonymous(log)).withColumn(
        "recovered", lit(False)
    )
    return attributed.unionByName(
        recovered.select(*log.columns, lit(True).alias("recovered"))
    )


def _deduplicate_events(events: DataFrame) -> DataFrame:
    """Drop duplicate rows using bounded-size partitions. Intended for mostly unique rows."""
    # Spark normalizes floats before comparing them, so partitioning by one would add a shuffle.
    partition_cols = [
        column_named(name) for name, dtype in events.dtypes if dtype in _PLAIN_TYPES
    ]
    return repartition_by_row_count(events, events.count(), *partition_cols).distinct()


def _find_candidate_users(
    lookup_keys: DataFrame, attributed: DataFrame, max_gap_ms: int
) -> DataFrame:
    """Return the min and max candidate user id and the smallest gap per session and timestamp.

    Time is divided into buckets spanning the maximum gap. A timestamp's candidates cover its own
    bucket, the end of the previous one and the start of the next, so four probe rows can find them
    with running min/max aggregates instead of a range join. Each bucket has a bounded number of
    distinct timestamps, which limits the window size even for a very busy session.
    """
    ts_ms = col("ts_ms")
    n_attributed = attributed.count()
    n_lookup_keys = lookup_keys.count()
    attributed = repartition_by_row_count(
        attributed, n_attributed, *_SESSION_TIME_KEYS, "user_id"
    )
    user_bounds = attributed.groupBy(_SESSION_TIME_KEYS).agg(
        F.min("user_id").alias("least_user"), F.max("user_id").alias("greatest_user")
    )
    probes = [
        (ts_ms - max_gap_ms, -1),
        (ts_ms, -1),
        (ts_ms, 1),
        (ts_ms + max_gap_ms, 1),
    ]
    n_rows = n_attributed + len(probes) * n_lookup_keys
    probes = array(
        *(struct(ts.alias("at"), lit(side).alias("side")) for ts, side in probes)
    )
    # A probe with side -1 sorts before attributed rows at the same timestamp and scans forward.
    # A probe with side 1 sorts after them and scans backward.
    timeline = user_bounds.withColumns({"at": ts_ms, "side": lit(0)}).unionByName(
        lookup_keys.distinct().select("*", inline(probes)), allowMissingColumns=True
    )
    timeline = timeline.withColumn("stretch", floor_to("at", max_gap_ms + 1))
    bucket_window = Window.partitionBy("session_id", "stretch")
    frame_bounds = (Window.unboundedPreceding, Window.currentRow)
    lookback = bucket_window.orderBy("at", "side").rowsBetween(*frame_bounds)
    lookahead = bucket_window.orderBy(desc("at"), desc("side")).rowsBetween(
        *frame_bounds
    )
    attributed_ts = when(col("side") == 0, ts_ms)
    aggregates = {
        "least_user": F.min("least_user"),
        "greatest_user": F.max("greatest_user"),
        "earliest": F.min(attributed_ts),
        "latest": F.max(attributed_ts),
    }
    window_cols = {
        name: when(col("side") == 1, agg.over(lookback)).otherwise(agg.over(lookahead))
        for name, agg in aggregates.items()
    }
    gap_ms = least(F.abs(col("earliest") - ts_ms), F.abs(col("latest") - ts_ms))
    return (
        repartition_by_row_count(timeline, n_rows, "session_id", "stretch")
        .withColumns(window_cols)
        .where("side != 0")
        .groupBy(_SESSION_TIME_KEYS)
        .agg(
            F.min("least_user").alias("least_user"),
            F.max("greatest_user").alias("greatest_user"),
            F.min(gap_ms).alias("gap_ms"),
        )
    )
