"""Check that event store merges shuffle full rows only once and still remove all duplicates."""

from datetime import date

from ebbtide.functions.clock import DAY_MS
from ebbtide.plans.event_store import EventStore
from ebbtide.sources.tables import create_small_dataframe
from tests.support import assert_same_rows, settings

SCHEMA = "event_id bigint, ts_ms bigint, page string"


def get_shuffle_write_bytes(spark) -> int:
    sc = spark._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    return sc.statusStore().executorSummary("driver").totalShuffleWrite()


def test_full_rows_are_shuffled_once_into_bounded_partitions(spark, tmp_path):
    # Synthetic page values: 1,024 characters of hashes, so the payload does not compress.
    page_expr = "array_join(transform(sequence(1, 8), n -> sha2(concat(id % 3960, '-', n), 512)), '')"
    log_df = spark.range(4000).selectExpr(
        "id % 3960 AS event_id", "0L AS ts_ms", f"{page_expr} AS page"
    )
    store = EventStore(spark, str(tmp_path), SCHEMA)
    bytes_before = get_shuffle_write_bytes(spark)
    with settings(spark, {"spark.ebbtide.taskRows": "200"}):
        store.load_history(log_df)
    assert 0.5 < (get_shuffle_write_bytes(spark) - bytes_before) / (4000 * 1024) < 1.5
    assert len(list(tmp_path.rglob("event_date=*/*.parquet"))) == 20
    assert_same_rows(store.read().select(log_df.columns), log_df.distinct())


def test_deduplication_keeps_earliest_batch_regardless_of_event_date(spark, tmp_path):
    first_date = date(2024, 3, 4)
    second_date = date(2024, 3, 5)
    store = EventStore(spark, str(tmp_path), SCHEMA)
    store.load_history(
        create_small_dataframe(spark, [(1, 0, "old"), (3, 0, "old")], SCHEMA)
    )
    timestamps = {
        1: (0, 0),
        2: (DAY_MS, 0),
        4: (None, 0),
        5: (0, None),
        6: (1, 0),
        7: (None, None),
    }
    first_batch = [
        (event_id, ts_ms, "first", first_date)
        for event_id, (ts_ms, _) in timestamps.items()
    ]
    second_batch = [
        (event_id, ts_ms, "again", second_date)
        for event_id, (_, ts_ms) in timestamps.items()
    ]
    store.merge(
        create_small_dataframe(
            spark,
            second_batch + first_batch + first_batch,
            f"{SCHEMA}, batch_date date",
        )
    )
    expected = [(1, 0, "old", None), (3, 0, "old", None), *first_batch[1:]]
    assert_same_rows(store.read().drop("event_date"), expected)
