"""Streaming results match batch results regardless of batch boundaries, restarts and replays.

The edge-case log is in random order, so most events are late, sessions span micro-batches, and
duplicates of an event arrive in different micro-batches.
"""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from ebbtide.functions.clock import DAY_MS
from ebbtide.models.classifiers import logistic
from ebbtide.models.scorer import ChurnScorer
from ebbtide.operators.skew import HOT_KEY_ROWS_SETTING
from ebbtide.operators.users import count_events_per_user
from ebbtide.plans.scoring import train_scorer
from ebbtide.queries import streams, updates
from ebbtide.queries.exports import EXPORT_EVENTS_SQL
from ebbtide.schema import DELIVERY_SCHEMA, FEATURES, LOG_SCHEMA
from ebbtide.sources.json_lines import stream_lines
from ebbtide.sources.tables import DELIVERIES, read_log, read_table, stream_parquet
from ebbtide.streaming import ingest, monitoring, users
from ebbtide.streaming.change_table import ChangeTable
from tests.samples import ERROR, make_edge_case_tables, write_file
from tests.support import assert_same_rows, collect_rows, settings, fetch_sql_rows

TABLES = make_edge_case_tables()


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def run_with_simulated_crash(start_query, write_batch, output):
    """Stream three files, simulating a crash between writing and committing the second batch."""
    write_batch(0)
    write_batch(1)
    start_query().awaitTermination()
    for commit_file in ("1", ".1.crc"):
        Path(output, "checkpoint", "commits", commit_file).unlink()
    write_batch(2)
    query = start_query()
    query.awaitTermination()
    assert [progress["batchId"] for progress in query.recentProgress] == [1, 2]


def replay_log_with_crash(spark, start_job, inbox, output):
    def write_batch(part):
        write_file(
            inbox / f"{part}.parquet", "activity_log", TABLES["activity_log"][part::3]
        )

    def start_query():
        return start_job(
            stream_parquet(spark, str(inbox), LOG_SCHEMA, files_per_batch=1), output
        )

    run_with_simulated_crash(start_query, write_batch, output)


def test_snapshot_reads_skip_older_batches(spark, output):
    table = ChangeTable(spark, output, ["id"], batches_per_snapshot=2)
    for batch_id, id_range in [(0, (0, 4)), (1, (1, 3)), (1, (1, 3)), (2, (2, 3))]:
        table.add(spark.range(*id_range).withColumn("value", lit(batch_id)), batch_id)
    assert_same_rows(table.current(), [(0, 0), (1, 1), (2, 2), (3, 0)])
    assert not any("batch_id=0" in path for path in table.current().inputFiles())


def test_batch_writes_are_idempotent_and_atomic(spark, output):
    def write_then_fail(run):
        run.write("rows", spark.range(5).withColumn("batch_id", lit(1)))
        raise InterruptedError

    table = ChangeTable(spark, output, ["id"])
    table.add(spark.range(2), 0)
    table.add(spark.range(2), 0)
    with pytest.raises(InterruptedError):
        table.add_with_state(write_then_fail, 1)
    assert_same_rows(table.changes(), [(0, 0), (1, 0)])


def test_ingest(spark, awkward_dir, inbox, output):
    def write_batch(part):
        lines = (row["line"] + "\n" for row in TABLES["activity_lines"][part::3])
        (inbox / f"{part}.json").write_text("".join(lines), encoding="utf-8")

    def start_query():
        return ingest.start_ingest(
            stream_lines(spark, str(inbox), files_per_batch=1), output
        )

    run_with_simulated_crash(start_query, write_batch, output)
    expected = fetch_sql_rows(
        awkward_dir, f"SELECT * FROM ({EXPORT_EVENTS_SQL}) WHERE user_id <> ''"
    )
    assert_same_rows(ingest.read_ingested_log(spark, output), expected)
    quarantine = collect_rows(ingest.read_ingest_quarantine(spark, output))
    assert len(quarantine) == 5 and ("not json",) in quarantine


def test_user_features(spark, awkward_dir, inbox, output):
    replay_log_with_crash(spark, users.start_user_features, inbox, output)
    expected = fetch_sql_rows(awkward_dir, streams.USER_FEATURES_WITH_GENDER_SQL)
    assert_same_rows(users.get_live_users_table(spark, output).current(), expected)
    user_batches = {
        (row["user_id"], n % 3) for n, row in enumerate(TABLES["activity_log"])
    }
    changes = (
        users.get_live_users_table(spark, output)
        .changes()
        .select("user_id", "batch_id")
    )
    assert_same_rows(
        changes, [(user_id, batch_id) for user_id, batch_id in user_batches if user_id]
    )
    assert "RocksDB" in Path(output, "checkpoint", "offsets", "0").read_text()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_hourly_activity(spark, awkward_dir, inbox, output):
    replay_log_with_crash(spark, monitoring.start_hourly_activity, inbox, output)
    expected = fetch_sql_rows(awkward_dir, streams.HOURLY_ACTIVITY_SQL)
    assert_same_rows(
        monitoring.get_hourly_activity_table(spark, output).current(), expected
    )


@pytest.mark.parametrize(
    "start", [monitoring.start_hourly_activity, monitoring.start_error_links]
)
def test_batch_reads_only_affected_date_partitions(spark, inbox, output, start):
    def process_batch(filename, days):
        rows = [
            dict(event_id=d, ts_ms=d * DAY_MS, user_id="a", page=ERROR) for d in days
        ]
        write_file(inbox / filename, "activity_log", rows)
        start(stream_parquet(spark, str(inbox), LOG_SCHEMA), output).awaitTermination()

    process_batch("0.parquet", [1, 50])
    # Corrupt the day=1 partition so that the next batch fails if it reads it.
    (old_partition_file,) = Path(output).glob("changes/*/*/events/day=1/*.parquet")
    old_partition_file.write_bytes(b"not parquet")
    process_batch("1.parquet", [50, 51])
    partitions = {
        path.name for path in Path(output).glob("changes/batch_id=1/*/events/day=*")
    }
    assert partitions == {"day=51"}


def test_running_stream_updates_hourly_count_for_late_event(spark, inbox, output):
    log = stream_parquet(spark, str(inbox), LOG_SCHEMA)
    query = monitoring.start_hourly_activity(log, output, "100 milliseconds")
    try:
        for event_id, ts_ms in enumerate([5, 400 * DAY_MS, 6]):
            # The stream skips hidden files, so write then rename to avoid a partial read.
            write_file(
                inbox / "_partial",
                "activity_log",
                [{"event_id": event_id, "ts_ms": ts_ms}],
            )
            (inbox / "_partial").rename(inbox / f"{event_id}.parquet")
            while (
                sum(progress["numInputRows"] for progress in query.recentProgress)
                <= event_id
            ):
                query.processAllAvailable()
    finally:
        query.stop()
    hourly_changes = monitoring.get_hourly_activity_table(spark, output).changes()
    assert_same_rows(
        hourly_changes.select("batch_id", "hour_start_ms", "n_events"),
        [(0, 0, 1), (1, 400 * DAY_MS, 1), (2, 0, 2)],
    )


def test_error_links_with_hot_keys(spark, awkward_dir, inbox, output):
    with settings(spark, {HOT_KEY_ROWS_SETTING: "1"}):
        replay_log_with_crash(spark, monitoring.start_error_links, inbox, output)
    expected = fetch_sql_rows(awkward_dir, streams.ERROR_LINKS_SQL)
    assert {0, 86_400_000} <= {ms_before for *_, ms_before, _ in expected}
    assert_same_rows(monitoring.read_error_links(spark, output), expected)


def test_each_batch_scores_full_history_with_initial_model(
    spark, awkward_dir, inbox, output
):
    log = read_log(spark, awkward_dir)
    model_path = str(inbox.parent / "model")
    scorer = ChurnScorer.load(train_scorer(log, model_path, logistic()))

    def write_batch(part):
        write_file(inbox / f"{part}.parquet", DELIVERIES, TABLES[DELIVERIES][part::3])
        if part == 2:
            train_scorer(log, model_path, logistic(l2_penalty=5.0))

    def start_query():
        deliveries = stream_parquet(
            spark, str(inbox), DELIVERY_SCHEMA, files_per_batch=1
        )
        return users.start_user_scores(log, deliveries, model_path, output)

    run_with_simulated_crash(start_query, write_batch, output)
    assert len(log.inputFiles()) > 1
    changes = users.get_live_users_table(spark, output).changes()
    for batch_id in range(3):
        files = [str(inbox / f"{part}.parquet") for part in range(batch_id + 1)]
        cumulative_log = log.unionByName(
            spark.read.parquet(*files), allowMissingColumns=True
        )
        expected = (
            scorer.score(cumulative_log)
            .join(count_events_per_user(cumulative_log), ["user_id", "label"])
            .join(spark.read.parquet(files[-1]), "user_id", "left_semi")
            .select(
                "user_id", "n_events", "label", *FEATURES, "probability", "prediction"
            )
        )
        assert_same_rows(
            changes.where(col("batch_id") == batch_id).drop("batch_id"), expected
        )


def test_streaming_scores_match_batch_scores(spark, small_dir):
    stream_scores = streams.stream_score_users(spark, small_dir).where(
        col("cancelled") == 0
    )
    deliveries = read_table(spark, small_dir, DELIVERIES)
    batch_scores = updates.score_users(spark, small_dir).join(
        deliveries, "user_id", "left_semi"
    )
    assert not batch_scores.isEmpty()
    assert_same_rows(stream_scores.select(batch_scores.columns), batch_scores)
