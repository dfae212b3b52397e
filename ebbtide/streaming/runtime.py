"""Shared utilities for streaming jobs: restartable sinks and row deduplication."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ebbtide.session import default_settings
from ebbtide.sources.storage import CONCURRENT_WRITER_SETTINGS, Run
from ebbtide.streaming.change_table import ChangeTable

# Use RocksDB with changelog checkpointing. Disable row count tracking to avoid an extra lookup.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def deduplicate_arrow_batches(stream_df: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch, without a shuffle or state.

    Streaming ``dropDuplicates`` does no partial aggregation, so all duplicates of a row go to one
    task. Running this first reduces skew by emitting each distinct row only once per batch.
    """

    def distinct_per_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return stream_df.mapInArrow(distinct_per_batch, stream_df.schema)


def append_rows(
    stream_df: DataFrame,
    output: str,
    interval: str | None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append a stream to a Parquet table with exactly-once semantics."""
    writer = stream_df.writeStream.format("parquet").option("path", f"{output}/rows")
    return _start_query(
        stream_df.sparkSession, writer.partitionBy(*partition_by), output, interval
    )


def read_appended_rows(spark: SparkSession, output: str, schema: str) -> DataFrame:
    """Read the rows committed by ``append_rows``."""
    return spark.read.schema(schema).parquet(f"{output}/rows")


def publish_changes(
    aggregate_df: DataFrame, table: ChangeTable, interval: str | None
) -> StreamingQuery:
    """Write the updated rows of a streaming aggregate to ``table`` after each micro-batch."""
    writer = aggregate_df.writeStream.outputMode("update").foreachBatch(table.add)
    return _start_query(aggregate_df.sparkSession, writer, table.folder, interval)


def publish_with_state(
    stream_df: DataFrame,
    table: ChangeTable,
    interval: str | None,
    update_fn: Callable[[DataFrame, Run | None, Run], DataFrame],
) -> StreamingQuery:
    """Start a streaming query with table-backed state, for state too large for a state store.

    ``update_fn`` takes a micro-batch, the previous batch's run and a new run to write state to,
    and returns the rows to publish. State and rows are committed atomically, and a replayed batch
    starts from the same state as its first attempt.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.add_with_state(
            partial(update_fn, batch_df, table.run_before(batch_id)), batch_id
        )

    return _start_query(
        stream_df.sparkSession,
        stream_df.writeStream.foreachBatch(publish_batch),
        table.folder,
        interval,
    )


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, output: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    # A query captures the session settings at startup, so they still apply after this block exits.
    with default_settings(
        spark, {**_ROCKSDB_STATE_SETTINGS, **CONCURRENT_WRITER_SETTINGS}
    ):
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{output}/checkpoint"
        )
