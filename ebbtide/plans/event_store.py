"""A persistent event log, deduplicated across batches and partitioned by event date."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, isnull, lit, unix_date

from ebbtide.functions.clock import utc_date
from ebbtide.operators.ordering import first_per_group
from ebbtide.operators.skew import repartition_by_row_count, prefilter_by_key_hash
from ebbtide.schema import LOG_SCHEMA
from ebbtide.sources.ledger import Ledger
from ebbtide.sources.storage import Output, materialize_as_parquet
from ebbtide.sources.tables import create_small_dataframe


@dataclass(frozen=True)
class EventStore:
    """An append-only ledger of Parquet files partitioned by ``event_date``.

    Merges are atomic and insert only event ids that are not already stored. They are therefore
    idempotent and safe to retry after a partial failure. Only one job may write to a folder at a
    time.
    """

    spark: SparkSession
    folder: str
    schema: str = LOG_SCHEMA

    def read(self) -> DataFrame:
        """Return the stored events, each with the date of the batch that first delivered it."""
        return self._events_in(self._ledger())

    def load_history(self, log: DataFrame) -> None:
        """Backfill a log that predates the batches; its rows get a null ``first_batch_date``."""
        self.merge(log.withColumn("batch_date", lit(None).cast("date")))

    def merge(self, batches: DataFrame) -> None:
        """Merge one or more batches, keeping stored events and the earliest copy of each new one.

        Full rows are shuffled once, into storage order, which co-locates duplicates with the same
        date. Only ids that are already stored or have multiple event dates are resolved beforehand.
        """
        ledger = self._ledger()
        stored = self._events_in(ledger)
        date_columns = {"first_batch_date": col("batch_date"), "event_date": utc_date()}
        incoming = batches.withColumns(date_columns).select(stored.columns)
        stored_candidates = stored
        if ledger.segments:
            # Ids are assigned on arrival, so a range filter lets Parquet skip most stored events.
            min_id, max_id = batches.agg(F.min("event_id"), F.max("event_id")).first()
            stored_candidates = stored.where(
                col("event_id").between(lit(min_id), lit(max_id))
            )
            stored_candidates = prefilter_by_key_hash(
                stored_candidates, batches, "event_id"
            )
        conflicting_ids = materialize_as_parquet(
            _find_conflicting_ids(incoming, stored_candidates)
        )
        stored_ids = conflicting_ids.where("is_stored")
        conflicts = prefilter_by_key_hash(incoming, conflicting_ids, "event_id")
        conflicts = repartition_by_row_count(
            conflicts, conflicts.count(), "event_id"
        ).join(stored_ids, "event_id", "left_anti")
        new_events = prefilter_by_key_hash(
            incoming, conflicting_ids, "event_id", how="left_anti"
        )
        new_events = new_events.unionByName(
            _keep_first_delivery(conflicts, ["event_id"])
        )
        with Output(self.spark, self.folder).new_run() as run:
            ledger.add(run, new_events, sort=_deduplicate_and_sort)

    def _ledger(self) -> Ledger:
        last_merge = Output(self.spark, self.folder).latest()
        return Ledger.after(
            last_merge, "events", ["event_id"], partition_by=["event_date"]
        )

    def _events_in(self, ledger: Ledger) -> DataFrame:
        stored_schema = f"{self.schema}, first_batch_date date, event_date date"
        return ledger.read(like=create_small_dataframe(self.spark, [], stored_schema))


def _find_conflicting_ids(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return incoming ids that are already stored or have multiple event dates, counting null."""
    day = coalesce(unix_date("event_date"), lit(1 << 32)).alias("day")
    ids = incoming.select("event_id", day)
    ids = ids.unionByName(stored.select("event_id"), allowMissingColumns=True)
    return (
        repartition_by_row_count(ids, ids.count(), "event_id")
        .groupBy("event_id")
        .agg(
            bool_or(isnull("day")).alias("is_stored"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
        .where("first_day < last_day OR (is_stored AND first_day IS NOT NULL)")
        .select("event_id", "is_stored")
    )


def _deduplicate_and_sort(events: DataFrame, order: list[str]) -> DataFrame:
    partitioned = repartition_by_row_count(
        events, events.count(), *order, by_range=True
    )
    return _keep_first_delivery(partitioned, order).sortWithinPartitions(order)


def _keep_first_delivery(events: DataFrame, keys: list[str]) -> DataFrame:
    return first_per_group(events, keys, ["first_batch_date"], 1, "_copy").drop("_copy")
