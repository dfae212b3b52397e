"""An updating streaming result, stored as a changelog of micro-batches."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last, lit

from ebbtide.operators.ordering import first_per_group
from ebbtide.sources.storage import Output, Run, list_entry_numbers
from ebbtide.sources.tables import create_small_dataframe

_BATCH_PREFIX = "batch_id="


@dataclass(frozen=True)
class ChangeTable:
    """A changelog stored in ``changes/batch_id=<n>``, where the latest row per ``key`` is current.

    Each batch is a separate ``Output``, so writes are atomic and idempotent even if a batch is
    replayed after a restart. Periodic snapshots keep reads cheap.
    """

    spark: SparkSession
    folder: str
    key: Sequence[str]
    batches_per_snapshot: int = 100

    def add(self, changes_df: DataFrame, batch_id: int) -> None:
        """Commit the rows changed by a batch."""
        self.add_with_state(lambda _: changes_df, batch_id)

    def add_with_state(
        self, update_fn: Callable[[Run], DataFrame], batch_id: int
    ) -> None:
        """Commit the rows returned by ``update_fn`` along with any state it writes to the run."""
        with self._batch(batch_id).new_run() as run:
            run.write(
                "rows",
                update_fn(run).withColumn("batch_id", lit(batch_id).cast("long")),
            )
        if (batch_id + 1) % self.batches_per_snapshot == 0:
            with self._snapshots().new_run() as run:
                run.write("rows", self.current())
                run.write(
                    "extent",
                    create_small_dataframe(
                        self.spark, [(batch_id,)], "last_batch_id bigint"
                    ),
                )

    def run_before(self, batch_id: int) -> Run | None:
        """Return the run of the last committed batch before ``batch_id``, if any."""
        return next(self._runs(lambda candidate_id: candidate_id < batch_id), None)

    def changes(self, start_batch_id: int = 0) -> DataFrame:
        """Return the changed rows from ``start_batch_id`` onward, with their ``batch_id``."""
        paths = [
            run.path("rows")
            for run in self._runs(lambda batch_id: batch_id >= start_batch_id)
        ]
        if not paths:
            raise FileNotFoundError(
                f"{self.folder} holds no complete batch from {start_batch_id} on"
            )
        return self.spark.read.parquet(*paths)

    def current(self) -> DataFrame:
        """Return the latest row for each key."""
        snapshot = self._snapshots().latest()
        if snapshot is None:
            changes_df = self.changes()
        else:
            snapshot_batch_id = snapshot.read("extent").first().last_batch_id
            changes_df = self.changes(snapshot_batch_id).unionByName(
                snapshot.read("rows"), allowMissingColumns=True
            )
        latest_df = first_per_group(
            changes_df, self.key, [desc_nulls_last("batch_id")], 1, "_row"
        )
        return latest_df.drop("batch_id", "_row")

    def _runs(self, predicate: Callable[[int], bool]) -> Iterator[Run]:
        """Return the current run of each committed batch whose ID matches, newest batch first."""
        batch_ids = list_entry_numbers(
            self.spark, f"{self.folder}/changes", _BATCH_PREFIX
        )
        batches = map(self._batch, sorted(filter(predicate, batch_ids), reverse=True))
        return filter(None, (batch.latest() for batch in batches))

    def _batch(self, batch_id: int) -> Output:
        return Output(self.spark, f"{self.folder}/changes/{_BATCH_PREFIX}{batch_id}")

    def _snapshots(self) -> Output:
        return Output(self.spark, f"{self.folder}/snapshots")
