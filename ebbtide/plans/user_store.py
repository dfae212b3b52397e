"""A persistent user table, updated incrementally from daily batches without rescanning history."""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ebbtide.concurrency import run_concurrently
from ebbtide.operators.cleaning import drop_anonymous
from ebbtide.operators.encoding import CategoryIndex
from ebbtide.operators.features import fill_undefined, with_features
from ebbtide.operators.tallies import (
    accumulate_user_aggregates,
    merge_aggregates,
    build_event_aggregates,
    extract_session_markers,
    find_new_session_markers,
)
from ebbtide.schema import FEATURES, PAGES, Pages
from ebbtide.sources.ledger import Ledger
from ebbtide.sources.storage import Output, Run, materialize_as_parquet
from ebbtide.sources.tables import create_small_dataframe


@dataclass(frozen=True)
class UserStore:
    """The user table and its incremental state, stored as one run per update.

    Each run holds the updated ``users``, their aggregates (``tallies``), the cumulative gender
    counts (``genders``) and the applied batch dates (``deliveries``). Session markers (``marks``)
    are a ledger with segments in earlier runs too, so those runs must be retained. A run is
    committed only once complete: an interrupted update has no effect and can simply be retried.
    """

    spark: SparkSession
    folder: str
    pages: Pages = PAGES

    def read(self) -> DataFrame:
        """Return the current user table, with the date of the last batch that updated each user."""
        return self._output().current().read("users")

    def applied_deliveries(self) -> set[date]:
        """Return the dates of the batches already applied to the current table."""
        return _collect_batch_dates(self._output().current().read("deliveries"))

    def load_history(self, log: DataFrame) -> None:
        """Bootstrap the table from the log that predates the batches. No-op if the table exists."""
        if self._output().latest() is None:
            self._update(log, set(), None)

    def apply(self, batches: DataFrame) -> None:
        """Apply the batches whose ``batch_date`` is not yet applied. Each must be complete."""
        applied_dates = self.applied_deliveries()
        if pending_dates := _collect_batch_dates(batches) - applied_dates:
            date_literals = [lit(day.isoformat()).cast("date") for day in pending_dates]
            new_rows = batches.where(col("batch_date").isin(date_literals))
            self._update(
                new_rows, applied_dates | pending_dates, self._output().current()
            )

    def _update(
        self, log: DataFrame, applied_dates: set[date], previous_run: Run | None
    ) -> None:
        with self._output().new_run() as run:
            sessions, new_markers = write_session_aggregates(
                log, previous_run, run, self.pages
            )
            gender_counts = sessions.select(
                col("gender").alias("value"), "n_events"
            ).dropna()
            partial_aggregates = [sessions]
            if previous_run:
                gender_counts = gender_counts.unionByName(previous_run.read("genders"))
                partial_aggregates.append(previous_run.read("tallies"))
            gender_index = CategoryIndex.from_counts(gender_counts)
            aggregates = run.write(
                "tallies", accumulate_user_aggregates(new_markers, *partial_aggregates)
            )
            users = fill_undefined(with_features(aggregates, gender_index))
            date_rows = [(day,) for day in sorted(applied_dates)]
            tables = {
                "users": users.select("user_id", "label", *FEATURES, "last_batch_date"),
                "genders": gender_index.counts,
                "deliveries": create_small_dataframe(
                    self.spark, date_rows, "batch_date date"
                ),
            }
            run_concurrently(
                self.spark, [partial(run.write, *table) for table in tables.items()]
            )

    def _output(self) -> Output:
        return Output(self.spark, self.folder)


def write_session_aggregates(
    log: DataFrame, previous_run: Run | None, run: Run, pages: Pages = PAGES
) -> tuple[DataFrame, DataFrame]:
    """Materialize session aggregates of new events in one scan; return them and the new markers.

    The markers are appended to the ledger from ``previous_run``.
    """
    # Group by gender instead of taking a string minimum, which would require sorting the events.
    events = build_event_aggregates(drop_anonymous(log), pages)
    sessions = materialize_as_parquet(
        merge_aggregates(events, "user_id", "session_id", "gender")
    )
    ledger = Ledger.after(previous_run, "marks", ["session_id", "user_id"])
    markers = extract_session_markers(sessions).distinct()
    if previous_run:
        markers = materialize_as_parquet(
            find_new_session_markers(sessions, ledger.read(like=markers))
        )
    ledger.add(run, markers)
    return sessions, markers


def _collect_batch_dates(df: DataFrame) -> set[date]:
    """Collect the distinct batch dates to the driver. At one row per day, the result is small."""
    return {row.batch_date for row in df.select("batch_date").distinct().collect()}
