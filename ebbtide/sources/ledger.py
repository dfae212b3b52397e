"""Append-only state whose update cost scales with the rows appended and looked up."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from ebbtide.sources.storage import Run
from ebbtide.sources.tables import create_small_dataframe

_SEGMENTS_SCHEMA = "path string, n_rows bigint"


@dataclass(frozen=True)
class Ledger:
    """A snapshot of an append-only table as of a given job run.

    Each run writes its rows as a sorted *segment*, plus a manifest of the table's segments. The
    manifest is committed with the run, so an interrupted run appends nothing. Newer segments are
    compacted once their total size reaches that of an older one. This keeps the segment count
    logarithmic, and filters on ``order`` skip most of the data in each segment.
    """

    name: str
    order: Sequence[str]
    partition_by: Sequence[str]
    segments: Sequence[tuple[str, int]]

    @classmethod
    def after(
        cls,
        run: Run | None,
        name: str,
        order: Sequence[str],
        partition_by: Sequence[str] = (),
    ) -> "Ledger":
        """Load the ledger as of ``run``, or return an empty ledger if there is no run yet."""
        manifest_rows = (
            run.read(f"{name}_segments", _SEGMENTS_SCHEMA).collect() if run else []
        )
        return cls(
            name,
            order,
            partition_by,
            sorted(map(tuple, manifest_rows), key=lambda s: -s[1]),
        )

    def read(self, like: DataFrame) -> DataFrame:
        """Read all rows using the schema of ``like``."""
        return self._with_segments(like.limit(0), self.segments)

    def add(
        self,
        run: Run,
        df: DataFrame,
        condense: Callable[[DataFrame], DataFrame] | None = None,
        sort: Callable[[DataFrame, list[str]], DataFrame] | None = None,
    ) -> None:
        """Append ``df`` to the table as part of ``run``. Note that ``df`` is evaluated twice.

        During compaction, ``condense`` may reduce the merged rows to a smaller, equivalent set.
        ``sort`` orders a segment by the given columns, letting callers do more in the same shuffle.
        """
        segment_sizes = [n_rows for _, n_rows in self.segments]
        compaction_indices = (
            i
            for i, size in enumerate(segment_sizes)
            if size <= sum(segment_sizes[i + 1 :])
        )
        n_retained = next(compaction_indices, len(segment_sizes))
        merged_df = self._with_segments(df, self.segments[n_retained:])
        if condense and n_retained < len(segment_sizes):
            merged_df = condense(merged_df)
        sort_columns = [*self.partition_by, *self.order]
        sorted_df = (
            sort(merged_df, sort_columns) if sort else merged_df.orderBy(sort_columns)
        )
        n_rows = run.write(self.name, sorted_df, self.partition_by).count()
        segments = [*self.segments[:n_retained], (run.path(self.name), n_rows)]
        non_empty_segments = [segment for segment in segments if segment[1]]
        run.write(
            f"{self.name}_segments",
            create_small_dataframe(run.spark, non_empty_segments, _SEGMENTS_SCHEMA),
        )

    @staticmethod
    def _with_segments(df: DataFrame, segments: Sequence[tuple[str, int]]) -> DataFrame:
        segment_dfs = (
            df.sparkSession.read.schema(df.schema).parquet(path) for path, _ in segments
        )
        return reduce(DataFrame.unionByName, segment_dfs, df)
