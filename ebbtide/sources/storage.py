"""Shared storage utilities for checkpointing DataFrames and atomically replacing job output."""

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ebbtide.session import default_settings

# Lets a task write a few partitions at once, instead of first sorting all its rows by partition.
CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "4"}

_RUN_PREFIX = "run-"
_COMPLETE = "_COMPLETE"


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder beneath ``spark.checkpoint.dir``, which all executors can reach.

    Only a local session falls back to a temporary folder. On a cluster such a folder would be
    lost with its machine, so the setting is required there.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise ValueError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="ebbtide-")
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique working directory path on shared storage."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, preserving its partitions."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize as Parquet, which is smaller than a checkpoint and allows column pruning.

    Suitable for event-level data volumes. Partitioning is not preserved.
    """
    path = new_work_folder(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path or URI."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file rather than a directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a directory's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return [entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)]


def list_entry_numbers(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Return the numeric suffixes of directory entries named ``<prefix><number>``."""
    suffixes = (
        name[len(prefix) :]
        for name in list_folder(spark, path)
        if name.startswith(prefix)
    )
    return [int(suffix) for suffix in suffixes if suffix.isdecimal()]


@dataclass(frozen=True)
class Run:
    """The named Parquet tables written by a single job run."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a table from this run. Passing ``schema`` avoids a schema inference job."""
        reader = self.spark.read
        return (reader.schema(schema) if schema else reader).parquet(self.path(name))

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table and read it back, so downstream steps do not recompute it."""
        path = self.path(name)
        with default_settings(
            self.spark, CONCURRENT_WRITER_SETTINGS if partition_by else {}
        ):
            df.write.partitionBy(*partition_by).parquet(path)
        if partition_by and not any(
            "=" in entry for entry in list_folder(self.spark, path)
        ):
            # An empty partitioned write produces no data files, so add one to record the schema.
            df.limit(0).write.parquet(path, mode="append")
        return self.spark.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class Output:
    """A job's output directory, versioned as numbered runs. The latest complete run is current.

    A rerun replaces the output by adding a run, which is marked complete only after all its tables
    are written. Readers never see partial results, an interrupted job leaves the previous run
    current, and nothing is deleted. Only one job may write to a directory at a time.
    """

    spark: SparkSession
    folder: str

    def complete_runs(self) -> Iterator[Run]:
        """Iterate over complete runs, newest first."""
        runs = map(self._run, sorted(self._numbers(), reverse=True))
        return (run for run in runs if is_file(self.spark, run.path(_COMPLETE)))

    def latest(self) -> Run | None:
        """Return the latest complete run, or ``None`` if there is none."""
        return next(self.complete_runs(), None)

    def current(self) -> Run:
        """Return the latest complete run, or raise ``FileNotFoundError`` if there is none."""
        run = self.latest()
        if run is None:
            raise FileNotFoundError(f"{self.folder} holds no complete run")
        return run

    @contextmanager
    def new_run(self) -> Iterator[Run]:
        """Yield an empty run and commit it if the block exits without an error."""
        run = self._run(max(self._numbers(), default=0) + 1)
        yield run
        file_system, marker_path = _resolve_hadoop_path(self.spark, run.path(_COMPLETE))
        file_system.create(marker_path, False).close()

    def _numbers(self) -> list[int]:
        return list_entry_numbers(self.spark, self.folder, _RUN_PREFIX)

    def _run(self, run_number: int) -> Run:
        return Run(self.spark, f"{self.folder}/{_RUN_PREFIX}{run_number:06d}")
