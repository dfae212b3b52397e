"""Jobs that load, clean, sample and summarize a log for downstream analysis."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from ebbtide.operators import cleaning
from ebbtide.operators.features import user_features
from ebbtide.operators.profiling import audit, column_profiles
from ebbtide.operators.recovery import (
    MAX_GAP_MS,
    match_unattributed_events,
    repaired_log,
)
from ebbtide.operators.sampling import SEED, sample_histories
from ebbtide.operators.sketches import build_daily_user_sketches
from ebbtide.schema import PAGES, Pages
from ebbtide.sources.json_discovery import (
    resolve_column_names,
    discover_fields,
    parse_objects,
)
from ebbtide.sources.json_lines import (
    GOOD,
    select_parsed_events,
    parse_lines,
    read_lines,
)
from ebbtide.sources.storage import Output, Run
from ebbtide.sources.tables import create_small_dataframe


def store_export(run: Run, source: str) -> DataFrame:
    """Parse the JSON-lines files at ``source`` once, and return the events read back from storage.

    Writes ``lines``, partitioned by outcome into typed events, quarantined lines and blank lines,
    and ``line_counts``, which sums to the input line count.
    """
    lines = run.write("lines", parse_lines(read_lines(run.spark, source)), ["outcome"])
    run.write("line_counts", lines.groupBy("outcome").agg(count("*").alias("n_lines")))
    return select_parsed_events(lines)


def load_export(spark: SparkSession, source: str, output: str) -> Run:
    """Load a JSON-lines export as a typed log. Writes the same tables as ``store_export``."""
    with Output(spark, output).new_run() as run:
        store_export(run, source)
    return run


def load_and_profile(
    spark: SparkSession,
    source: str,
    output: str,
    fields: Mapping[str, str] | None = None,
) -> Run:
    """Load an export with an inferred schema or the given ``fields``, and profile each column.

    Writes ``lines``, partitioned by outcome as in ``store_export``, and ``profile``, which also
    maps each JSON key to its column name in ``stored_as``.
    """
    lines = read_lines(spark, source)
    fields = discover_fields(lines) if fields is None else fields
    column_mapping = [
        (key, fields[key], name) for key, name in resolve_column_names(fields).items()
    ]
    column_mapping = create_small_dataframe(
        spark, column_mapping, "column_name string, data_type string, stored_as string"
    )
    with Output(spark, output).new_run() as run:
        stored = run.write("lines", parse_objects(lines, fields), ["outcome"])
        log = stored.where(col("outcome") == GOOD).drop("line", "outcome")
        profiles = column_profiles(log).withColumnRenamed("column_name", "stored_as")
        run.write("profile", column_mapping.join(profiles, "stored_as"))
    return run


def export_to_user_table(
    spark: SparkSession, source: str, output: str, pages: Pages = PAGES
) -> Run:
    """Build training features from JSON-lines files. Writes ``users`` and the loaded log."""
    with Output(spark, output).new_run() as run:
        run.write("users", user_features(store_export(run, source), pages))
    return run


def clean_log(log: DataFrame, output: str) -> Run:
    """Drop rows without a user id. Writes ``log`` and an ``audit`` of the raw and clean logs."""
    with Output(log.sparkSession, output).new_run() as run:
        stored = run.write("log", cleaning.drop_anonymous(log))
        run.write("audit", audit(log, "raw").unionByName(audit(stored, "clean")))
    return run


def repair_log(log: DataFrame, output: str, max_gap_ms: int = MAX_GAP_MS) -> Run:
    """Recover missing user ids where the session has exactly one user within ``max_gap_ms``.

    Writes the outcome for each unattributed event to ``matches``, and both the already attributed
    and the ``recovered`` events to ``log``.
    """
    with Output(log.sparkSession, output).new_run() as run:
        matches = run.write("matches", match_unattributed_events(log, max_gap_ms))
        run.write("log", repaired_log(log, matches))
    return run


def validate_log(log: DataFrame, output: str, pages: Pages = PAGES) -> Run:
    """Check every row against the validation rules in one pass.

    Writes ``events`` (full rows with their failure ``reasons``, partitioned by ``outcome`` into
    valid and quarantined) and ``rule_counts``.
    """
    rules = cleaning.validation_rules(pages)
    outcome = when(col("reasons").isNull(), "valid").otherwise("quarantined")
    validated = cleaning.with_failure_reasons(log, rules).withColumn("outcome", outcome)
    with Output(log.sparkSession, output).new_run() as run:
        stored = run.write("events", validated, ["outcome"])
        run.write(
            "rule_counts",
            cleaning.rule_counts(read_quarantined_events(stored), list(rules)),
        )
    return run


def read_quarantined_events(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation. Partition pruning skips all other files."""
    return validated.where(col("outcome") == "quarantined").drop("outcome")


def sample_log(
    log: DataFrame, output: str, fraction: float = 0.1, seed: int = SEED
) -> Run:
    """Sample users with their full event histories for exploratory analysis. Writes ``log``."""
    with Output(log.sparkSession, output).new_run() as run:
        run.write("log", sample_histories(log, fraction, seed))
    return run


def write_daily_sketches(log: DataFrame, output: str) -> Run:
    """Build one sketch per day for estimating active user counts. Writes ``days``."""
    with Output(log.sparkSession, output).new_run() as run:
        run.write("days", build_daily_user_sketches(log))
    return run
