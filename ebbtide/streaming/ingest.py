"""Streaming ingestion of JSON Lines files into a cleaned event log and a quarantine."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from ebbtide.functions.conditions import has_user
from ebbtide.sources import json_lines
from ebbtide.streaming.runtime import append_rows, read_appended_rows


def start_ingest(
    lines_df: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Write valid lines that have a user as typed events, and malformed lines as raw text.

    Both go to one table partitioned by outcome, so each line is parsed once and each batch commits
    its events and quarantined lines atomically.
    """
    is_quarantined = col("outcome") == json_lines.QUARANTINED
    filtered_df = json_lines.parse_lines(lines_df).where(is_quarantined | has_user())
    return append_rows(filtered_df, output, interval, ["outcome"])


def read_ingested_log(spark: SparkSession, output: str) -> DataFrame:
    """Read the cleaned events ingested so far."""
    return json_lines.select_parsed_events(
        read_appended_rows(spark, output, json_lines.PARSED_SCHEMA)
    )


def read_ingest_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Read the raw text of the lines quarantined so far."""
    return json_lines.select_quarantined_lines(
        read_appended_rows(spark, output, json_lines.PARSED_SCHEMA)
    )
