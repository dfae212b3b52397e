"""Queries for jobs that read JSON Lines files.

Each data directory stores its export as a table of raw lines. These queries write the lines
unchanged to text files on shared storage, then run the job on that path.
"""

from pyspark.sql import DataFrame, SparkSession

from ebbtide.operators.profiling import daily_volume
from ebbtide.plans import preparation, scoring, study
from ebbtide.queries.features import USER_TABLE_SQL
from ebbtide.sources import json_lines
from ebbtide.sources.json_discovery import infer_schema
from ebbtide.sources.storage import new_work_folder
from ebbtide.sources.tables import EXPORT_LINES, read_log, read_table
from ebbtide.streaming import ingest


def _write_export_files(spark: SparkSession, data_dir: str) -> str:
    export_dir = new_work_folder(spark, "export")
    json_lines.write_lines(read_table(spark, data_dir, EXPORT_LINES), export_dir)
    return export_dir


def infer_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the field names and types present in the JSON export."""
    return infer_schema(
        json_lines.read_lines(spark, _write_export_files(spark, data_dir))
    )


def load_json_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and store the export, returning its valid records as a typed event log."""
    run = preparation.load_export(
        spark, _write_export_files(spark, data_dir), new_work_folder(spark, "load")
    )
    return json_lines.select_parsed_events(run.read("lines"))


# DuckDB parses JSON more leniently (trailing commas, Infinity) and keeps the first value of a
# duplicate key, so this query matches Spark only for exports without such lines.
EXPORT_EVENTS_SQL = """
SELECT j ->> 'userId' AS user_id, try_cast(j ->> 'sessionId' AS BIGINT) AS session_id,
       try_cast(j ->> 'itemInSession' AS BIGINT) AS item_in_session,
       try_cast(j ->> 'ts' AS BIGINT) AS ts_ms, j ->> 'page' AS page, j ->> 'song' AS song,
       j ->> 'artist' AS artist, try_cast(j ->> 'length' AS DOUBLE) AS length,
       j ->> 'gender' AS gender, j ->> 'level' AS level, j ->> 'auth' AS auth,
       j ->> 'method' AS method, try_cast(j ->> 'status' AS BIGINT) AS status,
       j ->> 'firstName' AS first_name, j ->> 'lastName' AS last_name,
       j ->> 'location' AS location
FROM (SELECT if(json_valid(line), line, NULL)::JSON AS j FROM activity_lines)
WHERE json_type(j) = 'OBJECT'
  AND coalesce(json_type(j, 'length'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
  AND list_bool_and([
      (j ->> key) IS NULL
      OR (json_type(j, key) LIKE '%BIGINT' AND try_cast(j ->> key AS BIGINT) IS NOT NULL)
      FOR key IN ['sessionId', 'itemInSession', 'ts', 'status']])
"""


def load_and_profile_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the export with all of its source fields and profile each column."""
    export_dir = _write_export_files(spark, data_dir)
    output_dir = new_work_folder(spark, "profile")
    return (
        preparation.load_and_profile(spark, export_dir, output_dir)
        .read("profile")
        .drop("stored_as")
    )


def json_to_user_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the user feature table from the export."""
    export_dir = _write_export_files(spark, data_dir)
    output_dir = new_work_folder(spark, "user-table")
    return preparation.export_to_user_table(spark, export_dir, output_dir).read("users")


EXPORT_USER_TABLE_SQL = USER_TABLE_SQL.format(log=f"({EXPORT_EVENTS_SQL})")


def churn_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full churn study on the export: validate three classifiers and select the best."""
    export_dir = _write_export_files(spark, data_dir)
    output_dir = new_work_folder(spark, "study")
    return study.run_study(spark, export_dir, output_dir).read("models")


def churn_forest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate a random forest on the export and return its test F1 and confusion matrix."""
    export_dir = _write_export_files(spark, data_dir)
    output_dir = new_work_folder(spark, "forest")
    return study.run_forest(spark, export_dir, output_dir).read("confusion")


def evaluate_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest on the log, save it and evaluate it on another site's export."""
    model_dir = new_work_folder(spark, "model")
    output_dir = new_work_folder(spark, "evaluation")
    scoring.train_scorer(read_log(spark, data_dir), model_dir)
    weighted_metrics = ["weighted_precision", "weighted_recall", "weighted_f1"]
    metrics = ["accuracy", *weighted_metrics, "churn_f1", "auc", "log_loss"]
    run = scoring.evaluate_on_export(
        spark, model_dir, _write_export_files(spark, data_dir), output_dir, metrics
    )
    return run.read("metrics")


def stream_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the export as a file stream and return the cleaned log's daily volume."""
    lines = json_lines.stream_lines(spark, _write_export_files(spark, data_dir))
    output_dir = new_work_folder(spark, "ingest")
    ingest.start_ingest(lines, output_dir).awaitTermination()
    return daily_volume(ingest.read_ingested_log(spark, output_dir))


EXPORT_DAILY_VOLUME_SQL = f"""
SELECT epoch_ms(ts_ms)::DATE AS event_date, count(*) AS n_events,
       count(DISTINCT user_id) AS n_users, count(*) FILTER (page = 'NextSong') AS n_plays,
       count(*) FILTER (page = 'Cancellation Confirmation') AS n_cancellations
FROM ({EXPORT_EVENTS_SQL}) WHERE user_id <> '' GROUP BY event_date
"""
