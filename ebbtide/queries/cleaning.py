"""Queries that clean the raw log and flag cancellation and downgrade events."""

from pyspark.sql import DataFrame, SparkSession

from ebbtide.operators import cleaning, events
from ebbtide.plans import preparation
from ebbtide.schema import PAGES
from ebbtide.sources.storage import new_work_folder
from ebbtide.sources.tables import read_log


def audit_and_clean_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rows that have a user id, and return the audits from before and after cleaning."""
    run = preparation.clean_log(
        read_log(spark, data_dir), new_work_folder(spark, "clean-log")
    )
    return run.read("audit")


LOG_AUDIT_SQL = " UNION ALL ".join(f"""
    SELECT '{stage}' AS stage, count(*) AS n_rows, count(DISTINCT [user_id]) AS n_user_ids,
           count(*) FILTER (user_id = '') AS n_empty_user,
           count(*) FILTER (user_id IS NULL) AS n_null_user,
           count(*) FILTER (session_id IS NULL) AS n_null_session,
           min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms
    FROM activity_log WHERE {predicate}
    """ for stage, predicate in [("raw", "true"), ("clean", "user_id <> ''")])


def recover_missing_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log with user ids recovered by session; return each unattributed event's result."""
    run = preparation.repair_log(
        read_log(spark, data_dir), new_work_folder(spark, "repaired-log")
    )
    return run.read("matches").select(
        "event_id",
        "session_id",
        "ts_ms",
        "page",
        "outcome",
        "recovered_user_id",
        "gap_ms",
    )


RECOVERED_USER_IDS_SQL = """
SELECT u.event_id, u.session_id, u.ts_ms, u.page,
       CASE count(DISTINCT o.user_id) WHEN 0 THEN 'unmatched' WHEN 1 THEN 'recovered'
            ELSE 'ambiguous' END AS outcome,
       if(count(DISTINCT o.user_id) = 1, min(o.user_id), NULL) AS recovered_user_id,
       min(abs(o.ts_ms - u.ts_ms)) AS gap_ms
FROM (FROM activity_log WHERE coalesce(user_id, '') = '') u
LEFT JOIN (FROM activity_log WHERE user_id <> '') o
  ON o.session_id = u.session_id AND abs(o.ts_ms - u.ts_ms) <= 1800000
GROUP BY u.event_id, u.session_id, u.ts_ms, u.page
"""


def validate_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write events partitioned by validity, and return the invalid ones with failure reasons."""
    run = preparation.validate_log(
        read_log(spark, data_dir), new_work_folder(spark, "validated-log")
    )
    quarantined = preparation.read_quarantined_events(run.read("events"))
    return quarantined.select("event_id", "user_id", "page", "reasons")


INVALID_EVENTS_SQL = """
SELECT event_id, user_id, page, concat_ws(',',
    CASE WHEN user_id IS NULL OR user_id = '' THEN 'no_user' END,
    CASE WHEN session_id IS NULL THEN 'no_session' END,
    CASE WHEN ts_ms IS NULL THEN 'no_time' END,
    CASE WHEN page IS NULL OR page = '' THEN 'no_page' END,
    CASE WHEN page = 'NextSong' AND (length IS NULL OR NOT isfinite(length) OR length <= 0)
         THEN 'bad_length' END) AS reasons
FROM activity_log WHERE reasons <> ''
"""


def anonymous_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signed-out events that cleaning removes."""
    return cleaning.anonymous_events(read_log(spark, data_dir))


ANONYMOUS_EVENTS_SQL = "SELECT * FROM activity_log WHERE user_id = ''"


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events with no null or NaN fields."""
    return cleaning.drop_incomplete(read_log(spark, data_dir))


COMPLETE_EVENTS_SQL = """
SELECT * FROM activity_log WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(length)
"""


def flag_churn_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean log with cancellation events flagged."""
    return events.flag_churn_events(read_log(spark, data_dir))


CHURN_FLAGS_SQL = """
SELECT *, if(page = 'Cancellation Confirmation', 1, 0) AS churn
FROM activity_log WHERE user_id <> ''
"""


def flag_downgrade_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw log with downgrade events flagged."""
    return events.flag_downgrade_events(read_log(spark, data_dir))


DOWNGRADE_FLAGS_SQL = (
    "SELECT *, if(page = 'Downgrade', 1, 0) AS downgrade FROM activity_log"
)


def flag_with_custom_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn flag using a custom Python rule."""
    cancel_page = PAGES.cancel
    flagged = events.flag_with_rule(
        read_log(spark, data_dir), lambda page: int(page == cancel_page)
    )
    return flagged.select("event_id", "user_id", "page", "churn")


RULE_FLAGS_SQL = f"SELECT event_id, user_id, page, churn FROM ({CHURN_FLAGS_SQL})"


def flagged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cancellations from the clean log and downgrades from the raw log."""
    return events.churn_signals(read_log(spark, data_dir))


LOSS_SIGNALS_SQL = """
SELECT 'cancellation' AS kind, event_id, user_id, session_id, item_in_session, ts_ms, level
FROM activity_log WHERE page = 'Cancellation Confirmation' AND user_id <> ''
UNION ALL
SELECT 'downgrade', event_id, user_id, session_id, item_in_session, ts_ms, level
FROM activity_log WHERE page = 'Downgrade'
"""
