"""Queries on stored tables that are updated incrementally from event and score batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from ebbtide.plans import scoring
from ebbtide.plans.event_store import EventStore
from ebbtide.plans.user_store import UserStore
from ebbtide.queries.features import USER_FEATURES_SQL, USER_SPLIT_SQL, USER_TABLE_SQL
from ebbtide.schema import FEATURES
from ebbtide.sources.storage import new_work_folder
from ebbtide.sources.tables import DELIVERIES, RISK_SCORES, read_log, read_table

ALL_EVENTS_SQL = (
    "SELECT * FROM activity_log UNION ALL BY NAME SELECT * FROM activity_batches"
)


def _read_all_events(spark: SparkSession, data_dir: str) -> DataFrame:
    batches_df = read_table(spark, data_dir, DELIVERIES)
    return read_log(spark, data_dir).unionByName(batches_df, allowMissingColumns=True)


def merge_batches_into_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all batches into the stored log, keeping the first delivered version of each event."""
    store = EventStore(spark, new_work_folder(spark, "event-store"))
    store.load_history(read_log(spark, data_dir))
    store.merge(read_table(spark, data_dir, DELIVERIES))
    return store.read().select(
        "event_id",
        "user_id",
        "session_id",
        "ts_ms",
        "page",
        "event_date",
        "first_batch_date",
    )


MERGED_LOG_SQL = f"""
SELECT DISTINCT ON (event_id) event_id, user_id, session_id, ts_ms, page,
       epoch_ms(ts_ms)::DATE AS event_date, batch_date AS first_batch_date
FROM ({ALL_EVENTS_SQL}) ORDER BY event_id, batch_date NULLS FIRST
"""


def upsert_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user table from the log, upsert changes from all batches and return the result."""
    store = UserStore(spark, new_work_folder(spark, "user-store"))
    store.load_history(read_log(spark, data_dir))
    store.apply(read_table(spark, data_dir, DELIVERIES))
    return store.read()


UPDATED_USER_TABLE_SQL = f"""
SELECT * FROM ({USER_TABLE_SQL.format(log=f"({ALL_EVENTS_SQL})")})
LEFT JOIN (SELECT user_id, max(batch_date) AS last_batch_date FROM activity_batches GROUP BY ALL)
USING (user_id)
"""


def score_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a random forest, then score churn risk for users retained after all batches."""
    model_path = new_work_folder(spark, "model")
    output_dir = new_work_folder(spark, "scores")
    scoring.train_scorer(read_log(spark, data_dir), model_path)
    return scoring.score_remaining_users(
        _read_all_events(spark, data_dir), model_path, output_dir
    ).read("scores")


def explain_user_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each retained user's churn risk to the six features."""
    log_df = read_log(spark, data_dir)
    model_path = new_work_folder(spark, "model")
    scoring.train_scorer(log_df, model_path)
    return scoring.explain_remaining_users(
        log_df, _read_all_events(spark, data_dir), model_path
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift between the training users and the users being scored."""
    return scoring.measure_drift(
        read_log(spark, data_dir), _read_all_events(spark, data_dir)
    )


FEATURE_DRIFT_SQL = f"""
WITH genders AS (
    SELECT gender, row_number() OVER (ORDER BY count(*) DESC, gender) - 1 AS number
    FROM activity_log WHERE user_id <> '' AND gender IS NOT NULL GROUP BY gender),
old_numbers AS (
    SELECT user_id, coalesce(number, (SELECT count(*) FROM genders)) AS old_number
    FROM (SELECT user_id, min(gender) AS gender FROM ({ALL_EVENTS_SQL}) GROUP BY user_id)
    LEFT JOIN genders USING (gender)),
users AS (
    SELECT true AS trained, * FROM ({USER_FEATURES_SQL})
    WHERE user_id IN (SELECT user_id FROM ({USER_SPLIT_SQL}) WHERE split = 'train')
    UNION ALL
    SELECT false, * EXCLUDE (old_number) REPLACE (old_number AS gender_dum)
    FROM ({USER_TABLE_SQL.format(log=f"({ALL_EVENTS_SQL})")}) JOIN old_numbers USING (user_id)
    WHERE label = 0),
cells AS (
    SELECT trained, unnest({list(FEATURES)}) AS feature,
           unnest([{", ".join(FEATURES)}]::DOUBLE[]) AS value
    FROM users WHERE (SELECT count(DISTINCT trained) FROM users) = 2),
cuts AS (
    SELECT feature, list_sort(list_distinct(
               [sorted[ceil(k * len(sorted) / 10)::INT] FOR k IN range(1, 10)])) AS cuts
    FROM (SELECT feature, list(value ORDER BY value) AS sorted
          FROM cells WHERE trained GROUP BY 1)),
bins AS (
    SELECT feature, bin::INT AS bin, cuts[bin + 1] AS upper_cut,
           count(*) FILTER (own = bin AND trained) AS n_train,
           count(*) FILTER (own = bin AND NOT trained) AS n_current
    FROM (SELECT *, len([cut FOR cut IN cuts IF cut < value]) AS own,
                 unnest(range(len(cuts) + 1)) AS bin FROM cells JOIN cuts USING (feature))
    GROUP BY ALL),
shares AS (
    SELECT *, (n_train + 0.5) / sum(n_train + 0.5) OVER (PARTITION BY feature) AS t,
           (n_current + 0.5) / sum(n_current + 0.5) OVER (PARTITION BY feature) AS c FROM bins)
SELECT * EXCLUDE (t, c), sum((c - t) * ln(c / t)) OVER (PARTITION BY feature) AS psi FROM shares
"""


def upsert_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert scores in two batches, in arrival order, and return the latest per user and model."""
    scores_df = read_table(spark, data_dir, RISK_SCORES)
    output_dir = new_work_folder(spark, "latest-scores")
    is_first_batch = col("score_id") <= (scores_df.agg(avg("score_id")).first()[0] or 0)
    scoring.upsert_scores(scores_df.where(is_first_batch), output_dir)
    return scoring.upsert_scores(scores_df.where(~is_first_batch), output_dir).read(
        "scores"
    )


LATEST_SCORES_SQL = """
SELECT DISTINCT ON (model_name, user_id) model_name, user_id, score_id, scored_ms, probability
FROM risk_scores WHERE user_id <> '' AND probability BETWEEN 0 AND 1 AND NOT isnan(probability)
ORDER BY model_name, user_id, scored_ms DESC NULLS LAST, score_id DESC
"""
