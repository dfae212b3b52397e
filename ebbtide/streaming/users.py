"""Streaming jobs that update user features and churn scores as events arrive.

State consists of one fixed-size aggregate per user and one or two separately keyed markers per
session, so state rows stay small even for an account with millions of sessions. The feature stream
uses Spark's state store. The scoring stream uses ledgers because it bootstraps from the full
historical log, which is too large to load into a state store at once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ebbtide.models.fitting import predict
from ebbtide.models.scorer import ChurnScorer
from ebbtide.operators.cleaning import drop_anonymous
from ebbtide.operators.features import fill_undefined, with_features
from ebbtide.operators.skew import prefilter_by_key_hash
from ebbtide.operators.tallies import (
    accumulate_user_aggregates,
    merge_aggregates,
    build_event_aggregates,
    extract_session_markers,
    with_behaviour_features,
)
from ebbtide.plans.user_store import write_session_aggregates
from ebbtide.schema import FEATURES, PAGES, Pages
from ebbtide.sources.ledger import Ledger
from ebbtide.sources.storage import Output, Run, materialize_as_parquet
from ebbtide.sources.tables import create_small_dataframe
from ebbtide.streaming.change_table import ChangeTable
from ebbtide.streaming.runtime import (
    publish_changes,
    publish_with_state,
    deduplicate_arrow_batches,
)


def start_user_features(
    log: DataFrame, output: str, interval: str | None = None, pages: Pages = PAGES
) -> StreamingQuery:
    """Publish the label and features of users updated in each micro-batch.

    Gender is left as a string because its numeric encoding depends on all other users.
    """
    columns = ["gender" if name == "gender_dum" else name for name in FEATURES]
    users = with_behaviour_features(_build_running_aggregates(log, pages)).select(
        "user_id", "label", *columns
    )
    return publish_changes(
        fill_undefined(users), get_live_users_table(log.sparkSession, output), interval
    )


def start_user_scores(
    history: DataFrame,
    deliveries: DataFrame,
    model: str,
    output: str,
    interval: str | None = None,
    pages: Pages = PAGES,
) -> StreamingQuery:
    """Publish an updated churn score for every user in each micro-batch of ``deliveries``.

    ``history`` is the historical log as a static table. On first start it is reduced to persisted
    aggregates and session markers, so scores reflect the full history. It does not trigger scoring.
    ``model`` is an output directory of ``train_scorer``. The current model version is pinned on
    first start; to change the model or the history, restart with a new ``output``.
    """
    spark = history.sparkSession
    scorer = ChurnScorer.load(_get_pinned_model(spark, model, output))
    initial_state = Output(spark, f"{output}/history")
    if initial_state.latest() is None:
        with initial_state.new_run() as run:
            _update_user_aggregates(history, None, run, pages)

    def score_batch(
        batch_df: DataFrame, previous_run: Run | None, run: Run
    ) -> DataFrame:
        aggregates = _update_user_aggregates(
            batch_df, previous_run or initial_state.current(), run, pages
        )
        users = with_features(aggregates, scorer.genders).withColumnRenamed(
            "label", "cancelled"
        )
        users = users.select("user_id", "n_events", "cancelled", *FEATURES)
        return predict(scorer.model, fill_undefined(users))

    return publish_with_state(
        deliveries, get_live_users_table(spark, output), interval, score_batch
    )


def get_live_users_table(spark: SparkSession, output: str) -> ChangeTable:
    """Return the change table written by the feature or scoring stream."""
    return ChangeTable(spark, output, ["user_id"])


def _build_running_aggregates(log: DataFrame, pages: Pages) -> DataFrame:
    events = build_event_aggregates(drop_anonymous(log), pages)
    sessions = deduplicate_arrow_batches(
        events.select("user_id", "session_id", "n_plays")
    )
    return accumulate_user_aggregates(
        extract_session_markers(sessions).dropDuplicates(), events
    )


def _update_user_aggregates(
    log: DataFrame, previous_run: Run | None, run: Run, pages: Pages
) -> DataFrame:
    """Persist per-user aggregate deltas and return updated totals for the affected users."""
    sessions, new_markers = write_session_aggregates(log, previous_run, run, pages)
    deltas = materialize_as_parquet(accumulate_user_aggregates(new_markers, sessions))
    ledger = Ledger.after(previous_run, "tallies", ["user_id"])
    ledger.add(
        run, deltas, condense=lambda aggregates: merge_aggregates(aggregates, "user_id")
    )
    previous_aggregates = prefilter_by_key_hash(
        ledger.read(like=deltas), deltas, "user_id"
    ).join(deltas, "user_id", "left_semi")
    return merge_aggregates(previous_aggregates.unionByName(deltas), "user_id")


def _get_pinned_model(spark: SparkSession, model: str, output: str) -> Run:
    model_pin = Output(spark, f"{output}/model")
    if model_pin.latest() is None:
        model_dir = Output(spark, model).current().folder
        with model_pin.new_run() as run:
            run.write(
                "choice", create_small_dataframe(spark, [(model_dir,)], "folder string")
            )
    return Run(spark, model_pin.current().read("choice").first().folder)
