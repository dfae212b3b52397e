"""Walk-forward backtesting of churn forecasts with weekly retraining."""

from datetime import date, timedelta
from functools import partial, reduce

from pyspark.ml.classification import Classifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, date_from_unix_date, lit

from ebbtide.concurrency import run_concurrently
from ebbtide.functions.clock import week_start_day
from ebbtide.models.classifiers import random_forest
from ebbtide.models.fitting import repartition_for_training, fit_model, predict
from ebbtide.operators.cleaning import timed_events
from ebbtide.operators.evaluation import roc_auc
from ebbtide.operators.features import weekly_user_snapshots
from ebbtide.schema import PAGES, Pages
from ebbtide.sources.storage import materialize_as_parquet

RECENT_COUNTS = ("n_plays", "n_errors", "n_sessions", "n_active_days")


def backtest_weekly(
    log: DataFrame,
    first_week: date,
    last_week: date,
    classifier: Classifier | None = None,
    pages: Pages = PAGES,
) -> DataFrame:
    """Return, per week, each retained user's next-week churn probability and the week's AUC.

    Weeks are identified by their Mondays. Each gets its own model, by default a random forest,
    trained on the ``n_train`` snapshots of earlier weeks, whose labels are all known by its end.
    """
    if first_week.weekday() or last_week.weekday() or first_week > last_week:
        raise ValueError("the first and the last week must be Mondays, in that order")
    spark, classifier = log.sparkSession, classifier or random_forest()
    snapshots = materialize_as_parquet(_snapshots_before_cancelling(log, pages))

    def forecast_week(week: date) -> DataFrame:
        start = lit(week.isoformat()).cast("date")
        train = repartition_for_training(
            snapshots.where(col("week_start") < start), then_by=["week_start"]
        )
        model = fit_model(train, classifier, RECENT_COUNTS)
        scored = predict(model, snapshots.where(col("week_start") == start))
        n_train = lit(train.count()).cast("long").alias("n_train")
        return scored.select("user_id", "week_start", "label", n_train, "probability")

    day_offsets = range(0, (last_week - first_week).days + 1, 7)
    weekly_dfs = run_concurrently(
        spark,
        [partial(forecast_week, first_week + timedelta(days)) for days in day_offsets],
    )
    forecasts = materialize_as_parquet(reduce(DataFrame.unionByName, weekly_dfs))
    weekly_auc = roc_auc(forecasts, ["week_start"]).selectExpr(
        "week_start", "auc AS week_auc"
    )
    with_auc = forecasts.join(broadcast(weekly_auc), "week_start")
    return with_auc.select(*forecasts.columns, "week_auc")


def _snapshots_before_cancelling(log: DataFrame, pages: Pages) -> DataFrame:
    cancel_week = date_from_unix_date(F.min(week_start_day())).alias("cancelled_in")
    cancellations = (
        timed_events(log).where(pages.is_cancel).groupBy("user_id").agg(cancel_week)
    )
    return (
        weekly_user_snapshots(log, pages=pages)
        .join(cancellations, "user_id", "left")
        .where("cancelled_in IS NULL OR week_start < cancelled_in")
        .select(
            "user_id",
            "week_start",
            *RECENT_COUNTS,
            col("cancels_next_week").alias("label")
        )
    )
