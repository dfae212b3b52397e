"""Activity-log and churn analytics on Apache Spark. Paths may be URIs of any Hadoop file system."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ebbtide import queries
from ebbtide.models.backtest import backtest_weekly
from ebbtide.models.classifiers import CLASSIFIERS
from ebbtide.models.validation import WIDE_GRIDS, Grid
from ebbtide.operators.evaluation import METRICS, named_metrics, require_known_metrics
from ebbtide.operators.journeys import account_histories, user_timeline
from ebbtide.plans import preparation, scoring
from ebbtide.plans.event_store import EventStore
from ebbtide.plans.study import assess_classifier, run_forest, run_study
from ebbtide.plans.user_store import UserStore
from ebbtide.schema import DELIVERY_SCHEMA, LOG_SCHEMA
from ebbtide.sources.json_lines import stream_lines
from ebbtide.sources.tables import stream_parquet
from ebbtide.streaming import ingest, monitoring, users

ROWS_SHOWN = 50
_CHOICES = {"classifier": list(CLASSIFIERS)}


def study(spark: SparkSession, source: str, output: str) -> None:
    """Run the full churn study on JSON Lines files and report the best classifier."""
    _show(run_study(spark, source, output).read("models"))


def forest(spark: SparkSession, source: str, output: str) -> None:
    """Validate and test only the random forest on JSON Lines files."""
    _show(run_forest(spark, source, output).read("confusion"))


def load(spark: SparkSession, source: str, output: str) -> None:
    """Parse JSON Lines files into a typed log and a quarantine table."""
    _show(preparation.load_export(spark, source, output).read("line_counts"))


def profile(spark: SparkSession, source: str, output: str, fields: str = "") -> None:
    """Load and profile all keys of JSON Lines files, or --fields such as '{"ts": "bigint"}'."""
    run = preparation.load_and_profile(
        spark, source, output, json.loads(fields or "null")
    )
    _show(run.read("profile"))


def user_table(spark: SparkSession, source: str, output: str) -> None:
    """Build the user table from JSON Lines files."""
    _show(preparation.export_to_user_table(spark, source, output).read("users"))


def clean(spark: SparkSession, log: str, output: str) -> None:
    """Write a Parquet log with anonymous rows removed, and audit it before and after."""
    _show(preparation.clean_log(spark.read.parquet(log), output).read("audit"))


def repair(spark: SparkSession, log: str, output: str, minutes: float = 30.0) -> None:
    """Fill in missing user ids where the session has exactly one user within --minutes."""
    run = preparation.repair_log(
        spark.read.parquet(log), output, round(minutes * 60_000)
    )
    _show(run.read("matches").groupBy("outcome").count())


def timeline(spark: SparkSession, log: str, user_id: str, first: int = 10) -> None:
    """Show a user's earliest events; --first sets how many."""
    user_timeline(spark.read.parquet(log), user_id, first).show(first, truncate=40)


def accounts(spark: SparkSession, log: str, ids: str, output: str = "") -> None:
    """Show account histories for comma-separated ids, or write them in full to --output."""
    _write_or_show(account_histories(spark.read.parquet(log), ids.split(",")), output)


def validate(spark: SparkSession, log: str, output: str) -> None:
    """Split a Parquet log into valid and quarantined events."""
    _show(preparation.validate_log(spark.read.parquet(log), output).read("rule_counts"))


def sample(spark: SparkSession, log: str, output: str, fraction: float = 0.1) -> None:
    """Sample a fraction of users and write their full histories."""
    _show(preparation.sample_log(spark.read.parquet(log), output, fraction).read("log"))


def assess(
    spark: SparkSession,
    log: str,
    output: str,
    classifier: str = "random_forest",
    label: str = "",
    metrics: str = "weighted_f1",
) -> None:
    """Validate and test a classifier on comma-separated --metrics; --label sets the target page."""
    require_known_metrics(metrics.split(","))
    run = assess_classifier(
        spark.read.parquet(log), CLASSIFIERS[classifier](), output, label
    )
    _show(named_metrics(run.read("predictions"), metrics.split(",")))


def backtest(
    spark: SparkSession, log: str, first: str, last: str, output: str = ""
) -> None:
    """Retrain and forecast for each week from the first to the last Monday, given as ISO dates."""
    week_range = map(date.fromisoformat, (first, last))
    _write_or_show(backtest_weekly(spark.read.parquet(log), *week_range), output)


def train(
    spark: SparkSession, log: str, model: str, classifier: str = "random_forest"
) -> None:
    """Train a classifier on a Parquet log and save it."""
    print(
        scoring.train_scorer(
            spark.read.parquet(log), model, CLASSIFIERS[classifier]()
        ).folder
    )


def tune(spark: SparkSession, log: str, model: str, grids: str = "") -> None:
    """Search --grids, e.g. '{"random_forest": {"max_depth": [5, 8]}}', and save the best model."""
    grid_config = json.loads(grids or "{}")
    custom_grids = [
        Grid(name, CLASSIFIERS[name], grid_config[name]) for name in grid_config
    ]
    run = scoring.tune_scorer(
        spark.read.parquet(log), model, custom_grids or WIDE_GRIDS
    )
    _show(run.read("candidates"))


def evaluate(
    spark: SparkSession,
    model: str,
    source: str,
    output: str,
    metrics: str = ",".join(METRICS),
) -> None:
    """Evaluate a saved model on JSON Lines files using comma-separated --metrics."""
    run = scoring.evaluate_on_export(spark, model, source, output, metrics.split(","))
    _show(run.read("metrics"))


def score(spark: SparkSession, log: str, model: str, output: str) -> None:
    """Write churn risk scores from a saved model for every user who has not cancelled."""
    _show(
        scoring.score_remaining_users(spark.read.parquet(log), model, output).read(
            "scores"
        )
    )


def explain(
    spark: SparkSession, history: str, log: str, model: str, output: str = ""
) -> None:
    """Attribute each retained user's risk to features; history is the model's training log."""
    logs = map(spark.read.parquet, (history, log))
    _write_or_show(scoring.explain_remaining_users(*logs, model), output)


def drift(spark: SparkSession, history: str, log: str, output: str = "") -> None:
    """Measure feature drift between the training users in history and the retained users in log."""
    _write_or_show(
        scoring.measure_drift(*map(spark.read.parquet, (history, log))), output
    )


def calibrate(spark: SparkSession, scores: str, log: str, output: str) -> None:
    """Fit and save a mapping from each model's scores to churn probabilities."""
    run = scoring.calibrate_models(*map(spark.read.parquet, (scores, log)), output)
    _show(run.read("mapping"))


def apply_calibration(
    spark: SparkSession, scores: str, calibration: str, output: str = ""
) -> None:
    """Convert new scores to probabilities using a saved calibration."""
    _write_or_show(
        scoring.calibrated_scores(spark.read.parquet(scores), calibration), output
    )


def upsert_scores(spark: SparkSession, scores: str, output: str) -> None:
    """Upsert a batch of scores into the current risk table."""
    _show(scoring.upsert_scores(spark.read.parquet(scores), output).read("scores"))


def merge_events(
    spark: SparkSession, deliveries: str, store: str, history: str = ""
) -> None:
    """Merge deliveries into the event store, bootstrapping it from --history if given."""
    event_store = EventStore(spark, store)
    if history:
        event_store.load_history(spark.read.parquet(history))
    event_store.merge(spark.read.parquet(deliveries))


def update_users(
    spark: SparkSession, deliveries: str, store: str, history: str = ""
) -> None:
    """Apply deliveries to the user store; --history bootstraps a new store."""
    user_store = UserStore(spark, store)
    if history:
        user_store.load_history(spark.read.parquet(history))
    user_store.apply(spark.read.parquet(deliveries))


def stream_ingest(
    spark: SparkSession, source: str, output: str, interval: str = ""
) -> None:
    """Ingest JSON Lines files into a clean log as they arrive."""
    ingest.start_ingest(
        stream_lines(spark, source), output, interval
    ).awaitTermination()


def stream_users(
    spark: SparkSession, log: str, output: str, interval: str = ""
) -> None:
    """Update user features as Parquet files arrive."""
    events = stream_parquet(spark, log, LOG_SCHEMA)
    users.start_user_features(events, output, interval).awaitTermination()


def stream_hours(
    spark: SparkSession, log: str, output: str, interval: str = ""
) -> None:
    """Update hourly activity as Parquet files arrive."""
    events = stream_parquet(spark, log, LOG_SCHEMA)
    monitoring.start_hourly_activity(events, output, interval).awaitTermination()


def stream_errors(
    spark: SparkSession, log: str, output: str, interval: str = ""
) -> None:
    """Link cancellations to preceding errors as Parquet files arrive."""
    events = stream_parquet(spark, log, LOG_SCHEMA)
    monitoring.start_error_links(events, output, interval).awaitTermination()


def stream_scores(
    spark: SparkSession,
    history: str,
    deliveries: str,
    model: str,
    output: str,
    interval: str = "",
) -> None:
    """Rescore users with a saved model as deliveries arrive."""
    old = spark.read.parquet(history)
    new = stream_parquet(spark, deliveries, DELIVERY_SCHEMA)
    users.start_user_scores(old, new, model, output, interval).awaitTermination()


def query(spark: SparkSession, name: str, data_dir: str, output: str = "") -> None:
    """Run a query (see `list`) and show the result, or write it to a new --output directory."""
    _write_or_show(discover_queries()[name](spark, data_dir), output)


COMMANDS = (
    study,
    forest,
    load,
    profile,
    user_table,
    clean,
    repair,
    timeline,
    accounts,
    validate,
    sample,
    assess,
    backtest,
    train,
    tune,
    evaluate,
    score,
    explain,
    drift,
    calibrate,
    apply_calibration,
    upsert_scores,
    merge_events,
    update_users,
    stream_ingest,
    stream_users,
    stream_hours,
    stream_errors,
    stream_scores,
    query,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in ``ebbtide.queries``, keyed by name."""
    queries_by_name = {}
    for entry in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        module = importlib.import_module(entry.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == entry.name and not name.startswith("_"):
                queries_by_name[name] = function
    return queries_by_name


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in a SparkSession configured by the environment (e.g. spark-submit)."""
    parser = _build_parser()
    args = vars(parser.parse_args(argv))
    command = args.pop("command")
    if command is None:
        for name, function in discover_queries().items():
            print(f"{name:30}{inspect.getdoc(function)}")
        return
    if command is query and args["name"] not in discover_queries():
        parser.error(f"there is no query {args['name']!r}; see `list`")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ebbtide").setLevel(logging.INFO)
    command(SparkSession.builder.appName("ebbtide").getOrCreate(), **args)


def _build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function; parameters with defaults become options."""
    parser = argparse.ArgumentParser(prog="ebbtide", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name)
            else:
                subparser.add_argument(
                    f"--{parameter.name}",
                    type=parameter.annotation,
                    default=parameter.default,
                    choices=_CHOICES.get(parameter.name),
                )
    subparsers.add_parser("list", help="Name all queries.").set_defaults(command=None)
    return parser


def _write_or_show(df: DataFrame, output: str) -> None:
    if output:
        df.write.parquet(output)
    else:
        _show(df)


def _show(df: DataFrame) -> None:
    df.show(ROWS_SHOWN, truncate=40)
