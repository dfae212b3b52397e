"""Fit models on the user table and predict churn probabilities."""

from collections.abc import Mapping, Sequence
from math import ceil, sqrt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import Classifier
from pyspark.ml.feature import MinMaxScaler, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from ebbtide.operators.evaluation import with_prediction
from ebbtide.operators.sampling import TRAIN_TEST, split_users
from ebbtide.schema import FEATURES
from ebbtide.sources.storage import materialize

TRAINING_PARTITIONS_SETTING = "spark.ebbtide.trainingPartitions"


def prepare_splits(
    users: DataFrame, percents: Mapping[str, int] = TRAIN_TEST
) -> list[DataFrame]:
    """Materialize the user table, so that fitting does not rescan the log, and split it.

    The first split is the training set and is repartitioned for training.
    """
    train, *holdouts = split_users(materialize(users), percents)
    return [repartition_for_training(train), *holdouts]


def repartition_for_training(
    users: DataFrame, then_by: Sequence[str] = ()
) -> DataFrame:
    """Materialize the users, deterministically partitioned and sorted by ``user_id``.

    Spark ML seeds its sampling per partition, so a seed only reproduces a model given the same
    partitioning and row order. Each training pass also sends one summary per partition, so
    partition count and size both grow with the square root of the row count: a billion rows get a
    thousand partitions. ``spark.ebbtide.trainingPartitions`` overrides the count, which also
    changes the samples. ``then_by`` adds secondary sort keys for users with several rows.
    """
    configured = users.sparkSession.conf.get(TRAINING_PARTITIONS_SETTING, None)
    n_partitions = (
        int(configured) if configured else max(1, ceil(sqrt(users.count() / 1000)))
    )
    partitioned = users.repartition(n_partitions, "user_id")
    return materialize(partitioned.sortWithinPartitions("user_id", *then_by))


def assemble_features(
    users: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Add the vector ``raw_features``, holding the features in the given order."""
    return _assembler(features).transform(users)


def fit_scaler(train: DataFrame, features: Sequence[str] = FEATURES) -> PipelineModel:
    """Fit a min-max scaler on ``train`` that adds the ``features`` vector.

    Values outside the training range are not clipped. A constant feature is scaled to 0.5.
    """
    if train.isEmpty():
        return _constant_vector_model("features", [0.5] * len(features))
    return Pipeline(stages=_scaling_stages(features)).fit(train)


def with_scaled_features(
    users: DataFrame, scaler: PipelineModel, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Add the scaler's ``features`` vector, and its elements as ``scaled_<feature>`` columns."""
    scaled = scaler.transform(users).withColumn("elements", vector_to_array("features"))
    elements = (
        col("elements")[i].alias(f"scaled_{name}") for i, name in enumerate(features)
    )
    return scaled.select(*users.columns, "features", *elements)


def fit_model(
    train: DataFrame, classifier: Classifier, features: Sequence[str] = FEATURES
) -> PipelineModel:
    """Fit the scaler and classifier on ``train`` as a single pipeline that predicts ``label``.

    If ``train`` is empty, has a single class or has only constant features, fall back to a
    constant model that predicts the training churn rate, or 0 if there are no rows.
    """
    churn_rate, *has_variance = train.agg(
        avg("label"), *(F.min(name) < F.max(name) for name in features)
    ).first()
    if churn_rate in (None, 0, 1) or not any(has_variance):
        probability = churn_rate or 0.0
        return _constant_vector_model("probability", [1 - probability, probability])
    return Pipeline(stages=[*_scaling_stages(features), classifier.copy()]).fit(train)


def predict(model: PipelineModel, users: DataFrame) -> DataFrame:
    """Add the model's positive-class ``probability`` and its ``prediction``."""
    scored = model.transform(users).select(*users.columns, "probability")
    if isinstance(scored.schema["probability"].dataType, VectorUDT):
        scored = scored.withColumn("probability", vector_to_array("probability")[1])
    return with_prediction(scored)


def _assembler(features: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="raw_features")


def _scaling_stages(features: Sequence[str]) -> list:
    return [
        _assembler(features),
        MinMaxScaler(inputCol="raw_features", outputCol="features"),
    ]


def _constant_vector_model(column: str, values: Sequence[float]) -> PipelineModel:
    """Build a model that adds a constant vector column and can be saved like any other."""
    elements = {f"_{column}_{index}": value for index, value in enumerate(values)}
    literals = ", ".join(
        f"double('{value}') AS {name}" for name, value in elements.items()
    )
    return PipelineModel(
        [
            SQLTransformer(statement=f"SELECT *, {literals} FROM __THIS__"),
            VectorAssembler(inputCols=list(elements), outputCol=column),
        ]
    )
