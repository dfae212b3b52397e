"""Explain churn with feature importances, logistic coefficients and per-user Shapley values."""

from collections.abc import Mapping, Sequence
from math import comb, exp

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    bit_count,
    col,
    collect_list,
    element_at,
    explode,
    getbit,
    lit,
    posexplode,
    sequence,
    sort_array,
    stddev_samp,
    struct,
    when,
)

from ebbtide.models.fitting import assemble_features, predict
from ebbtide.schema import FEATURES
from ebbtide.sources.storage import materialize
from ebbtide.sources.tables import create_small_dataframe


def feature_importances(
    spark: SparkSession, model: PipelineModel, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return each feature's impurity-based importance in a tree model, and its rank.

    All importances are 0 for a constant fallback model.
    """
    last_stage = model.stages[-1]
    if isinstance(last_stage, VectorAssembler):
        importances = [0.0] * len(features)
    else:
        importances = last_stage.featureImportances.toArray().tolist()
    ranking = sorted(range(len(features)), key=lambda i: -importances[i])
    return create_small_dataframe(
        spark,
        [(features[i], i, importances[i], rank) for rank, i in enumerate(ranking, 1)],
        "feature string, feature_index int, importance double, importance_rank int",
    )


def logistic_coefficients(
    users: DataFrame, l2_penalty: float = 0.1, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the coefficients of a converged L2 logistic regression on standardised features.

    ``odds_ratio`` is the factor by which churn odds change per standard deviation of increase.
    A constant feature gets coefficient 0. The result is empty unless both classes are present.
    """
    users = materialize(users)
    moments = users.agg(avg("label").alias("label"), *map(_moments, features)).first()
    terms = {}
    if moments.label not in (None, 0, 1):
        standardised = users.withColumns(
            {c: _standardised(c, *moments[c]) for c in features}
        )
        model = LogisticRegression(
            featuresCol="raw_features",
            family="binomial",
            regParam=l2_penalty,
            standardization=False,
            maxIter=1000,
            tol=1e-14,
        ).fit(assemble_features(standardised, features))
        terms = {
            "intercept": model.intercept,
            **dict(zip(features, model.coefficients.toArray())),
        }
    return create_small_dataframe(
        users.sparkSession,
        [(term, float(value), exp(value)) for term, value in terms.items()],
        "term string, coefficient double, odds_ratio double",
    )


def explain_risk(
    model: PipelineModel, users: DataFrame, baseline: Mapping[str, float]
) -> DataFrame:
    """Attribute each user's difference from the ``baseline`` probability to the features.

    A feature's ``contribution`` is its exact Shapley value: the effect of replacing the baseline
    value with the user's, averaged over all feature orderings. All 2^n coalitions are scored, so
    this only suits a few features; their scores are partially aggregated before the only shuffle.
    ``reason_rank`` starts at 1 for the largest contribution, with ties broken by feature name.
    """
    features = list(baseline)
    values = array(*features).cast("array<double>").alias("values")
    subsets = sequence(lit(0), lit(2 ** len(features) - 1))
    masked_features = {
        name: when(getbit("subset", lit(i)) == 1, col("values")[i]).otherwise(
            base_value
        )
        for i, (name, base_value) in enumerate(baseline.items())
    }
    coalitions = users.select("user_id", values, explode(subsets).alias("subset"))
    scored = predict(model, coalitions.withColumns(masked_features))
    payoffs = sort_array(collect_list(struct("subset", "probability")))["probability"]
    user_payoffs = scored.groupBy("user_id", "values").agg(payoffs.alias("worth"))

    attributions = (
        struct(
            (-_shapley_value(col("worth"), subsets, i, len(features))).alias("relief"),
            lit(name).alias("feature"),
            col("values")[i].alias("feature_value"),
            lit(float(baseline[name])).alias("baseline_value"),
        )
        for i, name in enumerate(features)
    )
    ranked = posexplode(sort_array(array(*attributions))).alias("place", "reason")
    return user_payoffs.select("user_id", "worth", ranked).select(
        "user_id",
        "reason.feature",
        "reason.feature_value",
        "reason.baseline_value",
        element_at("worth", -1).alias("probability"),
        col("worth")[0].alias("baseline_probability"),
        (-col("reason.relief")).alias("contribution"),
        (col("place") + 1).alias("reason_rank"),
    )


def _shapley_value(
    payoffs: Column, subsets: Column, feature: int, n_features: int
) -> Column:
    """Compute a feature's Shapley value from ``payoffs``, indexed by feature subset bitmask."""
    weights = lit(
        [1 / (n_features * comb(n_features - 1, size)) for size in range(n_features)]
    )
    bit = 1 << feature

    def add_marginal(acc: Column, subset: Column) -> Column:
        return acc + weights[bit_count(subset)] * (
            payoffs[subset + bit] - payoffs[subset]
        )

    return aggregate(
        F.filter(subsets, lambda s: s.bitwiseAND(bit) == 0), lit(0.0), add_marginal
    )


def _moments(feature: str) -> Column:
    """Compute a feature's mean and sample standard deviation (null if the feature is constant)."""
    stddev = when(F.min(feature) < F.max(feature), stddev_samp(feature))
    return struct(avg(feature), stddev).alias(feature)


def _standardised(feature: str, mean: float, stddev: float | None) -> Column:
    return (col(feature) - mean) / stddev if stddev else lit(0.0)
