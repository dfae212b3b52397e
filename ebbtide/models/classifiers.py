"""Preconfigured classifiers for the churn study. Any other Spark ML classifier also works."""

from pyspark.ml.classification import (
    Classifier,
    GBTClassifier,
    LogisticRegression,
    NaiveBayes,
)
from pyspark.ml.regression import RandomForestRegressor

from ebbtide.operators.sampling import SEED


def logistic(l2_penalty: float = 0.0) -> LogisticRegression:
    """Create a logistic regression with an intercept, limited to 10 iterations."""
    return LogisticRegression(maxIter=10, regParam=l2_penalty, family="binomial")


def random_forest(
    max_bins: int = 32, max_depth: int = 5, seed: int = SEED
) -> RandomForestRegressor:
    """Create a random forest of 50 bootstrapped trees whose leaves predict the positive rate.

    Spark's forest classifier merges leaves that predict the same class, so if no leaf has a churn
    majority, all users get the same probability. A regressor on the 0/1 label keeps those leaves
    and makes the same splits, because the variance of a binary label is half its Gini impurity.
    """
    return RandomForestRegressor(
        predictionCol="probability",
        numTrees=50,
        maxDepth=max_depth,
        maxBins=max_bins,
        featureSubsetStrategy="sqrt",
        seed=seed,
    )


def boosted_trees(seed: int = SEED) -> GBTClassifier:
    """Create a gradient-boosted classifier with 20 trees of depth 5 and logistic loss."""
    return GBTClassifier(maxIter=20, maxDepth=5, maxBins=32, stepSize=0.1, seed=seed)


def naive_bayes() -> NaiveBayes:
    """Create a Gaussian naive Bayes classifier, as unseen data can scale to negative values."""
    return NaiveBayes(modelType="gaussian", smoothing=0.0)


CLASSIFIERS = {
    "logistic": logistic,
    "random_forest": random_forest,
    "boosted_trees": boosted_trees,
    "naive_bayes": naive_bayes,
}


def study_classifiers() -> dict[str, Classifier]:
    """Return the three classifiers compared by default, keyed by name."""
    return {
        name: CLASSIFIERS[name]()
        for name in ("logistic", "random_forest", "boosted_trees")
    }
