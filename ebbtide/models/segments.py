"""Segment users by behaviour with k-means on min-max scaled features."""

from collections.abc import Sequence
from math import ceil

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    get,
    lit,
    sqrt,
)

from ebbtide.models.fitting import (
    repartition_for_training,
    fit_scaler,
    with_scaled_features,
)
from ebbtide.operators.sampling import SEED
from ebbtide.schema import FEATURES
from ebbtide.sources.storage import materialize

MAX_MISPLACED_SHARE = 0.01
MAX_ATTEMPTS = 8


def segment_users(
    users: DataFrame, k: int = 4, seed: int = SEED, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Add each user's ``segment`` (0 is the largest) and ``distance`` to its centroid.

    A clustering is accepted if it has no avoidable empty segments and at most 1% of users are
    closer to another centroid. Otherwise k-means is retried with a new seed and tighter tolerance.
    """
    users = repartition_for_training(materialize(users))
    if users.isEmpty():
        return users.withColumns({"segment": lit(0), "distance": lit(0.0)})
    scaled = with_scaled_features(users, fit_scaler(users, features), features)
    scaled_cols = [f"scaled_{name}" for name in features]
    for attempt in range(MAX_ATTEMPTS):
        kmeans = KMeans(
            k=k,
            seed=seed + attempt,
            initSteps=k,
            maxIter=100 * (attempt + 1),
            tol=1e-4 / 100**attempt,
            predictionCol="cluster",
        )
        segmented, n_segments = _segments(
            kmeans.fit(scaled).transform(scaled), scaled_cols
        )
        has_all_segments = (
            n_segments == k
            or n_segments == scaled.select(scaled_cols).distinct().count()
        )
        if has_all_segments and _has_converged(segmented):
            return segmented.select(*users.columns, "segment", "distance")
    raise RuntimeError(
        f"k-means did not settle on {k} segments in {MAX_ATTEMPTS} attempts"
    )


def _segments(
    clustered: DataFrame, scaled_cols: Sequence[str]
) -> tuple[DataFrame, int]:
    """Number the clusters by descending size and compute each user's distance to every centroid."""
    clusters = (
        clustered.groupBy("cluster")
        .agg(
            count("*").alias("n_users"),
            F.min("user_id").alias("first_user"),
            array(*map(avg, scaled_cols)).alias("mean"),
        )
        .collect()
    )
    clusters.sort(key=lambda cluster: (-cluster.n_users, cluster.first_user))

    def distance_to(centroid: Sequence[float]) -> Column:
        return sqrt(
            sum((col(name) - value) ** 2 for name, value in zip(scaled_cols, centroid))
        )

    segment = array_position(lit([c.cluster for c in clusters]), col("cluster")) - 1
    distances = array(*(distance_to(cluster.mean) for cluster in clusters))
    segmented = clustered.withColumns(
        {"segment": segment.cast("int"), "distances": distances}
    )
    return segmented.withColumn("distance", get("distances", "segment")), len(clusters)


def _has_converged(segmented: DataFrame) -> bool:
    is_misplaced = array_min("distances") < col("distance")
    n_users, n_misplaced = segmented.agg(count("*"), count_if(is_misplaced)).first()
    return n_misplaced <= ceil(MAX_MISPLACED_SHARE * n_users)
