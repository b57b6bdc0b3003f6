"""Spark ML k-means with random restarts, since a poor initialization can easily miss a small, distant cluster."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import get, lit

from tallytrace.storage import materialize_as_parquet

_CONVERGENCE_TOLERANCE = 1e-5


def k_means(
    points: DataFrame,
    features: Sequence[str],
    k: int,
    starts: int = 4,
    max_steps: int = 300,
    seed: int = 0,
) -> DataFrame:
    """Add a ``cluster`` column from the lowest-cost model. Clusters are numbered from 0 by descending centroid.

    Raises ``RuntimeError`` if that model did not converge in fewer than ``max_steps`` iterations.
    """
    points = materialize_as_parquet(points)
    if points.isEmpty():
        return points.withColumn("cluster", lit(0))
    vectors = VectorAssembler(inputCols=list(features), outputCol="_vector").transform(
        points
    )
    estimator = KMeans(
        featuresCol="_vector",
        predictionCol="cluster",
        k=k,
        maxIter=max_steps,
        tol=_CONVERGENCE_TOLERANCE,
    )
    models = (estimator.setSeed(seed + run).fit(vectors) for run in range(starts))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter >= max_steps:
        raise RuntimeError(f"k-means has not settled within {max_steps} steps")

    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    cluster_ids = [
        sum(other > centroid for other in set(centroids)) for centroid in centroids
    ]
    return (
        best_model.transform(vectors)
        .withColumn("cluster", get(lit(cluster_ids), "cluster"))
        .drop("_vector")
    )
