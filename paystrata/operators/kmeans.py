"""Spark ML k-means, configured to give deterministic results that depend only on the input points."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, col, lit, sqrt, zip_with

from paystrata.operators.frames import cached, run_concurrently
from paystrata.operators.learning import GIVE_UP_AFTER, require_converged

POINTS_PER_TASK = 100_000


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector("point"))


@dataclass(frozen=True)
class Clustering:
    """A fitted k-means model. Points belong to the nearest centroid, and each centroid is the mean of its points."""

    model: KMeansModel

    @property
    def centres(self) -> list[list[float]]:
        return [centroid.tolist() for centroid in self.model.clusterCenters()]

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the ``cluster`` of each row's ``point`` and its Euclidean ``distance`` to that cluster's centroid."""
        squared_diffs = zip_with(
            "point",
            lit(self.centres)[col("cluster")],
            lambda x, centroid: (x - centroid) ** 2,
        )
        distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
        return self.model.transform(_with_features(df)).select(
            *df.columns, "cluster", distance.alias("distance")
        )


def fit_kmeans(points: DataFrame, k: int, num_runs: int = 8) -> Clustering | None:
    """Cluster distinct ``point`` arrays weighted by ``weight``, or return None if the input is empty.

    A single run often converges to a poor local optimum, so several seeded runs are trained to convergence on all
    points and the lowest-cost model is kept. Partitioning and sorting by value makes seeded sampling deterministic.
    """
    count = points.count()
    if count == 0:
        return None
    partitioned_df = points.repartition(
        1 + count // POINTS_PER_TASK, "point"
    ).sortWithinPartitions("point")
    options = {
        "k": k,
        "weightCol": "weight",
        "predictionCol": "cluster",
        "tol": 1e-12,
        "maxIter": GIVE_UP_AFTER,
    }
    with cached(_with_features(partitioned_df)) as training_df:
        models = run_concurrently(
            lambda seed: KMeans(seed=seed, **options).fit(training_df), range(num_runs)
        )
    # Runs that reach the same optimum differ in the last digits of their cost. Round it so the first run is selected.
    best_model = min(
        models, key=lambda model: float(f"{model.summary.trainingCost + 1e-6:.8g}")
    )
    require_converged(best_model.summary.numIter)
    return Clustering(best_model)
