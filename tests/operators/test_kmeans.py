import numpy as np
import pytest

from paystrata.operators.kmeans import fit_kmeans
from tests.brute_force import distances_to_centroids
from tests.support import make_df, collect_tuples

SCHEMA = "point array<double>, weight bigint"


def test_recovers_well_separated_clusters_regardless_of_partitioning(spark):
    true_labels = np.repeat(range(4), [1500, 300, 100, 30])
    true_centroids = np.array([[0.5, 0.5], [-0.5, 0.5], [0.5, -0.5], [-0.5, -0.5]])
    vectors = true_centroids[true_labels] + np.random.default_rng(0).normal(
        0, 0.03, (len(true_labels), 2)
    )
    points = make_df(spark, SCHEMA, [(vector, 1) for vector in vectors.tolist()])
    model = fit_kmeans(points, 4)
    assert np.array_equal(model.centres, fit_kmeans(points.repartition(3), 4).centres)

    clusters, distances = map(
        np.array, model.assign(points).select("cluster", "distance").toArrow().columns
    )
    assert len(set(zip(true_labels, clusters, strict=True))) == len(set(clusters)) == 4
    assert distances == pytest.approx(
        distances_to_centroids(vectors, clusters).min(axis=1)
    )


def test_centroids_are_weighted_means(spark):
    points = make_df(spark, SCHEMA, [([0.0], 3), ([1.0], 1), ([9.0], 1)])
    assert sorted(fit_kmeans(points, 2).centres) == [[0.25], [9.0]]


def test_fewer_points_than_clusters(spark):
    points = make_df(spark, SCHEMA, [([0.0], 3), ([1.0], 1)])
    assert sorted(
        collect_tuples(
            fit_kmeans(points, 5).assign(points).select("cluster", "distance")
        )
    ) == [(0, 0.0), (1, 0.0)]
