"""Cluster series by seasonal shape to find better pooling groups than the stay class."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    broadcast,
    col,
    count,
    lit,
    sqrt,
    zip_with,
)

from demandcast.functions.cells import map_cells
from demandcast.models.challengers import seasonal_shapes
from demandcast.models.training import repartition_deterministically
from demandcast.session import materialise


def cluster_shapes(
    years: DataFrame, keys: Sequence[str], n_clusters: int = 4, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Run k-means on the series that have all twelve months. Returns members and centroids.

    Each member has its ``peak_moy``, a 1-based ``cluster_id`` and its ``distance`` to the centroid.
    Each centroid has ``n_series`` and the mean shape of those series.
    """
    peak_moy = array_position("seasonal_means", array_max("seasonal_means")).cast("int")
    shapes = materialise(
        seasonal_shapes(years, keys).select(*keys, peak_moy.alias("peak_moy"), "shape"),
        "shapes",
    )
    points = shapes.withColumn("features", array_to_vector("shape"))
    if shapes.isEmpty():
        assigned = points.withColumn("prediction", lit(0))
    else:
        k_means = KMeans(
            k=n_clusters, seed=seed, initSteps=n_clusters, maxIter=100, tol=1e-3
        )
        assigned = k_means.fit(repartition_deterministically(points, keys)).transform(
            points
        )
    assigned = assigned.withColumn("cluster_id", col("prediction") + 1)

    centroids = materialise(
        assigned.groupBy("cluster_id").agg(
            count("*").alias("n_series"),
            map_cells("avg({cell})", "shape").alias("centre"),
        ),
        "centres",
    )
    squared_diffs = zip_with(
        "shape", "centre", lambda value, mean: (value - mean) * (value - mean)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast: there are at most ``n_clusters`` centroids.
    members = assigned.join(broadcast(centroids), "cluster_id")
    return (
        members.select(*keys, "peak_moy", "cluster_id", distance.alias("distance")),
        centroids,
    )
