"""Cluster a geographically dispersed fleet into regions, each with its own map center."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.functions.geo import has_valid_location
from dewline.runtime import materialize

Center = tuple[float, float]

_POSITIONS_PER_TASK = 100_000
_CONVERGENCE_TOLERANCE = 0.005
_MAX_REFINEMENT_ITERATIONS = 200


def map_clusters(sensors: DataFrame, k: int = 8, seed: int = 0) -> DataFrame:
    """Return the k-means ``cluster_no`` and centroid for every sensor with a valid location.

    There are ``k`` non-empty regions, unless there are fewer distinct positions. Distances are
    Euclidean in degrees of latitude and longitude.
    """
    located = sensors.filter(has_valid_location())
    positions = materialize(located.groupBy("latitude", "longitude").count())
    n_positions = positions.count()
    if n_positions <= k:
        centers = centroids = sorted(
            (row.latitude, row.longitude) for row in positions.take(k)
        )
    else:
        centers, centroids = _refine_centers(
            positions, _fit_centers(positions, n_positions, k, seed), k
        )

    centroid = F.get(
        F.lit(list(map(list, centroids))).cast("array<array<double>>"), F.col("region")
    )
    region = _nearest_center(centers)["region"] if centers else F.lit(0)
    return located.withColumn("region", region).select(
        "id",
        (F.col("region") + 1).alias("cluster_no"),
        centroid[0].alias("center_latitude"),
        centroid[1].alias("center_longitude"),
    )


def _fit_centers(
    positions: DataFrame, n_positions: int, k: int, seed: int
) -> list[Center]:
    # Seeded initialization depends on partition layout, so repartition and sort for determinism.
    vectors = (
        positions.repartition(
            math.ceil(n_positions / _POSITIONS_PER_TASK), "latitude", "longitude"
        )
        .sortWithinPartitions("latitude", "longitude")
        .withColumn("features", array_to_vector(F.array("latitude", "longitude")))
    )
    model = KMeans(k=k, seed=seed, weightCol="count").fit(vectors)
    return sorted((float(lat), float(lon)) for lat, lon in model.clusterCenters())


def _nearest_center(centers: list[Center]) -> Column:
    def build_candidate(region: int, center: Center) -> Column:
        distance = F.hypot(
            F.col("latitude") - center[0], F.col("longitude") - center[1]
        )
        return F.struct(distance.alias("distance"), F.lit(region).alias("region"))

    return F.array_min(
        F.array(*(build_candidate(*pair) for pair in enumerate(centers)))
    )


def _refine_centers(
    positions: DataFrame, centers: list[Center], k: int
) -> tuple[list[Center], list[Center]]:
    """Return converged centers for ``k`` non-empty regions, along with the regions' centroids.

    MLlib may stop early or leave a cluster empty. Further iterations reseed an empty cluster with
    the position furthest from its center, until the fraction of sensors that would be reassigned is
    within tolerance.
    """
    count = F.col("count")
    for _ in range(_MAX_REFINEMENT_ITERATIONS):
        assigned = positions.withColumn("own", _nearest_center(centers))
        regions = assigned.groupBy("own.region").agg(
            (F.sum(F.col("latitude") * count) / F.sum(count)).alias("latitude"),
            (F.sum(F.col("longitude") * count) / F.sum(count)).alias("longitude"),
            F.max(F.struct("own.distance", "latitude", "longitude")).alias("furthest"),
        )
        region_rows = sorted(regions.take(k))
        centroids = [(region.latitude, region.longitude) for region in region_rows]
        if len(region_rows) < k:
            furthest = max(region.furthest for region in region_rows)
            centers = [
                *(centers[row.region] for row in region_rows),
                tuple(furthest)[1:],
            ]
            continue
        is_reassigned = _nearest_center(centroids)["region"] != F.col("own.region")
        (reassigned_fraction,) = assigned.agg(
            F.sum(count * is_reassigned.cast("int")) / F.sum(count)
        ).first()
        if reassigned_fraction <= _CONVERGENCE_TOLERANCE:
            return centers, centroids
        centers = centroids
    raise RuntimeError(
        f"the regions didn't settle within {_MAX_REFINEMENT_ITERATIONS} steps"
    )
