"""Risk zones from k-means clustering of incident coordinates, in degrees.

Spark ML clusters weighted grid cells, whose number is bounded by the map extent, so its many iterations are
cheap. The centroids are then checked and refined against every incident, usually in one or two passes.
"""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from milepost.functions.geo import (
    CELL_COLUMNS,
    POSITION_COLUMNS,
    has_valid_coordinates,
    grid_cell_columns,
)
from milepost.operators.shapes import create_literal_df
from milepost.sources.workspace import ScratchSpace, scratch_space

Position = tuple[float, float]

ZONE_SCHEMA = "centre_no int, centre_lat double, centre_lng double, total_accidents bigint, avg_severity double"
_SEED_CELLS_PER_DEGREE = 8
_MAX_ITERATIONS = 300


def cluster_risk_zones(
    master: DataFrame, zones: int = 20, tolerance: float = 0.05, seed: int = 0
) -> DataFrame:
    """Return ``zones`` centroids, or one per distinct position if fewer, with incident counts and mean severity.

    No cluster is empty, and each centroid lies within ``tolerance`` degrees of its incidents' mean position.
    """
    with scratch_space(master.sparkSession) as scratch:
        points = scratch.table(
            master.filter(has_valid_coordinates()).select(*POSITION_COLUMNS, "severity")
        )
        centroids = _init_centroids(points, zones, tolerance, seed, scratch)
        for _ in range(_MAX_ITERATIONS):
            clusters = _assign_to_centroids(points, centroids) if centroids else []
            new_centroids = _update_centroids(clusters, zones)
            converged = all(
                math.dist(centroids[cluster.centre_no - 1], _get_centroid(cluster))
                < tolerance
                for cluster in clusters
            )
            if converged and len(centroids) == len(clusters) == len(new_centroids):
                rows = [
                    (
                        cluster.centre_no,
                        *centroids[cluster.centre_no - 1],
                        cluster.incidents,
                        cluster.severity,
                    )
                    for cluster in clusters
                ]
                return create_literal_df(master.sparkSession, sorted(rows), ZONE_SCHEMA)
            centroids = sorted(set(new_centroids))
    raise RuntimeError(
        f"the zones did not settle within {tolerance} degrees in {_MAX_ITERATIONS} passes"
    )


def _init_centroids(
    points: DataFrame, zones: int, tolerance: float, seed: int, scratch: ScratchSpace
) -> list[Position]:
    mean_position = array_to_vector(F.array(*map(F.avg, POSITION_COLUMNS))).alias(
        "features"
    )
    grid = points.withColumns(grid_cell_columns(_SEED_CELLS_PER_DEGREE)).groupBy(
        *CELL_COLUMNS
    )
    cells, cell_count = scratch.counted_table(
        grid.agg(mean_position, F.count("*").alias("weight"))
    )
    if cell_count > zones > 1:
        k_means = KMeans(
            k=zones,
            weightCol="weight",
            tol=tolerance / 2,
            maxIter=_MAX_ITERATIONS,
            seed=seed,
        )
        vectors = k_means.fit(cells).clusterCenters()
    else:
        vectors = [cell.features for cell in cells.take(zones)]
    return sorted({(float(lat), float(lng)) for lat, lng in vectors})


def _assign_to_centroids(points: DataFrame, centroids: list[Position]) -> list[Row]:
    """Assign points to the nearest centroid (lowest index on ties) and collect statistics per non-empty cluster."""
    offsets = [
        (f"(start_lat - {lat!r}D)", f"(start_lng - {lng!r}D)") for lat, lng in centroids
    ]
    squared_distances = ", ".join(
        f"{dlat} * {dlat} + {dlng} * {dlng}" for dlat, dlng in offsets
    )
    with_distances = points.selectExpr(
        "*", f"array({squared_distances}) AS squares"
    ).withColumn("square", F.array_min("squares"))
    clusters = with_distances.groupBy(
        F.expr("array_position(squares, square) AS centre_no")
    ).agg(
        F.count("*").alias("incidents"),
        F.avg("severity").alias("severity"),
        F.avg("start_lat").alias("lat"),
        F.avg("start_lng").alias("lng"),
        F.sum("square").alias("scatter"),
        F.expr(
            "min(start_lat) < max(start_lat) OR min(start_lng) < max(start_lng) AS divisible"
        ),
        F.max_by("start_lat", "square").alias("farthest_lat"),
        F.max_by("start_lng", "square").alias("farthest_lng"),
    )
    return clusters.collect()


def _update_centroids(clusters: list[Row], zones: int) -> list[Position]:
    """Move each centroid to its cluster mean. If there are fewer than ``zones``, split the highest-inertia clusters."""
    splittable = sorted(
        (cluster for cluster in clusters if cluster.divisible),
        key=lambda cluster: -cluster.scatter,
    )
    extra_centroids = [
        (cluster.farthest_lat, cluster.farthest_lng)
        for cluster in splittable[: zones - len(clusters)]
    ]
    return [_get_centroid(cluster) for cluster in clusters] + extra_centroids


def _get_centroid(cluster: Row) -> Position:
    return (
        (cluster.lat, cluster.lng)
        if cluster.divisible
        else (cluster.farthest_lat, cluster.farthest_lng)
    )
