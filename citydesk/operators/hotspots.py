"""Geographic hotspots of valid request locations (k-means).

Spark ML's k-means runs Lloyd iterations as distributed aggregations (each
task sums its points per centre), seeded with k-means||, so the points are
never gathered. Coordinates are scaled to kilometres so that a degree of
longitude and of latitude weigh what they measure on the ground.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citydesk.operators.staging import filter_dated

KM_PER_DEGREE_LAT = 111.32
# Reference latitude for the east-west scale of a degree of longitude.
REFERENCE_LATITUDE = 40.7


def _km_per_degree_lon() -> float:
    return KM_PER_DEGREE_LAT * math.cos(math.radians(REFERENCE_LATITUDE))


def hotspot_points(stg: DataFrame) -> DataFrame:
    """Dated requests with valid coordinates, as kilometre-scaled feature vectors."""
    rows = filter_dated(stg).where(F.col("has_valid_coordinates"))
    return rows.select(
        "unique_key",
        "latitude",
        "longitude",
        "complaint_type",
        "is_closed",
        array_to_vector(
            F.array(F.col("latitude") * F.lit(KM_PER_DEGREE_LAT), F.col("longitude") * F.lit(_km_per_degree_lon()))
        ).alias("features"),
    )


def fit_hotspots(points: DataFrame, k: int = 20, seed: int = 7):
    return KMeans(k=k, seed=seed, maxIter=30, featuresCol="features", predictionCol="hotspot_id").fit(points)


def hotspot_clusters(stg: DataFrame, k: int = 20, seed: int = 7) -> DataFrame:
    """One row per hotspot: centre, requests, open requests and mean distance to the centre (km)."""
    points = hotspot_points(stg)
    model = fit_hotspots(points, k, seed)
    assigned = model.transform(points)
    centres = assigned.sparkSession.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())],
        "hotspot_id int, cx double, cy double",
    )
    xy = vector_to_array("features")
    with_dist = assigned.join(F.broadcast(centres), "hotspot_id").withColumn(
        "_km", F.sqrt((xy[0] - F.col("cx")) ** 2 + (xy[1] - F.col("cy")) ** 2)
    )
    return with_dist.groupBy("hotspot_id", "cx", "cy").agg(
        F.count(F.lit(1)).alias("request_count"),
        F.count_if(~F.col("is_closed")).alias("open_request_count"),
        F.avg("_km").alias("mean_distance_km"),
    ).select(
        F.col("hotspot_id").cast("long"),
        (F.col("cx") / F.lit(KM_PER_DEGREE_LAT)).alias("center_latitude"),
        (F.col("cy") / F.lit(_km_per_degree_lon())).alias("center_longitude"),
        "request_count",
        "open_request_count",
        "mean_distance_km",
    )
