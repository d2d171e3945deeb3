import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from citydesk.operators import hotspots
from citydesk.operators.staging import stage_requests
from citydesk.sources.tables import read_raw_requests


def test_hotspots_assign_each_point_to_its_nearest_centre(spark, data_root):
    stg = stage_requests(read_raw_requests(spark, f"{data_root}/sf0.001"))
    points = hotspots.hotspot_points(stg)
    model = hotspots.fit_hotspots(points, k=5)
    centres = np.array(model.clusterCenters())
    got = model.transform(points).select(vector_to_array("features").alias("xy"), "hotspot_id").collect()
    for row in got:
        nearest = int(np.argmin(((centres - np.array(row.xy)) ** 2).sum(axis=1)))
        assert row.hotspot_id == nearest
    summary = hotspots.hotspot_clusters(stg, k=5).collect()
    valid = stg.where(F.col("created_datetime").isNotNull() & F.col("has_valid_coordinates")).count()
    assert sum(r.request_count for r in summary) == valid
    assert all(40.4 <= r.center_latitude <= 41.0 and -74.3 <= r.center_longitude <= -73.6 for r in summary)
