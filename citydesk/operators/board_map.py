"""Placing requests in community boards by their coordinates.

Outlines are indexed by a grid. A cell lists the boards whose outline may reach
into it, each with just those edges that span the cell's latitudes, so a request
is compared with the few edges to its left and right, not with whole outlines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citydesk.functions import is_missing, trim_ws
from citydesk.operators.staging import LAT_MAX, LAT_MIN, LON_MAX, LON_MIN

#: Edge length of a grid cell in degrees.
CELL = 0.01
UNSPECIFIED_BOARD = "0 Unspecified"


def _cell(value: Column) -> Column:
    return F.floor(value / F.lit(CELL)).cast("int")


def _outline_edges(corners: Column) -> Column:
    """Edges as their lower and upper latitude, one corner and the slope; level edges never count."""
    following = F.concat(F.slice(corners, 2, F.size(corners)), F.slice(corners, 1, 1))
    edges = F.zip_with(
        corners,
        following,
        lambda a, b: F.struct(
            F.least(a["latitude"], b["latitude"]).alias("south"),
            F.greatest(a["latitude"], b["latitude"]).alias("north"),
            a["latitude"].alias("latitude"),
            a["longitude"].alias("longitude"),
            F.try_divide(b["longitude"] - a["longitude"], b["latitude"] - a["latitude"]).alias("slope"),
        ),
    )
    return F.filter(edges, lambda e: e["south"] < e["north"])


def outline_index(boundaries: DataFrame) -> DataFrame:
    """Grid cells with the boards that may reach into them, smallest name first.

    Cells lie within the city's coordinate box, so their number has a fixed
    bound. An outline with fewer than three corners or a NULL in it is left out.
    """
    whole = F.forall("boundary", lambda c: c["longitude"].isNotNull() & c["latitude"].isNotNull())
    boards = boundaries.where((F.size("boundary") >= 3) & F.coalesce(whole, F.lit(False))).select(
        "community_board",
        _outline_edges(F.col("boundary")).alias("edges"),
        *[
            F.greatest(F.least(limit(F.col(f"boundary.{name}")), F.lit(high)), F.lit(low)).alias(f"{side}_{name}")
            for name, low, high in (("longitude", LON_MIN, LON_MAX), ("latitude", LAT_MIN, LAT_MAX))
            for side, limit in (("min", F.array_min), ("max", F.array_max))
        ],
    )
    rows = boards.withColumn("cell_y", F.explode(F.sequence(_cell(F.col("min_latitude")), _cell(F.col("max_latitude")))))
    # A little more than the cell, as its limits are rounded.
    south, north = (F.col("cell_y") - 0.001) * CELL, (F.col("cell_y") + 1.001) * CELL
    rows = rows.withColumn("edges", F.filter("edges", lambda e: (e["south"] <= north) & (e["north"] >= south))).where(F.size("edges") > 0)
    cells = rows.withColumn("cell_x", F.explode(F.sequence(_cell(F.col("min_longitude")), _cell(F.col("max_longitude")))))
    return cells.groupBy("cell_x", "cell_y").agg(F.sort_array(F.collect_list(F.struct("community_board", "edges"))).alias("boards"))


def _contains(edges: Column, longitude: Column, latitude: Column) -> Column:
    """Even-odd rule: an odd number of edges lies east of the point, on its latitude."""
    east = F.filter(
        edges,
        lambda e: (e["south"] <= latitude) & (latitude < e["north"]) & (longitude < e["longitude"] + (latitude - e["latitude"]) * e["slope"]),
    )
    return F.size(east) % 2 == 1


def place_in_boards(requests: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Add ``located_board``, the board whose outline holds the request's coordinates (NULL if none does)."""
    placed = requests.withColumns({"cell_x": _cell(F.col("longitude")), "cell_y": _cell(F.col("latitude"))})
    placed = placed.join(outline_index(boundaries), ["cell_x", "cell_y"], "left")
    holding = F.filter("boards", lambda b: _contains(b["edges"], F.col("longitude"), F.col("latitude")))
    return placed.withColumn("located_board", F.get(holding, F.lit(0))["community_board"]).drop("cell_x", "cell_y", "boards")


def located_requests(stg: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Dated staging rows with valid coordinates and the board they lie in."""
    mapped = stg.where(F.col("created_datetime").isNotNull() & F.col("has_valid_coordinates"))
    columns = ["unique_key", "created_datetime", "complaint_type", "community_board", "longitude", "latitude", "is_closed"]
    return place_in_boards(mapped.select(*columns), boundaries)


def board_request_map(located: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Requests per board they lie in: how many, how many open, with a missing stated board, and with another one.

    Every board has a row, and so have the requests outside all boards (NULL).
    """
    stated = trim_ws(F.col("community_board"))
    unstated = is_missing(F.col("community_board")) | F.coalesce(stated == UNSPECIFIED_BOARD, F.lit(False))
    inside = F.col("located_board").isNotNull()
    flags = {
        "request_count": F.lit(True),
        "open_request_count": ~F.col("is_closed"),
        "recovered_count": inside & unstated,
        "disagreeing_count": inside & ~unstated & (stated != F.col("located_board")),
    }
    counts = located.groupBy(F.col("located_board").alias("community_board")).agg(*[F.count_if(flag).alias(name) for name, flag in flags.items()])
    none = [F.lit(0).cast("long").alias(name) for name in flags]
    boards = boundaries.select("community_board", *none)
    outside = boundaries.sparkSession.range(1).select(F.lit(None).cast("string").alias("community_board"), *none)
    return (
        counts.unionByName(boards).unionByName(outside).groupBy("community_board").agg(*[F.sum(name).alias(name) for name in flags])
    )
