"""Board maps against a test of every point with every edge of every outline."""

import math
import random
from collections import Counter

from citydesk.operators.board_map import board_request_map, located_requests, place_in_boards
from citydesk.operators.staging import stage_requests
from rows import frame, request

SCHEMA = "community_board string, borough string, boundary array<struct<longitude: double, latitude: double>>"


def _star(x, y, size, corners, chooser):
    """An irregular outline that is not convex."""
    turns = [(i * 2 * math.pi / corners, size * chooser.uniform(0.2, 1)) for i in range(corners)]
    return [(x + r * math.cos(a), y + r * math.sin(a)) for a, r in turns]


def _holds(outline, x, y):
    inside = False
    for (x1, y1), (x2, y2) in zip(outline, outline[1:] + outline[:1]):
        if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
            inside = not inside
    return inside


def test_points_in_outlines_match_brute_force(spark):
    chooser = random.Random(3)
    outlines = {f"{i:02d} NORTHGATE": _star(chooser.uniform(-74.28, -73.62), chooser.uniform(40.42, 40.98), 0.12, 11, chooser) for i in range(12)}
    # A U whose arms share latitudes, a square on grid lines, and one far larger than the city.
    outlines["20 U"] = [(-74.0, 40.7), (-73.9, 40.7), (-73.9, 40.8), (-73.93, 40.8), (-73.93, 40.73), (-73.97, 40.73), (-73.97, 40.8), (-74.0, 40.8)]
    outlines["21 SQUARE"] = [(-74.2, 40.5), (-74.1, 40.5), (-74.1, 40.6), (-74.2, 40.6)]
    outlines["99 ALL"] = [(-1e6, 40.6), (1e6, 40.6), (1e6, 1e6), (-1e6, 1e6)]
    outlines["00 LINE"] = [(-74.2, 40.5), (-73.7, 40.9)]
    outlines["00 BROKEN"] = [(-74.2, 40.5), (None, 40.5), (-73.7, 40.9), (-74.2, 40.9)]
    boards = spark.createDataFrame([(name, "X", corners) for name, corners in outlines.items()], SCHEMA)
    points = [(i, chooser.uniform(-74.3, -73.6), chooser.uniform(40.4, 41.0)) for i in range(3000)]
    got = {r.id: r.located_board for r in place_in_boards(spark.createDataFrame(points, "id int, longitude double, latitude double"), boards).collect()}
    usable = {name: o for name, o in outlines.items() if name not in ("00 LINE", "00 BROKEN")}
    want = {i: min((name for name, o in usable.items() if _holds(o, x, y)), default=None) for i, x, y in points}
    assert got == want
    assert len(Counter(want.values())) > 10


def test_map_counts(spark):
    boards = spark.createDataFrame(
        [("01 A", "A", [(-74.0, 40.5), (-73.9, 40.5), (-73.9, 40.6), (-74.0, 40.6)]), ("02 A", "A", [(-73.9, 40.5), (-73.8, 40.5), (-73.8, 40.6)])], SCHEMA
    )
    made = {"created_date": "2026-01-01T10:00:00.000", "latitude": "40.55", "ingested_at": "x"}
    rows = [
        request(**made, longitude="-73.95", community_board=" 01 A "),
        request(**made, longitude="-73.95", community_board="02 A", closed_date="2026-01-02T10:00:00.000"),
        request(**made, longitude="-73.95"),
        request(**made, longitude="-73.95", community_board=" 0 Unspecified"),
        request(**made, longitude="-73.95", community_board="\t"),
        request(**made, longitude="-74.2", community_board="01 A"),
        request(**made, longitude="0", community_board="01 A"),
        request(**{**made, "created_date": "bad"}, longitude="-73.95", community_board="01 A"),
    ]
    located = located_requests(stage_requests(frame(spark, rows)), boards)
    got = {r[0]: tuple(r)[1:] for r in board_request_map(located, boards).collect()}
    assert got == {"01 A": (5, 4, 3, 1), "02 A": (0, 0, 0, 0), None: (1, 1, 0, 0)}
