import datetime as dt

import pytest

from citydesk.operators.marts import daily_borough_summary
from citydesk.operators.staging import stage_requests
from rows import EDGE_ROWS, frame, request


@pytest.fixture(params=["UTC", "America/New_York"])
def zone(request, spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", old)


def test_staging_flags_and_durations(spark, zone):
    rows = {r.unique_key: r for r in stage_requests(frame(spark, EDGE_ROWS)).collect()}
    expected = {
        # key: is_closed, has_valid_coordinates, hours to close, is_late
        "1": (True, True, 24, False),
        "2": (True, True, 1, None),
        "3": (True, True, 0, False),
        "4": (True, False, 3, True),
        "5": (False, False, None, None),
        "6": (False, None, None, None),
        "7": (True, False, None, None),
        "8": (True, None, None, True),
        "9": (True, True, None, None),
        "10": (True, False, 1, None),
    }
    for key, (closed, valid, hours, late) in expected.items():
        r = rows[key]
        assert r.is_closed is closed, key
        assert r.has_valid_coordinates is valid, key
        assert r.days_to_close == (None if hours is None else hours / 24), key
        assert r.is_late is late, key
    assert rows["2"].borough == "NORTHGATE" and rows["3"].borough == "NORTHGATE"
    assert rows["6"].borough == "UNSPECIFIED" and rows["7"].borough == ""
    assert rows["8"].borough is None
    assert rows["9"].created_datetime is None
    assert rows["7"].created_datetime == dt.datetime(2026, 1, 1, 15, 0)
    # 02:30 on a daylight-saving day is kept as written, whatever the session zone.
    assert rows["10"].closed_datetime == dt.datetime(2026, 3, 8, 2, 30)


def test_daily_mart_on_edge_rows(spark, zone):
    mart = {(r.created_date, r.borough): r for r in daily_borough_summary(stage_requests(frame(spark, EDGE_ROWS))).collect()}
    north = mart[(dt.date(2026, 1, 1), "NORTHGATE")]
    assert (north.request_count, north.closed_request_count, north.open_request_count) == (5, 4, 1)
    assert (north.late_request_count, north.valid_coordinate_count) == (1, 3)
    # Hours 24, 1, 0, 3: mean 28/96 days, median rank 2 -> 1 hour, p90 rank 4 -> 24 hours.
    assert (north.avg_days_to_close, north.median_days_to_close, north.p90_days_to_close) == (0.29, 0.04, 1.0)
    assert (north.closed_request_share, north.late_closed_request_share) == (0.8, 0.25)
    unspecified = mart[(dt.date(2026, 1, 1), "UNSPECIFIED")]
    assert unspecified.closed_request_share == 0.0 and unspecified.late_closed_request_share is None
    assert unspecified.median_days_to_close is None
    null_borough = mart[(dt.date(2026, 1, 1), None)]
    assert null_borough.late_closed_request_share == 1.0
    dst = mart[(dt.date(2026, 3, 8), "HIGHLANDS")]
    assert dst.median_days_to_close == 0.04
    # The unparseable creation time is dropped by the mart, not by staging.
    assert sum(r.request_count for r in mart.values()) == 9


def test_half_up_rounding_of_exact_ratio(spark):
    # 1 of 8 closed-and-late rows is 0.125: half up to 4 places gives 0.125, to 2 places 0.13.
    from pyspark.sql import functions as F

    from citydesk.functions import ratio_half_up

    row = spark.range(1).select(
        ratio_half_up(F.lit(1), F.lit(8), 2).alias("a"),
        ratio_half_up(F.lit(1), F.lit(200), 2).alias("b"),
        ratio_half_up(F.lit(5), F.lit(0), 2).alias("c"),
    ).first()
    assert (row.a, row.b, row.c) == (0.13, 0.01, None)


def test_parse_rules(spark):
    from pyspark.sql import functions as F

    from citydesk.functions import parse_datetime, parse_double

    texts = ["2026-02-30T10:00:00", "2026-01-01T24:00:00", "2026-01-01T10:00:00Z", "2026-01-01",
             "2026/01/01 10:00:00", "2026-01-01T10:00:00.5", "\t2026-01-01T10:00:00\n"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(parse_datetime("t")).collect()]
    assert got[:5] == [None] * 5
    assert got[5] == dt.datetime(2026, 1, 1, 10, 0, 0, 500000)
    assert got[6] == dt.datetime(2026, 1, 1, 10, 0)
    nums = ["40,71", "-73.9d", "NaN", "1e3", " 40.7", "-.5", ""]
    vals = [r[0] for r in spark.createDataFrame([(t,) for t in nums], "t string").select(parse_double(F.col("t"))).collect()]
    assert vals[0] is None and vals[1] is None and vals[4] is None and vals[6] is None
    assert vals[2] != vals[2]
    assert vals[3] == 1000.0 and vals[5] == -0.5


def test_geography_labels_are_filled(spark):
    from citydesk.operators.marts import daily_geography_complaint_summary

    rows = [
        request(unique_key="a", created_date="2026-01-02T00:00:00", borough=" ", council_district=" ",
                community_board=None, agency="PSD", agency_name="Public Safety ", complaint_type=None),
        request(unique_key="b", created_date="2026-01-02T00:00:00", borough="Unspecified",
                council_district="7", community_board="0 Unspecified", agency=None, complaint_type=" "),
    ]
    mart = daily_geography_complaint_summary(stage_requests(frame(spark, rows))).collect()
    keys = sorted((r.borough, r.council_district, r.community_board, r.agency, r.agency_name, r.complaint_type) for r in mart)
    assert keys == [
        ("UNKNOWN", "UNKNOWN", "UNKNOWN", "PSD", "Public Safety", "UNKNOWN"),
        ("UNSPECIFIED", "7", "0 Unspecified", "UNKNOWN", "UNKNOWN", "UNKNOWN"),
    ]
