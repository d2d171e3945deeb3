import os

import pytest

from citydesk.operators import marts as M
from citydesk.operators.staging import STAGE_REQUESTS_SQL, stage_requests
from citydesk.sources.tables import read_raw_requests
from helpers import assert_same, duck

FOLDERS = ["sf0.001", "odd"]


def _folder(data_root, name):
    path = os.path.join(data_root, name)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), name)
    return path


@pytest.fixture(scope="module", params=FOLDERS)
def ctx(request, spark, data_root):
    folder = _folder(data_root, request.param)
    stg = stage_requests(read_raw_requests(spark, folder))
    return stg, duck(folder)


CASES = [
    (lambda stg: stg, STAGE_REQUESTS_SQL),
    (M.daily_borough_summary, M.DAILY_BOROUGH_SUMMARY_SQL),
    (M.complaint_type_summary, M.COMPLAINT_TYPE_SUMMARY_SQL),
    (M.agency_performance, M.AGENCY_PERFORMANCE_SQL),
    (M.hourly_complaint_summary, M.HOURLY_COMPLAINT_SUMMARY_SQL),
    (M.daily_geography_complaint_summary, M.DAILY_GEOGRAPHY_COMPLAINT_SUMMARY_SQL),
    (M.monthly_borough_summary, M.MONTHLY_BOROUGH_SUMMARY_SQL),
]


@pytest.mark.parametrize("build,sql", CASES, ids=[
    "staging", "daily_borough", "complaint_type", "agency", "hourly", "geography", "monthly"])
def test_mart_matches_reference_sql(ctx, build, sql):
    stg, con = ctx
    assert_same(build(stg), con, sql)


def test_mart_columns(ctx):
    stg, _ = ctx
    assert M.daily_borough_summary(stg).columns == [
        "created_date", "borough", "request_count", "closed_request_count",
        "open_request_count", "late_request_count", "valid_coordinate_count",
        "avg_days_to_close", "median_days_to_close", "p90_days_to_close",
        "closed_request_share", "late_closed_request_share",
    ]
    assert len(M.hourly_complaint_summary(stg).columns) == 16
    assert len(M.daily_geography_complaint_summary(stg).columns) == 17
    assert len(M.agency_performance(stg).columns) == 15
    assert len(M.complaint_type_summary(stg).columns) == 14


def test_summary_with_one_key_holding_a_third_of_rows(spark):
    import numpy as np

    from rows import frame, request

    # Made-up rows: one borough holds a third of all requests.
    rows = []
    for i in range(3000):
        borough = "HOT" if i % 3 == 0 else f"B{i % 50}"
        hours = (i * 7) % 500
        day = 1 + hours // 24
        rows.append(request(unique_key=str(i), created_date="2026-01-01T00:00:00",
                            closed_date=f"2026-01-{day:02d}T{hours % 24:02d}:00:00", borough=borough,
                            latitude="40.7", longitude="-73.9"))
    stg = stage_requests(frame(spark, rows).repartition(16))
    got = {r.borough: r for r in M.daily_borough_summary(stg).collect()}
    hot = sorted(((i * 7) % 500) for i in range(0, 3000, 3))
    n = len(hot)
    assert got["HOT"].request_count == 1000
    assert got["HOT"].median_days_to_close == round(hot[int(np.ceil(0.5 * n)) - 1] / 24 + 1e-12, 2)
    assert got["HOT"].p90_days_to_close == round(hot[int(np.ceil(0.9 * n)) - 1] / 24 + 1e-12, 2)
