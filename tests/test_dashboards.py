"""Dashboard pages over a few made-up requests whose figures are worked out by hand."""

import os
from datetime import date

import pytest
from citydesk.operators import marts, reports
from citydesk.plans import dashboards
from citydesk.plans.common import staged
from helpers import assert_same, duck, spark_rows
from rows import frame, request

FEB_1, FEB_2, FEB_20 = date(2026, 2, 1), date(2026, 2, 2), date(2026, 2, 20)
NOISE = {"agency": "A", "agency_name": "Agency A", "complaint_type": "Noise", "latitude": "40.7", "longitude": "-73.9"}
WATER = {**NOISE, "agency": "B", "agency_name": "Agency B", "complaint_type": "Water"}

# Closed after 1 day, 3 days (late), never, 2 days and half a day.
REQUESTS = [
    request(unique_key="1", created_date="2026-02-01T00:00:00", closed_date="2026-02-02T00:00:00",
            borough="EASTBANK", council_district="1", **NOISE),
    request(unique_key="2", created_date="2026-02-01T05:00:00", closed_date="2026-02-04T05:00:00",
            due_date="2026-02-02T00:00:00", borough="EASTBANK", council_district="1", **NOISE),
    request(unique_key="3", created_date="2026-02-01T07:00:00", borough="EASTBANK", council_district="2", **WATER),
    request(unique_key="4", created_date="2026-02-02T00:00:00", closed_date="2026-02-04T00:00:00",
            borough="NORTHGATE", council_district="1", **WATER),
    request(unique_key="5", created_date="2026-02-20T00:00:00", closed_date="2026-02-20T12:00:00",
            borough="HARBOUR", council_district="2", **NOISE),
]

EXPECTED = {
    "citywide_kpis": [(5, 4, 1, 3.5 / 3, 5.5 / 3, 2.6667 / 3, 0.8)],
    "daily_trend": [(FEB_1, 3), (FEB_2, 1), (FEB_20, 1)],
    "borough_comparison": [("EASTBANK", 3, 1.0), ("HARBOUR", 1, 0.5), ("NORTHGATE", 1, 2.0)],
    "borough_daily_trend": [
        (FEB_1, "EASTBANK", 3, 1.0, 3.0, 0.6667, 0.5),
        (FEB_2, "NORTHGATE", 1, 2.0, 2.0, 1.0, 0.0),
        (FEB_20, "HARBOUR", 1, 0.5, 0.5, 1.0, 0.0),
    ],
    "borough_date_matrix": [(FEB_1, 0, 3, 0, 0, 0, 0, 0), (FEB_2, 1, 0, 0, 0, 0, 0, 0), (FEB_20, 0, 0, 0, 0, 0, 0, 1)],
    "rank_complaint_types": [(1, "Noise", 3, 1.0, 0), (2, "Water", 2, 2.0, 1)],
    "complaint_type_detail": [("Noise", 3, 3, 0, 0.6, 1.0, 3.0), ("Water", 2, 1, 1, 0.4, 2.0, 2.0)],
    "rank_agencies": [(1, "B", "Agency B", 2, 2.0, 2.0, 0.5), (2, "A", "Agency A", 3, 1.0, 3.0, 1.0)],
    "agency_detail": [
        ("A", "Agency A", 3, 3, 0, 1, 0.6, 1, 1.0, 3.0, 1.0, 0.3333),
        ("B", "Agency B", 2, 1, 1, 0, 0.4, 1, 2.0, 2.0, 0.5, 0.0),
    ],
    "drill_down_council_district": [
        (FEB_1, "1", 2, 2, 0, 1, 2), (FEB_1, "2", 1, 0, 1, 0, 1), (FEB_2, "1", 1, 1, 0, 0, 1), (FEB_20, "2", 1, 1, 0, 0, 1),
    ],
    "slice_geography_mart": [
        (FEB_1, "EASTBANK", "1", "UNKNOWN", "A", "Agency A", "Noise", 2, 2, 0, 1, 2, 2.0, 1.0, 3.0, 1.0, 0.5),
        (FEB_1, "EASTBANK", "2", "UNKNOWN", "B", "Agency B", "Water", 1, 0, 1, 0, 1, None, None, None, 0.0, None),
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("requests")
    frame(spark, REQUESTS).write.parquet(str(path / "request_extract.parquet"))
    return str(path)


@pytest.mark.parametrize("name", EXPECTED)
def test_figures(spark, folder, name):
    want = [tuple(x.isoformat() if isinstance(x, date) else round(x, 9) if isinstance(x, float) else x for x in row) for row in EXPECTED[name]]
    assert spark_rows(getattr(dashboards, name)(spark, folder)) == sorted(want, key=repr)


def test_pages_read_stored_days_only(spark, folder):
    page = dashboards.slice_geography_mart(spark, folder)
    assert not any("request_extract" in file for file in page.inputFiles())
    days = {part for file in dashboards.published_mart(spark, folder, "daily_geography_complaint_summary").inputFiles() for part in file.split("/") if "created_date=" in part}
    assert len(days) == 3
    plan = page._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(created_date" in plan


def test_mart_follows_its_raw_files(spark, tmp_path):
    folder = str(tmp_path)
    table = os.path.join(folder, "request_extract.parquet")
    frame(spark, REQUESTS).write.parquet(table)
    first = dashboards.published_mart(spark, folder, "daily_borough_summary", folder)
    again = dashboards.published_mart(spark, folder, "daily_borough_summary", folder)
    assert first.inputFiles() == again.inputFiles()
    frame(spark, REQUESTS[:1]).write.mode("append").parquet(table)
    grown = dashboards.published_mart(spark, folder, "daily_borough_summary", folder)
    assert grown.agg({"request_count": "sum"}).first()[0] == 6
    assert first.agg({"request_count": "sum"}).first()[0] == 5


def test_refresh_gives_every_figure_of_the_pages(spark, folder):
    got = spark_rows(dashboards.refresh_dashboard(spark, folder))
    want = []
    for page, visuals in reports.PAGES.items():
        for visual, _, _ in visuals:
            for row in getattr(dashboards, visual)(spark, folder).collect():
                own = row.asDict()
                labels = [own.pop(c, None) for c in reports.FIGURE_LABELS]
                labels[0] = labels[0] and labels[0].isoformat()
                want += [(page, visual, *labels, c, None if v is None else round(float(v), 9)) for c, v in own.items()]
    assert got == sorted(want, key=repr)
    assert spark_rows(dashboards.refresh_dashboard(spark, folder)) == got
    assert spark.newSession().table("marts.daily_borough_summary").count() == 3


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_slicer_cube(spark, data_root, name):
    source = os.path.join(data_root, name)
    assert_same(dashboards.dashboard_slicer_cube(spark, source), duck(source), marts.SLICER_CUBE_SQL)


def test_slicer_cube_of_no_requests(spark, tmp_path):
    frame(spark, []).write.parquet(str(tmp_path / "request_extract.parquet"))
    assert dashboards.dashboard_slicer_cube(spark, str(tmp_path)).count() == 0
    assert dashboards.daily_trend(spark, str(tmp_path)).count() == 0


def test_shares_read_the_requests_once(spark, folder):
    for build in (marts.complaint_type_summary, marts.agency_performance):
        plan = build(staged(spark, folder))._jdf.queryExecution().executedPlan().toString()
        assert plan.count("FileScan") == 1
