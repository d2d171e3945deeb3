import os

import pytest

from citydesk.operators import profiling as P
from citydesk.sources.tables import read_raw_requests
from helpers import assert_same, duck


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def ctx(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    return read_raw_requests(spark, folder), duck(folder)


CASES = {
    "load_summary": (P.load_summary, P.LOAD_SUMMARY_SQL),
    "key_uniqueness": (P.key_uniqueness, P.KEY_UNIQUENESS_SQL),
    "date_coverage": (P.date_coverage, P.DATE_COVERAGE_SQL),
    "missingness": (P.missingness_profile, P.MISSINGNESS_PROFILE_SQL),
    "status": (P.status_distribution, P.STATUS_DISTRIBUTION_SQL),
    "borough": (P.borough_distribution, P.BOROUGH_DISTRIBUTION_SQL),
    "top_agencies": (P.top_agencies, P.TOP_AGENCIES_SQL),
    "top_types": (P.top_complaint_types, P.TOP_COMPLAINT_TYPES_SQL),
    "date_logic": (P.date_logic_checks, P.DATE_LOGIC_CHECKS_SQL),
    "closure_time": (P.closure_time_summary, P.CLOSURE_TIME_SUMMARY_SQL),
    "coordinates": (P.coordinate_sanity, P.COORDINATE_SANITY_SQL),
    "by_hour": (P.requests_by_hour, P.REQUESTS_BY_HOUR_SQL),
    "duplicate_keys": (P.duplicate_keys, P.DUPLICATE_KEYS_SQL),
    "column_profile": (P.column_profile, P.COLUMN_PROFILE_SQL),
    "status_closure": (P.status_closure_consistency, P.STATUS_CLOSURE_CONSISTENCY_SQL),
    "agency_names": (P.agency_name_conflicts, P.AGENCY_NAME_CONFLICTS_SQL),
}


@pytest.mark.parametrize("name", list(CASES))
def test_profile_matches_reference_sql(ctx, name):
    raw, con = ctx
    build, sql = CASES[name]
    assert_same(build(raw), con, sql)


def test_schema_listing(spark, ctx):
    raw, _ = ctx
    rows = P.schema_listing(spark, raw).collect()
    assert len(rows) == 22
    assert rows[0].column_name == "unique_key" and rows[0].ordinal_position == 1
    assert rows[-1].column_name == "ingested_at" and rows[-1].ordinal_position == 22
    assert {r.data_type for r in rows} == {"string"}
    assert {r.is_nullable for r in rows} == {"YES"}
