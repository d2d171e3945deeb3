from citydesk.operators.staging import stage_requests
from citydesk.operators.survival import closure_curve_by_agency
from rows import frame, request


def _request(agency, closed=None, seen="2026-01-21", created="2026-01-01T12:00:00"):
    return request(agency=agency, created_date=created, closed_date=closed, ingested_at=f"{seen}T06:00:00+00:00")


def test_closure_curve(spark):
    rows = [
        _request("A", "2026-01-01T13:00:00"),  # age 0
        _request("A", "2026-01-03T01:00:00"),  # 2
        _request("A", "2026-01-03T23:00:00"),  # 2
        _request("A", seen="2026-01-03"),  # open, last seen at 2
        _request("A", seen="2026-01-05"),
        _request("A", "2026-01-09T00:00:00"),  # 8, the last one
        _request("A", "2025-12-31T00:00:00"),  # closed before it was created
        _request("A", "n/a"),
        _request("A", seen="2025-12-30"),
        _request("A", seen="soon"),
        _request("A", "2026-01-02T00:00:00", created="bad"),
        _request(None, "2026-01-02T00:00:00"),
        _request(None),
        _request("B"),
    ]
    got = {(r.agency, r.age_days): (r.at_risk_count, r.closed_count, round(r.open_share, 12)) for r in closure_curve_by_agency(stage_requests(frame(spark, rows))).collect()}
    after_two = round(5 / 6 * 3 / 5, 12)
    assert got == {("A", 0): (6, 1, round(5 / 6, 12)), ("A", 2): (5, 2, after_two), ("A", 8): (1, 1, 0.0), (None, 1): (2, 1, 0.5)}
