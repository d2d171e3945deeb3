"""Hand-worked figures for restated days, response equity and the field inventory."""
from citydesk.operators.restatements import daily_mart_restatements
from citydesk.operators.staging import stage_requests
from rows import frame, request


def test_figures_as_first_known_and_now(spark):
    def seen(key, day, created="2026-01-01T10:00:00", **fields):
        return request(unique_key=key, created_date=created, ingested_at=f"2026-01-{day:02d}T06:00:00+00:00", **fields)

    rows = [
        seen("1", 2, borough="A"),
        seen("1", 9, borough="A", closed_date="2026-01-03T10:00:00"),
        seen("2", 1, borough="A", closed_date="2026-01-01T22:00:00"),  # unchanged since
        seen("3", 3, borough="A"),  # known too late for the first figures
        seen("4", 2, borough=None),
        seen("4", 5, borough="B"),  # moved to another borough
        seen("5", 3, created="2026-01-02T10:00:00", borough=" "),
        seen("6", 2, created="bad", borough="A"),
        seen(None, 2, borough="A"),
    ]
    got = {(r.created_date.day, r.borough): tuple(r)[2:] for r in daily_mart_restatements(frame(spark, rows)).collect()}
    assert got == {
        (1, "A"): (2, 3, 1, 2, 0.5, 0.5),
        (1, None): (1, 0, 0, 0, None, None),
        (1, "B"): (0, 1, 0, 0, None, None),
        (2, ""): (1, 1, 0, 0, None, None),
    }
