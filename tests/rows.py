"""Small made-up request rows for unit tests (invented values, not real requests)."""

from __future__ import annotations

from citydesk.schema import RAW_COLUMNS, RAW_SCHEMA


def request(**fields) -> tuple:
    """A raw row: every column NULL unless given."""
    unknown = set(fields) - set(RAW_COLUMNS)
    assert not unknown, unknown
    return tuple(fields.get(c) for c in RAW_COLUMNS)


def frame(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


# Edge rows: times, closing text, boroughs and coordinates that stress the
# staging rules. Keys are strings "1" .. "10".
EDGE_ROWS = [
    request(unique_key="1", created_date="2026-01-01T10:00:00.000", closed_date="2026-01-02T10:00:00.000",
            due_date="2026-01-03T00:00:00.000", borough="NORTHGATE", latitude="40.8", longitude="-73.9",
            ingested_at="2026-01-05T06:00:00+00:00"),
    request(unique_key="2", created_date="2026-01-01T10:59:00.000", closed_date="2026-01-01T11:01:00.000",
            borough=" northgate ", latitude="40.4", longitude="-74.3", ingested_at="2026-01-05T06:00:00+00:00"),
    request(unique_key="3", created_date="2026-01-01T10:01:00", closed_date="2026-01-01T10:59:00",
            due_date="2026-01-01T10:59:00", borough="NORTHGATE\t", latitude="41.0", longitude="-73.6",
            ingested_at="2026-01-05T06:00:00+00:00"),
    request(unique_key="4", created_date="2026-01-01T12:00:00.000", closed_date="2026-01-01T15:00:00.000",
            due_date="2026-01-01T14:00:00.000", borough="NORTHGATE", latitude="0", longitude="0",
            ingested_at="2026-01-05T06:00:00+00:00"),
    request(unique_key="5", created_date="2026-01-01T13:00:00.000", due_date="2026-01-01T14:00:00.000",
            borough="NORTHGATE", ingested_at="2026-01-05T06:00:00+00:00"),
    request(unique_key="6", created_date="2026-01-01T14:00:00.000", closed_date="", borough="Unspecified",
            latitude="abc", longitude="-73.9", ingested_at="2026-01-05T06:00:00+00:00"),
    request(unique_key="7", created_date=" 2026-01-01T15:00:00.000", closed_date="n/a", borough="",
            latitude="abc", longitude="0", ingested_at="2026-01-05T06:00:00+00:00"),
    request(unique_key="8", created_date="2026-01-01T16:00:00.000", closed_date="2026-01-01T15:00:00.000",
            due_date="2026-01-01T14:00:00.000", latitude="40.7", longitude="",
            ingested_at="2026-01-05T06:00:00+00:00"),
    request(unique_key="9", created_date="2026-01-01 09:00:00", closed_date="2026-01-02T00:00:00.000",
            borough="HIGHLANDS", latitude="40.7", longitude="-73.8", ingested_at="2026-01-05T06:00:00+00:00"),
    request(unique_key="10", created_date="2026-03-08T01:00:00.000", closed_date="2026-03-08T02:30:00.000",
            borough="HIGHLANDS", latitude="NaN", longitude="-73.8", ingested_at="2026-03-10T06:00:00+00:00"),
]
