"""Extracting windows and pages of requests from a source table."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citydesk.functions import parse_datetime
from citydesk.schema import RAW_COLUMNS, SOURCE_COLUMNS


def _as_time(text: str) -> datetime:
    return datetime.fromisoformat(text)


def validate_window(start: str, end: str, max_rows: int) -> None:
    """Reject an empty or reversed window and a negative cap before any read."""
    if _as_time(end) <= _as_time(start):
        raise ValueError(f"window end {end} must be after start {start}")
    if max_rows < 0:
        raise ValueError(f"max_rows must be 0 (no cap) or positive, got {max_rows}")


def extract_window(source: DataFrame, start: str, end: str, max_rows: int = 0) -> DataFrame:
    """The 21 source columns of rows created in ``[start, end)`` (floating times).

    With ``max_rows > 0`` only the earliest rows by creation time, then key,
    are kept: a top-k sort that keeps at most ``max_rows`` rows per task.
    """
    validate_window(start, end, max_rows)
    created = parse_datetime(F.col("created_date"))
    lo = F.lit(start).cast("timestamp_ntz")
    hi = F.lit(end).cast("timestamp_ntz")
    rows = source.where((created >= lo) & (created < hi))
    if max_rows:
        rows = rows.orderBy(created.asc(), F.col("unique_key").asc_nulls_first()).limit(max_rows)
    return rows.select(*SOURCE_COLUMNS)


def stamp_ingested_at(df: DataFrame, at: str | None = None) -> DataFrame:
    """Add the run's UTC time as ``ingested_at`` (second precision, ``+00:00``).

    Taken once per run, so a retried task writes the same value.
    """
    if at is None:
        at = datetime.now(timezone.utc).replace(microsecond=0).isoformat()
    return df.withColumn("ingested_at", F.lit(at))


def page_order() -> list:
    """Total order of the source's offset paging."""
    created = parse_datetime(F.col("created_date"))
    rest = [c for c in RAW_COLUMNS if c not in ("unique_key", "ingested_at")]
    return [
        created.asc(),
        F.col("unique_key").asc_nulls_first(),
        F.col("ingested_at").asc_nulls_first(),
        *[F.col(c).asc_nulls_first() for c in rest],
    ]


def ordered_page(source: DataFrame, limit: int = 1000, offset: int = 0) -> DataFrame:
    """Rows ``offset+1 .. offset+limit`` of the paging order, with their 1-based position.

    A global sort range-partitions the rows; ``offset`` then ``limit`` take
    the page from the sorted partitions, so no task holds more than its own
    range. Consecutive pages neither overlap nor skip.
    """
    dated = source.where(parse_datetime(F.col("created_date")).isNotNull())
    page = dated.orderBy(*page_order()).offset(offset).limit(limit)
    w = Window.orderBy(*page_order())
    return page.select(
        (F.row_number().over(w) + F.lit(offset)).cast("long").alias("position"), *RAW_COLUMNS
    )
