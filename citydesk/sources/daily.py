"""Tables partitioned by creation day: backfill and day-scoped appends.

Rows are written once, partitioned by day, and each day is then committed
as its own part of the table. A day's part is visible only after its commit,
days are committed in order, a restart continues at the first uncommitted
day, and rerunning a day replaces its part rather than adding to it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citydesk.functions import day_of, parse_datetime
from citydesk.schema import RAW_COLUMNS
from citydesk.sources.tables import add_parts, committed_version, read_stored, replace_parts, write_rows

UNDATED = "undated"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
DAY_TABLE_SCHEMA = ", ".join(f"{c} string" for c in RAW_COLUMNS) + ", created_day date"


def with_created_day(raw: DataFrame) -> DataFrame:
    return raw.withColumn("created_day", day_of(parse_datetime(F.col("created_date"))))


def day_key(day: dt.date | None) -> str:
    return UNDATED if day is None else day.isoformat()


def _partition_dir(batch: str, day: dt.date | None) -> str:
    return f"created_day={NULL_PARTITION if day is None else day.isoformat()}/{batch}"


def _days_of(rows: DataFrame) -> list[dt.date | None]:
    # One row per calendar day: bounded by the calendar, not by the data.
    days = [r.created_day for r in rows.select("created_day").distinct().collect()]
    dated = sorted(d for d in days if d is not None)
    return dated + ([None] if None in days else [])


def backfill_by_day(
    spark: SparkSession,
    raw: DataFrame,
    table: str,
    rerun_days: list[dt.date | None] = (),
    stop_after_days: int | None = None,
) -> list[str]:
    """Backfill ``table`` from ``raw`` one creation day at a time; return the days committed.

    Days already committed are skipped unless listed in ``rerun_days``.
    ``stop_after_days`` stops after that many commits, as a stop would.
    """
    rows = with_created_day(raw)
    current = committed_version(spark, table)
    done = set((current or {"parts": {}})["parts"])
    rerun = {day_key(d) for d in rerun_days}
    pending = [d for d in _days_of(rows) if day_key(d) not in done or day_key(d) in rerun]
    if not pending:
        return []
    dated = [d for d in pending if d is not None]
    cond = F.col("created_day").isin(dated) if dated else F.lit(False)
    if None in pending:
        cond = cond | F.col("created_day").isNull()
    folder, _ = write_rows(rows.where(cond), table, partition_by=["created_day"])
    committed = []
    for day in pending:
        if stop_after_days is not None and len(committed) >= stop_after_days:
            break
        replace_parts(spark, table, {day_key(day): [_partition_dir(folder, day)]})
        committed.append(day_key(day))
    return committed


def append_by_day(spark: SparkSession, raw: DataFrame, table: str) -> list[dt.date | None]:
    """Append rows to a day-partitioned table; return the creation days they touch."""
    rows = with_created_day(raw)
    days = _days_of(rows)
    if not days:
        return []
    folder, _ = write_rows(rows, table, partition_by=["created_day"])
    add_parts(spark, table, {day_key(d): [_partition_dir(folder, d)] for d in days})
    return days


def read_days(spark: SparkSession, table: str, days: list[dt.date | None] | None = None) -> DataFrame:
    """Rows of a day-partitioned table, optionally only some days (only their files are read)."""
    keys = None if days is None else [day_key(d) for d in days]
    return read_stored(spark, table, DAY_TABLE_SCHEMA, parts=keys).select(
        "created_day", *RAW_COLUMNS
    )


# A day part with more data folders than this is rewritten as one folder.
COMPACT_AFTER_FOLDERS = 8


def compact_days(spark: SparkSession, table: str, days: list[dt.date | None] | None = None,
                 max_folders: int = COMPACT_AFTER_FOLDERS) -> list[str]:
    """Rewrite days whose parts hold many small data folders as one folder each.

    Reads only those days, writes them once, and commits all rewritten days
    in one new version; readers see either the old or the new folders.
    Returns the day keys rewritten.
    """
    current = committed_version(spark, table)
    if current is None:
        return []
    wanted = None if days is None else {day_key(d) for d in days}
    crowded = [
        k for k, folders in current["parts"].items()
        if len(folders) > max_folders and (wanted is None or k in wanted) and not k.startswith("applied-")
    ]
    if not crowded:
        return []
    parsed = [None if k == UNDATED else dt.date.fromisoformat(k) for k in crowded]
    rows = read_days(spark, table, parsed)
    folder, _ = write_rows(rows, table, partition_by=["created_day"])
    replace_parts(spark, table, {day_key(d): [_partition_dir(folder, d)] for d in parsed})
    return crowded
