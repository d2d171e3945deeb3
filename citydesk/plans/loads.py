"""Loading, extracting and state-keeping jobs.

Each job writes below a fresh folder of the session's shared work root and
returns what it leaves behind, read back from storage.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citydesk.operators import marts, version_history
from citydesk.operators.current_state import latest_versions, merge_into_state, null_key_rows, read_state
from citydesk.operators.quarantine import split_quarantine
from citydesk.operators.staging import stage_requests
from citydesk.plans.common import extract_lines, raw
from citydesk.schema import RAW_COLUMNS, RAW_SCHEMA
from citydesk.sources import daily, extract, file_loads, ndjson
from citydesk.sources.tables import (
    TableNotEmptyError,
    new_work_dir,
    read_stored,
    replace_parts,
    write_rows,
    write_table,
)

# Rows ingested before this stamp form the first load; later ones the next batch.
SPLIT_STAMP = "2026-04-01"


def first_load_and_batch(r: DataFrame, stamp: str = SPLIT_STAMP) -> tuple[DataFrame, DataFrame]:
    """Rows ingested before ``stamp`` (string order), and all others (NULL stamp included)."""
    before = F.coalesce(F.col("ingested_at") < F.lit(stamp), F.lit(False))
    return r.where(before), r.where(~before)


def write_mode_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the later batch under each write mode, each from the same start table."""
    start, batch = first_load_and_batch(raw(spark, folder))
    root = new_work_dir(spark, "write-modes")
    results = []
    for mode in ("truncate", "append", "empty"):
        table = os.path.join(root, mode)
        write_table(start, table, "truncate")
        try:
            write_table(batch, table, mode)
        except TableNotEmptyError:
            pass
        results.append(
            read_stored(spark, table, RAW_SCHEMA).select(F.lit(mode).alias("mode"), *RAW_COLUMNS)
        )
    return reduce(DataFrame.unionByName, results)


def strict_ndjson_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load every accepted extract file into a fresh raw table; bad files are rejected whole."""
    table = os.path.join(new_work_dir(spark, "strict-load"), "raw")
    ndjson.strict_ndjson_load(extract_lines(spark, folder), table, "truncate")
    return read_stored(spark, table, RAW_SCHEMA)


def extract_file_validation(spark: SparkSession, folder: str) -> DataFrame:
    return ndjson.extract_file_validation(extract_lines(spark, folder))


def extract_field_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return ndjson.field_inventory(extract_lines(spark, folder))


def idempotent_file_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load extract files by content, once each, into a fresh store."""
    root = new_work_dir(spark, "file-load")
    file_loads.load_files(spark, extract_lines(spark, folder), root)
    return file_loads.loaded_rows(spark, root)


def backfill_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill a fresh day-partitioned raw table, one committed day at a time."""
    table = os.path.join(new_work_dir(spark, "backfill"), "raw_by_day")
    daily.backfill_by_day(spark, raw(spark, folder), table)
    return daily.read_days(spark, table)


def upsert_latest_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all raw rows into a fresh current-state table; NULL keys go to a side table."""
    root = new_work_dir(spark, "current-state")
    r = raw(spark, folder)
    merge_into_state(spark, r, os.path.join(root, "state"))
    write_table(null_key_rows(r), os.path.join(root, "null_keys"), "truncate")
    return read_state(spark, os.path.join(root, "state"))


def request_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every state that requests had, stored by a first load and extended by a later one."""
    table = os.path.join(new_work_dir(spark, "version-history"), "versions")
    for part in first_load_and_batch(raw(spark, folder)):
        version_history.extend_history(spark, part, table)
    return version_history.read_history(spark, table)


def current_state_daily_borough_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Daily borough mart over the newest version of each request."""
    return marts.daily_borough_summary(stage_requests(latest_versions(raw(spark, folder))))


def quarantine_bad_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write failing rows with reasons and clean rows as two tables; return the quarantine."""
    root = new_work_dir(spark, "quarantine")
    bad, clean = split_quarantine(raw(spark, folder))
    write_table(bad, os.path.join(root, "quarantine"), "truncate")
    write_table(clean, os.path.join(root, "clean"), "truncate")
    return read_stored(spark, os.path.join(root, "quarantine"))


def ordered_extract_page(spark: SparkSession, folder: str) -> DataFrame:
    return extract.ordered_page(raw(spark, folder), limit=1000, offset=5000)


# Parameters of the example extract window.
WINDOW_START = "2026-02-01T00:00:00"
WINDOW_END = "2026-02-08T00:00:00"
WINDOW_STAMP = "2026-07-01T00:00:00+00:00"


def extract_window_to_ndjson(spark: SparkSession, folder: str) -> DataFrame:
    """Extract one creation window, stamp it, write NDJSON and read it back."""
    extract.validate_window(WINDOW_START, WINDOW_END, 0)
    rows = extract.stamp_ingested_at(
        extract.extract_window(raw(spark, folder), WINDOW_START, WINDOW_END, 0), WINDOW_STAMP
    )
    out = ndjson.default_extract_folder(new_work_dir(spark, "extract"), WINDOW_START, WINDOW_END)
    ndjson.write_ndjson(rows, out)
    return ndjson.read_ndjson(spark, out).select(*RAW_COLUMNS)


def incremental_mart_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build the daily mart on the first load, append the rest, refresh only touched days."""
    root = new_work_dir(spark, "incremental")
    raw_table = os.path.join(root, "raw_by_day")
    mart_table = os.path.join(root, "daily_borough_summary")
    start, batch = first_load_and_batch(raw(spark, folder))
    daily.append_by_day(spark, start, raw_table)
    refresh_daily_mart(spark, raw_table, mart_table, None)
    touched = daily.append_by_day(spark, batch, raw_table)
    refresh_daily_mart(spark, raw_table, mart_table, [d for d in touched if d is not None])
    return read_stored(spark, mart_table).select(*MART_COLUMNS)


MART_COLUMNS = [
    "created_date",
    "borough",
    "request_count",
    "closed_request_count",
    "open_request_count",
    "late_request_count",
    "valid_coordinate_count",
    "avg_days_to_close",
    "median_days_to_close",
    "p90_days_to_close",
    "closed_request_share",
    "late_closed_request_share",
]


def refresh_daily_mart(spark: SparkSession, raw_table: str, mart_table: str, days) -> None:
    """Recompute the daily borough mart for ``days`` (all when None) and replace their parts.

    Only the touched days' raw files are read; untouched days keep their
    stored mart rows. Undated raw rows never reach the mart.
    """
    rows = daily.read_days(spark, raw_table, days).drop("created_day")
    mart = marts.daily_borough_summary(stage_requests(rows))
    stored = mart.withColumn("mart_day", F.col("created_date"))
    folder, _ = write_rows(stored, mart_table, partition_by=["mart_day"])
    if days is None:
        # One value per calendar day: bounded by the calendar, not by rows.
        days = [r.created_date for r in mart.select("created_date").distinct().collect()]
    replace_parts(
        spark,
        mart_table,
        {d.isoformat(): [f"mart_day={d.isoformat()}/{folder}"] for d in days},
    )


# DuckDB reference SQL of the load jobs, over tables named request_extract
# and extract_lines.


def _reference_sql() -> dict[str, str]:
    from citydesk.operators.marts import DAILY_BOROUGH_SUMMARY_SQL
    from citydesk.operators.quarantine import REASONS
    from citydesk.operators.staging import STAGED_REQUESTS_CTE_SQL
    from citydesk.sources.ndjson import CLASSIFIED_LINES_CTE_SQL

    raw_cols = ", ".join(RAW_COLUMNS)
    rest = [c for c in RAW_COLUMNS if c not in ("unique_key", "ingested_at")]
    latest = (
        "(SELECT " + raw_cols + " FROM (SELECT *, row_number() OVER (PARTITION BY unique_key ORDER BY "
        + ", ".join(f"{c} DESC NULLS LAST" for c in ["ingested_at"] + rest)
        + ") AS rn FROM request_extract WHERE unique_key IS NOT NULL) WHERE rn = 1)"
    )
    before = f"coalesce(ingested_at < '{SPLIT_STAMP}', false)"
    page_order = ", ".join(
        ["c_ts", "unique_key NULLS FIRST", "ingested_at NULLS FIRST"] + [f"{c} NULLS FIRST" for c in rest]
    )
    ws = "' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"
    reason_sql = {
        "bad_closed": "closed_date IS NOT NULL AND x_ts IS NULL",
        "bad_coordinates": "latitude IS NULL OR longitude IS NULL OR lat IS NULL OR lon IS NULL "
        "OR isnan(lat) OR lat < 40.4 OR lat > 41.0 OR isnan(lon) OR lon < -74.3 OR lon > -73.6",
        "bad_created": "c_ts IS NULL",
        "bad_due": "due_date IS NOT NULL AND d_ts IS NULL",
        "closed_before_created": "coalesce(x_ts < c_ts, false)",
        "null_key": f"unique_key IS NULL OR trim(unique_key, {ws}) = ''",
    }
    reasons = "list_filter([" + ", ".join(
        f"CASE WHEN {reason_sql[r]} THEN '{r}' END" for r in REASONS
    ) + "], lambda x: x IS NOT NULL)"
    json_cols = ", ".join(f"json_extract_string(line::JSON, '$.{c}') AS {c}" for c in RAW_COLUMNS)
    return {
        "write_mode_load": f"""
            SELECT 'truncate' AS mode, {raw_cols} FROM request_extract WHERE NOT {before}
            UNION ALL SELECT 'append' AS mode, {raw_cols} FROM request_extract
            UNION ALL SELECT 'empty' AS mode, {raw_cols} FROM request_extract WHERE {before}""",
        "upsert_latest_requests": f"SELECT * FROM {latest}",
        "current_state_daily_borough_summary": DAILY_BOROUGH_SUMMARY_SQL.replace(
            "FROM request_extract r, ws", f"FROM {latest} r, ws"
        ),
        "quarantine_bad_rows": STAGED_REQUESTS_CTE_SQL
        + f", q AS (SELECT {reasons} AS reasons, {raw_cols} FROM src)"
        + f" SELECT reasons, {raw_cols} FROM q WHERE len(reasons) > 0",
        "ordered_extract_page": STAGED_REQUESTS_CTE_SQL
        + f", p AS (SELECT row_number() OVER (ORDER BY {page_order}) AS position, {raw_cols} "
        "FROM src WHERE c_ts IS NOT NULL) SELECT * FROM p WHERE position BETWEEN 5001 AND 6000",
        "extract_window_to_ndjson": STAGED_REQUESTS_CTE_SQL
        + "SELECT " + ", ".join(c for c in RAW_COLUMNS if c != "ingested_at")
        + f", '{WINDOW_STAMP}' AS ingested_at FROM src WHERE c_ts >= TIMESTAMP '{WINDOW_START}' "
        f"AND c_ts < TIMESTAMP '{WINDOW_END}'",
        "backfill_by_day": STAGED_REQUESTS_CTE_SQL + f"SELECT c_ts::DATE AS created_day, {raw_cols} FROM src",
        "incremental_mart_refresh": DAILY_BOROUGH_SUMMARY_SQL,
        "idempotent_file_load": CLASSIFIED_LINES_CTE_SQL
        + """, acc AS (SELECT file_name, md5(string_agg(line_no::VARCHAR || chr(31) || line, chr(30)
               ORDER BY line_no)) AS digest FROM c GROUP BY file_name
               HAVING count(*) FILTER (WHERE bad) = 0),
             keep AS (SELECT min(file_name) AS file_name FROM acc GROUP BY digest)
           SELECT file_name AS source_file, """
        + json_cols
        + " FROM c WHERE NOT blank AND file_name IN (SELECT file_name FROM keep)",
    }


LOAD_SQL = _reference_sql()
