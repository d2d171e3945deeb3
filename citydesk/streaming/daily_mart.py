"""The daily borough mart kept current from a stream of raw rows.

Each micro-batch is reduced to the additive day state (counts per day,
borough and closing hour), merged into the stored state of the days it
touches, and those days' mart rows are finished from the merged state, so
medians and p90s stay exact and late rows update old days without
rereading any raw row. The new state parts and the batch's marker are
committed together, so a replayed batch is recognised and not added twice;
finishing the mart from state is idempotent.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citydesk.operators.day_state import STATE_SCHEMA, day_state, mart_from_state, merge_states
from citydesk.operators.staging import stage_requests
from citydesk.plans.loads import MART_COLUMNS
from citydesk.sources.tables import committed_version, materialize, read_stored, replace_parts, write_rows
from citydesk.streaming.common import checkpoint_dir, read_arrivals, run_to_end

MART_SCHEMA = (
    "created_date date, borough string, request_count long, closed_request_count long, "
    "open_request_count long, late_request_count long, valid_coordinate_count long, "
    "avg_days_to_close double, median_days_to_close double, p90_days_to_close double, "
    "closed_request_share double, late_closed_request_share double"
)


def _day_parts(folder: str, column: str, days: list[dt.date]) -> dict[str, list[str]]:
    return {d.isoformat(): [f"{column}={d.isoformat()}/{folder}"] for d in days}


def apply_batch(session: SparkSession, batch: DataFrame, batch_id: int, root: str) -> None:
    state_table = os.path.join(root, "day_state")
    mart_table = os.path.join(root, "daily_borough_summary")
    marker = f"applied-batch-{batch_id}"
    delta = materialize(day_state(stage_requests(batch)))
    # The batch's creation days: bounded by the calendar, not by rows.
    days = sorted(r.created_date for r in delta.select("created_date").distinct().collect())
    if not days:
        return
    current = committed_version(session, state_table)
    if current is None or marker not in current["parts"]:
        keys = [d.isoformat() for d in days]
        known = [k for k in keys if current is not None and k in current["parts"]]
        merged = delta
        if known:
            merged = merge_states(delta, read_stored(session, state_table, STATE_SCHEMA + ", state_day date", parts=known)
                                  .drop("state_day"))
        folder, _ = write_rows(merged.withColumn("state_day", F.col("created_date")), state_table,
                               partition_by=["state_day"])
        parts = _day_parts(folder, "state_day", days)
        parts[marker] = []
        replace_parts(session, state_table, parts)
    state = read_stored(session, state_table, STATE_SCHEMA + ", state_day date",
                        parts=[d.isoformat() for d in days]).drop("state_day")
    mart = mart_from_state(state).withColumn("mart_day", F.col("created_date"))
    folder, _ = write_rows(mart, mart_table, partition_by=["mart_day"])
    replace_parts(session, mart_table, _day_parts(folder, "mart_day", days))


def start_daily_mart(spark: SparkSession, source_dir: str, root: str, *, max_files: int | None = None) -> StreamingQuery:
    rows = read_arrivals(spark, source_dir, max_files=max_files)
    return (
        rows.writeStream.foreachBatch(lambda batch, batch_id: apply_batch(batch.sparkSession, batch, batch_id, root))
        .option("checkpointLocation", checkpoint_dir(root, "daily_mart"))
        .trigger(availableNow=True)
        .start()
    )


def current_mart(spark: SparkSession, root: str) -> DataFrame:
    return read_stored(spark, os.path.join(root, "daily_borough_summary"), MART_SCHEMA + ", mart_day date").select(
        *MART_COLUMNS
    )


def run_daily_mart(spark: SparkSession, source_dir: str, root: str, max_files: int | None = None) -> DataFrame:
    run_to_end(start_daily_mart(spark, source_dir, root, max_files=max_files))
    return current_mart(spark, root)
