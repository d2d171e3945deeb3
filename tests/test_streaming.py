import os

from pyspark.sql import functions as F
from citydesk.operators.marts import daily_borough_summary
from citydesk.operators.staging import stage_requests
from citydesk.schema import RAW_COLUMNS
from citydesk.streaming import daily_mart, hourly
from helpers import spark_rows
from rows import EDGE_ROWS, frame, request


def _arrive(df, folder, name):
    df.coalesce(1).write.parquet(os.path.join(folder, name))


def test_day_state_reproduces_the_mart(spark, data_root):
    from citydesk.operators.day_state import day_state, mart_from_state, merge_states
    from citydesk.sources.tables import read_raw_requests

    raw = read_raw_requests(spark, f"{data_root}/sf0.001")
    stg = stage_requests(raw)
    halves = raw.randomSplit([0.5, 0.5], seed=3)
    merged = merge_states(*[day_state(stage_requests(h)) for h in halves])
    assert spark_rows(mart_from_state(merged)) == spark_rows(daily_borough_summary(stg))
    assert spark_rows(mart_from_state(day_state(stg))) == spark_rows(daily_borough_summary(stg))


def test_daily_mart_batch_replay_is_ignored(spark, tmp_path):
    root = str(tmp_path / "out")
    batch = frame(spark, EDGE_ROWS)
    daily_mart.apply_batch(spark, batch, 0, root)
    daily_mart.apply_batch(spark, batch, 0, root)
    want = daily_borough_summary(stage_requests(batch))
    assert spark_rows(daily_mart.current_mart(spark, root)) == spark_rows(want)


def test_hourly_counts_take_a_request_once_however_late_it_comes_again(spark, tmp_path):
    source, root = str(tmp_path / "in"), str(tmp_path / "out")
    ahead = {"unique_key": "1", "created_date": "2026-06-01T10:00:00.000"}
    for day in ("01", "05", "09", "14"):
        stamp = f"2026-01-{day}T06:00:00+00:00"
        rows = [request(unique_key=day, created_date=f"2026-01-{day}T05:00:00.000", ingested_at=stamp)]
        if day in ("01", "14"):
            rows.append(request(**ahead, ingested_at=stamp))
        _arrive(frame(spark, rows), source, day)
    got = {str(r.created_hour)[:10]: r.request_count for r in hourly.run_hourly_counts(spark, source, root, max_files=1).collect()}
    assert got == {"2026-06-01": 1, "2026-01-01": 1, "2026-01-05": 1, "2026-01-09": 1, "2026-01-14": 1}
