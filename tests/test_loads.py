import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from citydesk.sources import daily, extract
from citydesk.sources.tables import TableNotEmptyError, read_stored, write_table
from helpers import spark_rows
from rows import EDGE_ROWS, frame, request


def lines_frame(spark, files: dict[str, list[str]]):
    rows = [(name, i + 1, text) for name, texts in files.items() for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def obj(**fields) -> str:
    return json.dumps(fields, sort_keys=True, ensure_ascii=False)


# Made-up extract files: one clean, one copy of it, one with a bad line, one with blanks.
FILES = {
    "extract_a.ndjson": [obj(unique_key="1", borough="Ville-Émard", ingested_at="t"), obj(unique_key="2")],
    "extract_a_retry1.ndjson": [obj(unique_key="1", borough="Ville-Émard", ingested_at="t"), obj(unique_key="2")],
    "extract_b.ndjson": [obj(unique_key="3"), '{"unique_key": "4", "extra": null}', obj(unique_key="5")],
    "extract_c.ndjson": ["   ", obj(unique_key="6", latitude="40.7"), ""],
    "extract_d.ndjson": ['{"unique_key": 7}', '[1]', '{"unique_key": "8", "status": {"a": 1}}', '{"unique_key": "9"'],
}


def test_write_modes(spark, tmp_path):
    start = frame(spark, EDGE_ROWS[:3])
    batch = frame(spark, EDGE_ROWS[3:5])
    for mode in ["truncate", "append", "empty"]:
        absent = str(tmp_path / f"absent-{mode}")
        assert write_table(batch, absent, mode) == 2
        assert read_stored(spark, absent).count() == 2
    empty = str(tmp_path / "empty-table")
    write_table(start.limit(0), empty, "truncate")
    write_table(batch, empty, "empty")
    assert read_stored(spark, empty).count() == 2
    filled = str(tmp_path / "filled")
    write_table(start, filled, "truncate")
    with pytest.raises(TableNotEmptyError):
        write_table(batch, filled, "empty")
    assert read_stored(spark, filled).count() == 3
    write_table(batch, filled, "append")
    assert read_stored(spark, filled).count() == 5
    write_table(batch, filled, "truncate")
    assert read_stored(spark, filled).count() == 2


def test_backfill_restarts_without_loss_or_duplicates(spark, tmp_path):
    raw = frame(spark, EDGE_ROWS)
    table = str(tmp_path / "by_day")
    first = daily.backfill_by_day(spark, raw, table, stop_after_days=1)
    assert first == ["2026-01-01"]
    rest = daily.backfill_by_day(spark, raw, table)
    assert rest == ["2026-03-08", "undated"]
    daily.backfill_by_day(spark, raw, table, rerun_days=[dt.date(2026, 1, 1)])
    out = daily.read_days(spark, table)
    assert out.count() == len(EDGE_ROWS)
    undated = out.where(F.col("created_day").isNull()).collect()
    assert [r.unique_key for r in undated] == ["9"]


def test_pages_neither_overlap_nor_skip(spark):
    raw = frame(spark, [request(unique_key=str(i % 7), created_date=f"2026-01-01T10:{i % 13:02d}:00")
                        for i in range(40)] + [request(unique_key=None, created_date="2026-01-01T10:00:00")])
    pages = [extract.ordered_page(raw, limit=7, offset=o).collect() for o in range(0, 49, 7)]
    positions = [r.position for p in pages for r in p]
    assert positions == list(range(1, 42))
    assert pages[0][0].unique_key is None


def test_failed_write_keeps_previous_version(spark, tmp_path):
    table = str(tmp_path / "t")
    write_table(frame(spark, EDGE_ROWS[:3]), table, "truncate")
    broken = frame(spark, EDGE_ROWS).withColumn("city", F.raise_error(F.lit("made-up failure")))
    with pytest.raises(Exception):
        write_table(broken, table, "truncate")
    assert read_stored(spark, table).count() == 3


def test_compaction_keeps_rows(spark, tmp_path):
    table = str(tmp_path / "by_day")
    for i in range(5):
        daily.append_by_day(spark, frame(spark, EDGE_ROWS), table)
    before = spark_rows(daily.read_days(spark, table))
    assert daily.compact_days(spark, table, max_folders=3) == ["2026-01-01", "2026-03-08", "undated"]
    assert spark_rows(daily.read_days(spark, table)) == before
    assert daily.compact_days(spark, table, max_folders=3) == []


def test_quarantine_and_clean_rows_add_up(spark):
    from citydesk.operators.quarantine import split_quarantine

    rows = EDGE_ROWS + [request(unique_key=" ", created_date="2026-01-01T00:00:00", latitude="40.7", longitude="-73.9")]
    raw = frame(spark, rows)
    bad, clean = split_quarantine(raw)
    bad_rows = {r.unique_key: r.reasons for r in bad.collect()}
    assert bad.count() + clean.count() == raw.count()
    assert bad_rows[" "] == ["null_key"]
    assert bad_rows["8"] == ["bad_coordinates", "closed_before_created"]
    assert bad_rows["9"] == ["bad_created"]
    assert bad_rows["7"] == ["bad_closed", "bad_coordinates"]
    assert [r.unique_key for r in clean.collect()] == ["1", "2", "3"]
