"""Overdue alerts against a direct reading of the rule, with several splits of the stream."""

import os
import random
from datetime import datetime, timedelta

import pytest
from citydesk.streaming import alerts
from pyspark.sql import functions as F
from rows import frame, request

START = datetime(2026, 3, 6)
DUE = "%Y-%m-%dT%H:%M:%S.000"


def _rows():
    """Made-up versions over six days, across a change of clocks, with ties, repeats and odd values."""
    chooser = random.Random(11)
    rows = []
    for key in range(150):
        for _ in range(chooser.randint(1, 4)):
            ingested = START + timedelta(days=chooser.randint(0, 5), hours=chooser.choice([0, 5, 6, 23]))
            due = START + timedelta(hours=chooser.randint(-30, 160), minutes=chooser.choice([0, 30]))
            rows.append(
                request(
                    unique_key=f"k{key}",
                    ingested_at=ingested.strftime("%Y-%m-%dT%H:%M:%S+00:00"),
                    due_date=chooser.choice([due.strftime(DUE)] * 5 + ["tbd", None]),
                    closed_date=chooser.choice([None, None, " ", "2026-03-08T00:00:00.000"]),
                    agency=chooser.choice(["A", "B", None]),
                )
            )
    rows += rows[:20]
    rows += [request(unique_key=None, ingested_at="2026-03-07T00:00:00+00:00", due_date="2026-03-07T00:00:00"), request(unique_key="k1", ingested_at="2026-03-07", due_date="2026-03-07T00:00:00")]
    return rows


def _found(table):
    rows = table.collect()
    assert len({r.unique_key for r in rows}) == len(rows)
    return {r.unique_key: (r.agency, r.due_datetime.isoformat(), r.alerted_at.isoformat()) for r in rows}


def test_repeated_batch_changes_nothing(spark, tmp_path):
    """A request waits over a batch without rows of its own, and a batch that runs again replaces what it stored."""
    root = str(tmp_path)
    due = request(unique_key="k", ingested_at="2026-03-06T05:00:00+00:00", due_date="2026-03-07T09:00:00.000", agency="A")
    others = [request(unique_key=f"o{day}", ingested_at=f"2026-03-0{day}T05:00:00+00:00") for day in (7, 8, 9)]
    for number, rows in enumerate([[due], others[:2], others[1:], others[2:]]):
        for _ in range(2):
            batch = frame(spark, rows).withColumn("last_time", F.lit(None).cast("timestamp_ntz"))
            alerts._take_in(batch, number, root)
        assert _found(alerts.overdue_alerts(spark, root)) == ({"k": ("A", "2026-03-07T09:00:00", "2026-03-07T09:00:00")} if number > 1 else {})
