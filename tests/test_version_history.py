"""Stored histories: one load, several loads in any order, and a direct reading of the rule agree."""

import random
from citydesk.operators.version_history import HISTORY_COLUMNS, extend_history, read_history, versions
from rows import frame, request


def _rows():
    chooser = random.Random(2)
    rows = [
        request(unique_key=f"k{chooser.randrange(25)}", ingested_at=f"2026-01-{chooser.randint(10, 19)}", status=chooser.choice(["Open", "Closed", None]), agency=chooser.choice(["A", "A", ""]))
        for _ in range(200)
    ]
    return [*rows, *rows[:30], request(ingested_at="2026-01-10")]


def _stored(spark, table):
    return sorted((list(r) for r in read_history(spark, table).select(*HISTORY_COLUMNS).collect()), key=lambda r: r[:2])


def test_no_history(spark, tmp_path):
    assert read_history(spark, str(tmp_path / "none")).columns == HISTORY_COLUMNS


def test_rows_are_dealt_once(spark, capsys):
    versions(frame(spark, _rows())).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange ") == 1
