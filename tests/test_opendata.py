import json
import os

import pytest

from citydesk.sources import opendata


def _serve(folder, day, n):
    # Made-up service rows for one day.
    part = os.path.join(folder, f"created_day={day}")
    os.makedirs(part, exist_ok=True)
    with open(os.path.join(part, "rows.json"), "w") as handle:
        for i in range(n):
            handle.write(json.dumps({"unique_key": f"{i:06d}", "created_date": f"{day}T{i % 24:02d}:00:00.000"}) + "\n")


class CountingTransport(opendata.FileTransport):
    def __init__(self, endpoint):
        super().__init__(endpoint)
        self.offsets = []

    def get(self, day, limit, offset):
        self.offsets.append(offset)
        return super().get(day, limit, offset)


def test_pages_until_short_page(tmp_path):
    _serve(str(tmp_path), "2026-03-01", 2500)
    t = CountingTransport(str(tmp_path))
    rows = list(opendata.page_day(t, "2026-03-01", 1000, 3, 0.0))
    assert len(rows) == 2500 and t.offsets == [0, 1000, 2000]
    order = [(r["created_date"], r["unique_key"]) for r in rows]
    assert order == sorted(order)


def test_exact_multiple_ends_on_empty_page(tmp_path):
    _serve(str(tmp_path), "2026-03-02", 2000)
    t = CountingTransport(str(tmp_path))
    assert len(list(opendata.page_day(t, "2026-03-02", 1000, 3, 0.0))) == 2000
    assert t.offsets == [0, 1000, 2000]


def test_cap_stops_early(tmp_path):
    _serve(str(tmp_path), "2026-03-03", 2500)
    t = CountingTransport(str(tmp_path))
    assert len(list(opendata.page_day(t, "2026-03-03", 1000, 3, 0.0, max_rows=1500))) == 1500
    assert t.offsets == [0, 1000]


def test_retries_with_backoff(tmp_path):
    _serve(str(tmp_path), "2026-03-04", 10)
    os.makedirs(tmp_path / "status")
    (tmp_path / "status" / "2026-03-04").write_text("429\n503\n")
    slept = []
    rows = list(opendata.page_day(opendata.FileTransport(str(tmp_path)), "2026-03-04", 1000, 3, 2.0, sleep=slept.append))
    assert len(rows) == 10 and slept == [2.0, 4.0]


@pytest.mark.parametrize("statuses", ["500\n500\n500\n", "404\n"])
def test_failures_raise(tmp_path, statuses):
    _serve(str(tmp_path), "2026-03-05", 10)
    os.makedirs(tmp_path / "status")
    (tmp_path / "status" / "2026-03-05").write_text(statuses)
    with pytest.raises(opendata.PageError):
        list(opendata.page_day(opendata.FileTransport(str(tmp_path)), "2026-03-05", 1000, 3, 0.0, sleep=lambda s: None))


def test_non_list_body_fails(tmp_path):
    os.makedirs(tmp_path / "body")
    (tmp_path / "body" / "2026-03-06").write_text('{"error": "made-up failure"}')
    with pytest.raises(opendata.PageError):
        list(opendata.page_day(opendata.FileTransport(str(tmp_path)), "2026-03-06", 1000, 3, 0.0))


def test_reader_pages_days_in_parallel(spark, tmp_path):
    for day, n in [("2026-03-01", 1200), ("2026-03-02", 5), ("2026-03-04", 7)]:
        _serve(str(tmp_path), day, n)
    df = opendata.paged_api_extract(spark, str(tmp_path), "2026-03-01", "2026-03-04", batch_size=500,
                                    transport="file", ingested_at="2026-07-01T00:00:00+00:00", retry_sleep_seconds=0)
    assert df.rdd.getNumPartitions() == 3
    rows = df.collect()
    assert len(rows) == 1205 and {r.ingested_at for r in rows} == {"2026-07-01T00:00:00+00:00"}
    capped = opendata.paged_api_extract(spark, str(tmp_path), "2026-03-01", "2026-03-05", batch_size=500, max_rows=3,
                                        transport="file", ingested_at="x", retry_sleep_seconds=0).collect()
    assert [r.created_date for r in capped] == ["2026-03-01T00:00:00.000"] * 3


def test_local_copy_is_sorted_once_for_all_pages(tmp_path, monkeypatch):
    folder = tmp_path / "created_day=2026-03-07"
    folder.mkdir()
    keys = [f"{i * 7 % 300:03d}" for i in range(300)]
    for part in range(3):
        lines = [json.dumps({"unique_key": k, "created_date": "2026-03-07", "city": "é"}, ensure_ascii=False) for k in keys[part::3]]
        (folder / f"{part}.json").write_text("\n\n".join(lines), encoding="utf-8")
    parsed, loads = [], json.loads
    monkeypatch.setattr(opendata.json, "loads", lambda text: parsed.append(1) or loads(text))
    rows = list(opendata.page_day(opendata.FileTransport(str(tmp_path)), "2026-03-07", 10, 3, 0.0))
    assert [r["unique_key"] for r in rows] == sorted(keys)
    assert len(parsed) == 2 * len(keys)
