"""Paged reader for an open-data service, as a Spark Python data source.

The date range is split into days, one input partition each, so executors
page days in parallel. Within a day the service is asked for pages of
``batch_size`` rows ordered by creation time and key (stable offsets), until
a page comes back short or empty. Each request is retried on network errors
and on HTTP 429, 500, 502, 503 and 504, sleeping 2 s and then 4 s; other
HTTP errors and bodies that are not a JSON list fail at once. The app token
goes in a header and never into the plan or the logs.

``transport`` chooses how pages are fetched: ``http`` calls the service;
``file`` serves pages from a local copy laid out as one NDJSON folder per
day, with the same paging rules, for offline runs and tests.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import glob
import json
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from citydesk.schema import RAW_COLUMNS, SOURCE_COLUMNS

RETRY_STATUSES = {429, 500, 502, 503, 504}
SCHEMA = ", ".join(f"{c} string" for c in RAW_COLUMNS)


class PageError(RuntimeError):
    """A page request that must not be retried, or that failed every attempt."""


class RetryableError(RuntimeError):
    """A failed page request worth another attempt."""


class DayPartition(InputPartition):
    def __init__(self, day: str):
        self.day = day


def page_params(day: str, limit: int, offset: int) -> dict[str, str]:
    """Query parameters of one page of one creation day."""
    start = dt.date.fromisoformat(day)
    end = start + dt.timedelta(days=1)
    return {
        "$select": ",".join(SOURCE_COLUMNS),
        "$where": f"created_date >= '{start.isoformat()}T00:00:00' AND created_date < '{end.isoformat()}T00:00:00'",
        "$order": "created_date ASC, unique_key ASC",
        "$limit": str(limit),
        "$offset": str(offset),
    }


class HttpTransport:
    def __init__(self, endpoint: str, token: str | None, timeout: float):
        self.endpoint = endpoint
        self.token = token
        self.timeout = timeout

    def get(self, day: str, limit: int, offset: int):
        url = self.endpoint + "?" + urllib.parse.urlencode(page_params(day, limit, offset))
        headers = {"Accept": "application/json"}
        if self.token:
            headers["X-App-Token"] = self.token
        request = urllib.request.Request(url, headers=headers)
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as response:
                return json.loads(response.read().decode("utf-8"))
        except urllib.error.HTTPError as err:
            if err.code in RETRY_STATUSES:
                raise RetryableError(f"HTTP {err.code}") from None
            raise PageError(f"HTTP {err.code} for day {day} offset {offset}") from None
        except (urllib.error.URLError, TimeoutError, ConnectionError) as err:
            raise RetryableError(str(err)) from None


class FileTransport:
    """Serves pages from ``<endpoint>/created_day=<day>/*.json`` (NDJSON), ordered as the service orders them.

    A day is read and sorted once, at its first page; only the places of its rows are kept, and each page reads its own.

    An optional ``<endpoint>/status/<day>`` file lists HTTP statuses to answer
    before the real pages (one per line), and ``<endpoint>/body/<day>`` a raw
    body to answer instead of a page, to rehearse failures offline.
    """

    def __init__(self, endpoint: str):
        self.endpoint = endpoint
        self.calls = 0
        self._day: str | None = None
        self._places: list[tuple[str, int]] = []

    def _scripted_status(self, day: str):
        path = os.path.join(self.endpoint, "status", day)
        if not os.path.exists(path):
            return None
        codes = [int(x) for x in open(path).read().split()]
        if self.calls < len(codes):
            return codes[self.calls]
        return None

    def get(self, day: str, limit: int, offset: int):
        code = self._scripted_status(day)
        self.calls += 1
        if code is not None:
            if code in RETRY_STATUSES:
                raise RetryableError(f"HTTP {code}")
            raise PageError(f"HTTP {code} for day {day} offset {offset}")
        body_path = os.path.join(self.endpoint, "body", day)
        if os.path.exists(body_path):
            return json.loads(open(body_path).read())
        if day != self._day:
            self._places, self._day = self._in_order(day), day
        page = []
        with contextlib.ExitStack() as stack:
            handles = {}
            for path, at in self._places[offset : offset + limit]:
                if path not in handles:
                    handles[path] = stack.enter_context(open(path, "rb"))
                handles[path].seek(at)
                page.append(json.loads(handles[path].readline()))
        return page

    def _in_order(self, day: str) -> list[tuple[str, int]]:
        """The file and first byte of every row of a day, in the service's order."""
        found = []
        for path in sorted(glob.glob(os.path.join(self.endpoint, f"created_day={day}", "*.json"))):
            at = 0
            with open(path, "rb") as handle:
                for line in handle:
                    if line.strip():
                        row = json.loads(line)
                        found.append((row.get("created_date") or "", row.get("unique_key") or "", path, at))
                    at += len(line)
        found.sort()
        return [(path, at) for _, _, path, at in found]


def fetch_with_retries(fetch, attempts: int, base_sleep: float, sleep=time.sleep):
    """Call ``fetch`` up to ``attempts`` times, sleeping base, 2*base, ... between tries."""
    for attempt in range(attempts):
        try:
            body = fetch()
        except RetryableError:
            if attempt == attempts - 1:
                raise PageError(f"page failed after {attempts} attempts") from None
            sleep(base_sleep * (2**attempt))
            continue
        if not isinstance(body, list):
            raise PageError("response body is not a JSON list")
        return body
    raise PageError("no attempts made")


def page_day(transport, day: str, batch_size: int, attempts: int, base_sleep: float,
             max_rows: int = 0, sleep=time.sleep) -> Iterator[dict]:
    """All rows of one day, page by page; stops on a short or empty page or at ``max_rows``."""
    offset = 0
    produced = 0
    while True:
        limit = batch_size if not max_rows else min(batch_size, max_rows - produced)
        if limit <= 0:
            return
        page = fetch_with_retries(lambda: transport.get(day, limit, offset), attempts, base_sleep, sleep)
        for row in page:
            yield row
        produced += len(page)
        if len(page) < limit:
            return
        offset += len(page)


class OpenDataReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.options = options

    def partitions(self):
        start = dt.date.fromisoformat(self.options["start"][:10])
        end = dt.date.fromisoformat(self.options["end"][:10])
        if end <= start:
            raise ValueError("end must be after start")
        return [DayPartition((start + dt.timedelta(days=i)).isoformat()) for i in range((end - start).days)]

    def _transport(self):
        if self.options.get("transport", "http") == "file":
            return FileTransport(self.options["endpoint"])
        return HttpTransport(self.options["endpoint"], self.options.get("token"), float(self.options.get("timeout", "60")))

    def read(self, partition: DayPartition):
        stamp = self.options["ingested_at"]
        for row in page_day(
            self._transport(),
            partition.day,
            int(self.options.get("batch_size", "1000")),
            int(self.options.get("attempts", "3")),
            float(self.options.get("retry_sleep_seconds", "2")),
            int(self.options.get("max_rows", "0")),
        ):
            values = [None if row.get(c) is None else str(row.get(c)) for c in SOURCE_COLUMNS]
            yield tuple(values + [stamp])


class OpenDataSource(DataSource):
    """``spark.read.format("citydesk_opendata")`` with options endpoint, start, end,
    batch_size, max_rows, token, timeout, attempts, retry_sleep_seconds,
    transport and ingested_at (the run's stamp, taken once on the driver)."""

    @classmethod
    def name(cls):
        return "citydesk_opendata"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return OpenDataReader(dict(self.options))


def register(spark) -> None:
    spark.dataSource.register(OpenDataSource)


def paged_api_extract(spark, endpoint: str, start: str, end: str, *, batch_size: int = 1000, max_rows: int = 0,
                      token: str | None = None, transport: str = "http", ingested_at: str | None = None,
                      retry_sleep_seconds: float = 2.0):
    """Rows of ``[start, end)`` from the service, stamped with one run time.

    With ``max_rows`` each day stops early at the cap and the earliest
    ``max_rows`` rows overall are kept.
    """
    from pyspark.sql import functions as F

    from citydesk.functions import parse_datetime
    from citydesk.sources.extract import stamp_ingested_at

    register(spark)
    if ingested_at is None:
        ingested_at = stamp_ingested_at(spark.range(1)).first()["ingested_at"]
    reader = spark.read.format("citydesk_opendata").options(
        endpoint=endpoint, start=start, end=end, batch_size=str(batch_size), max_rows=str(max_rows),
        transport=transport, ingested_at=ingested_at, retry_sleep_seconds=str(retry_sleep_seconds),
    )
    if token:
        reader = reader.option("token", token)
    rows = reader.load()
    if max_rows:
        rows = rows.orderBy(parse_datetime(F.col("created_date")), F.col("unique_key")).limit(max_rows)
    return rows
