"""Streaming count of distinct requests per creation hour with a 72-hour lateness limit.

A row's lateness is its ingest instant minus its creation time read as UTC.
Rows more than 72 hours late go to a side output and are counted per hour;
the others are deduplicated per (hour, request) by a stateful operator whose
state is bounded by a watermark on the ingest time. What is left is stored one part
per batch id, so a replayed batch replaces its own part, and the count of an hour
is that of the different requests stored for it.

The watermark trails the newest ingest time by 73 hours (the limit plus the
hour cut). Creation times do not move it, so a row dated far in the future
cannot make later rows late. Such a row can come again after its state is gone;
it is then stored twice and still counted once.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citydesk.functions import hour_of, parse_datetime
from citydesk.sources.tables import committed_version, read_stored
from citydesk.streaming.common import checkpoint_dir, part_sink, read_arrivals, run_to_end

LATENESS_LIMIT_HOURS = 72
INGEST_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\+00:00$"


def ingest_instant(c: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss+00:00`` as a UTC wall-clock time; NULL if it does not parse."""
    return F.when(c.rlike(INGEST_PATTERN), F.substring(c, 1, 19).try_cast("timestamp_ntz"))


def utc_instant(ntz: Column) -> Column:
    """A zone-less time read as UTC, as an absolute timestamp (for event-time watermarks)."""
    seconds = (
        F.datediff(ntz.cast("date"), F.lit("1970-01-01").cast("date")).cast("long") * 86400
        + F.hour(ntz) * 3600
        + F.minute(ntz) * 60
        + F.second(ntz)
    )
    return F.timestamp_seconds(seconds)


def classify(rows: DataFrame) -> DataFrame:
    """Rows with a key and a parsed creation time, tagged with their hour and lateness."""
    created = parse_datetime(F.col("created_date"))
    ingested = ingest_instant(F.col("ingested_at"))
    limit = F.make_dt_interval(F.lit(0), F.lit(LATENESS_LIMIT_HOURS))
    return rows.select(
        "unique_key",
        hour_of(created).alias("created_hour"),
        ingested.alias("_ingested"),
        (ingested - created > limit).alias("late"),
    ).where(F.col("unique_key").isNotNull() & F.col("created_hour").isNotNull())


def start_hourly_counts(spark: SparkSession, source_dir: str, root: str, *, max_files: int | None = None) -> list[StreamingQuery]:
    rows = classify(read_arrivals(spark, source_dir, max_files=max_files))
    kept = (
        rows.where(F.col("_ingested").isNotNull() & ~F.col("late"))
        # The watermark follows ingest times: a row dated far in the future cannot make later rows late.
        .withColumn("_event", utc_instant(F.col("_ingested")))
        .withWatermark("_event", f"{LATENESS_LIMIT_HOURS + 1} hours")
        .dropDuplicatesWithinWatermark(["created_hour", "unique_key"])
    )
    late = rows.where(F.col("late"))
    kept_q = (
        kept.writeStream.foreachBatch(
            part_sink(os.path.join(root, "hour_requests"), lambda b: b.select("created_hour", "unique_key"))
        )
        .option("checkpointLocation", checkpoint_dir(root, "hour_requests"))
        .trigger(availableNow=True)
        .start()
    )
    late_q = (
        late.writeStream.foreachBatch(
            part_sink(os.path.join(root, "late_rows"), lambda b: b.select("created_hour", "unique_key"))
        )
        .option("checkpointLocation", checkpoint_dir(root, "late_rows"))
        .trigger(availableNow=True)
        .start()
    )
    return [kept_q, late_q]


def hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Final per-hour distinct requests and rows dropped for lateness."""
    requests_path = os.path.join(root, "hour_requests")
    late_path = os.path.join(root, "late_rows")
    counts = read_stored(spark, requests_path, "created_hour timestamp_ntz, unique_key string").groupBy(
        "created_hour"
    ).agg(F.count_distinct("unique_key").alias("request_count"))
    if committed_version(spark, late_path) is None:
        late = spark.createDataFrame([], "created_hour timestamp_ntz, late_rows_dropped bigint")
    else:
        late = read_stored(spark, late_path, "created_hour timestamp_ntz, unique_key string").groupBy(
            "created_hour"
        ).agg(F.count(F.lit(1)).alias("late_rows_dropped"))
    return counts.join(late, "created_hour", "left").select(
        "created_hour",
        "request_count",
        F.coalesce(F.col("late_rows_dropped"), F.lit(0)).cast("long").alias("late_rows_dropped"),
    )


def late_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_stored(spark, os.path.join(root, "late_rows"), "created_hour timestamp_ntz, unique_key string")


def run_hourly_counts(spark: SparkSession, source_dir: str, root: str, max_files: int | None = None) -> DataFrame:
    for q in start_hourly_counts(spark, source_dir, root, max_files=max_files):
        run_to_end(q)
    return hourly_counts(spark, root)


def _reference_sql() -> str:
    from citydesk.operators.staging import STAGED_REQUESTS_CTE_SQL

    return STAGED_REQUESTS_CTE_SQL + f"""
    , r AS (SELECT unique_key, date_trunc('hour', c_ts) AS created_hour,
        CASE WHEN regexp_full_match(ingested_at, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}[+]00:00')
          THEN TRY_CAST(substr(ingested_at, 1, 19) AS TIMESTAMP) END AS ing, c_ts
      FROM src WHERE unique_key IS NOT NULL AND c_ts IS NOT NULL),
    t AS (SELECT *, ing - c_ts > INTERVAL {LATENESS_LIMIT_HOURS} HOURS AS late FROM r)
    SELECT created_hour, count(DISTINCT unique_key) FILTER (WHERE ing IS NOT NULL AND NOT late)::BIGINT
        AS request_count,
      count(*) FILTER (WHERE late)::BIGINT AS late_rows_dropped
    FROM t GROUP BY created_hour
    HAVING count(*) FILTER (WHERE ing IS NOT NULL AND NOT late) > 0
    """


# DuckDB reference SQL of the final hourly counts over request_extract.
HOURLY_REQUEST_COUNTS_SQL = _reference_sql()
