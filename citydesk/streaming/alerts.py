"""One alert for each request that passes its due date while still open.

The stream delivers rows by ingest day, in any order within a day. A version of
a request falls due at the later of its due time and its ingest time, unless a
newer version was ingested by then. That is certain for all moments before the
newest day of earlier batches, so the last rows of a day can still come in the
batch after the one that begins the next day. No further row of the request is
needed. Once the newest day has been delivered whole, ``close_day`` moves the
clock on to its last ingest time.

Between batches a stored table keeps the versions that are not decided yet: those
that wait for their moment, and those whose day may still bring newer rows. Each
batch writes its own part of that table and of the alerts from the part of the
batch before, so a repeated batch replaces both and raises no alert twice.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citydesk.functions import parse_datetime
from citydesk.operators.current_state import RANKED
from citydesk.operators.staging import flag_closed
from citydesk.schema import RAW_COLUMNS
from citydesk.sources.tables import commit_parts, committed_version, read_stored, replace_parts, write_rows, write_table
from citydesk.streaming.common import checkpoint_dir, read_arrivals, run_to_end
from citydesk.streaming.hourly import ingest_instant

ALERTS_SCHEMA = "unique_key string, agency string, due_datetime timestamp_ntz, alerted_at timestamp_ntz"
CLOCK_SCHEMA = "last_time timestamp_ntz"
#: Undecided versions with the moment of their alert, if any, and one row without a request that holds the clock:
#: the newest day so far, and the time before which all moments are decided.
UNDECIDED_SCHEMA = ", ".join(f"{c} string" for c in RAW_COLUMNS) + ", moment timestamp_ntz, newest timestamp_ntz, decided timestamp_ntz"
#: Columns that decide between rows of one request and ingest time, the greatest winning.
TIE_COLUMNS = RANKED[1:]
START = dt.datetime(1, 1, 1)


def _at(time: dt.datetime) -> Column:
    return F.lit(time.isoformat()).cast("timestamp_ntz")


def _versions(rows: DataFrame) -> DataFrame:
    """One row per request and ingest time, with the moment at which it raises an alert if nothing newer comes."""
    # Dealt by request once, for both the choice between rows and the look at the next version.
    best = rows.repartition("unique_key").groupBy("unique_key", "ingested_at").agg(F.max(F.struct(*TIE_COLUMNS)).alias("row"))
    ingested, due = ingest_instant(F.col("ingested_at")), parse_datetime(F.col("due_date"))
    following = F.lead(ingested).over(Window.partitionBy("unique_key").orderBy("ingested_at"))
    moment = F.when(~flag_closed(F.col("closed_date")) & due.isNotNull(), F.greatest(due, ingested))
    found = best.select("unique_key", "ingested_at", "row.*").withColumn("following", following).withColumn("moment", moment)
    stands = F.col("following").isNull() | (F.col("moment") < F.col("following"))
    return found.select(*RAW_COLUMNS, F.when(stands, F.col("moment")).alias("moment"))


def _take_in(batch: DataFrame, batch_id: int, root: str) -> None:
    """Add a batch to the undecided versions, and store the alerts whose moment has passed."""
    spark = batch.sparkSession
    table, alerts = os.path.join(root, "undecided"), os.path.join(root, "alerts")
    current = committed_version(spark, table)
    earlier = {int(k): v for k, v in current["parts"].items() if int(k) < batch_id} if current else {}
    ingested = ingest_instant(F.col("ingested_at"))
    rows = batch.where(F.col("unique_key").isNotNull() & ingested.isNotNull()).select(*RAW_COLUMNS)
    newest = before = START
    if earlier:
        last = max(earlier)
        earlier = {str(last): earlier[last]}
        stored = read_stored(spark, table, UNDECIDED_SCHEMA, parts=[str(last)])
        newest, before = stored.where("unique_key IS NULL").select("newest", "decided").first()
        waiting = stored.where((ingested >= _at(before)) | (F.col("moment") >= _at(before)))
        rows = rows.where(ingested >= _at(before)).unionByName(waiting.where("unique_key IS NOT NULL").select(*RAW_COLUMNS))
    arrived, closed = batch.agg(F.max(F.when(F.col("unique_key").isNotNull(), ingested)), F.max("last_time")).first()
    decided = max(before, newest, closed + dt.timedelta(microseconds=1) if closed else START)
    if arrived:
        newest = max(newest, dt.datetime.combine(arrived, dt.time()))
    undecided = _versions(rows).where(F.col("moment").isNotNull() | (ingested >= _at(decided)))
    clock = spark.range(1).select(_at(newest).alias("newest"), _at(decided).alias("decided"))
    folder, _ = write_rows(undecided.unionByName(clock, allowMissingColumns=True), table)
    # The part before stays for a batch that is repeated.
    commit_parts(spark, table, earlier | {str(batch_id): [folder]}, current)
    passed = (
        read_stored(spark, table, UNDECIDED_SCHEMA, parts=[str(batch_id)])
        .where(F.col("moment") < _at(decided))
        .groupBy("unique_key")
        .agg(F.min(F.struct(F.col("moment"), "agency", "due_date")).alias("first"))
        .select("unique_key", "first.agency", parse_datetime(F.col("first.due_date")).alias("due_datetime"), F.col("first.moment").alias("alerted_at"))
    )
    part = f"batch-{batch_id}"
    known = committed_version(spark, alerts)
    others = [k for k in known["parts"] if k != part] if known else []
    if others:
        passed = passed.join(read_stored(spark, alerts, ALERTS_SCHEMA, parts=others).select("unique_key"), "unique_key", "left_anti")
    folder, _ = write_rows(passed, alerts)
    replace_parts(spark, alerts, {part: [folder]})


def start_overdue_alerts(spark: SparkSession, source_dir: str, root: str, *, max_files: int | None = None) -> StreamingQuery:
    """Process what has arrived; alerts go to the table ``alerts`` below ``root``."""
    closed = os.path.join(root, "closed_days")
    if committed_version(spark, closed) is None:
        write_table(spark.createDataFrame([], CLOCK_SCHEMA), closed)
    rows = read_arrivals(spark, source_dir, max_files=max_files)
    # Closed days come as rows without a request, so that they start a batch of their own.
    rows = rows.unionByName(read_arrivals(spark, closed, CLOCK_SCHEMA), allowMissingColumns=True)
    return (
        rows.writeStream.foreachBatch(lambda batch, batch_id: _take_in(batch, batch_id, root))
        .option("checkpointLocation", checkpoint_dir(root, "alerts"))
        .trigger(availableNow=True)
        .start()
    )


def close_day(spark: SparkSession, source_dir: str, root: str) -> None:
    """State that the newest ingest day has been delivered whole."""
    arrived = spark.read.schema("ingested_at string").option("recursiveFileLookup", "true").parquet(source_dir)
    newest = arrived.agg(F.max(ingest_instant(F.col("ingested_at"))).alias("last_time"))
    write_table(newest.where("last_time IS NOT NULL"), os.path.join(root, "closed_days"), "append")


def overdue_alerts(spark: SparkSession, root: str) -> DataFrame:
    """All alerts so far."""
    table = os.path.join(root, "alerts")
    if committed_version(spark, table) is None:
        return spark.createDataFrame([], ALERTS_SCHEMA)
    return read_stored(spark, table, ALERTS_SCHEMA)


def run_overdue_alerts(spark: SparkSession, source_dir: str, root: str, max_files: int | None = None) -> DataFrame:
    """Process all arrivals, of which the newest day is whole, and return the alerts."""
    run_to_end(start_overdue_alerts(spark, source_dir, root, max_files=max_files))
    close_day(spark, source_dir, root)
    run_to_end(start_overdue_alerts(spark, source_dir, root, max_files=max_files))
    return overdue_alerts(spark, root)
