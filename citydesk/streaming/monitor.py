"""Running per-file load monitor over arriving extract lines.

A streaming aggregation keeps one small state row per file (counts and the
first bad line), so a file's result does not depend on how its lines are
split across batches. Each batch publishes the whole monitor table and an
alert table of the files that must be rejected.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citydesk.sources.ndjson import classify_lines
from citydesk.sources.tables import read_stored, write_table
from citydesk.streaming.common import LINES_SCHEMA, checkpoint_dir, read_arrivals, run_to_end

MONITOR_COLUMNS = ["file_name", "line_count", "blank_lines", "bad_lines", "first_bad_line", "accepted"]


def start_load_monitor(spark: SparkSession, source_dir: str, root: str, *, max_files: int | None = None) -> StreamingQuery:
    monitor_table = os.path.join(root, "monitor")
    alerts_table = os.path.join(root, "alerts")

    def publish(batch: DataFrame, batch_id: int) -> None:
        result = batch.withColumn("accepted", F.col("bad_lines") == F.lit(0)).select(*MONITOR_COLUMNS)
        write_table(result, monitor_table, "truncate")
        write_table(result.where(~F.col("accepted")), alerts_table, "truncate")

    lines = classify_lines(read_arrivals(spark, source_dir, LINES_SCHEMA, max_files))
    per_file = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(F.col("blank")).alias("blank_lines"),
        F.count_if(F.col("bad")).alias("bad_lines"),
        F.min(F.when(F.col("bad"), F.col("line_no"))).alias("first_bad_line"),
    )
    return (
        per_file.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir(root, "load_monitor"))
        .trigger(availableNow=True)
        .start()
    )


def monitor(spark: SparkSession, root: str) -> DataFrame:
    return read_stored(spark, os.path.join(root, "monitor"))


def alerts(spark: SparkSession, root: str) -> DataFrame:
    return read_stored(spark, os.path.join(root, "alerts"))


def run_load_monitor(spark: SparkSession, source_dir: str, root: str, max_files: int | None = None) -> DataFrame:
    run_to_end(start_load_monitor(spark, source_dir, root, max_files=max_files))
    return monitor(spark, root)
