"""Current state of every request, kept up to date from a stream of extract rows.

Each micro-batch is merged into the bucketed state table with the same
newest-version rule as the batch merge; the rule is idempotent and order
independent, so replays and restarts leave the same state. Rows without a
key go to a side table, one part per batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from citydesk.operators.current_state import merge_into_state, null_key_rows, read_state
from citydesk.sources.tables import replace_parts, write_rows
from citydesk.streaming.common import checkpoint_dir, read_arrivals, run_to_end


def start_state_upsert(spark: SparkSession, source_dir: str, root: str, *, max_files: int | None = None) -> StreamingQuery:
    state = os.path.join(root, "state")
    side = os.path.join(root, "null_keys")

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        merge_into_state(session, batch, state)
        orphans = null_key_rows(batch)
        if not orphans.isEmpty():
            folder, _ = write_rows(orphans, side)
            replace_parts(session, side, {f"batch-{batch_id}": [folder]})

    rows = read_arrivals(spark, source_dir, max_files=max_files)
    return (
        rows.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint_dir(root, "state_upsert"))
        .trigger(availableNow=True)
        .start()
    )


def current_state(spark: SparkSession, root: str) -> DataFrame:
    return read_state(spark, os.path.join(root, "state"))


def run_state_upsert(spark: SparkSession, source_dir: str, root: str, max_files: int | None = None) -> DataFrame:
    run_to_end(start_state_upsert(spark, source_dir, root, max_files=max_files))
    return current_state(spark, root)
