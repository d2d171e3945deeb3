"""A bound in bytes on the batches in which texts go to Python tasks.

Spark bounds a batch by its number of rows only, so a run of very long texts
can fill an executor's memory.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

BATCH_BYTES = 2 << 20
SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Keep the session's batches to ``BATCH_BYTES`` (a longer text is a batch of its own), unless it has a bound already."""
    if spark.conf.get(SETTING, None) is None:
        spark.conf.set(SETTING, str(BATCH_BYTES))
