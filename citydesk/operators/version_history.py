"""The stored history of requests: every state that one had across extract runs.

A version lasts as long as a request's extracts agree in all columns but the
ingest time. The stored rows also keep all ingest times at which a version was
seen, so they hold everything that the history was made from, and a later load
gives the same table as one load of all rows, even when it brings rows of
earlier runs. The table is kept in a fixed number of parts by request number; a
load reads and replaces only the parts that its requests fall into.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citydesk.operators.current_state import RANKED
from citydesk.schema import RAW_COLUMNS
from citydesk.sources.tables import committed_version, materialize, read_stored, replace_parts, write_rows

STATE_COLUMNS = [c for c in RAW_COLUMNS if c not in ("unique_key", "ingested_at")]
#: Parts of the table; also the most that one load replaces.
PARTS = 256
STORED_SCHEMA = (
    "unique_key string, version_no bigint, valid_from string, valid_to string, changed_columns array<string>, seen_at array<string>, "
    + ", ".join(f"{c} string" for c in STATE_COLUMNS)
    + ", key_part int"
)
HISTORY_COLUMNS = ["unique_key", "version_no", "valid_from", "valid_to", "changed_columns", *STATE_COLUMNS]


def _part() -> Column:
    return F.pmod(F.xxhash64("unique_key"), F.lit(PARTS)).cast("int")


def versions(rows: DataFrame) -> DataFrame:
    """The versions of each request among raw rows, with the part of the table and the ingest times at which each was seen."""
    # Dealt by part of the table once: all steps below and the write by parts keep rows where they are.
    dealt = rows.where(F.col("unique_key").isNotNull()).withColumn("key_part", _part()).repartition(PARTS, "key_part")
    seen = (
        dealt.groupBy("key_part", "unique_key", "ingested_at")
        .agg(F.max(F.struct(*STATE_COLUMNS)).alias("state"))
    )
    request = ["key_part", "unique_key"]
    in_order = Window.partitionBy(*request).orderBy("ingested_at")
    seen = seen.withColumn("before", F.lag("state").over(in_order))
    first = F.row_number().over(in_order) == 1
    changed = F.array_compact(F.array(*[F.when(~F.col("state")[c].eqNullSafe(F.col("before")[c]), F.lit(c)) for c in STATE_COLUMNS]))
    seen = seen.withColumn("changed", F.when(first, F.array().cast("array<string>")).when(F.size(changed) > 0, changed))
    seen = seen.withColumn("version_no", F.count("changed").over(in_order))
    found = seen.groupBy(*request, "version_no").agg(
        F.min("ingested_at").alias("valid_from"),
        F.first("changed", ignorenulls=True).alias("changed_columns"),
        F.sort_array(F.collect_list("ingested_at")).alias("seen_at"),
        F.first("state").alias("state"),
    )
    following = F.lead("valid_from").over(Window.partitionBy(*request).orderBy("version_no"))
    return found.withColumn("valid_to", following).select(*HISTORY_COLUMNS[:5], "seen_at", "state.*", "key_part")


def _rows_of(history: DataFrame) -> DataFrame:
    """The raw rows that a stored history was made from."""
    return history.withColumn("ingested_at", F.explode("seen_at")).select(*RAW_COLUMNS)


def extend_history(spark: SparkSession, rows: DataFrame, table: str) -> int:
    """Add raw rows to the stored history; returns how many parts of it were replaced."""
    rows = materialize(rows.where(F.col("unique_key").isNotNull()).select("unique_key", *RANKED), "history-rows")
    touched = sorted(r.part for r in rows.select(_part().alias("part")).distinct().collect())  # at most PARTS
    if not touched:
        return 0
    current = committed_version(spark, table) or {"parts": {}}
    stored = [str(part) for part in touched if str(part) in current["parts"]]
    if stored:
        rows = rows.unionByName(_rows_of(read_stored(spark, table, STORED_SCHEMA, parts=stored)))
    folder, _ = write_rows(versions(rows), table, partition_by=["key_part"])
    replace_parts(spark, table, {str(part): [f"key_part={part}/{folder}"] for part in touched})
    return len(touched)


def read_history(spark: SparkSession, table: str) -> DataFrame:
    """All versions with the time from and to which each was valid (as text of the ingest times)."""
    if committed_version(spark, table) is None:
        return spark.createDataFrame([], STORED_SCHEMA).select(*HISTORY_COLUMNS)
    return read_stored(spark, table, STORED_SCHEMA).select(*HISTORY_COLUMNS)
