"""Loading a folder of NDJSON extract files from storage into the raw table.

Files are read in splits and checked line by line; a file with a bad line adds
no row, however large it is and wherever the line stands. The table's data
keeps each row's file beside the 22 raw columns, for the report, and the table
is declared with these columns alone.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citydesk.operators.profiling import load_summary_measures
from citydesk.plans.layers import RAW_TABLE, ensure_layers, publish_table
from citydesk.schema import RAW_COLUMNS, RAW_SCHEMA
from citydesk.sources.ndjson import line_is_blank, line_is_good, parse_lines, read_file_lines
from citydesk.sources.tables import materialize, read_stored, write_table

FILE_SCHEMA = ", ".join(f"{c} string" for c in ["file_name", *RAW_COLUMNS])


def load_extract_folder(spark: SparkSession, path: str, root: str) -> DataFrame:
    """Replace the raw table below ``root`` with the folder's good files; one row per file with what it added."""
    ensure_layers(spark, root)
    lines = read_file_lines(spark, path)
    bad = ~line_is_blank(F.col("line")) & ~line_is_good(F.col("line"))
    files = materialize(lines.groupBy("file_name").agg((F.count_if(bad) == 0).alias("loaded")), "checked-files")
    good = lines.join(files.where("loaded"), "file_name", "left_semi").where(~line_is_blank(F.col("line")))
    table = os.path.join(root, "raw.db", "request_extract")
    write_table(parse_lines(good, keep=["file_name"]), table, "truncate")
    publish_table(spark, RAW_TABLE, table, RAW_SCHEMA)
    added = read_stored(spark, table, FILE_SCHEMA).groupBy("file_name").agg(*load_summary_measures())
    counts = {"total_rows", "distinct_unique_keys", "rows_missing_closed_date", "rows_missing_coordinates"}
    return files.join(added, "file_name", "left").select(
        "file_name",
        "loaded",
        *[F.coalesce(c, F.lit(0)).alias(c) if c in counts else F.col(c) for c in added.columns if c != "file_name"],
    )
