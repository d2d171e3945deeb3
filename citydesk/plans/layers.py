"""Scheduled runs: publishing the layers, the raw quality report and the nightly refresh."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citydesk.operators import checks, profiling
from citydesk.operators.marts import MART_BUILDERS, MART_NAMES
from citydesk.operators.staging import stage_requests, staging_view_sql
from citydesk.plans.common import extract_lines, narrow_staging, raw
from citydesk.schema import RAW_COLUMNS, RAW_SCHEMA
from citydesk.sources import file_loads
from citydesk.sources.tables import committed_version, materialize, new_work_dir, read_stored, stored_folders, write_table

LAYERS = ("raw", "staging", "marts")
RAW_TABLE = "raw.request_extract"


def ensure_layers(spark: SparkSession, root: str) -> None:
    """Create the raw, staging and mart databases if missing, stored below ``root``."""
    for layer in LAYERS:
        location = os.path.join(root, f"{layer}.db")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}` LOCATION '{location}'")


def point_table(spark: SparkSession, name: str, location: str, schema) -> None:
    """Let catalog table ``name`` read the Parquet data at ``location``.

    An existing table is switched by one change of its location, so readers see
    the old rows or the new ones, and a failure leaves the old ones. (A session
    that has read the table before sees the old ones until it refreshes it.) It is only
    created anew when its columns differ. The schema is declared, never
    inferred, so an empty table publishes too; columns that the data is laid out
    by are found from its folders.
    """
    columns = [(f.name, f.dataType.simpleString()) for f in schema.fields]
    if spark.catalog.tableExists(name):
        if sorted((f.name, f.dataType.simpleString()) for f in spark.table(name).schema.fields) == sorted(columns):
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE {name}")
    declared = ", ".join(f"`{column}` {kind}" for column, kind in columns)
    spark.sql(f"CREATE TABLE {name} ({declared}) USING parquet LOCATION '{location}'")


def publish_table(spark: SparkSession, name: str, table_path: str, schema) -> None:
    """Point catalog table ``name`` at the newest committed data of a stored table."""
    newest = stored_folders(committed_version(spark, table_path))[-1]
    point_table(spark, name, os.path.join(table_path, newest), schema)


def publish_staging(spark: SparkSession) -> None:
    """The staging relation as a stored view over the raw table, for all sessions of the catalog."""
    spark.sql(f"CREATE OR REPLACE VIEW staging.stage_requests AS {staging_view_sql(RAW_TABLE)}")


# Marts stored partitioned by creation date, so date-range slices read only their days.
DATE_PARTITIONED = {"daily_borough_summary", "hourly_complaint_summary", "daily_geography_complaint_summary"}


def write_mart(mart: DataFrame, name: str, path: str) -> None:
    """Store a mart, dated ones in a folder for each creation date.

    Spark deals the rows by date before it writes, so a day has few files, and a
    very large day still goes to several tasks.
    """
    if name in DATE_PARTITIONED:
        write_table(mart.hint("rebalance", "created_date"), path, partition_by=["created_date"])
    else:
        write_table(mart, path)


def publish_marts(spark: SparkSession, r: DataFrame, root: str) -> dict[str, DataFrame]:
    """Stage ``r`` once, write all marts, then publish them; return the stored marts.

    Marts are swapped into the catalog only when the last one is complete, so
    one that fails leaves all previous tables in place.
    """
    ensure_layers(spark, root)
    inputs = narrow_staging(stage_requests(r))
    stored, written = {}, {}
    for name in MART_NAMES:
        path = os.path.join(root, "marts.db", name)
        mart = MART_BUILDERS[name](inputs)
        write_mart(mart, name, path)
        written[name] = (path, mart.schema)
        stored[name] = read_stored(spark, path, mart.schema).select(*mart.columns)
    for name, place in written.items():
        publish_table(spark, f"marts.{name}", *place)
    return stored


def publish_layers(spark: SparkSession, r: DataFrame, root: str, location: str) -> dict[str, DataFrame]:
    """Publish raw requests ``r``, stored at ``location``, their staging view and all marts; return the stored marts."""
    ensure_layers(spark, root)
    point_table(spark, RAW_TABLE, location, RAW_SCHEMA)
    publish_staging(spark)
    return publish_marts(spark, r, root)


def build_all_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Publish staging and the five marts in their layers; one row per mart with its totals."""
    location = os.path.join(folder, "request_extract.parquet")
    stored = publish_layers(spark, raw(spark, folder), new_work_dir(spark, "layers"), location)
    return reduce(
        DataFrame.unionByName,
        [
            df.agg(
                F.count(F.lit(1)).alias("row_count"),
                F.coalesce(F.sum("request_count"), F.lit(0)).cast("long").alias("request_total"),
            ).select(F.lit(name).alias("mart_name"), "row_count", "request_total")
            for name, df in stored.items()
        ],
    )


# Profiles of the quality report, each computed by one global aggregation.
REPORT_PROFILES = {
    "raw_load_summary": profiling.load_summary,
    "key_uniqueness": profiling.key_uniqueness,
    "date_coverage": profiling.date_coverage,
    "missingness_profile": profiling.missingness_profile,
    "date_logic_checks": profiling.date_logic_checks,
    "closure_time_summary": profiling.closure_time_summary,
    "coordinate_sanity": profiling.coordinate_sanity,
}


def _as_text(df: DataFrame) -> DataFrame:
    """Every column of a one-row profile as text, then one row per measure."""
    cols = df.columns
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    text = df.select(*[F.col(c).cast("string").alias(c) for c in cols])
    return text.select(F.expr(f"stack({len(cols)}, {stack}) AS (measure, value)"))


def raw_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the raw profile suite, store each profile, and return all measures as text."""
    root = new_work_dir(spark, "quality-report")
    profiles = profiling.single_pass_profiles(raw(spark, folder), store=materialize)
    parts = []
    for name in REPORT_PROFILES:
        path = os.path.join(root, name)
        write_table(profiles[name], path, "truncate")
        parts.append(_as_text(read_stored(spark, path)).select(F.lit(name).alias("profile"), "measure", "value"))
    return reduce(DataFrame.unionByName, parts)


def nightly_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Load new extract files, rebuild staging and marts, run and store the data tests."""
    root = new_work_dir(spark, "nightly")
    return nightly_run(spark, extract_lines(spark, folder), root)


def nightly_run(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """One scheduled run over the store at ``root``; safe to repeat on the same files."""
    file_root = os.path.join(root, "files")
    file_loads.load_files(spark, lines, file_root)
    raw_path = os.path.join(root, "raw.db", "request_extract")
    write_table(file_loads.loaded_rows(spark, file_root).select(*RAW_COLUMNS), raw_path)
    r = read_stored(spark, raw_path, RAW_SCHEMA)
    ensure_layers(spark, root)
    publish_table(spark, RAW_TABLE, raw_path, RAW_SCHEMA)
    publish_staging(spark)
    stored = publish_marts(spark, r, root)
    report = checks.run_data_tests(r, narrow_staging(stage_requests(r)), stored)
    path = os.path.join(root, "test_report")
    write_table(report, path, "truncate")
    return read_stored(spark, path)


def _build_all_marts_sql() -> str:
    from citydesk.operators import marts as m

    sources = {
        "daily_borough_summary": m.DAILY_BOROUGH_SUMMARY_SQL,
        "complaint_type_summary": m.COMPLAINT_TYPE_SUMMARY_SQL,
        "agency_performance": m.AGENCY_PERFORMANCE_SQL,
        "hourly_complaint_summary": m.HOURLY_COMPLAINT_SUMMARY_SQL,
        "daily_geography_complaint_summary": m.DAILY_GEOGRAPHY_COMPLAINT_SUMMARY_SQL,
    }
    return " UNION ALL ".join(
        f"SELECT '{name}' AS mart_name, count(*)::BIGINT AS row_count, "
        f"coalesce(sum(request_count), 0)::BIGINT AS request_total FROM ({sql}) x"
        for name, sql in sources.items()
    )


# DuckDB reference SQL: row count and request total of each published mart.
BUILD_ALL_MARTS_SQL = _build_all_marts_sql()
