"""Dashboard jobs. They read published marts, so a page never aggregates raw requests.

A mart is published once for each state of the raw table: its folder is named
after the raw files' names, sizes and times, so changed files give a new mart and
unchanged ones are read again. Dated marts are laid out by creation date, and a
page for a range of dates reads those days only.

Marts lie below ``root``, or below the session's checkpoint folder if none is
given. Give a lasting ``root`` to share them between sessions.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citydesk.operators import reports
from citydesk.operators.marts import MART_BUILDERS, slicer_cube
from citydesk.plans.common import raw, staged
from citydesk.plans.layers import publish_layers, write_mart
from citydesk.sources.tables import new_work_dir, read_stored, table_exists, work_root


def raw_state(spark: SparkSession, folder: str) -> str:
    """A name for the present files of the raw table. Only their listing is read."""
    path = os.path.join(folder, "request_extract.parquet")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    found = files.select(F.xxhash64("path", "modificationTime", "length").alias("file"))
    state = found.agg(F.count("file").alias("files"), F.bit_xor("file").alias("names")).first()
    return f"{state.files}-{(state.names or 0) & 0xFFFFFFFFFFFFFFFF:016x}"


def published_mart(spark: SparkSession, folder: str, name: str, root: str | None = None) -> DataFrame:
    """A mart as published for the folder's raw table; it is built first if that has changed."""
    path = os.path.join(root or work_root(spark), "dashboards", raw_state(spark, folder), name)
    mart = MART_BUILDERS[name](staged(spark, folder))
    if not table_exists(spark, path):
        write_mart(mart, name, path)
    return read_stored(spark, path, mart.schema).select(*mart.columns)


def slice_geography_mart(
    spark: SparkSession, folder: str, dates: tuple[str, str] = ("2026-02-01", "2026-02-14"), borough: str = "EASTBANK"
) -> DataFrame:
    """The geography mart's rows for a range of dates and a borough."""
    return reports.slice_mart(published_mart(spark, folder, "daily_geography_complaint_summary"), dates=dates, borough=borough)


def citywide_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return reports.citywide_kpis(published_mart(spark, folder, "daily_borough_summary"))


def daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_trend(published_mart(spark, folder, "daily_borough_summary"))


def borough_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return reports.borough_comparison(published_mart(spark, folder, "daily_borough_summary"))


def borough_daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.borough_daily_trend(published_mart(spark, folder, "daily_borough_summary"))


def borough_date_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return reports.borough_date_matrix(published_mart(spark, folder, "daily_borough_summary"))


def rank_complaint_types(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rank_complaint_types(published_mart(spark, folder, "complaint_type_summary"))


def complaint_type_detail(spark: SparkSession, folder: str) -> DataFrame:
    return reports.complaint_type_detail(published_mart(spark, folder, "complaint_type_summary"))


def rank_agencies(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rank_agencies(published_mart(spark, folder, "agency_performance"))


def agency_detail(spark: SparkSession, folder: str) -> DataFrame:
    return reports.agency_detail(published_mart(spark, folder, "agency_performance"))


def drill_down_council_district(spark: SparkSession, folder: str) -> DataFrame:
    """Daily counts per council district, added up from the geography mart."""
    geo = published_mart(spark, folder, "daily_geography_complaint_summary")
    return reports.drill_down(geo, ["created_date", "council_district"])


def refresh_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Publish staging and all marts, then every figure of the dashboard's pages, read from those marts."""
    marts = publish_layers(spark, raw(spark, folder), new_work_dir(spark, "dashboard"), os.path.join(folder, "request_extract.parquet"))
    return reports.page_figures(marts)


def dashboard_slicer_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Exact measures for every combination of the dashboard's slicers, stored as a table and read back."""
    cube = slicer_cube(staged(spark, folder))
    path = os.path.join(new_work_dir(spark, "dashboard"), "slicer_cube")
    write_mart(cube, "slicer_cube", path)
    return read_stored(spark, path, cube.schema)
