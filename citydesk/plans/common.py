"""Shared inputs of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citydesk.operators.marts import build_marts
from citydesk.operators.staging import stage_requests
from citydesk.sources.tables import materialize as store_once
from citydesk.sources.tables import read_raw_requests, read_table


def raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw_requests(spark, folder)


def staged(spark: SparkSession, folder: str) -> DataFrame:
    return stage_requests(read_raw_requests(spark, folder))


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared work folder and continue from the stored rows."""
    return store_once(df)


# Staging columns the marts and the staging tests read. Persisting only
# these keeps the one materialised copy narrow (free text such as
# resolution_description is never needed).
MART_INPUT_COLUMNS = [
    "unique_key",
    "created_datetime",
    "borough",
    "agency",
    "agency_name",
    "complaint_type",
    "status",
    "council_district",
    "community_board",
    "is_closed",
    "has_valid_coordinates",
    "days_to_close",
    "is_late",
]


def narrow_staging(stg: DataFrame) -> DataFrame:
    """The staging columns the marts need, parsed once and checkpointed."""
    return materialize(stg.select(*MART_INPUT_COLUMNS))


def build_marts_once(stg: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """(narrow checkpointed staging, the five marts built from it and checkpointed)."""
    inputs = narrow_staging(stg)
    return inputs, {name: materialize(df) for name, df in build_marts(inputs).items()}


def stored_marts(stg: DataFrame) -> dict[str, DataFrame]:
    """All five marts from one parse of the raw rows, each computed once and checkpointed."""
    return build_marts_once(stg)[1]


def population(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "district_population")


def extract_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "extract_lines")
