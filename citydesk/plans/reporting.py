"""Mart, profile and check jobs over the request tables in a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from citydesk.operators import checks, marts, profiling
from citydesk.plans.common import build_marts_once, raw, staged, stored_marts
from citydesk.sources.tables import new_work_dir, read_stored, read_table, write_table


def stage_requests(spark: SparkSession, folder: str) -> DataFrame:
    return staged(spark, folder)


def daily_borough_summary(spark: SparkSession, folder: str) -> DataFrame:
    return marts.daily_borough_summary(staged(spark, folder))


def complaint_type_summary(spark: SparkSession, folder: str) -> DataFrame:
    return marts.complaint_type_summary(staged(spark, folder))


def agency_performance(spark: SparkSession, folder: str) -> DataFrame:
    return marts.agency_performance(staged(spark, folder))


def hourly_complaint_summary(spark: SparkSession, folder: str) -> DataFrame:
    return marts.hourly_complaint_summary(staged(spark, folder))


def daily_geography_complaint_summary(spark: SparkSession, folder: str) -> DataFrame:
    return marts.daily_geography_complaint_summary(staged(spark, folder))


def monthly_borough_summary(spark: SparkSession, folder: str) -> DataFrame:
    return marts.monthly_borough_summary(staged(spark, folder))


# Profiles of the raw table.


def raw_load_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.load_summary(raw(spark, folder))


def key_uniqueness(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.key_uniqueness(raw(spark, folder))


def schema_listing(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.schema_listing(spark, read_table(spark, folder, "request_extract"))


def date_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.date_coverage(raw(spark, folder))


def missingness_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.missingness_profile(raw(spark, folder))


def status_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.status_distribution(raw(spark, folder))


def borough_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.borough_distribution(raw(spark, folder))


def top_agencies(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.top_agencies(raw(spark, folder))


def top_complaint_types(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.top_complaint_types(raw(spark, folder))


def date_logic_checks(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.date_logic_checks(raw(spark, folder))


def closure_time_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.closure_time_summary(raw(spark, folder))


def coordinate_sanity(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.coordinate_sanity(raw(spark, folder))


def requests_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.requests_by_hour(raw(spark, folder))


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.duplicate_keys(raw(spark, folder))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.column_profile(raw(spark, folder))


def status_closure_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.status_closure_consistency(raw(spark, folder))


def agency_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.agency_name_conflicts(raw(spark, folder))


# Data-quality checks.


def not_null_violations(spark: SparkSession, folder: str) -> DataFrame:
    return checks.not_null_violations(raw(spark, folder))


def unique_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return checks.unique_key_violations(raw(spark, folder))


def reconcile_mart_totals(spark: SparkSession, folder: str) -> DataFrame:
    stg, stored = build_marts_once(staged(spark, folder))
    return checks.reconcile_mart_totals(stg, stored)


def negative_metric_check(spark: SparkSession, folder: str) -> DataFrame:
    stg = staged(spark, folder)
    return checks.negative_metric_check(
        {
            "daily_borough_summary": marts.daily_borough_summary(stg),
            "complaint_type_summary": marts.complaint_type_summary(stg),
            "agency_performance": marts.agency_performance(stg),
        }
    )


def mart_invariants(spark: SparkSession, folder: str) -> DataFrame:
    return checks.mart_invariants(stored_marts(staged(spark, folder)))


def run_data_tests(spark: SparkSession, folder: str) -> DataFrame:
    """All 27 data tests; the report is stored in the shared work folder and read back."""
    stg, stored = build_marts_once(staged(spark, folder))
    report = checks.run_data_tests(raw(spark, folder), stg, stored)
    path = os.path.join(new_work_dir(spark, "data-tests"), "test_report")
    write_table(report, path, "truncate")
    return read_stored(spark, path)
