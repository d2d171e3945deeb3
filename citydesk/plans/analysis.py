"""Analysis jobs: area rates, trends, spikes, grids, sketches and samples."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from citydesk.operators import analytics, board_map, clusters, hotspots, marts, models, reports, restatements, sampling, sketches, survival
from citydesk.operators.current_state import latest_versions
from citydesk.operators.staging import stage_requests
from citydesk.plans.common import materialize, population, raw, staged
from citydesk.sources.tables import new_work_dir, read_stored, read_table, write_table


def requests_per_10k_residents(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.requests_per_10k_residents(staged(spark, folder), population(spark, folder))


def rolling_daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    trend = reports.daily_trend(marts.daily_borough_summary(staged(spark, folder)))
    return analytics.rolling_daily_trend(trend)


def complaint_spike_detection(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.complaint_spike_detection(staged(spark, folder))


def geo_grid_density(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.geo_grid_density(staged(spark, folder))


def zip_level_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.zip_level_summary(staged(spark, folder))


def open_backlog_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.open_backlog_by_day(stage_requests(latest_versions(raw(spark, folder))))


def closure_curve_by_agency(spark: SparkSession, folder: str) -> DataFrame:
    return survival.closure_curve_by_agency(stage_requests(latest_versions(raw(spark, folder))))


def board_response_equity(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.board_response_equity(stage_requests(latest_versions(raw(spark, folder))), population(spark, folder))


def daily_mart_restatements(spark: SparkSession, folder: str) -> DataFrame:
    return restatements.daily_mart_restatements(raw(spark, folder))


def month_over_month_change(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.month_over_month_change(marts.monthly_borough_summary(staged(spark, folder)))


def approx_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_duration_quantiles(staged(spark, folder))


def approx_distinct_keys_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_keys_by_day(raw(spark, folder))


def approx_top_complaint_types(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_top_complaint_types(raw(spark, folder))


def stratified_sample_by_borough(spark: SparkSession, folder: str) -> DataFrame:
    return sampling.stratified_sample_by_borough(raw(spark, folder))


# Staged current-state columns the models read (creation-time attributes and outcomes).
MODEL_COLUMNS = [
    "unique_key",
    "created_datetime",
    "due_datetime",
    "complaint_type",
    "descriptor",
    "agency",
    "borough",
    "location_type",
    "incident_zip",
    "open_data_channel_type",
    "days_to_close",
    "is_late",
]


def model_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Newest version of each request, staged, narrowed and checkpointed once."""
    return materialize(stage_requests(latest_versions(raw(spark, folder))).select(*MODEL_COLUMNS))


def closure_time_model(spark: SparkSession, folder: str) -> DataFrame:
    return models.closure_time_model(model_requests(spark, folder))


def late_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    return models.late_risk_model(model_requests(spark, folder))


def daily_volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    trend = reports.daily_trend(marts.daily_borough_summary(staged(spark, folder)))
    return models.daily_volume_forecast(trend)


def hotspot_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return hotspots.hotspot_clusters(staged(spark, folder))


def duplicate_request_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return clusters.duplicate_request_clusters(stage_requests(latest_versions(raw(spark, folder))))


def descriptor_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.descriptor_summary(staged(spark, folder))


def agency_deadline_compliance(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.agency_deadline_compliance(staged(spark, folder))


def reopened_requests(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.reopened_requests(raw(spark, folder))


def channel_mix_by_borough(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.channel_mix_by_borough(staged(spark, folder))


def resolution_outcome_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.resolution_outcome_summary(staged(spark, folder))


def board_request_map(spark: SparkSession, folder: str) -> DataFrame:
    """Store every mapped request with the board it lies in, and count them per board."""
    boundaries = read_table(spark, folder, "board_boundaries")
    table = os.path.join(new_work_dir(spark, "board-map"), "located_requests")
    write_table(board_map.located_requests(staged(spark, folder), boundaries), table)
    return board_map.board_request_map(read_stored(spark, table), boundaries)
