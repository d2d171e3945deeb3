"""Column lists and schemas of the raw, staging and mart relations."""

from __future__ import annotations

from pyspark.sql import types as T

# The 21 fields an extract requests from the source, in the source's order.
SOURCE_COLUMNS = [
    "unique_key",
    "created_date",
    "closed_date",
    "agency",
    "agency_name",
    "complaint_type",
    "descriptor",
    "location_type",
    "incident_zip",
    "city",
    "status",
    "due_date",
    "resolution_description",
    "resolution_action_updated_date",
    "community_board",
    "council_district",
    "police_precinct",
    "borough",
    "open_data_channel_type",
    "latitude",
    "longitude",
]

# The raw table: the source fields plus the extract run's UTC stamp, all strings.
RAW_COLUMNS = SOURCE_COLUMNS + ["ingested_at"]

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

# The four lifecycle times that staging parses into wall-clock timestamps.
TIME_COLUMNS = {
    "created_date": "created_datetime",
    "closed_date": "closed_datetime",
    "due_date": "due_datetime",
    "resolution_action_updated_date": "resolution_action_updated_datetime",
}

STAGING_COLUMNS = [
    "unique_key",
    "created_datetime",
    "closed_datetime",
    "due_datetime",
    "resolution_action_updated_datetime",
    "agency",
    "agency_name",
    "complaint_type",
    "descriptor",
    "location_type",
    "incident_zip",
    "city",
    "status",
    "resolution_description",
    "community_board",
    "council_district",
    "police_precinct",
    "borough",
    "open_data_channel_type",
    "latitude",
    "longitude",
    "ingested_at",
    "is_closed",
    "has_valid_coordinates",
    "days_to_close",
    "is_late",
]

# Counts every mart carries, in output order.
COUNT_MEASURES = [
    "request_count",
    "closed_request_count",
    "open_request_count",
    "late_request_count",
    "valid_coordinate_count",
]
