"""The reporting marts, each the standard measures at its own grain.

Every mart takes the staging relation (see ``stage_requests``), keeps rows
with a parsed creation time and groups them at its own grain.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citydesk.functions import day_of, hour_of
from citydesk.operators.measures import count_by_hours, finish_counts, summarize
from citydesk.operators.staging import HOURS, fill_unknown_dimensions
from citydesk.schema import COUNT_MEASURES

MART_NAMES = [
    "daily_borough_summary",
    "complaint_type_summary",
    "agency_performance",
    "hourly_complaint_summary",
    "daily_geography_complaint_summary",
]

# Grain of each mart, used by checks that re-aggregate or test uniqueness.
MART_KEYS = {
    "daily_borough_summary": ["created_date", "borough"],
    "complaint_type_summary": ["complaint_type"],
    "agency_performance": ["agency", "agency_name"],
    "hourly_complaint_summary": [
        "created_date",
        "created_hour",
        "borough",
        "agency",
        "agency_name",
        "complaint_type",
        "status",
    ],
    "daily_geography_complaint_summary": [
        "created_date",
        "borough",
        "council_district",
        "community_board",
        "agency",
        "agency_name",
        "complaint_type",
    ],
}

# Labels the geography mart trims and fills with UNKNOWN.
GEOGRAPHY_LABELS = [
    "borough",
    "council_district",
    "community_board",
    "agency",
    "agency_name",
    "complaint_type",
]


def daily_borough_summary(stg: DataFrame) -> DataFrame:
    """Volume, closures, lateness and closing times per creation date and borough."""
    return summarize(stg, [day_of("created_datetime").alias("created_date"), "borough"])


def complaint_type_summary(stg: DataFrame) -> DataFrame:
    """Per raw complaint type, with borough and agency spread and share of all dated rows."""
    return summarize(
        stg,
        ["complaint_type"],
        extra_aggs=[
            F.count_distinct("borough").alias("borough_count"),
            F.count_distinct("agency").alias("agency_count"),
        ],
        with_request_share=True,
    )


def agency_performance(stg: DataFrame) -> DataFrame:
    """Per agency code and name, with complaint-type and borough breadth."""
    return summarize(
        stg,
        ["agency", "agency_name"],
        extra_aggs=[
            F.count_distinct("complaint_type").alias("complaint_type_count"),
            F.count_distinct("borough").alias("borough_count"),
        ],
        with_request_share=True,
    )


def hourly_complaint_summary(stg: DataFrame) -> DataFrame:
    """Fine grain: date, wall-clock hour, borough, agency, name, type and status; no p90."""
    keys = MART_KEYS["hourly_complaint_summary"]
    times = [day_of("created_datetime").alias("created_date"), hour_of("created_datetime").alias("created_hour")]
    return finish_counts(count_by_hours(stg, [*times, *keys[2:]]), keys, with_p90=False)


def daily_geography_complaint_summary(stg: DataFrame) -> DataFrame:
    """Per date and six trimmed labels, NULL or blank shown as UNKNOWN."""
    prepared = fill_unknown_dimensions(stg, GEOGRAPHY_LABELS)
    counted = count_by_hours(prepared, [day_of("created_datetime").alias("created_date"), *GEOGRAPHY_LABELS])
    return finish_counts(counted, MART_KEYS["daily_geography_complaint_summary"])


def monthly_borough_summary(stg: DataFrame) -> DataFrame:
    """Per creation month and borough, from the rows (true monthly medians)."""
    return summarize(
        stg,
        [F.trunc(day_of("created_datetime"), "month").alias("created_month"), "borough"],
    )


SLICERS = ["created_month", "borough", "agency", "complaint_type"]


def slicer_cube(stg: DataFrame) -> DataFrame:
    """The standard measures for every combination of the dashboard's slicers; NULL stands for all values.

    The rows are counted once at the finest grain. Those counts are what every
    subset of slicers adds up, so its medians are those of the requests.
    """
    prepared = fill_unknown_dimensions(stg, SLICERS[1:])
    month = F.trunc(day_of("created_datetime"), "month").alias("created_month")
    counted = count_by_hours(prepared, [month, *SLICERS[1:]])
    subsets = [[*kept, HOURS] for size in range(len(SLICERS) + 1) for kept in combinations(SLICERS, size)]
    summed = [F.sum(c).alias(c) for c in COUNT_MEASURES]
    cube = counted.groupingSets(subsets, *SLICERS, HOURS).agg(*summed)
    return finish_counts(cube, SLICERS)


MART_BUILDERS = {
    "daily_borough_summary": daily_borough_summary,
    "complaint_type_summary": complaint_type_summary,
    "agency_performance": agency_performance,
    "hourly_complaint_summary": hourly_complaint_summary,
    "daily_geography_complaint_summary": daily_geography_complaint_summary,
}


def build_marts(stg: DataFrame) -> dict[str, DataFrame]:
    """All five marts over one staging relation."""
    return {name: build(stg) for name, build in MART_BUILDERS.items()}


def _mart_sql(keys_sql: str, group_sql: str, **kw) -> str:
    from citydesk.operators.measures import measures_sql
    from citydesk.operators.staging import STAGED_REQUESTS_CTE_SQL

    return (
        STAGED_REQUESTS_CTE_SQL
        + ", dated AS (SELECT * FROM staged WHERE created_datetime IS NOT NULL)\n"
        + measures_sql(keys_sql, **kw)
        + f" FROM dated GROUP BY {group_sql}"
    )


# DuckDB reference SQL for each mart, over a raw table named request_extract.
DAILY_BOROUGH_SUMMARY_SQL = _mart_sql(
    "created_datetime::DATE AS created_date, borough", "created_datetime::DATE, borough"
)
COMPLAINT_TYPE_SUMMARY_SQL = _mart_sql(
    "complaint_type",
    "complaint_type",
    extra_sql="count(DISTINCT borough)::BIGINT AS borough_count, "
    "count(DISTINCT agency)::BIGINT AS agency_count",
    with_request_share=True,
    source="dated",
)
AGENCY_PERFORMANCE_SQL = _mart_sql(
    "agency, agency_name",
    "agency, agency_name",
    extra_sql="count(DISTINCT complaint_type)::BIGINT AS complaint_type_count, "
    "count(DISTINCT borough)::BIGINT AS borough_count",
    with_request_share=True,
    source="dated",
)
HOURLY_COMPLAINT_SUMMARY_SQL = _mart_sql(
    "created_datetime::DATE AS created_date, date_trunc('hour', created_datetime) AS created_hour, "
    "borough, agency, agency_name, complaint_type, status",
    "created_datetime::DATE, date_trunc('hour', created_datetime), borough, agency, "
    "agency_name, complaint_type, status",
    with_p90=False,
)
_GEO_LABELS_SQL = ", ".join(
    f"coalesce(nullif(trim({c}, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), ''), "
    f"'UNKNOWN') AS {c}"
    for c in GEOGRAPHY_LABELS
)
DAILY_GEOGRAPHY_COMPLAINT_SUMMARY_SQL = (
    _mart_sql(
        "created_datetime::DATE AS created_date, " + ", ".join(GEOGRAPHY_LABELS),
        "created_datetime::DATE, " + ", ".join(GEOGRAPHY_LABELS),
    )
    .replace(
        "dated AS (SELECT * FROM staged WHERE created_datetime IS NOT NULL)",
        "dated AS (SELECT * EXCLUDE (" + ", ".join(GEOGRAPHY_LABELS) + "), "
        + _GEO_LABELS_SQL
        + " FROM staged WHERE created_datetime IS NOT NULL)",
    )
)
MONTHLY_BOROUGH_SUMMARY_SQL = _mart_sql(
    "date_trunc('month', created_datetime)::DATE AS created_month, borough",
    "date_trunc('month', created_datetime)::DATE, borough",
)
_SLICER_LABELS_SQL = ", ".join(
    f"coalesce(nullif(trim({c}, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), ''), 'UNKNOWN') AS {c}"
    for c in SLICERS[1:]
)
SLICER_CUBE_SQL = (
    _mart_sql(", ".join(SLICERS), "CUBE (" + ", ".join(SLICERS) + ") HAVING count(*) > 0").replace(
        "dated AS (SELECT * FROM staged WHERE created_datetime IS NOT NULL)",
        "dated AS (SELECT * EXCLUDE (" + ", ".join(SLICERS[1:]) + "), date_trunc('month', created_datetime)::DATE AS created_month, "
        + _SLICER_LABELS_SQL
        + " FROM staged WHERE created_datetime IS NOT NULL)",
    )
)
