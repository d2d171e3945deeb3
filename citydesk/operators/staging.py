"""Raw rows to the typed staging relation, and the filters marts apply to it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citydesk.functions import (
    default_if_blank,
    hour_diff,
    is_blank,
    normalize_label,
    parse_datetime,
    parse_double,
)
from citydesk.functions.expressions import DATETIME_PATTERN, NUMBER_PATTERN, WHITESPACE
from citydesk.schema import STAGING_COLUMNS, TIME_COLUMNS

# Inclusive box around the city; coordinates outside it are not valid.
LAT_MIN, LAT_MAX = 40.4, 41.0
LON_MIN, LON_MAX = -74.3, -73.6

# Internal column carrying days_to_close as whole hours, for exact measures.
HOURS = "_close_hours"


def flag_closed(closed_text: Column) -> Column:
    """Closed when the raw closing text is present and not blank, parsed or not."""
    return closed_text.isNotNull() & ~F.coalesce(is_blank(closed_text), F.lit(False))


def outside_box(v: Column, lo: float, hi: float) -> Column:
    """True when a parsed value lies outside ``[lo, hi]`` (NaN is outside), NULL if unparsed."""
    return F.isnan(v) | (v < F.lit(lo)) | (v > F.lit(hi))


def valid_coordinates(lat: Column, lon: Column, lat_missing: Column, lon_missing: Column) -> Column:
    """Three-valued coordinate check from parsed values and raw NULL flags.

    False when either raw value is NULL or either parsed value is outside
    the box; otherwise NULL when either does not parse; otherwise true.
    """
    outside = F.coalesce(outside_box(lat, LAT_MIN, LAT_MAX), F.lit(False)) | F.coalesce(
        outside_box(lon, LON_MIN, LON_MAX), F.lit(False)
    )
    return (
        F.when(lat_missing | lon_missing, F.lit(False))
        .when(outside, F.lit(False))
        .when(lat.isNull() | lon.isNull(), F.lit(None).cast("boolean"))
        .otherwise(F.lit(True))
    )


def flag_valid_coordinates(lat_text: Column, lon_text: Column) -> Column:
    """``valid_coordinates`` straight from the raw coordinate strings."""
    return valid_coordinates(
        parse_double(lat_text), parse_double(lon_text), lat_text.isNull(), lon_text.isNull()
    )


def close_hours(closed: Column, created: Column) -> Column:
    """Hours from creation to closing when both parse and closing is not earlier."""
    return F.when(closed >= created, hour_diff(closed, created))


def stage_requests(raw: DataFrame) -> DataFrame:
    """Typed staging relation: one row per raw row, nothing dropped or deduplicated.

    Times are parsed zone-less, borough is trimmed and upper-cased,
    coordinates become doubles, and the closure, coordinate, duration and
    lateness flags are added. ``days_to_close`` is whole hours over 24.
    """
    r = F.col
    created = parse_datetime(r("created_date"))
    closed = parse_datetime(r("closed_date"))
    due = parse_datetime(r("due_date"))
    typed = raw.select(
        r("unique_key"),
        created.alias("created_datetime"),
        closed.alias("closed_datetime"),
        due.alias("due_datetime"),
        parse_datetime(r("resolution_action_updated_date")).alias(
            "resolution_action_updated_datetime"
        ),
        r("agency"),
        r("agency_name"),
        r("complaint_type"),
        r("descriptor"),
        r("location_type"),
        r("incident_zip"),
        r("city"),
        r("status"),
        r("resolution_description"),
        r("community_board"),
        r("council_district"),
        r("police_precinct"),
        normalize_label(r("borough")).alias("borough"),
        r("open_data_channel_type"),
        parse_double(r("latitude")).alias("latitude"),
        parse_double(r("longitude")).alias("longitude"),
        r("ingested_at"),
        flag_closed(r("closed_date")).alias("is_closed"),
        r("latitude").isNull().alias("_lat_missing"),
        r("longitude").isNull().alias("_lon_missing"),
    )
    # The flags read the parsed columns of the first projection, so each
    # text is matched and cast once per row.
    hours = close_hours(r("closed_datetime"), r("created_datetime"))
    return typed.select(
        *STAGING_COLUMNS[:-3],
        valid_coordinates(
            r("latitude"), r("longitude"), r("_lat_missing"), r("_lon_missing")
        ).alias("has_valid_coordinates"),
        (hours / F.lit(24.0)).alias("days_to_close"),
        (r("closed_datetime") > r("due_datetime")).alias("is_late"),
    )


def staging_view_sql(raw_table: str) -> str:
    """``stage_requests`` as a Spark query over a catalog table, for stored views."""
    blanks = "".join(f"\\u{ord(c):04x}" for c in WHITESPACE)

    def time(c: str) -> str:
        text = f"btrim({c}, '{blanks}')"
        return f"CASE WHEN {text} RLIKE r'{DATETIME_PATTERN}' THEN try_cast({text} AS timestamp_ntz) END"

    def number(c: str) -> str:
        return f"CASE WHEN {c} RLIKE r'{NUMBER_PATTERN}' THEN try_cast({c} AS double) END"

    def outside(c: str, low: float, high: float) -> str:
        return f"coalesce(isnan({c}) OR {c} < {low}D OR {c} > {high}D, false)"

    parsed = {
        **{typed: time(text) for text, typed in TIME_COLUMNS.items()},
        "borough": f"upper(btrim(borough, '{blanks}'))",
        "latitude": number("latitude"),
        "longitude": number("longitude"),
        "is_closed": f"closed_date IS NOT NULL AND btrim(closed_date, '{blanks}') <> ''",
        "coordinates_missing": "latitude IS NULL OR longitude IS NULL",
    }
    flags = {
        "has_valid_coordinates": "CASE WHEN coordinates_missing THEN false "
        f"WHEN {outside('latitude', LAT_MIN, LAT_MAX)} OR {outside('longitude', LON_MIN, LON_MAX)} THEN false "
        "WHEN latitude IS NULL OR longitude IS NULL THEN CAST(NULL AS boolean) ELSE true END",
        "days_to_close": "CASE WHEN closed_datetime >= created_datetime THEN "
        "(datediff(CAST(closed_datetime AS date), CAST(created_datetime AS date)) * 24 "
        "+ hour(closed_datetime) - hour(created_datetime)) / 24D END",
        "is_late": "closed_datetime > due_datetime",
    }
    inner = ", ".join(f"{parsed[c]} AS {c}" if c in parsed else c for c in [*STAGING_COLUMNS[:-3], "coordinates_missing"])
    outer = ", ".join([*STAGING_COLUMNS[:-3], *(f"{flag} AS {c}" for c, flag in flags.items())])
    return f"SELECT {outer} FROM (SELECT {inner} FROM {raw_table})"


def filter_dated(stg: DataFrame) -> DataFrame:
    """Rows with a parsed creation time; every mart starts here."""
    return stg.where(F.col("created_datetime").isNotNull())


def with_close_hours(stg: DataFrame) -> DataFrame:
    """Add the whole-hour form of days_to_close used by exact duration measures."""
    return stg.withColumn(HOURS, F.round(F.col("days_to_close") * F.lit(24.0)).cast("long"))


def fill_unknown_dimensions(df: DataFrame, cols: list[str], default: str = "UNKNOWN") -> DataFrame:
    """Trim each column and replace NULL or blank with ``default``."""
    return df.withColumns({c: default_if_blank(F.col(c), default) for c in cols})


# DuckDB SQL computing the staging relation from a raw table named
# request_extract, used by tests as an independent statement of the rules.
# It ends in a CTE named ``staged`` (with ``close_hours``) that other
# reference queries select from.
STAGED_REQUESTS_CTE_SQL = r"""
WITH ws AS (SELECT ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12) AS chars),
src AS (
  SELECT r.*,
    CASE WHEN regexp_full_match(trim(created_date, ws.chars),
      '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?')
      THEN TRY_CAST(trim(created_date, ws.chars) AS TIMESTAMP) END AS c_ts,
    CASE WHEN regexp_full_match(trim(closed_date, ws.chars),
      '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?')
      THEN TRY_CAST(trim(closed_date, ws.chars) AS TIMESTAMP) END AS x_ts,
    CASE WHEN regexp_full_match(trim(due_date, ws.chars),
      '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?')
      THEN TRY_CAST(trim(due_date, ws.chars) AS TIMESTAMP) END AS d_ts,
    CASE WHEN regexp_full_match(trim(resolution_action_updated_date, ws.chars),
      '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?')
      THEN TRY_CAST(trim(resolution_action_updated_date, ws.chars) AS TIMESTAMP) END AS u_ts,
    CASE WHEN regexp_full_match(latitude, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
      THEN TRY_CAST(latitude AS DOUBLE) WHEN lower(latitude) = 'nan' THEN 'NaN'::DOUBLE END AS lat,
    CASE WHEN regexp_full_match(longitude, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
      THEN TRY_CAST(longitude AS DOUBLE) WHEN lower(longitude) = 'nan' THEN 'NaN'::DOUBLE END AS lon,
    upper(trim(borough, ws.chars)) AS borough_n,
    closed_date IS NOT NULL AND trim(closed_date, ws.chars) <> '' AS closed_flag
  FROM request_extract r, ws
),
staged AS (
  SELECT unique_key,
    c_ts AS created_datetime, x_ts AS closed_datetime, d_ts AS due_datetime,
    u_ts AS resolution_action_updated_datetime,
    agency, agency_name, complaint_type, descriptor, location_type, incident_zip, city,
    status, resolution_description, community_board, council_district, police_precinct,
    borough_n AS borough, open_data_channel_type, lat AS latitude, lon AS longitude,
    ingested_at, closed_flag AS is_closed,
    CASE
      WHEN latitude IS NULL OR longitude IS NULL THEN false
      WHEN coalesce(isnan(lat) OR lat < 40.4 OR lat > 41.0, false)
        OR coalesce(isnan(lon) OR lon < -74.3 OR lon > -73.6, false) THEN false
      WHEN lat IS NULL OR lon IS NULL THEN NULL
      ELSE true END AS has_valid_coordinates,
    CASE WHEN x_ts >= c_ts
      THEN ((x_ts::DATE - c_ts::DATE) * 24 + hour(x_ts) - hour(c_ts)) END AS close_hours,
    CASE WHEN x_ts >= c_ts
      THEN ((x_ts::DATE - c_ts::DATE) * 24 + hour(x_ts) - hour(c_ts)) / 24.0 END AS days_to_close,
    x_ts > d_ts AS is_late
  FROM src
)
"""

# Reference SQL for the staging relation itself (26 columns).
STAGE_REQUESTS_SQL = STAGED_REQUESTS_CTE_SQL + """
SELECT unique_key, created_datetime, closed_datetime, due_datetime,
  resolution_action_updated_datetime, agency, agency_name, complaint_type, descriptor,
  location_type, incident_zip, city, status, resolution_description, community_board,
  council_district, police_precinct, borough, open_data_channel_type, latitude, longitude,
  ingested_at, is_closed, has_valid_coordinates, days_to_close, is_late
FROM staged
"""
