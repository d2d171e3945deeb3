"""Profiles of the raw request table.

They run on the raw strings, so labels are not normalised. Each profile is a
single aggregation (one scan) or a grouped count; percentages are exact
integer ratios rounded half up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citydesk.functions import (
    hour_of,
    is_blank,
    is_missing,
    parse_datetime,
    parse_double,
    ratio_half_up,
    trim_ws,
)
from citydesk.operators.measures import hours_to_days, quantile_disc
from citydesk.operators.staging import (
    STAGED_REQUESTS_CTE_SQL,
    LAT_MAX,
    LAT_MIN,
    LON_MAX,
    LON_MIN,
    close_hours,
    flag_closed,
    outside_box,
)

# Raw fields whose missingness is profiled, in report order.
MISSINGNESS_COLUMNS = [
    "unique_key",
    "created_date",
    "closed_date",
    "agency",
    "agency_name",
    "complaint_type",
    "descriptor",
    "incident_zip",
    "status",
    "due_date",
    "community_board",
    "council_district",
    "borough",
    "latitude",
    "longitude",
]


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def _unparseable(raw: Column, parsed: Column) -> Column:
    return raw.isNotNull() & parsed.isNull()


def load_summary_measures() -> list[Column]:
    """Size, key count, creation range (as strings) and missing closing dates and coordinates."""
    return [
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("unique_key").alias("distinct_unique_keys"),
        F.min("created_date").alias("min_created_date"),
        F.max("created_date").alias("max_created_date"),
        _count_if(F.col("closed_date").isNull()).alias("rows_missing_closed_date"),
        _count_if(F.col("latitude").isNull() | F.col("longitude").isNull()).alias("rows_missing_coordinates"),
    ]


def load_summary(raw: DataFrame) -> DataFrame:
    """The load summary of the whole raw table, in one row."""
    return raw.agg(*load_summary_measures())


def key_uniqueness(raw: DataFrame) -> DataFrame:
    """Rows, distinct non-NULL keys, and rows in excess of one per key (NULL keys included)."""
    return raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("unique_key").alias("distinct_unique_keys"),
    ).withColumn(
        "duplicate_unique_key_rows", F.col("total_rows") - F.col("distinct_unique_keys")
    )


def schema_listing(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Columns of a table as stored: name, lower-case type, nullability and 1-based position."""
    rows = [
        (f.name, f.dataType.simpleString(), "YES" if f.nullable else "NO", i + 1)
        for i, f in enumerate(df.schema.fields)
    ]
    return spark.createDataFrame(
        rows, "column_name string, data_type string, is_nullable string, ordinal_position bigint"
    )


def date_coverage(raw: DataFrame) -> DataFrame:
    """Span of parsed creation times and counts of missing and unparseable values."""
    created = parse_datetime(F.col("created_date"))
    return raw.agg(
        F.min(created).alias("min_created_datetime"),
        F.max(created).alias("max_created_datetime"),
        F.count(F.lit(1)).alias("total_rows"),
        _count_if(F.col("created_date").isNull()).alias("rows_missing_created_date"),
        _count_if(_unparseable(F.col("created_date"), created)).alias(
            "rows_with_unparseable_created_date"
        ),
    )


def missingness_profile(raw: DataFrame, cols: Sequence[str] = MISSINGNESS_COLUMNS) -> DataFrame:
    """Rows whose value is NULL or blank, per column, in one pass."""
    return raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(is_missing(F.col(c))).alias(f"missing_{c}") for c in cols],
    )


def with_percent_of_total(agg: DataFrame, total: Column, count_col: str = "request_count",
                          out: str = "percent_of_rows") -> DataFrame:
    """Add 100 * count / total rounded half up to 2 places."""
    return agg.withColumn(out, ratio_half_up(F.col(count_col) * F.lit(100), total, 2))


def _row_total(raw: DataFrame) -> Column:
    # A row count of a Parquet scan reads no column data.
    return raw.select(F.count(F.lit(1))).scalar()


def value_distribution(raw: DataFrame, keys: Sequence[str], k: int | None = None) -> DataFrame:
    """Row count and percent of all rows per raw value, largest first.

    Ties are broken by the keys ascending with NULL first; with ``k`` only the
    first ``k`` groups are kept (percentages are still over all rows).
    """
    agg = raw.groupBy(*keys).agg(F.count(F.lit(1)).alias("request_count"))
    agg = with_percent_of_total(agg, _row_total(raw))
    order = [F.col("request_count").desc()] + [F.col(c).asc_nulls_first() for c in keys]
    agg = agg.orderBy(*order)
    return agg.limit(k) if k is not None else agg


def status_distribution(raw: DataFrame) -> DataFrame:
    return value_distribution(raw, ["status"])


def borough_distribution(raw: DataFrame) -> DataFrame:
    return value_distribution(raw, ["borough"])


def top_agencies(raw: DataFrame, k: int = 20) -> DataFrame:
    return value_distribution(raw, ["agency", "agency_name"], k)


def top_complaint_types(raw: DataFrame, k: int = 25) -> DataFrame:
    return value_distribution(raw, ["complaint_type"], k)


def date_logic_checks(raw: DataFrame) -> DataFrame:
    """Unparseable times and closing or due times before creation."""
    created = parse_datetime(F.col("created_date"))
    closed = parse_datetime(F.col("closed_date"))
    due = parse_datetime(F.col("due_date"))
    return raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        _count_if(_unparseable(F.col("created_date"), created)).alias("unparseable_created_date"),
        _count_if(_unparseable(F.col("closed_date"), closed)).alias("unparseable_closed_date"),
        _count_if(_unparseable(F.col("due_date"), due)).alias("unparseable_due_date"),
        _count_if(closed < created).alias("closed_before_created"),
        _count_if(due < created).alias("due_before_created"),
    )


def closure_time_summary(raw: DataFrame) -> DataFrame:
    """Distribution of closing times over rows with valid, ordered creation and closing times."""
    hours = close_hours(parse_datetime(F.col("closed_date")), parse_datetime(F.col("created_date")))
    rows = raw.select(hours.alias("_h")).where(F.col("_h").isNotNull())
    agg = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.min("_h").alias("mn"),
        quantile_disc("_h", 0.25).alias("q25"),
        quantile_disc("_h", 0.5).alias("q50"),
        quantile_disc("_h", 0.75).alias("q75"),
        quantile_disc("_h", 0.9).alias("q90"),
        F.max("_h").alias("mx"),
    )
    return agg.select(
        F.col("n").alias("closed_records_with_valid_dates"),
        hours_to_days(F.col("mn")).alias("min_days_to_close"),
        hours_to_days(F.col("q25")).alias("p25_days_to_close"),
        hours_to_days(F.col("q50")).alias("median_days_to_close"),
        hours_to_days(F.col("q75")).alias("p75_days_to_close"),
        hours_to_days(F.col("q90")).alias("p90_days_to_close"),
        hours_to_days(F.col("mx")).alias("max_days_to_close"),
    )


def coordinate_sanity(raw: DataFrame) -> DataFrame:
    """Missing, unparseable and out-of-area coordinates."""
    lat_t, lon_t = F.col("latitude"), F.col("longitude")
    lat, lon = parse_double(lat_t), parse_double(lon_t)
    outside = lat.isNotNull() & lon.isNotNull() & (
        outside_box(lat, LAT_MIN, LAT_MAX) | outside_box(lon, LON_MIN, LON_MAX)
    )
    return raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(is_missing(lat_t)).alias("missing_latitude"),
        F.count_if(is_missing(lon_t)).alias("missing_longitude"),
        _count_if(_unparseable(lat_t, lat)).alias("unparseable_latitude"),
        _count_if(_unparseable(lon_t, lon)).alias("unparseable_longitude"),
        _count_if(outside).alias("coordinates_outside_rough_bounds"),
    )


def requests_by_hour(raw: DataFrame) -> DataFrame:
    """Row counts per wall-clock creation hour, parsed rows only, in time order."""
    created = parse_datetime(F.col("created_date"))
    return (
        raw.select(hour_of(created).alias("created_hour"))
        .where(F.col("created_hour").isNotNull())
        .groupBy("created_hour")
        .agg(F.count(F.lit(1)).alias("request_count"))
        .orderBy("created_hour")
    )


def duplicate_keys(raw: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most repeated keys (NULL is one key) among those on more than one row."""
    return (
        raw.groupBy("unique_key")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
        .orderBy(F.col("row_count").desc(), F.col("unique_key").asc_nulls_first())
        .limit(k)
    )


def column_profile(raw: DataFrame) -> DataFrame:
    """Per column: filled, blank and distinct counts and value lengths in code points.

    The table is unpivoted to (column, value) and counted per distinct value
    first; that partial aggregate combines map-side, so a hot value costs one
    row per task, and the per-column totals are a second small aggregation.
    """
    cols = raw.columns
    long = raw.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in cols])
        ).alias("cv")
    ).select("cv.column_name", "cv.value")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    per_column = per_value.groupBy("column_name").agg(
        F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(F.lit(0))).alias(
            "non_null_count"
        ),
        F.sum(F.when(is_blank(F.col("value")), F.col("n")).otherwise(F.lit(0))).alias("blank_count"),
        F.count("value").alias("distinct_count"),
        F.min(F.char_length("value")).cast("long").alias("min_length"),
        F.max(F.char_length("value")).cast("long").alias("max_length"),
    )
    position = F.array_position(F.array(*[F.lit(c) for c in cols]), F.col("column_name"))
    return per_column.orderBy(position).select(
        "column_name",
        F.col("non_null_count").cast("long"),
        F.col("blank_count").cast("long"),
        "distinct_count",
        "min_length",
        "max_length",
    )


def status_closure_consistency(raw: DataFrame) -> DataFrame:
    """Raw status against the closing-date flag, marking combinations that disagree."""
    closed = flag_closed(F.col("closed_date"))
    agg = raw.groupBy("status", closed.alias("is_closed")).agg(
        F.count(F.lit(1)).alias("request_count")
    )
    says_closed = F.lower(trim_ws(F.col("status"))) == F.lit("closed")
    disagrees = F.when(F.col("status").isNull(), F.lit(False)).otherwise(
        (says_closed & ~F.col("is_closed")) | (~says_closed & F.col("is_closed"))
    )
    return agg.withColumn("disagrees", disagrees)


def agency_name_conflicts(raw: DataFrame) -> DataFrame:
    """Agency codes seen with two or more distinct names (exact text)."""
    pairs = (
        raw.where(F.col("agency").isNotNull())
        .groupBy("agency", "agency_name")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_agency = pairs.groupBy("agency").agg(
        F.count("agency_name").alias("name_count"),
        F.sort_array(F.collect_list("agency_name")).alias("names"),
        F.sum(F.when(F.col("agency_name").isNull(), F.col("n")).otherwise(F.lit(0))).alias(
            "null_name_rows"
        ),
        F.sum("n").alias("row_count"),
    )
    return per_agency.where(F.col("name_count") >= 2).select(
        "agency",
        "name_count",
        "names",
        F.col("null_name_rows").cast("long"),
        F.col("row_count").cast("long"),
    )


# DuckDB reference SQL for each profile, over a raw table named request_extract.
# Parsed values come from the ``src`` step of the staging reference SQL.
_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"


def _half_up(n: str, d: str, m: int) -> str:
    return f"CASE WHEN ({d}) <> 0 THEN ((2 * {m} * ({n})::BIGINT + ({d})::BIGINT) // (2 * ({d})::BIGINT)) / {float(m)} END"


def _missing(c: str) -> str:
    return f"({c} IS NULL OR trim({c}, {_WS}) = '')"


LOAD_SUMMARY_SQL = """
SELECT count(*)::BIGINT AS total_rows, count(DISTINCT unique_key)::BIGINT AS distinct_unique_keys,
  min(created_date) AS min_created_date, max(created_date) AS max_created_date,
  count(*) FILTER (WHERE closed_date IS NULL)::BIGINT AS rows_missing_closed_date,
  count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL)::BIGINT AS rows_missing_coordinates
FROM request_extract
"""

KEY_UNIQUENESS_SQL = """
SELECT count(*)::BIGINT AS total_rows, count(DISTINCT unique_key)::BIGINT AS distinct_unique_keys,
  (count(*) - count(DISTINCT unique_key))::BIGINT AS duplicate_unique_key_rows
FROM request_extract
"""

DATE_COVERAGE_SQL = STAGED_REQUESTS_CTE_SQL + """
SELECT min(c_ts) AS min_created_datetime, max(c_ts) AS max_created_datetime,
  count(*)::BIGINT AS total_rows,
  count(*) FILTER (WHERE created_date IS NULL)::BIGINT AS rows_missing_created_date,
  count(*) FILTER (WHERE created_date IS NOT NULL AND c_ts IS NULL)::BIGINT
    AS rows_with_unparseable_created_date
FROM src
"""

MISSINGNESS_PROFILE_SQL = (
    "SELECT count(*)::BIGINT AS total_rows, "
    + ", ".join(
        f"count(*) FILTER (WHERE {_missing(c)})::BIGINT AS missing_{c}" for c in MISSINGNESS_COLUMNS
    )
    + " FROM request_extract"
)


def _distribution_sql(keys: list[str], k: int | None = None) -> str:
    keys_sql = ", ".join(keys)
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in keys)
    limit = f" LIMIT {k}" if k else ""
    return (
        f"SELECT {keys_sql}, count(*)::BIGINT AS request_count, "
        f"{_half_up('100 * count(*)', '(SELECT count(*) FROM request_extract)', 100)} AS percent_of_rows "
        f"FROM request_extract GROUP BY {keys_sql} ORDER BY request_count DESC, {order}{limit}"
    )


STATUS_DISTRIBUTION_SQL = _distribution_sql(["status"])
BOROUGH_DISTRIBUTION_SQL = _distribution_sql(["borough"])
TOP_AGENCIES_SQL = _distribution_sql(["agency", "agency_name"], 20)
TOP_COMPLAINT_TYPES_SQL = _distribution_sql(["complaint_type"], 25)

DATE_LOGIC_CHECKS_SQL = STAGED_REQUESTS_CTE_SQL + """
SELECT count(*)::BIGINT AS total_rows,
  count(*) FILTER (WHERE created_date IS NOT NULL AND c_ts IS NULL)::BIGINT AS unparseable_created_date,
  count(*) FILTER (WHERE closed_date IS NOT NULL AND x_ts IS NULL)::BIGINT AS unparseable_closed_date,
  count(*) FILTER (WHERE due_date IS NOT NULL AND d_ts IS NULL)::BIGINT AS unparseable_due_date,
  count(*) FILTER (WHERE x_ts < c_ts)::BIGINT AS closed_before_created,
  count(*) FILTER (WHERE d_ts < c_ts)::BIGINT AS due_before_created
FROM src
"""

CLOSURE_TIME_SUMMARY_SQL = STAGED_REQUESTS_CTE_SQL + f"""
, h AS (SELECT close_hours AS x FROM staged WHERE close_hours IS NOT NULL)
SELECT count(*)::BIGINT AS closed_records_with_valid_dates,
  {_half_up('min(x)', '24', 100)} AS min_days_to_close,
  {_half_up('quantile_disc(x, 0.25)', '24', 100)} AS p25_days_to_close,
  {_half_up('quantile_disc(x, 0.5)', '24', 100)} AS median_days_to_close,
  {_half_up('quantile_disc(x, 0.75)', '24', 100)} AS p75_days_to_close,
  {_half_up('quantile_disc(x, 0.9)', '24', 100)} AS p90_days_to_close,
  {_half_up('max(x)', '24', 100)} AS max_days_to_close
FROM h
"""

COORDINATE_SANITY_SQL = STAGED_REQUESTS_CTE_SQL + f"""
SELECT count(*)::BIGINT AS total_rows,
  count(*) FILTER (WHERE {_missing('latitude')})::BIGINT AS missing_latitude,
  count(*) FILTER (WHERE {_missing('longitude')})::BIGINT AS missing_longitude,
  count(*) FILTER (WHERE latitude IS NOT NULL AND lat IS NULL)::BIGINT AS unparseable_latitude,
  count(*) FILTER (WHERE longitude IS NOT NULL AND lon IS NULL)::BIGINT AS unparseable_longitude,
  count(*) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL AND (isnan(lat) OR lat < 40.4 OR lat > 41.0
    OR isnan(lon) OR lon < -74.3 OR lon > -73.6))::BIGINT AS coordinates_outside_rough_bounds
FROM src
"""

REQUESTS_BY_HOUR_SQL = STAGED_REQUESTS_CTE_SQL + """
SELECT date_trunc('hour', c_ts) AS created_hour, count(*)::BIGINT AS request_count
FROM src WHERE c_ts IS NOT NULL GROUP BY 1 ORDER BY 1
"""

DUPLICATE_KEYS_SQL = """
SELECT unique_key, count(*)::BIGINT AS row_count FROM request_extract
GROUP BY unique_key HAVING count(*) > 1
ORDER BY row_count DESC, unique_key ASC NULLS FIRST LIMIT 100
"""

STATUS_CLOSURE_CONSISTENCY_SQL = STAGED_REQUESTS_CTE_SQL + f"""
SELECT status, closed_flag AS is_closed, count(*)::BIGINT AS request_count,
  CASE WHEN status IS NULL THEN false
       WHEN lower(trim(status, {_WS})) = 'closed' THEN NOT closed_flag
       ELSE closed_flag END AS disagrees
FROM src GROUP BY status, closed_flag
"""

AGENCY_NAME_CONFLICTS_SQL = """
SELECT agency, count(DISTINCT agency_name)::BIGINT AS name_count,
  list_sort(list(DISTINCT agency_name) FILTER (WHERE agency_name IS NOT NULL)) AS names,
  count(*) FILTER (WHERE agency_name IS NULL)::BIGINT AS null_name_rows,
  count(*)::BIGINT AS row_count
FROM request_extract WHERE agency IS NOT NULL
GROUP BY agency HAVING count(DISTINCT agency_name) >= 2
"""

COLUMN_PROFILE_SQL = f"""
WITH u AS (FROM request_extract UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))
SELECT column_name, count(value)::BIGINT AS non_null_count,
  count(*) FILTER (WHERE trim(value, {_WS}) = '')::BIGINT AS blank_count,
  count(DISTINCT value)::BIGINT AS distinct_count,
  min(length(value))::BIGINT AS min_length, max(length(value))::BIGINT AS max_length
FROM u GROUP BY column_name
"""


# One-pass profiling: the single-row profiles share one aggregation.


def _keep(df: DataFrame) -> DataFrame:
    return df


def _with_duplicates(df: DataFrame) -> DataFrame:
    return df.withColumn("duplicate_unique_key_rows", F.col("total_rows") - F.col("distinct_unique_keys"))


def _closure_finish(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("n").alias("closed_records_with_valid_dates"),
        hours_to_days(F.col("mn")).alias("min_days_to_close"),
        hours_to_days(F.col("q25")).alias("p25_days_to_close"),
        hours_to_days(F.col("q50")).alias("median_days_to_close"),
        hours_to_days(F.col("q75")).alias("p75_days_to_close"),
        hours_to_days(F.col("q90")).alias("p90_days_to_close"),
        hours_to_days(F.col("mx")).alias("max_days_to_close"),
    )


def single_row_profile_specs() -> dict[str, tuple[list[tuple[str, Column]], object]]:
    """Per single-row profile: its aggregations as (name, expression) and its finishing step.

    Expressions read the raw columns plus ``_h``, the whole closing hours of
    rows whose creation and closing times parse and are in order.
    """
    created = parse_datetime(F.col("created_date"))
    closed = parse_datetime(F.col("closed_date"))
    due = parse_datetime(F.col("due_date"))
    lat_t, lon_t = F.col("latitude"), F.col("longitude")
    lat, lon = parse_double(lat_t), parse_double(lon_t)
    outside = lat.isNotNull() & lon.isNotNull() & (
        outside_box(lat, LAT_MIN, LAT_MAX) | outside_box(lon, LON_MIN, LON_MAX)
    )
    rows = F.count(F.lit(1))
    return {
        "raw_load_summary": ([
            ("total_rows", rows),
            ("distinct_unique_keys", F.count_distinct("unique_key")),
            ("min_created_date", F.min("created_date")),
            ("max_created_date", F.max("created_date")),
            ("rows_missing_closed_date", _count_if(F.col("closed_date").isNull())),
            ("rows_missing_coordinates", _count_if(lat_t.isNull() | lon_t.isNull())),
        ], _keep),
        "key_uniqueness": ([
            ("total_rows", rows),
            ("distinct_unique_keys", F.count_distinct("unique_key")),
        ], _with_duplicates),
        "date_coverage": ([
            ("min_created_datetime", F.min(created)),
            ("max_created_datetime", F.max(created)),
            ("total_rows", rows),
            ("rows_missing_created_date", _count_if(F.col("created_date").isNull())),
            ("rows_with_unparseable_created_date", _count_if(_unparseable(F.col("created_date"), created))),
        ], _keep),
        "missingness_profile": (
            [("total_rows", rows)] + [(f"missing_{c}", F.count_if(is_missing(F.col(c)))) for c in MISSINGNESS_COLUMNS],
            _keep,
        ),
        "date_logic_checks": ([
            ("total_rows", rows),
            ("unparseable_created_date", _count_if(_unparseable(F.col("created_date"), created))),
            ("unparseable_closed_date", _count_if(_unparseable(F.col("closed_date"), closed))),
            ("unparseable_due_date", _count_if(_unparseable(F.col("due_date"), due))),
            ("closed_before_created", _count_if(closed < created)),
            ("due_before_created", _count_if(due < created)),
        ], _keep),
        "closure_time_summary": ([
            ("n", F.count("_h")),
            ("mn", F.min("_h")),
            ("q25", quantile_disc("_h", 0.25)),
            ("q50", quantile_disc("_h", 0.5)),
            ("q75", quantile_disc("_h", 0.75)),
            ("q90", quantile_disc("_h", 0.9)),
            ("mx", F.max("_h")),
        ], _closure_finish),
        "coordinate_sanity": ([
            ("total_rows", rows),
            ("missing_latitude", F.count_if(is_missing(lat_t))),
            ("missing_longitude", F.count_if(is_missing(lon_t))),
            ("unparseable_latitude", _count_if(_unparseable(lat_t, lat))),
            ("unparseable_longitude", _count_if(_unparseable(lon_t, lon))),
            ("coordinates_outside_rough_bounds", _count_if(outside)),
        ], _keep),
    }


def single_pass_profiles(raw: DataFrame, store=None) -> dict[str, DataFrame]:
    """The single-row raw profiles from one scan and one aggregation.

    All profiles' aggregations run together over one read of the raw table
    (shared expressions such as the parsed times are computed once per row);
    the one aggregated row is stored with ``store`` (when given) and each
    profile is selected from it.
    """
    hours = close_hours(parse_datetime(F.col("closed_date")), parse_datetime(F.col("created_date")))
    specs = single_row_profile_specs()
    aggs = [expr.alias(f"{name}__{col}") for name, (cols, _) in specs.items() for col, expr in cols]
    row = raw.withColumn("_h", hours).agg(*aggs)
    if store is not None:
        row = store(row)
    out = {}
    for name, (cols, finish) in specs.items():
        out[name] = finish(row.select(*[F.col(f"{name}__{col}").alias(col) for col, _ in cols]))
    return out
