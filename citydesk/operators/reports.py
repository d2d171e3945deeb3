"""Dashboard queries. They read the stored marts, never the raw table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Borough columns of the date matrix: (output column, borough label).
MATRIX_BOROUGHS = [
    ("northgate", "NORTHGATE"),
    ("eastbank", "EASTBANK"),
    ("riverside", "RIVERSIDE"),
    ("highlands", "HIGHLANDS"),
    ("port_island", "PORT ISLAND"),
    ("unspecified", "UNSPECIFIED"),
]


def slice_mart(
    mart: DataFrame,
    dates: tuple[str, str] | None = None,
    date_col: str = "created_date",
    **dims: str | Sequence[str],
) -> DataFrame:
    """Dashboard slicer: rows in an inclusive date range and with the given label values."""
    out = mart
    if dates is not None:
        out = out.where(F.col(date_col).between(F.lit(dates[0]).cast("date"), F.lit(dates[1]).cast("date")))
    for col, value in dims.items():
        values = [value] if isinstance(value, str) else list(value)
        out = out.where(F.col(col).isin(values))
    return out


def citywide_kpis(daily: DataFrame) -> DataFrame:
    """Totals, unweighted means of stored daily medians, p90s and shares, and the closure rate."""
    return daily.agg(
        F.sum("request_count").cast("long").alias("total_requests"),
        F.sum("closed_request_count").cast("long").alias("closed_requests"),
        F.sum("open_request_count").cast("long").alias("open_requests"),
        F.avg("median_days_to_close").alias("avg_median_days_to_close"),
        F.avg("p90_days_to_close").alias("avg_p90_days_to_close"),
        F.avg("closed_request_share").alias("avg_closed_request_share"),
    ).withColumn(
        "closure_rate",
        F.try_divide(F.col("closed_requests").cast("double"), F.col("total_requests").cast("double")),
    )


def daily_trend(daily: DataFrame) -> DataFrame:
    """Citywide requests per creation day."""
    return daily.groupBy("created_date").agg(
        F.sum("request_count").cast("long").alias("request_count")
    )


def borough_comparison(daily: DataFrame) -> DataFrame:
    """Per borough: total requests and the mean of its daily medians."""
    return daily.groupBy("borough").agg(
        F.sum("request_count").cast("long").alias("request_count"),
        F.avg("median_days_to_close").alias("avg_median_days_to_close"),
    )


def borough_daily_trend(daily: DataFrame) -> DataFrame:
    """Per borough and day: volume, median, p90 and shares, in date then borough order."""
    return daily.select(
        "created_date",
        "borough",
        "request_count",
        "median_days_to_close",
        "p90_days_to_close",
        "closed_request_share",
        "late_closed_request_share",
    ).orderBy(F.col("created_date").asc(), F.col("borough").asc_nulls_first())


def borough_date_matrix(daily: DataFrame, boroughs: Sequence[tuple[str, str]] = MATRIX_BOROUGHS) -> DataFrame:
    """One row per day, one column of request counts per borough, the rest summed."""
    named = [label for _, label in boroughs]
    cols = [
        F.coalesce(
            F.sum(F.when(F.col("borough") == F.lit(label), F.col("request_count"))), F.lit(0)
        ).cast("long").alias(out)
        for out, label in boroughs
    ]
    other = F.coalesce(F.col("borough").isin(named), F.lit(False))
    cols.append(
        F.coalesce(F.sum(F.when(~other, F.col("request_count"))), F.lit(0))
        .cast("long")
        .alias("other_boroughs")
    )
    return daily.groupBy("created_date").agg(*cols)


def ranked(df: DataFrame, order: Sequence[Column], k: int | None = None) -> DataFrame:
    """Rows in ``order`` with a 1-based ``rank`` column, optionally only the first ``k``.

    Used on marts whose row count is bounded by label cardinality (complaint
    types, agencies); with ``k`` the sort is a top-k that keeps k rows per
    task before the final merge.
    """
    if k is not None:
        df = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("long"))


def rank_complaint_types(types: DataFrame, k: int = 15, by: str = "request_count") -> DataFrame:
    """The ``k`` complaint types with the most requests (or highest ``by``)."""
    order = [F.col(by).desc_nulls_last(), F.col("complaint_type").asc_nulls_first()]
    return ranked(types, order, k).select(
        "rank", "complaint_type", "request_count", "median_days_to_close", "open_request_count"
    )


def complaint_type_detail(types: DataFrame) -> DataFrame:
    """Complaint-type table and volume-against-median scatter data."""
    return types.select(
        "complaint_type",
        "request_count",
        "closed_request_count",
        "open_request_count",
        "request_share",
        "median_days_to_close",
        "p90_days_to_close",
    )


def rank_agencies(agencies: DataFrame, by: str = "median_days_to_close") -> DataFrame:
    """Agencies from slowest to fastest by ``by``, then volume, then code and name."""
    order = [
        F.col(by).desc_nulls_last(),
        F.col("request_count").desc(),
        F.col("agency").asc_nulls_first(),
        F.col("agency_name").asc_nulls_first(),
    ]
    return ranked(agencies, order).select(
        "rank",
        "agency",
        "agency_name",
        "request_count",
        "median_days_to_close",
        "p90_days_to_close",
        "closed_request_share",
    )


def agency_detail(agencies: DataFrame) -> DataFrame:
    """Agency table: code, name, counts, share, breadth and closure metrics."""
    return agencies.select(
        "agency",
        "agency_name",
        "request_count",
        "closed_request_count",
        "open_request_count",
        "late_request_count",
        "request_share",
        "complaint_type_count",
        "median_days_to_close",
        "p90_days_to_close",
        "closed_request_share",
        "late_closed_request_share",
    )


DRILL_COUNTS = [
    "request_count",
    "closed_request_count",
    "open_request_count",
    "late_request_count",
    "valid_coordinate_count",
]


def drill_down(mart: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Re-aggregate a fine mart to any subset of its keys; only counts add up."""
    return mart.groupBy(*dims).agg(*[F.sum(c).cast("long").alias(c) for c in DRILL_COUNTS])


#: Visuals of each dashboard page: name, the mart it reads and how it is made from that.
PAGES = {
    "Citywide Overview": [
        ("citywide_kpis", "daily_borough_summary", citywide_kpis),
        ("daily_trend", "daily_borough_summary", daily_trend),
        ("borough_comparison", "daily_borough_summary", borough_comparison),
    ],
    "Complaint Type Analysis": [
        ("rank_complaint_types", "complaint_type_summary", rank_complaint_types),
        ("complaint_type_detail", "complaint_type_summary", complaint_type_detail),
    ],
    "Agency Performance": [
        ("rank_agencies", "agency_performance", rank_agencies),
        ("agency_detail", "agency_performance", agency_detail),
    ],
    "Borough Trend Detail": [
        ("borough_daily_trend", "daily_borough_summary", borough_daily_trend),
        ("borough_date_matrix", "daily_borough_summary", borough_date_matrix),
    ],
}

FIGURE_LABELS = {"created_date": "date", "borough": "string", "complaint_type": "string", "agency": "string", "agency_name": "string"}


def as_figures(visual: DataFrame) -> DataFrame:
    """A visual's labels (NULL for those it lacks) and one row for each of its numbers."""
    measures = [c for c in visual.columns if c not in FIGURE_LABELS]
    labels = [
        (F.col(c) if c in visual.columns else F.lit(None)).cast(kind).alias(c) for c, kind in FIGURE_LABELS.items()
    ]
    numbers = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in measures])
    return visual.select(*labels, F.inline(numbers))


def page_figures(marts: dict[str, DataFrame]) -> DataFrame:
    """Every figure of all dashboard pages, from the stored marts."""
    parts = [
        as_figures(build(marts[mart])).select(F.lit(page).alias("page"), F.lit(visual).alias("visual"), "*")
        for page, visuals in PAGES.items()
        for visual, mart, build in visuals
    ]
    return reduce(DataFrame.unionByName, parts)


def _over(mart_sql: str) -> str:
    return f"({mart_sql}) m"


def _reference_sql():
    from citydesk.operators.marts import (
        AGENCY_PERFORMANCE_SQL,
        COMPLAINT_TYPE_SUMMARY_SQL,
        DAILY_BOROUGH_SUMMARY_SQL,
        DAILY_GEOGRAPHY_COMPLAINT_SUMMARY_SQL,
    )

    daily = _over(DAILY_BOROUGH_SUMMARY_SQL)
    types = _over(COMPLAINT_TYPE_SUMMARY_SQL)
    agencies = _over(AGENCY_PERFORMANCE_SQL)
    geo = _over(DAILY_GEOGRAPHY_COMPLAINT_SUMMARY_SQL)
    matrix_cols = ", ".join(
        f"coalesce(sum(request_count) FILTER (WHERE borough = '{label}'), 0)::BIGINT AS {out}"
        for out, label in MATRIX_BOROUGHS
    )
    named = ", ".join(f"'{label}'" for _, label in MATRIX_BOROUGHS)
    return {
        "citywide_kpis": f"""SELECT sum(request_count)::BIGINT AS total_requests,
            sum(closed_request_count)::BIGINT AS closed_requests,
            sum(open_request_count)::BIGINT AS open_requests,
            avg(median_days_to_close) AS avg_median_days_to_close,
            avg(p90_days_to_close) AS avg_p90_days_to_close,
            avg(closed_request_share) AS avg_closed_request_share,
            CASE WHEN sum(request_count) <> 0
              THEN sum(closed_request_count)::DOUBLE / sum(request_count) END AS closure_rate
            FROM {daily}""",
        "daily_trend": f"SELECT created_date, sum(request_count)::BIGINT AS request_count FROM {daily} GROUP BY 1",
        "borough_comparison": f"""SELECT borough, sum(request_count)::BIGINT AS request_count,
            avg(median_days_to_close) AS avg_median_days_to_close FROM {daily} GROUP BY 1""",
        "borough_daily_trend": f"""SELECT created_date, borough, request_count, median_days_to_close,
            p90_days_to_close, closed_request_share, late_closed_request_share FROM {daily}
            ORDER BY created_date, borough NULLS FIRST""",
        "borough_date_matrix": f"""SELECT created_date, {matrix_cols},
            coalesce(sum(request_count) FILTER (WHERE borough IS NULL OR borough NOT IN ({named})), 0)::BIGINT
              AS other_boroughs
            FROM {daily} GROUP BY created_date""",
        "rank_complaint_types": f"""SELECT row_number() OVER (ORDER BY request_count DESC,
            complaint_type ASC NULLS FIRST)::BIGINT AS rank, complaint_type, request_count,
            median_days_to_close, open_request_count FROM {types}
            ORDER BY request_count DESC, complaint_type ASC NULLS FIRST LIMIT 15""",
        "complaint_type_detail": f"""SELECT complaint_type, request_count, closed_request_count,
            open_request_count, request_share, median_days_to_close, p90_days_to_close FROM {types}""",
        "rank_agencies": f"""SELECT row_number() OVER (ORDER BY median_days_to_close DESC NULLS LAST,
            request_count DESC, agency ASC NULLS FIRST, agency_name ASC NULLS FIRST)::BIGINT AS rank,
            agency, agency_name, request_count, median_days_to_close, p90_days_to_close,
            closed_request_share FROM {agencies}""",
        "agency_detail": f"""SELECT agency, agency_name, request_count, closed_request_count,
            open_request_count, late_request_count, request_share, complaint_type_count,
            median_days_to_close, p90_days_to_close, closed_request_share, late_closed_request_share
            FROM {agencies}""",
        "drill_down_council_district": f"""SELECT created_date, council_district,
            sum(request_count)::BIGINT AS request_count,
            sum(closed_request_count)::BIGINT AS closed_request_count,
            sum(open_request_count)::BIGINT AS open_request_count,
            sum(late_request_count)::BIGINT AS late_request_count,
            sum(valid_coordinate_count)::BIGINT AS valid_coordinate_count
            FROM {geo} GROUP BY 1, 2""",
        "slice_geography_mart": f"""SELECT * FROM {geo}
            WHERE created_date BETWEEN DATE '2026-02-01' AND DATE '2026-02-14' AND borough = 'EASTBANK'""",
    }


# DuckDB reference SQL of each dashboard query, keyed by query name.
DASHBOARD_SQL = _reference_sql()
