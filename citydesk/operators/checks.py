"""Data-quality assertions. Each returns the violating rows; none means pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citydesk.operators.marts import MART_KEYS, MART_NAMES

RECONCILED_MARTS = [
    "daily_borough_summary",
    "complaint_type_summary",
    "agency_performance",
    "daily_geography_complaint_summary",
]

# Marts covered by the non-negative check, with the column that labels a row.
NEGATIVE_CHECK_GRAIN = {
    "daily_borough_summary": "created_date",
    "complaint_type_summary": "complaint_type",
    "agency_performance": "agency",
}

NEGATIVE_CHECK_COUNTS = [
    "request_count",
    "closed_request_count",
    "open_request_count",
    "late_request_count",
]


def assert_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of ``col`` that occur on more than one row, with their row count."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def not_null_violations(raw: DataFrame, cols: Sequence[str] = ("unique_key", "created_date")) -> DataFrame:
    """Raw rows breaking a not-null rule, one output row per row and failed column.

    One scan: rows failing any rule are kept and exploded over the names of
    the rules they fail, so a row failing two rules appears twice.
    """
    failing = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]), lambda x: x.isNotNull()
    )
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    return raw.where(any_null).select(
        F.explode(failing).alias("column_name"), *[F.col(c) for c in raw.columns]
    )


def unique_key_violations(raw: DataFrame) -> DataFrame:
    """Every non-NULL request number occurring on more than one raw row."""
    return assert_unique(raw, "unique_key")


def staging_row_count(stg: DataFrame) -> Column:
    """Row count of staging as a scalar; staging keeps every raw row."""
    return stg.select(F.count(F.lit(1))).scalar()


def mart_totals(stg: DataFrame, marts: Mapping[str, DataFrame]) -> DataFrame:
    """One row per reconciled mart: staging row count, summed request_count, difference."""
    staging_count = staging_row_count(stg)
    totals = reduce(
        DataFrame.unionByName,
        [
            marts[name].agg(F.sum("request_count").alias("mart_request_count")).select(
                F.lit(name).alias("mart_name"), "mart_request_count"
            )
            for name in RECONCILED_MARTS
            if name in marts
        ],
    )
    return totals.select(
        "mart_name",
        staging_count.alias("staging_request_count"),
        F.col("mart_request_count").cast("long"),
        (staging_count - F.col("mart_request_count")).cast("long").alias("difference"),
    )


def reconcile_mart_totals(stg: DataFrame, marts: Mapping[str, DataFrame]) -> DataFrame:
    """Marts whose summed request_count differs from staging's row count.

    A mart with no rows has a NULL sum and is not reported.
    """
    return mart_totals(stg, marts).where(F.col("difference") != F.lit(0))


def negative_metric_check(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Mart rows with any negative request, closed, open or late count."""
    parts = []
    for name, grain in NEGATIVE_CHECK_GRAIN.items():
        if name not in marts:
            continue
        negative = reduce(lambda a, b: a | b, [F.col(c) < 0 for c in NEGATIVE_CHECK_COUNTS])
        parts.append(
            marts[name]
            .where(negative)
            .select(
                F.lit(name).alias("model_name"),
                F.col(grain).cast("string").alias("grain_value"),
                *NEGATIVE_CHECK_COUNTS,
            )
        )
    return reduce(DataFrame.unionByName, parts)


INVARIANTS = [
    "closed_plus_open",
    "late_within_closed",
    "median_within_p90",
    "unique_grain",
    "shares_in_range",
]

SHARE_COLUMNS = ["request_share", "closed_request_share", "late_closed_request_share"]


def mart_invariant_counts(name: str, mart: DataFrame) -> DataFrame:
    """Violation counts of the five laws for one mart, one row per law.

    One pass: rows are grouped by the mart's grain (NULLs equal) with a
    row count and per-row law flags, then summed.
    """
    keys = MART_KEYS[name]

    def flag(cond: Column) -> Column:
        return F.coalesce(cond, F.lit(False)).cast("long")

    per_row = {
        "closed_plus_open": flag(
            F.col("closed_request_count") + F.col("open_request_count") != F.col("request_count")
        ),
        "late_within_closed": flag(F.col("late_request_count") > F.col("closed_request_count")),
        "median_within_p90": flag(F.col("median_days_to_close") > F.col("p90_days_to_close"))
        if "p90_days_to_close" in mart.columns
        else F.lit(0).cast("long"),
        "shares_in_range": flag(
            reduce(
                lambda a, b: a | b,
                [
                    (F.col(c) < 0) | (F.col(c) > 1)
                    for c in SHARE_COLUMNS
                    if c in mart.columns
                ],
            )
        ),
    }
    grouped = mart.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(v).alias(k) for k, v in per_row.items()]
    )
    totals = grouped.agg(
        *[F.coalesce(F.sum(k), F.lit(0)).cast("long").alias(k) for k in per_row],
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("unique_grain"),
    )
    stack = ", ".join(f"'{inv}', {inv}" for inv in INVARIANTS)
    return totals.select(
        F.lit(name).alias("mart_name"),
        F.expr(f"stack({len(INVARIANTS)}, {stack}) AS (invariant, violations)"),
    )


def mart_invariants(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Laws of every mart: 5 rows per mart, each with its violation count."""
    return reduce(
        DataFrame.unionByName,
        [mart_invariant_counts(name, marts[name]) for name in MART_NAMES if name in marts],
    )


# The not-null rules of the test suite, by table.
NOT_NULL_RULES = [
    ("raw", "unique_key"),
    ("raw", "created_date"),
    ("staging", "unique_key"),
    ("staging", "created_datetime"),
    ("hourly_complaint_summary", "created_date"),
    ("hourly_complaint_summary", "created_hour"),
    ("hourly_complaint_summary", "request_count"),
    ("daily_borough_summary", "created_date"),
    ("daily_borough_summary", "request_count"),
    ("complaint_type_summary", "complaint_type"),
    ("complaint_type_summary", "request_count"),
    ("agency_performance", "agency"),
    ("agency_performance", "request_count"),
    ("daily_geography_complaint_summary", "created_date"),
    ("daily_geography_complaint_summary", "borough"),
    ("daily_geography_complaint_summary", "council_district"),
    ("daily_geography_complaint_summary", "community_board"),
    ("daily_geography_complaint_summary", "agency"),
    ("daily_geography_complaint_summary", "complaint_type"),
    ("daily_geography_complaint_summary", "request_count"),
]

UNIQUE_RULES = [("raw", "unique_key"), ("staging", "unique_key")]

REPORT_SCHEMA = "test string, table_name string, column_name string, violations bigint"


def _report_rows(test: str, table: str, counts: DataFrame) -> DataFrame:
    """Turn a one-row frame of per-column violation counts into report rows."""
    cols = counts.columns
    stack = ", ".join(f"'{c}', {c}" for c in cols)
    return counts.select(
        F.lit(test).alias("test"),
        F.lit(table).alias("table_name"),
        F.expr(f"stack({len(cols)}, {stack}) AS (column_name, violations)"),
    ).select("test", "table_name", "column_name", F.col("violations").cast("long"))


def run_data_tests(raw: DataFrame, stg: DataFrame, marts: Mapping[str, DataFrame]) -> DataFrame:
    """All 27 data tests as one report: test, table_name, column_name, violations, passed.

    Each table's not-null rules are one aggregation over that table. Every
    test runs whatever the others find.
    """
    tables = {"raw": raw, "staging": stg, **marts}
    parts = []
    by_table: dict[str, list[str]] = {}
    for table, col in NOT_NULL_RULES:
        by_table.setdefault(table, []).append(col)
    for table, cols in by_table.items():
        counts = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        parts.append(_report_rows("not_null", table, counts))
    for table, col in UNIQUE_RULES:
        dupes = assert_unique(tables[table], col).agg(F.count(F.lit(1)).alias(col))
        parts.append(_report_rows("unique", table, dupes))
    parts.append(
        mart_totals(stg, marts).select(
            F.lit("reconciles").alias("test"),
            F.col("mart_name").alias("table_name"),
            F.lit(None).cast("string").alias("column_name"),
            F.coalesce((F.col("difference") != 0).cast("long"), F.lit(0).cast("long")).alias(
                "violations"
            ),
        )
    )
    negatives = negative_metric_check(marts).agg(F.count(F.lit(1)).alias("violations"))
    parts.append(
        negatives.select(
            F.lit("no_negative_metrics").alias("test"),
            F.lit("marts").alias("table_name"),
            F.lit(None).cast("string").alias("column_name"),
            F.col("violations").cast("long"),
        )
    )
    report = reduce(DataFrame.unionByName, parts)
    return report.withColumn("passed", F.col("violations") == F.lit(0))


def _reference_sql() -> dict[str, str]:
    from citydesk.operators.marts import (
        AGENCY_PERFORMANCE_SQL,
        COMPLAINT_TYPE_SUMMARY_SQL,
        DAILY_BOROUGH_SUMMARY_SQL,
        DAILY_GEOGRAPHY_COMPLAINT_SUMMARY_SQL,
    )

    sums = " UNION ALL ".join(
        f"SELECT '{name}' AS mart_name, (SELECT sum(request_count) FROM ({sql}) m)::BIGINT AS s"
        for name, sql in [
            ("daily_borough_summary", DAILY_BOROUGH_SUMMARY_SQL),
            ("complaint_type_summary", COMPLAINT_TYPE_SUMMARY_SQL),
            ("agency_performance", AGENCY_PERFORMANCE_SQL),
            ("daily_geography_complaint_summary", DAILY_GEOGRAPHY_COMPLAINT_SUMMARY_SQL),
        ]
    )
    return {
        "not_null_violations": """
            SELECT 'unique_key' AS column_name, * FROM request_extract WHERE unique_key IS NULL
            UNION ALL
            SELECT 'created_date' AS column_name, * FROM request_extract WHERE created_date IS NULL""",
        "unique_key_violations": """
            SELECT unique_key, count(*)::BIGINT AS n_records FROM request_extract
            WHERE unique_key IS NOT NULL GROUP BY unique_key HAVING count(*) > 1""",
        "reconcile_mart_totals": f"""
            WITH t AS ({sums}), n AS (SELECT count(*)::BIGINT AS c FROM request_extract)
            SELECT mart_name, n.c AS staging_request_count, s AS mart_request_count,
              (n.c - s)::BIGINT AS difference FROM t, n WHERE n.c <> s""",
        "negative_metric_check": f"""
            SELECT 'daily_borough_summary' AS model_name, created_date::VARCHAR AS grain_value,
              request_count, closed_request_count, open_request_count, late_request_count
            FROM ({DAILY_BOROUGH_SUMMARY_SQL}) m
            WHERE request_count < 0 OR closed_request_count < 0 OR open_request_count < 0
              OR late_request_count < 0""",
    }


# DuckDB reference SQL of the row-returning checks, keyed by query name.
CHECK_SQL = _reference_sql()
