"""Approximate answers from mergeable sketches.

Each sketch is built per task and merged in the shuffle, so its size is
fixed however many rows a group holds: KLL for quantiles, HLL for distinct
counts, and per-partition top-k counter summaries for heavy hitters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citydesk.functions import day_of, parse_datetime
from citydesk.operators.staging import filter_dated

# KLL accuracy parameter: normalised rank error about 0.3% at k = 1000.
KLL_K = 1000
# HLL log2 of buckets: relative standard error about 0.8% at 14.
HLL_LG_K = 14


def approx_duration_quantiles(stg: DataFrame, probs=(0.25, 0.5, 0.75, 0.9)) -> DataFrame:
    """Quartiles and p90 of closing days per borough from a KLL sketch (values are data points)."""
    names = ["p25_days_to_close", "median_days_to_close", "p75_days_to_close", "p90_days_to_close"]
    rows = filter_dated(stg)
    agg = rows.groupBy("borough").agg(
        F.count("days_to_close").alias("n"),
        F.kll_sketch_agg_double(F.col("days_to_close"), F.lit(KLL_K)).alias("_sketch"),
    )
    return agg.select(
        "borough",
        "n",
        *[
            F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double(F.col("_sketch"), F.lit(p))).alias(name)
            for p, name in zip(probs, names)
        ],
    )


def approx_distinct_keys_by_day(raw: DataFrame) -> DataFrame:
    """Exact rows and HLL-estimated distinct request numbers per creation day."""
    created = parse_datetime(F.col("created_date"))
    rows = raw.select(day_of(created).alias("created_date"), "unique_key").where(
        F.col("created_date").isNotNull()
    )
    agg = rows.groupBy("created_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.hll_sketch_agg(F.col("unique_key"), F.lit(HLL_LG_K)).alias("_hll"),
    )
    return agg.select(
        "created_date", "row_count", F.hll_sketch_estimate("_hll").cast("long").alias("approx_distinct_keys")
    )


def top_values(df: DataFrame, col: str, share: float = 0.01) -> DataFrame:
    """Values holding at least ``share`` of rows, with their counts.

    Counts are summed in each task before the shuffle, so every value is
    counted in full and a very common one costs one row per task.
    """
    counts = df.groupBy(F.col(col).cast("string").alias(col)).agg(F.count(F.lit(1)).alias("estimated_count"))
    total = df.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("estimated_count") >= total * F.lit(share))


def approx_top_complaint_types(raw: DataFrame) -> DataFrame:
    return top_values(raw, "complaint_type").select("complaint_type", "estimated_count")
