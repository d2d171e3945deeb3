"""Additive state behind the daily borough mart.

Dated staged rows are counted per (created_date, borough, whole closing
hours), with closed, open, late and valid-coordinate counts; rows without a
closing time have NULL hours. Every mart measure can be finished from these
counts exactly: sums for counts and means, and the cumulative hour
histogram for medians and p90s. Two states merge by adding counts, so a
stream updates the mart without rereading rows, and the state is bounded by
days x boroughs x distinct closing hours, not by requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citydesk.functions import day_of, ratio_half_up
from citydesk.operators.measures import hours_to_days
from citydesk.operators.staging import HOURS, filter_dated, with_close_hours

STATE_KEYS = ["created_date", "borough", "hours"]
STATE_COUNTS = ["n", "closed", "open", "late", "valid"]
STATE_SCHEMA = "created_date date, borough string, hours long, n long, closed long, open long, late long, valid long"


def day_state(stg: DataFrame) -> DataFrame:
    """Counts per creation day, borough and whole closing hours (NULL when not closed in order)."""
    rows = with_close_hours(filter_dated(stg))
    return rows.groupBy(
        day_of("created_datetime").alias("created_date"), "borough", F.col(HOURS).alias("hours")
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("is_closed")).alias("closed"),
        F.count_if(~F.col("is_closed")).alias("open"),
        F.count_if(F.col("is_late")).alias("late"),
        F.count_if(F.col("has_valid_coordinates")).alias("valid"),
    )


def merge_states(*states: DataFrame) -> DataFrame:
    """Add states together (NULL keys match NULL keys, as grouping does)."""
    from functools import reduce

    union = reduce(DataFrame.unionByName, states)
    return union.groupBy(*STATE_KEYS).agg(*[F.sum(c).cast("long").alias(c) for c in STATE_COUNTS])


def quantile_hours(hist: DataFrame) -> DataFrame:
    """Hours at ranks ceil(0.5 n) and ceil(0.9 n) per (day, borough) from the hour histogram.

    A running sum over hours within each (day, borough) finds the first hour
    value whose cumulative count reaches each rank; the window spans at most
    the distinct hour values of one day and borough.
    """
    w = Window.partitionBy("created_date", "borough").orderBy("hours").rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy("created_date", "borough")
    ranked = hist.select(
        "created_date", "borough", "hours",
        F.sum("n").over(w).alias("_cum"),
        F.sum("n").over(total).alias("_total"),
    )
    return ranked.groupBy("created_date", "borough").agg(
        F.min(F.when(F.col("_cum") >= F.ceil(F.col("_total") * F.lit(0.5)), F.col("hours"))).alias("_q_median"),
        F.min(F.when(F.col("_cum") >= F.ceil(F.col("_total") * F.lit(0.9)), F.col("hours"))).alias("_q_p90"),
    )


def mart_from_state(state: DataFrame) -> DataFrame:
    """The daily borough mart, exactly as computed from rows, from its additive state."""
    counts = state.groupBy("created_date", "borough").agg(
        F.sum("n").cast("long").alias("request_count"),
        F.sum("closed").cast("long").alias("closed_request_count"),
        F.sum("open").cast("long").alias("open_request_count"),
        F.sum("late").cast("long").alias("late_request_count"),
        F.sum("valid").cast("long").alias("valid_coordinate_count"),
        F.sum(F.col("hours") * F.col("n")).alias("_hours_sum"),
        F.sum(F.when(F.col("hours").isNotNull(), F.col("n"))).alias("_hours_n"),
    )
    hist = state.where(F.col("hours").isNotNull()).groupBy("created_date", "borough", "hours").agg(
        F.sum("n").alias("n")
    )
    q = quantile_hours(hist).withColumnRenamed("created_date", "_d").withColumnRenamed("borough", "_b")
    joined = counts.join(
        q, F.col("created_date").eqNullSafe(F.col("_d")) & F.col("borough").eqNullSafe(F.col("_b")), "left"
    ).drop("_d", "_b")
    return joined.select(
        "created_date",
        "borough",
        "request_count",
        "closed_request_count",
        "open_request_count",
        "late_request_count",
        "valid_coordinate_count",
        ratio_half_up(F.col("_hours_sum"), F.col("_hours_n") * 24, 2).alias("avg_days_to_close"),
        hours_to_days(F.col("_q_median")).alias("median_days_to_close"),
        hours_to_days(F.col("_q_p90")).alias("p90_days_to_close"),
        ratio_half_up(F.col("closed_request_count"), F.col("request_count"), 4).alias("closed_request_share"),
        ratio_half_up(F.col("late_request_count"), F.col("closed_request_count"), 4).alias(
            "late_closed_request_share"
        ),
    )
