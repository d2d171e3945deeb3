"""The standard mart measures as one reusable grouped aggregation.

Every mart groups dated staging rows by its keys and emits the same counts,
closing-time statistics and shares. The statistics are computed on whole
hours so that means, quantiles and rounding are exact:

* the mean is summed hours over 24 times their count, rounded half up;
* a quantile is the value at rank ceil(p * n) (``percentile_disc``), whose
  aggregation buffer is a map of distinct hour values, so it grows with the
  spread of closing times rather than with rows, and merges map-side;
* shares are ratios of counts, rounded half up on integers.

The aggregation is a normal partial/final hash aggregate, so a group that
holds a third of all rows is pre-aggregated in every task before the shuffle.

Marts with very many small groups count per group and closing hour instead
(``count_by_hours``) and find the quantiles from running counts
(``finish_counts``). That holds no buffer per group, and such counts add up:
a coarser grain can be finished from those of a finer one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citydesk.functions import ratio_half_up
from citydesk.operators.staging import HOURS, filter_dated, with_close_hours
from citydesk.schema import COUNT_MEASURES


#: Quantiles of closing times that the marts report.
QUANTILES = {"median": 0.5, "p90": 0.9}


def quantile_disc(col: str, p: float) -> Column:
    """Value at rank ceil(p * n) of the non-NULL values, as a double."""
    return F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY {col})")


def count_aggregates() -> list[Column]:
    """The five standard counts."""
    return [
        F.count(F.lit(1)).alias("request_count"),
        F.count_if(F.col("is_closed")).alias("closed_request_count"),
        F.count_if(~F.col("is_closed")).alias("open_request_count"),
        F.count_if(F.col("is_late")).alias("late_request_count"),
        F.count_if(F.col("has_valid_coordinates")).alias("valid_coordinate_count"),
    ]


def duration_aggregates(quantiles: dict[str, float]) -> list[Column]:
    """Internal sums and quantiles of whole closing hours."""
    aggs = [
        F.sum(HOURS).alias("_hours_sum"),
        F.count(HOURS).alias("_hours_n"),
    ]
    aggs += [quantile_disc(HOURS, p).alias(f"_q_{name}") for name, p in quantiles.items()]
    return aggs


def hours_to_days(hours: Column) -> Column:
    """Whole hours as days, rounded half up to 2 places."""
    return ratio_half_up(hours, F.lit(24), 2)


def finish_durations(quantiles: dict[str, float]) -> dict[str, Column]:
    """Turn internal hour aggregates into rounded day measures."""
    out = {"avg_days_to_close": ratio_half_up(F.col("_hours_sum"), F.col("_hours_n") * 24, 2)}
    for name in quantiles:
        out[f"{name}_days_to_close"] = hours_to_days(F.col(f"_q_{name}"))
    return out


def finish_shares() -> dict[str, Column]:
    return {
        "closed_request_share": ratio_half_up(
            F.col("closed_request_count"), F.col("request_count"), 4
        ),
        "late_closed_request_share": ratio_half_up(
            F.col("late_request_count"), F.col("closed_request_count"), 4
        ),
    }


def summarize(
    stg: DataFrame,
    keys: Sequence[Column | str],
    *,
    with_p90: bool = True,
    extra_aggs: Sequence[Column] = (),
    with_request_share: bool = False,
    dated_only: bool = True,
) -> DataFrame:
    """Group staging rows by ``keys`` and compute the standard measures.

    Output columns: keys, the five counts, the extra aggregates, the
    durations (avg, median and optionally p90), optionally request_share,
    then closed_request_share and late_closed_request_share.
    """
    quantiles = QUANTILES if with_p90 else {"median": QUANTILES["median"]}
    rows = filter_dated(stg) if dated_only else stg
    rows = with_close_hours(rows)
    agg = rows.groupBy(*keys).agg(
        *count_aggregates(), *extra_aggs, *duration_aggregates(quantiles)
    )
    key_cols = agg.columns[: len(keys)]
    extra_names = [agg.columns[len(keys) + len(COUNT_MEASURES) + i] for i in range(len(extra_aggs))]
    cols: list[Column] = [F.col(c) for c in [*key_cols, *COUNT_MEASURES, *extra_names]]
    cols += [v.alias(k) for k, v in finish_durations(quantiles).items()]
    if with_request_share:
        # Over the groups, of which labels have few; the rows are not read again for their number.
        total = F.sum("request_count").over(Window.partitionBy())
        cols.append(ratio_half_up(F.col("request_count"), total, 4).alias("request_share"))
    cols += [v.alias(k) for k, v in finish_shares().items()]
    return agg.select(*cols)


def count_by_hours(stg: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """The standard counts of dated rows per group and whole closing hours (NULL when not closed in order)."""
    return with_close_hours(filter_dated(stg)).groupBy(*keys, HOURS).agg(*count_aggregates())


def finish_counts(counted: DataFrame, keys: Sequence[str], *, with_p90: bool = True) -> DataFrame:
    """The standard measures per group from its counts by closing hour, with the columns of ``summarize``.

    A quantile is the first hour at which the running count reaches its rank.
    Sorting may spill, so a group may have any number of hours.
    """
    quantiles = QUANTILES if with_p90 else {"median": QUANTILES["median"]}
    group = Window.partitionBy(*keys)
    timed = F.when(F.col(HOURS).isNotNull(), F.col("request_count"))
    ranked = counted.withColumns({
        "_hours_upto": F.sum(timed).over(group.orderBy(HOURS).rowsBetween(Window.unboundedPreceding, 0)),
        "_hours_all": F.sum(timed).over(group),
    })
    reached = {
        name: F.min(F.when(F.col("_hours_upto") >= F.ceil(F.col("_hours_all") * F.lit(p)), F.col(HOURS))).alias(f"_q_{name}")
        for name, p in quantiles.items()
    }
    agg = ranked.groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in COUNT_MEASURES],
        F.sum(F.col(HOURS) * F.col("request_count")).alias("_hours_sum"),
        F.first("_hours_all").alias("_hours_n"),
        *reached.values(),
    )
    finished = {**finish_durations(quantiles), **finish_shares()}
    return agg.select(*keys, *COUNT_MEASURES, *[v.alias(k) for k, v in finished.items()])


def measures_sql(keys_sql: str, *, with_p90: bool = True, extra_sql: str = "",
                 with_request_share: bool = False, source: str = "staged") -> str:
    """DuckDB select list computing the standard measures, for reference queries.

    ``keys_sql`` lists the grouping expressions with their output names;
    rounding uses the same exact integer rule as the Spark measures.
    """
    def half_up(n: str, d: str, m: int) -> str:
        return (f"CASE WHEN ({d}) <> 0 THEN ((2 * {m} * ({n})::BIGINT + ({d})::BIGINT) "
                f"// (2 * ({d})::BIGINT)) / {float(m)} END")

    parts = [
        "count(*)::BIGINT AS request_count",
        "count(*) FILTER (WHERE is_closed)::BIGINT AS closed_request_count",
        "count(*) FILTER (WHERE NOT is_closed)::BIGINT AS open_request_count",
        "count(*) FILTER (WHERE is_late)::BIGINT AS late_request_count",
        "count(*) FILTER (WHERE has_valid_coordinates)::BIGINT AS valid_coordinate_count",
    ]
    if extra_sql:
        parts.append(extra_sql)
    parts.append(f"{half_up('sum(close_hours)', '24 * count(close_hours)', 100)} AS avg_days_to_close")
    parts.append(f"{half_up('quantile_disc(close_hours, 0.5)', '24', 100)} AS median_days_to_close")
    if with_p90:
        parts.append(f"{half_up('quantile_disc(close_hours, 0.9)', '24', 100)} AS p90_days_to_close")
    if with_request_share:
        parts.append(
            f"{half_up('count(*)', f'(SELECT count(*) FROM {source} WHERE created_datetime IS NOT NULL)', 10000)}"
            " AS request_share"
        )
    parts.append(f"{half_up('count(*) FILTER (WHERE is_closed)', 'count(*)', 10000)} AS closed_request_share")
    parts.append(
        f"{half_up('count(*) FILTER (WHERE is_late)', 'count(*) FILTER (WHERE is_closed)', 10000)}"
        " AS late_closed_request_share"
    )
    return f"SELECT {keys_sql}, " + ", ".join(parts)
