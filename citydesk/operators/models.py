"""Prediction at creation time: closing time, lateness risk and daily volume.

All three models are grouped aggregations: medians and late rates per group
of creation-time attributes, with a fallback chain from fine to coarse
groups, and same-weekday averages for volume. Fitting is a few shuffles
over the training rows; scoring is a join of rows with small per-group
tables. Each model is checked on held-out training data against a simple
baseline and falls back to that baseline when it does not beat it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citydesk.functions import hour_diff
from citydesk.operators.measures import quantile_disc
from citydesk.operators.staging import HOURS, with_close_hours

# Creation-time attributes, finest group first. The chain ends in the
# complaint type alone and then the whole training set.
CLOSE_LEVELS: list[list[str]] = [
    ["complaint_type", "agency"],
    ["complaint_type"],
]
# Groups with fewer training rows than this defer to the next coarser level.
MIN_SUPPORT = 30
# Relative held-out improvement the grouped model needs over the baseline.
REQUIRED_GAIN = 0.01


def _level_medians(train: DataFrame, keys: Sequence[str], level: int, support: int) -> DataFrame:
    return (
        train.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"), quantile_disc(HOURS, 0.5).alias("m"))
        .where(F.col("n") >= support)
        .select(*keys, F.col("m").alias(f"_m{level}"))
    )


def fit_close_model(train: DataFrame, levels: Sequence[Sequence[str]], support: int = MIN_SUPPORT) -> tuple[list, DataFrame]:
    """Per-level median hours (groups with enough support) and the overall median."""
    rows = with_close_hours(train)
    tables = [(list(keys), _level_medians(rows, keys, i, support)) for i, keys in enumerate(levels)]
    overall = rows.agg(quantile_disc(HOURS, 0.5).alias("_m_all"))
    return tables, overall


def predict_close(rows: DataFrame, model: tuple[list, DataFrame]) -> DataFrame:
    """Add ``predicted_days_to_close`` from the finest level that knows the row's group.

    NULL group values are matched like values (null-safe), as groupBy treats them.
    """
    tables, overall = model
    out = rows
    for i, (keys, table) in enumerate(tables):
        t = table.select(*[F.col(k).alias(f"_k{i}_{k}") for k in keys], f"_m{i}")
        cond = None
        for k in keys:
            c = F.col(k).eqNullSafe(F.col(f"_k{i}_{k}"))
            cond = c if cond is None else cond & c
        out = out.join(t, cond, "left").drop(*[f"_k{i}_{k}" for k in keys])
    chosen = F.coalesce(*[F.col(f"_m{i}") for i in range(len(tables))], F.col("_m_all"))
    out = out.withColumn("_m_all", overall.select("_m_all").scalar())
    return out.withColumn("predicted_days_to_close", chosen / F.lit(24.0)).drop(
        *[f"_m{i}" for i in range(len(tables))], "_m_all"
    )


def mean_absolute_error(scored: DataFrame, pred: str, actual: str) -> float:
    return scored.agg(F.avg(F.abs(F.col(pred) - F.col(actual)))).first()[0] or 0.0


def closure_time_model(requests: DataFrame, split: str = "2026-05-01", validate_from: str = "2026-04-01") -> DataFrame:
    """Predicted and actual days to close for requests created on or after ``split``.

    Candidate: medians of the level chain above. Baseline: the complaint-type
    median (the overall median for unseen types). Both are fitted on data
    before ``validate_from`` and compared on training rows from
    ``validate_from`` to ``split``; the candidate is used only when it is
    clearly better there, and the choice is refitted on all training rows.
    """
    known = requests.where(F.col("days_to_close").isNotNull())
    created = F.col("created_datetime")
    split_ts = F.lit(split).cast("timestamp_ntz")
    train = known.where(created < split_ts)
    test = known.where(created >= split_ts)
    fit_part = train.where(created < F.lit(validate_from).cast("timestamp_ntz"))
    hold = train.where(created >= F.lit(validate_from).cast("timestamp_ntz"))
    candidate = (CLOSE_LEVELS, MIN_SUPPORT)
    baseline = ([["complaint_type"]], 1)
    cand_err, base_err = (
        mean_absolute_error(predict_close(hold, fit_close_model(fit_part, *spec)), "predicted_days_to_close", "days_to_close")
        for spec in (candidate, baseline)
    )
    spec = candidate if cand_err <= base_err * (1 - REQUIRED_GAIN) else baseline
    scored = predict_close(test, fit_close_model(train, *spec))
    return scored.select(
        "unique_key",
        F.greatest(F.col("predicted_days_to_close"), F.lit(0.0)).alias("predicted_days_to_close"),
        F.col("days_to_close").alias("actual_days_to_close"),
    )


# Lateness: allowed hours from creation to the due time, in doubling buckets.
def allowed_bucket(created: Column, due: Column) -> Column:
    hours = hour_diff(due, created)
    return F.when(hours <= 0, F.lit(-1)).otherwise(F.floor(F.log2(hours.cast("double"))).cast("int"))


LATE_LEVELS: list[list[str]] = [
    ["complaint_type", "agency", "_allowed"],
    ["complaint_type", "_allowed"],
    ["_allowed"],
    ["complaint_type"],
]
# Pseudo-count pulling a group's late rate toward the overall rate.
SMOOTHING = 10.0


def fit_late_model(train: DataFrame, levels: Sequence[Sequence[str]], support: int = MIN_SUPPORT):
    rows = train.withColumn("_late", F.col("is_late").cast("int"))
    prior = rows.agg(F.avg("_late").alias("_p_all"))
    p_all = prior.select("_p_all").scalar()
    tables = []
    for i, keys in enumerate(levels):
        t = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum("_late").alias("k"))
        t = t.where(F.col("n") >= support).select(
            *keys, ((F.col("k") + F.lit(SMOOTHING) * p_all) / (F.col("n") + F.lit(SMOOTHING))).alias(f"_r{i}")
        )
        tables.append((list(keys), t))
    return tables, p_all


def predict_late(rows: DataFrame, model) -> DataFrame:
    tables, p_all = model
    out = rows
    for i, (keys, table) in enumerate(tables):
        t = table.select(*[F.col(k).alias(f"_k{i}_{k}") for k in keys], f"_r{i}")
        cond = None
        for k in keys:
            c = F.col(k).eqNullSafe(F.col(f"_k{i}_{k}"))
            cond = c if cond is None else cond & c
        out = out.join(t, cond, "left").drop(*[f"_k{i}_{k}" for k in keys])
    score = F.coalesce(*[F.col(f"_r{i}") for i in range(len(tables))], p_all)
    return out.withColumn("late_probability", score).drop(*[f"_r{i}" for i in range(len(tables))])


def area_under_roc(scored: DataFrame, score: str, label: str) -> float:
    """Exact AUC with ties counted half, from counts per distinct score.

    Rows are reduced to (score, positives, negatives) first, so the ordered
    pass runs over distinct scores, not over rows.
    """
    per_score = scored.groupBy(score).agg(
        F.count_if(F.col(label)).alias("pos"), F.count_if(~F.col(label)).alias("neg")
    )
    rows = per_score.orderBy(score).collect()
    total_pos = sum(r.pos for r in rows)
    total_neg = sum(r.neg for r in rows)
    if total_pos == 0 or total_neg == 0:
        return 0.5
    below_neg = 0
    wins = 0.0
    for r in rows:
        wins += r.pos * (below_neg + 0.5 * r.neg)
        below_neg += r.neg
    return wins / (total_pos * total_neg)


def late_risk_model(requests: DataFrame, split: str = "2026-05-01", validate_from: str = "2026-04-01") -> DataFrame:
    """Late probability and actual lateness for requests created on or after ``split``."""
    known = requests.where(F.col("is_late").isNotNull()).withColumn(
        "_allowed", allowed_bucket(F.col("created_datetime"), F.col("due_datetime"))
    )
    created = F.col("created_datetime")
    train = known.where(created < F.lit(split).cast("timestamp_ntz"))
    test = known.where(created >= F.lit(split).cast("timestamp_ntz"))
    fit_part = train.where(created < F.lit(validate_from).cast("timestamp_ntz"))
    hold = train.where(created >= F.lit(validate_from).cast("timestamp_ntz"))
    baseline_levels = [["complaint_type"]]
    cand = area_under_roc(predict_late(hold, fit_late_model(fit_part, LATE_LEVELS)), "late_probability", "is_late")
    base = area_under_roc(predict_late(hold, fit_late_model(fit_part, baseline_levels, 1)), "late_probability", "is_late")
    chosen = (LATE_LEVELS, MIN_SUPPORT) if cand >= base else (baseline_levels, 1)
    scored = predict_late(test, fit_late_model(train, *chosen))
    return scored.select(
        "unique_key",
        F.least(F.greatest(F.col("late_probability"), F.lit(0.0)), F.lit(1.0)).alias("late_probability"),
        F.col("is_late").alias("actual_is_late"),
    )


def daily_counts(trend: DataFrame) -> DataFrame:
    """Gap-free daily request counts (0 on days without requests)."""
    span = trend.agg(F.min("created_date").alias("lo"), F.max("created_date").alias("hi"))
    cal = span.select(F.explode(F.sequence("lo", "hi")).alias("created_date"))
    return cal.join(trend, "created_date", "left").select(
        "created_date", F.coalesce(F.col("request_count"), F.lit(0)).cast("long").alias("request_count")
    )


def weekday_average_forecast(counts: DataFrame, cutoff: dt.date, days: int, weeks: int) -> DataFrame:
    """Forecast each of ``days`` days from ``cutoff`` as the mean of its weekday over the last ``weeks`` weeks."""
    history = counts.where(
        (F.col("created_date") < F.lit(cutoff)) & (F.col("created_date") >= F.lit(cutoff - dt.timedelta(days=7 * weeks)))
    ).groupBy(F.dayofweek("created_date").alias("_dow")).agg(F.avg("request_count").alias("forecast"))
    targets = counts.where(
        (F.col("created_date") >= F.lit(cutoff)) & (F.col("created_date") < F.lit(cutoff + dt.timedelta(days=days)))
    ).withColumn("_dow", F.dayofweek("created_date"))
    return targets.join(history, "_dow", "left").select(
        "created_date",
        F.coalesce(F.col("forecast"), F.lit(0.0)).alias("forecast"),
        F.col("request_count").alias("actual"),
    )


FORECAST_WEEKS = (1, 2, 3, 4, 6, 8)


def daily_volume_forecast(trend: DataFrame, cutoff: dt.date = dt.date(2026, 6, 3), days: int = 28) -> DataFrame:
    """Four-week-ahead daily volume from training days before ``cutoff``.

    The look-back (in weeks) is chosen by backtesting the same horizon on the
    four weeks before ``cutoff``; one week is the seasonal naive forecast.
    """
    counts = daily_counts(trend)
    back = cutoff - dt.timedelta(days=days)
    errors = {
        w: mean_absolute_error(weekday_average_forecast(counts, back, days, w), "forecast", "actual")
        for w in FORECAST_WEEKS
    }
    best = min(FORECAST_WEEKS, key=lambda w: (errors[w], w))
    return weekday_average_forecast(counts, cutoff, days, best).select(
        "created_date", F.greatest(F.col("forecast"), F.lit(0.0)).alias("forecast"), "actual"
    )
