"""How long requests stay open, counting those that are still open."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citydesk.functions import day_of


def request_ages(current: DataFrame) -> DataFrame:
    """Whole days that each dated request of the current state was open for, until it closed or was last seen."""
    created = day_of("created_datetime")
    last_seen = F.substring("ingested_at", 1, 10)
    last_seen = F.when(last_seen.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), last_seen.try_cast("date"))
    age = F.when(F.col("is_closed"), F.when(F.col("days_to_close").isNotNull(), F.datediff(day_of("closed_datetime"), created)))
    age = age.when(~F.col("is_closed"), F.datediff(last_seen, created)).cast("long")
    return current.where(F.col("created_datetime").isNotNull()).select("agency", "is_closed", age.alias("age_days")).where("age_days >= 0")


def closure_curve_by_agency(current: DataFrame) -> DataFrame:
    """Per agency and age at which requests closed, the share that stays open beyond it (Kaplan-Meier estimate).

    Requests are counted per agency and age before anything is ordered, so the
    windows run over one row per day of age, however many requests there are.
    """
    counts = request_ages(current).groupBy("agency", "age_days").agg(F.count("*").alias("n"), F.count_if("is_closed").alias("closed_count"))
    by_age = Window.partitionBy("agency").orderBy("age_days")
    older = Window.partitionBy("agency").orderBy(F.desc("age_days"))
    at_risk = counts.withColumn("at_risk_count", F.sum("n").over(older)).where("closed_count > 0")
    # A product as a sum of logarithms; once all are closed, nothing is open at any later age.
    stay = 1 - F.col("closed_count") / F.col("at_risk_count")
    none_left = F.max(F.col("closed_count") == F.col("at_risk_count")).over(by_age)
    share = F.when(none_left, F.lit(0.0)).otherwise(F.exp(F.sum(F.when(stay > 0, F.ln(stay))).over(by_age)))
    return at_risk.select("agency", "age_days", "at_risk_count", "closed_count", share.alias("open_share"))
