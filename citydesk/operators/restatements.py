"""How later extracts changed the daily borough figures after their first publication."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citydesk.functions import day_of, parse_datetime
from citydesk.operators.current_state import version_rank
from citydesk.operators.marts import daily_borough_summary
from citydesk.operators.staging import stage_requests
from citydesk.schema import RAW_COLUMNS
from citydesk.sources.tables import materialize

#: Raw columns that the daily figures depend on.
INPUTS = ["created_date", "closed_date", "due_date", "borough", "latitude", "longitude"]


def known_next_morning() -> Column:
    """Whether a row was ingested at most a day after the date of its own creation time."""
    ingested = F.substring("ingested_at", 1, 10)
    ingested = F.when(ingested.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), ingested.try_cast("date"))
    return F.datediff(ingested, day_of(parse_datetime(F.col("created_date")))) <= 1


def daily_mart_restatements(raw: DataFrame) -> DataFrame:
    """Per creation date and borough, the figures as first known and as known now.

    Each request's newest version is chosen twice in one aggregation, among all
    its rows and among those known on the morning after its creation.
    """
    sides = {"first": F.max(F.when(known_next_morning(), version_rank())), "latest": F.max(version_rank())}
    newest = raw.where(F.col("unique_key").isNotNull()).groupBy("unique_key").agg(*[row.alias(side) for side, row in sides.items()])
    newest = materialize(
        newest.select("unique_key", *[F.when(F.col(s).isNotNull(), F.struct(*[F.col(s)[c].alias(c) for c in INPUTS])).alias(s) for s in sides]),
        "restated-requests",
    )
    figures = {"request_count": "request_count", "closed_count": "closed_request_count", "median_days": "median_days_to_close"}
    parts = []
    for side in sides:
        rows = newest.where(F.col(side).isNotNull()).select("unique_key", f"{side}.*")
        rows = rows.withColumns({c: F.lit(None).cast("string") for c in RAW_COLUMNS if c not in rows.columns})
        mart = daily_borough_summary(stage_requests(rows))
        parts.append(mart.select("created_date", "borough", *[F.col(c).alias(f"{side}_{name}") for name, c in figures.items()]))
    both = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    # Each side has one row per day and borough at most, so the greatest value is that row's.
    return both.groupBy("created_date", "borough").agg(
        *[
            (F.max(f"{side}_{name}") if name == "median_days" else F.coalesce(F.max(f"{side}_{name}"), F.lit(0))).alias(f"{side}_{name}")
            for name in figures
            for side in sides
        ]
    )
