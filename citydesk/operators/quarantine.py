"""Split raw rows that fail validation into a quarantine with reason codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citydesk.functions import is_missing, parse_datetime, parse_double
from citydesk.operators.staging import flag_valid_coordinates

# Reason codes, in the (sorted) order they are listed on a row.
REASONS = [
    "bad_closed",
    "bad_coordinates",
    "bad_created",
    "bad_due",
    "closed_before_created",
    "null_key",
]


def with_reasons(raw: DataFrame) -> DataFrame:
    """Add ``reasons``: the sorted distinct codes a row fails (empty when clean)."""
    created = parse_datetime(F.col("created_date"))
    closed = parse_datetime(F.col("closed_date"))
    due = parse_datetime(F.col("due_date"))
    lat_t, lon_t = F.col("latitude"), F.col("longitude")
    valid = flag_valid_coordinates(lat_t, lon_t)
    coords_bad = (
        lat_t.isNull()
        | lon_t.isNull()
        | parse_double(lat_t).isNull()
        | parse_double(lon_t).isNull()
        | ~F.coalesce(valid, F.lit(True))
    )
    checks = {
        "bad_closed": F.col("closed_date").isNotNull() & closed.isNull(),
        "bad_coordinates": coords_bad,
        "bad_created": created.isNull(),
        "bad_due": F.col("due_date").isNotNull() & due.isNull(),
        "closed_before_created": F.coalesce(closed < created, F.lit(False)),
        "null_key": is_missing(F.col("unique_key")),
    }
    codes = F.array(*[F.when(checks[r], F.lit(r)) for r in REASONS])
    return raw.withColumn("reasons", F.filter(codes, lambda x: x.isNotNull()))


def split_quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quarantined rows with reasons, clean rows); together they are the input."""
    tagged = with_reasons(raw)
    bad = tagged.where(F.size("reasons") > 0)
    clean = tagged.where(F.size("reasons") == 0).drop("reasons")
    cols = ["reasons"] + [c for c in raw.columns]
    return bad.select(*cols), clean
