"""Uniform random samples of fixed size per stratum.

Every row gets a random key; a stratum's sample is the rows with its
``size`` smallest keys, which is a uniform draw without replacement. Each
partition first keeps only its own ``size`` smallest keys per stratum (the
global smallest are among them), so a stratum holding a third of all rows
never reaches one task: at most ``size`` rows per partition and stratum
are shuffled to the final pick.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citydesk.functions import normalize_label

KEY = "_sample_key"
STRATUM = "_stratum"


def _keep_smallest(size: int, seed: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx is not None else 0
        # Seeded by partition, so a retried task draws the same keys.
        rng = np.random.default_rng([seed, part])
        kept: list[pd.DataFrame] = []
        for pdf in batches:
            pdf = pdf.assign(**{KEY: rng.random(len(pdf))})
            kept.append(_smallest_per_stratum(pdf, size))
            if sum(len(k) for k in kept) > 4 * size * max(1, len(kept)):
                kept = [_smallest_per_stratum(pd.concat(kept), size)]
        if kept:
            yield _smallest_per_stratum(pd.concat(kept), size)

    return run


def _smallest_per_stratum(pdf: pd.DataFrame, size: int) -> pd.DataFrame:
    if pdf.empty:
        return pdf
    filled = pdf[STRATUM].fillna("\u0000null")
    order = pdf.assign(_s=filled).sort_values(["_s", KEY], kind="stable")
    return order[order.groupby("_s").cumcount() < size].drop(columns="_s")


def stratified_sample(df: DataFrame, stratum, size: int = 100, seed: int = 11) -> DataFrame:
    """Up to ``size`` uniformly drawn rows per value of the ``stratum`` column expression.

    Returns the input columns plus ``_stratum``.
    """
    with_stratum = df.withColumn(STRATUM, stratum)
    schema = T.StructType(with_stratum.schema.fields + [T.StructField(KEY, T.DoubleType(), False)])
    candidates = with_stratum.mapInPandas(_keep_smallest(size, seed), schema)
    w = Window.partitionBy(STRATUM).orderBy(KEY)
    return candidates.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= size).drop(
        "_rank", KEY
    )


def stratified_sample_by_borough(raw: DataFrame, size: int = 100, seed: int = 11) -> DataFrame:
    """Up to ``size`` raw rows per normalised borough; the raw label kept as ``borough_raw``."""
    sample = stratified_sample(raw, normalize_label(F.col("borough")), size, seed)
    cols = [F.col(STRATUM).alias("borough")]
    for c in raw.columns:
        cols.append(F.col(c).alias("borough_raw") if c == "borough" else F.col(c))
    return sample.select(*cols)
