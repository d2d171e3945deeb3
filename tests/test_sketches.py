import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from citydesk.operators import sampling, sketches
from citydesk.operators.staging import stage_requests
from citydesk.sources.tables import read_raw_requests


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return read_raw_requests(spark, f"{data_root}/sf0.01")


def test_quantiles_within_rank_error(raw):
    stg = stage_requests(raw)
    got = {r.borough: r for r in sketches.approx_duration_quantiles(stg).collect()}
    values = {}
    for r in stg.where(F.col("created_datetime").isNotNull()).select("borough", "days_to_close").collect():
        values.setdefault(r.borough, [])
        if r.days_to_close is not None:
            values[r.borough].append(r.days_to_close)
    for borough, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[borough]
        assert row.n == n
        last = -1.0
        for p, v in [(0.25, row.p25_days_to_close), (0.5, row.median_days_to_close),
                     (0.75, row.p75_days_to_close), (0.9, row.p90_days_to_close)]:
            if n == 0:
                assert v is None
                continue
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert positions, (borough, p, v)
            target = math.ceil(p * n)
            assert min(abs(pos - target) for pos in positions) <= 0.01 * n + 1e-9
            assert v >= last
            last = v


def test_distinct_estimate_within_five_percent(raw):
    got = {r.created_date: r for r in sketches.approx_distinct_keys_by_day(raw).collect()}
    stg = stage_requests(raw).where(F.col("created_datetime").isNotNull())
    exact = Counter()
    keys = {}
    for r in stg.select(F.col("created_datetime").cast("date").alias("d"), "unique_key").collect():
        exact[r.d] += 1
        if r.unique_key is not None:
            keys.setdefault(r.d, set()).add(r.unique_key)
    assert set(got) == set(exact)
    for d, row in got.items():
        assert row.row_count == exact[d]
        true = len(keys.get(d, ()))
        assert abs(row.approx_distinct_keys - true) <= 0.05 * true


def test_heavy_hitters_bounds(raw):
    rows = [r.complaint_type for r in raw.select("complaint_type").collect()]
    n = len(rows)
    truth = Counter(rows)
    got = {r.complaint_type: r.estimated_count for r in sketches.approx_top_complaint_types(raw).collect()}
    for value, count in truth.items():
        if count >= 0.01 * n:
            assert value in got
        if count < 0.009 * n:
            assert value not in got
    for value, est in got.items():
        assert abs(est - truth[value]) <= 0.001 * n


def test_top_values_are_counted_in_full(spark):
    # Made-up skewed column: one value holds a third of the rows.
    values = ["hot"] * 3000 + [f"v{i % 997}" for i in range(6000)]
    df = spark.createDataFrame([(v,) for v in values], "complaint_type string").repartition(8)
    got = {r.complaint_type: r.estimated_count for r in sketches.top_values(df, "complaint_type", 0.01).collect()}
    assert got == {"hot": 3000}


def test_stratified_sample_laws(raw):
    sample = sampling.stratified_sample_by_borough(raw, size=100).collect()
    sizes = Counter(r.borough for r in sample)
    strata = Counter(
        r.b for r in raw.select(F.upper(F.btrim("borough", F.lit(" \t\n\r\x0b\x0c"))).alias("b")).collect()
    )
    assert set(sizes) == set(strata)
    for stratum, n in strata.items():
        assert sizes[stratum] == min(100, n)
    source = Counter(tuple(r) for r in raw.collect())
    drawn = Counter(tuple(r[1:]) for r in sample)
    assert all(source[row] >= k for row, k in drawn.items())
