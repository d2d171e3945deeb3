import datetime as dt

import numpy as np
import pandas as pd
import pytest

from citydesk.plans import analysis


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def _requests(spark, folder) -> pd.DataFrame:
    return analysis.model_requests(spark, folder).toPandas()


def _auc(scores, labels) -> float:
    s = pd.Series(scores).rank(method="average")
    pos = np.asarray(labels, dtype=bool)
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return (s[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_closure_model_beats_type_median(spark, folder):
    reqs = _requests(spark, folder)
    reqs = reqs[reqs.days_to_close.notna()]
    split = pd.Timestamp("2026-05-01")
    train, test = reqs[reqs.created_datetime < split], reqs[reqs.created_datetime >= split]

    def median_rank(values):
        v = np.sort(values.to_numpy())
        return v[int(np.ceil(0.5 * len(v))) - 1]

    by_type = train.groupby("complaint_type", dropna=False).days_to_close.apply(median_rank)
    overall = median_rank(train.days_to_close)
    baseline = test.complaint_type.map(lambda t: by_type.get(t, overall)).fillna(overall)
    base_mae = (baseline - test.days_to_close).abs().mean()
    got = analysis.closure_time_model(spark, folder).toPandas()
    assert len(got) == len(test) and set(got.unique_key) == set(test.unique_key)
    assert (got.predicted_days_to_close >= 0).all()
    mae = (got.predicted_days_to_close - got.actual_days_to_close).abs().mean()
    assert mae <= base_mae


def test_late_model_ranks_at_least_as_well_as_type_rate(spark, folder):
    reqs = _requests(spark, folder)
    reqs = reqs[reqs.is_late.notna()]
    split = pd.Timestamp("2026-05-01")
    train, test = reqs[reqs.created_datetime < split], reqs[reqs.created_datetime >= split]
    rates = train.groupby("complaint_type", dropna=False).is_late.mean()
    overall = train.is_late.astype(float).mean()
    base = test.complaint_type.map(lambda t: rates.get(t, overall)).fillna(overall)
    base_auc = _auc(base.to_numpy(), test.is_late.astype(bool).to_numpy())
    got = analysis.late_risk_model(spark, folder).toPandas()
    assert len(got) == len(test)
    assert got.late_probability.between(0, 1).all()
    auc = _auc(got.late_probability.to_numpy(), got.actual_is_late.astype(bool).to_numpy())
    assert auc >= base_auc - 0.01


def test_forecast_beats_seasonal_naive(spark, folder):
    got = analysis.daily_volume_forecast(spark, folder).toPandas()
    assert len(got) == 28 and (got.forecast >= 0).all()
    trend = analysis.rolling_daily_trend(spark, folder).toPandas().set_index("created_date").request_count
    naive = [trend.get(d - dt.timedelta(days=7 * ((d - dt.date(2026, 5, 27)).days // 7)), 0) for d in got.created_date]
    naive_mae = np.mean(np.abs(np.array(naive) - got.actual.to_numpy()))
    assert np.mean(np.abs(got.forecast - got.actual)) <= naive_mae
