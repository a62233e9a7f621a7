"""Clusters, models and the forecast: coverage and held-out quality."""

from __future__ import annotations

import datetime as dt

from portlake.plans import reports
from portlake.plans.inputs import Inputs


def test_port_clusters_cover_every_port_once(spark, sf_small):
    rows = reports.port_profile_clusters(spark, sf_small).collect()
    ports = {r.i94port for r in Inputs(spark, sf_small).current.select("i94port").distinct()
             .collect() if r.i94port is not None}
    assert sorted(r.port_code for r in rows) == sorted(ports)
    assert all(0 <= r.cluster < 5 for r in rows)
    for r in rows:
        assert abs(sum(r[f"month_{m}"] for m in range(1, 13)) - 1) < 1e-9


def test_climate_clusters_rows_per_city(spark, sf_small):
    rows = reports.climate_city_clusters(spark, sf_small).collect()
    keys = [(r.City, r.Latitude, r.Longitude) for r in rows]
    assert len(keys) == len(set(keys))
    assert all(r.seasonal_range >= 0 for r in rows)


def test_stay_model_beats_the_mean_on_held_out_records(spark, sf_small):
    rows = {r.part: r for r in reports.stay_length_model(spark, sf_small).collect()}
    assert set(rows) == {"train", "test"}
    assert rows["test"].rmse < rows["test"].baseline_rmse


def test_overstay_model_reports_both_parts(spark, sf_small):
    rows = {r.part: r for r in reports.overstay_risk_model(spark, sf_small).collect()}
    assert set(rows) == {"train", "test"}
    total = Inputs(spark, sf_small).current.count()
    assert rows["train"].rows + rows["test"].rows == total
    assert 0.0 <= rows["test"].auc <= 1.0


def test_forecast_covers_next_month_for_every_port(spark, sf_small):
    df = reports.port_arrival_forecast(spark, sf_small)
    fc = df.where("kind = 'forecast'").collect()
    days = {r.day for r in fc}
    assert min(days) == dt.date(2017, 1, 1) and max(days) == dt.date(2017, 1, 31)
    per_port = {}
    for r in fc:
        per_port.setdefault(r.port_code, set()).add(r.day)
    assert all(len(d) == 31 for d in per_port.values())
    assert all(r.forecast >= 0 for r in fc)
    bt = df.where("kind = 'backtest'").collect()
    assert bt and all(r.actual is not None for r in bt)
