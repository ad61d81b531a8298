"""Curation, runs of hours and table syncs with answers worked out by hand or in plain Python. All readings are invented."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from airlake.operators import forecast
from tests.fixtures import LANDED_AT, line

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 1, 31, 20, tzinfo=UTC)
HOUR = dt.timedelta(hours=1)


# Curation -------------------------------------------------------------------------------------


# Runs of hours --------------------------------------------------------------------------------


def test_forecast_beats_the_last_hour_on_later_hours(spark, tmp_path):
    rng = random.Random(6)
    means = [(s, 1000 + h, 10.0 + 5 * s + 6 * (h % 24 > 12) + rng.gauss(0, 3) + (200 if rng.random() < 0.01 else 0))
             for s in range(3) for h in range(600) if h % 50]
    means += [(7, 5, 1.0), (7, 6, 2.0), (8, 5, 1.0), (8, 7, 2.0)]  # one example, and none
    rows = forecast.examples(spark.createDataFrame(means, "location_id long, hour long, mean double")).persist()
    by_station = {s: [r for r in rows.orderBy("hour").collect() if r.location_id == s] for s in (0, 7, 8)}
    assert (len(by_station[7]), len(by_station[8])) == (1, 0) and not by_station[7][0].learning
    first = by_station[0]
    assert sum(r.learning for r in first) == len(first) * 4 // 5 and [r.learning for r in first] == sorted((r.learning for r in first), reverse=True)
    known = {h: m for s, h, m in means if s == 0}
    for r in first[::37]:
        past = [known[h] for h in range(r.hour - 24, r.hour) if h in known]
        assert r.previous == known[r.hour - 1] and r.past_day == pytest.approx(sum(past) / len(past))
    forecast.learn(rows.where("learning"), f"{tmp_path}/model")
    found = forecast.forecast(rows.where("NOT learning"), f"{tmp_path}/model").collect()
    assert len(found) == rows.where("NOT learning").count() and all(r.predicted is not None for r in found)
    error, naive = (sum((r.mean - r[c]) ** 2 for r in found) ** 0.5 for c in ("predicted", "previous"))
    assert error < 0.8 * naive
    forecast.learn(rows.limit(0), f"{tmp_path}/empty")
    assert [r.predicted for r in forecast.forecast(rows.where("location_id = 7"), f"{tmp_path}/empty").collect()] == [1.0]


# Table syncs ----------------------------------------------------------------------------------


def measurement(key, station, at, value, parameter="pm25"):
    return (key, station, parameter, Decimal(value), "u", at, dt.datetime(2025, 1, 1), LANDED_AT)
