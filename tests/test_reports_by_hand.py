"""Report jobs over a small invented lake, with answers worked out by hand.

PM2.5 of station 1 by local hour: 5: 10, 6: 15.04 (stored as 15.0), 17: 20, 18: 15.05 (15.1), 19: none; of station 2: 6: 25.
"""

from __future__ import annotations

import datetime as dt

import pytest

from airlake.plans import jobs
from airlake.schema import LOG_COLUMNS, UPLOAD_COLUMNS
from tests.fixtures import edge_lines


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("lake"))
    lines = edge_lines(spark)
    lines.write.parquet(f"{root}/raw_readings.parquet")
    lines.select(*LOG_COLUMNS, *UPLOAD_COLUMNS).limit(0).write.parquet(f"{root}/sensor_logs.parquet")
    return root


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_hourly_envelope(spark, lake):
    assert rows(jobs.hourly_envelope(spark, lake)) == [
        (5, 10.0, 10.0, 10.0, 15.0), (6, 20.0, 25.0, 15.0, 15.0), (17, 20.0, 20.0, 20.0, 15.0), (18, 15.1, 15.1, 15.1, 15.0), (19, None, None, None, 15.0)]


def test_limit_breakdown_counts_missing_values_as_within(spark, lake):
    assert [n for _, n in rows(jobs.limit_breakdown(spark, lake))] == [3, 3]


def test_headline_kpis(spark, lake):
    # 85.1 / 5, the greatest, 3 of 6 rows, and 110 / 5.
    assert rows(jobs.headline_kpis(spark, lake)) == [(17.0, 25.0, 50.0, 22.0)]


def test_trendline_points(spark, lake):
    # Means 22.25 and 15.025, sums of squares 8.75 and of products 20.075.
    slope = 20.075 / 8.75
    found = {r.x: (r.y, r.fitted) for r in jobs.trendline_points(spark, lake).collect()}
    assert {x: y for x, (y, _) in found.items()} == {20.0: 10.0, 22.0: 15.0, 24.0: 20.0, 23.0: 15.1}
    for x, (_, fitted) in found.items():
        assert fitted == pytest.approx(15.025 + slope * (x - 22.25))


def test_preview_is_in_key_order(spark, lake):
    found = [(r.location_id, r.parameter, r.datetime_local.hour) for r in jobs.preview(spark, lake).collect()]
    assert found == [(1, "pm25", h) for h in (5, 6, 17, 18, 19)] + [(1, "relative_humidity", h) for h in (5, 6)] + [(1, "temperature", h) for h in (5, 6, 17)]


def test_time_series(spark, lake):
    found = [(r.parameter, r.datetime_local.hour, r.location_id, r.value) for r in jobs.time_series(spark, lake).collect()]
    assert found == [("pm1", 6, 2, 7.0), ("pm25", 5, 1, 10.0), ("pm25", 6, 1, 15.0), ("pm25", 6, 2, 25.0), ("pm25", 17, 1, 20.0), ("pm25", 18, 1, 15.1),
                     ("pm25", 19, 1, None), *[("temperature", h, 1, v) for h, v in ((5, 20.0), (6, 22.0), (17, 24.0), (18, 23.0), (19, 21.0))]]


def test_reports_per_station(spark, lake):
    assert sorted(rows(jobs.station_exceedance(spark, lake))) == [(1, 5, 2, 40.0), (2, 1, 1, 100.0)]
    assert sorted(rows(jobs.monthly_station_exceedance(spark, lake))) == [(1, "2024-03", 5, 2, 40.0), (2, "2024-03", 1, 1, 100.0)]
    assert sorted((r.location_id, r.hour) for r in jobs.station_peak_hours(spark, lake).collect()) == [(1, 17), (2, 6)]
    above = {(r.location_id, r.value) for r in jobs.readings_above_limit(spark, lake).collect()}
    assert above == {(1, 20.0), (1, 15.1), (2, 25.0)}


def test_day_and_night(spark, lake):
    # Day: 15, 20 and 25; night: 10, 15.1 and a missing value.
    found = sorted(tuple(round(v, 9) for v in r if isinstance(v, float)) for r in jobs.day_night_envelope(spark, lake).collect())
    assert found == [(12.55, 15.1, 10.0), (20.0, 25.0, 15.0)]


def test_counts_and_daily_means(spark, lake):
    assert dict(rows(jobs.count_by_parameter(spark, lake))) == {"pm25": 6, "temperature": 5, "relative_humidity": 2, "um003": 2, "pm1": 1, "no2": 1}
    daily = {(r[0], r[1]): tuple(r)[2:] for r in jobs.daily_station_means(spark, lake).collect()}
    day, *numbers = daily[1, "pm25"]
    assert day == dt.date(2024, 3, 1) and 4 in numbers and 20.0 in numbers and 10.0 in numbers
    assert any(n == pytest.approx(60.1 / 4, abs=0.06) for n in numbers)
