"""Hand-worked answers on an invented fixture: casts, rounding, day/night boundaries, ties, association."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from airlake.functions.labels import PERIOD_LABELS
from airlake.operators import profiles
from airlake.operators.cleaning import clean
from tests.fixtures import edge_lines


@pytest.fixture(scope="module")
def trusted(spark):
    return clean(edge_lines(spark)).cache()


def test_cleaning_keeps_every_row_and_rounds_half_up(trusted):
    rows = trusted.collect()
    assert len(rows) == 17
    pm25 = {(r.location_id, r.datetime_local.hour): r.value for r in rows if r.parameter == "pm25"}
    assert pm25[(1, 19)] is None
    assert pm25[(1, 6)] == 15.0
    assert pm25[(1, 18)] == 15.1
    assert {r.parameter for r in rows} == {"pm25", "temperature", "relative_humidity", "um003", "pm1", "no2"}


def test_day_night_boundaries(trusted):
    got = {r.period: r for r in profiles.period_profile(trusted, ["pm25"], 2, 2, PERIOD_LABELS).collect()}
    assert (got["DIA (06-17)"].mean, got["DIA (06-17)"].samples) == (20.0, 3)
    assert (got["NOCHE (18-05)"].mean, got["NOCHE (18-05)"].samples) == (12.55, 3)


def test_peak_hour_tie_goes_to_earlier_hour(trusted):
    peak = profiles.peak_hours(profiles.hourly_profile(trusted), k=1).first()
    assert (peak.hour, peak.mean) == (6, 20.0)


def test_single_row_has_no_deviation(trusted):
    one = trusted.filter((F.col("parameter") == "no2"))
    s = profiles.parameter_stats(one).first()
    assert (s["count"], s.mean, s.stddev) == (1, 3.0, None)
