"""Values beyond exact decimal sums, and text beyond the range of doubles, leave every statistic answered."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from airlake.operators import profiles
from airlake.operators.cleaning import clean
from tests.fixtures import line, lines_frame


def _series(parameter, *values):
    return [line("1", parameter, v, f"2025-01-01T{h:02d}:00:00Z", f"2025-01-01T{h:02d}:00:00-05:00") for h, v in enumerate(values)]


@pytest.fixture(scope="module")
def trusted(spark):
    # Made-up readings of a broken sensor.
    return clean(lines_frame(spark, _series("pm25", "1e30", "3e30", "1e400") + _series("temperature", "1", "2", "3")
                             + _series("pm1", "1", "2", "6")))


def test_text_beyond_doubles_is_null(trusted):
    assert sorted(r.value for r in trusted.where("parameter = 'pm25' AND value IS NOT NULL").collect()) == [1e30, 3e30]


def test_means_and_deviation(trusted):
    rows = {r["parameter"]: r.asDict() for r in profiles.parameter_stats(trusted).collect()}
    assert any(isinstance(v, float) and math.isclose(v, 2e30) for v in rows["pm25"].values())
    assert any(isinstance(v, float) and math.isclose(v, math.sqrt(2) * 1e30) for v in rows["pm25"].values())
    assert 3.0 in rows["pm1"].values()
