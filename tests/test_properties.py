"""Properties: cleaning keeps every line, periods partition the rows, results ignore partitioning and zones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from airlake.functions.labels import PERIOD_LABELS
from airlake.operators import profiles
from airlake.operators.cleaning import clean, drop_header_rows
from airlake.sources.lines import latest_uploads, read_lines


@pytest.fixture(scope="module")
def lines(spark, data_dir):
    return latest_uploads(read_lines(spark, f"{data_dir}/odd")).cache()


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_cleaning_keeps_every_non_header_line(lines):
    assert clean(lines).count() == drop_header_rows(lines).count()


def test_day_plus_night_is_all_rows(lines):
    trusted = clean(lines)
    periods = profiles.period_profile(trusted, ["pm25"], 2, 2, PERIOD_LABELS)
    total = sum(r.samples for r in periods.collect())
    assert total == trusted.filter(F.col("parameter") == "pm25").count()


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Pacific/Chatham"])
def test_results_do_not_depend_on_session_zone(spark, lines, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        want = _rows(profiles.hourly_profile(clean(lines)).select("hour", "mean", "samples"))
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = _rows(profiles.hourly_profile(clean(lines)).select("hour", "mean", "samples"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == want
