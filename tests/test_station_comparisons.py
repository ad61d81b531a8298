"""Station history, neighbours and PM2.5 estimates with answers worked out by hand. All readings are invented."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from airlake.operators.estimate import estimate_missing
from airlake.operators.history import station_history
from tests.fixtures import LANDED_AT, line, lines_frame

HOURS = "location_id long, hour long, pm25 double, pm1 double, um003 double, temperature double, relative_humidity double"


def test_history_has_a_row_per_run_of_equal_details(spark):
    def at(day, name, owner="A", landed=LANDED_AT, station="1"):
        return line(station, "pm25", "1", f"2025-{day}T05:00:00Z", None, location_name=name, owner_name=owner, landed_at=landed)

    later = LANDED_AT + dt.timedelta(hours=1)
    rows = [at("01-01", "Old"), at("01-02", "Old"), at("06-01", "Old"), at("06-02", "New", None), at("06-02", "Earlier file"), at("06-02", "New", "B", later),
            at("06-02", "Mew", None, later), at("06-03", "New", "B"), at("06-04", "Old"), at("06-04", "Old"), at("01-01", None, None, station="2"),
            line("3", "pm25", "1", None, None), line("x", "pm25", "1", "2025-01-01T05:00:00Z", None)]
    found = station_history(lines_frame(spark, rows)).withColumn("from", F.date_format(F.to_utc_timestamp("valid_from", F.current_timezone()), "MM-dd"))
    found = found.withColumn("to", F.date_format(F.to_utc_timestamp("valid_to", F.current_timezone()), "MM-dd"))
    assert [(r.location_id, r.location_name, r.owner_name, r["from"], r.to) for r in found.orderBy("location_id", "valid_from").collect()] == [
        (1, "Old", "A", "01-01", "06-02"), (1, "New", "B", "06-02", "06-04"), (1, "Old", "A", "06-04", None), (2, None, None, "01-01", None)]


def test_estimates_do_not_use_hidden_values(spark):
    rng = random.Random(4)
    rows = []
    for station in range(3):
        for hour in range(400):
            level = 10.0 + 5 * station + 8 * (hour % 24 > 12)
            rows.append((station, hour, None if hour % 7 == 3 else level + rng.gauss(0, 1), level / 2, None, None, 50.0))
    rows += [(9, 5, None, None, None, 20.0, None), (10, 10, 7.0, None, None, None, None)]
    hidden = F.col("hour") % 10 == 0
    found = estimate_missing(spark.createDataFrame(rows, HOURS), hidden & F.col("pm25").isNotNull()).collect()
    assert {(r.location_id, r.hour) for r in found} == {(r[0], r[1]) for r in rows if r[2] is None or r[1] % 10 == 0}
    assert all(r.estimate is not None for r in found)
    tested = [r for r in found if r.pm25 is not None and r.location_id < 3]
    assert sum(abs(r.pm25 - r.estimate) for r in tested) < 1.5 * len(tested)
    other = [(s, h, p and (p + 1000 if h % 10 == 0 else p), *rest) for s, h, p, *rest in rows]
    again = estimate_missing(spark.createDataFrame(other, HOURS), hidden & F.col("pm25").isNotNull()).collect()
    assert {(r.location_id, r.hour): round(r.estimate, 6) for r in again} == {(r.location_id, r.hour): round(r.estimate, 6) for r in found}
    nothing = spark.createDataFrame([(1, 1, None, 1.0, None, None, None)], HOURS)
    assert [r.estimate for r in estimate_missing(nothing, F.lit(False)).collect()] == [None]
