"""Approximate answers against exact ones; stored and local reports against the jobs they bundle."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from airlake.plans import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_quantiles_are_within_the_rank_tolerance(spark, root):
    approx = {r.hour: r for r in jobs.approx_hourly_quantiles(spark, root).collect()}
    trusted = jobs.trusted_readings(spark, root)
    rows = trusted.filter(
        (F.col("parameter") == "pm25") & F.col("value").isNotNull() & F.col("datetime_local").isNotNull()
    ).select(F.hour("datetime_local").alias("hour"), "value").collect()
    by_hour = {}
    for r in rows:
        by_hour.setdefault(r.hour, []).append(r.value)
    assert set(approx) == set(by_hour)
    for hour, values in by_hour.items():
        values.sort()
        n = len(values)
        got = approx[hour]
        assert got.n == n and got.p50 <= got.p90
        for q, v in ((0.5, got.p50), (0.9, got.p90)):
            # Ranks (1-based, ascending) held by the returned value in the hour's multiset.
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_station_coverage_is_within_five_percent(spark, root):
    approx = {(r.day, r.parameter): r for r in jobs.approx_daily_station_coverage(spark, root).collect()}
    trusted = jobs.trusted_readings(spark, root).filter(
        F.col("location_id").isNotNull() & F.col("parameter").isNotNull() & F.col("datetime_utc").isNotNull()
    )
    # Exact counts keyed on the UTC date, computed in UTC.
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        exact = {
            (r.day, r.parameter): r
            for r in trusted.groupBy(F.to_date("datetime_utc").alias("day"), "parameter")
            .agg(F.count_distinct("location_id").alias("stations"), F.count(F.lit(1)).alias("rows"))
            .collect()
        }
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert set(approx) == set(exact)
    close = sum(1 for k, r in exact.items() if abs(approx[k].stations - r.stations) <= 0.05 * r.stations)
    assert close >= 0.95 * len(exact)
    assert all(approx[k].rows == r.rows for k, r in exact.items())


def _rows(df):
    return sorted(map(repr, df.collect()))
