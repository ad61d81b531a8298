"""Exact means, shares and deviations against Python's exact arithmetic."""

from __future__ import annotations

import math
import statistics
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airlake.functions.numeric import exact_mean, percent, rounded_mean, sample_stddev


def _half_up(q: Fraction, digits: int) -> float:
    scaled = q * 10**digits
    whole = (abs(scaled.numerator) * 2 + scaled.denominator) // (2 * scaled.denominator)
    return float(Fraction(whole if scaled >= 0 else -whole, 10**digits))


tenths = st.integers(min_value=-99999, max_value=99999).map(lambda t: t / 10)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(tenths, st.none()), min_size=0, max_size=40), st.sampled_from([0, 1, 2]))
def test_rounded_mean_is_exact(spark, values, digits):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = df.agg(rounded_mean(F.col("v"), digits).alias("m"), exact_mean(F.col("v")).alias("e")).first()
    present = [Fraction(Decimal(str(v))) for v in values if v is not None]
    if not present:
        assert got.m is None and got.e is None
        return
    q = sum(present) / len(present)
    assert got.m == _half_up(q, digits)
    assert math.isclose(got.e, float(q), rel_tol=1e-15, abs_tol=1e-12)


def test_half_way_means_round_away_from_zero(spark):
    df = spark.createDataFrame([(0.1,), (0.2,), (-0.3,), (-0.4,)], "v double")
    got = df.agg(
        rounded_mean(F.when(F.col("v") > 0, F.col("v")), 1).alias("pos"),
        rounded_mean(F.when(F.col("v") < 0, F.col("v")), 1).alias("neg"),
    ).first()
    assert (got.pos, got.neg) == (0.2, -0.4)


@settings(max_examples=20, deadline=None)
@given(st.integers(min_value=0, max_value=10**6), st.integers(min_value=0, max_value=10**6))
def test_percent_is_exact(spark, part, extra):
    whole = part + extra
    df = spark.createDataFrame([(part, whole)], "p long, w long")
    got = df.select(percent(F.col("p"), F.col("w")).alias("pct")).first().pct
    if whole == 0:
        assert got is None
    else:
        want = Decimal(part * 100) / Decimal(whole)
        assert got == float(want.quantize(Decimal("0.1"), rounding=ROUND_HALF_UP))


@settings(max_examples=20, deadline=None)
@given(st.lists(tenths, min_size=0, max_size=30))
def test_sample_stddev(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = df.agg(sample_stddev(F.col("v")).alias("s")).first().s
    if len(values) < 2:
        assert got is None
    else:
        assert math.isclose(got, statistics.stdev(values), rel_tol=1e-9, abs_tol=1e-9)


def test_remainder_below_half_rounds_down_at_any_scale(spark):
    df = spark.createDataFrame([(14.3,), (2.675,)], "v double")
    got = df.agg(
        rounded_mean(F.when(F.col("v") == 14.3, F.col("v")), 0).alias("whole"),
        rounded_mean(F.when(F.col("v") == 2.675, F.col("v")), 2, scale=3).alias("cents"),
        rounded_mean(F.when(F.col("v") == 2.675, F.col("v")), 1, scale=3).alias("tenths"),
    ).first()
    assert (got.whole, got.cents, got.tenths) == (14.0, 2.68, 2.7)
