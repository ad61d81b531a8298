"""Descriptive profiles of a series: per parameter, hour of day, day/night period, day.

All profiles are one ``groupBy`` with partial aggregation before the shuffle,
so a station holding a large share of the rows costs no more than its bytes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlake.functions.labels import PERIOD_LABELS, period_label
from airlake.functions.numeric import VALUE_SCALE, exact_mean, round_half_up, rounded_mean, sample_stddev

# Rank accuracy of approximate percentiles: relative rank error is 1 / accuracy.
PERCENTILE_ACCURACY = 10_000
# Relative standard deviation of approximate distinct counts.
DISTINCT_RSD = 0.01


def select_parameters(df: DataFrame, *names: str) -> DataFrame:
    """Keep the rows of the named series (exact, case-sensitive names)."""
    if len(names) == 1:
        return df.filter(F.col("parameter") == F.lit(names[0]))
    return df.filter(F.col("parameter").isin(*names))


def local_hour(c: Column | str = "datetime_local") -> Column:
    """Hour of day 0-23 of a wall-clock timestamp."""
    return F.hour(F.col(c) if isinstance(c, str) else c)


def utc_date(c: Column | str = "datetime_utc") -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    ts = F.col(c) if isinstance(c, str) else c
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def local_month(c: Column | str = "datetime_local") -> Column:
    """``yyyy-MM`` text of a wall-clock timestamp."""
    ts = F.col(c) if isinstance(c, str) else c
    return F.substring(ts.cast("string"), 1, 7)


def summarize(
    df: DataFrame,
    keys: Sequence[Column | str],
    mean_digits: int | None = None,
    extreme_digits: int | None = None,
    value: str = "value",
    scale: int = VALUE_SCALE,
) -> DataFrame:
    """Per group: ``mean`` (exact, optionally rounded), ``max``, ``min``, ``samples`` (all rows), ``n`` (values).

    ``scale`` is the number of decimal places the values carry, which keeps the
    sum behind the mean exact.
    """
    v = F.col(value)
    mean = exact_mean(v, scale) if mean_digits is None else rounded_mean(v, mean_digits, scale)
    return df.groupBy(*keys).agg(
        mean.alias("mean"),
        round_half_up(F.max(v), extreme_digits).alias("max"),
        round_half_up(F.min(v), extreme_digits).alias("min"),
        F.count(F.lit(1)).alias("samples"),
        F.count(v).alias("n"),
    )


def count_by_parameter(df: DataFrame) -> DataFrame:
    """Rows per parameter (NULL values and repeated rows counted) → ``parameter, cnt``."""
    return df.groupBy("parameter").agg(F.count(F.lit(1)).alias("cnt"))


def parameter_stats(df: DataFrame, by: Sequence[str] = (), digits: int = 2) -> DataFrame:
    """``count, mean, stddev, min, max`` per parameter (and ``by``); sample deviation; rounded."""
    v = F.col("value")
    keys = [*by, "parameter"]
    return (
        df.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("count"),
            rounded_mean(v, digits).alias("mean"),
            round_half_up(sample_stddev(v), digits).alias("stddev"),
            round_half_up(F.min(v), digits).alias("min"),
            round_half_up(F.max(v), digits).alias("max"),
        )
        .orderBy(*keys)
    )


def hourly_profile(
    df: DataFrame,
    parameter: str = "pm25",
    mean_digits: int | None = 2,
    extreme_digits: int | None = 2,
    by: Sequence[str] = (),
) -> DataFrame:
    """One series by local hour of day → ``*by, hour, mean, max, min, samples, n``.

    Rows without a wall clock form one group with a NULL hour; hours without
    rows have no group.
    """
    rows = select_parameters(df, parameter) if parameter else df
    return summarize(rows, [*by, local_hour().alias("hour")], mean_digits, extreme_digits)


def peak_hours(profile: DataFrame, k: int = 1, by: Sequence[str] = (), mean: str = "mean") -> DataFrame:
    """The ``k`` hours with the highest mean, earlier hour first on ties.

    Without ``by`` this is a global top-k; with ``by`` it keeps the single best
    hour per group through an ordered ``max`` aggregate (no window, no sort).
    """
    ranked = profile.filter(F.col("hour").isNotNull() & F.col(mean).isNotNull())
    if not by:
        return ranked.orderBy(F.col(mean).desc(), F.col("hour").asc()).limit(k)
    best = F.max(F.struct(F.col(mean), (-F.col("hour")).alias("neg_hour")))
    return ranked.groupBy(*by).agg(best.alias("best")).select(
        *by, (-F.col("best.neg_hour")).alias("hour"), F.col(f"best.{mean}").alias(mean)
    )


def period_profile(
    df: DataFrame,
    parameters: Sequence[str] | None = ("pm25",),
    mean_digits: int | None = 2,
    extreme_digits: int | None = 2,
    labels: tuple[str, str] = PERIOD_LABELS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Day versus night by local hour → ``*by, period, mean, max, min, samples, n``."""
    rows = select_parameters(df, *parameters) if parameters else df
    period = period_label(local_hour(), labels).alias("period")
    return summarize(rows, [*by, period], mean_digits, extreme_digits)


def daily_means(df: DataFrame) -> DataFrame:
    """Per station, parameter and local date: ``samples, n, mean, max, min`` unrounded."""
    rows = df.filter(
        F.col("location_id").isNotNull() & F.col("parameter").isNotNull() & F.col("datetime_local").isNotNull()
    )
    day = F.to_date(F.col("datetime_local")).alias("day")
    out = summarize(rows, ["location_id", "parameter", day])
    return out.select("location_id", "parameter", "day", "samples", "n", "mean", "max", "min")


def hourly_quantiles(
    df: DataFrame, parameter: str = "pm25", quantiles=(0.5, 0.9), accuracy: int = PERCENTILE_ACCURACY
) -> DataFrame:
    """Approximate quantiles of one series per local hour → ``hour, n, q...`` (array column ``q``)."""
    rows = select_parameters(df, parameter).filter(
        F.col("value").isNotNull() & F.col("datetime_local").isNotNull()
    )
    return rows.groupBy(local_hour().alias("hour")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", list(quantiles), accuracy).alias("q"),
    )


def daily_coverage(df: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct reporting stations per UTC day and parameter, with exact row counts."""
    rows = df.filter(
        F.col("location_id").isNotNull() & F.col("parameter").isNotNull() & F.col("datetime_utc").isNotNull()
    )
    return rows.groupBy(utc_date().alias("day"), "parameter").agg(
        F.approx_count_distinct("location_id", rsd).alias("stations"),
        F.count(F.lit(1)).alias("rows"),
    )
