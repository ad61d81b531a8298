"""Report jobs over the lake's landed tables.

Each job takes a session and the folder holding the lake's tables
(``raw_readings``, ``sensor_logs``, ``stations``, ``measurements``) and returns
a DataFrame. Reports read the trusted zone, which is built once per state of the
landed files (``plans.zones``); quality jobs read the landed lines themselves.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.functions.labels import PERIOD_LABELS, PERIOD_LABELS_CHART, PERIOD_LABELS_SHORT, WHO_PM25_LIMIT
from airlake.functions.parsing import parse_wall_clock_prefix
from airlake.operators import association as assoc
from airlake.operators import limits, model, profiles, quality
from airlake.operators.cleaning import STAGED_SCALE, clean, drop_header_rows, stage_rows
from airlake.plans.zones import landed_lines, trusted_readings
from airlake.schema import TRUSTED_COLUMNS
from airlake.sources.lines import EXPORT_LINES, read_table


# Building blocks ---------------------------------------------------------------------------


def staged_readings(spark: SparkSession, root: str) -> DataFrame:
    """Export lines staged without trusted rounding (headers dropped, numbers parsed)."""
    return stage_rows(landed_lines(spark, root, (EXPORT_LINES,)))


def _latest_landing(lines: DataFrame):
    """The latest landing time of the input, as a scalar subquery."""
    return lines.agg(F.max("landed_at")).scalar()


# Pairs and association ---------------------------------------------------------------------


def pair_temperature_pm25(spark: SparkSession, root: str) -> DataFrame:
    """Temperature and PM2.5 of the same station at the same instant."""
    return assoc.pair(trusted_readings(spark, root), "temperature", "pm25", "temperatura", "pm25")


def pair_humidity_um003(spark: SparkSession, root: str) -> DataFrame:
    """Relative humidity and um003 particle count of the same station at the same instant."""
    return assoc.pair(
        trusted_readings(spark, root), "relative_humidity", "um003", "humedad_relativa", "particulas_um003"
    )


def pair_temperature_pm25_by_time(spark: SparkSession, root: str) -> DataFrame:
    """Temperature and PM2.5 paired on the instant alone, across stations, at 1 decimal."""
    return assoc.pair_by_time(
        trusted_readings(spark, root), "temperature", "pm25", "temperatura", "pm25",
        "temperature_location_id", "pm25_location_id", 1, 1,
    ).select("datetime_utc", "temperature_location_id", "pm25_location_id", "temperatura", "pm25")


def pair_humidity_um003_by_time(spark: SparkSession, root: str) -> DataFrame:
    """Humidity (1 decimal) and um003 (whole numbers) paired on the instant alone, across stations."""
    return assoc.pair_by_time(
        trusted_readings(spark, root), "relative_humidity", "um003", "humedad_relativa", "particulas_um003",
        "humidity_location_id", "um003_location_id", 1, 0,
    ).select("datetime_utc", "humidity_location_id", "um003_location_id", "humedad_relativa", "particulas_um003")


def _moments(spark, root, x, y, by=()):
    return assoc.pair_moments(trusted_readings(spark, root), x, y, by=by)


def corr_temperature_pm25(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r of temperature and PM2.5 over same-station same-instant pairs, graded."""
    return assoc.correlation(_moments(spark, root, "temperature", "pm25"))


def corr_humidity_um003(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r of relative humidity and um003 over same-station same-instant pairs, graded."""
    return assoc.correlation(_moments(spark, root, "relative_humidity", "um003"))


def ols_temperature_pm25(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares line of PM2.5 on temperature."""
    return assoc.linear_fit(_moments(spark, root, "temperature", "pm25"))


def ols_humidity_um003(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares line of um003 on relative humidity."""
    return assoc.linear_fit(_moments(spark, root, "relative_humidity", "um003"))


def trendline_points(spark: SparkSession, root: str) -> DataFrame:
    """Each complete temperature/PM2.5 pair with its value on the fitted line."""
    trusted = trusted_readings(spark, root)
    pairs = assoc.aligned(trusted, "temperature", "pm25", "temperatura", "pm25")
    fit = assoc.linear_fit(assoc.pair_moments(trusted, "temperature", "pm25"))
    return assoc.trendline(pairs, fit, "temperatura", "pm25")


def station_corr_temperature_pm25(spark: SparkSession, root: str) -> DataFrame:
    """Per station, Pearson r of temperature and PM2.5, graded."""
    by = ["location_id"]
    return assoc.correlation(_moments(spark, root, "temperature", "pm25", by), by)


def station_ols_temperature_pm25(spark: SparkSession, root: str) -> DataFrame:
    """Per station, least-squares line of PM2.5 on temperature."""
    by = ["location_id"]
    return assoc.linear_fit(_moments(spark, root, "temperature", "pm25", by), by)


# Limits -------------------------------------------------------------------------------------


def exceedance_summary(spark: SparkSession, root: str) -> DataFrame:
    """PM2.5 samples, readings above the WHO limit and their share (NULL share on no samples)."""
    out = limits.exceedance(trusted_readings(spark, root))
    return out.select(
        F.col("total").alias("total_muestras"), F.col("above").alias("superan_oms"),
        F.col("pct").alias("porcentaje_supera"),
    )


def exceedance_guarded(spark: SparkSession, root: str) -> DataFrame:
    """The same exceedance with a 0 share on no samples."""
    out = limits.exceedance(trusted_readings(spark, root), empty_pct=0.0)
    return out.select(F.col("total").alias("total_pm25"), F.col("above").alias("exceed_oms"), "pct")


def limit_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """PM2.5 rows above and within the WHO limit, largest class first."""
    return limits.limit_breakdown(trusted_readings(spark, root))


def headline_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Mean and max PM2.5, share above the limit and mean temperature, from one pass."""
    return limits.headline_kpis(trusted_readings(spark, root))


def readings_above_limit(spark: SparkSession, root: str) -> DataFrame:
    """Every PM2.5 reading strictly above the WHO limit."""
    return limits.above_limit(trusted_readings(spark, root))


def station_exceedance(spark: SparkSession, root: str) -> DataFrame:
    """Per station, PM2.5 samples above the WHO limit and their share."""
    return limits.station_exceedance(trusted_readings(spark, root))


def monthly_station_exceedance(spark: SparkSession, root: str) -> DataFrame:
    """Per station and local month, PM2.5 samples above the WHO limit and their share."""
    return limits.monthly_station_exceedance(trusted_readings(spark, root))


# Listings -----------------------------------------------------------------------------------


def preview(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first ``n`` trusted rows in natural-key order (NULLs first)."""
    keys = ["location_id", "parameter", "datetime_utc", "value"]
    order = keys + [c for c in TRUSTED_COLUMNS if c not in keys]
    return trusted_readings(spark, root).orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)


def time_series(spark: SparkSession, root: str) -> DataFrame:
    """PM2.5, PM1 and temperature readings by parameter and local time, for charting."""
    rows = profiles.select_parameters(trusted_readings(spark, root), "pm25", "pm1", "temperature")
    return rows.select("location_id", "datetime_local", "parameter", "value").orderBy(
        F.col("parameter").asc_nulls_first(), F.col("datetime_local").asc_nulls_first(),
        F.col("location_id").asc_nulls_first(),
    )


# Profiles -----------------------------------------------------------------------------------


def count_by_parameter(spark: SparkSession, root: str) -> DataFrame:
    """Trusted rows per parameter."""
    return profiles.count_by_parameter(trusted_readings(spark, root))


def parameter_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample deviation, min and max per parameter, at 2 decimals."""
    return profiles.parameter_stats(trusted_readings(spark, root))


def station_parameter_stats(spark: SparkSession, root: str) -> DataFrame:
    """The parameter statistics per station."""
    rows = trusted_readings(spark, root).filter(F.col("location_id").isNotNull())
    return profiles.parameter_stats(rows, by=["location_id"])


def hourly_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Local hours ranked by mean PM2.5 (1 decimal), with max, min and samples."""
    p = profiles.hourly_profile(trusted_readings(spark, root), mean_digits=1, extreme_digits=None)
    return p.select(
        F.col("hour").alias("hora"), F.col("mean").alias("pm25_promedio"), F.col("max").alias("pm25_maximo"),
        F.col("min").alias("pm25_minimo"), F.col("samples").alias("muestras"),
    ).orderBy(F.col("pm25_promedio").desc_nulls_last(), F.col("hora").asc_nulls_last())


def _hourly_profile(trusted: DataFrame) -> DataFrame:
    p = profiles.hourly_profile(trusted, mean_digits=2, extreme_digits=2)
    return p.select(
        "hour", F.col("mean").alias("avg_pm25"), F.col("max").alias("max_pm25"), F.col("min").alias("min_pm25")
    )


def hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    """PM2.5 mean, max and min per local hour at 2 decimals, by hour."""
    return _hourly_profile(trusted_readings(spark, root)).orderBy("hour")


def hourly_envelope(spark: SparkSession, root: str) -> DataFrame:
    """Unrounded PM2.5 mean, max and min per local hour with the limit line."""
    p = profiles.hourly_profile(trusted_readings(spark, root), mean_digits=None, extreme_digits=None)
    return p.select("hour", "mean", "max", "min", F.lit(WHO_PM25_LIMIT).alias("limit")).orderBy("hour")


def peak_hour(spark: SparkSession, root: str) -> DataFrame:
    """The local hour with the highest 2-decimal mean PM2.5, earliest on ties."""
    return profiles.peak_hours(_hourly_profile(trusted_readings(spark, root)), k=1, mean="avg_pm25").select(
        "hour", "avg_pm25"
    )


def station_hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per station, parameter and local hour: samples and 2-decimal mean, max and min."""
    rows = trusted_readings(spark, root).filter(
        F.col("location_id").isNotNull() & F.col("parameter").isNotNull() & F.col("datetime_local").isNotNull()
    )
    p = profiles.hourly_profile(rows, parameter=None, by=["location_id", "parameter"])
    return p.select(
        "location_id", "parameter", "hour", "samples", F.col("mean").alias("avg"), "max", "min"
    )


def station_peak_hours(spark: SparkSession, root: str) -> DataFrame:
    """Per station, the local hour with the highest 2-decimal mean PM2.5."""
    rows = trusted_readings(spark, root).filter(
        F.col("location_id").isNotNull() & F.col("datetime_local").isNotNull() & F.col("value").isNotNull()
    )
    p = profiles.hourly_profile(rows, by=["location_id"])
    return profiles.peak_hours(p, by=["location_id"]).select("location_id", "hour", F.col("mean").alias("avg_pm25"))


def day_night_by_parameter(spark: SparkSession, root: str) -> DataFrame:
    """Day and night PM2.5 and PM1: 1-decimal mean, max, min and samples."""
    p = profiles.period_profile(trusted_readings(spark, root), ["pm25", "pm1"], 1, None, PERIOD_LABELS, by=["parameter"])
    return p.select(
        F.col("period").alias("periodo"), "parameter", F.col("mean").alias("valor_promedio"),
        F.col("max").alias("maximo"), F.col("min").alias("minimo"), F.col("samples").alias("muestras"),
    ).orderBy("parameter", "periodo")


def day_night_brief(spark: SparkSession, root: str) -> DataFrame:
    """Day and night PM2.5 mean, max and samples at 2 decimals, labelled DIA and NOCHE."""
    p = profiles.period_profile(trusted_readings(spark, root), ["pm25"], 2, 2, PERIOD_LABELS_SHORT)
    return p.select("period", F.col("mean").alias("avg_pm25"), F.col("max").alias("max_pm25"), "samples")


def day_night_profile(spark: SparkSession, root: str) -> DataFrame:
    """Day and night PM2.5 mean, max, min and samples at 2 decimals."""
    p = profiles.period_profile(trusted_readings(spark, root), ["pm25"], 2, 2, PERIOD_LABELS)
    return p.select(
        "period", F.col("mean").alias("avg_pm25"), F.col("max").alias("max_pm25"),
        F.col("min").alias("min_pm25"), "samples",
    )


def day_night_envelope(spark: SparkSession, root: str) -> DataFrame:
    """Unrounded day and night PM2.5 mean, max and min, for a bar chart."""
    p = profiles.period_profile(trusted_readings(spark, root), ["pm25"], None, None, PERIOD_LABELS_CHART)
    return p.select("period", "mean", "max", "min")


def station_day_night(spark: SparkSession, root: str) -> DataFrame:
    """Per station and parameter, day and night mean (2 decimals), max, min and samples."""
    rows = trusted_readings(spark, root).filter(F.col("location_id").isNotNull() & F.col("parameter").isNotNull())
    p = profiles.period_profile(rows, None, 2, None, PERIOD_LABELS, by=["location_id", "parameter"])
    return p.select("location_id", "parameter", "period", F.col("mean").alias("avg"), "max", "min", "samples")


def daily_station_means(spark: SparkSession, root: str) -> DataFrame:
    """Per station, parameter and local date: samples, values and unrounded mean, max and min."""
    return profiles.daily_means(trusted_readings(spark, root))


def approx_hourly_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of PM2.5 per local hour."""
    q = profiles.hourly_quantiles(trusted_readings(spark, root))
    return q.select("hour", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_daily_station_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct reporting stations per UTC day and parameter."""
    return profiles.daily_coverage(trusted_readings(spark, root))


# Raw-data copies ----------------------------------------------------------------------------


def raw_hourly_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Hourly PM2.5 ranking on staged, unrounded values, the hour read from the local time text."""
    rows = profiles.select_parameters(staged_readings(spark, root), "pm25")
    hora = F.hour(parse_wall_clock_prefix("datetimeLocal")).alias("hora")
    p = profiles.summarize(rows, [hora], mean_digits=1, extreme_digits=1, scale=STAGED_SCALE)
    return p.select(
        "hora", F.col("mean").alias("pm25_promedio"), F.col("max").alias("pm25_maximo"),
        F.col("min").alias("pm25_minimo"), F.col("samples").alias("muestras"),
    ).orderBy(F.col("pm25_promedio").desc_nulls_last(), F.col("hora").asc_nulls_last())


def raw_exceedance_summary(spark: SparkSession, root: str) -> DataFrame:
    """WHO-limit exceedance of staged, unrounded PM2.5 values."""
    out = limits.exceedance(staged_readings(spark, root))
    return out.select(
        F.col("total").alias("total_muestras"), F.col("above").alias("superan_oms"),
        F.col("pct").alias("porcentaje_supera"),
    )


# Quality and model --------------------------------------------------------------------------


def raw_quality_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: lines, header lines and fields cleaning turns to NULL or leaves unknown."""
    return quality.quality_by_file(landed_lines(spark, root))


def duplicate_readings(spark: SparkSession, root: str) -> DataFrame:
    """Natural keys held by more than one trusted row."""
    return model.duplicate_readings(trusted_readings(spark, root))


def station_dimension(spark: SparkSession, root: str, as_of: datetime | None = None) -> DataFrame:
    """One station row per location from its latest line, registered at ``as_of`` (default: the latest landing time)."""
    lines = landed_lines(spark, root)
    return model.station_dimension(drop_header_rows(lines), F.lit(as_of) if as_of else _latest_landing(lines))


def measurement_fact(spark: SparkSession, root: str, as_of: datetime | None = None) -> DataFrame:
    """Trusted rows as the relational measurement fact, loaded at ``as_of`` (default: the latest landing time)."""
    lines = landed_lines(spark, root)
    return model.measurement_fact(clean(lines), F.lit(as_of) if as_of else _latest_landing(lines))


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the relational station and measurement tables breaking each declared rule."""
    return model.constraint_violations(read_table(spark, root, "stations"), read_table(spark, root, "measurements"))


def orphan_measurements(spark: SparkSession, root: str) -> DataFrame:
    """Relational measurement rows whose station is missing."""
    return model.orphan_measurements(read_table(spark, root, "measurements"), read_table(spark, root, "stations"))


# Monitoring --------------------------------------------------------------------------------


def daily_mean_exceedance(spark: SparkSession, root: str) -> DataFrame:
    """Per station and local date, the exact daily mean PM2.5 and whether it exceeds the WHO limit."""
    return limits.daily_mean_exceedance(trusted_readings(spark, root))


def station_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per station, parameter and UTC day, the distinct hours with a value and their share of 24."""
    return quality.station_completeness(trusted_readings(spark, root))


def landing_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file, hours between its newest reading and its landing."""
    return quality.landing_latency(landed_lines(spark, root))
