"""Jobs over the lake's current readings: curation, runs of hours, and keeping the relational tables in line.

Each job takes a session and the folder holding the lake's tables and returns a
DataFrame. The current readings are curated once per state of the landed files
(``plans.zones``) and shared by the jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.operators import estimate, forecast, history, hours, neighbourhood, sync
from airlake.operators.cleaning import drop_header_rows
from airlake.plans import jobs
from airlake.plans.zones import curated_readings, landed_lines, trusted_readings
from airlake.schema import MEASUREMENT_SCHEMA
from airlake.sources.lines import read_table
from airlake.sources.workspace import run_folder


def _latest_landing(rows: DataFrame) -> Column:
    return F.lit(rows.agg(F.max("landed_at").cast("string")).first()[0]).cast("timestamp")


def curate_readings(spark: SparkSession, root: str) -> DataFrame:
    """One current reading per station, parameter and instant, from all landed files.

    Unusable rows and the row counts are stored beside the readings.
    """
    return curated_readings(spark, root)


def measurement_sync(spark: SparkSession, root: str) -> DataFrame:
    """The inserts and updates that make the measurement table agree with the lake's current readings.

    The changes and the whole table after them are written to a new folder, as ``changes`` and ``measurements``.
    """
    folder = run_folder(spark, "measurement-sync")
    measurements, curated = read_table(spark, root, "measurements"), curated_readings(spark, root)
    found = sync.measurement_changes(measurements, curated)
    found.write.parquet(f"{folder}/changes")
    changes = spark.read.schema(found.schema).parquet(f"{folder}/changes")
    (sync.apply_changes(measurements, changes, _latest_landing(curated)).select(*MEASUREMENT_SCHEMA.names)
     .write.parquet(f"{folder}/measurements"))
    return changes.select("location_id", "parameter", "datetime_utc", "action", "value", "stale_rows")


def station_registry_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The station table brought up to date with the station details in landed files, as written to a new folder."""
    lines = drop_header_rows(landed_lines(spark, root))
    refreshed = sync.refresh_stations(read_table(spark, root, "stations"), lines, _latest_landing(lines))
    folder = run_folder(spark, "stations")
    refreshed.write.parquet(folder)
    return spark.read.schema(refreshed.schema).parquet(folder)


def pm25_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Each station's unbroken runs of hours with a mean PM2.5 above the WHO limit, with length, mean and peak."""
    return hours.episodes(hours.hourly_means(curated_readings(spark, root), "pm25"))


def station_data_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per station and parameter, the runs of consecutive hours without a value between its first and last one."""
    return hours.data_gaps(trusted_readings(spark, root))


def next_hour_pm25_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecasts of each station's mean PM2.5 one hour ahead, for the last fifth of its hours.

    The model is learned from the hours before and stored in a new folder, as ``model``.
    """
    folder = run_folder(spark, "pm25-forecast")
    forecast.examples(hours.hourly_means(curated_readings(spark, root), "pm25")).write.parquet(f"{folder}/examples")
    examples = spark.read.parquet(f"{folder}/examples")
    forecast.learn(examples.where("learning"), f"{folder}/model")
    found = forecast.forecast(examples.where("NOT learning"), f"{folder}/model")
    return found.select("location_id", hours.start_of("hour").alias("hour"), F.col("mean").alias("pm25"), "previous", "predicted")


def estimate_missing_pm25(spark: SparkSession, root: str) -> DataFrame:
    """Estimates of PM2.5 for station hours without it, and for every tenth hour with it to show how good they are.

    The values of those tenth hours are hidden from the model.
    """
    folder = run_folder(spark, "pm25-estimates")
    estimate.station_hours(curated_readings(spark, root)).write.parquet(folder)
    known = spark.read.parquet(folder)
    found = estimate.estimate_missing(known, F.col("pm25").isNotNull() & (F.pmod("hour", F.lit(10)) == 0))
    return found.select("location_id", hours.start_of("hour").alias("hour"), "pm25", "estimate")


def sensor_cross_check(spark: SparkSession, root: str) -> DataFrame:
    """How each station's hourly PM2.5 differs from the median of its neighbours within 25 km."""
    folder = run_folder(spark, "hourly-pm25")
    hours.hourly_means(curated_readings(spark, root), "pm25").write.parquet(folder)
    return neighbourhood.cross_check(spark.read.parquet(folder), neighbourhood.neighbours(jobs.station_dimension(spark, root)))


def station_history(spark: SparkSession, root: str) -> DataFrame:
    """Every station's past names, places and owners with the time each was valid, as written to a new folder."""
    found = history.station_history(drop_header_rows(landed_lines(spark, root)))
    folder = run_folder(spark, "station-history")
    found.write.parquet(folder)
    return spark.read.schema(found.schema).parquet(folder)


def business_questions_report(spark: SparkSession, root: str) -> DataFrame:
    """The answers to the monitoring team's five questions in one long table, read from the stored trusted zone.

    One row per report row and number: ``section``, ``key``, ``metric``, ``value`` and, for correlations, their
    strength as ``note``. The answers are stored in a new refined folder.
    """
    everything = F.lit("all")
    questions = {
        "hourly_ranking": (jobs.hourly_ranking, ["hora"], F.col("hora").cast("string")),
        "corr_temperature_pm25": (jobs.corr_temperature_pm25, [], everything),
        "exceedance_summary": (jobs.exceedance_summary, [], everything),
        "day_night_by_parameter": (jobs.day_night_by_parameter, ["periodo", "parameter"], F.concat("periodo", F.lit(" / "), "parameter")),
        "corr_humidity_um003": (jobs.corr_humidity_um003, [], everything),
    }
    folder = run_folder(spark, "business-questions")
    for name, (report, keys, key) in questions.items():
        rows = report(spark, root)
        numbers = [c for c, kind in rows.dtypes if kind not in ("string", "boolean") and c not in keys]
        note = F.col("strength") if "strength" in rows.columns else F.lit(None).cast("string")
        wide = rows.select(F.lit(name).alias("section"), key.alias("key"), note.alias("strength"), *[F.col(c).cast("double").alias(c) for c in numbers])
        (wide.unpivot(["section", "key", "strength"], numbers, "metric", "value")
         .select("section", "key", "metric", "value", F.when(F.col("metric") == "r", F.col("strength")).alias("note"))
         .coalesce(1).write.mode("append").parquet(folder))
    return spark.read.parquet(folder)
