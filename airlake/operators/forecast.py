"""Forecast a station's mean of the next hour from its past.

Single hours spike and fall back, so the last hour alone forecasts badly. The
model weighs it against the mean of the day before and against what is typical
for the station at that time of day. The typical levels are medians, which spikes
do not move; the weights are a least-squares fit over all stations.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlake.operators.sizing import small_side
from airlake.sources.workspace import is_missing_path

FEATURES = ("previous", "past_day", "typical")
# Learned hours of a day time below which the station's overall level stands in for the typical one.
LEAST_HOURS = 5
# Numerator and denominator of the share of a station's examples that the model learns from: the earliest ones.
LEARNING = (4, 5)


def examples(means: DataFrame) -> DataFrame:
    """(location_id, hour, mean, previous, past_day, learning) of every hour whose preceding hour has a mean too.

    ``past_day`` is the mean of the hours up to 24 before. A station has one row
    per hour at most, so its window stays small however often it reports.
    """
    station = Window.partitionBy("location_id").orderBy("hour")
    known = means.select("location_id", "hour", "mean", F.avg("mean").over(station.rangeBetween(-1, -1)).alias("previous"),
                         F.avg("mean").over(station.rangeBetween(-24, -1)).alias("past_day")).where("previous IS NOT NULL")
    share = F.floor(F.count("*").over(Window.partitionBy("location_id")) * LEARNING[0] / LEARNING[1])
    return known.withColumn("learning", F.row_number().over(station) <= share)


def _with_typical(rows: DataFrame, levels: DataFrame) -> DataFrame:
    """``rows`` with the typical level of their station and time of day, or else the station's, or else the past day's."""
    by_time = small_side(levels.where("time IS NOT NULL").select("location_id", "time", F.col("level").alias("at_time")))
    overall = small_side(levels.where("time IS NULL").select("location_id", F.col("level").alias("overall")))
    return (rows.withColumn("time", F.pmod("hour", F.lit(24))).join(by_time, ["location_id", "time"], "left").join(overall, "location_id", "left")
            .withColumn("typical", F.coalesce("at_time", "overall", "past_day")).drop("at_time", "overall", "time"))


def learn(rows: DataFrame, folder: str) -> None:
    """Fit the model to examples and store it under a new ``folder``: ``levels`` and, if there is anything to fit, ``weights``."""
    levels = (rows.select("location_id", F.pmod("hour", F.lit(24)).alias("time"), "mean").cube("location_id", "time")
              .agg(F.median("mean").alias("level"), F.count("*").alias("hours"), F.grouping("location_id").alias("pooled"), F.grouping("time").alias("all_day"))
              .where((F.col("pooled") == 0) & ((F.col("all_day") == 1) | (F.col("hours") >= LEAST_HOURS))))
    levels.select("location_id", "time", "level").write.parquet(f"{folder}/levels")
    stored = rows.sparkSession.read.parquet(f"{folder}/levels")
    if not stored.isEmpty():
        fitted = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(_with_typical(rows, stored))
        LinearRegression(featuresCol="features", labelCol="mean", regParam=1e-6).fit(fitted).write().save(f"{folder}/weights")


def forecast(rows: DataFrame, folder: str) -> DataFrame:
    """``rows`` of examples with the forecast ``predicted`` of the model under ``folder``; the preceding hour's mean if it learned nothing."""
    spark: SparkSession = rows.sparkSession
    try:
        model = LinearRegressionModel.load(f"{folder}/weights")
    except Exception as err:
        if not (isinstance(err, AnalysisException) and is_missing_path(err)) and "Input path does not exist" not in str(err):
            raise
        return rows.withColumn("predicted", F.col("previous"))
    predicted = F.lit(float(model.intercept))
    for feature, weight in zip(FEATURES, model.coefficients.toArray().tolist()):
        predicted = predicted + F.col(feature) * weight
    return _with_typical(rows, spark.read.parquet(f"{folder}/levels")).withColumn("predicted", predicted).drop("typical")
