"""Estimate a station's PM2.5 for hours in which it sent only other readings.

A least-squares fit over all stations weighs the hours around, the station's
usual level and what its other sensors read in the same hour. An hour's own
PM2.5 never counts among the hours around it, so the model learns under the
conditions in which it estimates.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlake.functions.numeric import exact_mean
from airlake.operators.hours import hour_of

TARGET = "pm25"
OTHERS = ("pm1", "um003", "temperature", "relative_humidity")
# Hours before and after that an average of the hours around covers.
AROUND = (1, 3, 12)


def station_hours(readings: DataFrame) -> DataFrame:
    """(location_id, hour, pm25, others): every hour in which a station sent anything, with the means of its readings or NULL."""
    means = [exact_mean(F.when(F.col("parameter") == TARGET, F.col("value"))).alias(TARGET)]
    means += [F.avg(F.when(F.col("parameter") == p, F.col("value"))).alias(p) for p in OTHERS]
    return readings.groupBy("location_id", hour_of().alias("hour")).agg(*means)


def _features(rows: DataFrame) -> tuple[DataFrame, list[str]]:
    """``rows`` with numbers that tell their ``known`` PM2.5 without using it, and the names of these columns."""
    station = Window.partitionBy("location_id")

    def others(window) -> Column:
        """Average of the known values in the window but the row's own."""
        n = F.count("known").over(window) - F.col("known").isNotNull().cast("int")
        return F.when(n > 0, (F.sum("known").over(window) - F.coalesce("known", F.lit(0.0))) / n)

    level = F.coalesce(others(station), F.lit(rows.agg(F.avg("known")).first()[0]), F.lit(0.0))
    columns, wider = {"level": level}, F.col("level")
    rows = rows.withColumns(columns)
    for reach in reversed(AROUND):
        name = f"around_{reach}"
        rows = rows.withColumn(name, F.coalesce(others(station.orderBy("hour").rangeBetween(-reach, reach)), wider))
        columns[name], wider = None, F.col(name)
    for p in OTHERS:
        # How far the reading is from the station's usual one; a missing reading tells nothing.
        rows = rows.withColumn(f"{p}_off", F.coalesce(F.col(p) - F.avg(p).over(station), F.lit(0.0)))
        columns[f"{p}_off"] = None
    return rows, list(columns)


def estimate_missing(hours: DataFrame, hidden: Column) -> DataFrame:
    """Rows of ``hours`` that have no PM2.5 or where ``hidden`` holds, with an ``estimate`` made without the hidden values.

    Without any PM2.5 to learn from, estimates are NULL.
    """
    hidden = F.coalesce(hidden, F.lit(False))
    rows, names = _features(hours.withColumn("known", F.when(~hidden, F.col(TARGET))))
    asked = rows.where(F.col("known").isNull())
    known = rows.where(F.col("known").isNotNull())
    if known.isEmpty():
        return asked.select(*hours.columns, F.lit(None).cast("double").alias("estimate"))
    assembler = VectorAssembler(inputCols=names, outputCol="features")
    model = LinearRegression(featuresCol="features", labelCol="known", predictionCol="estimate", regParam=1e-4).fit(assembler.transform(known))
    return model.transform(assembler.transform(asked)).select(*hours.columns, "estimate")
