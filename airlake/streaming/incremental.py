"""Incremental jobs over streams of landed uploads.

* ``MaintainedAggregate`` keeps small per-upload partial aggregates (station
  exceedance, hourly profile) and a merged state that absorbs each batch once,
  so a superseded upload's contribution is withdrawn exactly, late files count
  whenever they arrive and a replayed batch changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from airlake.functions.labels import WHO_PM25_LIMIT
from airlake.functions.numeric import beyond, exact, percent, round_half_up, rounded_ratio
from airlake.operators.cleaning import TRUSTED_SCALE, clean
from airlake.operators.profiles import local_hour
from airlake.schema import LANDED_SCHEMA, TRUSTED_SCHEMA
from airlake.sources.workspace import read_parquet_or_empty
from airlake.streaming.uploads import keep_surviving, log_uploads, logged_uploads

PROVENANCE = ("file_path", "landed_at")


def _batch_key(stream_name: str, batch_id: int) -> str:
    return f"{stream_name}-{batch_id:012d}"


def _dynamic_write(df: DataFrame, path: str, *partition_by: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


# Cleaned rows with the upload they came from.
_CLEANED = StructType([*TRUSTED_SCHEMA.fields, *[LANDED_SCHEMA[c] for c in PROVENANCE]])


# Maintained aggregates ------------------------------------------------------------------------


def station_exceedance_partials(trusted: DataFrame, parameter: str = "pm25", limit: float = WHO_PM25_LIMIT) -> DataFrame:
    """Per upload and station: samples and readings above ``limit``."""
    rows = trusted.filter((F.col("parameter") == F.lit(parameter)) & F.col("location_id").isNotNull())
    return rows.groupBy(*PROVENANCE, "location_id").agg(
        F.count(F.lit(1)).alias("samples"), F.count_if(F.col("value") > F.lit(limit)).alias("exceed")
    )


def station_exceedance_combine(partials: DataFrame) -> DataFrame:
    """Merge partial rows per station (sums)."""
    return partials.groupBy("location_id").agg(
        F.sum("samples").cast("bigint").alias("samples"), F.sum("exceed").cast("bigint").alias("exceed")
    )


def station_exceedance_output(state: DataFrame) -> DataFrame:
    """``location_id, samples, exceed, pct`` from merged station rows."""
    return state.select("location_id", "samples", "exceed", percent(F.col("exceed"), F.col("samples")).alias("pct"))


def hourly_partials(trusted: DataFrame, parameter: str = "pm25", scale: int = TRUSTED_SCALE) -> DataFrame:
    """Per upload and local hour: value count, exact sum, max and min of one series."""
    v = F.col("value")
    rows = trusted.filter(F.col("parameter") == F.lit(parameter))
    return rows.groupBy(*PROVENANCE, local_hour().alias("hour")).agg(
        F.count(v).alias("n"),
        F.sum(exact(v, scale)).cast(DecimalType(38, scale)).alias("total"),
        F.sum(v).alias("rough_total"),
        beyond(v).alias("large"),
        F.max(v).alias("max"),
        F.min(v).alias("min"),
    )


def hourly_combine(partials: DataFrame) -> DataFrame:
    """Merge partial rows per hour (sums, max of maxima, min of minima)."""
    return partials.groupBy("hour").agg(
        F.sum("n").cast("bigint").alias("n"),
        F.sum("total").cast(DecimalType(38, TRUSTED_SCALE)).alias("total"),
        F.sum("rough_total").alias("rough_total"),
        F.bool_or("large").alias("large"),
        F.max("max").alias("max"),
        F.min("min").alias("min"),
    )


def hourly_output(state: DataFrame, digits: int = 2) -> DataFrame:
    """``hour, avg_pm25, max_pm25, min_pm25`` from merged hour rows."""
    rough = F.round(F.col("rough_total") / F.col("n"), digits)
    return state.select(
        "hour",
        F.when(F.col("large"), rough).otherwise(rounded_ratio(F.col("total"), F.col("n"), digits)).alias("avg_pm25"),
        round_half_up(F.col("max"), digits).alias("max_pm25"),
        round_half_up(F.col("min"), digits).alias("min_pm25"),
    )


class MaintainedAggregate:
    """A result table kept current from per-upload partial aggregates, batch by batch.

    Every batch writes the partials of its uploads (one row per upload and
    key) and logs its uploads. The merged state (one row per key of sufficient
    statistics) then absorbs the batch's partials, which costs the size of the
    state, not of the history. A batch that brings a newer upload of a landing
    key merged before rebuilds the state from the partials of surviving uploads
    instead, so the superseded contribution is withdrawn exactly.

    Each state is written to a folder of its own and recorded once complete,
    together with the last batch merged of every stream. A batch replayed after
    its state was recorded is skipped; one stopped before is merged again from
    the state before it. All streams feeding one aggregate share its upload
    log and run one after another; a stream that starts with a new checkpoint
    needs a new name, since its batches count from 0 again.
    """

    def __init__(self, spark: SparkSession, base: str, partial, combine, output):
        self.spark = spark
        self.partials = f"{base}/partials"
        self.states = f"{base}/states"
        self.merged = f"{base}/merged"
        self.log = f"{base}/uploads"
        self.partial = partial
        self.combine = combine
        self.output = output
        parts = partial(spark.createDataFrame([], _CLEANED))
        self.partial_schema = StructType([*parts.schema.fields, StructField("batch", StringType())])
        self.state_schema = combine(parts).schema

    def handler(self, stream_name: str):
        def handle(batch: DataFrame, batch_id: int) -> None:
            newest = self._newest()
            done = dict(newest["batches"]) if newest else {}
            if done.get(stream_name, -1) >= batch_id:
                return
            key = _batch_key(stream_name, batch_id)
            batch.persist()
            try:
                part = self.partial(clean(batch, keep=PROVENANCE)).withColumn("batch", F.lit(key))
                _dynamic_write(part, self.partials, "batch")
                log_uploads(batch, self.log, key)
            finally:
                batch.unpersist()
            folder = f"{self.states}/{uuid.uuid4().hex}"
            self._merge(newest, done, key).write.parquet(folder)
            record = (newest["version"] + 1 if newest else 0, folder, {**done, stream_name: batch_id})
            self.spark.createDataFrame([record], _MERGED_SCHEMA).coalesce(1).write.mode("append").parquet(self.merged)

        return handle

    def _newest(self) -> Row | None:
        """The record of the newest complete state."""
        return read_parquet_or_empty(self.spark, self.merged, _MERGED_SCHEMA).orderBy(F.desc("version")).first()

    def _state(self, newest: Row | None) -> DataFrame:
        if newest is None:
            return self.spark.createDataFrame([], self.state_schema)
        return self.spark.read.schema(self.state_schema).parquet(newest["folder"])

    def _merge(self, newest: Row | None, done: dict[str, int], key: str) -> DataFrame:
        """The state with batch ``key`` added to the batches merged before; batches logged but not merged wait."""
        before, now = _merged_batches(done), F.col("batch") == F.lit(key)
        latest = (
            logged_uploads(self.spark, self.log).where(before | now).groupBy("file_path")
            .agg(F.max("landed_at").alias("landed_at"), F.max(F.when(before, F.col("landed_at"))).alias("earlier"))
        )
        survivors = latest.select("file_path", "landed_at")
        parts = read_parquet_or_empty(self.spark, self.partials, self.partial_schema)
        if latest.where("earlier < landed_at").isEmpty():
            fresh = self.combine(keep_surviving(parts.where(now).drop("batch"), survivors))
            return self.combine(self._state(newest).unionByName(fresh))
        return self.combine(keep_surviving(parts.where(before | now).drop("batch"), survivors))

    def read(self) -> DataFrame:
        """The result table as of the last merged batch; empty before the first."""
        return self.output(self._state(self._newest()))


_MERGED_SCHEMA = "version bigint, folder string, batches map<string, bigint>"


def _merged_batches(done: dict[str, int]) -> Column:
    """Whether ``batch`` is one of the batches merged so far."""
    merged = F.lit(False)
    for stream, last in done.items():
        merged = merged | F.col("batch").between(_batch_key(stream, 0), _batch_key(stream, last))
    return merged
