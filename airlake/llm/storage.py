"""Cut a job's lineage with tables in the shared folder, and clear away what later steps no longer read."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from airlake.sources.workspace import run_folder

# Folders that ``stored`` has written since the innermost ``tidy`` began.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the session's shared folder and read back.

    Later steps read the files, so a lost executor costs one read, not a
    recomputation of everything before.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    if (written := _written.get()) is not None:
        written.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def tidy(spark: SparkSession) -> Iterator[list[str]]:
    """Free disk as the steps within end: shuffle files with their query, tables that ``stored`` wrote at the end.

    Yields the folders of those tables; what is taken from the list stays.
    """
    written: list[str] = []
    outer = _written.set(written)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")  # else they stay until the driver collects garbage
    try:
        yield written
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
        _written.reset(outer)
        for path in written:
            # An overwrite deletes the files on any storage that Spark can write to.
            spark.range(0).write.mode("overwrite").parquet(path)


def stored_alone(build: Callable[[], DataFrame], name: str) -> DataFrame:
    """The table that ``build`` returns, stored; the tables stored on the way to it go."""
    with tidy(SparkSession.active()) as written:
        result = stored(build(), name)
        path = written.pop()
    if (outer := _written.get()) is not None:
        outer.append(path)
    return result
