"""A session configured for the lake's jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs are designed around: adaptive execution re-plans joins and splits skewed
# partitions at run time; joins are broadcast only on sizes measured at run time (the static
# estimate from file sizes is switched off) or behind the library's own row counts; the session
# zone is pinned so nothing depends on the machine's zone.
RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.showConsoleProgress": "false",
}


def session(app_name: str = "airlake", master: str | None = None, checkpoint_dir: str | None = None,
            shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Get or create a session with the recommended settings plus ``conf``.

    ``checkpoint_dir`` should be a folder every executor can reach; the jobs
    keep their outputs and streaming state under it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED)
    if checkpoint_dir:
        settings["spark.checkpoint.dir"] = checkpoint_dir
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update({k.replace("__", "."): v for k, v in conf.items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
