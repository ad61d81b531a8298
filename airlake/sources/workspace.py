"""Where jobs keep what they write when no explicit location is given.

Jobs write under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never a machine-local temporary folder. Only a
local-mode session without that setting gets a fresh temporary folder of its
own, registered as its checkpoint folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def _context(spark: SparkSession):
    """The session's SparkContext, or None for a remote (Connect) session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def shared_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set for local sessions that lack one."""
    sc = _context(spark)
    folder = spark.conf.get("spark.checkpoint.dir", None) or (sc.getCheckpointDir() if sc else None)
    if folder:
        return folder.rstrip("/")
    master = sc.master if sc else spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="airlake-")
    if sc:
        sc.setCheckpointDir(folder)
    else:
        spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def lake_folder(spark: SparkSession, source_root: str) -> str:
    """A stable folder for the zones derived from one source root, so a rerun replaces its own output."""
    digest = hashlib.sha1(source_root.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_folder(spark)}/airlake/lake-{digest}"


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job."""
    return f"{shared_folder(spark)}/airlake/{name}-{uuid.uuid4().hex[:12]}"


def _condition(err: Exception) -> str:
    for name in ("getCondition", "getErrorClass"):
        get = getattr(err, name, None)
        if get:
            try:
                return get() or ""
            except Exception:
                continue
    return ""


def is_missing_path(err: Exception) -> bool:
    """Whether a read failed because its path does not exist (nothing was written there yet)."""
    return _condition(err) == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(err)


def is_uninferable(err: Exception) -> bool:
    """Whether schema inference failed because the location holds no data files."""
    return _condition(err) == "UNABLE_TO_INFER_SCHEMA" or "UNABLE_TO_INFER_SCHEMA" in str(err)


def read_parquet_or_empty(spark: SparkSession, path: str, schema) -> "DataFrame":
    """Parquet at ``path`` with ``schema``, or an empty frame of that schema when nothing was written yet."""
    from pyspark.errors import AnalysisException

    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if not is_missing_path(err):
            raise
        return spark.createDataFrame([], schema)
