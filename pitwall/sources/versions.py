"""Versioned folders: replace a table or a saved object without deleting anything.

Each write goes to a fresh folder ``<base>/v=<id>``; a log row appended to
``<base>/_log`` after the write completes makes it the current version.
Readers take the latest logged version, so a stopped write is never seen and
earlier versions stay in place until their owner removes them.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

LOG_SCHEMA = "version string, written_at timestamp"


def new_version_id() -> str:
    """A sortable, unique id of one write."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def version_folder(base: str, version: str) -> str:
    return os.path.join(base, f"v={version}")


def log_version(spark: SparkSession, base: str, version: str) -> None:
    """Make ``version`` the current one."""
    (spark.createDataFrame([(version,)], "version string").withColumn("written_at", F.current_timestamp())
     .coalesce(1).write.mode("append").parquet(os.path.join(base, "_log")))


def current_version(spark: SparkSession, base: str) -> str | None:
    """The latest logged version under ``base``, or None when nothing was written."""
    try:
        row = (spark.read.schema(LOG_SCHEMA).parquet(os.path.join(base, "_log"))
               .orderBy(F.col("written_at").desc(), F.col("version").desc()).select("version").first())
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise
    return row[0] if row else None


def write_version(df: DataFrame, base: str) -> str:
    """Write ``df`` as a new version under ``base`` and make it current; returns its id."""
    version = new_version_id()
    df.write.mode("errorifexists").parquet(version_folder(base, version))
    log_version(df.sparkSession, base, version)
    return version


def read_current(spark: SparkSession, base: str) -> DataFrame:
    """The current version under ``base``; an error when none was written."""
    version = current_version(spark, base)
    if version is None:
        raise FileNotFoundError(f"nothing written under {base}")
    return spark.read.parquet(version_folder(base, version))
