"""Spark session settings and the shared work folder of a job.

Jobs that store tables (the stint store, saved models, stream progress) put
them under the folder the cluster names in ``spark.checkpoint.dir``; it must
be shared storage on a cluster. Only a local session without that setting
gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "pitwall",
                  shuffle_partitions: int = 8, extra: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution on, UTC time and no web UI."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder for stored tables and checkpoints of this session.

    Read from ``spark.checkpoint.dir``. A local session without the setting
    gets a fresh folder of its own, also used for ``checkpoint()``; a cluster
    session without it is an error, because a machine-local folder would not
    survive the loss of an executor.
    """
    context = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getConf().get(CHECKPOINT_DIR_KEY, None)
    if configured:
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(configured)
        return configured
    app = context.applicationId
    if app not in _LOCAL_ROOTS:
        if not context.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a shared folder for this cluster")
        _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="pitwall-")
        context.setCheckpointDir(_LOCAL_ROOTS[app])
    return _LOCAL_ROOTS[app]


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared root for one job run."""
    return os.path.join(shared_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to a fresh folder under the shared root and read from there.

    Like a checkpoint, but compressed, and later steps read only the columns they need.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
