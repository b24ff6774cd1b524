"""Readers of the landed timing tables.

Every table is read with its declared schema. A table may be landed as a
single Parquet file ``<root>/<name>.parquet`` or as a folder of Parquet files
under that same name; both read the same way.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall import schemas


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def table_state(spark: SparkSession, root: str, name: str) -> tuple[int, int]:
    """Number and digest of a table's files, by path, size and modification time; reads no content."""
    files = spark.read.format("binaryFile").load(table_path(root, name))
    digest = F.sum(F.xxhash64("path", "length", "modificationTime") % (1 << 40))
    return tuple(files.agg(F.count("*"), F.coalesce(digest, F.lit(0))).first())


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on whatever file system it names."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(folder).isDirectory()


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one landed table as a stream of new files.

    A folder is watched as is. A single landed file is watched through its
    parent folder with a file-name filter, because a stream source must be a
    folder.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


class RaceTables:
    """Lazy handles on the six timing tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
