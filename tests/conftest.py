from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from pitwall import schemas
from pitwall.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="pitwall-tests", shuffle_partitions=8)
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return DATA_DIR


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="pitwall-test-")


def ts(*parts) -> dt.datetime:
    """A UTC instant, as the tables hold it."""
    return dt.datetime(*parts)


def write_tables(spark, folder: str, **tables) -> str:
    """Land the given tables (lists of row tuples in declared column order) under ``folder``;
    tables not given are landed empty."""
    os.makedirs(folder, exist_ok=True)
    for name, schema in schemas.TABLES.items():
        rows = tables.get(name, [])
        (spark.createDataFrame(rows, schema).coalesce(1)
         .write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet")))
    return folder
