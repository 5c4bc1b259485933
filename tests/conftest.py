"""Shared fixtures: one local Spark session and the test-table folders."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from contentlens.session import DEFAULT_CONF


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[4]").appName("contentlens-tests")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", "8")
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="contentlens-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def tables_root() -> str:
    return data_root()


def normalize(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if hasattr(value, "asDict"):
        # A nested struct compares by field name, as a mapping does.
        return normalize(value.asDict())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v)) for k, v in value.items()))
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        return value.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
    return value


def rows_of(records) -> list[tuple]:
    return sorted((tuple(normalize(v) for v in r) for r in records), key=repr)
