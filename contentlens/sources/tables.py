"""Scans of the raw exports.

Each table is a Parquet dataset named ``<table>.parquet`` under one folder
(a single file or a directory of part files, possibly partitioned). Reads use
the declared schemas; date floors are ordinary filters on the scan so that
Parquet statistics, and directory partitions where present, skip old data.
"""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contentlens import rules, schemas


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one export with its declared schema (or the file's own for unknown tables)."""
    reader = spark.read
    schema = schemas.TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def scan_web_events(spark: SparkSession, base_dir: str,
                    since: date = rules.WINDOW_START) -> DataFrame:
    """Analytics hits on or after ``since`` (``event_date`` is a ``yyyyMMdd`` string)."""
    floor = since.strftime("%Y%m%d")
    return read_table(spark, base_dir, "web_events").where(F.col("event_date") >= F.lit(floor))


def scan_search_urls(spark: SparkSession, base_dir: str,
                     since: date = rules.WINDOW_START) -> DataFrame:
    """URL-level search rows on or after ``since``."""
    return read_table(spark, base_dir, "search_urls").where(F.col("data_date") >= F.lit(since))


def scan_search_site(spark: SparkSession, base_dir: str,
                     since: date = rules.WINDOW_START) -> DataFrame:
    """Site-level search rows on or after ``since``."""
    return read_table(spark, base_dir, "search_site").where(F.col("data_date") >= F.lit(since))
