"""Full rankings without a task that sorts a whole group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_by(df: DataFrame, group: Sequence[str], order: Sequence[Column], bucket: Column,
            rank_col: str = "rank", kind: str = "int") -> DataFrame:
    """Add ``rank_col``: 1-based position of each row within ``group`` by ``order``, as an ``int`` or ``bigint``.

    ``bucket`` is a value that never falls along ``order``, such as the first
    letters of the first sort column. Rows are numbered within their bucket, and
    a bucket starts where the ones before it end. ``order`` must be a total order
    within a group (end it with a key), and ``bucket`` must not be null.
    """
    group = list(group)
    placed = df.withColumn("_bucket", bucket)
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_held"))
              .select(*group, "_bucket", F.coalesce(F.sum("_held").over(before), F.lit(0)).alias("_start")))
    place = F.row_number().over(Window.partitionBy(*group, "_bucket").orderBy(*order))
    return (placed.withColumn("_place", place).join(starts, [*group, "_bucket"])
            .withColumn(rank_col, (F.col("_start") + F.col("_place")).cast("int")).drop("_bucket", "_place", "_start"))
