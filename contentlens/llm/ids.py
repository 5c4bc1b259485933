"""Picking the rows of a few ids out of a large table without moving the others."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 30


def rows_of(table: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """The rows of ``table`` whose ``column`` is among that of ``ids``, and a few others, found where they lie.

    Each id sets one of 16 or more bits for it in a filter that travels with the
    tasks, so a later join settles the rows that pass by chance. Nulls do not pass.
    """
    size = min(max(1 << 15, 1 << (16 * ids.count()).bit_length()), FILTER_BITS)
    place = F.pmod(F.xxhash64(column), F.lit(size))
    parts = (ids.select((place + 1).alias("place")).groupBy(F.bitmap_bucket_number("place").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).toPandas())
    bits = np.zeros((size >> 15, 1 << 12), dtype=np.uint8)
    for part, found in zip(parts["part"], parts["bits"]):
        bits[part - 1] = np.frombuffer(found, np.uint8)

    def chosen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            places = batch.pop("place").to_numpy()
            yield batch[(bits.ravel()[places >> 3] >> (places & 7) & 1).astype(bool)]

    return table.where(F.col(column).isNotNull()).withColumn("place", place).mapInPandas(chosen, table.schema)
