"""Nearest vectors by inner product, as a join of matrix blocks.

Vectors are packed into blocks and rounded to 8-bit codes. A tile multiplies a
block of queries with a block of candidates in codes and bounds the rounding
error of every product. Pairs whose upper bound reaches the query's k-th lower
bound are computed again in double precision, so the result is exact. The
tiles' short lists are merged by heaps, some at a time.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contentlens.session import stored

QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 4096
MERGED_LISTS = 64  # lists of one query that a merge takes at a time
PAIRS_AT_ONCE = 1 << 16

_PACKED = "block long, size int, ids binary, vectors binary, codes binary, scales binary, errors binary"


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the rows with an id and a vector that is finite, whole and not zero."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull())
            .where(~bad & F.exists("embedding", lambda x: x != 0)))


def _pack(rows: pd.DataFrame) -> pd.DataFrame:
    """One row for a block; shorter vectors are filled up with zeros, which no inner product sees."""
    rows = rows.sort_values("vec_id")
    width = rows["embedding"].map(len).max()
    vectors = np.zeros((len(rows), width), dtype=np.float32)
    for row, values in zip(vectors, rows["embedding"]):
        row[:len(values)] = values
    scales = np.abs(vectors).max(axis=1).astype(float) / 127
    codes = np.rint(vectors / scales[:, None]).astype(np.int8)
    errors = np.linalg.norm(vectors - codes * scales[:, None], axis=1)
    return pd.DataFrame([(rows["block"].iloc[0], len(rows), rows["vec_id"].to_numpy(np.int64).tobytes(),
                          *(a.tobytes() for a in (vectors, codes, scales, errors)))], columns=_PACKED.replace(",", "").split()[::2])


def _blocks(vectors: DataFrame, count: int, size: int) -> DataFrame:
    block = F.pmod(F.xxhash64("vec_id"), F.lit(-(-count // size) or 1))
    return vectors.withColumn("block", block).groupBy("block").applyInPandas(_pack, _PACKED)


class _Block:
    def __init__(self, row: pd.Series, side: str):
        size = row[f"{side}size"]
        self.ids = np.frombuffer(row[f"{side}ids"], np.int64)
        self.vectors = np.frombuffer(row[f"{side}vectors"], np.float32).reshape(size, -1)
        self.scales, self.errors = (np.frombuffer(row[f"{side}{name}"]) for name in ("scales", "errors"))
        self.codes = np.frombuffer(row[f"{side}codes"], np.int8).reshape(size, -1)

    def widened(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Codes and vectors as doubles, filled up with zeros; doubles hold the codes' products exactly."""
        fill = ((0, 0), (0, width - self.codes.shape[1]))
        return np.pad(self.codes, fill).astype(float), np.pad(self.vectors, fill).astype(float)


def tile_neighbours(queries: _Block, candidates: _Block, k: int) -> Iterator[tuple[int, list[float], list[int]]]:
    """For each query its ``k`` nearest of the candidates: id, scores and ids, nearest first, ties to smaller ids."""
    width = max(queries.codes.shape[1], candidates.codes.shape[1])
    (q_codes, q_vectors), (c_codes, c_vectors) = queries.widened(width), candidates.widened(width)
    rough = (q_codes @ c_codes.T) * queries.scales[:, None] * candidates.scales
    margin = (np.outer(queries.errors, np.linalg.norm(c_vectors, axis=1))
              + np.outer(np.linalg.norm(q_codes, axis=1) * queries.scales, candidates.errors)) * (1 + 1e-9) + 1e-12
    own = queries.ids[:, None] == candidates.ids
    lower = np.where(own, -np.inf, rough - margin)
    floor = np.partition(lower, -k, axis=1)[:, -k] if k < lower.shape[1] else np.full(len(lower), -np.inf)
    row, column = np.nonzero((rough + margin >= floor[:, None]) & ~own)
    # Each product is summed on its own in the same order, so equal vectors tie exactly.
    scores = np.concatenate([np.zeros(0)] + [
        (q_vectors[row[i:i + PAIRS_AT_ONCE]] * c_vectors[column[i:i + PAIRS_AT_ONCE]]).sum(axis=1)
        for i in range(0, len(row), PAIRS_AT_ONCE)])
    order = np.lexsort((candidates.ids[column], -scores, row))
    row, column, scores = row[order], column[order], scores[order]
    starts = np.searchsorted(row, np.arange(len(queries.ids) + 1))
    for query, start, end in zip(queries.ids.tolist(), starts, starts[1:]):
        end = min(end, start + k)
        if start < end:
            yield query, scores[start:end].tolist(), candidates.ids[column[start:end]].tolist()


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, the query's own id excepted.

    Both sides have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score`` in double precision; ties go to the smaller
    id, and a query with fewer candidates gets all. Null and zero vectors and
    those with null or non-finite values take no part. Vectors of different
    length are compared as if the shorter ended in zeros. Ids should be unique:
    a repeated one counts as often as it occurs.
    """
    vectors, queries = usable_vectors(vectors), usable_vectors(queries)
    candidates = stored(_blocks(vectors, vectors.count(), CANDIDATE_BLOCK), "vector-blocks")
    asked = _blocks(queries, queries.count(), QUERY_BLOCK)
    last = candidates.agg(F.coalesce(F.max("block"), F.lit(0))).first()[0]

    def tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                found = list(tile_neighbours(_Block(row, "q_"), _Block(row, ""), k))
                yield pd.DataFrame(found, columns=["query_id", "scores", "ids"]).assign(part=row["block"] // MERGED_LISTS)

    @F.pandas_udf("array<struct<score:double,vec_id:bigint>>")
    def merged(groups: pd.Series) -> pd.Series:
        def nearest(lists) -> list[dict]:
            sorted_lists = [zip((-np.asarray(x["scores"])).tolist(), x["ids"]) for x in lists]
            return [{"score": -score, "vec_id": i} for score, i in islice(heapq.merge(*sorted_lists), k)]
        return groups.map(nearest)

    sides = asked.select([F.col(c).alias(f"q_{c}") for c in asked.columns])
    # The smaller side, the queries, goes to every block of candidates.
    pairs = (sides.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(last).cast("long"))))
             .join(candidates, "block"))
    lists = pairs.mapInPandas(tiles, "query_id long, scores array<double>, ids array<long>, part long")
    remaining = last // MERGED_LISTS
    while True:
        best = (lists.groupBy("query_id", "part").agg(F.collect_list(F.struct("scores", "ids")).alias("lists"))
                .select("query_id", "part", merged("lists").alias("best")))
        if remaining == 0:
            break
        remaining //= MERGED_LISTS
        lists = best.select("query_id", F.col("best.score").alias("scores"), F.col("best.vec_id").alias("ids"),
                            F.floor(F.col("part") / MERGED_LISTS).alias("part"))
    return (best.select("query_id", F.posexplode("best").alias("place", "near"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "near.vec_id", "near.score"))
