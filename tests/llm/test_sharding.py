"""Shards: even, stable when one is added, and numbered without gaps."""

import zlib
from collections import Counter

from contentlens.llm.sharding import shard_documents


def test_documents(documents, texts):
    rows = shard_documents(documents, 7).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {
        i: (len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in texts.items()}
    for shard in range(7):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    again = {r.doc_id: (r.shard, r.slot) for r in shard_documents(documents.repartition(5), 7).collect()}
    assert again == {r.doc_id: (r.shard, r.slot) for r in rows}


def test_one_more_shard_takes_its_share(spark):
    rows = shard_documents(spark.range(20_000).selectExpr("id as doc_id", "'' as text"), 40).collect()
    counts = Counter(r.shard for r in rows)
    assert set(counts) == set(range(40)) and min(counts.values()) > 400 and max(counts.values()) < 600
    moved = [r for r in rows if r.shard != r.grown_shard]
    assert {r.grown_shard for r in moved} == {40} and 400 < len(moved) < 580


def test_odd_rows(spark, no_documents):
    assert shard_documents(no_documents, 3).collect() == []
    rows = spark.createDataFrame([(None, "a", 1), (None, None, 2), (5, "b", 3), (5, "b", 3)], "doc_id long, text string, slot int")
    found = shard_documents(rows, 1).collect()
    assert sorted(r.slot for r in found) == [0, 1, 2, 3] and {r.shard for r in found} == {0}
