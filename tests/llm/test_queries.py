"""Every column of the operators' queries, computed again in plain Python from the same tables."""

import re
import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from contentlens.llm import queries

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text):
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def tables(spark, documents, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    # The secret is made up for this test.
    secret = spark.createDataFrame([(9001, "see password: hunter2222 and " + "0a1b2c3d" * 5, "en", "s1", 3)], documents.schema)
    documents.union(secret).write.parquet(f"{folder}/documents.parquet")
    documents.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("quality"), (F.col("doc_id") % 2 == 0).cast("int").alias("toxic")).write.parquet(
        f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def rows(spark, tables):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}


@pytest.mark.parametrize("query, parts, fold", [(queries.document_quality, 5, 0), (queries.document_toxicity, 4, 2)])
def test_scores(spark, tables, rows, query, parts, fold):
    found = {r.doc_id: r for r in query(spark, tables).collect()}
    assert found.keys() == rows.keys()
    for i, r in found.items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % parts == fold)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3)


def test_shards(spark, tables, rows):
    found = {r.doc_id: r for r in queries.document_shards(spark, tables).collect()}
    slots = {}
    for i, text in rows.items():
        r = found[i]
        assert (r.size, r.text_crc32, r.law) == (len(text.encode()) + 16, zlib.crc32(text.encode()), "key")
        assert 0 <= r.shard < 40 and r.grown_shard in (r.shard, 40)
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def fingerprint_leaves(text):
    """Sentences of at most 80 characters, cut at line breaks first."""
    sections = re.findall(r"[\s\S]+?(?:\n\n|\Z)", text) or [""]
    paragraphs = [p for s in sections for p in (re.findall(r"[^\n]*\n|[^\n]+\Z", s) or [""])]
    return {sha(leaf)[:8] for p in paragraphs for leaf in re.findall(r"[\s\S]{1,80}?(?:[.!?] |\Z)|[\s\S]{1,80}", p)} or {""}


def test_fingerprints(spark, tables, rows):
    found = {r.doc_id: r for r in queries.document_fingerprints(spark, tables).collect()}
    ids = sorted(rows, reverse=True)
    for place, i in enumerate(ids):
        text, following = rows[i], ids[(place + 1) % len(ids)]
        half = len(text) // 2
        edited = text[:len(text) - half] + rows[following][:half]
        r = found[i]
        assert (r.n_chars, r.edited_sha256) == (len(text), sha(edited))
        assert (r.fingerprint == found[following].fingerprint) == (text == rows[following])
        assert (r.fingerprint == r.edited_fingerprint) == (text == edited)
        for near, other in ((r.near_edited, edited), (r.near_next, rows[following])):
            a, b = fingerprint_leaves(text), fingerprint_leaves(other)
            assert near == pytest.approx(1.0 if text == other else 2 * len(a & b) / (len(a) + len(b)), abs=1e-9), (text, other)


def test_secrets(spark, tables, rows):
    found = {r.doc_id: r for r in queries.document_secrets(spark, tables).collect()}
    r = found[9001]
    start = rows[9001].index("0a1b")
    spans = f"assign:4:24,hex:{start}:{start + 40}"
    assert (r.n_assign, r.n_access, r.n_hex, r.base_sha256, r.spans) == (1, 0, 1, sha(spans), spans)
    assert all((o.n_assign, o.n_access, o.n_hex, o.base_sha256) == (0, 0, 0, sha("")) for i, o in found.items() if i != 9001)


def test_lines(spark, tables, rows):
    first = {}
    keys = {i: [line.strip(" \t\n\x0b\x0c\r").translate(LOWER) for line in text.split("\n")] for i, text in rows.items()}
    for i in sorted(rows):
        for key in keys[i]:
            first.setdefault(key, i)
    for r in queries.document_lines(spark, tables).collect():
        lines = rows[r.doc_id].split("\n")
        kept = [line for line, key in zip(lines, keys[r.doc_id]) if len(key) < 10 or first[key] == r.doc_id]
        assert (r.n_lines, r.n_dropped, r.kept_sha256) == (len(lines), len(lines) - len(kept), sha("\n".join(kept)))


def test_tokens_agree(spark, tables, rows):
    """Both encoders have the same vocabulary; texts here hold no special token."""
    one, other = (sorted(map(tuple, q(spark, tables).collect())) for q in (queries.document_tokens, queries.document_rank_tokens))
    assert one == other and {i: d for i, _, _, d in one} == {i: sha(t) for i, t in rows.items()}
