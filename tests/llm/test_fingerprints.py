"""Merkle fingerprints: equality, likeness and the places of edits."""

from collections import Counter

from pyspark.sql import functions as F

from contentlens.llm.fingerprints import changed_paragraphs, likeness, with_fingerprint, with_following


def test_equal_exactly_for_equal_texts(documents, texts):
    prints = {r.doc_id: r.print for r in with_fingerprint(documents, "text", "print").collect()}
    assert len(set(prints.values())) == len({t or "" for t in texts.values()})
    by_text = {}
    for i, text in texts.items():
        assert by_text.setdefault(text or "", prints[i]) == prints[i]


def test_following_document(documents, texts):
    found = {r.doc_id: (r.text, r.next_text) for r in with_following(documents).collect()}
    order = sorted(texts, reverse=True)
    assert found == {a: (texts[a] or "", texts[b] or "") for a, b in zip(order, order[1:] + order[:1])}


def test_following_over_many_ranges(spark):
    rows = spark.range(3000).selectExpr("id * id as doc_id", "cast(id as string) as text")
    found = with_following(rows).select("text", "next_text").collect()
    assert {int(r.text): int(r.next_text) for r in found} == {i: (i - 1) % 3000 for i in range(3000)}


def test_far_outlier_leaves_ranges_small(spark):
    rows = spark.range(20_000).selectExpr("if(id = 0, 1L << 60, id) as doc_id", "cast(id as string) as text")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        found = with_following(rows).select("text", "next_text", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set(setting, before)
    assert {int(r.text): int(r.next_text) for r in found} == {i: i - 1 if i > 1 else 0 for i in range(1, 20_000)} | {0: 19_999}
    assert max(Counter(r.task for r in found).values()) < 10_000


def test_likeness_and_edits(spark):
    rows = spark.createDataFrame([("One a. Two b.\nThree c.\n\nFour d. Five.", "One a. Two b.\nThree x.\n\nFour d. Five."), ("a b", "c d"), ("", "")],
                                 "a string, b string")
    prints = with_fingerprint(with_fingerprint(rows, "a", "pa"), "b", "pb")
    found = prints.select(likeness(F.col("pa"), F.col("pb")), changed_paragraphs(F.col("pa"), F.col("pb"))).collect()
    assert [tuple(r) for r in found] == [(10 / 12, [2]), (0.0, [1]), (1.0, [])]


def test_odd_rows(spark, no_documents):
    assert with_following(no_documents).collect() == []
    rows = spark.createDataFrame([(1, "a"), (None, "b"), (None, "c")], "doc_id long, text string")
    assert {(r.text, r.next_text) for r in with_following(rows).collect()} == {("a", "a"), ("b", "c"), ("c", None)}
