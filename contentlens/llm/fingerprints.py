"""Fingerprints of documents: a Merkle tree over sections, paragraphs and sentences.

Sections end at blank lines, paragraphs at line breaks, and a paragraph's
leaves are its sentences, cut after 80 characters. Every node hashes its children's hashes, so equal
roots mean equal texts, and comparing branches leads to the places that differ.
A fingerprint is written as ``root:leaf,leaf;leaf/leaf``, with ``,`` between
sentences, ``;`` between paragraphs and ``/`` between sections.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAF = r"[\s\S]{1,80}?(?:[.!?] |\z)|[\s\S]{1,80}"
LEAF_DIGITS = 8
BUCKET_DOCUMENTS = 500
MOST_BUCKETS = 100_000


def with_fingerprint(docs: DataFrame, text: str, column: str) -> DataFrame:
    """``docs`` with the fingerprint of the whole of ``text`` in ``column``; null counts as empty."""
    def parts(of, end):  # every character stays in one of the parts
        return F.split(of, rf"(?<={end})(?=[\s\S])")

    tree = F.transform(parts(F.coalesce(text, F.lit("")), r"\n\n"), lambda section: F.transform(
        parts(section, r"\n"), lambda paragraph: F.transform(
            F.regexp_extract_all(paragraph, F.lit(LEAF), F.lit(0)), lambda leaf: F.sha2(leaf, 256))))

    def joined(children):
        return F.sha2(F.array_join(children, ""), 256)

    root = joined(F.transform("merkle_tree", lambda section: joined(F.transform(section, joined))))
    leaves = F.array_join(F.transform("merkle_tree", lambda section: F.array_join(F.transform(
        section, lambda paragraph: F.array_join(F.transform(paragraph, lambda leaf: F.substring(leaf, 1, LEAF_DIGITS)), ",")), ";")), "/")
    return docs.withColumn("merkle_tree", tree).withColumn(column, F.concat(root, F.lit(":"), leaves)).drop("merkle_tree")


def likeness(one: Column, other: Column) -> Column:
    """Share of common leaves of two fingerprints, from 0 to 1; equal texts have 1."""
    a, b = (F.array_distinct(F.split(F.substring_index(x, ":", -1), "[,;/]")) for x in (one, other))
    return F.when(one == other, F.lit(1.0)).otherwise(2.0 * F.size(F.array_intersect(a, b)) / (F.size(a) + F.size(b)))


def changed_paragraphs(one: Column, other: Column) -> Column:
    """Positions, from 1, of the paragraphs whose branches differ between two fingerprints."""
    a, b = (F.split(F.substring_index(x, ":", -1), "[;/]") for x in (one, other))
    places = F.sequence(F.lit(1), F.greatest(F.size(a), F.size(b)))
    return F.when(one == other, F.array().cast("array<int>")).otherwise(
        F.filter(places, lambda i: ~F.get(a, i - 1).eqNullSafe(F.get(b, i - 1))))


def _range_of(doc_id: Column, bounds: list[int]) -> Column:
    """How many of the ascending ``bounds`` are not above ``doc_id``, by halving; null for null."""
    listed = F.split(F.lit(",".join(map(str, bounds))), ",").cast("array<bigint>")
    steps = F.array(*(F.lit(1 << k) for k in reversed(range(len(bounds).bit_length()))))
    found = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(listed, at + step - 1) <= doc_id, at + step).otherwise(at))
    return F.when(doc_id.isNotNull(), found if bounds else F.lit(0))


def with_following(docs: DataFrame, fingerprint: str = "fingerprint") -> DataFrame:
    """``doc_id``, ``text`` and ``fingerprint`` of each document and, as ``next_*``, of the one with the next smaller id.

    After the smallest id comes the largest. Ids are cut into ranges of about as
    many documents, which tasks sort on their own; each range also gets the first document of the range
    below it. Rows without an id follow each other in the order of their texts.
    """
    buckets = max(1, min(MOST_BUCKETS, docs.agg(F.count("doc_id")).first()[0] // BUCKET_DOCUMENTS))
    quantiles = docs.approxQuantile("doc_id", [i / buckets for i in range(1, buckets)], 0.25 / buckets) if buckets > 1 else []
    bounds = sorted({min(int(q), (1 << 63) - 1) for q in quantiles})
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    placed = texts.withColumn("bucket", _range_of(F.col("doc_id"), bounds))
    upward = Window.orderBy("bucket")
    tops = (placed.where(F.col("doc_id").isNotNull()).groupBy("bucket").agg(F.max("doc_id").alias("doc_id"))
            .select("doc_id", F.coalesce(F.lead("bucket").over(upward), F.min("bucket").over(Window.partitionBy())).alias("bucket")))
    # There are at most MOST_BUCKETS tops, so every task can have them.
    visitors = texts.join(F.broadcast(tops), "doc_id").select("doc_id", "text", "bucket", F.lit(True).alias("visits"))
    everything = placed.withColumn("visits", F.lit(False)).unionByName(visitors).repartition("bucket")
    downward = Window.partitionBy("bucket").orderBy("visits", F.desc("doc_id"), "text")
    return (with_fingerprint(everything, "text", fingerprint)
            .withColumn("next_text", F.lead("text").over(downward))
            .withColumn(f"next_{fingerprint}", F.lead(fingerprint).over(downward))
            .where(~F.col("visits")).drop("visits", "bucket"))
