"""Removal of lines that an earlier document holds already.

Hashes of the lines are range-partitioned and sorted by document, so the first
document with a line streams by before all others. The result per document is
a sparse bitmap of the lines to keep; texts are not moved to find it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contentlens.session import stored

BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_CHARACTERS = 10
SPREAD = 64  # groups of documents among which a frequent line is divided at first


def _lines(text="text"):
    return F.split(F.coalesce(text, F.lit("")), "\n")


def lower_ascii(text):
    """``text`` with A-Z as a-z; other letters stay."""
    # lower() agrees with A-Z alone on ASCII text and is several times faster there.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def line_bitmaps(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_dropped`` and ``keep`` for each text of ``docs`` that loses lines.

    Lines are compared without white space at their ends and with A-Z as a-z.
    One of at least ten characters stays only in the smallest ``doc_id`` that has
    it, there as often as it occurs. ``keep`` maps ``line number div 64`` to 64 bits,
    1 for a line that stays; where it has no entry, all 64 lines stay.

    Rows that repeat an id count as one document. Rows without an id neither
    lose lines nor take them from others. Null and empty texts lose nothing.
    """
    key = F.trim("line", F.lit(BLANKS))
    lines = (docs.where(F.col("doc_id").isNotNull())
             .select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(_lines()).alias("place", "line"))
             .select("doc_id", "text_hash", "place", key.alias("line")).where(F.length("line") >= LEAST_CHARACTERS)
             .withColumn("line", lower_ascii(F.col("line")))
             .select("doc_id", "text_hash", "place", F.xxhash64("line").alias("one"), F.xxhash64(F.lit(1), "line").alias("two"),
                     F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)).alias("spread")))
    # Within each group of documents all but the first with a line lose it; then the groups' first ones are compared.
    near = Window.partitionBy("one", "two", "spread").orderBy("doc_id", "place")
    sorted_once = (stored(lines, "line-hashes").repartitionByRange("one", "two", "spread")
                   .withColumn("late", F.col("doc_id") > F.first("doc_id").over(near))
                   .withColumn("spread", F.when(F.col("late"), F.col("spread")).otherwise(F.lit(-1))))
    dropped = sorted_once.withColumn("late", F.col("late") | (F.col("doc_id") > F.first("doc_id").over(near))).where("late")
    bits = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("place") % 64).cast("int"))
    words = (dropped.groupBy("doc_id", "text_hash", F.floor(F.col("place") / 64).cast("int").alias("word"))
             .agg(F.bit_or(bits).alias("lost")))
    return (words.groupBy("doc_id", "text_hash")
            .agg(F.sum(F.bit_count("lost")).alias("n_dropped"),
                 F.map_from_entries(F.collect_list(F.struct("word", F.bitwise_not("lost")))).alias("keep")))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that :func:`line_bitmaps` drops, plus ``n_lines`` (before) and ``n_dropped``.

    The other lines stay as they are, joined by line breaks; a null text becomes empty.
    """
    def kept(line, place):
        bits = F.try_element_at("keep", F.floor(place / 64).cast("int"))
        return F.coalesce(F.getbit(bits, (place % 64).cast("int")) == 1, F.lit(True))

    # Columns are numbered for the join, so no name of theirs can clash.
    own = {name: f"own_{i}" for i, name in enumerate(docs.columns)}
    before = own["text"]
    joined = docs.toDF(*own.values()).join(
        line_bitmaps(docs), (F.col(own["doc_id"]) == F.col("doc_id")) & (F.xxhash64(before) == F.col("text_hash")), "left")
    text = F.when(F.col("keep").isNull(), F.coalesce(before, F.lit(""))).otherwise(F.array_join(F.filter(_lines(before), kept), "\n"))
    added = {"n_lines": F.size(_lines(before)).cast("long"), "n_dropped": F.coalesce("n_dropped", F.lit(0)).cast("long")}
    return joined.select(*((text if name == "text" else F.col(column)).alias(name) for name, column in own.items() if name not in added),
                         *(value.alias(name) for name, value in added.items()))
