"""Daily traffic in a form that adds up: exact bitmaps of sessions and users.

Distinct counts of days cannot be added, but their bitmaps can: every session
and user has a number, and a day's bitmap has a bit for each one seen. The
union of any days' bitmaps has exactly the sessions of those days. A bitmap is
cut into buckets of 32,768 numbers, and since numbers are given as sessions
appear, a day touches few buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contentlens import rules
from contentlens.operators.ranking import rank_by

SESSION, ENGAGED, USER, HITS = "session", "engaged", "user", "hits"
MEASURES = ("sessions", "users", "views", "engaged", "conversions")


def new_numbers(events: DataFrame, known: DataFrame | None) -> DataFrame:
    """``brand``, ``kind``, ``name`` and ``number`` of the sessions and users in ``events`` that are not ``known`` yet.

    Numbers start at 1 per brand and kind and go on after the known ones.
    """
    names = F.explode(F.array(F.struct(F.lit(SESSION).alias("kind"), F.col("session").alias("name")),
                              F.struct(F.lit(USER).alias("kind"), F.col("user_pseudo_id").alias("name"))))
    seen = (events.select("brand", "session", "user_pseudo_id").distinct().select("brand", names.alias("n"))
            .select("brand", "n.kind", "n.name").where(F.col("name").isNotNull()).distinct())
    if known is not None:
        seen = seen.join(known, ["brand", "kind", "name"], "left_anti")
    part = F.pmod(F.xxhash64("name"), F.lit(1024))
    numbered = rank_by(seen, ["brand", "kind"], [part, F.col("name")], part, "number", "bigint")
    if known is not None:
        last = known.groupBy("brand", "kind").agg(F.max("number").alias("last"))
        numbered = (numbered.join(last, ["brand", "kind"], "left")
                    .withColumn("number", F.col("number") + F.coalesce("last", F.lit(0))).drop("last"))
    return numbered.select("brand", "kind", "name", "number")


def daily_bitmaps(events: DataFrame, numbers: DataFrame, conversions: Sequence[str] = rules.V2_CONVERSION_EVENTS) -> DataFrame:
    """Per brand, region and day: a row of sums (``kind`` hits) and one per bitmap and bucket of its numbers."""
    keys = ["brand", "region", "event_date"]
    per_session = events.groupBy(*keys, "user_pseudo_id", "session").agg(
        F.count_if(F.col("event_name") == "page_view").alias("views"),
        F.count_if(F.col("event_name").isin(*conversions)).alias("conversions"),
        F.bool_or(F.coalesce("engaged", F.lit(False))).alias("engaged"))
    sums = (per_session.groupBy(*keys).agg(F.sum("views").alias("views"), F.sum("conversions").alias("conversions"))
            .select(*keys, F.lit(HITS).alias("kind"), F.lit(0).cast("bigint").alias("bucket"), F.lit(None).cast("binary").alias("bits"),
                    "views", "conversions"))
    # A session is counted under its own name and, if engaged, once more.
    names = F.explode(F.array(F.struct(F.lit(SESSION).alias("kind"), F.lit(SESSION).alias("of"), F.col("session").alias("name")),
                              F.struct(F.lit(ENGAGED).alias("kind"), F.lit(SESSION).alias("of"), F.when(F.col("engaged"), F.col("session")).alias("name")),
                              F.struct(F.lit(USER).alias("kind"), F.lit(USER).alias("of"), F.col("user_pseudo_id").alias("name"))))
    marked = (per_session.select(*keys, names.alias("n")).select(*keys, "n.*").where(F.col("name").isNotNull()).distinct()
              .join(numbers.withColumnRenamed("kind", "of"), ["brand", "of", "name"]))
    bitmaps = (marked.groupBy(*keys, "kind", F.bitmap_bucket_number("number").alias("bucket"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits")))
    nothing = F.lit(0).cast("bigint")
    return sums.unionByName(bitmaps.select(*keys, "kind", "bucket", "bits", nothing.alias("views"), nothing.alias("conversions")))


def rolled_up(bitmaps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Exact sessions, users, views, engaged sessions and conversions per ``keys`` from the rows of any days."""
    def counted(kind: str):
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.bitmap_count("bits"))), F.lit(0))

    merged = bitmaps.groupBy(*keys, "kind", "bucket").agg(
        F.bitmap_or_agg(F.coalesce("bits", F.lit(b""))).alias("bits"), F.sum("views").alias("views"), F.sum("conversions").alias("conversions"))
    return merged.groupBy(*keys).agg(counted(SESSION).alias("sessions"), counted(USER).alias("users"), F.sum("views").alias("views"),
                                     counted(ENGAGED).alias("engaged"), F.sum("conversions").alias("conversions"))
