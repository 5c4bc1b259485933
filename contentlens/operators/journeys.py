"""What readers did before they converted: the share of each page in the conversions.

A reader's history is reduced to the first view of each page and the
conversions at each moment. Running totals over it are taken within a day and
then over the days, so a client with a large share of all hits is spread over
as many tasks as it has days, and no page is ever paired with a conversion.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contentlens import rules
from contentlens.functions import category_by_pattern

DAY_MICROSECONDS = 86_400_000_000


def reader_steps(hits: DataFrame, conversions: Sequence[str] = rules.V2_CONVERSION_EVENTS) -> DataFrame:
    """Per known reader: one row for the first view of each page, one for the conversions at each time.

    ``hits`` is the event fact with ``event_timestamp``. ``path`` is null on rows of conversions.
    """
    known = hits.where(F.col("user_pseudo_id").isNotNull())
    views = (known.where((F.col("event_name") == "page_view") & F.col("path").isNotNull())
             .groupBy("brand", "user_pseudo_id", "path").agg(F.min("event_timestamp").alias("at"))
             .withColumn("conversions", F.lit(0).cast("bigint")))
    converted = (known.where(F.col("event_name").isin(*conversions))
                 .groupBy("brand", "user_pseudo_id", F.col("event_timestamp").alias("at"))
                 .agg(F.count(F.lit(1)).alias("conversions"))
                 .withColumn("path", F.lit(None).cast("string")))
    return views.unionByName(converted).withColumn("day", F.floor(F.col("at") / F.lit(DAY_MICROSECONDS)))


def content_conversions(steps: DataFrame) -> DataFrame:
    """Per page: readers, those who converted afterwards, conversions it assisted and its share of the credit.

    A page assists a conversion if the same reader saw it at that time or
    before. Each conversion is worth 1, shared equally among its pages.
    """
    reader = ["brand", "user_pseudo_id"]
    so_far = Window.partitionBy(*reader, "day").orderBy("at")  # includes everything at the same time
    from_now = Window.partitionBy(*reader, "day").orderBy(F.desc("at"))
    earlier_days = Window.partitionBy(*reader).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    later_days = Window.partitionBy(*reader).orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)

    seen_before = (steps.groupBy(*reader, "day").agg(F.count("path").alias("new_pages"))
                   .select(*reader, "day", F.coalesce(F.sum("new_pages").over(earlier_days), F.lit(0)).alias("earlier_pages")))
    pages = F.count("path").over(so_far)
    credited = (steps.withColumn("pages", pages).join(seen_before, [*reader, "day"])
                .withColumn("credit", F.coalesce(F.try_divide(F.col("conversions").cast("double"),
                                                              (F.col("pages") + F.col("earlier_pages")).cast("double")), F.lit(0.0)))
                .select(*reader, "day", "at", "path", "conversions", "credit"))

    sums = ("conversions", "credit")
    afterwards = (credited.groupBy(*reader, "day").agg(*[F.sum(c).alias(c) for c in sums])
                  .select(*reader, "day", *[F.coalesce(F.sum(c).over(later_days), F.lit(0)).alias(f"later_{c}") for c in sums]))
    per_reader = (credited.select(*reader, "day", "path", *[F.sum(c).over(from_now).alias(c) for c in sums])
                  .where(F.col("path").isNotNull())
                  .join(afterwards, [*reader, "day"])
                  .select("brand", "path", *[(F.col(c) + F.col(f"later_{c}")).alias(c) for c in sums]))
    return (per_reader.groupBy("brand", "path")
            .agg(F.count(F.lit(1)).alias("readers"), F.count_if(F.col("conversions") > 0).alias("converted_readers"),
                 F.sum("conversions").alias("assisted"), F.sum("credit").alias("credit"))
            .select("brand", "path", category_by_pattern("path").alias("category"),
                    "readers", "converted_readers", "assisted", "credit"))
