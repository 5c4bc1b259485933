"""Content reports: categories and pages by region and month (v2 dashboard)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contentlens import rules
from contentlens.functions import category_by_pattern
from contentlens.operators.metrics import search_totals, session_metrics, zero_fill

CONTENT_MEASURES = ("views", "sessions", "engaged", "impressions", "clicks", "position_sum")
PAGE_KEYS = ["brand", "region", "category", "path"]


def axis_search(search: DataFrame, axis: DataFrame) -> DataFrame:
    """Search fact rows whose month is on the brand's month axis."""
    return search.join(axis, ["brand", "month"], "left_semi")


def category_monthly(event_fact: DataFrame, search: DataFrame, axis: DataFrame) -> DataFrame:
    """Views, sessions, engagement and search per brand, region, category and axis month.

    A (region, category) present on either side gets a row for every axis month.
    """
    keys = ["brand", "region", "category", "month"]
    hits = session_metrics(event_fact, keys, with_users=False).select(*keys, "views", "sessions", "engaged")
    searched = axis_search(search, axis).withColumn("category", category_by_pattern("path"))
    totals = search_totals(searched, keys)
    groups = (hits.select("brand", "region", "category")
              .union(totals.select("brand", "region", "category")).distinct())
    out = (groups.join(axis, "brand")
           .join(hits, keys, "left")
           .join(totals, keys, "left"))
    out = zero_fill(out, CONTENT_MEASURES)
    return out.select(*keys, *[F.col(c).cast("bigint").alias(c) for c in CONTENT_MEASURES])


def page_hits(event_fact: DataFrame) -> DataFrame:
    """Hits on a page other than the home page."""
    return event_fact.where(F.col("path").isNotNull() & ~F.col("path").isin("", "/"))


def most_viewed_pages(event_fact: DataFrame, k: int = rules.TOP_PAGES_K) -> DataFrame:
    """The ``k`` most viewed pages per brand, region and category.

    Views are plain counts, so this needs none of the distinct sessions of
    :func:`page_monthly`, which can then be built for these pages alone.
    """
    totals = page_hits(event_fact).groupBy(*PAGE_KEYS).agg(
        F.count_if(F.col("event_name") == "page_view").alias("total_views"))
    w = Window.partitionBy("brand", "region", "category").orderBy(F.desc("total_views"), F.asc("path"))
    return totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(*PAGE_KEYS)


def page_monthly(event_fact: DataFrame, search: DataFrame, axis: DataFrame) -> DataFrame:
    """Monthly measures of every page with hits (path not null, '' or '/'), per region.

    Search figures attach on (brand, region, path, month) even in months when
    the page had no hits; search paths without hits do not appear.
    """
    hits = page_hits(event_fact)
    monthly_hits = session_metrics(hits, PAGE_KEYS + ["month"], with_users=False)
    # The distinct titles give both the list of pages and each one's greatest title (null if none).
    titles = hits.select(*PAGE_KEYS, F.nullif(F.col("page_title"), F.lit("")).alias("title")).distinct()
    pages = titles.groupBy(*PAGE_KEYS).agg(F.max("title").alias("title"))
    totals = search_totals(axis_search(search, axis), ["brand", "region", "path", "month"])
    out = (pages.join(axis, "brand")
           .join(monthly_hits, PAGE_KEYS + ["month"], "left")
           .join(totals, ["brand", "region", "path", "month"], "left"))
    out = zero_fill(out, CONTENT_MEASURES)
    return out.select(*PAGE_KEYS, "month", "title",
                      *[F.col(c).cast("bigint").alias(c) for c in CONTENT_MEASURES])


def top_pages(pages_monthly: DataFrame, k: int = rules.TOP_PAGES_K) -> DataFrame:
    """The ``k`` most viewed pages per brand, region and category, with all their monthly rows.

    Ranking runs on one total per page; ``row_number() <= k`` is planned as a
    group limit applied before the shuffle. The kept set holds at most ``k``
    pages per (brand, region, category), a bounded size, so it is broadcast
    back onto the monthly rows.
    """
    group = ["brand", "region", "category"]
    totals = pages_monthly.groupBy(*group, "path").agg(F.sum("views").alias("total_views"))
    w = Window.partitionBy(*group).orderBy(F.desc("total_views"), F.asc("path"))
    kept = (totals.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select(*group, "path", "rank"))
    out = pages_monthly.join(F.broadcast(kept), group + ["path"])
    return out.select("brand", "region", "category", F.col("rank").cast("int"), "path", "month", "title",
                      "views", "sessions", "engaged", "impressions", "clicks", "position_sum")
