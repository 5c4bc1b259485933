"""v1 market marts: regional traffic, pages, categories, top pages, assistant referrals.

Markets group countries; counts are computed per country first (two-level
distinct counting, see ``metrics.session_metrics``) and then summed into markets, so a user seen in two countries counts twice, as the
marts have always reported. Site-wide search totals are joined on month alone
and repeat on every market row of the month: never sum them across markets.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contentlens import rules
from contentlens.functions import category_by_prefix, market_of_country, round_half_even, strip_host
from contentlens.operators.metrics import (
    greatest_title,
    join_null_safe,
    search_totals,
    session_metrics,
    weighted_position,
)
from contentlens.operators.ranking import rank_by

PAGE_COLUMNS = ("brand", "country", "market", "category", "path", "title", "sessions", "users",
                "clicks", "impressions", "avg_position")


def market_traffic(event_fact: DataFrame, site: DataFrame) -> DataFrame:
    """Sessions, users and conversions per brand, market and month, with site-wide search totals."""
    per_country = session_metrics(event_fact, ["brand", "country", "month"],
                                  conversions=rules.V1_CONVERSION_EVENTS)
    per_market = (per_country.withColumn("market", market_of_country("country"))
                  .groupBy("brand", "market", "month")
                  .agg(*[F.sum(c).alias(c) for c in ("sessions", "users", "conversions")]))
    search = search_totals(site, ["brand", "month"], position_col="sum_top_position")
    out = per_market.join(search, ["brand", "month"], "left")
    return out.select(
        "brand", "market", "month",
        F.col("sessions").cast("bigint"), F.col("users").cast("bigint"),
        F.lit(0).cast("bigint").alias("engaged_sessions"),
        F.col("conversions").cast("bigint"),
        F.coalesce(F.col("impressions"), F.lit(0)).cast("bigint").alias("impressions"),
        F.coalesce(F.col("clicks"), F.lit(0)).cast("bigint").alias("clicks"),
        F.coalesce(round_half_even(weighted_position("position_sum", "impressions"), 2),
                   F.lit(0.0)).alias("avg_position"),
    )


def market_pages(event_fact: DataFrame, search: DataFrame) -> DataFrame:
    """Page-view sessions, users and title per brand, country and path, with worldwide search.

    Search paths keep their query string, so only query-free URLs match a page.
    """
    views = event_fact.where((F.col("event_name") == "page_view") & F.col("page_location").isNotNull()
                             & (strip_host("page_location") != ""))
    page_keys = ["brand", "country", "path"]
    pages = join_null_safe(session_metrics(views, page_keys).select(*page_keys, "sessions", "users"),
                           greatest_title(views, page_keys), page_keys)
    per_url = search_totals(search.withColumn("path", strip_host("url")), ["brand", "path"])
    out = pages.join(per_url, ["brand", "path"], "left")
    return out.select(
        "brand", "country", market_of_country("country").alias("market"),
        category_by_prefix("path").alias("category"), "path", "title",
        F.col("sessions").cast("bigint"), F.col("users").cast("bigint"),
        F.coalesce(F.col("clicks"), F.lit(0)).cast("bigint").alias("clicks"),
        F.coalesce(F.col("impressions"), F.lit(0)).cast("bigint").alias("impressions"),
        F.coalesce(round_half_even(weighted_position("position_sum", "impressions"), 2),
                   F.lit(0.0)).alias("avg_position"),
    )


def market_categories(pages: DataFrame) -> DataFrame:
    """Sessions, users (summed country rows) and distinct paths per brand, market and category."""
    return pages.groupBy("brand", "market", "category").agg(
        F.sum("sessions").cast("bigint").alias("sessions"),
        F.sum("users").cast("bigint").alias("users"),
        F.lit(0).cast("bigint").alias("conversions"),
        F.count_distinct("path").alias("pages"))


def market_top_pages(pages: DataFrame, k: int = rules.MARKET_TOP_PAGES_K) -> DataFrame:
    """Up to ``k`` pages per brand, market and category, each with its best country's row."""
    w = Window.partitionBy("brand", "market", "category").orderBy(
        F.desc("sessions"), F.asc("country"), F.asc("path"))
    top = pages.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    best = Window.partitionBy("brand", "market", "category", "path").orderBy("rank")
    kept = top.withColumn("best", F.row_number().over(best)).where(F.col("best") == 1)
    return kept.select("brand", "market", "category", "path", "country", "title", "sessions", "users",
                       "clicks", "impressions", "avg_position")


def ai_referrals(event_fact: DataFrame, hosts=rules.ASSISTANT_HOSTS) -> DataFrame:
    """Sessions and users per brand, assistant, path and month from exact referrer hosts.

    Each hit stands alone (no session-wide attribution); hosts of one assistant are summed.
    """
    host_map = F.create_map(*[F.lit(x) for pair in hosts for x in pair])
    rows = event_fact.where(F.col("path").isNotNull() & (F.col("path") != "")
                            & F.col("source").isin(*[h for h, _ in hosts]))
    per_host = session_metrics(rows, ["brand", "source", "path", "month"]).select(
        "brand", "source", "path", "month", "sessions", "users")
    labelled = per_host.withColumn("assistant", F.try_element_at(host_map, F.col("source")))
    return (labelled.groupBy("brand", "assistant", "path", "month")
            .agg(F.sum("sessions").cast("bigint").alias("sessions"),
                 F.sum("users").cast("bigint").alias("users"))
            .select("brand", "assistant", "path", "month", "sessions", "users"))


def ai_referral_totals(referrals: DataFrame) -> DataFrame:
    """Assistant referral totals per brand, busiest first."""
    totals = referrals.groupBy("brand", "assistant").agg(
        F.sum("sessions").cast("bigint").alias("sessions"), F.sum("users").cast("bigint").alias("users"))
    w = Window.partitionBy("brand").orderBy(F.desc("sessions"), F.asc("assistant"))
    return totals.select("brand", F.row_number().over(w).alias("rank"), "assistant", "sessions", "users")


def mart_slice(top_pages: DataFrame, market: str = "all", category: str = "Blogs",
               limit: int = 50, max_limit: int = 200) -> DataFrame:
    """A filtered, ordered slice of the top pages mart, first ``limit`` rows per brand.

    A filter value of 'all' (any case) disables that filter; ``limit`` is capped at ``max_limit``.
    """
    limit = max(0, min(int(limit), max_limit))
    rows = top_pages
    if market.lower() != "all":
        rows = rows.where(F.col("market") == market)
    if category.lower() != "all":
        rows = rows.where(F.col("category") == category)
    w = Window.partitionBy("brand").orderBy(F.desc("sessions"), F.asc("brand"), F.asc("market"), F.asc("path"))
    ranked = rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= limit)
    return ranked.select("brand", "rank", "market", "category", "path", "title", "sessions", "users",
                         "clicks", "impressions", "avg_position")


def _of_market(mart: DataFrame, market: str) -> DataFrame:
    """Rows of one market; 'all' in any case keeps every market."""
    return mart if market.lower() == "all" else mart.where(F.col("market") == market)


def traffic_slice(traffic: DataFrame, market: str = "all", first: date | None = None, last: date | None = None) -> DataFrame:
    """Market traffic from month ``first`` to month ``last``, in order; a missing bound does not limit."""
    rows = _of_market(traffic, market)
    if first:
        rows = rows.where(F.col("month") >= F.trunc(F.lit(first), "month"))
    if last:
        rows = rows.where(F.col("month") <= F.lit(last))
    w = Window.partitionBy("brand").orderBy("month", "market")
    return rows.select("brand", F.row_number().over(w).alias("rank"), *[c for c in traffic.columns if c != "brand"])


def category_slice(categories: DataFrame, market: str = "all") -> DataFrame:
    """Content categories of a market, most sessions first."""
    w = Window.partitionBy("brand").orderBy(F.desc("sessions"), "market", "category")
    rows = _of_market(categories, market)
    return rows.select("brand", F.row_number().over(w).alias("rank"), *[c for c in categories.columns if c != "brand"])


def referral_slice(referrals: DataFrame) -> DataFrame:
    """All assistant referrals of a brand, most sessions first."""
    order = [F.desc("sessions"), F.asc("assistant"), F.asc("month"), F.asc("path")]
    bucket = F.struct((-F.col("sessions")).alias("fewer"), "assistant", "month")
    return rank_by(referrals, ["brand"], order, bucket).select("brand", "rank", "assistant", "path", "month", "sessions", "users")


def gap_slice(opportunities: DataFrame, limit: int = 100, max_limit: int = 500) -> DataFrame:
    """The ``limit`` search queries with the greatest opportunity per brand."""
    w = Window.partitionBy("brand").orderBy(F.desc("opportunity"), "query")
    columns = [c for c in opportunities.columns if c not in ("brand", "rank")]
    top = opportunities.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= min(limit, max_limit))
    return top.select("brand", "rank", *columns)
