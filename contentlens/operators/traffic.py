"""Regional traffic and search reports by day and by month (v2 dashboard).

Both sides are aggregated before they meet: hits to (brand, region, day) and
search rows to the same key. The joins then run on a few rows per brand and
day, and Catalyst/AQE broadcast whichever side is small at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contentlens import rules
from contentlens.functions import round_half_even
from contentlens.operators.metrics import (
    add_all_scope,
    search_totals,
    session_metrics,
    weighted_position,
    with_regions,
    zero_fill,
)

TRAFFIC_COUNTS = ("sessions", "users", "views", "engaged", "conversions", "impressions", "clicks")


def _rounded_position(position_sum: str, impressions: str) -> F.Column:
    return F.coalesce(round_half_even(weighted_position(position_sum, impressions), 1), F.lit(0.0))


def traffic_days(hits: DataFrame, search: DataFrame) -> DataFrame:
    """Per brand, dates seen in hits or in site search rows (a union, not a calendar).

    Both inputs are the per-(brand, region, date) aggregates the daily report
    already builds, so the dates come from their shuffles instead of new scans.
    """
    return hits.select("brand", "date").union(search.select("brand", "date")).distinct()


def daily_traffic(event_fact: DataFrame, site: DataFrame) -> DataFrame:
    """Sessions, users, views, engagement, conversions and site search per brand, scope and day.

    ``site`` is the site-level search fact from the window floor. Regions are
    zero-filled over the day axis; ``All`` sums the four region rows (so a user
    seen in two regions counts twice) and carries position 0.
    """
    hits = session_metrics(event_fact, ["brand", "region", "event_date"]).withColumnRenamed("event_date", "date")
    search = search_totals(site.withColumnRenamed("data_date", "date"), ["brand", "region", "date"],
                           position_col="sum_top_position")
    days = traffic_days(hits, search)
    regional = (with_regions(days)
                .join(hits, ["brand", "region", "date"], "left")
                .join(search, ["brand", "region", "date"], "left"))
    regional = zero_fill(regional, TRAFFIC_COUNTS + ("position_sum",))
    regional = regional.select(
        "brand", "region", "date", *[F.col(c).cast("bigint").alias(c) for c in TRAFFIC_COUNTS],
        _rounded_position("position_sum", "impressions").alias("position"),
    )
    out = add_all_scope(regional, ["brand", "date"], TRAFFIC_COUNTS,
                        constants={"position": F.lit(0.0)})
    return out.select("brand", "scope", "date", "sessions", "users", "views", "engaged",
                      "conversions", "impressions", "clicks", "position")


def monthly_traffic(event_fact: DataFrame, site: DataFrame, axis: DataFrame) -> DataFrame:
    """The daily measures per brand, region and axis month, distinct over the whole month.

    Months with only search data are not on the axis and so are absent.
    """
    hits = session_metrics(event_fact, ["brand", "region", "month"])
    search = search_totals(site, ["brand", "region", "month"], position_col="sum_top_position")
    out = (with_regions(axis)
           .join(hits, ["brand", "region", "month"], "left")
           .join(search, ["brand", "region", "month"], "left"))
    out = zero_fill(out, TRAFFIC_COUNTS + ("position_sum",))
    return out.select(
        "brand", "region", "month", *[F.col(c).cast("bigint").alias(c) for c in TRAFFIC_COUNTS],
        F.col("position_sum").cast("bigint").alias("position_sum"),
        _rounded_position("position_sum", "impressions").alias("position"),
    )


def monthly_overview(monthly: DataFrame, ai_region_monthly: DataFrame) -> DataFrame:
    """Brand-wide monthly sums of the region rows plus AI sessions (0 when none)."""
    totals = monthly.groupBy("brand", "month").agg(
        *[F.sum(c).alias(c) for c in ("sessions", "views", "clicks", "impressions", "conversions")])
    ai = ai_region_monthly.groupBy("brand", "month").agg(F.sum("sessions").alias("ai_sessions"))
    out = totals.join(ai, ["brand", "month"], "left")
    return out.select("brand", "month", "sessions", "views", "clicks", "impressions", "conversions",
                      F.coalesce(F.col("ai_sessions"), F.lit(0)).cast("bigint").alias("ai_sessions"))


def views_by_region(monthly: DataFrame) -> DataFrame:
    """Monthly page views with one column per region."""
    pivoted = monthly.groupBy("brand", "month").pivot("region", list(rules.REGIONS)).agg(F.sum("views"))
    return pivoted.select(
        "brand", "month",
        *[F.coalesce(F.col(r), F.lit(0)).cast("bigint").alias("views_" + r.lower()) for r in rules.REGIONS],
    )
