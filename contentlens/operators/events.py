"""Typed facts built from the raw exports.

``flatten_events`` turns nested analytics hits into one flat row per hit;
``search_fact`` adds path, month and region to URL-level search rows. Every
report downstream reads these two facts, never the raw nested data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contentlens.functions import (
    assistant_of_source,
    category_by_pattern,
    event_param,
    month_start,
    region_of_country_code,
    region_of_country_name,
    url_path,
)

EVENT_FACT_COLUMNS = (
    "brand", "event_date", "month", "user_pseudo_id", "event_name", "session", "engaged",
    "source", "medium", "country", "page_location", "page_title", "path", "region",
    "category", "assistant",
)


def flatten_events(web_events: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One typed row per analytics hit (repeats kept), with the raw columns in ``keep`` after the others.

    * ``session`` is ``user_pseudo_id + '_' + ga_session_id``, null if either is null;
    * ``engaged`` is the string parameter ``session_engaged`` equal to ``'1'``;
    * ``source`` is the lower-cased first non-null of parameter ``source``,
      ``manual_source`` and ``''``;
    * ``path`` drops scheme, host, query and fragment; ``region``, ``category``
      and ``assistant`` follow the v2 rules.
    """
    params = F.col("event_params")
    day = F.to_date(F.col("event_date"), "yyyyMMdd")
    session_id = event_param(params, "ga_session_id")["int_value"]
    base = web_events.select(
        F.col("brand"),
        day.alias("event_date"),
        F.col("user_pseudo_id"),
        F.col("event_name"),
        F.concat(F.col("user_pseudo_id"), F.lit("_"), session_id.cast("string")).alias("session"),
        (event_param(params, "session_engaged")["string_value"] == F.lit("1")).alias("engaged"),
        F.lower(F.coalesce(event_param(params, "source")["string_value"],
                           F.col("collected_traffic_source.manual_source"),
                           F.lit(""))).alias("source"),
        F.col("collected_traffic_source.manual_medium").alias("medium"),
        F.col("geo.country").alias("country"),
        event_param(params, "page_location")["string_value"].alias("page_location"),
        event_param(params, "page_title")["string_value"].alias("page_title"),
        *keep,
    )
    return base.select(
        "brand", "event_date", month_start("event_date").alias("month"), "user_pseudo_id",
        "event_name", "session", "engaged", "source", "medium", "country", "page_location",
        "page_title",
        url_path("page_location").alias("path"),
        region_of_country_name("country").alias("region"),
        category_by_pattern(url_path("page_location")).alias("category"),
        assistant_of_source("source").alias("assistant"),
        *keep,
    )


def search_fact(search_urls: DataFrame) -> DataFrame:
    """URL-level search rows with path, month and v2 region (duplicates kept)."""
    return search_urls.select(
        "brand", "data_date",
        month_start("data_date").alias("month"),
        "url",
        url_path("url").alias("path"),
        "query", "country",
        region_of_country_code("country").alias("region"),
        "impressions", "clicks", "sum_position",
    )


def page_search(search: DataFrame) -> DataFrame:
    """Search rows summed per page, region and month, for reports that need neither the day nor the query."""
    return search.groupBy("brand", "region", "path", "month").agg(
        *[F.sum(c).alias(c) for c in ("impressions", "clicks", "sum_position")])


def site_fact(search_site: DataFrame) -> DataFrame:
    """Site-level search rows with month and v2 region."""
    return search_site.select(
        "brand", "data_date", month_start("data_date").alias("month"), "country",
        region_of_country_code("country").alias("region"),
        "impressions", "clicks", "sum_top_position",
    )


def month_axis(event_fact: DataFrame) -> DataFrame:
    """Months that have at least one hit, per brand: the axis monthly sections fill."""
    return event_fact.select("brand", "month").distinct()
