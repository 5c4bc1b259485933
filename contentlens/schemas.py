"""Explicit schemas of the raw exports.

Reading with a declared schema keeps nested struct pruning and predicate
pushdown predictable and makes a drifting export fail loudly instead of
silently changing types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    DateType,
)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


EVENT_PARAM_VALUE = _s(
    ("string_value", StringType()),
    ("int_value", LongType()),
    ("double_value", DoubleType()),
)

WEB_EVENTS = _s(
    ("brand", StringType()),
    ("event_date", StringType()),
    ("event_timestamp", LongType()),
    ("event_name", StringType()),
    ("user_pseudo_id", StringType()),
    ("geo", _s(("country", StringType()))),
    ("collected_traffic_source", _s(("manual_source", StringType()), ("manual_medium", StringType()))),
    ("event_params", ArrayType(_s(("key", StringType()), ("value", EVENT_PARAM_VALUE)))),
)

SEARCH_URLS = _s(
    ("brand", StringType()),
    ("data_date", DateType()),
    ("site_url", StringType()),
    ("url", StringType()),
    ("query", StringType()),
    ("is_anonymized_query", BooleanType()),
    ("country", StringType()),
    ("search_type", StringType()),
    ("device", StringType()),
    ("impressions", LongType()),
    ("clicks", LongType()),
    ("sum_position", LongType()),
)

SEARCH_SITE = _s(
    ("brand", StringType()),
    ("data_date", DateType()),
    ("site_url", StringType()),
    ("country", StringType()),
    ("search_type", StringType()),
    ("device", StringType()),
    ("impressions", LongType()),
    ("clicks", LongType()),
    ("sum_top_position", LongType()),
)

MAIL_HEADER = _s(("name", StringType()), ("value", StringType()))

FORM_MESSAGES = _s(
    ("brand", StringType()),
    ("id", StringType()),
    ("threadId", StringType()),
    ("internalDate", StringType()),
    ("payload", _s(("headers", ArrayType(MAIL_HEADER)))),
)

TRACKER_EXPORT = _s(
    ("brand", StringType()),
    ("sheet_id", StringType()),
    ("tab_title", StringType()),
    ("values", ArrayType(ArrayType(StringType()))),
)

KEYWORD_REQUESTS = _s(
    ("request_id", StringType()),
    ("brand", StringType()),
    ("keyword", StringType()),
    ("target_url", StringType()),
    ("created_at", TimestampType()),
)

CRAWLED_PAGES = _s(
    ("url", StringType()),
    ("status_code", IntegerType()),
    ("fetched_at", TimestampType()),
    ("html", StringType()),
)

SEO_RESPONSES = _s(
    ("endpoint", StringType()),
    ("request_key", StringType()),
    ("fetched_at", TimestampType()),
    ("body", StringType()),
)

GAP_REVIEWS = _s(
    ("request_id", StringType()),
    ("created_at", TimestampType()),
    ("text", StringType()),
)

# The JSON object a gap review answer is meant to hold.
GAP_REVIEW_BODY = _s(
    ("summary", StringType()),
    ("missing_topics", ArrayType(StringType())),
    ("missing_entities", ArrayType(StringType())),
    ("missing_faqs", ArrayType(StringType())),
    ("structure_recommendations", ArrayType(StringType())),
    ("priority_actions", ArrayType(StringType())),
)

LOAD_LOG = _s(
    ("feed", StringType()),
    ("ts", TimestampType()),
    ("status", StringType()),
    ("rows_written", IntegerType()),
    ("message", StringType()),
)

BRANDS = _s(
    ("brand", StringType()),
    ("label", StringType()),
    ("domain", StringType()),
    ("events_path", StringType()),
    ("search_path", StringType()),
    ("inbound", BooleanType()),
)

SCENARIOS = _s(
    ("scenario", StringType()),
    ("target_pct", DoubleType()),
    ("fixes_per_month", IntegerType()),
    ("capture_pct", DoubleType()),
    ("articles_per_month", IntegerType()),
)

TABLE_SCHEMAS = {
    "web_events": WEB_EVENTS,
    "search_urls": SEARCH_URLS,
    "search_site": SEARCH_SITE,
    "form_messages": FORM_MESSAGES,
    "tracker_export": TRACKER_EXPORT,
    "tracker_archive": TRACKER_EXPORT,
    "keyword_requests": KEYWORD_REQUESTS,
    "crawled_pages": CRAWLED_PAGES,
    "seo_responses": SEO_RESPONSES,
    "gap_reviews": GAP_REVIEWS,
    "load_log": LOAD_LOG,
    "brands": BRANDS,
    "scenarios": SCENARIOS,
}
