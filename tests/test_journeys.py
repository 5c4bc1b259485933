"""Credit of pages for conversions, on small histories made up for the test."""

from __future__ import annotations

from contentlens.operators.journeys import DAY_MICROSECONDS as DAY
from contentlens.operators.journeys import content_conversions, reader_steps

SCHEMA = "brand string, user_pseudo_id string, event_name string, path string, event_timestamp bigint"


def credits(spark, rows):
    found = content_conversions(reader_steps(spark.createDataFrame(rows, SCHEMA))).collect()
    return {r["path"]: (r["readers"], r["converted_readers"], r["assisted"], round(r["credit"], 9)) for r in found}


def test_credit_runs_over_days_and_is_shared(spark):
    rows = [
        ("a", "u", "page_view", "/one", 10),
        ("a", "u", "form_submit", None, 10),          # same time counts: /one alone
        ("a", "u", "page_view", "/two", 5 * DAY),
        ("a", "u", "page_view", "/one", 5 * DAY + 1),  # seen before: changes nothing
        ("a", "u", "form_submit", "/x", 9 * DAY),      # shared by /one and /two
        ("a", "u", "form_submit", "/x", 9 * DAY),      # repeated rows count each
        ("a", "u", "page_view", "/late", 9 * DAY + 1),
        ("a", "v", "page_view", "/two", 1),
    ]
    assert credits(spark, rows) == {"/one": (1, 1, 3, 2.0), "/two": (2, 1, 2, 1.0), "/late": (1, 0, 0, 0.0)}


def test_unknown_readers_and_conversions_without_a_page(spark):
    rows = [
        ("a", None, "page_view", "/one", 1), ("a", None, "form_submit", None, 2),
        ("a", "u", "form_submit", None, 1), ("a", "u", "page_view", "/two", 2), ("a", "u", "page_view", None, 0),
        ("b", "u", "form_submit", None, 3),  # another brand's reader
    ]
    assert credits(spark, rows) == {"/two": (1, 0, 0, 0.0)}
    assert credits(spark, []) == {}
