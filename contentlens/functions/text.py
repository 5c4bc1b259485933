"""Text helpers: mail dates, visible page text, JSON spans.

Mail dates and markup stripping are regular expressions evaluated in the JVM.
Only strict JSON validation runs in Python, as an Arrow-batched pandas UDF
over the already reduced text.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BooleanType

from contentlens.functions.columns import WHITESPACE_CLASS, col, collapse_whitespace
from contentlens.functions.references import unescape_html

# North American zone names a mail Date header may carry, with their UTC offsets.
MAIL_ZONE_OFFSETS = (
    ("UT", "+0000"), ("UTC", "+0000"), ("GMT", "+0000"), ("Z", "+0000"),
    ("EST", "-0500"), ("EDT", "-0400"), ("CST", "-0600"), ("CDT", "-0500"),
    ("MST", "-0700"), ("MDT", "-0600"), ("PST", "-0800"), ("PDT", "-0700"),
)


def parse_mail_date(header: str | Column) -> Column:
    """Timestamp of an RFC 2822 Date header, or null when it cannot be read.

    The weekday is optional, a trailing comment such as ``(UTC)`` is ignored,
    and named zones become numeric offsets before parsing.
    """
    v = F.regexp_replace(col(header), r"\([^)]*\)", " ")
    v = F.regexp_replace(v, r"^\s*[A-Za-z]{3}\s*,\s*", "")
    v = F.trim(F.regexp_replace(v, r"\s+", " "))
    for name, offset in MAIL_ZONE_OFFSETS:
        v = F.regexp_replace(v, r"(?i) " + name + "$", " " + offset)
    with_seconds = F.try_to_timestamp(v, F.lit("d MMM yyyy HH:mm:ss Z"))
    without_seconds = F.try_to_timestamp(v, F.lit("d MMM yyyy HH:mm Z"))
    return F.coalesce(with_seconds, without_seconds)


def _python_helper():
    """A per-row helper defined locally so it is shipped to executors by value,
    without requiring this package to be installed there."""

    def json_object(texts: pd.Series) -> pd.Series:
        def check(text):
            if not isinstance(text, str):
                return None
            try:
                return isinstance(json.loads(text), dict)
            except ValueError:
                return False
        return texts.map(check)

    return json_object

# True when the whole text is one valid JSON object.
is_json_object = pandas_udf(_python_helper(), BooleanType())


def strip_markup(html_col: str | Column) -> Column:
    """Blank out hidden elements, comments and tags, in that order."""
    t = F.regexp_replace(col(html_col), r"(?is)<(script|style|noscript|svg|head)[^>]*>.*?</\1>", " ")
    t = F.regexp_replace(t, r"(?is)<!--.*?-->", " ")
    return F.regexp_replace(t, r"(?s)<[^>]+>", " ")


def visible_text(html_col: str | Column, status: str | Column, max_chars: int) -> Column:
    """Visible text of a fetched page, cut to ``max_chars``; '' unless status 200 with a body."""
    decoded = unescape_html(strip_markup(html_col))
    text = F.trim(collapse_whitespace(decoded))
    ok = (col(status) == 200) & col(html_col).isNotNull() & (col(html_col) != "")
    return F.when(ok, F.substring(text, 1, max_chars)).otherwise(F.lit(""))


def word_terms(text: str | Column) -> Column:
    """Lower-cased maximal runs of Unicode letters and digits."""
    return F.regexp_extract_all(F.lower(col(text)), F.lit(r"[\p{L}\p{N}]+"), 0)


__all__ = [
    "WHITESPACE_CLASS",
    "parse_mail_date",
    "unescape_html",
    "is_json_object",
    "strip_markup",
    "visible_text",
    "word_terms",
]
