"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from contentlens import rules

# White space as Python's str.isspace() defines it: ASCII space and controls,
# the information separators, NEL, no-break space and the Unicode space block.
WHITESPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_param(params: str | Column, key: str) -> Column:
    """Value struct of the first event parameter named ``key``, in array order.

    ``array_position`` over the extracted key array finds the first match
    (0 when there is none, so ``get`` at -1 yields null); unlike a lambda
    ``filter`` it stays inside whole-stage code generation.
    """
    p = col(params)
    return F.get(p, F.array_position(p["key"], F.lit(key)) - F.lit(1))["value"]


def strip_host(url: str | Column) -> Column:
    """The URL without its ``http(s)://host`` part; query and fragment kept."""
    return F.regexp_replace(col(url), r"^https?://[^/]+", "")


def url_path(url: str | Column) -> Column:
    """The URL without scheme, host, query and fragment. Case and trailing slash are kept."""
    return F.regexp_replace(strip_host(url), r"[?#].*$", "")


def _first_match(branches: Sequence[tuple[Column, str]], default: Column | str | None) -> Column:
    expr = None
    for cond, label in branches:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    fallback = default if isinstance(default, Column) else F.lit(default)
    return expr.otherwise(fallback) if expr is not None else fallback


def region_of_country_name(country: str | Column) -> Column:
    """v2 region from an English country name; exact match, anything else is RoW."""
    c = col(country)
    return _first_match([(c.isin(*names), region) for region, names in rules.REGION_BY_COUNTRY_NAME],
                        rules.OTHER_REGION)


def region_of_country_code(code: str | Column) -> Column:
    """v2 region from a lower-case ISO alpha-3 code; anything else is RoW."""
    c = col(code)
    return _first_match([(c.isin(*codes), region) for region, codes in rules.REGION_BY_COUNTRY_CODE],
                        rules.OTHER_REGION)


def market_of_country(country: str | Column) -> Column:
    """v1 market from the trimmed country name; null or unknown is Other."""
    mapping = F.create_map(*[F.lit(x) for pair in rules.MARKET_BY_COUNTRY for x in pair])
    trimmed = F.regexp_replace(col(country), "^" + WHITESPACE_CLASS + "+|" + WHITESPACE_CLASS + "+$", "")
    return F.coalesce(F.try_element_at(mapping, trimmed), F.lit(rules.OTHER_MARKET))


def category_by_pattern(path: str | Column, patterns=rules.CATEGORY_PATTERNS) -> Column:
    """v2 content category of a normalized path, first matching pattern wins."""
    p = col(path)
    branches = [((p == "") | (p == "/"), rules.HOME_CATEGORY)]
    branches += [(p.rlike(rx), label) for label, rx in patterns]
    return _first_match(branches, rules.OTHER_CONTENT_CATEGORY)


def category_by_prefix(path: str | Column, prefixes=rules.CATEGORY_PREFIXES) -> Column:
    """v1 content category: lower-cased, cut at '?', trailing slashes dropped, whole leading segment."""
    raw = col(path)
    p = F.regexp_replace(F.substring_index(F.lower(raw), "?", 1), "/+$", "")
    branches = [((p == prefix) | p.startswith(prefix + "/"), label) for prefix, label in prefixes]
    body = _first_match(branches, rules.V1_OTHER_CATEGORY)
    return (F.when(raw.isNull() | (raw == ""), F.lit(rules.V1_OTHER_CATEGORY))
            .when(p == "", F.lit(rules.V1_HOME_CATEGORY))
            .otherwise(body))


def contains_any(text: Column, needles: Iterable[str]) -> Column:
    cond = None
    for n in needles:
        c = text.contains(n)
        cond = c if cond is None else (cond | c)
    return cond


def assistant_of_source(source: str | Column, patterns=rules.ASSISTANT_PATTERNS) -> Column:
    """First assistant whose marker occurs in the lower-cased source, else null."""
    s = col(source)
    return _first_match([(contains_any(s, needles), label) for label, needles in patterns], None)


def asset_type(description: str | Column, keywords=rules.ASSET_TYPE_KEYWORDS) -> Column:
    """Lead asset type from keywords in the lower-cased description; none is Other."""
    d = F.lower(col(description))
    return _first_match([(contains_any(d, words), label) for label, words in keywords],
                        rules.OTHER_ASSET_TYPE)


def round_half_even(x: str | Column, digits: int = 0) -> Column:
    """Round a double half to even at ``digits`` decimals: ``bround(x * 10^digits) / 10^digits``.

    The scaled value is rounded as a double, so a product that lands exactly on
    a tie (2.675 * 100 is 267.5 in binary floating point) rounds to even; the
    division returns the double nearest to the decimal result.
    """
    v = col(x).cast("double")
    if digits == 0:
        return F.bround(v, 0)
    scale = float(10 ** digits)
    return F.bround(v * F.lit(scale), 0) / F.lit(scale)


def round_half_up(x: str | Column) -> Column:
    """Round to an integer with ties toward +infinity, as JavaScript's Math.round."""
    return F.floor(col(x).cast("double") + F.lit(0.5))


def trim_whitespace(x: str | Column) -> Column:
    """Trim Unicode white space from both ends (Spark's trim removes only spaces)."""
    return F.regexp_replace(col(x), "^" + WHITESPACE_CLASS + "+|" + WHITESPACE_CLASS + "+$", "")


def collapse_whitespace(x: str | Column) -> Column:
    return F.regexp_replace(col(x), WHITESPACE_CLASS + "+", " ")


def is_blank(x: str | Column) -> Column:
    return col(x).isNull() | (trim_whitespace(x) == "")


def month_start(d: str | Column) -> Column:
    return F.trunc(col(d), "month")


def days_in_month(d: str | Column) -> Column:
    return F.dayofmonth(F.last_day(col(d)))


def utc_date(time: str | Column) -> Column:
    """Calendar day of a time in UTC, whatever the session's time zone."""
    return F.to_date(F.to_utc_timestamp(col(time), F.current_timezone()))
