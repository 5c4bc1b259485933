"""Column expressions used by the operators."""

from contentlens.functions.columns import (
    asset_type,
    assistant_of_source,
    category_by_pattern,
    category_by_prefix,
    collapse_whitespace,
    days_in_month,
    event_param,
    is_blank,
    market_of_country,
    month_start,
    region_of_country_code,
    region_of_country_name,
    round_half_even,
    round_half_up,
    strip_host,
    trim_whitespace,
    url_path,
    utc_date,
)

__all__ = [
    "asset_type",
    "assistant_of_source",
    "category_by_pattern",
    "category_by_prefix",
    "collapse_whitespace",
    "days_in_month",
    "event_param",
    "is_blank",
    "market_of_country",
    "month_start",
    "region_of_country_code",
    "region_of_country_name",
    "round_half_even",
    "round_half_up",
    "strip_host",
    "trim_whitespace",
    "url_path",
    "utc_date",
]
