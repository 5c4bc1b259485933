"""Shared aggregation building blocks.

``session_metrics`` computes exact distinct sessions, users and engaged
sessions without Spark's multi-distinct ``Expand``: hits are first reduced to
one row per (keys, user, session) with partial aggregation on the map side,
so a device holding a large share of all hits is collapsed before any shuffle.
A session key is ``user + '_' + integer id`` and so names one user; counting
non-null sessions at the second level is therefore a distinct count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contentlens import rules


def session_metrics(events: DataFrame, keys: Sequence[str],
                    conversions: Sequence[str] = rules.V2_CONVERSION_EVENTS,
                    with_users: bool = True) -> DataFrame:
    """Per ``keys``: sessions, users, views (page_view hits), conversions (hits), engaged sessions."""
    keys = list(keys)
    per_session = events.groupBy(*keys, "user_pseudo_id", "session").agg(
        F.count_if(F.col("event_name") == "page_view").alias("views"),
        F.count_if(F.col("event_name").isin(*conversions)).alias("conversions"),
        F.bool_or(F.coalesce(F.col("engaged"), F.lit(False))).alias("engaged_any"),
    )
    aggs = [F.count("session").alias("sessions")]
    if with_users:
        aggs.append(F.count_distinct("user_pseudo_id").alias("users"))
    aggs += [
        F.sum("views").alias("views"),
        F.count_if(F.col("session").isNotNull() & F.col("engaged_any")).alias("engaged"),
        F.sum("conversions").alias("conversions"),
    ]
    return per_session.groupBy(*keys).agg(*aggs)


def search_totals(search: DataFrame, keys: Sequence[str], position_col: str = "sum_position",
                  position_alias: str = "position_sum") -> DataFrame:
    """Per ``keys``: summed impressions, clicks and position sum."""
    return search.groupBy(*keys).agg(
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum(position_col).alias(position_alias),
    )


def weighted_position(position_sum: str | Column, impressions: str | Column) -> Column:
    """Mean one-based position: zero-based position sum / impressions + 1 (null at 0)."""
    ps = F.col(position_sum) if isinstance(position_sum, str) else position_sum
    im = F.col(impressions) if isinstance(impressions, str) else impressions
    return F.try_divide(ps.cast("double"), im.cast("double")) + F.lit(1.0)


def with_regions(df: DataFrame, name: str = "region", regions: Sequence[str] = rules.REGIONS) -> DataFrame:
    """Repeat each row once per region (a lateral explode of a literal list)."""
    return df.withColumn(name, F.explode(F.array(*[F.lit(r) for r in regions])))


def zero_fill(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.fillna(0, subset=list(columns))


def add_all_scope(regional: DataFrame, keys: Sequence[str], sums: Sequence[str],
                  region_col: str = "region", scope_col: str = "scope",
                  constants: dict[str, Column] | None = None) -> DataFrame:
    """Regional rows relabelled as scopes plus an ``All`` row per ``keys`` summing them.

    ``constants`` gives the value of other columns on the ``All`` rows.
    """
    keys = list(keys)
    other = [c for c in regional.columns if c not in keys and c not in sums and c != region_col]
    regions = regional.withColumnRenamed(region_col, scope_col)
    totals = regional.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])
    totals = totals.withColumn(scope_col, F.lit(rules.ALL_SCOPE))
    for c in other:
        value = (constants or {}).get(c, F.lit(None))
        totals = totals.withColumn(c, value.cast(regional.schema[c].dataType))
    for c in sums:
        totals = totals.withColumn(c, F.col(c).cast(regional.schema[c].dataType))
    return regions.unionByName(totals.select(*regions.columns))


def greatest_title(events: DataFrame, keys: Sequence[str], title: str = "page_title") -> DataFrame:
    """Per ``keys``: the greatest non-empty title, null if none.

    Hits are first reduced to distinct (keys, title) pairs by a hash aggregate,
    so the string maximum (a sort-based aggregate) only sees those few pairs.
    """
    keys = list(keys)
    titled = events.where(F.col(title).isNotNull() & (F.col(title) != "")).select(*keys, title).distinct()
    return titled.groupBy(*keys).agg(F.max(title).alias("title"))


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` where null equals null (group keys such as a missing country)."""
    keys = list(keys)
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])
