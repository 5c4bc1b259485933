"""Date-range reports over the daily and monthly results.

Monthly figures are prorated to a range by observed days: a month weighs
(observed days in range) / (calendar days). Weighted sums are computed in
integers scaled by 377,580, the least common multiple of 28 to 31, and
divided once, so the result does not depend on summation order or
partitioning (it feeds thresholds and rankings).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contentlens import rules
from contentlens.functions import days_in_month, round_half_up
from contentlens.operators.attribution import ASSISTANT_COLUMNS
from contentlens.operators.metrics import with_regions

MONTH_LENGTH_LCM = 377_580


def ordered_range(start: date, end: date) -> tuple[date, date]:
    """Inclusive bounds, swapped when given reversed."""
    return (start, end) if start <= end else (end, start)


def range_days(daily: DataFrame, start: date, end: date) -> DataFrame:
    """Observed dates of each brand inside the range."""
    lo, hi = ordered_range(start, end)
    return (daily.where((F.col("scope") == rules.ALL_SCOPE) & F.col("date").between(F.lit(lo), F.lit(hi)))
            .select("brand", "date"))


def month_weights(daily: DataFrame, start: date, end: date) -> DataFrame:
    """Per brand and month with observed days in range: ``units`` = weight * 377,580 (exact)."""
    per_month = (range_days(daily, start, end)
                 .groupBy("brand", F.trunc("date", "month").alias("month"))
                 .agg(F.count(F.lit(1)).alias("observed")))
    units = F.col("observed") * (F.lit(MONTH_LENGTH_LCM) / days_in_month("month")).cast("bigint")
    return per_month.select("brand", "month", units.cast("bigint").alias("units"))


def weighted_sums(monthly: DataFrame, weights: DataFrame, keys: Sequence[str],
                  measures: Sequence[str], others: Sequence[Column] = ()) -> DataFrame:
    """Per ``keys``: sum over months of measure * weight, for each measure (doubles), and the aggregates ``others``."""
    joined = monthly.join(weights, ["brand", "month"])
    aggs = [(F.sum(F.col(m).cast("decimal(20,0)") * F.col("units").cast("decimal(8,0)")).cast("double") / F.lit(float(MONTH_LENGTH_LCM))).alias(m)
            for m in measures]
    return joined.groupBy(*keys).agg(*aggs, *others)


def _scoped_weighted(monthly: DataFrame, weights: DataFrame, keys: Sequence[str],
                     measures: Sequence[str]) -> DataFrame:
    """Weighted sums per brand, scope and ``keys``; ``All`` sums the regions exactly."""
    keys = list(keys)
    joined = monthly.join(weights, ["brand", "month"])
    exact = [F.sum(F.col(m).cast("decimal(20,0)") * F.col("units").cast("decimal(8,0)")).alias(m) for m in measures]
    regional = joined.groupBy("brand", F.col("region").alias("scope"), *keys).agg(*exact)
    overall = (regional.groupBy("brand", *keys).agg(*[F.sum(m).alias(m) for m in measures])
               .withColumn("scope", F.lit(rules.ALL_SCOPE)))
    both = regional.unionByName(overall)
    return both.select("brand", "scope", *keys,
                       *[(F.col(m).cast("double") / F.lit(float(MONTH_LENGTH_LCM))).alias(m) for m in measures])


def _ratio(num: Column, den: Column, scale: float = 1.0, default: Column | None = None) -> Column:
    value = F.try_divide(num * F.lit(scale), den)
    return F.coalesce(value, default) if default is not None else value


def range_monthly_traffic(monthly: DataFrame, weights: DataFrame) -> DataFrame:
    """Monthly regional traffic prorated to the range, per brand and region."""
    measures = ["sessions", "users", "views", "engaged", "conversions", "impressions", "clicks", "position_sum"]
    sums = weighted_sums(monthly, weights, ["brand", "region"], measures)
    spine = monthly.select("brand", "region").distinct()
    out = spine.join(sums, ["brand", "region"], "left").fillna(0.0, subset=measures)
    return out.select("brand", "region", *measures)


def spread_months_to_days(monthly: DataFrame) -> DataFrame:
    """Fallback daily series: each month's counts spread evenly over its calendar days."""
    counts = ["sessions", "users", "views", "engaged", "conversions", "impressions", "clicks"]
    days = monthly.withColumn("date", F.explode(F.sequence(F.col("month"), F.last_day("month"))))
    n = days_in_month("month").cast("double")
    return days.select("brand", "region", "date", *[(F.col(c).cast("double") / n).alias(c) for c in counts],
                       F.col("position").cast("double").alias("position"), F.lit(0.0).alias("ai_sessions"))


def range_trend(daily: DataFrame, ai_daily: DataFrame, start: date, end: date,
                max_daily: int = rules.DAILY_TREND_MAX_DAYS) -> DataFrame:
    """Sessions, views, clicks and assistant sessions per scope, by day for ranges of at
    most ``max_daily`` observed days, else by month."""
    lo, hi = ordered_range(start, end)
    in_range = daily.where(F.col("date").between(F.lit(lo), F.lit(hi))).join(
        ai_daily.select("brand", "scope", "date", *ASSISTANT_COLUMNS), ["brand", "scope", "date"], "left")
    n_days = (in_range.where(F.col("scope") == rules.ALL_SCOPE)
              .groupBy("brand").agg(F.count(F.lit(1)).alias("n_days")))
    period = F.when(F.col("n_days") <= max_daily, F.col("date")).otherwise(F.trunc("date", "month"))
    rows = in_range.join(n_days, "brand").withColumn("period", period)
    measures = ["sessions", "views", "clicks", *ASSISTANT_COLUMNS]
    return rows.groupBy("brand", "scope", "period").agg(
        *[F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(m) for m in measures])


def range_totals(daily: DataFrame, ai_daily: DataFrame, start: date, end: date) -> DataFrame:
    """Scorecard sums per brand and scope over the range (zeros when no date falls in it)."""
    lo, hi = ordered_range(start, end)
    between = F.col("date").between(F.lit(lo), F.lit(hi))
    traffic = daily.where(between).groupBy("brand", "scope").agg(
        *[F.sum(m).alias(m) for m in ("sessions", "views", "clicks", "impressions", "conversions")])
    ai = ai_daily.where(between).groupBy("brand", "scope").agg(F.sum("total").alias("ai_sessions"))
    spine = daily.select("brand", "scope").distinct()
    out = spine.join(traffic, ["brand", "scope"], "left").join(ai, ["brand", "scope"], "left")
    cols = ["sessions", "views", "clicks", "impressions", "conversions", "ai_sessions"]
    return out.select("brand", "scope", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def range_regions(daily: DataFrame, start: date, end: date) -> DataFrame:
    """Region scorecard: summed counts, CTR, engagement and impression-weighted daily position."""
    lo, hi = ordered_range(start, end)
    rows = daily.where((F.col("scope") != rules.ALL_SCOPE) & F.col("date").between(F.lit(lo), F.lit(hi)))
    sums = rows.groupBy("brand", F.col("scope").alias("region")).agg(
        *[F.sum(m).alias(m) for m in ("sessions", "users", "views", "impressions", "clicks", "conversions",
                                      "engaged")],
        F.sum(F.col("impressions") * F.col("position")).alias("weighted_position"))
    spine = with_regions(daily.select("brand").distinct())
    out = spine.join(sums, ["brand", "region"], "left").fillna(0)
    zero = F.lit(0.0)
    return out.select(
        "brand", "region",
        *[F.col(c).cast("bigint").alias(c) for c in ("sessions", "users", "views", "impressions", "clicks",
                                                     "conversions")],
        _ratio(F.col("clicks").cast("double"), F.col("impressions").cast("double"), default=zero).alias("ctr"),
        _ratio(F.col("engaged").cast("double"), F.col("sessions").cast("double"), default=zero).alias("engagement"),
        _ratio(F.col("weighted_position").cast("double"), F.col("impressions").cast("double"),
               default=zero).alias("position"),
    )


def range_categories(category_monthly: DataFrame, weights: DataFrame) -> DataFrame:
    """Prorated category traffic and search per brand and scope, most viewed first."""
    measures = ["views", "sessions", "engaged", "impressions", "clicks", "position_sum"]
    sums = _scoped_weighted(category_monthly, weights, ["category"], measures)
    kept = sums.where((F.col("views") > 0) | (F.col("impressions") > 0))
    w = Window.partitionBy("brand", "scope").orderBy(F.desc("views"), F.asc("category"))
    zero = F.lit(0.0)
    return kept.select(
        "brand", "scope", F.row_number().over(w).alias("rank"), "category", "views", "sessions",
        "impressions", "clicks",
        _ratio(F.col("clicks"), F.col("impressions"), 100.0, zero).alias("ctr_pct"),
        F.coalesce(F.try_divide(F.col("position_sum"), F.col("impressions")) + F.lit(1.0), zero).alias("position"),
        _ratio(F.col("engaged"), F.col("sessions"), 1.0, zero).alias("engagement"),
    )


def range_ai_categories(ai_category_monthly: DataFrame, weights: DataFrame) -> DataFrame:
    """Prorated assistant sessions and conversions per category, rounded half up."""
    sums = _scoped_weighted(ai_category_monthly, weights, ["category"], ["sessions", "conversions"])
    rounded = sums.select("brand", "scope", "category",
                          round_half_up("sessions").cast("bigint").alias("sessions"),
                          round_half_up("conversions").cast("bigint").alias("conversions"))
    kept = rounded.where(F.col("sessions") > 0)
    w = Window.partitionBy("brand", "scope").orderBy(F.desc("sessions"), F.asc("category"))
    return kept.select("brand", "scope", F.row_number().over(w).alias("rank"), "category", "sessions",
                       "conversions")


def range_ai_share(ai_daily: DataFrame, start: date, end: date) -> DataFrame:
    """Sessions per assistant in the range and its share of the scope's total."""
    lo, hi = ordered_range(start, end)
    sums = (ai_daily.where(F.col("date").between(F.lit(lo), F.lit(hi)))
            .groupBy("brand", "scope").agg(*[F.sum(c).alias(c) for c in ASSISTANT_COLUMNS]))
    spine = ai_daily.select("brand", "scope").distinct()
    wide = spine.join(sums, ["brand", "scope"], "left").fillna(0)
    long = wide.select("brand", "scope", F.explode(F.array(*[
        F.struct(F.lit(label).alias("assistant"), F.col(label.lower()).cast("bigint").alias("sessions"))
        for label in rules.ASSISTANTS])).alias("a")).select("brand", "scope", "a.*")
    total = F.sum("sessions").over(Window.partitionBy("brand", "scope"))
    share = F.coalesce(F.try_divide(F.col("sessions").cast("double"), total.cast("double")), F.lit(0.0))
    return long.select("brand", "scope", "assistant", "sessions", share.alias("share"))


def range_top_pages(top_pages: DataFrame, weights: DataFrame, category: str = "Blogs") -> DataFrame:
    """Top pages of one category for the range, all regions listed unmerged, most viewed first."""
    measures = ["views", "sessions", "engaged", "impressions", "clicks", "position_sum"]
    rows = top_pages.where(F.col("category") == category)
    # A page has one title in all months, so the months in range give it too.
    sums = weighted_sums(rows, weights, ["brand", "region", "path"], measures, [F.max("title").alias("title")])
    kept = sums.where(F.col("views") > 0)
    w = Window.partitionBy("brand").orderBy(F.desc("views"), F.asc("region"), F.asc("path"))
    return kept.select(
        "brand", F.row_number().over(w).alias("rank"), "region", "path", "title", "views", "sessions",
        "impressions", "clicks",
        _ratio(F.col("clicks"), F.col("impressions"), 100.0).alias("ctr_pct"),
        _ratio(F.col("engaged"), F.col("sessions"), 100.0).alias("engagement_pct"),
        (F.try_divide(F.col("position_sum"), F.col("impressions")) + F.lit(1.0)).alias("position"),
    )


def range_views_by_region(daily: DataFrame, spans: Sequence[tuple[date, date]],
                          max_daily: int = rules.DAILY_TREND_MAX_DAYS) -> DataFrame:
    """Page views per region in each span: by day up to ``max_daily`` observed days, else by month."""
    bounds = [ordered_range(*span) for span in spans]
    span = F.array(*[F.struct(F.lit(lo).alias("lo"), F.lit(hi).alias("hi")) for lo, hi in bounds])
    rows = (daily.where(F.col("scope") != rules.ALL_SCOPE).withColumn("span", F.explode(span))
            .where(F.col("date").between(F.col("span.lo"), F.col("span.hi"))))
    days = rows.groupBy("brand", F.col("span.lo").alias("range_start"), "date").agg(
        *[F.coalesce(F.sum(F.when(F.col("scope") == region, F.col("views"))), F.lit(0)).cast("bigint")
          .alias(f"views_{region.lower()}") for region in rules.REGIONS])
    observed = F.count(F.lit(1)).over(Window.partitionBy("brand", "range_start"))
    period = F.when(F.col("observed") <= max_daily, F.col("date")).otherwise(F.trunc("date", "month"))
    views = [f"views_{region.lower()}" for region in rules.REGIONS]
    return (days.withColumn("observed", observed).groupBy("brand", "range_start", period.alias("period"))
            .agg(*[F.sum(v).cast("bigint").alias(v) for v in views]))


def range_region_top_pages(top_pages: DataFrame, weights: DataFrame) -> DataFrame:
    """Top pages of every region and category for the range, ranked within both."""
    measures = ["views", "sessions", "engaged", "impressions", "clicks", "position_sum"]
    keys = ["brand", "region", "category", "path"]
    titles = top_pages.groupBy(*keys).agg(F.max("title").alias("title"))
    kept = weighted_sums(top_pages, weights, keys, measures).where(F.col("views") > 0).join(titles, keys)
    w = Window.partitionBy("brand", "region", "category").orderBy(F.desc("views"), F.asc("path"))
    zero = F.lit(0.0)
    return kept.select(
        "brand", "region", "category", F.row_number().over(w).alias("rank"), "path", "title", "views", "sessions",
        "impressions", "clicks", _ratio(F.col("clicks"), F.col("impressions"), 100.0, zero).alias("ctr_pct"),
        _ratio(F.col("engaged"), F.col("sessions"), 100.0, zero).alias("engagement_pct"),
        (F.try_divide(F.col("position_sum"), F.col("impressions")) + F.lit(1.0)).alias("position"))


def range_opportunities(gap_candidates: DataFrame, weights: DataFrame,
                        k: int = rules.RANGE_OPPORTUNITIES_K) -> DataFrame:
    """The ``k`` gap pages per brand and scope for the range, scored impressions / position."""
    sums = weighted_sums(gap_candidates, weights, ["brand", "scope", "path"],
                         ["impressions", "clicks", "position_sum"])
    zero = F.lit(0.0)
    scored = sums.select(
        "brand", "scope", "path", "impressions",
        _ratio(F.col("clicks"), F.col("impressions"), 100.0, zero).alias("ctr_pct"),
        F.coalesce(F.try_divide(F.col("position_sum"), F.col("impressions")) + F.lit(1.0), zero).alias("position"),
    ).where(F.col("impressions") >= 1)
    scored = scored.withColumn("score", F.when(F.col("position") != 0,
                                               round_half_up(F.col("impressions") / F.col("position")))
                               .otherwise(F.lit(0)).cast("bigint"))
    pos, ctr = F.col("position"), F.col("ctr_pct")
    klass = (F.when((pos < 4) & (ctr < 2), F.lit("Top Rank / Weak CTR"))
             .when((pos >= 4) & (pos <= 15), F.lit("Striking Distance"))
             .when((pos > 15) & (pos <= 25), F.lit("Page 2-3 Push"))
             .otherwise(F.lit("Deep / Low Priority")))
    w = Window.partitionBy("brand", "scope").orderBy(F.desc("score"), F.asc("path"))
    top = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.select("brand", "scope", "rank", "path", "impressions", "ctr_pct", "position", "score",
                      klass.alias("class"))


def slice_presets(daily: DataFrame, axis: DataFrame) -> DataFrame:
    """Tag each daily traffic date with the presets it falls in: full, last_30 and last_7
    observed dates, and month_to_date (from the start of the latest axis month)."""
    days = daily.where(F.col("scope") == rules.ALL_SCOPE).select("brand", "date")
    w = Window.partitionBy("brand").orderBy(F.desc("date"))
    latest_month = axis.groupBy("brand").agg(F.max("month").alias("latest_month"))
    tagged = days.withColumn("recency", F.row_number().over(w)).join(latest_month, "brand", "left")
    presets = F.array(
        F.lit("full"),
        F.when(F.col("recency") <= 30, F.lit("last_30")),
        F.when(F.col("recency") <= 7, F.lit("last_7")),
        F.when(F.col("date") >= F.col("latest_month"), F.lit("month_to_date")),
    )
    return (tagged.select("brand", "date", F.explode(presets).alias("preset"))
            .where(F.col("preset").isNotNull()))
