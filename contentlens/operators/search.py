"""Search opportunity reports: gap candidates, query and page rankings, fix lists.

Scope is a region or ``All``. Rows are first summed per region, and ``All``
is then the sum of those few regional rows, so no raw row is duplicated.
Rankings use ``row_number() <= k`` (a group limit planned before the
shuffle) after aggregation; the kept sets hold at most ``k`` rows per scope.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contentlens import rules
from contentlens.functions import round_half_even
from contentlens.operators.content import axis_search
from contentlens.operators.metrics import search_totals, weighted_position

SUMS = ("impressions", "clicks", "position_sum")


def scoped_search(search: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Search sums per brand, scope and ``keys``: one row per region plus the ``All`` sum."""
    keys = list(keys)
    regional = search_totals(search, ["brand", "region", *keys]).withColumnRenamed("region", "scope")
    overall = (regional.groupBy("brand", *keys).agg(*[F.sum(c).alias(c) for c in SUMS])
               .withColumn("scope", F.lit(rules.ALL_SCOPE)))
    return regional.unionByName(overall)


def page_rows(search: DataFrame, axis: DataFrame) -> DataFrame:
    """Search rows in axis months with a non-empty path."""
    return axis_search(search, axis).where(F.col("path").isNotNull() & (F.col("path") != ""))


def gap_candidates(search: DataFrame, axis: DataFrame, k: int = rules.GAP_CANDIDATES_K,
                   min_impressions: int = rules.GAP_MIN_IMPRESSIONS) -> DataFrame:
    """Per scope, the ``k`` paths with most impressions in axis months (if at least
    ``min_impressions``), with their monthly impressions, clicks and position sum."""
    monthly = scoped_search(page_rows(search, axis), ["path", "month"])
    totals = monthly.groupBy("brand", "scope", "path").agg(F.sum("impressions").alias("total"))
    w = Window.partitionBy("brand", "scope").orderBy(F.desc("total"), F.asc("path"))
    kept = (totals.withColumn("rank", F.row_number().over(w))
            .where((F.col("rank") <= k) & (F.col("total") >= min_impressions))
            .select("brand", "scope", "path", "rank"))
    out = monthly.join(F.broadcast(kept), ["brand", "scope", "path"])
    return out.select("brand", "scope", F.col("rank").cast("int"), "path", "month",
                      *[F.col(c).cast("bigint").alias(c) for c in SUMS])


def query_opportunities(search: DataFrame, min_impressions: int = rules.QUERY_MIN_IMPRESSIONS,
                        k: int = rules.QUERY_TOP_K) -> DataFrame:
    """v1 content gap mart: top ``k`` queries per brand by impressions, scored by missed clicks.

    Score = impressions * (1 - ctr) * w, w = 1 for positions 4 to 20, else 0.4;
    the cut to ``k`` happens before scoring.
    """
    rows = search.where(F.col("query").isNotNull() & (F.col("query") != ""))
    # Sums per (query, path) first (a hash aggregate), so the string minimum of the
    # path, a sort-based aggregate, only sees distinct pairs.
    per_path = search_totals(rows, ["brand", "query", "path"])
    per_query = per_path.groupBy("brand", "query").agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
        F.sum("position_sum").alias("position_sum"), F.min("path").alias("page_path"))
    w = Window.partitionBy("brand").orderBy(F.desc("impressions"), F.asc("query"))
    top = (per_query.where(F.col("impressions") >= min_impressions)
           .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k))
    ctr = F.try_divide(F.col("clicks").cast("double"), F.col("impressions").cast("double"))
    pos = weighted_position("position_sum", "impressions")
    weight = F.when(pos.between(4, 20), F.lit(1.0)).otherwise(F.lit(0.4))
    return top.select(
        "brand", F.lit("Global").alias("region"), "query", "page_path",
        F.col("impressions").cast("bigint"), F.col("clicks").cast("bigint"),
        round_half_even(ctr, 4).alias("ctr"),
        round_half_even(pos, 2).alias("avg_position"),
        round_half_even(F.col("impressions") * (F.lit(1.0) - ctr) * weight, 2).alias("opportunity"),
    )


def page_queries(search: DataFrame, k: int = rules.PAGE_QUERIES_K) -> DataFrame:
    """Each page's ``k`` queries with most impressions, with clicks, CTR % and position."""
    rows = search.where(F.col("query").isNotNull() & (F.col("query") != ""))
    per = search_totals(rows, ["brand", "path", "query"])
    w = Window.partitionBy("brand", "path").orderBy(F.desc("impressions"), F.asc("query"))
    top = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    ctr_pct = F.try_divide(F.col("clicks") * F.lit(100.0), F.col("impressions").cast("double"))
    return top.select(
        "brand", "path", F.col("rank").cast("int"), "query",
        F.col("impressions").cast("bigint"), F.col("clicks").cast("bigint"),
        round_half_even(ctr_pct, 2).alias("ctr_pct"),
        round_half_even(weighted_position("position_sum", "impressions"), 1).alias("position"),
    )


def diagnose_pages(queries: DataFrame) -> DataFrame:
    """Verdict per page from its top query: locked_head_term, serp_feature, ranking or snippet."""
    per_page = queries.groupBy("brand", "path").agg(
        F.sum("impressions").alias("kept_impressions"),
        F.min_by(F.struct("query", "impressions", "ctr_pct", "position"), "rank").alias("top"))
    share = F.col("top.impressions").cast("double") / F.col("kept_impressions").cast("double")
    pos, ctr = F.col("top.position"), F.col("top.ctr_pct")
    verdict = (F.when((share > 0.6) & (pos < 5) & (ctr < 0.5), F.lit("locked_head_term"))
               .when((pos < 4) & (ctr < 1), F.lit("serp_feature"))
               .when(pos >= 8, F.lit("ranking"))
               .otherwise(F.lit("snippet")))
    return per_page.select("brand", "path", F.col("top.query").alias("top_query"), share.alias("share"),
                           ctr.alias("ctr_pct"), pos.alias("position"), verdict.alias("verdict"))


def page_query_report(queries: DataFrame, diagnoses: DataFrame, difficulties: DataFrame) -> DataFrame:
    """Every page's verdict and its top queries with their keyword difficulty (null when unknown).

    ``difficulties`` has one row per ``keyword`` with its ``kd``; a query takes
    the one of exactly the same keyword.
    """
    wanted = queries.select("query").distinct().join(difficulties, F.col("query") == F.col("keyword")).select("query", "kd")
    columns = ("rank", "query", "impressions", "clicks", "ctr_pct", "position", "kd")
    pages = (queries.join(wanted, "query", "left").groupBy("brand", "path")
             .agg(F.array_sort(F.collect_list(F.struct(*columns))).alias("queries"), F.bool_or(F.col("kd").isNotNull()).alias("kd_available")))
    return (pages.join(diagnoses.select("brand", "path", "verdict"), ["brand", "path"])
            .select("brand", "path", "verdict", "kd_available", "queries"))


def competing_pages(search: DataFrame) -> DataFrame:
    """Queries for which several pages of a brand are shown, and how the impressions are split among them."""
    rows = search.where(F.col("query").isNotNull() & (F.col("query") != "") & F.col("path").isNotNull())
    per_page = search_totals(rows, ["brand", "query", "path"])
    page = F.struct((-F.col("clicks")).alias("by_clicks"), (-F.col("impressions")).alias("by_impressions"), "path", "impressions", "clicks",
                    weighted_position("position_sum", "impressions").alias("position"))
    per_query = (per_page.groupBy("brand", "query")
                 .agg(F.count(F.lit(1)).alias("page_count"), F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
                      F.array_sort(F.collect_list(page)).alias("pages"))
                 .where(F.col("page_count") > 1))
    lead = F.try_divide(F.col("pages")[0]["impressions"].cast("double"), F.col("impressions").cast("double"))
    listed = F.transform("pages", lambda p: F.struct(p["path"], p["impressions"], p["clicks"], p["position"]))
    return per_query.select("brand", "query", "page_count", "impressions", "clicks", lead.alias("lead_share"),
                            listed.cast("array<struct<path:string,impressions:bigint,clicks:bigint,position:double>>").alias("pages"))


def ranked_actions(search: DataFrame, axis: DataFrame, months: int = rules.ACTION_MONTHS) -> DataFrame:
    """All pages eligible for a click-through fix per scope, ranked by monthly uplift.

    Monthly figures divide window totals by ``months`` whatever the window
    length. Eligible: monthly impressions >= 100, CTR < 3 %, position < 20.
    """
    totals = scoped_search(page_rows(search, axis), ["path"])
    m_impr = F.col("impressions") / F.lit(float(months))
    m_clicks = F.col("clicks") / F.lit(float(months))
    ctr = F.try_divide(m_clicks, m_impr)
    pos = weighted_position("position_sum", "impressions")
    eligible = totals.select(
        "brand", "scope", "path", m_impr.alias("m_impr"), m_clicks.alias("m_clicks"),
        ctr.alias("ctr"), pos.alias("pos"),
    ).where((F.col("m_impr") >= rules.ACTION_MIN_MONTHLY_IMPRESSIONS)
            & (F.col("ctr") < rules.ACTION_MAX_CTR) & (F.col("pos") < rules.ACTION_MAX_POSITION))
    uplift = round_half_even(F.greatest(F.lit(0.0), F.col("m_impr") * F.lit(rules.ACTION_TARGET_CTR)
                                        - F.col("m_clicks")), 0).cast("bigint")
    return eligible.withColumn("uplift", uplift)


def optimization_actions(actions: DataFrame, k: int = rules.ACTION_TOP_K) -> DataFrame:
    """The ``k`` pages per brand and scope with the largest uplift, with the play to run."""
    w = Window.partitionBy("brand", "scope").orderBy(F.desc("uplift"), F.asc("path"))
    top = actions.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    play = (F.when(F.col("pos") < 4, F.lit("CTR fix"))
            .when(F.col("pos") <= 15, F.lit("Striking distance"))
            .otherwise(F.lit("Page 2-3 push")))
    return top.select(
        "brand", "scope", F.col("rank").cast("int"), "path",
        F.col("m_impr").alias("impressions"), F.col("m_clicks").alias("clicks"),
        round_half_even(F.col("ctr") * F.lit(100.0), 2).alias("ctr_pct"),
        round_half_even("pos", 1).alias("position"), "uplift", play.alias("play"),
    )


def monthly_review(search: DataFrame, actions: DataFrame, month: date = rules.REVIEW_MONTH) -> DataFrame:
    """Every page's search figures of ``month`` beside those of the month before.

    ``play`` is the fix that the page was due for in all regions together (null if
    none); ``actions`` holds the top fixes per scope, a bounded list.
    """
    current, previous = F.lit(month), F.add_months(F.lit(month), -1)
    rows = search.where((F.col("data_date") >= previous) & (F.col("data_date") < F.add_months(current, 1))
                        & F.col("path").isNotNull() & (F.col("path") != ""))
    columns = ("impressions", "clicks", "sum_position")
    sums = rows.groupBy("brand", "path").agg(*[
        F.sum(F.when(F.col("month") == when, F.col(c)).otherwise(0)).alias(f"{name}_{c}")
        for name, when in (("previous", previous), ("current", current)) for c in columns])
    before, now = (weighted_position(f"{name}_sum_position", f"{name}_impressions") for name in ("previous", "current"))
    due = actions.where(F.col("scope") == rules.ALL_SCOPE).select("brand", "path", "play")
    return sums.join(F.broadcast(due), ["brand", "path"], "left").select(
        "brand", "path", "previous_impressions", "current_impressions", "previous_clicks", "current_clicks",
        before.alias("previous_position"), now.alias("current_position"), (before - now).alias("position_gain"), "play")


def uplift_inventory(actions: DataFrame, brands: DataFrame) -> DataFrame:
    """Per brand and scope: eligible pages and summed uplift over all, top 10 and top 20.

    Counts and the full sum are plain aggregates; only the top 20 per scope
    are ranked. Scopes without a page get zeros.
    """
    everything = actions.groupBy("brand", "scope").agg(F.count(F.lit(1)).alias("pages"),
                                                       F.sum("uplift").alias("uplift_all"))
    w = Window.partitionBy("brand", "scope").orderBy(F.desc("uplift"), F.asc("path"))
    top = (actions.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= 20)
           .groupBy("brand", "scope").agg(
               F.sum(F.when(F.col("rank") <= 10, F.col("uplift")).otherwise(0)).alias("uplift_top10"),
               F.sum("uplift").alias("uplift_top20")))
    spine = brands.select("brand").withColumn("scope", F.explode(F.array(*[F.lit(s) for s in rules.SCOPES])))
    out = spine.join(everything, ["brand", "scope"], "left").join(top, ["brand", "scope"], "left")
    cols = ["pages", "uplift_all", "uplift_top10", "uplift_top20"]
    out = out.fillna(0, subset=cols)
    return out.select("brand", "scope", *[F.col(c).cast("bigint").alias(c) for c in cols])
