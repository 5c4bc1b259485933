"""Organic growth planning: baseline, article yield, fix inventory, plans and forecasts.

A plan has a row for every brand, scope and row of the scenario table.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contentlens import rules
from contentlens.functions import round_half_even, round_half_up
from contentlens.operators.metrics import add_all_scope, with_regions


def is_organic(medium: str = "medium") -> F.Column:
    return F.lower(F.col(medium)) == "organic"


def organic_monthly(event_fact: DataFrame, axis: DataFrame) -> DataFrame:
    """Distinct sessions with an organic hit per brand, scope and axis month (zero-filled)."""
    counts = (event_fact.where(is_organic())
              .groupBy("brand", "region", "month").agg(F.count_distinct("session").alias("sessions")))
    regional = with_regions(axis).join(counts, ["brand", "region", "month"], "left").fillna(0, subset=["sessions"])
    out = add_all_scope(regional, ["brand", "month"], ["sessions"])
    return out.select("brand", "scope", "month", F.col("sessions").cast("bigint"))


def article_yield(event_fact: DataFrame, brands_with_events: DataFrame,
                  min_sessions: int = rules.ARTICLE_MIN_SESSIONS,
                  pattern: str = rules.ARTICLE_PATH_REGEX) -> DataFrame:
    """Typical monthly organic sessions of an article per brand and scope.

    Per article: mean over active months, for articles totalling at least
    ``min_sessions``. Per scope: interpolated median, mean (1 decimal), count.
    ``All`` sums regional monthly counts before the threshold.
    """
    rows = event_fact.where((F.col("event_name") == "page_view") & is_organic() & F.col("path").rlike(pattern))
    regional = rows.groupBy("brand", "region", "path", "month").agg(F.count_distinct("session").alias("sessions"))
    # Each regional count goes to its region and to ``All`` in one pass, so the hits are read once.
    scope = F.explode(F.array(F.col("region"), F.lit(rules.ALL_SCOPE))).alias("scope")
    scoped = (regional.select("brand", scope, "path", "month", "sessions")
              .groupBy("brand", "scope", "path", "month").agg(F.sum("sessions").alias("sessions")))
    per_article = scoped.groupBy("brand", "scope", "path").agg(
        F.sum("sessions").alias("total"),
        F.avg(F.when(F.col("sessions") > 0, F.col("sessions"))).alias("yield"))
    passing = per_article.where(F.col("total") >= min_sessions)
    stats = passing.groupBy("brand", "scope").agg(
        F.percentile(F.col("yield"), F.lit(0.5)).alias("median"),
        round_half_even(F.avg("yield"), 1).alias("mean"),
        F.count(F.lit(1)).alias("articles"))
    spine = brands_with_events.withColumn("scope", F.explode(F.array(*[F.lit(s) for s in rules.SCOPES])))
    out = spine.join(stats, ["brand", "scope"], "left")
    return out.select("brand", "scope",
                      F.coalesce(F.col("median"), F.lit(0.0)).alias("median"),
                      F.coalesce(F.col("mean"), F.lit(0.0)).alias("mean"),
                      F.coalesce(F.col("articles"), F.lit(0)).cast("bigint").alias("articles"))


def organic_baseline(organic: DataFrame, axis: DataFrame, months: int = rules.BASELINE_MONTHS) -> DataFrame:
    """Mean organic sessions over the last ``months`` axis months, rounded half even."""
    w = Window.partitionBy("brand").orderBy(F.desc("month"))
    recent = axis.withColumn("age", F.row_number().over(w)).where(F.col("age") <= months).select("brand", "month")
    return (organic.join(recent, ["brand", "month"])
            .groupBy("brand", "scope")
            .agg(round_half_even(F.avg("sessions"), 0).cast("bigint").alias("baseline")))


def conversion_rates(monthly: DataFrame, leads: DataFrame, mqls: DataFrame, axis: DataFrame,
                     brands: DataFrame) -> DataFrame:
    """Conversions per session per scope, with brand-wide genuine leads per month and MQLs."""
    regional = monthly.groupBy("brand", "region").agg(F.sum("sessions").alias("sessions"),
                                                      F.sum("conversions").alias("conversions"))
    scoped = add_all_scope(regional, ["brand"], ["sessions", "conversions"])
    rate = F.coalesce(round_half_even(F.try_divide(F.col("conversions").cast("double"),
                                                   F.col("sessions").cast("double")), 4), F.lit(0.0))
    inbound = brands.where(F.col("inbound")).select("brand")
    n_months = axis.groupBy("brand").agg(F.count(F.lit(1)).alias("n_months"))
    genuine = leads.where(F.col("segment") == "Genuine").groupBy("brand").agg(F.count(F.lit(1)).alias("genuine"))
    mql_n = mqls.groupBy("brand").agg(F.count(F.lit(1)).alias("mqls"))
    lead_side = (inbound.join(n_months, "brand", "left").join(genuine, "brand", "left")
                 .join(mql_n, "brand", "left")
                 .select("brand",
                         F.coalesce(round_half_even(F.try_divide(F.coalesce(F.col("genuine"), F.lit(0)).cast("double"),
                                                                 F.col("n_months").cast("double")), 1),
                                    F.lit(0.0)).alias("leads_per_month"),
                         F.coalesce(F.col("mqls"), F.lit(0)).alias("mqls")))
    out = scoped.select("brand", "scope", rate.alias("conversion_rate")).join(lead_side, "brand", "left")
    return out.select("brand", "scope", "conversion_rate",
                      F.coalesce(F.col("leads_per_month"), F.lit(0.0)).alias("leads_per_month"),
                      F.coalesce(F.col("mqls"), F.lit(0)).cast("bigint").alias("mqls"))


def velocity_inputs(brands_with_events: DataFrame, baseline: DataFrame, yields: DataFrame,
                    inventory: DataFrame, rates: DataFrame, actions: DataFrame) -> DataFrame:
    """One row per brand and scope gathering every planning input and the ordered action list."""
    spine = brands_with_events.withColumn("scope", F.explode(F.array(*[F.lit(s) for s in rules.SCOPES])))
    action_list = actions.groupBy("brand", "scope").agg(
        F.sort_array(F.collect_list(F.struct(F.col("rank").cast("int").alias("rank"), "path",
                                             F.col("uplift").cast("bigint").alias("uplift"), "play"))).alias("actions"))
    out = (spine.join(baseline, ["brand", "scope"], "left")
           .join(yields.select("brand", "scope", F.col("median").alias("yield_median"),
                               F.col("mean").alias("yield_mean"), "articles"), ["brand", "scope"], "left")
           .join(inventory.select("brand", "scope", "pages", "uplift_top10", "uplift_top20"), ["brand", "scope"], "left")
           .join(rates, ["brand", "scope"], "left")
           .join(action_list, ["brand", "scope"], "left"))
    empty = F.array().cast("array<struct<rank:int,path:string,uplift:bigint,play:string>>")
    return out.select(
        "brand", "scope",
        F.coalesce("baseline", F.lit(0)).cast("bigint").alias("baseline"),
        F.coalesce("yield_median", F.lit(0.0)).alias("yield_median"),
        F.coalesce("yield_mean", F.lit(0.0)).alias("yield_mean"),
        F.coalesce("articles", F.lit(0)).cast("bigint").alias("articles"),
        F.coalesce("pages", F.lit(0)).cast("bigint").alias("pages"),
        F.coalesce("uplift_top10", F.lit(0)).cast("bigint").alias("uplift_top10"),
        F.coalesce("uplift_top20", F.lit(0)).cast("bigint").alias("uplift_top20"),
        F.coalesce("conversion_rate", F.lit(0.0)).alias("conversion_rate"),
        F.coalesce("leads_per_month", F.lit(0.0)).alias("leads_per_month"),
        F.coalesce("mqls", F.lit(0)).cast("bigint").alias("mqls"),
        F.coalesce("actions", empty).alias("actions"),
    )


def velocity_plan(inputs: DataFrame, scenarios: DataFrame,
                  default_yield: float = rules.DEFAULT_ARTICLE_YIELD) -> DataFrame:
    """Lift, fix coverage, articles needed and pace per brand, scope and scenario (baseline > 0).

    Rounding is half up, as the planning sheet defines it.
    """
    # Every combination is asked for; inputs has one row per brand and scope.
    rows = inputs.where(F.col("baseline") > 0).crossJoin(scenarios.select(F.struct(
        "scenario", "target_pct", "fixes_per_month", "capture_pct", "articles_per_month").alias("s")))
    b = F.col("baseline").cast("double")
    a = F.when(F.col("yield_mean") == 0, F.lit(default_yield)).otherwise(F.col("yield_mean"))
    n_fix = F.col("s.fixes_per_month") * 3
    first_fixes = F.aggregate(F.slice("actions", 1, n_fix), F.lit(0).cast("bigint"),
                              lambda acc, x: acc + x["uplift"])
    plan = rows.select(
        "brand", "scope", F.col("s.scenario").alias("scenario"), "baseline", a.alias("article_yield"),
        round_half_up(b * F.col("s.target_pct") / F.lit(100.0)).cast("bigint").alias("lift"),
        F.when(F.size("actions") >= n_fix, first_fixes).otherwise(F.col("uplift_top20")).cast("bigint")
         .alias("potential"),
        F.col("s.capture_pct").alias("capture_pct"),
        F.col("s.articles_per_month").alias("articles_per_month"),
    )
    plan = plan.withColumn("from_fixes",
                           round_half_up(F.col("potential") * F.col("capture_pct") / F.lit(100.0)).cast("bigint"))
    needed = F.greatest(F.lit(0), F.ceil((F.col("lift") - F.col("from_fixes")) / F.col("article_yield")))
    plan = plan.select(
        "*", needed.cast("bigint").alias("needed"),
        F.ceil(F.col("lift") / F.col("article_yield")).cast("bigint").alias("content_only"),
        round_half_up(F.col("articles_per_month") * F.lit(3) * F.col("article_yield")).cast("bigint").alias("matured"),
    )
    pace = (F.when(F.col("from_fixes") >= F.col("lift"), F.lit("covered"))
            .when(F.col("needed") <= F.col("articles_per_month") * 3, F.lit("on_track"))
            .otherwise(F.lit("behind")))
    return plan.select("brand", "scope", "scenario", "baseline", "article_yield", "lift", "potential",
                       "from_fixes", "needed", "content_only", "matured", pace.alias("pace"))


def velocity_forecast(plan: DataFrame, organic: DataFrame, axis: DataFrame,
                      growth: float = rules.FIRST_MONTH_GROWTH) -> DataFrame:
    """Actual organic months, then three planned points, per brand, scope and preset."""
    w = Window.partitionBy("brand").orderBy("month")
    months = axis.withColumn("seq", F.row_number().over(w))
    n_months = months.groupBy("brand").agg(F.max("seq").alias("n_months"))
    actual = (plan.select("brand", "scope", "scenario")
              .join(organic, ["brand", "scope"])
              .join(months, ["brand", "month"])
              .select("brand", "scope", "scenario", "seq", F.lit("actual").alias("kind"), "month",
                      F.col("sessions").cast("bigint")))
    b = F.col("baseline")
    points = F.array(
        F.struct(F.lit(1).alias("step"), round_half_up(F.lit(growth) * b.cast("double")).cast("bigint").alias("sessions")),
        F.struct(F.lit(2).alias("step"), (b + F.col("lift")).cast("bigint").alias("sessions")),
        F.struct(F.lit(3).alias("step"), (b + F.col("lift") + F.col("matured")).cast("bigint").alias("sessions")),
    )
    planned = (plan.join(n_months, "brand", "left")
               .select("brand", "scope", "scenario", F.coalesce("n_months", F.lit(0)).alias("n_months"),
                       F.explode(points).alias("p"))
               .select("brand", "scope", "scenario", (F.col("n_months") + F.col("p.step")).cast("int").alias("seq"),
                       F.lit("plan").alias("kind"), F.lit(None).cast("date").alias("month"), "p.sessions"))
    return actual.select("brand", "scope", "scenario", F.col("seq").cast("int"), "kind", "month",
                         "sessions").unionByName(planned)


def lead_lift(plan: DataFrame, inputs: DataFrame, gain: float = rules.CONVERSION_RATE_GAIN) -> DataFrame:
    """Extra monthly leads from added traffic and from a better conversion rate."""
    joined = plan.join(inputs.select("brand", "scope", "conversion_rate"), ["brand", "scope"], "left")
    return joined.select("brand", "scope", "scenario",
                         (F.col("lift") * F.col("conversion_rate")).alias("from_traffic"),
                         (F.col("baseline") * F.lit(gain)).alias("from_conversion"))


def quarter_review(organic: DataFrame, scenarios: DataFrame, quarter: date = date(2026, 4, 1)) -> DataFrame:
    """Whether organic traffic in the quarter from ``quarter`` reached each scenario's growth over the quarter before.

    Both are means over the months with hits, rounded half even; scopes without
    such a month in either quarter or without earlier traffic are left out.
    """
    start = F.lit(quarter)
    later = (F.col("month") >= start) & (F.col("month") < F.add_months(start, 3))
    earlier = (F.col("month") < start) & (F.col("month") >= F.add_months(start, -3))
    means = organic.groupBy("brand", "scope").agg(
        round_half_even(F.avg(F.when(earlier, F.col("sessions"))), 0).cast("bigint").alias("previous"),
        round_half_even(F.avg(F.when(later, F.col("sessions"))), 0).cast("bigint").alias("actual"))
    compared = means.where((F.col("previous") > 0) & F.col("actual").isNotNull()).crossJoin(
        scenarios.select("scenario", "target_pct"))
    target = F.col("previous") + round_half_up(F.col("previous") * F.col("target_pct") / F.lit(100.0)).cast("bigint")
    return compared.withColumn("target", target).select(
        "brand", "scope", "scenario", "previous", "actual", "target", (F.col("actual") - F.col("target")).alias("gap"),
        (F.lit(100.0) * (F.col("actual") - F.col("previous")) / F.col("previous")).alias("growth_pct"),
        (F.col("actual") >= F.col("target")).alias("reached"))
