"""Funnels from sessions to converted MQLs, and the MQL roster."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contentlens.functions import utc_date
from contentlens.operators.ranking import rank_by


def _stages(brands: DataFrame, stages: list[tuple[int, str, DataFrame]]) -> DataFrame:
    """Stack per-brand totals ``(stage_no, stage, df[brand, value])`` onto every brand."""
    parts = []
    for no, name, values in stages:
        part = (brands.join(values, "brand", "left")
                .select("brand", F.lit(no).alias("stage_no"), F.lit(name).alias("stage"),
                        F.coalesce(F.col("value"), F.lit(0)).cast("bigint").alias("value")))
        parts.append(part)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _with_rates(stages: DataFrame, zero_rate: float | None) -> DataFrame:
    """rate = value / previous stage's value; first stage null, ``zero_rate`` after a 0 or null."""
    w = Window.partitionBy("brand").orderBy("stage_no")
    prev = F.lag("value").over(w)
    fallback = F.lit(zero_rate).cast("double")
    rate = (F.when(F.col("stage_no") == 1, F.lit(None).cast("double"))
            .when(prev.isNull() | (prev == 0), fallback)
            .otherwise(F.col("value").cast("double") / prev.cast("double")))
    return stages.withColumn("rate", rate)


def _count(df: DataFrame, name: str = "value") -> DataFrame:
    return df.groupBy("brand").agg(F.count(F.lit(1)).alias(name))


def lead_funnel(overview: DataFrame, leads: DataFrame, mqls: DataFrame, summary: DataFrame,
                brands: DataFrame) -> DataFrame:
    """Six stages per brand: sessions, form submits, submissions, genuine leads, MQLs, converted.

    Brands without inbound mail get only the first two stages. Rates may exceed 1.
    """
    traffic = overview.groupBy("brand").agg(F.sum("sessions").alias("sessions"),
                                            F.sum("conversions").alias("form_submits"))
    all_brands = brands.select("brand")
    inbound = brands.where(F.col("inbound")).select("brand")
    first = _stages(all_brands, [
        (1, "sessions", traffic.select("brand", F.col("sessions").alias("value"))),
        (2, "form_submits", traffic.select("brand", F.col("form_submits").alias("value"))),
    ])
    rest = _stages(inbound, [
        (3, "submissions", _count(leads)),
        (4, "genuine_leads", _count(leads.where(F.col("segment") == "Genuine"))),
        (5, "mqls", _count(mqls)),
        (6, "converted", summary.select("brand", F.col("converted").alias("value"))),
    ])
    return _with_rates(first.unionByName(rest), None).select("brand", "stage_no", "stage", "value", "rate")


def windowed_funnel(market_traffic: DataFrame, leads: DataFrame, mqls: DataFrame, brands: DataFrame,
                    start: date, end: date) -> DataFrame:
    """v1 funnel for months ``start`` to ``end`` inclusive: sessions, inbound and genuine
    leads, MQLs and matched MQLs. The MQL stages ignore the range."""
    lo, hi = F.trunc(F.lit(start), "month"), F.trunc(F.lit(end), "month")
    sessions = (market_traffic.where(F.col("month").between(lo, hi))
                .groupBy("brand").agg(F.sum("sessions").alias("value")))
    lead_month = F.trunc(utc_date("received_at"), "month")
    in_range = leads.where(F.col("received_at").isNotNull() & lead_month.between(lo, hi))
    stages = _stages(brands.select("brand"), [
        (1, "sessions", sessions),
        (2, "inbound_leads", _count(in_range)),
        (3, "genuine_leads", _count(in_range.where(F.col("segment") == "Genuine"))),
        (4, "mqls", _count(mqls)),
        (5, "matched_mqls", _count(mqls.where(F.col("matched_lead")))),
    ])
    return stages.select("brand", "stage_no", "stage", "value")


def asset_funnel(top_assets: DataFrame) -> DataFrame:
    """Views, leads and MQL stages for assets with at least two leads or any MQL.

    Views are unknown (null); a step after a null or zero stage has rate 0.
    """
    kept = top_assets.where((F.col("leads") >= 2) | (F.col("mqls") > 0))
    stages = kept.select("brand", "asset", F.explode(F.array(
        F.struct(F.lit(1).alias("stage_no"), F.lit("views").alias("stage"), F.lit(None).cast("bigint").alias("value")),
        F.struct(F.lit(2).alias("stage_no"), F.lit("leads").alias("stage"), F.col("leads").cast("bigint").alias("value")),
        F.struct(F.lit(3).alias("stage_no"), F.lit("mqls").alias("stage"), F.col("mqls").cast("bigint").alias("value")),
    )).alias("s")).select("brand", "asset", "s.*")
    w = Window.partitionBy("brand", "asset").orderBy("stage_no")
    prev = F.lag("value").over(w)
    rate = (F.when(F.col("stage_no") == 1, F.lit(None).cast("double"))
            .when(prev.isNull() | (prev == 0), F.lit(0.0))
            .otherwise(F.col("value").cast("double") / prev.cast("double")))
    return stages.select("brand", "asset", "stage_no", "stage", "value", rate.alias("rate"))


def mql_roster(mqls: DataFrame) -> DataFrame:
    """All MQL records per brand: matched first, then company (nulls last), then email."""
    # The first letters of the company, or of the email where there is none, never fall along the order.
    bucket = F.struct((~F.col("matched_lead")).alias("unmatched"), F.col("company").isNull().alias("unnamed"),
                      F.substring(F.coalesce("company", "email"), 1, 3).alias("letters"))
    ranked = rank_by(mqls, ["brand"], [F.desc("matched_lead"), F.asc_nulls_last("company"), F.asc("email")], bucket)
    return ranked.select("brand", "rank", "email", "name", "company", "status", "owner", "matched_lead")
