"""Inbound leads parsed from form-notification mail, and the lead reports.

Parsing is a chain of built-in string expressions over the header array
(first header of a name wins, ignoring case); no mail library runs per row.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contentlens import rules
from contentlens.functions import asset_type, trim_whitespace, utc_date
from contentlens.functions.columns import WHITESPACE_CLASS
from contentlens.functions.text import parse_mail_date

LEAD_COLUMNS = ("brand", "id", "email", "description", "segment", "domain", "received_at", "raw_subject")


def mail_header(headers: str | Column, name: str) -> Column:
    """Value of the first header called ``name``, ignoring case."""
    h = F.col(headers) if isinstance(headers, str) else headers
    return F.get(F.filter(h, lambda x: F.lower(x["name"]) == F.lit(name.lower())), 0)["value"]


def form_mail(messages: DataFrame, brands: DataFrame, as_of: datetime = rules.AS_OF,
              days: int = rules.INBOUND_LOOKBACK_DAYS) -> DataFrame:
    """Form notifications of inbound brands within the lookback, one row per (brand, id).

    Keeps mail whose Subject contains the form marker and whose From contains the
    notifier address, both ignoring case. Redelivered copies of an id collapse to one.
    """
    floor_ms = int((as_of - timedelta(days=days)).timestamp() * 1000)
    headers = F.col("payload.headers")
    mail = (messages.join(brands.where(F.col("inbound")).select("brand", "domain"), "brand")
            .where(F.col("internalDate").cast("bigint") >= F.lit(floor_ms))
            .select("brand", "id", "domain",
                    F.col("internalDate").cast("bigint").alias("internal_ms"),
                    mail_header(headers, "Subject").alias("subject"),
                    mail_header(headers, "From").alias("sender"),
                    mail_header(headers, "Date").alias("date_header")))
    mail = mail.where(F.lower("subject").contains(rules.FORM_SUBJECT_MARKER)
                      & F.lower("sender").contains(rules.FORM_SENDER_MARKER))
    return mail.dropDuplicates(["brand", "id"])


def parse_leads(mail: DataFrame) -> DataFrame:
    """Description, email, segment, domain and receive time of each form mail.

    The subject prefix is removed (any case) and the rest split at the last
    ``' - '``; a tail that is a valid address is the email. Otherwise the whole
    remainder is the description and a placeholder address keeps the lead.
    """
    prefix = rules.FORM_SUBJECT_PREFIX_REGEX + WHITESPACE_CLASS + "*"
    body = trim_whitespace(F.regexp_replace(F.col("subject"), prefix, ""))
    parts = mail.withColumn("body", body).withColumn(
        "has_sep", F.col("body").contains(" - "))
    head = F.regexp_extract(F.col("body"), r"(?s)^(.*) - (.*)$", 1)
    tail = F.regexp_extract(F.col("body"), r"(?s)^(.*) - (.*)$", 2)
    candidate = F.lower(trim_whitespace(tail))
    # White space in the address rule means Python's str.isspace(), control separators included.
    email_rx = rules.LEAD_EMAIL_REGEX.replace(r"\s", WHITESPACE_CLASS[1:-1])
    valid = F.col("has_sep") & candidate.rlike(email_rx)
    parts = parts.select(
        "*",
        F.when(valid, candidate).alias("parsed_email"),
        F.when(valid, trim_whitespace(head)).otherwise(F.col("body")).alias("description"),
    )
    email = F.coalesce(F.col("parsed_email"), F.concat(F.lit("unknown+"), F.col("id"), F.lit("@no-email.local")))
    lead_domain = F.when(F.col("parsed_email").isNotNull(),
                         F.substring_index(F.col("parsed_email"), "@", -1)).otherwise(F.lit(""))
    out = parts.select(
        "brand", "id", email.alias("email"), "description",
        F.when(F.col("parsed_email").isNotNull() & (lead_domain == F.col("domain")), F.lit("Internal"))
         .otherwise(F.lit("Genuine")).alias("segment"),
        lead_domain.alias("domain"),
        F.coalesce(parse_mail_date("date_header"), F.timestamp_millis("internal_ms")).alias("received_at"),
        F.col("subject").alias("raw_subject"),
    )
    return out


def inbound_leads(messages: DataFrame, brands: DataFrame, as_of: datetime = rules.AS_OF,
                  days: int = rules.INBOUND_LOOKBACK_DAYS) -> DataFrame:
    """Leads of inbound brands from the mailbox export."""
    return parse_leads(form_mail(messages, brands, as_of, days))


def lead_asset_types(leads: DataFrame) -> DataFrame:
    """Each lead with an asset type from keywords in its description."""
    return leads.select("brand", "id", "description", "segment", asset_type("description").alias("asset_type"))


def lead_segments(leads: DataFrame, brands: DataFrame) -> DataFrame:
    """Count and share of Genuine, Internal and Spam leads per inbound brand, zero-filled."""
    spine = (brands.where(F.col("inbound")).select("brand")
             .withColumn("segment", F.explode(F.array(*[F.lit(s) for s in rules.LEAD_SEGMENTS]))))
    counts = leads.groupBy("brand", "segment").agg(F.count(F.lit(1)).alias("leads"))
    out = spine.join(counts, ["brand", "segment"], "left").fillna(0, subset=["leads"])
    total = F.sum("leads").over(Window.partitionBy("brand"))
    share = F.coalesce(F.try_divide(F.col("leads").cast("double"), total.cast("double")), F.lit(0.0))
    return out.select("brand", "segment", F.col("leads").cast("bigint"), share.alias("share"))


def leads_by_type(typed_leads: DataFrame) -> DataFrame:
    """Genuine leads per brand and asset type, most first."""
    counts = (typed_leads.where(F.col("segment") == "Genuine")
              .groupBy("brand", "asset_type").agg(F.count(F.lit(1)).alias("leads")))
    w = Window.partitionBy("brand").orderBy(F.desc("leads"), F.asc("asset_type"))
    return counts.select("brand", F.row_number().over(w).alias("rank"), "asset_type", "leads")


def leads_by_month(leads: DataFrame) -> DataFrame:
    """Genuine and total leads per brand and month of receipt (UTC)."""
    dated = leads.where(F.col("received_at").isNotNull()).withColumn(
        "month", F.trunc(utc_date("received_at"), "month"))
    return dated.groupBy("brand", "month").agg(
        F.count_if(F.col("segment") == "Genuine").alias("genuine"),
        F.count(F.lit(1)).alias("total"))


def recent_leads(leads: DataFrame, k: int = rules.RECENT_LEADS_K) -> DataFrame:
    """The ``k`` latest genuine leads per brand (unknown receive times first)."""
    w = Window.partitionBy("brand").orderBy(F.desc_nulls_first("received_at"), F.asc("id"))
    top = (leads.where(F.col("segment") == "Genuine")
           .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k))
    return top.select("brand", "rank", "id", "email", "description", "received_at")


def lead_asset(description: str | Column, chars: int = rules.LEAD_ASSET_CHARS) -> Column:
    """Description trimmed and cut to ``chars`` characters, '(blank)' when empty."""
    cut = F.substring(trim_whitespace(F.coalesce(F.col(description) if isinstance(description, str)
                                                 else description, F.lit(""))), 1, chars)
    return F.when(cut == "", F.lit("(blank)")).otherwise(cut)


def top_lead_assets(leads: DataFrame, mql_summary: DataFrame, k: int = rules.TOP_LEAD_ASSETS_K) -> DataFrame:
    """The ``k`` assets with most genuine leads per brand, with type and MQL count.

    Every Contact Us asset carries the brand's whole matched-MQL count.
    """
    counts = (leads.where(F.col("segment") == "Genuine")
              .groupBy("brand", lead_asset("description").alias("asset"))
              .agg(F.count(F.lit(1)).alias("leads")))
    w = Window.partitionBy("brand").orderBy(F.desc("leads"), F.asc("asset"))
    top = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    top = top.withColumn("asset_type", asset_type("asset")).join(
        mql_summary.select("brand", "matched"), "brand", "left")
    mqls = F.when(F.col("asset_type") == "Contact Us", F.coalesce(F.col("matched"), F.lit(0))).otherwise(F.lit(0))
    return top.select("brand", "rank", "asset", "asset_type", "leads", mqls.cast("bigint").alias("mqls"))
