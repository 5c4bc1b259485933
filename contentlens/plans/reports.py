"""Report entry points: one function per report, taking ``(spark, tables_dir)``.

Each reads the exports in ``tables_dir`` (``<table>.parquet``) and returns the
report as a lazy DataFrame. Reports that share intermediate results within
one call build them once through :class:`contentlens.plans.context.Reports`.
The batch jobs that write tables live in :mod:`contentlens.plans.jobs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contentlens.plans.context import Reports


def event_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per analytics hit from the window floor, with session, path, region, category and assistant."""
    return Reports(spark, tables_dir).event_fact

def search_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URL-level search rows from the window floor with path, month and region."""
    return Reports(spark, tables_dir).search

def month_axis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months with web events per brand: the axis monthly sections are zero-filled over."""
    return Reports(spark, tables_dir).axis

def daily_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic and site search per brand, scope and day."""
    return Reports(spark, tables_dir).daily

def monthly_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic and site search per brand, region and axis month."""
    return Reports(spark, tables_dir).monthly

def category_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views, sessions, engagement and search per region, category and axis month."""
    return Reports(spark, tables_dir).category_monthly

def page_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly measures of every page with hits, per region."""
    return Reports(spark, tables_dir).page_monthly

def top_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most viewed pages per region and category, with their monthly rows."""
    return Reports(spark, tables_dir).top_pages

def monthly_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brand-wide monthly totals with assistant sessions."""
    return Reports(spark, tables_dir).monthly_overview

def views_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly page views with one column per region."""
    return Reports(spark, tables_dir).views_by_region

def attribute_ai_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits of assistant-referred sessions labelled with the session's assistant."""
    return Reports(spark, tables_dir).attributed

def ai_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assistant sessions per brand, scope and day, one column per assistant."""
    return Reports(spark, tables_dir).ai_daily

def ai_source_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assistant sessions per brand, scope, month and assistant."""
    return Reports(spark, tables_dir).ai_source_monthly

def ai_region_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assistant sessions and conversions per brand, region and month."""
    return Reports(spark, tables_dir).ai_region_monthly

def ai_sources_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assistants ranked per region by summed sessions."""
    return Reports(spark, tables_dir).ai_sources_by_region

def ai_category_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assistant sessions and conversions per region, category and month."""
    return Reports(spark, tables_dir).ai_category_monthly

def ai_top_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages with most assistant sessions per brand."""
    return Reports(spark, tables_dir).ai_top_pages

def ai_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assistant sessions, conversions and contact-page lead signal per brand."""
    return Reports(spark, tables_dir).ai_funnel

def ai_referrals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """v1 assistant referrals per assistant, page and month from exact hosts."""
    return Reports(spark, tables_dir).ai_referrals

def ai_referral_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """v1 assistant referral totals per brand, busiest first."""
    return Reports(spark, tables_dir).ai_referral_totals

def market_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """v1 market traffic per month with site-wide search totals."""
    return Reports(spark, tables_dir).market_traffic

def market_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """v1 page rows per country and path with market, category and search metrics."""
    return Reports(spark, tables_dir).market_pages

def market_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """v1 category mart per market."""
    return Reports(spark, tables_dir).market_categories

def market_top_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """v1 top pages mart per market and category."""
    return Reports(spark, tables_dir).market_top_pages

def query_opportunities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """v1 content gap mart: top queries scored by missed clicks."""
    return Reports(spark, tables_dir).query_opportunities

def mart_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A filtered, ordered slice of the v1 top pages mart (Blogs, all markets)."""
    return Reports(spark, tables_dir).mart_slice

def gap_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scope, the search paths with most impressions, with monthly figures."""
    return Reports(spark, tables_dir).gap_candidates

def page_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's top search queries with clicks, CTR and position."""
    return Reports(spark, tables_dir).page_queries

def page_query_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's top search queries with keyword difficulty, and the verdict on its clicks."""
    return Reports(spark, tables_dir).page_query_report

def competing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search queries for which several pages of one brand compete."""
    return Reports(spark, tables_dir).competing_pages

def diagnose_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict per page from its top query."""
    return Reports(spark, tables_dir).diagnose_pages

def optimization_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scope, the pages whose click-through most needs fixing."""
    return Reports(spark, tables_dir).optimization_actions

def uplift_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages eligible for fixes and their summed uplift per scope."""
    return Reports(spark, tables_dir).uplift_inventory

def inbound_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads parsed from form-notification mail."""
    return Reports(spark, tables_dir).leads

def lead_asset_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lead with its asset type."""
    return Reports(spark, tables_dir).lead_asset_types

def lead_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share of lead segments per brand."""
    return Reports(spark, tables_dir).lead_segments

def leads_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genuine leads per asset type, most first."""
    return Reports(spark, tables_dir).leads_by_type

def leads_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genuine and total leads per month."""
    return Reports(spark, tables_dir).leads_by_month

def recent_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest genuine leads per brand."""
    return Reports(spark, tables_dir).recent_leads

def tracker_header_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header row and field columns of each tracker sheet."""
    return Reports(spark, tables_dir).tracker_header_map

def mql_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MQL total, matched and converted per brand."""
    return Reports(spark, tables_dir).mql_summary

def mql_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All MQL records per brand, matched first, then by company."""
    return Reports(spark, tables_dir).mql_roster

def top_lead_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lead descriptions with most genuine leads, with type and MQL count."""
    return Reports(spark, tables_dir).top_lead_assets

def asset_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views, leads and MQL stages of the top lead assets."""
    return Reports(spark, tables_dir).asset_funnel

def lead_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six funnel stages per brand with pass-through rates."""
    return Reports(spark, tables_dir).lead_funnel

def windowed_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """v1 funnel for a month range."""
    return Reports(spark, tables_dir).windowed_funnel

def range_monthly_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly regional traffic prorated to the date range."""
    return Reports(spark, tables_dir).range_monthly_traffic

def spread_months_to_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly regional counts spread evenly over calendar days."""
    return Reports(spark, tables_dir).spread_months_to_days

def range_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend in the date range, daily for short ranges, else monthly."""
    return Reports(spark, tables_dir).range_trend

def range_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scorecard totals per scope for the date range."""
    return Reports(spark, tables_dir).range_totals

def range_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region scorecard for the date range."""
    return Reports(spark, tables_dir).range_regions

def range_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prorated category figures for the date range."""
    return Reports(spark, tables_dir).range_categories

def range_ai_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prorated assistant sessions per category for the date range."""
    return Reports(spark, tables_dir).range_ai_categories

def range_ai_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assistant sessions and shares for the date range."""
    return Reports(spark, tables_dir).range_ai_share

def range_top_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top blog pages for the date range."""
    return Reports(spark, tables_dir).range_top_pages

def range_opportunities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search gap pages for the date range, scored and classed."""
    return Reports(spark, tables_dir).range_opportunities

def slice_presets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily traffic dates tagged with the preset ranges they fall in."""
    return Reports(spark, tables_dir).slice_presets

def organic_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Organic sessions per brand, scope and axis month."""
    return Reports(spark, tables_dir).organic_monthly

def article_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical monthly organic sessions of a blog article per scope."""
    return Reports(spark, tables_dir).article_yield

def organic_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean organic sessions of the last three axis months."""
    return Reports(spark, tables_dir).organic_baseline

def conversion_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion rate per scope with leads per month and MQLs."""
    return Reports(spark, tables_dir).conversion_rates

def velocity_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every planning input per brand and scope."""
    return Reports(spark, tables_dir).velocity_inputs

def velocity_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth plan per brand, scope and scenario."""
    return Reports(spark, tables_dir).velocity_plan

def velocity_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual organic months then three planned points."""
    return Reports(spark, tables_dir).velocity_forecast

def lead_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extra monthly leads per scenario from traffic and conversion."""
    return Reports(spark, tables_dir).lead_lift

def seo_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor response items, or one error row per failed response."""
    return Reports(spark, tables_dir).seo_items

def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible text of each crawled page."""
    return Reports(spark, tables_dir).page_text

def keyword_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Difficulty and search volume per keyword request."""
    return Reports(spark, tables_dir).keyword_metrics

def serp_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First ten organic results per keyword request."""
    return Reports(spark, tables_dir).serp_top

def serp_backlinks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Referring-domain and backlink counts of each top result."""
    return Reports(spark, tables_dir).serp_backlinks

def backlinks_needed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upper median of referring domains over the top results."""
    return Reports(spark, tables_dir).backlinks_needed

def backlink_opportunities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strongest live referring domains of the first two results."""
    return Reports(spark, tables_dir).backlink_opportunities

def competitor_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Our page's text and the first results' texts per request."""
    return Reports(spark, tables_dir).competitor_corpus

def content_term_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms several competitors use and our page lacks."""
    return Reports(spark, tables_dir).content_term_gap

def gap_review_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored review answers parsed into a summary and lists."""
    return Reports(spark, tables_dir).gap_review_parse

def keyword_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One research record per keyword request."""
    return Reports(spark, tables_dir).keyword_report

def feed_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest run, last success and staleness per loader feed."""
    return Reports(spark, tables_dir).feed_freshness

def traffic_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly market traffic between two months, in order."""
    return Reports(spark, tables_dir).traffic_slice

def category_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content categories of one market, most sessions first."""
    return Reports(spark, tables_dir).category_slice

def referral_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All assistant referrals per brand, most sessions first."""
    return Reports(spark, tables_dir).referral_slice

def gap_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The search queries with the greatest opportunity per brand."""
    return Reports(spark, tables_dir).gap_slice

def mql_sheet_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracker sheets, live and archived, that have no usable header row."""
    return Reports(spark, tables_dir).mql_sheet_errors

def mql_first_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every MQL that also sent a form, its first lead."""
    return Reports(spark, tables_dir).mql_first_leads

def range_views_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views per region in a long and a short date range."""
    return Reports(spark, tables_dir).range_views_by_region

def range_region_top_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top pages of every region and category for a date range."""
    return Reports(spark, tables_dir).range_region_top_pages

def quarter_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether organic traffic reached each scenario's growth target over the quarter before."""
    return Reports(spark, tables_dir).quarter_review

def content_conversions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages readers saw before they converted, with each page's share of the credit."""
    return Reports(spark, tables_dir).content_conversions

def monthly_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every page's search figures moved since the month before, and the fix it was due for."""
    return Reports(spark, tables_dir).monthly_review

def account_interest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies behind the leads: people, what they asked for and what sales made of them."""
    return Reports(spark, tables_dir).account_interest
