"""Shared facts for one reporting run.

``Reports`` reads the exports of one folder and builds each intermediate
result at most once per instance (as a lazy DataFrame). The report functions
in :mod:`contentlens.plans.reports` take ``(spark, tables_dir)`` and pick the
frame they need; the batch jobs reuse one instance across all sections and
store the hot facts with :func:`contentlens.session.stored`.
"""

from __future__ import annotations

from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contentlens import rules
from contentlens.operators import (
    attribution,
    content,
    events,
    freshness,
    funnels,
    journeys,
    keywords,
    leads,
    marts,
    mql,
    ranges,
    search,
    traffic,
    velocity,
)
from contentlens.session import stored
from contentlens.sources import tables


class Reports:
    """Lazily built facts and reports over the exports in ``tables_dir``."""

    def __init__(self, spark: SparkSession, tables_dir: str, *,
                 since: date = rules.WINDOW_START,
                 as_of: datetime = rules.AS_OF,
                 range_start: date = rules.RANGE_START,
                 range_end: date = rules.RANGE_END):
        self.spark = spark
        self.tables_dir = tables_dir
        self.since = since
        self.as_of = as_of
        self.range_start = range_start
        self.range_end = range_end
        self._overrides: dict[str, DataFrame] = {}

    # -- raw tables -------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        return tables.read_table(self.spark, self.tables_dir, name)

    def replace(self, name: str, df: DataFrame) -> None:
        """Use ``df`` in place of a table or fact (for example a checkpointed copy)."""
        self._overrides[name] = df
        self.__dict__[name] = df

    def replaced(self, name: str) -> bool:
        """Whether :meth:`replace` has given a frame for ``name``."""
        return name in self._overrides

    @cached_property
    def brands(self) -> DataFrame:
        return self.table("brands")

    @cached_property
    def inbound_brands(self) -> DataFrame:
        return self.brands.where(F.col("inbound")).select("brand", "domain")

    @cached_property
    def scenarios(self) -> DataFrame:
        return self.table("scenarios")

    # -- traffic facts ----------------------------------------------------
    @cached_property
    def event_fact(self) -> DataFrame:
        return events.flatten_events(tables.scan_web_events(self.spark, self.tables_dir, self.since))

    @cached_property
    def search(self) -> DataFrame:
        return events.search_fact(tables.scan_search_urls(self.spark, self.tables_dir, self.since))

    @cached_property
    def page_search(self) -> DataFrame:
        return events.page_search(self.search)

    @cached_property
    def site(self) -> DataFrame:
        return events.site_fact(tables.scan_search_site(self.spark, self.tables_dir, self.since))

    @cached_property
    def axis(self) -> DataFrame:
        return events.month_axis(self.event_fact)

    @cached_property
    def brands_with_events(self) -> DataFrame:
        # Every hit has an axis row, so the axis's brands are the brands with hits; deriving
        # them from the axis lets a plan that needs both reuse the axis's shuffle.
        return self.axis.select("brand").distinct()

    @cached_property
    def daily(self) -> DataFrame:
        return traffic.daily_traffic(self.event_fact, self.site)

    @cached_property
    def monthly(self) -> DataFrame:
        return traffic.monthly_traffic(self.event_fact, self.site, self.axis)

    @cached_property
    def category_monthly(self) -> DataFrame:
        return content.category_monthly(self.event_fact, self.page_search, self.axis)

    @cached_property
    def page_monthly(self) -> DataFrame:
        return content.page_monthly(self.event_fact, self.page_search, self.axis)

    @cached_property
    def top_pages(self) -> DataFrame:
        # Sessions are counted only for pages that the ranking will keep: a few per brand, region and category.
        viewed = stored(content.most_viewed_pages(self.event_fact), "viewed-pages")
        hits = self.event_fact.join(F.broadcast(viewed), content.PAGE_KEYS, "left_semi")
        pages = content.page_monthly(hits, self.page_search, self.axis)
        # Stored, since the ranking and the monthly rows both read the pages and the hits are far larger.
        return content.top_pages(stored(pages, "page-monthly"))

    @cached_property
    def content_conversions(self) -> DataFrame:
        hits = events.flatten_events(tables.scan_web_events(self.spark, self.tables_dir, self.since), keep=["event_timestamp"])
        # Stored, since the running totals read the steps several times and the hits are far larger.
        return journeys.content_conversions(stored(journeys.reader_steps(hits), "reader-steps"))

    @cached_property
    def monthly_overview(self) -> DataFrame:
        return traffic.monthly_overview(self.monthly, self.ai_region_monthly)

    @cached_property
    def views_by_region(self) -> DataFrame:
        return traffic.views_by_region(self.monthly)

    # -- assistant attribution ------------------------------------------------
    @cached_property
    def attributed(self) -> DataFrame:
        return attribution.attribute_ai_sessions(self.event_fact)

    @cached_property
    def ai_daily(self) -> DataFrame:
        return attribution.ai_daily(self.attributed, self.daily)

    @cached_property
    def ai_source_monthly(self) -> DataFrame:
        return attribution.ai_source_monthly(self.attributed)

    @cached_property
    def ai_region_monthly(self) -> DataFrame:
        if self.replaced("attributed"):
            return attribution.ai_region_monthly(self.attributed)
        # Stored, since the labels, the huge sessions and the counts all read the sessions and the hits are far larger.
        months = stored(attribution.session_months(self.event_fact), "session-months")
        return attribution.ai_region_monthly(
            attribution.attribute_ai_sessions(months, columns=attribution.SESSION_MONTH_COLUMNS))

    @cached_property
    def ai_sources_by_region(self) -> DataFrame:
        return attribution.ai_sources_by_region(self.ai_source_monthly)

    @cached_property
    def ai_category_monthly(self) -> DataFrame:
        return attribution.ai_category_monthly(self.attributed)

    @cached_property
    def ai_top_pages(self) -> DataFrame:
        return attribution.ai_top_pages(self.attributed)

    @cached_property
    def ai_funnel(self) -> DataFrame:
        return attribution.ai_funnel(self.ai_region_monthly, self.ai_top_pages, self.brands_with_events)

    # -- search opportunities --------------------------------------------------
    @cached_property
    def gap_candidates(self) -> DataFrame:
        return search.gap_candidates(self.page_search, self.axis)

    @cached_property
    def query_opportunities(self) -> DataFrame:
        return search.query_opportunities(self.search)

    @cached_property
    def page_queries(self) -> DataFrame:
        return search.page_queries(self.search)

    @cached_property
    def page_query_report(self) -> DataFrame:
        difficulties = keywords.keyword_difficulties(self.table("seo_responses"), self.seo_items)
        return search.page_query_report(self.page_queries, self.diagnose_pages, difficulties)

    @cached_property
    def competing_pages(self) -> DataFrame:
        return search.competing_pages(self.search)

    @cached_property
    def diagnose_pages(self) -> DataFrame:
        return search.diagnose_pages(self.page_queries)

    @cached_property
    def ranked_actions(self) -> DataFrame:
        return search.ranked_actions(self.page_search, self.axis)

    @cached_property
    def optimization_actions(self) -> DataFrame:
        return search.optimization_actions(self.ranked_actions)

    @cached_property
    def monthly_review(self) -> DataFrame:
        return search.monthly_review(self.search, self.optimization_actions)

    @cached_property
    def uplift_inventory(self) -> DataFrame:
        return search.uplift_inventory(self.ranked_actions, self.brands_with_events)

    # -- v1 market marts ---------------------------------------------------------
    @cached_property
    def market_traffic(self) -> DataFrame:
        return marts.market_traffic(self.event_fact, self.site)

    @cached_property
    def market_pages(self) -> DataFrame:
        return marts.market_pages(self.event_fact, self.search)

    @cached_property
    def market_categories(self) -> DataFrame:
        return marts.market_categories(self.market_pages)

    @cached_property
    def market_top_pages(self) -> DataFrame:
        return marts.market_top_pages(self.market_pages)

    @cached_property
    def ai_referrals(self) -> DataFrame:
        return marts.ai_referrals(self.event_fact)

    @cached_property
    def ai_referral_totals(self) -> DataFrame:
        return marts.ai_referral_totals(self.ai_referrals)

    @cached_property
    def mart_slice(self) -> DataFrame:
        return marts.mart_slice(self.market_top_pages)

    @cached_property
    def traffic_slice(self) -> DataFrame:
        return marts.traffic_slice(self.market_traffic, first=rules.SLICE_START, last=rules.SLICE_END)

    @cached_property
    def category_slice(self) -> DataFrame:
        return marts.category_slice(self.market_categories, market="USA")

    @cached_property
    def referral_slice(self) -> DataFrame:
        return marts.referral_slice(self.ai_referrals)

    @cached_property
    def gap_slice(self) -> DataFrame:
        return marts.gap_slice(self.query_opportunities)

    # -- leads and MQLs ----------------------------------------------------------
    @cached_property
    def leads(self) -> DataFrame:
        return leads.inbound_leads(self.table("form_messages"), self.brands, self.as_of)

    @cached_property
    def lead_asset_types(self) -> DataFrame:
        return leads.lead_asset_types(self.leads)

    @cached_property
    def lead_segments(self) -> DataFrame:
        return leads.lead_segments(self.leads, self.brands)

    @cached_property
    def leads_by_type(self) -> DataFrame:
        return leads.leads_by_type(self.lead_asset_types)

    @cached_property
    def leads_by_month(self) -> DataFrame:
        return leads.leads_by_month(self.leads)

    @cached_property
    def recent_leads(self) -> DataFrame:
        return leads.recent_leads(self.leads)

    @cached_property
    def located_sheets(self) -> DataFrame:
        return mql.locate_headers(self.table("tracker_export"))

    @cached_property
    def tracker_header_map(self) -> DataFrame:
        return mql.tracker_header_map(self.located_sheets)

    @cached_property
    def mqls(self) -> DataFrame:
        return mql.mql_records(mql.tracker_records(self.located_sheets), self.leads, self.as_of)

    @cached_property
    def mql_summary(self) -> DataFrame:
        return mql.mql_summary(self.mqls)

    @cached_property
    def mql_sheet_errors(self) -> DataFrame:
        return mql.sheets_without_header(self.table("tracker_export"), self.table("tracker_archive"))

    @cached_property
    def mql_first_leads(self) -> DataFrame:
        return mql.mql_first_leads(self.mqls, self.leads)

    @cached_property
    def account_interest(self) -> DataFrame:
        return mql.account_interest(self.leads, self.mqls, self.brands)

    @cached_property
    def mql_roster(self) -> DataFrame:
        return funnels.mql_roster(self.mqls)

    @cached_property
    def top_lead_assets(self) -> DataFrame:
        return leads.top_lead_assets(self.leads, self.mql_summary)

    @cached_property
    def asset_funnel(self) -> DataFrame:
        return funnels.asset_funnel(self.top_lead_assets)

    @cached_property
    def lead_funnel(self) -> DataFrame:
        return funnels.lead_funnel(self.monthly_overview, self.leads, self.mqls, self.mql_summary, self.brands)

    @cached_property
    def windowed_funnel(self) -> DataFrame:
        return funnels.windowed_funnel(self.market_traffic, self.leads, self.mqls, self.brands,
                                       rules.FUNNEL_START, rules.FUNNEL_END)

    # -- date ranges ---------------------------------------------------------------
    @cached_property
    def month_weights(self) -> DataFrame:
        return ranges.month_weights(self.daily, self.range_start, self.range_end)

    @cached_property
    def range_monthly_traffic(self) -> DataFrame:
        return ranges.range_monthly_traffic(self.monthly, self.month_weights)

    @cached_property
    def spread_months_to_days(self) -> DataFrame:
        return ranges.spread_months_to_days(self.monthly)

    @cached_property
    def range_trend(self) -> DataFrame:
        return ranges.range_trend(self.daily, self.ai_daily, self.range_start, self.range_end)

    @cached_property
    def range_totals(self) -> DataFrame:
        return ranges.range_totals(self.daily, self.ai_daily, self.range_start, self.range_end)

    @cached_property
    def range_regions(self) -> DataFrame:
        return ranges.range_regions(self.daily, self.range_start, self.range_end)

    @cached_property
    def range_categories(self) -> DataFrame:
        return ranges.range_categories(self.category_monthly, self.month_weights)

    @cached_property
    def range_ai_categories(self) -> DataFrame:
        return ranges.range_ai_categories(self.ai_category_monthly, self.month_weights)

    @cached_property
    def range_ai_share(self) -> DataFrame:
        return ranges.range_ai_share(self.ai_daily, self.range_start, self.range_end)

    @cached_property
    def range_top_pages(self) -> DataFrame:
        return ranges.range_top_pages(self.top_pages, self.month_weights)

    @cached_property
    def range_views_by_region(self) -> DataFrame:
        return ranges.range_views_by_region(self.daily, [(self.range_start, self.range_end), rules.SHORT_RANGE])

    @cached_property
    def range_region_top_pages(self) -> DataFrame:
        return ranges.range_region_top_pages(self.top_pages, self.month_weights)

    @cached_property
    def range_opportunities(self) -> DataFrame:
        return ranges.range_opportunities(self.gap_candidates, self.month_weights)

    @cached_property
    def slice_presets(self) -> DataFrame:
        return ranges.slice_presets(self.daily, self.axis)

    # -- growth planning -------------------------------------------------------------
    @cached_property
    def organic_monthly(self) -> DataFrame:
        return velocity.organic_monthly(self.event_fact, self.axis)

    @cached_property
    def article_yield(self) -> DataFrame:
        return velocity.article_yield(self.event_fact, self.brands_with_events)

    @cached_property
    def organic_baseline(self) -> DataFrame:
        return velocity.organic_baseline(self.organic_monthly, self.axis)

    @cached_property
    def conversion_rates(self) -> DataFrame:
        return velocity.conversion_rates(self.monthly, self.leads, self.mqls, self.axis, self.brands)

    @cached_property
    def velocity_inputs(self) -> DataFrame:
        return velocity.velocity_inputs(self.brands_with_events, self.organic_baseline, self.article_yield,
                                        self.uplift_inventory, self.conversion_rates, self.optimization_actions)

    @cached_property
    def velocity_plan(self) -> DataFrame:
        return velocity.velocity_plan(self.velocity_inputs, self.scenarios)

    @cached_property
    def velocity_forecast(self) -> DataFrame:
        return velocity.velocity_forecast(self.velocity_plan, self.organic_monthly, self.axis)

    @cached_property
    def quarter_review(self) -> DataFrame:
        return velocity.quarter_review(self.organic_monthly, self.scenarios)

    @cached_property
    def lead_lift(self) -> DataFrame:
        return velocity.lead_lift(self.velocity_plan, self.velocity_inputs)

    # -- keyword research ----------------------------------------------------------------
    @cached_property
    def keyword_requests(self) -> DataFrame:
        return self.table("keyword_requests")

    @cached_property
    def seo_items(self) -> DataFrame:
        return keywords.seo_items(self.table("seo_responses"))

    @cached_property
    def page_text(self) -> DataFrame:
        return keywords.page_text(self.table("crawled_pages"))

    @cached_property
    def keyword_metrics(self) -> DataFrame:
        return keywords.keyword_metrics(self.keyword_requests, self.seo_items)

    @cached_property
    def serp_top(self) -> DataFrame:
        return keywords.serp_top(self.keyword_requests, self.seo_items)

    @cached_property
    def serp_backlinks(self) -> DataFrame:
        return keywords.serp_backlinks(self.serp_top, self.seo_items)

    @cached_property
    def backlinks_needed(self) -> DataFrame:
        return keywords.backlinks_needed(self.keyword_requests, self.serp_backlinks)

    @cached_property
    def backlink_opportunities(self) -> DataFrame:
        return keywords.backlink_opportunities(self.serp_top, self.seo_items)

    @cached_property
    def request_pages(self) -> DataFrame:
        return keywords.request_pages(self.keyword_requests, self.serp_top, self.page_text)

    @cached_property
    def competitor_corpus(self) -> DataFrame:
        return keywords.competitor_corpus(self.request_pages)

    @cached_property
    def content_term_gap(self) -> DataFrame:
        return keywords.content_term_gap(self.competitor_corpus)

    @cached_property
    def gap_review_parse(self) -> DataFrame:
        return keywords.gap_review_parse(self.table("gap_reviews"))

    @cached_property
    def keyword_report(self) -> DataFrame:
        return keywords.keyword_report(self.keyword_requests, self.keyword_metrics, self.backlinks_needed,
                                       self.serp_top, self.request_pages, self.backlink_opportunities,
                                       self.content_term_gap, self.gap_review_parse)

    # -- operations -------------------------------------------------------------------------
    @cached_property
    def feed_freshness(self) -> DataFrame:
        return freshness.feed_freshness(self.table("load_log"), self.as_of)
