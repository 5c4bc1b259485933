"""Plan shapes that keep the reports fast on large inputs.

Top-k reports must limit each group before the shuffle, and the event-level
reports must count distinct sessions and users without an expand and keep
Python out of the plan.
"""

from __future__ import annotations

import os

import pytest

from contentlens.plans import reports

TOP_K_REPORTS = ("top_pages", "query_opportunities", "recent_leads", "ai_top_pages", "page_queries",
                 "gap_candidates", "optimization_actions", "market_top_pages", "range_opportunities",
                 "top_lead_assets", "content_term_gap", "backlink_opportunities", "serp_top")
EVENT_REPORTS = ("daily_traffic", "monthly_traffic", "category_monthly", "page_monthly", "attribute_ai_sessions",
                 "ai_daily", "market_traffic", "market_pages", "ai_referrals", "organic_monthly", "article_yield")


def physical_plan(spark, tables_root, name):
    df = getattr(reports, name)(spark, os.path.join(tables_root, "sf0.001"))
    return df._jdf.queryExecution().sparkPlan().toString()


@pytest.mark.parametrize("name", TOP_K_REPORTS)
def test_top_k_limits_groups_before_the_shuffle(spark, tables_root, name):
    plan = physical_plan(spark, tables_root, name)
    assert plan.count("WindowGroupLimit") >= 2 * plan.count("Window [")


@pytest.mark.parametrize("name", EVENT_REPORTS)
def test_event_reports_need_no_expand_and_no_python(spark, tables_root, name):
    plan = physical_plan(spark, tables_root, name)
    assert "Expand" not in plan
    assert "EvalPython" not in plan


def test_range_top_pages_builds_the_pages_once(spark, tables_root):
    assert physical_plan(spark, tables_root, "range_top_pages").count("FileScan parquet") <= 6


def test_assistant_months_do_not_attribute_the_hits_again(spark, tables_root):
    # The hits, their labels and, for either side, the huge sessions, which a run finds once.
    plan = physical_plan(spark, tables_root, "ai_region_monthly")
    assert plan.count("FileScan parquet") <= 4
    # They all read the stored sessions: only storing these reads the hits.
    assert "event_params" not in plan
