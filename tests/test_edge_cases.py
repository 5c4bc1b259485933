"""Hand-built edge cases for classifiers, parsers, thresholds and planning arithmetic.

All rows here are made up for the tests: brands, addresses, pages and mail.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from contentlens import rules, schemas
from contentlens.functions import (
    asset_type,
    category_by_pattern,
    category_by_prefix,
    market_of_country,
    region_of_country_name,
    round_half_even,
    url_path,
)
from contentlens.functions.text import parse_mail_date, visible_text
from contentlens.operators import (
    attribution,
    content,
    events,
    freshness,
    funnels,
    keywords,
    leads,
    marts,
    mql,
    ranges,
    search,
    velocity,
)
from contentlens.plans import context


def one_column(spark, values, name="v", dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {dtype}")


def test_url_path(spark):
    df = one_column(spark, ["https://a.example/Blog/x/?u=1#t", "https://a.example", "http://b.example/p#f", None])
    got = [r[0] for r in df.select(url_path("v")).collect()]
    assert got == ["/Blog/x/", "", "/p", None]


def test_regions_and_markets(spark):
    df = one_column(spark, ["United Kingdom", "Egypt", None, "United States ", "Czechia"])
    got = [tuple(r) for r in df.select(region_of_country_name("v"), market_of_country("v")).collect()]
    assert got == [("Europe", "UK"), ("MENA", "Other"), ("RoW", "Other"), ("RoW", "USA"), ("Europe", "Other")]


def test_categories(spark):
    df = one_column(spark, ["", "/Blog/x", "/services-old", "/blogger", "/", None, "/blogs/", "/Case-Study/a/"])
    got = [tuple(r) for r in df.select(category_by_pattern("v"), category_by_prefix("v")).collect()]
    assert got == [
        ("Home/Root", "Other"), ("Other Content", "Blogs"), ("Service Pages", "Other"),
        ("Other Content", "Other"), ("Home/Root", "Homepage"), ("Other Content", "Other"),
        ("Blogs", "Blogs"), ("Other Content", "Case Studies"),
    ]


def test_asset_types(spark):
    df = one_column(spark, ["Contact us about the webinar", "Download the E-Book", "", None, "Case Study: X",
                            "Subscribe to updates"])
    got = [r[0] for r in df.select(asset_type("v")).collect()]
    assert got == ["Webinar", "eBook", "Other", "Other", "Case Study", "Newsletter"]


def test_round_half_even_on_scaled_value(spark):
    df = one_column(spark, [2.675, 0.125, 2.5, 3.5, -1.25], dtype="double")
    got = [tuple(r) for r in df.select(round_half_even("v", 2), round_half_even("v", 0)).collect()]
    assert got == [(2.68, 3.0), (0.12, 0.0), (2.5, 2.0), (3.5, 4.0), (-1.25, -1.0)]


def test_mail_dates(spark):
    df = one_column(spark, ["Wed, 1 Oct 2025 07:16:47 +0000", "Thu, 02 Oct 2025 00:17:35 +0000 (UTC)",
                            "Thu, 9 Oct 2025 09:36:43 GMT", "11 Oct 2025 09:11:26 -0500", "junk", "", None,
                            "2026-13-45"])
    got = [r[0] for r in df.select(parse_mail_date("v")).collect()]
    assert got[:4] == [datetime(2025, 10, 1, 7, 16, 47), datetime(2025, 10, 2, 0, 17, 35),
                       datetime(2025, 10, 9, 9, 36, 43), datetime(2025, 10, 11, 14, 11, 26)]
    assert got[4:] == [None, None, None, None]


def test_page_text(spark):
    rows = [("u1", 200, "<head>t</head><p>a &amp;  b</p><!-- c -->"),
            ("u2", 404, "<p>x</p>"),
            ("u3", 200, None),
            ("u4", 200, "<SCRIPT>var x;</script>Hi&nbsp;there<svg><g/></svg>&#65;\n\tend")]
    df = spark.createDataFrame(rows, "url string, status_code int, html string")
    got = [r[0] for r in df.select(visible_text("html", "status_code", 7000)).collect()]
    assert got == ["a & b", "", "", "Hi there A end"]


def _mail(brand, mid, subject, sender="Site Forms <forms@notify.a.example>", date_header=None,
          internal="1772000000000"):
    headers = [("From", sender), ("Subject", subject)]
    if date_header is not None:
        headers.append(("Date", date_header))
    return (brand, mid, mid, internal, (headers,))


def test_inbound_leads(spark):
    # Made-up form notifications.
    msgs = [
        _mail("a", "m1", "New Form Entry: AI - Guide - Pat@B.example", date_header="Mon, 2 Mar 2026 10:00:00 GMT"),
        _mail("a", "m2", "new form entry: Contact - nobody"),
        _mail("a", "m3", "New Form Entry: Demo - me@a.example"),
        _mail("a", "m4", "Re: hello"),
        _mail("a", "m5", "New Form Entry: X - y@z.example", sender="other@mail.example"),
        _mail("a", "m6", "New Form Entry: Old - o@z.example", internal="1700000000000"),
        _mail("a", "m1", "New Form Entry: AI - Guide - Pat@B.example", date_header="Mon, 2 Mar 2026 10:00:00 GMT"),
        _mail("b", "m7", "New Form Entry: Y - y@z.example"),
    ]
    messages = spark.createDataFrame(msgs, schemas.FORM_MESSAGES)
    brands = spark.createDataFrame([("a", "A", "a.example", "e", "s", True), ("b", "B", "b.example", "e", "s", False)],
                                   schemas.BRANDS)
    got = {r["id"]: r for r in leads.inbound_leads(messages, brands).collect()}
    assert sorted(got) == ["m1", "m2", "m3"]
    assert (got["m1"]["description"], got["m1"]["email"], got["m1"]["domain"]) == ("AI - Guide", "pat@b.example",
                                                                                    "b.example")
    assert got["m1"]["received_at"] == datetime(2026, 3, 2, 10, 0)
    assert (got["m2"]["description"], got["m2"]["email"], got["m2"]["segment"], got["m2"]["domain"]) == (
        "Contact - nobody", "unknown+m2@no-email.local", "Genuine", "")
    assert got["m2"]["received_at"] == datetime.fromtimestamp(1772000000, tz=timezone.utc).replace(tzinfo=None)
    assert got["m3"]["segment"] == "Internal"


def test_tracker_header_and_records(spark):
    # Made-up tracker sheets.
    sheets = [
        ("a", "s1", "Sheet1", [["MQL tracker"], [], ["Company Name", "Full Name", "Email", "Stage"],
                               ["Acme", "Pat", " a@x.example then B@Y.example ", "Disqualified"],
                               ["Beta", "", "n/a", "New"],
                               ["Gamma", "Sam", "c@x.example"]]),
        ("a", "s2", "Sheet1", [[], [], [], [], [], [], ["Email"], ["d@x.example"]]),
    ]
    df = spark.createDataFrame(sheets, schemas.TRACKER_EXPORT)
    located = mql.locate_headers(df)
    header = {(r["sheet_id"], r["field"]): (r["header_row"], r["column_index"])
              for r in mql.tracker_header_map(located).collect()}
    assert header[("s1", "name")] == (2, 0)
    assert header[("s1", "company")] == (2, 0)
    assert header[("s1", "email")] == (2, 2)
    assert header[("s1", "status")] == (2, 3)
    assert ("s1", "owner") not in header
    assert header[("s2", "error")] == (None, None)
    recs = {r["email"]: r for r in mql.tracker_records(located).collect()}
    assert sorted(recs) == ["b@y.example", "c@x.example"]
    assert recs["b@y.example"]["status"] == "Disqualified"
    assert recs["c@x.example"]["status"] is None
    assert recs["b@y.example"]["raw"]["Email"] == "a@x.example then B@Y.example"


def test_converted_statuses(spark):
    df = spark.createDataFrame([("a", "e1", "Disqualified", True), ("a", "e2", "Closed lost", False),
                                ("a", "e3", "New", True), ("a", "e4", None, False)],
                               "brand string, email string, status string, matched_lead boolean")
    row = mql.mql_summary(df).collect()[0]
    assert (row["total"], row["matched"], row["converted"]) == (4, 2, 2)


def _hit(session_id, source, name="page_view", country="United States", user="u1", day="20260105",
         location="https://a.example/blog/x"):
    params = []
    if session_id is not None:
        params.append(("ga_session_id", (None, session_id, None)))
    params += [("source", (source, None, None)), ("page_location", (location, None, None))]
    return ("a", day, 0, name, user, (country,), ("google", "organic"), params)


def test_attribution_greatest_label_and_loose_hits(spark):
    rows = [_hit(1, "chatgpt.com"), _hit(1, "gemini.google.com"), _hit(1, "google", name="form_submit"),
            _hit(None, "claude.ai"), _hit(None, "claude.ai"), _hit(None, "google"), _hit(2, "google")]
    fact = events.flatten_events(spark.createDataFrame(rows, schemas.WEB_EVENTS))
    att = attribution.attribute_ai_sessions(fact).collect()
    labelled = [r["assistant"] for r in att if r["session"] is not None]
    assert labelled == ["Gemini"] * 3
    assert [r["assistant"] for r in att if r["session"] is None] == ["Claude", "Claude"]


def test_article_yield_median(spark):
    # Three made-up articles with monthly organic sessions [2, 4], [10], [5].
    rows = []
    for path, months in (("/blog/a", [2, 4]), ("/blog/b", [10]), ("/blog/c", [5])):
        for m, n in enumerate(months, start=1):
            for i in range(n):
                rows.append(_hit(100 * m + i, "google", user=f"{path}{m}{i}", day=f"2026{m:02d}10",
                                 location="https://a.example" + path))
    fact = events.flatten_events(spark.createDataFrame(rows, schemas.WEB_EVENTS))
    brands = spark.createDataFrame([("a",)], "brand string")
    got = {r["scope"]: r for r in velocity.article_yield(fact, brands).collect()}
    assert (got["USA"]["median"], got["USA"]["mean"], got["USA"]["articles"]) == (6.5, 6.5, 2)
    assert (got["MENA"]["median"], got["MENA"]["mean"], got["MENA"]["articles"]) == (0.0, 0.0, 0)


def test_article_yield_reads_the_hits_once(spark, tmp_path):
    made_up = spark.createDataFrame([_hit(1, "google", location="https://a.example/blog/a")], schemas.WEB_EVENTS)
    made_up.write.parquet(str(tmp_path / "hits"))
    fact = events.flatten_events(spark.read.parquet(str(tmp_path / "hits")))
    plan = velocity.article_yield(fact, spark.createDataFrame([("a",)], "brand string"))._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan parquet") == 1


def test_top_pages_have_sessions_counted_for_no_other_page(spark, tmp_path, monkeypatch):
    # Twelve made-up articles; the n-th has n views.
    rows = [_hit(i, "google", location=f"https://a.example/blog/p{n:02d}") for n in range(1, 13) for i in range(n)]
    spark.createDataFrame(rows, schemas.WEB_EVENTS).write.parquet(str(tmp_path / "web_events.parquet"))
    spark.createDataFrame([], schemas.SEARCH_URLS).write.parquet(str(tmp_path / "search_urls.parquet"))
    counted = []
    page_monthly = content.page_monthly
    monkeypatch.setattr(content, "page_monthly", lambda *a: counted.append(page_monthly(*a)) or counted[-1])
    got = context.Reports(spark, str(tmp_path)).top_pages.orderBy("rank").collect()
    expected = [(rank, f"/blog/p{13 - rank:02d}", 13 - rank, 13 - rank) for rank in range(1, rules.TOP_PAGES_K + 1)]
    assert [(r["rank"], r["path"], r["views"], r["sessions"]) for r in got] == expected
    assert counted[0].count() == rules.TOP_PAGES_K


def test_optimization_thresholds(spark):
    rows = [("a", date(2026, 1, 5), date(2026, 1, 1), "u", "/p1", "q", "usa", "USA", 6000, 60, 18000),
            ("a", date(2026, 1, 5), date(2026, 1, 1), "u", "/p2", "q", "usa", "USA", 599, 0, 0),
            ("a", date(2026, 1, 5), date(2026, 1, 1), "u", "/p3", "q", "usa", "USA", 6000, 180, 0),
            ("a", date(2026, 1, 5), date(2026, 1, 1), "u", "/p4", "q", "usa", "USA", 6000, 0, 6000 * 19)]
    fact = spark.createDataFrame(rows, "brand string, data_date date, month date, url string, path string, "
                                       "query string, country string, region string, impressions bigint, "
                                       "clicks bigint, sum_position bigint")
    axis = spark.createDataFrame([("a", date(2026, 1, 1))], "brand string, month date")
    acts = search.optimization_actions(search.ranked_actions(fact, axis))
    got = {(r["scope"], r["path"]): r for r in acts.collect()}
    assert sorted(got) == [("All", "/p1"), ("USA", "/p1")]
    r = got[("USA", "/p1")]
    assert (r["position"], r["uplift"], r["play"]) == (4.0, 30, "Striking distance")


def test_query_opportunity_weights(spark):
    rows = [("a", date(2026, 1, 5), date(2026, 1, 1), "u", "/p", "q20", "usa", "USA", 1000, 20, 1000 * 19),
            ("a", date(2026, 1, 5), date(2026, 1, 1), "u", "/p", "q21", "usa", "USA", 1000, 20, 1000 * 20)]
    fact = spark.createDataFrame(rows, "brand string, data_date date, month date, url string, path string, "
                                       "query string, country string, region string, impressions bigint, "
                                       "clicks bigint, sum_position bigint")
    got = {r["query"]: r["opportunity"] for r in search.query_opportunities(fact).collect()}
    assert got == {"q20": 980.0, "q21": 392.0}


def test_backlinks_upper_median(spark):
    reqs = spark.createDataFrame([("r1", "a", "kw", None, None), ("r2", "a", "  ", None, None)],
                                 schemas.KEYWORD_REQUESTS)
    bl = spark.createDataFrame([("r1", i, f"u{i}", v, None) for i, v in enumerate([1, 2, 3, 4, None], start=1)],
                               "request_id string, position int, url string, referring_domains bigint, "
                               "backlinks bigint")
    got = [tuple(r) for r in keywords.backlinks_needed(reqs, bl).collect()]
    assert got == [("r1", 3)]


def test_gap_review_parse(spark):
    # Made-up model answers.
    rows = [("r1", None, 'Sure! ```json {"summary": "s", "missing_topics": ["a", "b"]} ``` done'),
            ("r2", None, "No JSON here"),
            ("r3", None, '{"summary": "cut')]
    got = {r["request_id"]: r for r in keywords.gap_review_parse(spark.createDataFrame(rows, schemas.GAP_REVIEWS))
           .collect()}
    assert (got["r1"]["summary"], got["r1"]["missing_topics"], got["r1"]["note"]) == ("s", ["a", "b"], None)
    assert (got["r2"]["note"], got["r2"]["raw"]) == (rules.GAP_NOTE, "No JSON here")
    assert got["r3"]["note"] == rules.GAP_NOTE and got["r3"]["summary"] is None


def test_feed_freshness_boundary(spark):
    as_of = datetime(2026, 7, 1, tzinfo=timezone.utc)
    rows = [("f1", datetime(2026, 6, 29, 18, tzinfo=timezone.utc), "ok", 5, "m"),
            ("f2", datetime(2026, 6, 30, 1, tzinfo=timezone.utc), "error", 0, "boom"),
            ("f3", datetime(2026, 6, 29, 17, 59, tzinfo=timezone.utc), "ok", 1, "old")]
    got = {r["feed"]: r["stale"] for r in freshness.feed_freshness(
        spark.createDataFrame(rows, schemas.LOAD_LOG), as_of).collect()}
    assert got == {"f1": False, "f2": True, "f3": True}


def test_velocity_published_numbers(spark):
    inputs = spark.createDataFrame(
        [("a", "All", 5400, 0.0, 3.9, 10, 40, 100, 200, 0.0078, 4.0, 3, [])],
        "brand string, scope string, baseline bigint, yield_median double, yield_mean double, articles bigint, "
        "pages bigint, uplift_top10 bigint, uplift_top20 bigint, conversion_rate double, leads_per_month double, "
        "mqls bigint, actions array<struct<rank:int,path:string,uplift:bigint,play:string>>")
    balanced = spark.createDataFrame([("Balanced", 20.0, 6, 25.0, 5)], schemas.SCENARIOS)
    plan = velocity.velocity_plan(inputs, balanced)
    row = plan.collect()[0]
    assert (row["lift"], row["potential"], row["from_fixes"], row["matured"]) == (1080, 200, 50, 59)
    lift = velocity.lead_lift(plan, inputs).collect()[0]
    assert lift["from_traffic"] == pytest.approx(8.424)
    assert lift["from_conversion"] == pytest.approx(10.8)
    organic = spark.createDataFrame([("a", "All", date(2026, 6, 1), 5400)],
                                    "brand string, scope string, month date, sessions bigint")
    axis = spark.createDataFrame([("a", date(2026, 6, 1))], "brand string, month date")
    points = [r["sessions"] for r in velocity.velocity_forecast(plan, organic, axis).orderBy("seq").collect()]
    assert points == [5400, 5616, 6480, 6539]


def test_every_scenario_gives_a_plan(spark):
    inputs = spark.createDataFrame([("a", "All", 100, 5.0, 10, [])],
                                   "brand string, scope string, baseline bigint, yield_mean double, uplift_top20 bigint, "
                                   "actions array<struct<rank:int,path:string,uplift:bigint,play:string>>")
    scenarios = spark.createDataFrame([(f"s{i}", float(i), 6, 25.0, 5) for i in range(100)], schemas.SCENARIOS)
    lifts = {r["scenario"]: r["lift"] for r in velocity.velocity_plan(inputs, scenarios).collect()}
    assert lifts == {f"s{i}": i for i in range(100)}


def test_roster_ranks_every_record(spark):
    wide = F.repeat(F.lit("x"), 200)
    mqls = spark.range(60_000).select(
        F.concat(F.lit("b"), F.col("id") % 3).alias("brand"), F.format_string("e%05d", (F.col("id") * 7919) % 60_000).alias("email"),
        wide.alias("name"), F.when(F.col("id") % 5 != 0, F.concat(F.lit("c"), F.hash("id") % 500)).alias("company"),
        wide.alias("status"), wide.alias("owner"), (F.col("id") % 2 == 0).alias("matched_lead"))
    order = [F.desc("matched_lead"), F.asc_nulls_last("company"), F.asc("email")]
    expected = mqls.select("brand", "email", F.row_number().over(Window.partitionBy("brand").orderBy(*order)).alias("rank"))
    ranked = funnels.mql_roster(mqls).select("brand", "email", "rank")
    assert ranked.count() == 60_000 and ranked.exceptAll(expected).isEmpty()


def test_busy_session_is_spread_over_tasks(spark):
    hits = spark.range(20_000).select(
        F.lit("b").alias("brand"), F.when(F.col("id") % 2 == 0, "busy").otherwise(F.col("id").cast("string")).alias("session"),
        F.date_add(F.lit(date(2026, 1, 1)), (F.col("id") % 28).cast("int")).alias("event_date"), F.lit(date(2026, 1, 1)).alias("month"),
        F.lit("USA").alias("region"), F.lit("Blogs").alias("category"), F.concat(F.lit("/p"), F.col("id") % 90).alias("path"),
        F.lit("page_view").alias("event_name"), F.when(F.col("id") == 4, "Gemini").alias("assistant"))
    attributed = attribution.attribute_ai_sessions(hits.repartition(4))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        tasks = [r["count"] for r in attributed.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sum(tasks) == 10_000 and len(tasks) >= 4 and max(tasks) < 5_000


def test_fractional_numbers_keep_a_response(spark):
    body = ('{"status_code": 20000, "tasks": [{"status_code": 20000, "result": [{"items": ['
            '{"keyword": "a", "keyword_difficulty": 41.5}, {"keyword": "b", "keyword_difficulty": 7}]}]}]}')
    rows = spark.createDataFrame([("keyword_difficulty", "r1", None, body), ("keyword_difficulty", "r2", None, "{cut")], schemas.SEO_RESPONSES)
    got = sorted((r["request_key"], r["keyword"], r["keyword_difficulty"], r["error"]) for r in keywords.seo_items(rows).collect())
    assert got == [("r1", "a", 41, None), ("r1", "b", 7, None), ("r2", None, None, "unparseable")]


def test_shared_result_url_counts_once(spark):
    serp = spark.createDataFrame([("r", 1, "u", "d"), ("r", 2, "u", "d")], "request_id string, position int, url string, domain string")
    items = spark.createDataFrame([(keywords.REFERRERS_ENDPOINT, "r|u", i, f"x{i}", 9 - i, 1, "2026", False) for i in range(1, 4)],
                                  "endpoint string, request_key string, item_no int, domain string, rank int, backlinks bigint, "
                                  "first_seen string, is_lost boolean")
    got = sorted((r["position"], r["domain"]) for r in keywords.backlink_opportunities(serp, items).collect())
    assert got == [(1, "x1"), (2, "x2"), (3, "x3")]


def test_market_slices(spark):
    traffic = spark.createDataFrame([("a", m, date(2026, i, 1), i) for m in ("USA", "APAC") for i in range(1, 6)],
                                    "brand string, market string, month date, sessions bigint")
    rows = marts.traffic_slice(traffic, "ALL", date(2026, 2, 1), date(2026, 3, 1)).collect()
    assert sorted((r["rank"], r["month"].month, r["market"]) for r in rows) == [(1, 2, "APAC"), (2, 2, "USA"), (3, 3, "APAC"), (4, 3, "USA")]
    assert marts.traffic_slice(traffic, "usa").isEmpty() and marts.traffic_slice(traffic, "USA").count() == 5
    referrals = spark.createDataFrame([("a", "Gemini", "/b", date(2026, 1, 1), 5, 1), ("a", "Claude", "/b", date(2026, 1, 1), 5, 1),
                                       ("a", "Claude", "/a", date(2026, 1, 1), 9, 1)],
                                      "brand string, assistant string, path string, month date, sessions bigint, users bigint")
    ranked = sorted((r["rank"], r["assistant"], r["path"]) for r in marts.referral_slice(referrals).collect())
    assert ranked == [(1, "Claude", "/a"), (2, "Claude", "/b"), (3, "Gemini", "/b")]


def test_sheets_without_header(spark):
    live = spark.createDataFrame([("a", "s1", "t", [["Title"], None, [None, "Work EMAIL"]]), ("a", "s2", "t", [["E-mail"], ["x"]]),
                                  ("a", "s3", "t", [])], schemas.TRACKER_EXPORT)
    late = spark.createDataFrame([("a", "s4", None, [[""]] * 6 + [["email"]])], schemas.TRACKER_EXPORT)
    got = sorted((r["source"], r["sheet_id"], r["row_count"]) for r in mql.sheets_without_header(live, late).collect())
    assert got == [("tracker_archive", "s4", 7), ("tracker_export", "s2", 2)]


def test_first_leads_of_mqls(spark):
    day = [datetime(2026, 3, d) for d in range(1, 4)]
    leads_ = spark.createDataFrame([("a", "2", "x@e", "Guide", day[1]), ("a", "1", "x@e", "Demo", day[1]), ("a", "3", "x@e", "Other", day[2]),
                                    ("a", "0", "x@e", "Undated", None), ("b", "9", "x@e", "Guide", day[0])],
                                   "brand string, id string, email string, description string, received_at timestamp")
    mqls = spark.createDataFrame([("a", "x@e", "X", "Converted"), ("a", "y@e", "Y", None)],
                                 "brand string, email string, company string, status string")
    row, = mql.mql_first_leads(mqls, leads_).collect()
    assert (row["leads"], row["lead_id"], row["description"], row["first_lead_at"], row["last_lead_at"], row["converted"]) == (
        4, "1", "Demo", day[1], day[2], True)


def test_quarter_review(spark):
    organic = spark.createDataFrame([("a", "All", date(2026, m, 1), s) for m, s in ((1, 100), (2, 101), (4, 120), (5, 0), (6, 240))]
                                    + [("a", "USA", date(2026, 4, 1), 5)], "brand string, scope string, month date, sessions bigint")
    scenarios = spark.createDataFrame([("up", 20.0, 1, 1.0, 1), ("far", 21.0, 1, 1.0, 1)], schemas.SCENARIOS)
    got = {r["scenario"]: (r["previous"], r["actual"], r["target"], r["gap"], r["growth_pct"], r["reached"])
           for r in velocity.quarter_review(organic, scenarios).collect()}
    assert got == {"up": (100, 120, 120, 0, 20.0, True), "far": (100, 120, 121, -1, 20.0, False)}


def test_views_by_region_for_ranges(spark):
    daily = spark.createDataFrame([("a", scope, date(2026, 1, 1) + timedelta(days=d), 1) for d in range(90) for scope in ("All", "USA")],
                                  "brand string, scope string, date date, views bigint")
    spans = [(date(2026, 3, 10), date(2026, 1, 2)), (date(2026, 1, 5), date(2026, 1, 6))]
    got = sorted((r["range_start"], r["period"], r["views_usa"], r["views_row"]) for r in ranges.range_views_by_region(daily, spans).collect())
    assert got == [(date(2026, 1, 2), date(2026, 1, 1), 30, 0), (date(2026, 1, 2), date(2026, 2, 1), 28, 0),
                   (date(2026, 1, 2), date(2026, 3, 1), 10, 0), (date(2026, 1, 5), date(2026, 1, 5), 1, 0), (date(2026, 1, 5), date(2026, 1, 6), 1, 0)]


def test_greatest_title_skips_empty_and_keeps_untitled_pages(spark):
    from contentlens.operators.metrics import greatest_title, join_null_safe
    hits = spark.createDataFrame(
        [("b", None, "/p", "Beta"), ("b", None, "/p", "Alpha"), ("b", None, "/p", ""), ("b", "X", "/p", None),
         ("b", "X", "/q", ""), ("b", "X", "/p", "Zeta"), ("b", "X", "/p", "Zeta")],
        "brand string, country string, path string, page_title string")
    keys = ["brand", "country", "path"]
    pages = hits.select(*keys).distinct()
    got = sorted((tuple(r) for r in join_null_safe(pages, greatest_title(hits, keys), keys).collect()),
                 key=repr)
    assert got == sorted([("b", None, "/p", "Beta"), ("b", "X", "/p", "Zeta"), ("b", "X", "/q", None)], key=repr)


def test_attribution_with_custom_labels(spark):
    facts = spark.createDataFrame(
        [("b", "s1", "Zed"), ("b", "s1", "Alpha"), ("b", "s1", None), ("b", "s2", None), ("b", None, "Alpha")],
        "brand string, session string, assistant string")
    facts = facts.select("*", *[F.lit(None).cast(t).alias(c) for c, t in
                                (("event_date", "date"), ("month", "date"), ("region", "string"),
                                 ("category", "string"), ("path", "string"), ("event_name", "string"))])
    got = sorted((r["session"], r["assistant"]) for r in
                 attribution.attribute_ai_sessions(facts, labels=("Alpha", "Zed")).collect()
                 if r["session"] is not None)
    assert got == [("s1", "Zed")] * 3
    loose = [r["assistant"] for r in attribution.attribute_ai_sessions(facts, labels=("Alpha", "Zed")).collect()
             if r["session"] is None]
    assert loose == ["Alpha"]
