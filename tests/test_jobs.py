"""Storing jobs and properties: stream equals batch, replays and reruns are idempotent,
scope totals add up, results do not depend on partitioning or on other brands."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timezone

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from contentlens import schemas
from contentlens.operators import events, leads, traffic
from contentlens.plans import jobs, reports
from contentlens.plans.context import Reports
from contentlens.sources.sinks import KeyedTable, VersionedTable, upsert_by_key
from contentlens.streaming.lead_ingest import ingest_leads, read_leads, upsert_leads
from tests.conftest import rows_of


def test_stream_equals_batch_and_restart_is_idempotent(spark, tables_root):
    path = os.path.join(tables_root, "odd")
    work = tempfile.mkdtemp(prefix="contentlens-stream-")
    mail = spark.read.schema(schemas.FORM_MESSAGES).parquet(os.path.join(path, "form_messages.parquet"))
    source = os.path.join(work, "source")
    brands = spark.read.parquet(os.path.join(path, "brands.parquet"))
    table, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")
    # The export arrives in three drops; the last one redelivers some messages.
    parts = mail.randomSplit([0.4, 0.6], seed=7)
    drops = [parts[0], parts[1], parts[0].limit(20)]
    for i, drop in enumerate(drops):
        drop.write.parquet(os.path.join(source, f"drop-{i}"))
        ingest_leads(spark, source, brands, table, ckpt)
        seen = drops[0]
        for earlier in drops[1:i + 1]:
            seen = seen.unionByName(earlier)
        assert rows_of(read_leads(spark, table).collect()) == rows_of(leads.inbound_leads(seen, brands).collect())
    # A restart with nothing new changes nothing.
    ingest_leads(spark, source, brands, table, ckpt)
    expected = rows_of(reports.inbound_leads(spark, path).collect())
    assert rows_of(read_leads(spark, table).collect()) == expected
    # Replaying the last batch, or all of them after the checkpoint was lost, changes nothing.
    upsert_leads(spark, drops[-1], brands, table)
    assert rows_of(read_leads(spark, table).collect()) == expected
    ingest_leads(spark, source, brands, table, os.path.join(work, "new-ckpt"))
    assert rows_of(read_leads(spark, table).collect()) == expected


def test_upsert_keeps_first_created_at(spark):
    old = spark.createDataFrame([("a", "x@e", "old", 1)], "brand string, email string, v string, created int")
    new = spark.createDataFrame([("a", "x@e", "new", 2), ("a", "y@e", "n", 2)],
                                "brand string, email string, v string, created int")
    got = rows_of(upsert_by_key(old, new, ["brand", "email"], preserve=("created",)).collect())
    assert got == [("a", "x@e", "new", 1), ("a", "y@e", "n", 2)]
    kept = rows_of(upsert_by_key(old, new, ["brand", "email"], on_conflict="ignore").collect())
    assert kept == [("a", "x@e", "old", 1), ("a", "y@e", "n", 2)]


def test_upsert_writes_only_touched_buckets(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], buckets=8)
    table.upsert(spark.range(500).selectExpr("id", "'old' AS v"))
    before = table.bucket_paths()
    changed = spark.createDataFrame([(7, "new"), (1000, "new")], "id bigint, v string")
    for _ in range(2):  # a rerun changes nothing
        table.upsert(changed)
        rows = {r.id: r.v for r in table.read().collect()}
        assert rows == {**dict.fromkeys(range(500), "old"), 7: "new", 1000: "new"} and table.read().count() == 501
    after = table.bucket_paths()
    assert len(before) == 8 and 1 <= sum(after[b] != before[b] for b in before) <= 2


def test_mql_sync_reports_sheets_without_header(spark, tables_root, tmp_path):
    run = Reports(spark, os.path.join(tables_root, "sf0.001"))
    live = run.table("tracker_export")
    made_up = spark.createDataFrame([("orbitly", "made-up", "no header", [["Name", "Mail"], ["Ann", "ann@example.org"]])],
                                    "brand string, sheet_id string, tab_title string, values array<array<string>>")
    run.replace("tracker_export", live.unionByName(made_up.select(*live.columns)))
    jobs.sync_mqls(spark, run.tables_dir, str(tmp_path), run)
    [error] = VersionedTable(spark, os.path.join(str(tmp_path), "mql", "sheet_errors")).read().collect()
    assert (error.sheet_id, error.row_count) == ("made-up", 2) and error.error


def test_research_records_are_nested(spark, tables_root, tmp_path):
    path = os.path.join(tables_root, "sf0.001")
    records = {r.request_id: r for r in jobs.keyword_research_records(spark, path, str(tmp_path)).collect()}
    assert records.keys() == {r.request_id for r in reports.keyword_metrics(spark, path).collect()}
    results = reports.serp_top(spark, path).groupBy("request_id").count().collect()
    assert results and all(len(records[r.request_id].serp) == r["count"] for r in results)


def test_marts_rerun_writes_same_tables(spark, tables_root):
    path = os.path.join(tables_root, "sf0.001")
    target = tempfile.mkdtemp(prefix="contentlens-marts-")
    first = rows_of(jobs.refresh_traffic_marts(spark, path, target).collect())
    second = rows_of(jobs.refresh_traffic_marts(spark, path, target).collect())
    assert first == second and len(first) == 5
    stored = VersionedTable(spark, os.path.join(target, "marts", "content_gap")).read()
    assert rows_of(stored.collect()) == rows_of(reports.query_opportunities(spark, path).collect())


def test_all_scope_sums_regions(spark, tables_root):
    daily = reports.daily_traffic(spark, os.path.join(tables_root, "sf0.01"))
    measures = ["sessions", "users", "views", "engaged", "conversions", "impressions", "clicks"]
    regions = daily.where("scope != 'All'").groupBy("brand", "date").agg(*[F.sum(m).alias(m) for m in measures])
    overall = daily.where("scope = 'All'").select("brand", "date", *measures)
    assert regions.exceptAll(overall).count() == 0 and overall.exceptAll(regions).count() == 0


def test_results_survive_repartitioning(spark, tables_root):
    path = os.path.join(tables_root, "sf0.01")
    raw = spark.read.schema(schemas.WEB_EVENTS).parquet(os.path.join(path, "web_events.parquet"))
    site = events.site_fact(spark.read.schema(schemas.SEARCH_SITE).parquet(os.path.join(path, "search_site.parquet"))
                            .where("data_date >= DATE'2026-01-01'"))
    base = events.flatten_events(raw.where("event_date >= '20260101'"))
    shuffled = events.flatten_events(raw.where("event_date >= '20260101'").repartition(13, "user_pseudo_id"))
    one = traffic.monthly_traffic(base, site, events.month_axis(base))
    two = traffic.monthly_traffic(shuffled, site.repartition(5), events.month_axis(shuffled))
    assert rows_of(one.collect()) == rows_of(two.collect())


def test_adding_a_brand_changes_no_other_brand(spark, tables_root):
    path = os.path.join(tables_root, "sf0.01")
    raw = spark.read.schema(schemas.WEB_EVENTS).parquet(os.path.join(path, "web_events.parquet"))
    site = events.site_fact(spark.read.schema(schemas.SEARCH_SITE).parquet(os.path.join(path, "search_site.parquet")))
    everyone = events.flatten_events(raw.where("event_date >= '20260101'"))
    alone = events.flatten_events(raw.where("event_date >= '20260101' AND brand = 'orbitly'"))
    full = traffic.daily_traffic(everyone, site).where("brand = 'orbitly'")
    single = traffic.daily_traffic(alone, site.where("brand = 'orbitly'"))
    assert rows_of(full.collect()) == rows_of(single.collect())


def test_dashboard_sizes_match_reports_and_documents_hold_sections(spark, tables_root, tmp_path):
    path = os.path.join(tables_root, "sf0.01")
    summary = jobs.refresh_dashboard(spark, path, str(tmp_path)).collect()
    brands = {r["brand"]: r["inbound"] for r in spark.read.parquet(os.path.join(path, "brands.parquet")).collect()}
    assert len(summary) == len(brands) * len(jobs.DASHBOARD_SECTIONS)
    assert all(r["error"] is None for r in summary)
    sizes = {(r["brand"], r["section"]): r["rows"] for r in summary}
    for section in ("daily_traffic", "top_pages", "gap_candidates", "ai_top_pages", "lead_segments", "lead_funnel"):
        counts = {r["brand"]: r["count"] for r in getattr(reports, section)(spark, path).groupBy("brand").count().collect()}
        for brand, inbound in brands.items():
            expected = counts.get(brand, 0) if (inbound or section not in jobs.LEAD_SECTIONS) else 0
            assert sizes[(brand, section)] == expected, (brand, section)
    documents = VersionedTable(spark, os.path.join(str(tmp_path), "dashboard", "documents")).read(fmt="json")
    docs = {r["brand"]: r for r in documents.collect()}
    assert set(docs) == set(brands)
    for brand, doc in docs.items():
        assert doc["label"] is not None and doc["domain"] is not None and doc["as_of"] is not None
        assert len(doc["daily_traffic"] or []) == sizes[(brand, "daily_traffic")]
        assert list(doc["errors"] or []) == []


def test_every_dashboard_section_is_stored_once():
    assert sorted(s for step in jobs.SECTION_STEPS for s in step) == sorted(jobs.DASHBOARD_SECTIONS)


def _copied_tables(tables_root, target, without=()):
    """The smallest tables as links in a new folder, but for those named."""
    for name in os.listdir(os.path.join(tables_root, "sf0.001")):
        if name not in without:
            os.symlink(os.path.join(tables_root, "sf0.001", name), os.path.join(target, name))
    return str(target)


def test_dashboard_with_a_missing_table(spark, tables_root, tmp_path):
    (tmp_path / "in").mkdir()
    path = _copied_tables(tables_root, tmp_path / "in", without=("tracker_export.parquet",))
    summary = jobs.refresh_dashboard(spark, path, str(tmp_path)).collect()
    failed = {r["section"] for r in summary if r["error"]}
    assert failed == {"conversion_rates", "velocity_inputs", "top_lead_assets", "mql_summary", "lead_funnel"}
    for doc in VersionedTable(spark, os.path.join(str(tmp_path), "dashboard", "documents")).read(fmt="json").collect():
        assert all(doc[section] is not None for section in jobs.DASHBOARD_SECTIONS)
        assert {e["section"] for e in doc["errors"]} == failed
        months = [(r["region"], r["month"]) for r in doc["monthly_traffic"]]
        assert months == sorted(months)
        assert [r["rank"] for r in doc["ai_top_pages"]] == list(range(1, len(doc["ai_top_pages"]) + 1))


def test_replaced_export_is_read_again(spark, tables_root, tmp_path):
    mail = os.path.join(tables_root, "sf0.001", "form_messages.parquet")
    (tmp_path / "in").mkdir()
    path = _copied_tables(tables_root, tmp_path / "in", without=("form_messages.parquet",))
    export = os.path.join(path, "form_messages.parquet")
    pq.write_table(pq.read_table(mail).slice(0, 10), export)
    first = jobs.lead_ingest(spark, path, str(tmp_path)).count()
    pq.write_table(pq.read_table(mail), export)
    stored = jobs.lead_ingest(spark, path, str(tmp_path))
    assert rows_of(stored.collect()) == rows_of(reports.inbound_leads(spark, path).collect()) and stored.count() > first


def test_mql_sync_rerun_keeps_first_times(spark, tables_root, tmp_path):
    path = os.path.join(tables_root, "sf0.001")
    first = jobs.sync_mqls(spark, path, str(tmp_path)).drop("raw").collect()
    later = Reports(spark, path, as_of=datetime(2026, 7, 9, tzinfo=timezone.utc))
    again = jobs.sync_mqls(spark, path, str(tmp_path), later).drop("raw").collect()
    times = {(r["brand"], r["email"]): r["created_at"] for r in first}
    assert first and {(r["brand"], r["email"]): r["created_at"] for r in again} == times


def test_refresh_all_reports_every_step(spark, tables_root, tmp_path, monkeypatch):
    path = os.path.join(tables_root, "sf0.001")
    names, store = [], jobs.stored
    monkeypatch.setattr(jobs, "stored", lambda df, name: names.append(name) or store(df, name))
    rows = [tuple(r) for r in jobs.refresh_all(spark, path, str(tmp_path)).orderBy("step_no").collect()]
    assert [r[:3] for r in rows] == [(1, "traffic", "ok"), (2, "inbound", "ok"), (3, "mql", "ok"), (4, "dashboard", "ok")]
    assert rows[1][3] == reports.inbound_leads(spark, path).count() and rows[3][3] == 4
    # The hits are flattened once for marts and dashboard; leads and records are read from their tables.
    assert sorted(names) == ["attributed", "event-fact", "market-pages", "page-search", "ranked-actions"]
