"""Batch jobs that store their results: market marts, dashboard documents,
MQL records, lead ingestion and keyword research records.

Each job takes ``(spark, tables_dir)`` plus an optional ``target_dir``; by
default results go to ``<spark.checkpoint.dir>/contentlens/<digest of tables_dir>``,
the shared folder the cluster names for durable intermediate data. Facts that
many sections read are stored there too, so a lost executor does not force a
rescan of the raw exports and each section reads only the columns it needs.
"""

from __future__ import annotations

import hashlib
import traceback
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contentlens import rules
from contentlens.operators import mql as mql_ops
from contentlens.operators import events, rollup
from contentlens.operators.keywords import keyword_records
from contentlens.plans.context import Reports
from contentlens.session import checkpoint_dir, stored
from contentlens.sources.sinks import KeyedTable, VersionedTable, replace_table
from contentlens.sources.tables import scan_web_events, table_path
from contentlens.streaming.lead_ingest import ingest_leads, read_leads
from contentlens.streaming.session_ingest import ingest_sessions

# Stored name of each v1 mart and the report that fills it.
MART_TABLES = (
    ("regional_traffic", "market_traffic"),
    ("categories", "market_categories"),
    ("top_pages", "market_top_pages"),
    ("llm_referrals", "ai_referrals"),
    ("content_gap", "query_opportunities"),
)

# Sections of the v2 dashboard document, in document order.
DASHBOARD_SECTIONS = (
    "month_axis", "daily_traffic", "monthly_traffic", "category_monthly", "top_pages", "monthly_overview",
    "views_by_region", "gap_candidates", "organic_monthly", "ai_daily", "ai_source_monthly",
    "ai_region_monthly", "ai_sources_by_region", "ai_category_monthly", "ai_top_pages", "ai_funnel",
    "article_yield", "organic_baseline", "uplift_inventory", "optimization_actions", "conversion_rates",
    "velocity_inputs", "lead_segments", "leads_by_type", "top_lead_assets", "mql_summary", "lead_funnel",
)
# Facts and sections in the order they are stored: those of one step need only the steps before.
FACT_STEPS = (("event_fact", "page_search", "leads"), ("attributed", "mqls", "ranked_actions"))
SECTION_STEPS = (
    ("month_axis",),
    ("daily_traffic", "monthly_traffic", "category_monthly", "top_pages", "gap_candidates", "organic_monthly",
     "article_yield", "ai_top_pages", "ai_source_monthly", "ai_region_monthly", "ai_category_monthly",
     "optimization_actions", "uplift_inventory", "lead_segments", "leads_by_type", "mql_summary"),
    ("monthly_overview", "views_by_region", "ai_daily", "ai_sources_by_region", "ai_funnel", "organic_baseline",
     "conversion_rates", "top_lead_assets"),
    ("velocity_inputs", "lead_funnel"),
)
STORED_AT_ONCE = 4
# Sections that exist only for brands receiving form mail.
LEAD_SECTIONS = ("lead_segments", "leads_by_type", "top_lead_assets", "mql_summary")
# Columns of the stored facts that no section reads.
UNSHOWN_COLUMNS = {"event_fact": ("country", "page_location", "source")}
# Context attribute holding each section's report.
SECTION_SOURCES = {"month_axis": "axis", "daily_traffic": "daily", "monthly_traffic": "monthly"}


def output_root(spark: SparkSession, tables_dir: str) -> str:
    """Default folder for a job's stored results over ``tables_dir``."""
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; pass target_dir or configure a shared folder")
    digest = hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{base.rstrip('/')}/contentlens/{digest}"


def _target(spark: SparkSession, tables_dir: str, target_dir: str | None, job: str) -> str:
    return (target_dir or output_root(spark, tables_dir)).rstrip("/") + "/" + job


def refresh_traffic_marts(spark: SparkSession, tables_dir: str, target_dir: str | None = None,
                          reports: Reports | None = None) -> DataFrame:
    """Rebuild the five v1 marts, each replaced whole, and report their row counts.

    The counts are read back from the stored tables; a rerun on the same
    input writes the same tables. ``reports`` has the stored hits afterwards.
    """
    root = _target(spark, tables_dir, target_dir, "marts")
    reports = reports or Reports(spark, tables_dir)
    reports.replace("event_fact", stored(reports.event_fact, "event-fact"))
    # Stored, since the categories and the top pages both read the pages and the hits are far larger.
    reports.replace("market_pages", stored(reports.market_pages, "market-pages"))
    counts = []
    for mart, report in MART_TABLES:
        path = replace_table(getattr(reports, report), f"{root}/{mart}")
        counts.append(spark.read.parquet(path).select(F.lit(mart).alias("mart"),
                                                      F.count(F.lit(1)).alias("rows_written")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def _section_frame(reports: Reports, section: str) -> DataFrame:
    return getattr(reports, SECTION_SOURCES.get(section, section))


def _side_by_side(names: Sequence[str], store: Callable[[str], DataFrame]) -> dict[str, DataFrame | Exception]:
    """What ``store`` gives for each name, or the exception it ends with; a few run at once, so small jobs fill idle cores."""
    def outcome(name: str) -> DataFrame | Exception:
        try:
            return store(name)
        except Exception as exc:  # the caller decides what a failure means
            traceback.print_exc()
            return exc

    with ThreadPoolExecutor(STORED_AT_ONCE) as pool:
        return dict(zip(names, pool.map(inheritable_thread_target(outcome), names), strict=True))


def _in_order(frame: DataFrame):
    """The rows of a brand as a list, by the columns up to the rank if there is one, else by all in turn."""
    columns = [c for c in frame.columns if c != "brand"]
    keys = columns[:columns.index("rank") + 1] if "rank" in columns else columns
    if "month" in columns and "month" not in keys:
        keys = [*keys, "month"]
    rows = F.sort_array(F.collect_list(F.struct(F.struct(*keys).alias("key"), F.struct(*columns).alias("row"))))
    return F.transform(rows, lambda r: r["row"])


def refresh_dashboard(spark: SparkSession, tables_dir: str, target_dir: str | None = None,
                      reports: Reports | None = None) -> DataFrame:
    """Build one JSON document per brand with every v2 section and report section sizes.

    Each section is computed and stored on its own; a failing section is
    recorded as an error entry and the others still complete. Documents carry
    the brand's label, domain, as-of time and section errors, and replace the
    stored documents whole. Lead sections are empty for brands without inbound
    mail; brands missing from the registry get no document. Every document has
    every section as a list in order, an empty one for a failed section. Facts
    that were replaced in ``reports`` are read as they are, not stored again.
    """
    root = _target(spark, tables_dir, target_dir, "dashboard")
    reports = reports or Reports(spark, tables_dir)

    def store_fact(fact: str) -> DataFrame:
        return stored(getattr(reports, fact).drop(*UNSHOWN_COLUMNS.get(fact, ())), fact.replace("_", "-"))

    for step in FACT_STEPS:
        missing = [fact for fact in step if not reports.replaced(fact)]
        for fact, result in _side_by_side(missing, store_fact).items():
            if not isinstance(result, Exception):  # else the sections that need this fact will fail, and only they
                reports.replace(fact, result)
    brands = reports.brands.select("brand", "label", "domain", "inbound")
    inbound = brands.where(F.col("inbound")).select("brand")
    sections: dict[str, DataFrame] = {}
    errors: dict[str, str] = {}

    def store_section(section: str) -> DataFrame:
        frame = _section_frame(reports, section)
        frame = frame.join(inbound if section in LEAD_SECTIONS else brands.select("brand"), "brand", "left_semi")
        return spark.read.parquet(replace_table(frame, f"{root}/sections/{section}"))

    for step in SECTION_STEPS:
        for section, result in _side_by_side(step, store_section).items():
            if isinstance(result, Exception):  # a failing section must not fail the refresh
                errors[section] = f"{type(result).__name__}: {result}"
            else:
                sections[section] = result
                # Later sections build on this one: read the stored result instead of recomputing it.
                reports.replace(SECTION_SOURCES.get(section, section), result)

    sizes = [df.groupBy("brand").agg(F.count(F.lit(1)).alias("rows")).withColumn("section", F.lit(name))
             for name, df in sections.items()]
    spine = brands.select("brand").withColumn("section", F.explode(F.array(*[F.lit(s) for s in DASHBOARD_SECTIONS])))
    error_map = F.create_map(*[F.lit(x) for pair in errors.items() for x in pair]) if errors else None
    summary = spine
    if sizes:
        all_sizes = sizes[0]
        for s in sizes[1:]:
            all_sizes = all_sizes.unionByName(s)
        summary = summary.join(all_sizes, ["brand", "section"], "left")
    else:
        summary = summary.withColumn("rows", F.lit(None).cast("bigint"))
    error_col = F.try_element_at(error_map, F.col("section")) if error_map is not None else F.lit(None)
    summary = summary.select("brand", "section", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                             error_col.cast("string").alias("error"))

    documents = brands.select("brand", "label", "domain",
                              F.lit(reports.as_of).cast("timestamp").alias("as_of"))
    for name in DASHBOARD_SECTIONS:
        if name in sections:
            body = sections[name].groupBy("brand").agg(_in_order(sections[name]).alias(name))
            kind = body.schema[name].dataType
            documents = documents.join(body, "brand", "left").withColumn(name, F.coalesce(name, F.array().cast(kind)))
        else:
            documents = documents.withColumn(name, F.array().cast("array<string>"))
    error_list = F.array(*[F.struct(F.lit(k).alias("section"), F.lit(errors[k]).alias("error"))
                           for k in DASHBOARD_SECTIONS if k in errors])
    documents = documents.withColumn("errors", error_list)
    VersionedTable(spark, f"{root}/documents").write(documents, fmt="json")
    return summary


def dashboard_documents(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Refresh the dashboard and return the stored documents: one per brand, with every section as a list."""
    refresh_dashboard(spark, tables_dir, target_dir)
    return VersionedTable(spark, f"{_target(spark, tables_dir, target_dir, 'dashboard')}/documents").read(fmt="json")


def sync_mqls(spark: SparkSession, tables_dir: str, target_dir: str | None = None,
              reports: Reports | None = None) -> DataFrame:
    """Turn tracker sheets into MQL records and upsert them by (brand, email), keeping each record's first ``created_at``.

    Live sheets without a usable header row are skipped and stored as ``sheet_errors``.
    """
    root = _target(spark, tables_dir, target_dir, "mql")
    reports = reports or Reports(spark, tables_dir)
    replace_table(reports.mql_sheet_errors.where(F.col("source") == "tracker_export"), f"{root}/sheet_errors")
    table = KeyedTable(spark, f"{root}/records", ["brand", "email"])
    table.upsert(reports.mqls, preserve=("created_at",))
    records = table.read()
    return (reports.mqls if records is None else records).select(*mql_ops.MQL_COLUMNS)


def lead_ingest(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Stream the mailbox export into the lead table and return the table's current content."""
    root = _target(spark, tables_dir, target_dir, "leads")
    brands = Reports(spark, tables_dir).brands
    ingest_leads(spark, table_path(tables_dir, "form_messages"), brands, f"{root}/table", f"{root}/checkpoint",
                 rules.AS_OF)
    return read_leads(spark, f"{root}/table")


def session_ingest(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Stream the analytics hits into the table of visits and return all visits."""
    return ingest_sessions(spark, table_path(tables_dir, "web_events"), _target(spark, tables_dir, target_dir, "visits"))


def refresh_daily_bitmaps(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Bring the stored daily bitmaps up to date and return those of all days.

    Two columns of the hits tell which days are new or have changed since the
    last run; only those days are read whole, and only their bitmaps are
    written. A list of the days says in which run's files each one is current.
    """
    root = _target(spark, tables_dir, target_dir, "bitmaps")
    numbers, bitmaps, days = (VersionedTable(spark, f"{root}/{name}") for name in ("numbers", "bitmaps", "days"))
    hits = scan_web_events(spark, tables_dir)
    now = hits.groupBy("event_date").agg(F.count(F.lit(1)).alias("hits"), F.bit_xor(F.xxhash64("brand", "event_timestamp")).alias("digest"))
    before = days.read()
    changed = now if before is None else now.join(before, ["event_date", "hits", "digest"], "left_anti")
    # As many rows as the calendar has days.
    dates = [r.event_date for r in changed.select("event_date").collect()]
    if dates or before is None:
        fresh = stored(events.flatten_events(hits.where(F.col("event_date").isin(dates))), "changed-days")
        numbers.write(rollup.new_numbers(fresh, numbers.read_every()))
        path = bitmaps.write(rollup.daily_bitmaps(fresh, numbers.read_every()))
        current = now.withColumn("path", F.lit(path))
        if before is not None:
            kept = now.join(before, ["event_date", "hits", "digest"])
            current = kept.unionByName(current.where(F.col("event_date").isin(dates)))
        days.write(current)
    current = days.read()
    found = None
    for path, held in current.groupBy("path").agg(F.collect_list("event_date").alias("dates")).collect():
        part = spark.read.parquet(path).where(F.date_format("event_date", "yyyyMMdd").isin(held))
        found = part if found is None else found.unionByName(part)
    return found if found is not None else bitmaps.read()


def traffic_rollup(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Exact monthly traffic per brand and region from stored daily bitmaps, of which a run refreshes only changed days."""
    bitmaps = refresh_daily_bitmaps(spark, tables_dir, target_dir).withColumn("month", F.trunc("event_date", "month"))
    return rollup.rolled_up(bitmaps, ["brand", "region", "month"])


def store_keyword_records(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Write one nested research record per keyword request and return the flat report."""
    root = _target(spark, tables_dir, target_dir, "keywords")
    reports = Reports(spark, tables_dir)
    reports.replace("seo_items", stored(reports.seo_items, "seo-items"))
    reports.replace("page_text", stored(reports.page_text, "page-text"))
    records = keyword_records(reports.keyword_report, reports.serp_top, reports.serp_backlinks,
                              reports.backlink_opportunities, reports.content_term_gap, reports.gap_review_parse)
    VersionedTable(spark, f"{root}/records").write(records, fmt="json")
    return reports.keyword_report


def keyword_research_records(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Store the research records and return them: one per keyword request, with results, opportunities, gap terms and review."""
    store_keyword_records(spark, tables_dir, target_dir)
    return VersionedTable(spark, f"{_target(spark, tables_dir, target_dir, 'keywords')}/records").read(fmt="json")


def refresh_all(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Run the whole refresh: market marts, leads, MQL records and dashboard documents.

    The later steps use the hits, leads and records that the earlier ones stored. A
    step that fails does not stop the next. Returns one row per step and stores
    each step's latest status with the time of its last success.
    """
    reports = Reports(spark, tables_dir)

    def traffic() -> int:
        return refresh_traffic_marts(spark, tables_dir, target_dir, reports).agg(F.sum("rows_written")).first()[0]

    def inbound() -> int:
        reports.replace("leads", lead_ingest(spark, tables_dir, target_dir))
        return reports.leads.count()

    def mql() -> int:
        reports.replace("mqls", sync_mqls(spark, tables_dir, target_dir, reports))
        return mql_ops.tracker_records(reports.located_sheets).count()

    def dashboard() -> int:
        refresh_dashboard(spark, tables_dir, target_dir, reports)
        return reports.brands.count()

    outcomes = []
    for number, step in enumerate((traffic, inbound, mql, dashboard), 1):
        try:
            outcomes.append((number, step.__name__, "ok", step(), ""))
        except Exception as exc:  # recorded, and the next step runs
            traceback.print_exc()
            outcomes.append((number, step.__name__, "error", 0, f"{type(exc).__name__}: {exc}"))
    result = spark.createDataFrame(outcomes, "step_no int, worker string, status string, rows_written bigint, message string")
    table = VersionedTable(spark, _target(spark, tables_dir, target_dir, "status"))
    now = F.lit(datetime.now(timezone.utc))
    latest = result.withColumn("finished_at", now).withColumn("last_success", F.when(F.col("status") == "ok", now))
    earlier = table.read()
    if earlier is not None:
        latest = (latest.join(earlier.select("worker", F.col("last_success").alias("before")), "worker", "left")
                  .withColumn("last_success", F.coalesce("last_success", "before")).drop("before"))
    table.write(latest)
    return result
